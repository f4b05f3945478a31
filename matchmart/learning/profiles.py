"""Cluster teams by their match statistics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from matchmart.scratch import materialize_with_metrics
from matchmart.views import appearances, exclude_self_matches


def fit_team_profiles(
    matches: DataFrame, profiles: int = 5, min_matches: int = 6, seed: int = 1
) -> DataFrame:
    """Return four features and a k-means ``profile`` for each team with at least ``min_matches``.

    Features are standardised before clustering, and constant features are ignored.
    """
    features = {
        "scored_per_match": col("goals_for"),
        "conceded_per_match": col("goals_against"),
        "win_share": col("won").cast("int"),
        "draw_share": (col("home_goals") == col("away_goals")).cast("int"),
    }
    team_stats, stddevs = materialize_with_metrics(
        appearances(exclude_self_matches(matches))
        .groupBy("team_id")
        .agg(
            count("*").alias("played"),
            *(avg(v).alias(name) for name, v in features.items()),
        )
        .filter(col("played") >= min_matches)
        .drop("played"),
        **{
            name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in features
        },
    )
    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled_cols = [col(name) / stddev for name, stddev in stddevs.items() if stddev]
    if not scaled_cols:
        return team_stats.withColumn("profile", lit(0).cast("long"))

    features_df = team_stats.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=profiles, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        *team_stats.columns, col("prediction").cast("long").alias("profile")
    )
