"""Match aggregates by venue, kick-off time and official."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from matchmart.functions.kickoff import kickoff_date, kickoff_hour
from matchmart.model import Model
from matchmart.operators.lookup import join_lookup
from matchmart.schema import ROLES


def venue_totals(model: Model) -> DataFrame:
    """Roll up match counts and attendance by stadium and city, always including a grand total."""
    # Pre-aggregate to one row per stadium and edition so busy stadiums don't cause skew.
    stadium_edition_totals = model.matches.groupBy("stadium_id", "edition_id").agg(
        F.count("*").alias("match_count"),
        F.sum("attendance").alias("spectators"),
        F.count("attendance").alias("crowds_counted"),
        F.max("attendance").alias("best_crowd"),
    )
    venue_stats = stadium_edition_totals.join(
        join_lookup(model.stadiums, model.cities, "city_id"), "stadium_id"
    )
    # A rollup of empty input has no rows. This zero-count placeholder only reaches the grand total.
    placeholder = stadium_edition_totals.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("match_count")
    )

    city_cols = ["city_id", "city_name"]
    stadium_cols = ["stadium_id", "stadium_name"]
    grain = (
        when(grouping("city_id") == 1, "all")
        .when(grouping("stadium_id") == 1, "city")
        .otherwise("stadium")
    )
    measures = {
        "match_count": F.sum("match_count"),
        "editions": count_distinct("edition_id"),
        "total_attendance": F.sum("spectators"),
        "avg_attendance": try_divide(F.sum("spectators"), F.sum("crowds_counted")),
        "max_attendance": F.max("best_crowd"),
    }
    return (
        venue_stats.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets(
            [city_cols + stadium_cols, city_cols, []], *city_cols, *stadium_cols
        )
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter((col("grain") == "all") | (col("match_count") > 0))
        .select("grain", "city_name", "stadium_name", *measures)
    )


def calendar(matches: DataFrame) -> DataFrame:
    """Aggregate matches and attendance by date and hour. Invalid kick-offs group under null keys."""
    date_col = col("kickoff_date")
    hour_col = when(date_col.isNotNull(), kickoff_hour("kickoff_text")).alias(
        "kickoff_hour"
    )
    return (
        matches.withColumn("kickoff_date", kickoff_date("kickoff_text"))
        .groupBy(date_col, hour_col)
        .agg(
            F.count("*").alias("match_count"),
            F.sum("attendance").alias("total_attendance"),
        )
    )


def workloads(model: Model) -> DataFrame:
    """Return each official's match counts by role, edition count and most frequent colleague."""
    official_id = col("official_id")
    colleague_id = col("colleague_id")
    crew_ids = array_distinct(array(*(f"{role}_id" for role in ROLES)))
    assignments = (
        model.matches.withColumn("crew", crew_ids)
        .withColumn("official_id", explode("crew"))
        .filter(official_id.isNotNull())
    )
    counts = {
        **{f"as_{role}": count_if(col(f"{role}_id") == official_id) for role in ROLES},
        "match_count": F.count("*"),
        "editions": count_distinct("edition_id"),
    }
    totals = assignments.groupBy(official_id).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    top_colleagues = (
        assignments.select(official_id, explode("crew").alias("colleague_id"))
        .filter(colleague_id != official_id)
        .groupBy(official_id, colleague_id)
        .count()
        .groupBy(official_id)
        .agg(
            min_by(colleague_id, struct(-col("count"), colleague_id)).alias(
                "top_colleague_id"
            ),
            F.max("count").alias("shared_matches"),
        )
    )
    return (
        model.officials.join(totals, "official_id", "left")
        .join(top_colleagues, "official_id", "left")
        .fillna(0, [*counts, "shared_matches"])
    )
