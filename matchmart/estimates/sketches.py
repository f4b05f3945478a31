"""Approximate distinct counts, quantiles and frequent items.

Each task builds a fixed-size sketch. Sketches are merged within groups first, then across groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    trim,
    when,
    xxhash64,
)

from matchmart.functions.text import is_filled, official_name
from matchmart.load.clean import extract_team_mentions
from matchmart.operators.rows import with_merge_group
from matchmart.schema import ROLES, SIDES
from matchmart.views import exclude_self_matches, team_pair_key

# 2^14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
HLL_LOG_REGISTERS = 14
# A KLL sketch of size k has a rank error below KLL_ERROR_FACTOR / k with 99% confidence.
KLL_ERROR_FACTOR = 3


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LOG_REGISTERS).alias(column)


def estimate_dimension_sizes(raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-blank values of each ``kind`` in an export."""

    def hash_if_filled(*cols: Column | str) -> Column:
        return when(reduce(and_, map(is_filled, cols)), xxhash64(*map(trim, cols)))

    hashes_by_kind = {
        "city": {"city": hash_if_filled("city_name")},
        "stadium": {"stadium": hash_if_filled("stadium_name", "city_name")},
        "team": {side: hash_if_filled(f"{side}_team_name") for side in SIDES},
        "stage": {"stage": hash_if_filled("stage_name")},
        "official": {role: hash_if_filled(official_name(role)) for role in ROLES},
        "match": {"match": hash_if_filled("match_id")},
    }
    hashes = {
        name: expr for exprs in hashes_by_kind.values() for name, expr in exprs.items()
    }
    estimates = (
        hll_sketch_estimate(reduce(hll_union, map(hll_union_agg, names))).alias(kind)
        for kind, names in hashes_by_kind.items()
    )
    return (
        with_merge_group(raw.select(*hashes.values()).toDF(*hashes))
        .groupBy("merge_group")
        .agg(*map(_distinct_sketch, hashes))
        .agg(*estimates)
        .unpivot([], list(hashes_by_kind), "kind", "estimate")
    )


def estimate_frequent_teams(
    raw: DataFrame, min_share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return approximate counts for team names with at least ``min_share`` of all mentions.

    Estimates never undercount, and overcount by at most ``error`` times the total mention count.
    """
    # A frequent-items sketch has an error bound of 3.5 / map size and a load factor of 0.75.
    max_items = math.ceil(3.5 * 0.75 / error)
    sketch = F.expr(f"approx_top_k_accumulate(team_name, {max_items})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        with_merge_group(extract_team_mentions(raw))
        .groupBy("merge_group")
        .agg(count("*").alias("mentions"), sketch.alias("sketch"))
        # Group by a constant so an empty export returns no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(F.sum("mentions").alias("mentions"), top_items.alias("items"))
        .select("mentions", inline("items").alias("team_name", "estimate"))
        .filter(col("estimate") >= F.round(min_share * col("mentions"), 6))
        .drop("mentions")
    )


def estimate_attendance_quantiles(
    matches: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate attendance percentiles per ``edition_year``, plus an overall row with a null year.

    Each result is an observed value. Its normalised rank error is within ``rank_error`` with high
    probability.
    """
    # Map NaN to infinity: the sketch would skip NaN, whereas Spark sorts it last.
    attendance = nanvl("attendance", lit(math.inf))
    sketch = kll_sketch_agg_double(attendance, math.ceil(KLL_ERROR_FACTOR / rank_error))

    def estimate_percentile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_double("sketch", lit(percent / 100))
        return (
            when(estimate < math.inf, estimate)
            .otherwise(col("highest"))
            .alias(f"p{percent}")
        )

    return (
        with_merge_group(matches.filter(isnotnull("attendance")))
        .groupBy("edition_year", "merge_group")
        .agg(
            count("*").alias("n"),
            F.max("attendance").alias("highest"),
            sketch.alias("part"),
        )
        .rollup("edition_year")
        .agg(
            F.sum("n").alias("match_count"),
            F.max("highest").alias("highest"),
            kll_merge_agg_double("part").alias("sketch"),
        )
        .select("edition_year", "match_count", *map(estimate_percentile, percents))
    )


def build_pairing_summaries(matches: DataFrame) -> DataFrame:
    """Build a ``match_count`` and an HLL ``sketch`` of pairings per edition and merge group."""
    pair_hashes = exclude_self_matches(matches).select(
        "edition_year", xxhash64(*team_pair_key()).alias("sketch")
    )
    return (
        with_merge_group(pair_hashes)
        .groupBy("edition_year", "merge_group")
        .agg(count("*").alias("match_count"), _distinct_sketch("sketch"))
        .drop("merge_group")
    )


def estimate_cumulative_pairings(summaries: DataFrame) -> DataFrame:
    """Estimate per-edition and cumulative distinct pairing counts using only the summaries.

    An edition may have multiple partial summaries, which are merged.
    """
    # This unpartitioned window processes only one row per edition.
    cumulative_window = Window.orderBy("edition_year").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        summaries.groupBy("edition_year")
        .agg(
            F.sum("match_count").alias("match_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "edition_year",
            "match_count",
            hll_sketch_estimate("sketch").alias("pairings"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "pairings_to_date"
            ),
        )
    )
