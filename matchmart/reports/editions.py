"""Reports that rank editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnotnull

from matchmart.functions.numbers import round_half_away
from matchmart.model import Model
from matchmart.operators.rows import top_k
from matchmart.views import total_goals


def _aggregate_by_edition(
    model: Model, matches: DataFrame, **measures: Column
) -> DataFrame:
    return (
        matches.groupBy("edition_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(model.editions, "edition_id")
        .select("edition_year", *measures)
    )


def edition_scores(model: Model) -> DataFrame:
    """Count matches, goals and draws per edition. Two reports share this base table."""
    return _aggregate_by_edition(
        model,
        model.matches,
        match_count=count("*"),
        total_goals=F.sum(total_goals()),
        draws=count_if(col("home_goals") == col("away_goals")),
    )


def edition_goals(model: Model, limit: int = 10) -> DataFrame:
    """Which editions saw the most goals?"""
    avg_goals = round_half_away(col("total_goals") / col("match_count"), 2)
    totals = edition_scores(model).drop("draws").withColumn("avg_goals", avg_goals)
    return top_k(totals, [desc("total_goals"), "edition_year"], limit)


def draw_rate(model: Model, limit: int = 10) -> DataFrame:
    """Which editions had the highest share of draws?

    A tied score counts as a draw even if a shoot-out followed.
    """
    draw_pct = round_half_away(col("draws") / col("match_count") * 100, 1)
    totals = edition_scores(model).drop("total_goals").withColumn("draw_pct", draw_pct)
    return top_k(totals, [desc("draw_pct"), "edition_year"], limit)


def lowest_attendance(model: Model, limit: int = 10) -> DataFrame:
    """Which editions drew the smallest average crowds?"""
    attendance_stats = _aggregate_by_edition(
        model,
        model.matches.filter(isnotnull("attendance")),
        matches_with_attendance=count("*"),
        avg_attendance=round_half_away(avg("attendance")),
        min_attendance=F.min("attendance"),
        max_attendance=F.max("attendance"),
    )
    return top_k(attendance_stats, ["avg_attendance", "edition_year"], limit)
