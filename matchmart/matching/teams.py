"""Detect likely misspellings of team names by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from matchmart.functions.text import ascii_lower
from matchmart.load.clean import extract_team_mentions
from matchmart.operators.similarity import find_one_edit_pairs
from matchmart.scratch import materialize


def find_similar_names(raw: DataFrame) -> DataFrame:
    """Return all pairs of team names that differ only by ASCII case (distance 0) or by one edit."""
    names = materialize(
        extract_team_mentions(raw)
        .groupBy("team_name")
        .agg(count("*").alias("mentions"))
        .withColumn("lowered", ascii_lower("team_name"))
    )
    variant_counts = names.groupBy("lowered").count()
    edit_pairs = find_one_edit_pairs(variant_counts, "lowered").withColumn(
        "distance", lit(1).cast("long")
    )
    case_pairs = variant_counts.filter(col("count") > 1).select(
        "lowered", "lowered", lit(0)
    )

    spellings = names.select("lowered", struct("team_name", "mentions"))
    first = least("one", "other")
    second = greatest("one", "other")
    return (
        edit_pairs.union(case_pairs)
        .join(spellings.toDF("text_a", "one"), "text_a")
        .join(spellings.toDF("text_b", "other"), "text_b")
        .filter((col("distance") == 1) | (col("one") < col("other")))
        .select(
            first["team_name"].alias("name_a"),
            second["team_name"].alias("name_b"),
            "distance",
            first["mentions"].alias("mentions_a"),
            second["mentions"].alias("mentions_b"),
        )
    )
