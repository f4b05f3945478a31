"""A similarity join for strings at edit distance 1 that avoids comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Given distinct strings, return each pair (``text_a``, ``text_b``) at edit distance 1 once.

    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if a deletion turns one into the other. Both are equi-joins in which every match is
    a result, so common prefixes or suffixes do not inflate the candidate set. These joins use only
    hashes, regardless of string length, and the final filter guards against hash collisions.
    """
    text, position = col(column), col("position")
    hashed = df.select(xxhash64(text).alias("hash_a"), text)
    deletion_hash = xxhash64(overlay(text, lit(""), position, 1)).alias("remainder")
    deletions = (
        hashed.filter(text != "")
        .withColumn("position", explode(sequence(lit(1), length(text))))
        .select(deletion_hash, position, "hash_a")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    substitutions = deletions.join(
        deletions.withColumnRenamed("hash_a", "hash_b").hint("merge"),
        ["remainder", "position"],
    ).filter(col("hash_a") < col("hash_b"))
    insertions = deletions.withColumnRenamed("remainder", "hash_b").join(
        hashed.toDF("hash_b", "text_b"), "hash_b", "left_semi"
    )
    return (
        substitutions.select("hash_a", "hash_b")
        .union(insertions.select("hash_a", "hash_b"))
        .distinct()
        .join(hashed.toDF("hash_a", "text_a"), "hash_a")
        .join(hashed.toDF("hash_b", "text_b"), "hash_b")
        .filter(levenshtein("text_a", "text_b", 1) == 1)
        .select("text_a", "text_b")
    )
