"""Deduplicate a corpus by selecting one surviving document per group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from matchmart.llm.batches import text_or_empty
from matchmart.operators.bloom import add_bloom_flag
from matchmart.operators.lookup import join_lookup
from matchmart.operators.rows import first_per_key
from matchmart.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]


def row_identity_columns() -> list[Column]:
    """Return columns that uniquely identify documents, even with null or duplicate ids.

    ``row_no`` is only stable once it has been materialised.
    """
    return [
        col("doc_id"),
        monotonically_increasing_id().alias("row_no"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def mark_survivors(
    members: DataFrame, group_cols: Sequence[str], keep: KeepStrategy
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to materialised rows with row identity columns.

    Exactly one row per group is kept. A null id is selected only if all ids in the group are null.
    """
    doc_id = col("doc_id")
    strategies = {
        "smallest": (F.min, doc_id.isNull()),
        "largest": (F.max, doc_id.isNotNull()),
    }
    agg_func, null_rank = strategies[keep]
    survivor = agg_func(struct(null_rank.alias("rank"), doc_id, "row_no"))
    groups = members.groupBy(*group_cols).agg(
        survivor.alias("keeper"), count("*").alias("group_size")
    )
    result_cols = {
        "keep_id": coalesce("keeper.doc_id", doc_id),
        "group_size": coalesce("group_size", lit(1)),
        "kept": coalesce("keeper.row_no", "row_no") == col("row_no"),
    }
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    return (
        join_lookup(members, duplicate_groups, group_cols, "left")
        .withColumns(result_cols)
        .drop("keeper", "row_no")
    )


def filter_survivors(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`mark_survivors`, preserving all columns.

    Only documents that may belong to a duplicate group are shuffled.
    """
    duplicate_keys = materialize(
        dedup_results.filter("group_size > 1")
        .groupBy(struct("doc_id", "text_key").alias("key"))
        .agg(F.max("kept").alias("kept"))
    )
    join_key = struct("doc_id", xxhash64(text_or_empty()).alias("text_key"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    flagged_docs = add_bloom_flag(keyed_docs, duplicate_keys, ["key"], "contested")
    # Rows with the same id and text can only differ in their other columns, so break ties on those.
    tie_breaker = col("document").dropFields("text").cast("string")
    survivors = first_per_key(
        flagged_docs.filter("contested"), ["key"], [tie_breaker]
    ).join(duplicate_keys.filter("NOT kept"), "key", "left_anti")
    return (
        flagged_docs.filter("NOT contested").unionByName(survivors).select("document.*")
    )
