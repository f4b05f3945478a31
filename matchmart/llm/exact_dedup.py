"""Exact deduplication: group by a 128-bit hash, then compare the bytes inside each group."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    unhex,
)

from matchmart.llm.batches import text_or_empty
from matchmart.llm.keepers import (
    KeepStrategy,
    mark_survivors,
    filter_survivors,
    row_identity_columns,
)
from matchmart.operators.bloom import add_bloom_flag, apply_bloom_filter
from matchmart.operators.lookup import join_lookup
from matchmart.scratch import materialize, materialize_with_metrics

HASH_COLUMN = "content_hash"
TextFunction = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


def _find_hash_collisions(hashed_df: DataFrame, keys_df: DataFrame) -> DataFrame | None:
    """Return the hashes shared by different texts, or None if there are no collisions.

    Only texts whose hash may be duplicated are shuffled, and each task deduplicates them first.
    """
    dup_hashes = keys_df.groupBy(HASH_COLUMN).count().filter("count > 1")
    texts = (
        apply_bloom_filter(hashed_df, dup_hashes, [HASH_COLUMN])
        .select(HASH_COLUMN, "content")
        .distinct()
    )
    collisions = texts.groupBy(HASH_COLUMN).count().filter("count > 1")
    collisions, metrics = materialize_with_metrics(collisions, hashes=count("*"))
    return collisions if metrics["hashes"] else None


def _with_variants(hashed_df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Add a ``variant`` id that distinguishes different texts with the same hash."""
    flagged_df = add_bloom_flag(hashed_df, collisions, [HASH_COLUMN], "suspect")
    candidates_df = flagged_df.filter("suspect")
    texts = candidates_df.select("content").distinct()
    variants = materialize(texts.withColumn("variant", monotonically_increasing_id()))
    non_colliding_df = flagged_df.filter("NOT suspect").withColumn("variant", lit(0))
    return join_lookup(candidates_df, variants, "content").unionByName(non_colliding_df)


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: TextFunction = lambda text: text,
    digests: Mapping[str, TextFunction] | None = None,
    content_hash: TextFunction = md5_bytes,
) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``content_hash``, ``text_key`` and
    one column per entry of ``digests``, computed from the normalised text. ``keep`` selects the
    smallest or largest id. Texts are compared byte for byte, so hash collisions never merge them.

    Texts are never truncated, and null and empty texts form one group. Exactly one copy of a
    duplicated row is kept, and a null id is kept only if its group has no other id. Extra columns
    are ignored, and empty input produces an empty result.
    """
    digests = digests or {}
    content = normalize(text_or_empty())
    hashed_df = docs.select(
        "doc_id",
        "text",
        content.alias("content"),
        content_hash(content).alias(HASH_COLUMN),
    )
    columns = [
        *row_identity_columns(),
        HASH_COLUMN,
        "variant",
        *(digest(col("content")).alias(name) for name, digest in digests.items()),
    ]
    keys_df = materialize(hashed_df.withColumn("variant", lit(0)).select(*columns))
    if (collisions := _find_hash_collisions(hashed_df, keys_df)) is not None:
        keys_df = materialize(_with_variants(hashed_df, collisions).select(*columns))
    return mark_survivors(keys_df, [HASH_COLUMN, "variant"], keep).select(
        "doc_id", "keep_id", "group_size", "kept", HASH_COLUMN, "text_key", *digests
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns; see :func:`find_exact_duplicates`."""
    return filter_survivors(docs, find_exact_duplicates(docs, keep))
