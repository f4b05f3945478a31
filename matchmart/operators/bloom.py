"""Bloom filters for prefiltering a large table by join key without shuffling it.

The filter is a table of at most ``2**WORD_BITS`` 64-bit words regardless of the number of keys, so
it can always be broadcast. It has no false negatives. The false positive rate stays below 0.1% for
up to a million keys and rises as the filter saturates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from matchmart.operators.lookup import fits_broadcast

WORD_BITS = 20
BITS_PER_KEY = 4
# Up to this many keys are pushed down as an IN filter instead, to skip files and row groups.
MAX_LISTED_KEYS = 200


def _word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    hashed = xxhash64(*key)
    offsets = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return shiftrightunsigned(hashed, 64 - WORD_BITS), mask


def add_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag that is true for every row whose key is in ``keys_df``, and for false positives.

    The key columns must have the same types on both sides.
    """
    word_index, mask = _word_and_mask(key)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(output_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus any false positives."""
    return (
        add_bloom_flag(df, keys_df, key, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of ``table`` that match an equi-join with ``keys_df``.

    The cost of joining a batch to the result scales with the batch size, not the table size.
    ``keys_df`` may be evaluated twice, so it should be cheap to compute.
    """
    if fits_broadcast(table):
        return table
    key_rows = keys_df.select(*key).take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return apply_bloom_filter(table, keys_df, key)
    predicates = (
        col(name).isin(list({row[name] for row in key_rows} - {None})) for name in key
    )
    return table.filter(reduce(and_, predicates))


def anti_join_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join ``table`` against ``keys_df``, shuffling only the rows that may match."""
    keys_df = keys_df.select(*key)
    if fits_broadcast(keys_df):
        return table.join(keys_df, list(key), "left_anti").select(*table.columns)
    flagged = add_bloom_flag(table, keys_df, key, "_possible")
    false_positives = flagged.filter("_possible").join(keys_df, list(key), "left_anti")
    return (
        flagged.filter("NOT _possible").unionByName(false_positives).drop("_possible")
    )
