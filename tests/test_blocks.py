"""Test that block-partitioned operations return the same results as regular joins."""

import pytest
from pyspark.sql.functions import col, size

from matchmart.load import facts, sql
from matchmart.load.jobs import load_matches
from matchmart.operators.blocks import (
    BLOCK,
    SLOTS,
    BlockPartitioner,
    RolePlayingDimension,
    _split_into_slots,
    _slot_index,
)
from tests.samples import make_raw_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df_from_columns,
    collect_rows,
    write_tables,
)

BLOCKS = BlockPartitioner("id", 3)


@pytest.mark.parametrize("gap", [1, -(2**50)])
def test_lookup_by_role_handles_dense_and_sparse_ids(spark, as_if_large, gap):
    keys = [1, 32, -5, 7, None]
    fact_df = make_df_from_columns(
        spark, id=[gap * i for i in range(5)], a=keys, b=keys
    )
    dim_a_df = make_df_from_columns(
        spark, key=[1, 1, 32, -5], text=["x", "y", "z", "w"]
    )
    dim_b_df = make_df_from_columns(spark, key=[1, 7], text=["p", "q"])
    dimensions = [
        RolePlayingDimension(dim_a_df, ["a"]),
        RolePlayingDimension(dim_b_df, ["b"]),
    ]
    result_df = BLOCKS.lookup_by_role(BLOCKS.deal(fact_df), dimensions, fact_df)
    expected = [("y", "p"), ("z", None), ("w", None), (None, "q"), (None, None)]
    assert_same_rows(collect_rows(result_df.select("a.text", "b.text")), expected)


def test_deduplicate_and_anti_join_keep_first_rows_with_hot_key(spark, as_if_large):
    skewed_df = spark.range(500).selectExpr("least(id, 100) AS id", "id AS place")
    unmatched_df = BLOCKS.without(
        BLOCKS.deal_firsts(skewed_df, ["place"]), spark.range(98)
    )
    assert_same_rows(
        collect_rows(unmatched_df.drop(BLOCK)), [(98, 98), (99, 99), (100, 100)]
    )


def test_pair_matches_full_outer_join(spark):
    unique_df = make_df_from_columns(spark, id=[1, 2, 5000], value=["a", "b", "c"])
    other_df = make_df_from_columns(
        spark, id=[2, 2, 3, None, None], other=["v", "w", "x", "y", "z"]
    )
    partitioned_dfs = (
        BLOCKS.deal(df).select(BLOCK, *df.columns) for df in (unique_df, other_df)
    )
    assert_same_rows(
        collect_rows(BLOCKS.pair(*partitioned_dfs)),
        collect_rows(unique_df.join(other_df, "id", "full")),
    )


def test_names_stay_distinct_on_hash_collision(
    spark, tmp_path, as_if_large, monkeypatch
):
    original_hash = facts._name_code
    monkeypatch.setattr(
        facts,
        "_name_code",
        lambda names, seed: original_hash(names, seed) * min(seed, 1),
    )
    folder = write_tables(
        tmp_path, raw_matches=[make_raw_row(1), make_raw_row(2, home_team_name="Delos")]
    )
    assert_matches_sql(load_matches(spark, folder), folder, sql.LOADED_MATCHES)


def test_short_array_is_not_padded_with_empty_slots(spark):
    df = make_df_from_columns(spark, items=[[5], list(range(100))])
    assert collect_rows(
        df.select(size(_split_into_slots(col("items"), _slot_index)))
    ) == [(1,), (SLOTS,)]
