import random
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from matchmart.operators.bloom import prefilter_by_keys, anti_join_keys
from matchmart.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from matchmart.operators.keys import number_rows
from matchmart.operators.lookup import PIECE, join_lookup
from matchmart.operators.rows import (
    get_rows_to_insert,
    first_per_key,
    top_k_in_two_levels,
    top_k_resolved,
)
from matchmart.operators.running import (
    with_quantile_buckets,
    with_preceding_aggregates,
    with_trailing_sums,
)
from matchmart.operators.similarity import find_one_edit_pairs
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    get_executed_plan,
    collect_rows,
)

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id % 500 END AS key"
    return spark.range(ROWS, numPartitions=32).selectExpr(
        "id", key_expr, "hash(id) % 50 AS amount"
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(collect_rows(join_lookup(skewed, lookup_df, "key", how)), expected)


def test_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) >= ROWS / 3
    assert max_partition_size(join_lookup(skewed, lookup_df, "key", "left")) < ROWS / 6


def test_lookup_uses_broadcast_join_for_small_table(spark, skewed):
    plan = get_executed_plan(join_lookup(skewed, spark.range(300).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and PIECE not in plan


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    names = [
        f"{letter}{number}" for letter in "Zaé\ufb01\U0001f3c6" for number in range(200)
    ]
    unsorted_df = make_df_from_columns(
        spark, name=random.Random(1).sample(names, len(names))
    )
    numbered_df = number_rows(unsorted_df, ["name"], "id", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(collect_rows(numbered_df), enumerate(sorted(names), 2**40 + 1))


def test_first_per_key_prunes_before_shuffle(skewed):
    plan_lines = get_executed_plan(first_per_key(skewed, ["key"], ["id"])).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_insert_skips_existing_keys_and_keeps_first_duplicate(spark):
    incoming_df = make_df_from_columns(spark, key=[1, 2, 2, 3], place=[1, 9, 4, 5])
    existing_df = make_df_from_columns(spark, key=[1], place=[7])
    inserts_df = get_rows_to_insert(incoming_df, existing_df, ["key"], ["place"])
    assert sorted(collect_rows(inserts_df)) == [(2, 4), (3, 5)]
    assert get_rows_to_insert(
        incoming_df, existing_df.union(inserts_df), ["key"], ["place"]
    ).isEmpty()


@pytest.mark.parametrize(
    "lowest, expected", [(0, [0, 1]), (1001, [1001, 1002]), (4999, [4999])]
)
def test_top_k_is_exact_when_candidates_are_filtered_out(spark, lowest, expected):
    top_df = top_k_resolved(
        spark.range(5000), lambda df: df.filter(f"id >= {lowest}"), ["id"], 2
    )
    assert [row.id for row in top_df.collect()] == expected


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, id, id * 1000000000000) AS value")
    buckets = with_quantile_buckets(df, "value", "band", 4).groupBy("band")
    bucket_stats = (
        buckets.agg(F.min("value"), F.max("value"), F.count("*"))
        .orderBy("band")
        .collect()
    )
    assert all(
        lower[2] < upper[1] for lower, upper in zip(bucket_stats, bucket_stats[1:])
    )
    assert [size for *_, size in bucket_stats] == pytest.approx([1000] * 4, abs=200)


@pytest.mark.parametrize("group", [["key"], []])
def test_preceding_aggregates_match_standard_window(skewed, group):
    df, amount = skewed.dropna(), col("amount")
    window = (
        Window.partitionBy(*group)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "id", coalesce(F.sum(amount).over(window), lit(0)), F.max(amount).over(window)
    )
    actual_df = with_preceding_aggregates(
        with_quantile_buckets(df, "id", "band"),
        group,
        ["band"],
        ["id"],
        {"total": amount},
        {"peak": amount},
    )
    assert_same_rows(
        collect_rows(actual_df.select("id", "total", "peak")), collect_rows(expected_df)
    )


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_trailing_sums_span_block_boundaries(spark, block_rows):
    df = spark.range(200).selectExpr("id", "id % 2 AS key", "id div 2 AS position")
    sums_df = with_trailing_sums(
        df, ["key"], "position", 5, {"recent": col("id")}, block_rows
    )
    expected = [
        (row_id, sum(range(row_id % 2, row_id, 2)[-5:])) for row_id in range(200)
    ]
    assert_same_rows(collect_rows(sums_df.select("id", "recent")), expected)


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_finds_each_one_edit_pair_exactly_once(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé\U0001f3c6", repeat=length)
    ]
    texts += ["x" * 3000, "x" * 2999, "x" * 2999 + "y"]
    actual = collect_rows(
        find_one_edit_pairs(make_df_from_columns(spark, text=texts), "text")
    )
    expected = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert_same_rows(map(sorted, actual), map(sorted, expected))


def test_constraint_checks_treat_null_as_unknown(spark):
    child_df = make_df_from_columns(spark, parent_id=[1, 9, 9, None, None])
    parent_df = make_df_from_columns(spark, id=[1])
    assert collect_rows(find_duplicate_keys(child_df, ["parent_id"])) == [(9, 2)]
    assert collect_rows(count_nulls(child_df, ["parent_id"])) == [("parent_id", 5, 2)]
    assert collect_rows(find_orphan_keys(child_df, ["parent_id"], parent_df, "id")) == [
        ("parent_id", 9, 2)
    ]


def test_two_level_top_k_matches_order_by_limit(spark):
    df = spark.range(0, ROWS, 1, 9).selectExpr("id", "hash(id) % 50 AS value")
    order_by = [desc("value"), "id"]
    assert collect_rows(top_k_in_two_levels(df, order_by, 70)) == collect_rows(
        df.orderBy(*order_by).limit(70)
    )


@pytest.mark.parametrize("count", [0, 5, 1000])
def test_prefilter_has_few_false_positives_and_anti_join_is_exact(
    spark, as_if_large, count
):
    df = spark.range(ROWS).selectExpr("nullif(id, 1) AS id", "-id AS other")
    keys_df = spark.range(0, 3 * count, 3)
    target_ids = set(range(0, 3 * count, 3))
    candidate_ids = {row.id for row in prefilter_by_keys(df, keys_df, ["id"]).collect()}
    assert target_ids <= candidate_ids and len(candidate_ids) <= count + 3
    unmatched_rows = [row for row in collect_rows(df) if row[0] not in target_ids]
    assert_same_rows(collect_rows(anti_join_keys(df, keys_df, ["id"])), unmatched_rows)
