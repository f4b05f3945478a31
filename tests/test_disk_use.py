"""Test shuffle volume, write volume and partition sizes of jobs that process the full model."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from matchmart import open_model, session
from matchmart.load.dimensions import offered_officials, offered_teams
from matchmart.load.jobs import flatten_match_model
from matchmart.load.normalize import normalize
from matchmart.plans.merge import merge_export_into_model
from matchmart.schema import ROLES
from matchmart.sources import upsert
from matchmart.sources.tables import read_raw, replace_table
from matchmart.streaming.match_load import _filter_new_or_earlier_matches
from matchmart.views import denormalize_scores
from tests.samples import match, make_raw_row
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    measure_row_metrics,
    write_tables,
)

MATCH_COUNT = 2000
NUMBERS = range(1, MATCH_COUNT + 1)


def test_dimension_lookup_shuffles_each_name_at_most_twice(
    spark, tmp_path, as_if_large
):
    raw_rows = [make_raw_row(i, referee=f"REF {i} (AAA)") for i in NUMBERS]
    matches_df = normalize(
        read_raw(spark, write_tables(tmp_path, raw_matches=raw_rows))
    ).matches
    # Two shuffles for the name lookup, plus one each for the match and the dimension member.
    assert (
        measure_row_metrics(spark, matches_df.collect)["shuffled"] < 4.5 * MATCH_COUNT
    )


def test_high_cardinality_dimension_is_not_broadcast_despite_small_files(
    spark, tmp_path, monkeypatch
):
    raw_rows = [make_raw_row(i, referee=f"REF {i} (AAA)") for i in NUMBERS]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_matches=raw_rows))
    expected = sorted(normalize(raw_df).matches.collect())
    monkeypatch.setattr(session, "ROWS_PER_TASK", MATCH_COUNT // 2)
    matches_df = normalize(raw_df).matches
    assert not re.search(
        r"BroadcastHashJoin \[(referee|table)", get_executed_plan(matches_df)
    )
    assert sorted(matches_df.collect()) == expected


def test_scores_join_both_team_names_in_one_shuffle(spark, tmp_path, as_if_large):
    folder = write_tables(
        tmp_path,
        stored_matches=[match(i, 1, 2 + i % 2, (3, 1)) for i in NUMBERS],
        stored_editions=[(1, 2002)],
        stored_teams=[(1, "Avalon", None), (2, "Borea", None)],
    )
    scores_df = denormalize_scores(open_model(spark, folder))
    assert measure_row_metrics(spark, scores_df.collect)["shuffled"] < 1.5 * MATCH_COUNT
    expected = [(i, 2002, "Avalon", None if i % 2 else "Borea", 3, 1) for i in NUMBERS]
    assert_same_rows(collect_rows(scores_df), expected)


def test_compaction_sorts_in_bounded_partitions(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(upsert, "SORTED_ROWS_PER_TASK", 200, raising=False)
    df = spark.range(MATCH_COUNT)
    table = upsert.KeyedTable(
        spark, str(tmp_path / "ids"), df.schema, ["id"]
    ).for_writing()
    table.upsert(df)
    partition_sizes = []
    original_rewrite = upsert.KeyedTable.rewrite

    def rewrite_spy(self, sorted_df):
        partition_sizes.extend(
            collect_rows(sorted_df.groupBy(spark_partition_id()).count())
        )
        original_rewrite(self, sorted_df)

    monkeypatch.setattr(upsert.KeyedTable, "rewrite", rewrite_spy)
    table.compact()
    assert max(size for _, size in partition_sizes) < 300
    assert_same_rows(collect_rows(table.read()), collect_rows(df))


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codec(name):
        replace_table(spark.range(1, numPartitions=1), str(tmp_path / name))
        [path] = tmp_path.glob(f"{name}/*.parquet")
        return pq.read_metadata(path).row_group(0).column(0).compression

    assert write_and_get_codec("open") == "ZSTD"
    with session.default_settings(spark, {session.CODEC_SETTING: "gzip"}):
        assert write_and_get_codec("chosen") == "GZIP"


def test_merge_writes_each_new_match_once(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in", raw_matches=[make_raw_row(i) for i in NUMBERS]
    )
    model_dir = str(tmp_path / "model")
    metrics = measure_row_metrics(
        spark, lambda: merge_export_into_model(spark, folder, model_dir)
    )
    assert metrics["written"] < 1.5 * MATCH_COUNT
    assert open_model(spark, model_dir).matches.count() == MATCH_COUNT


def test_flatten_sorts_in_bounded_partitions_with_small_dimensions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    matches = [match(i * 10_000) for i in NUMBERS]
    folder = write_tables(
        tmp_path / "in", stored_matches=matches, stored_editions=[(1, 2002)]
    )
    flatten_match_model(spark, folder, str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("out/**/part-*.parquet")
    ]
    assert sum(row_counts) == MATCH_COUNT and max(row_counts) < 300


@pytest.mark.parametrize("offered", [offered_teams, offered_officials])
def test_dimension_member_is_not_shuffled_per_side_or_role(
    spark, tmp_path, as_if_large, offered
):
    columns = ["home_team_name", "away_team_name", *ROLES]
    raw_rows = [
        make_raw_row(i, **dict.fromkeys(columns, f"Name {i} (AAA)")) for i in NUMBERS
    ]
    members_df = offered(read_raw(spark, write_tables(tmp_path, raw_matches=raw_rows)))
    assert measure_row_metrics(spark, members_df.collect)["shuffled"] <= 2 * MATCH_COUNT
    assert members_df.count() == MATCH_COUNT


def test_batch_is_compared_with_existing_matches_by_id_only(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4000"})
    ids_df = spark.range(MATCH_COUNT).toDF("match_id")
    existing_df = ids_df.filter("match_id > 0").selectExpr(
        "*", "nullif(match_id, 1) AS row_no"
    )
    fact_table = upsert.KeyedTable(
        spark, str(tmp_path / "facts"), existing_df.schema, ["match_id"]
    )
    fact_table.overwrite(existing_df)
    batch_df = ids_df.selectExpr("*", "3L AS row_no", "'note' AS win_note")
    filtered_df = _filter_new_or_earlier_matches(
        replace_table(batch_df, str(tmp_path / "batch")), fact_table
    )
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)
    assert sorted(row.match_id for row in filtered_df.collect()) == [
        0,
        *range(4, MATCH_COUNT),
    ]


def test_selective_filter_returns_current_rows_without_full_shuffle(
    spark, tmp_path, as_if_large
):
    df = spark.range(MATCH_COUNT).selectExpr("id", "id < 2 AS waiting")
    table = upsert.KeyedTable(
        spark, str(tmp_path / "rows"), df.schema, ["id"]
    ).for_writing()
    table.upsert(df)
    table.upsert(spark.range(1, 3).selectExpr("id", "id = 2 AS waiting"))
    waiting_df = table.rows_where(col("waiting"))
    assert measure_row_metrics(spark, waiting_df.collect)["shuffled"] < 10
    assert_same_rows(collect_rows(waiting_df), [(0, True), (2, True)])
