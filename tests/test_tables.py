from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from matchmart.schema import LONG, MATCHES, TEXT, optional_field, required_field
from matchmart.sources import files, upsert
from matchmart.sources.tables import (
    LayoutError,
    append_rows,
    conform_to_schema,
    replace_table,
    get_or_create_working_copy,
)
from matchmart.sources.upsert import KeyedTable, get_covering_steps
from matchmart.streaming.runner import BatchTable, upsert_idempotently
from tests.support import (
    LARGE_DATA_CONF,
    make_df_from_columns,
    collect_rows,
    measure_row_metrics,
)

COUNTERS_SCHEMA = StructType(
    [required_field("key", LONG), required_field("value", LONG)]
)


def test_conform_to_schema_matches_by_name_and_fills_defaults(spark):
    input_df = make_df_from_columns(
        spark, attendance=[12], extra=["x"], match_id=["5"], away_goals=[3]
    )
    conformed_df = conform_to_schema(input_df, MATCHES)
    assert conformed_df.schema.simpleString() == MATCHES.schema.simpleString()
    non_null_values = {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "match_id": 5,
        "home_goals": 0,
        "away_goals": 3,
        "attendance": 12.0,
    }


def test_replace_table_drops_stale_partitions_despite_dynamic_overwrite(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "table")
    replace_table(
        make_df_from_columns(spark, year=[1930, 1934], value=[1, 2]), path, "year"
    )
    written_df = replace_table(
        make_df_from_columns(spark, year=[1934, None], value=[3, 4]), path, "year"
    )
    assert set(collect_rows(written_df)) == {(1934, 3), (None, 4)}


def test_working_copy_is_reused_unless_incomplete(spark, tmp_path):
    path = str(tmp_path / "table")
    assert get_or_create_working_copy(spark.range(1), path).count() == 1
    assert get_or_create_working_copy(spark.range(2), path).count() == 1
    files.write_text(spark, f"{path}.copy", "started")
    assert get_or_create_working_copy(spark.range(3), path).count() == 3


def test_working_copy_does_not_overwrite_externally_written_table(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "table"))
    assert (
        get_or_create_working_copy(spark.range(1), str(tmp_path / "table")).count() == 5
    )


def test_rejects_mixing_partitioned_and_unpartitioned_layouts(spark, tmp_path):
    df = make_df_from_columns(spark, key=[1], value=[2])
    replace_table(df, str(tmp_path / "partitioned"), "key")
    with pytest.raises(LayoutError):
        append_rows(df, str(tmp_path / "partitioned"))
    replace_table(df, str(tmp_path / "plain"))
    with pytest.raises(LayoutError):
        BatchTable(spark, str(tmp_path / "plain"), COUNTERS_SCHEMA).write(df, 0)


@pytest.fixture
def counters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, ["key"])
    table.overwrite(make_df_from_columns(spark, key=[1, 2, 3], value=[0, 0, 0]))
    return table


def increment_counter(table):
    table.upsert(table.read().filter("key = 1").selectExpr("key", "value + 1 AS value"))


def stop(*_):
    raise InterruptedError


def test_upsert_writes_only_changed_rows(spark, counters):
    base_files = sorted(Path(counters.path).glob("*.parquet"))
    assert (
        measure_row_metrics(spark, lambda: increment_counter(counters))["written"] == 1
    )
    assert sorted(collect_rows(counters.read())) == [(1, 1), (2, 0), (3, 0)]
    assert sorted(Path(counters.path).glob("*.parquet")) == base_files


@pytest.mark.parametrize("large", [False, True])
def test_reads_return_latest_row_per_key(spark, counters, configure, large):
    configure(LARGE_DATA_CONF if large else {})
    counters.upsert(spark.range(3, 400).selectExpr("id AS key", "5L AS value"))
    increment_counter(counters)
    increment_counter(counters)
    counters.append(make_df_from_columns(spark, key=[-1], value=[9]))
    expected = {-1: 9, 1: 2, 2: 0} | dict.fromkeys(range(3, 400), 5)
    assert sorted(collect_rows(counters.read())) == sorted(expected.items())
    for lookup_keys in ([1, 2, 3, 777], range(300)):
        keys_df = make_df_from_columns(spark, key=lookup_keys)
        matched_rows = collect_rows(counters.rows_near(keys_df).join(keys_df, "key"))
        assert sorted(matched_rows) == [
            (key, expected[key]) for key in lookup_keys if key in expected
        ]


def test_interrupted_upsert_is_not_visible_to_readers(counters, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stop)
        increment_counter(counters)
    assert sorted(collect_rows(counters.read())) == [(1, 0), (2, 0), (3, 0)]
    increment_counter(counters)
    assert sorted(collect_rows(counters.read())) == [(1, 1), (2, 0), (3, 0)]


def test_directories_to_read_grow_logarithmically_with_upserts():
    assert get_covering_steps(0, 0) == []
    assert get_covering_steps(0, 256 + 2 * 16 + 1) == [288, 287, 271, 255]
    assert (
        max(len(get_covering_steps(0, num_steps)) for num_steps in range(16**3 + 1))
        == 3 * 15
    )


@pytest.fixture
def merging_in_pairs(monkeypatch):
    monkeypatch.setattr(upsert, "MERGED_STEPS", 2)


def test_merged_upserts_return_same_rows_from_fewer_directories(
    spark, counters, merging_in_pairs
):
    expected = dict.fromkeys([1, 2, 3], 0)
    for step, keys in enumerate([[1, 4], [1, 5], [2, 4], [5], [1, 6], [2]], start=1):
        counters.upsert(make_df_from_columns(spark, key=keys, value=[step] * len(keys)))
        expected |= dict.fromkeys(keys, step)
        current_df = counters.read()
        assert sorted(collect_rows(current_df)) == sorted(expected.items())
        assert (
            len({Path(file).parent for file in current_df.inputFiles()})
            == 1 + step.bit_count()
        )


def test_merge_preserves_other_writers_columns_and_recovers_from_interruption(
    spark, counters, merging_in_pairs, monkeypatch
):
    extended_table = counters.with_columns(optional_field("note", TEXT))
    extended_table.upsert(
        make_df_from_columns(
            spark, key=[1, 2], value=[7, 8], note=["replaced", "stays"]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stop)
        increment_counter(counters)
    assert sorted(collect_rows(extended_table.read())) == [
        (1, 7, "replaced"),
        (2, 8, "stays"),
        (3, 0, None),
    ]
    increment_counter(counters)
    assert counters.compact() == 2
    assert sorted(collect_rows(extended_table.read())) == [
        (1, 8, None),
        (2, 8, "stays"),
        (3, 0, None),
    ]


def test_batch_upsert_is_idempotent_across_compaction(spark, counters):
    updates_df = make_df_from_columns(spark, key=[1])
    for batch_id in (7, 7, 8, 8):
        upsert_idempotently(counters, updates_df, {"value": col("value") + 1}, batch_id)
        counters.compact()
    assert counters.read().filter("key = 1").first().value == 2


def test_compaction_writes_plain_parquet_with_all_rows_and_columns(
    spark, counters, tmp_path
):
    extended_table = counters.with_columns(optional_field("note", TEXT))
    extended_table.upsert(
        make_df_from_columns(spark, key=[4, 2], value=[7, 8], note=["new", "changed"])
    )
    increment_counter(counters)
    assert [counters.compact(), counters.compact()] == [2, 0]
    written_rows = [
        tuple(row.values()) for row in pq.read_table(counters.path).to_pylist()
    ]
    assert written_rows == [
        (1, 1, None),
        (2, 8, "changed"),
        (3, 0, None),
        (4, 7, "new"),
    ]
    assert [path.name for path in tmp_path.rglob("*") if path.is_dir()] == ["counters"]


def test_next_writer_completes_interrupted_compaction(counters, monkeypatch):
    def fail_during_overwrite(table, df):
        replace_table(df.limit(1), table.path)
        stop()

    increment_counter(counters)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "overwrite", fail_during_overwrite)
        counters.compact()
    assert sorted(collect_rows(counters.read())) == [(1, 1), (2, 0), (3, 0)]
    increment_counter(counters)
    assert sorted(collect_rows(counters.read())) == [(1, 2), (2, 0), (3, 0)]
