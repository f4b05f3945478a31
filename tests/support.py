"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from matchmart.model import Model
from matchmart.schema import FEED_SCHEMA, NAME_PAIRS_SCHEMA, RAW_SCHEMA, TABLES

SCHEMAS = {
    "raw_matches": RAW_SCHEMA,
    "match_feed": FEED_SCHEMA,
    "team_name_pairs": NAME_PAIRS_SCHEMA,
    **{table.stored_name: table.schema for table in TABLES},
}

# Force large-data query plans on small tables: no broadcast joins, multiple shuffle partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def get_folder_from_env(env_var, description):
    if env_var not in os.environ:
        pytest.fail(
            f"Set {env_var} to the folder that holds {description}.", pytrace=False
        )
    return os.environ[env_var]


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing columns are filled with nulls."""
    arrow_schema = pa.schema(
        (field.name, to_arrow_type(field.dataType)) for field in schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_model(spark, **tables):
    """Build a model from row lists named ``matches``, ``teams``, etc. Omitted tables are empty."""
    return Model(
        lambda table: make_df(
            spark,
            tables.get(table.stored_name.removeprefix("stored_"), []),
            table.schema,
        )
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def backdate(path: Path, months: int) -> None:
    timestamp = datetime.now().timestamp() - months * 31 * 24 * 3600
    os.utime(path, (timestamp, timestamp))


def write_to_inbox(folder: Path, rows, schema) -> str:
    """Write rows to a new file in ``folder/inbox``, backdated to a month before the previous file."""
    inbox = folder / "inbox"
    inbox.mkdir(parents=True, exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    pq.write_table(make_arrow_table(rows, schema), inbox / f"{file_index}.parquet")
    backdate(inbox / f"{file_index}.parquet", months=file_index)
    return str(inbox)


def read_records(folder, table_name):
    """Read a Parquet table as a list of dicts, without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, query):
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _normalize_cell(cell):
    """Normalize a value for comparison: float sums vary slightly with order, and NaN != NaN."""
    if isinstance(cell, float):
        return "NaN" if math.isnan(cell) else float(f"{cell:.12g}")
    return cell.timestamp() if isinstance(cell, datetime) else cell


def _normalize_row(row):
    return tuple(map(_normalize_cell, row))


def assert_same_rows(actual, expected, ordered=False):
    actual = list(map(_normalize_row, actual))
    expected = list(map(_normalize_row, expected))
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:5]}, missing {list(missing)[:5]}"
    assert not ordered or actual == expected, f"{actual} is not in the order {expected}"


def assert_matches_sql(df, folder, query, ordered=False):
    columns, expected = run_sql(folder, query)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert_same_rows(collect_rows(df), expected, ordered)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _capture_stages(spark, action) -> list:
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        iterator = stages_newest_first.iterator()
        while iterator.hasNext():
            yield iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages()))


def count_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of input rows Spark read."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def measure_row_metrics(spark, action) -> dict[str, int]:
    """Run ``action`` and return its ``shuffled`` and ``written`` row counts."""
    stages = _capture_stages(spark, action)
    return {
        "shuffled": sum(stage.shuffleWriteRecords() for stage in stages),
        "written": sum(stage.outputRecords() for stage in stages),
    }
