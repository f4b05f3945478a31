"""Read and write a complete model in a directory.

The seven tables can't be overwritten atomically, so directories written by this library contain
a status file. It records whether the last write finished, and reads are rejected until it has.
A directory without one holds a model from earlier loads, which uses the ``stored_`` table names.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from matchmart.model import Model
from matchmart.schema import DIMENSIONS, MATCHES, TABLES, Table
from matchmart.scratch import scratch_dir
from matchmart.session import map_concurrently
from matchmart.sources import files
from matchmart.sources.tables import (
    conform_to_schema,
    read_table,
    replace_table,
    table_path,
    get_or_create_working_copy,
)
from matchmart.sources.upsert import KeyedTable

STATUS_FILE = "_model_status.json"


class UnfinishedModelError(RuntimeError):
    """Raised when opening a model whose last write did not finish."""


@dataclass(frozen=True)
class WriteStatus:
    """Status of the last model write.

    An unfinished write records its ``run_id`` once the dimensions are written. ``staged`` then
    names the staging subdirectory that holds all of the run's matches, if there is one.
    """

    finished: bool
    stored_names: bool = False
    run_id: str | None = None
    staged: str | None = None


def read_status(spark: SparkSession, model_dir: str) -> WriteStatus | None:
    text = files.read_text(spark, f"{model_dir}/{STATUS_FILE}")
    if text is None:
        return None
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError:
        # A corrupt status file can only come from an interrupted write.
        return WriteStatus(finished=False)
    stored_names = parsed.get("stored_names", False)
    return WriteStatus(
        parsed["finished"], stored_names, parsed.get("run_id"), parsed.get("staged")
    )


def write_status(spark: SparkSession, model_dir: str, status: WriteStatus) -> None:
    files.write_text(spark, f"{model_dir}/{STATUS_FILE}", json.dumps(asdict(status)))


def _open_tables(
    spark: SparkSession, model_dir: str, stored_names: bool
) -> dict[Table, KeyedTable]:
    names = {
        table: table.stored_name if stored_names else table.name for table in TABLES
    }
    return {
        table: KeyedTable(spark, table_path(model_dir, name), table.schema, [table.key])
        for table, name in names.items()
    }


def _uses_stored_names(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains ``stored_`` tables that a write would replace."""
    return any(
        files.exists(spark, table_path(model_dir, table.stored_name))
        for table in TABLES
    )


def open_model_tables(spark: SparkSession, model_dir: str) -> dict[Table, KeyedTable]:
    """Return the model's table handles, which all writers use.

    Raises :class:`UnfinishedModelError` if the last write did not finish.
    """
    status = read_status(spark, model_dir) or WriteStatus(
        finished=True, stored_names=True
    )
    if not status.finished:
        raise UnfinishedModelError(
            f"The model in {model_dir} is unfinished. Run its load again."
        )
    return _open_tables(spark, model_dir, status.stored_names)


def read_model(tables: Mapping[Table, KeyedTable]) -> Model:
    return Model(lambda table: tables[table].read())


def open_model(spark: SparkSession, model_dir: str) -> Model:
    """Read the model in a directory using its declared schemas."""
    return read_model(open_model_tables(spark, model_dir))


def get_or_create_working_tables(
    source_model: Model, model_dir: str, required_tables: Sequence[Table] = TABLES
) -> dict[Table, KeyedTable]:
    """Open the required tables for writing, copying any missing ones from ``source_model``."""
    spark = source_model[required_tables[0]].sparkSession
    tables = open_model_tables(spark, model_dir)

    def prepare_table(table: Table) -> KeyedTable:
        get_or_create_working_copy(source_model[table], tables[table].path)
        return tables[table].for_writing()

    return map_concurrently(spark, prepare_table, required_tables)


def get_or_create_model_tables(
    spark: SparkSession, model_dir: str
) -> dict[Table, KeyedTable]:
    """Open the model's tables for writing, initializing an empty model if none exists."""
    if read_status(spark, model_dir) is None and not _uses_stored_names(
        spark, model_dir
    ):
        write_status(spark, model_dir, WriteStatus(finished=True))
    tables = open_model_tables(spark, model_dir)
    return map_concurrently(spark, lambda table: tables[table].for_writing(), TABLES)


def stage_matches(matches: DataFrame, model_dir: str) -> str:
    """Write the new model's matches to a staging subdirectory and return its name."""
    staging_dir = scratch_dir(matches.sparkSession, "matches", model_dir)
    replace_table(conform_to_schema(matches, MATCHES), staging_dir)
    return posixpath.basename(staging_dir)


def write_dimensions(
    model: Model,
    model_dir: str,
    run_id: str | None = None,
    staging_dir_name: str | None = None,
) -> None:
    """Mark the model as unfinished and overwrite its dimensions, keeping existing table names."""
    spark = model.teams.sparkSession
    status = WriteStatus(
        finished=False, stored_names=_uses_stored_names(spark, model_dir)
    )
    tables = _open_tables(spark, model_dir, status.stored_names)
    write_status(spark, model_dir, status)
    map_concurrently(
        spark,
        lambda table: tables[table].overwrite(conform_to_schema(model[table], table)),
        DIMENSIONS,
    )
    write_status(
        spark, model_dir, replace(status, run_id=run_id, staged=staging_dir_name)
    )


def recover_run_dimensions(
    spark: SparkSession, model_dir: str, run_id: str | None
) -> Model | None:
    """Return the dimensions from an interrupted run, or None if it didn't finish writing them."""
    status = read_status(spark, model_dir)
    if run_id is None or status is None or status.run_id != run_id:
        return None
    return read_model(_open_tables(spark, model_dir, status.stored_names))


def _find_staging_folder(spark: SparkSession, model_dir: str) -> str | None:
    name = read_status(spark, model_dir).staged
    return (
        f"{model_dir}/{name}"
        if name and files.exists(spark, f"{model_dir}/{name}")
        else None
    )


def read_staged_matches(spark: SparkSession, model_dir: str) -> DataFrame | None:
    """Return the matches for an unfinished model's dimensions, or None if they aren't staged."""
    staging_dir = _find_staging_folder(spark, model_dir)
    return read_table(spark, staging_dir, MATCHES.schema) if staging_dir else None


def write_matches(matches: DataFrame, model_dir: str) -> Model:
    """Write the fact table after :func:`write_dimensions` and return the finished model.

    If the matches are staged, their files are moved into the table instead of being rewritten.
    """
    spark = matches.sparkSession
    conformed = conform_to_schema(matches, MATCHES)
    status = read_status(spark, model_dir)
    table = _open_tables(spark, model_dir, status.stored_names)[MATCHES]
    if staging_dir := _find_staging_folder(spark, model_dir):
        # An interrupted move leaves the staged data incomplete, so stop a restart from reusing it.
        write_status(spark, model_dir, replace(status, staged=None))
        table.overwrite(conformed.limit(0))
        files.move_like(spark, staging_dir, "*.parquet", table.path)
    else:
        table.overwrite(conformed)
    write_status(
        spark, model_dir, WriteStatus(finished=True, stored_names=status.stored_names)
    )
    return open_model(spark, model_dir)


def write_model(model: Model, model_dir: str) -> Model:
    """Overwrite all seven tables, dimensions first, and return the written model."""
    write_dimensions(model, model_dir)
    return write_matches(model.matches, model_dir)


def register_views(model: Model) -> None:
    """Register each table as a temporary view under both its ``name`` and ``stored_name``."""
    for table in TABLES:
        model[table].createOrReplaceTempView(table.name)
        model[table].createOrReplaceTempView(table.stored_name)
