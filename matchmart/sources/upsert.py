"""Parquet tables with crash-safe upserts by key.

The files in a table's root directory are its base. An upsert leaves them untouched and writes only
the changed rows to the next numbered step directory under ``_changes``. Reads through this module
return the latest row per key (merge-on-read). Other Parquet readers see only the base until
compaction merges the changes into it.

A stream upserts on every micro-batch, so step directories would accumulate. Every 16th directory
therefore also includes the latest rows of the previous 15, every 256th those of the previous 255,
and so on. This keeps read and write amplification logarithmic in the number of steps.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, isnull, lit, rank, row_number
from pyspark.sql.types import StructField, StructType

from matchmart.operators.bloom import prefilter_by_keys, anti_join_keys
from matchmart.operators.lookup import fits_broadcast
from matchmart.operators.rows import first_per_key, union_all
from matchmart.schema import LONG, required_field
from matchmart.scratch import observe_metrics, scratch_dir, scratch_scope
from matchmart.session import get_shuffle_partitions
from matchmart.sources import files
from matchmart.sources.tables import (
    append_rows,
    read_or_empty,
    read_table,
    replace_table,
)

STEP = "step"
# Step number assigned to base rows when they are unioned with the changes.
BASE_STEP = -1
# Part of the storage layout: a table's readers and writers must use the same value.
MERGED_STEPS = 16
# Limit rows per compaction task so that the sort fits in memory.
SORTED_ROWS_PER_TASK = 1_000_000
# Commit marker: a step is visible only once its directory contains this file.
_COMMITTED = "_COMMITTED"
# A pointer to a staged copy is valid only with this suffix, which guards against partial writes.
_STAGED_MARKER = "\nstaged"


def _first_covered_step(step: int) -> int:
    """Return the first step in the contiguous range covered by the directory for ``step``."""
    span = 1
    while (step + 1) % (span * MERGED_STEPS) == 0:
        span *= MERGED_STEPS
    return step + 1 - span


def get_covering_steps(start: int, end: int) -> list[int]:
    """Return the fewest steps whose directories cover all changes in ``[start, end)``."""
    steps = []
    while end > start:
        steps.append(end - 1)
        end = _first_covered_step(end - 1)
    return steps


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def with_columns(self, *extra: StructField) -> KeyedTable:
        """Return this table with extra metadata columns, which are null in other writers' rows."""
        return replace(self, schema=StructType([*self.schema, *extra]))

    def for_writing(self) -> KeyedTable:
        """Prepare the table for writes and return it.

        Completes any pending rewrite, creates an empty table if none exists, and converts a
        single-file table to a directory.
        """
        self._finish_rewrite()
        if not files.exists(self.spark, self.path):
            self.overwrite(read_or_empty(self.spark, self.path, self.schema))
        elif files.is_file(self.spark, self.path):
            self.rewrite(self.spark.read.parquet(self.path))
        return self

    def read(self) -> DataFrame:
        """Return the current rows. Base rows are shuffled only if they may have changed."""
        base, changes = self._parts()
        if changes is None:
            return base
        # A table created by a stream has an empty base until it is compacted.
        if base.isEmpty():
            return self._latest(changes)
        return anti_join_keys(base, changes, self.key).unionByName(
            self._latest(changes)
        )

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Prefilter the current rows for a join with ``keys``. May include false positives."""
        base, changes = self._parts()
        if changes is None:
            return prefilter_by_keys(base, keys, self.key)
        versions = changes.unionByName(base.withColumn(STEP, lit(BASE_STEP)))
        return self._latest(prefilter_by_keys(versions, keys, self.key))

    def rows_where(self, condition: Column) -> DataFrame:
        """Return current rows matching ``condition``, shuffling only keys that ever matched it."""
        parts = (part for part in self._parts() if part is not None)
        keys = union_all(part.filter(condition).select(*self.key) for part in parts)
        return self.rows_near(keys).filter(condition)

    def keys_near(self, keys: DataFrame) -> DataFrame:
        """Return the stored keys found in ``keys``. May include duplicates and false positives."""
        base, changes = self._parts()
        stored_keys = union_all(
            part.select(*self.key) for part in (base, changes) if part is not None
        )
        # Building a filter from more keys than the table contains costs more than it saves.
        if fits_broadcast(stored_keys) or stored_keys.count() <= keys.count():
            return stored_keys
        return prefilter_by_keys(stored_keys, keys, self.key)

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._finish_rewrite()
        append_rows(df.select(*self.schema.names), self.path)

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or replace rows. Keys must be unique within ``df``."""
        self._finish_rewrite()
        step = self._committed_steps()
        df = df.select(*self.schema.names)
        if steps_to_merge := get_covering_steps(_first_covered_step(step), step):
            versions = self._changes_as_written(steps_to_merge).unionByName(
                df.withColumn(STEP, lit(step)), allowMissingColumns=True
            )
            df = self._latest(versions)
        step_dir = self._step_folder(step)
        df, observation = observe_metrics(df, changes=count("*"))
        replace_table(df, step_dir)
        if observation.get["changes"]:
            files.write_text(self.spark, f"{step_dir}/{_COMMITTED}", "")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the base and all changes with ``df``, which must not read from this table."""
        replace_table(df, self.path)
        if self._staged_copy():
            files.write_text(self.spark, self._note, "")

    def rewrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``, which may read from this table.

        The rows are first staged next to the table. Readers use the staged copy until the rewrite
        completes. If it is interrupted, the next writer finishes it.
        """
        with scratch_scope(self.spark):
            staging_dir = scratch_dir(
                self.spark, "rewrite", posixpath.dirname(self.path)
            )
            replace_table(df, staging_dir)
            files.write_text(
                self.spark, self._note, posixpath.basename(staging_dir) + _STAGED_MARKER
            )
            self._finish_rewrite()

    def compact(self) -> int:
        """Merge the changes into the base and return the number of steps compacted.

        Columns from all writers are preserved. The new base is sorted by key so that selective
        lookups can skip most of it. The sort also colocates the versions of each key, so superseded
        rows are dropped without a join.
        """
        self._finish_rewrite()
        if num_steps := self._committed_steps():
            step_dirs = map(self._step_folder, get_covering_steps(0, num_steps))
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            stored_rows = reader.parquet(self.path, *step_dirs)
            extra_fields = (
                field
                for field in stored_rows.schema
                if field.name not in self.schema.names
            )
            base, changes = self.with_columns(*extra_fields)._parts()
            versions = base.withColumn(STEP, lit(BASE_STEP)).unionByName(changes)
            num_tasks = math.ceil(stored_rows.count() / SORTED_ROWS_PER_TASK)
            partition_args = (
                [num_tasks, *self.key]
                if num_tasks > get_shuffle_partitions(self.spark)
                else self.key
            )
            current_rows = self._without_replaced(
                versions.repartitionByRange(*partition_args)
            )
            self.rewrite(current_rows.sortWithinPartitions(*self.key))
        return num_steps

    @property
    def _note(self) -> str:
        return f"{self.path}.rewrite"

    @property
    def _changes_folder(self) -> str:
        return f"{self.path}/_changes"

    def _staged_copy(self) -> str | None:
        pointer = files.read_text(self.spark, self._note) or ""
        staging_dir = posixpath.join(
            posixpath.dirname(self.path), pointer.removesuffix(_STAGED_MARKER)
        )
        return staging_dir if pointer.endswith(_STAGED_MARKER) else None

    def _finish_rewrite(self) -> None:
        if staging_dir := self._staged_copy():
            self.overwrite(self.spark.read.parquet(staging_dir))

    def _step_folder(self, step: int) -> str:
        return f"{self._changes_folder}/{STEP}={step}"

    def _committed_steps(self) -> int:
        """Return the number of committed upserts. Only the last step can be uncommitted."""
        num_started = files.count_glob_matches(
            self.spark, self._changes_folder, f"{STEP}=*"
        )
        if num_started and not files.exists(
            self.spark, f"{self._step_folder(num_started - 1)}/{_COMMITTED}"
        ):
            return num_started - 1
        return num_started

    def _changes_as_written(self, steps: Sequence[int]) -> DataFrame:
        """Read the given steps with their ``step`` column and the merged schema of all writers."""
        reader = self.spark.read.options(
            basePath=self._changes_folder, mergeSchema=True
        )
        changes = reader.parquet(*map(self._step_folder, steps))
        return changes.withColumn(STEP, col(STEP).cast(LONG))

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base and the changes (with a ``step`` column, or None if there are none)."""
        if staging_dir := self._staged_copy():
            return read_table(self.spark, staging_dir, self.schema), None
        base = read_table(self.spark, self.path, self.schema)
        if not (steps := get_covering_steps(0, self._committed_steps())):
            return base, None
        reader = self.spark.read.schema(
            self.with_columns(required_field(STEP, LONG)).schema
        )
        step_dirs = map(self._step_folder, steps)
        return base, reader.option("basePath", self._changes_folder).parquet(*step_dirs)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.key, [desc(STEP)]).drop(STEP)

    def _without_replaced(self, versions: DataFrame) -> DataFrame:
        """Keep the latest change per key and all unchanged base rows, matching :meth:`read`.

        Null keys never compare equal, so a base row with a null key is never superseded.
        """
        latest_first = Window.partitionBy(*self.key).orderBy(desc(STEP))
        is_unchanged = reduce(
            or_, map(isnull, self.key), rank().over(latest_first) == 1
        )
        is_current = (row_number().over(latest_first) == 1) | (
            (col(STEP) == BASE_STEP) & is_unchanged
        )
        return (
            versions.withColumn("_stays", is_current)
            .filter("_stays")
            .drop("_stays", STEP)
        )
