"""Materialize intermediate tables in the cluster's shared scratch directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, support column pruning and give Spark accurate size statistics for broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchmart.session import default_settings
from matchmart.sources.files import hadoop_path

# Let AQE coalesce cached DataFrames. Otherwise they are written as one file per shuffle partition.
_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="matchmart-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _get_local_root()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def scratch_dir(spark: SparkSession, label: str, parent_dir: str | None = None) -> str:
    """Return a unique scratch directory path, under the shared root by default."""
    directory = (
        f"{parent_dir or get_shared_root(spark)}/matchmart-{label}-{uuid.uuid4().hex}"
    )
    tracked_dirs = _scoped_scratch_dirs.get()
    if tracked_dirs is not None:
        tracked_dirs.append(directory)
    return directory


@contextmanager
def scratch_scope(
    spark: SparkSession, *, keep_on_failure: bool = True
) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block.

    DataFrames built inside the block must not be used afterwards. By default, the directories
    are retained on failure so that the job can be debugged or resumed.
    """
    tracked_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(tracked_dirs)
    try:
        yield
    except BaseException:
        if keep_on_failure:
            tracked_dirs.clear()
        raise
    finally:
        _scoped_scratch_dirs.reset(token)
        for directory in tracked_dirs:
            file_system, path = hadoop_path(spark, directory)
            file_system.delete(path, True)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation."""
    return _write_and_reload(rows, scratch_dir(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _COALESCE_PARTITIONS_CONF):
        rows.persist()
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected by the first action on the returned DataFrame."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` on ``rows`` and collect aggregate metrics during the write."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each state derives from the previous one.

    Writes alternate between two directories, so storage doesn't grow with the iteration count.
    """

    def __init__(self, spark: SparkSession):
        self._folders = cycle(
            [scratch_dir(spark, "state"), scratch_dir(spark, "state")]
        )

    def advance(
        self, state: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state`` and collect metrics, like :func:`materialize_with_metrics`.

        This overwrites the checkpoint from two calls earlier, invalidating its DataFrame.
        """
        state, observation = observe_metrics(state, **metrics)
        return _write_and_reload(state, next(self._folders)), observation.get
