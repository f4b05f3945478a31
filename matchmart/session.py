"""Helpers for building a SparkSession, reading its config and running actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates several hundred classes, but the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CODEC_SETTING = "spark.sql.parquet.compression.codec"

MAX_CONCURRENT_ACTIONS = 8
# Sorting this many denormalized match rows takes about 50 MB.
ROWS_PER_TASK = 125_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. Job results don't depend on them."""
    builder = SparkSession.builder.appName("matchmart")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd for smaller files than Spark's default."""
    return spark.conf.get(CODEC_SETTING, None) or "zstd"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int:
    """Return a task count that uses the cores and limits tasks to about ``ROWS_PER_TASK`` rows."""
    spark = rows.sparkSession
    min_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(min_tasks, math.ceil(rows.count() / ROWS_PER_TASK))


def fits_in_one_task(dfs: Iterable[DataFrame]) -> bool:
    """Return whether the combined row count is at most ``ROWS_PER_TASK``."""
    rows = reduce(lambda acc, df: acc.union(df), (df.select() for df in dfs))
    return rows.count() <= ROWS_PER_TASK


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on the items concurrently, so that small jobs don't leave the cluster idle.

    Each thread inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
