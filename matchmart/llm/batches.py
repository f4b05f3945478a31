"""Run Arrow kernels over text in size-limited batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from matchmart.scratch import get_shared_root
from matchmart.sources import files

# Kernels need a few dozen bytes per word, so the batch size bounds worker memory usage.
BATCH_BYTES = 4 * 2**20
ARROW_MAX_BATCH_BYTES = 7 * 2**20
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = f"{get_shared_root(spark)}/matchmart-code-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package and cap the Arrow batch size, unless the session already sets it.

    By default a text batch can reach 64 MB, and the executor and its worker each hold two copies.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, ARROW_MAX_BATCH_BYTES)


def text_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous data buffer and its zero-based offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array without copying ``data``; the inverse of :func:`text_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def balanced_slices(
    values: pa.Array, offsets: np.ndarray, limit: int
) -> Iterator[pa.Array]:
    """Split values into slices of similar size, each exceeding ``limit`` by at most one value."""
    total_size = int(offsets[-1] - offsets[0])
    target_offsets = np.linspace(
        offsets[0], offsets[-1], -(-total_size // limit), endpoint=False
    )
    boundaries = np.unique([0, *np.searchsorted(offsets, target_offsets), len(values)])
    return (values[start:end] for start, end in pairwise(boundaries))


def balanced_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Split texts into batches of roughly equal byte size."""
    texts = texts.cast(pa.string())
    return balanced_slices(texts, text_buffers(texts)[1], batch_bytes)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that takes non-null texts and returns one value each."""
    prepare_workers(spark)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, balanced_batches(texts, batch_bytes))

    return arrow_udf(apply_kernel, result_type)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the workers and run a kernel from this package with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def map_text_partitions(
    docs: DataFrame,
    kernel: Callable[[Iterator[pa.StringArray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition's iterator of text batches."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return kernel(
            texts for batch in batches for texts in balanced_batches(batch["text"])
        )

    return map_batches(docs.select(text_or_empty().alias("text")), apply_kernel, schema)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists by ``parent_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )
