import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from matchmart.llm import jobs
from matchmart.llm.sharding import RangeHistogram, KeyRange, assign_shards, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    get_executed_plan,
    read_records,
)


def min_shard_capacity(sizes, n_shards):
    """Compute the minimum shard capacity for a contiguous split, using dynamic programming."""
    min_capacities = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(n_shards - 1):
        min_capacities = [
            min(
                max(min_capacities[split], end - prefix_sums[split])
                for split in range(i + 1)
            )
            for i, end in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def assert_optimal(rows, n_shards):
    """Assert that shards are ordered by ``group``, split no group and minimize the maximum load."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    group_sizes = Counter()
    loads = Counter()
    row_counts = Counter()
    for row in rows:
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < n_shards
        group_sizes[row.group] += row.size
        loads[row.shard] += row.size
        row_counts[row.shard] += 1
    assert [row.group for row in rows] == sorted(row.group for row in rows)
    assert len({(row.group, row.shard) for row in rows}) == len(group_sizes)
    assert max(loads.values()) == min_shard_capacity(group_sizes.values(), n_shards)


def test_shard_capacities_and_boundaries_are_optimal():
    rng = random.Random(0)
    for _ in range(300):
        n_shards, sizes = rng.randint(1, 6), rng.choices(
            [0, 1, 2, 5, 9, 40], k=rng.randrange(20)
        )
        histogram = RangeHistogram(
            [KeyRange(key, key, size) for key, size in enumerate(sizes)]
        )
        capacity = histogram.smallest_capacity(n_shards)
        boundaries = [0, *histogram.cuts(capacity, n_shards), len(sizes)]
        assert boundaries == sorted(boundaries) and len(boundaries) == n_shards + 1
        loads = [
            sum(sizes[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        assert max(loads) == capacity == min_shard_capacity(sizes, n_shards)


def test_oversized_group_leaves_no_shard_empty():
    sizes = [1] * 50 + [60] + [1] * 70
    histogram = RangeHistogram(
        [KeyRange(key, key, size) for key, size in enumerate(sizes)]
    )
    assert len({0, *histogram.cuts(histogram.smallest_capacity(8), 8), len(sizes)}) == 9


@pytest.mark.parametrize("hot_rows, summary_bits", [(0, 3), (150, 3), (0, 14)])
def test_coarse_histograms_are_refined_to_exact_optimum(
    spark, as_if_large, hot_rows, summary_bits
):
    rng = random.Random(hot_rows)
    groups = [
        -(2**63),
        2**63 - 1,
        *[5] * hot_rows,
        *(rng.getrandbits(62) for _ in range(300)),
    ]
    sizes = [int(rng.paretovariate(1.5) * 10) for _ in groups]
    docs = make_df_from_columns(
        spark, doc_id=range(len(groups)), group=groups, weight=sizes
    )
    sharded_df = assign_shards(
        docs, 7, col("group"), col("weight"), ["group"], summary_bits
    )
    assert_optimal(sharded_df.collect(), 7)


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_get_unique_slots_and_are_written_in_order(
    spark, tmp_path, shards
):
    group = crc32("text")
    size = octet_length("text")
    passthrough_columns = ["text", coalesce(group, lit(-1)).alias("group")]
    sharded_df = assign_shards(
        make_documents_df(spark, make_edge_case_rows()),
        shards,
        group,
        size,
        passthrough_columns,
    )
    rows = sharded_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], make_edge_case_rows())
    assert_optimal(rows, shards)

    write_shards(sharded_df, str(tmp_path / "shards"))
    first_shard_rows = sorted((row.slot, row.text) for row in rows if row.shard == 0)
    written_rows = pq.read_table(tmp_path / "shards/shard=0").to_pylist()
    assert [(row["slot"], row["text"]) for row in written_rows] == first_shard_rows


def test_job_balances_bytes_using_only_built_in_expressions(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(data_dir, "documents")
    }
    result = jobs.shard_assignments(spark, data_dir)
    rows, loads = result.collect(), Counter()
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        ],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    for row in rows:
        loads[row.shard] += row.size
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) < 1.05 * loads.total() / 16
    )
