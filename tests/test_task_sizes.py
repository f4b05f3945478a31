"""Task count grows with the data while task size stays bounded, regardless of session partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from matchmart import open_model, session
from matchmart.load.facts import flat_matches
from matchmart.quality.model_diff import diff_against_rebuild
from matchmart.sources.tables import read_raw
from tests.samples import match
from tests.support import write_tables

TASK_ROWS = 200


@pytest.fixture
def folder(tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    matches = [match(i * 10_000) for i in range(12 * TASK_ROWS)]
    return write_tables(tmp_path, stored_matches=matches)


def max_task_size(df):
    partition_sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in partition_sizes_df.collect())


def test_model_diff_has_bounded_task_size(spark, folder):
    diff_df = diff_against_rebuild(read_raw(spark, folder), open_model(spark, folder))
    assert max_task_size(diff_df) < 1.5 * TASK_ROWS


def test_flat_matches_has_bounded_task_size(spark, folder):
    assert max_task_size(flat_matches(open_model(spark, folder))) < 1.5 * TASK_ROWS
