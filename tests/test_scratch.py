from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matchmart.scratch import materialize, scratch_scope, get_shared_root
from matchmart.session import map_concurrently


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_table_folder(materialize(spark.range(3))).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    existing_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        scratch_dirs = map_concurrently(
            spark, lambda n: get_table_folder(materialize(spark.range(n))), [1, 2]
        )
        assert all(path.exists() for path in scratch_dirs.values())
    assert existing_dir.exists() and not any(
        path.exists() for path in scratch_dirs.values()
    )


def test_scratch_scope_keeps_tables_on_failure(spark):
    with pytest.raises(KeyError), scratch_scope(spark):
        scratch_dir = get_table_folder(materialize(spark.range(3)))
        raise KeyError
    assert scratch_dir.exists()
