"""Test that matches are not shuffled once per foreign key when dimensions are too large to broadcast."""

import pytest

from matchmart.load.jobs import load_matches
from matchmart.plans.merge import merge_export_into_model
from matchmart.plans.rebuild import rebuild_match_model, rebuild_model
from matchmart.plans.upkeep import maintain_model
from matchmart.quality.jobs import normalization_losses
from matchmart.schema import FEED_SCHEMA, RAW_SCHEMA, ROLES
from matchmart.sources.tables import read_raw
from matchmart.streaming.jobs import watch_raw_rows
from tests.samples import make_raw_row
from tests.support import (
    write_to_inbox,
    read_records,
    measure_row_metrics,
    write_tables,
)

MATCH_COUNT = 3000
EXPORT = [make_raw_row(i, stage_name="Group 1") for i in range(1, MATCH_COUNT + 1)]


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "in", raw_matches=EXPORT)


@pytest.fixture
def shuffles_per_match(spark, as_if_large):
    return lambda action: measure_row_metrics(spark, action)["shuffled"] / MATCH_COUNT


def test_load_and_name_lookup_shuffle_once_each(spark, folder, shuffles_per_match):
    assert shuffles_per_match(lambda: load_matches(spark, folder).collect()) < 2.5


@pytest.fixture
def cost_of_officials(tmp_path, shuffles_per_match):
    """Return a function measuring a job's extra shuffles per match when each match has three officials."""

    def measure_shuffles(job, dir_name, overrides):
        input_dir = write_tables(
            tmp_path / dir_name, raw_matches=[row | overrides for row in EXPORT]
        )
        return shuffles_per_match(lambda: job(input_dir))

    officials = {role: f"{role} (AAA)" for role in ROLES}
    return lambda job: measure_shuffles(job, "with", officials) - measure_shuffles(
        job, "without", {}
    )


def test_foreign_keys_add_no_shuffle_to_restarted_rebuild(spark, cost_of_officials):
    def interrupt(step):
        raise InterruptedError

    def interrupt_and_restart(input_dir):
        raw_df = read_raw(spark, input_dir)
        model_dir = f"{input_dir}/model"
        with pytest.raises(InterruptedError):
            rebuild_model(raw_df, model_dir, run_id="monday", progress=interrupt)
        assert (
            rebuild_model(raw_df, model_dir, run_id="monday").matches.count()
            == MATCH_COUNT
        )

    assert cost_of_officials(interrupt_and_restart) < 0.1


def test_foreign_keys_add_no_shuffle_to_maintenance(spark, tmp_path, cost_of_officials):
    inbox = write_to_inbox(tmp_path, [], FEED_SCHEMA)

    def run_maintenance(input_dir):
        maintain_model(spark, input_dir, f"{input_dir}/model", inbox=inbox)

    assert cost_of_officials(run_maintenance) < 0.1


def test_foreign_keys_add_no_shuffle_to_normalization_loss_check(
    spark, cost_of_officials
):
    assert (
        cost_of_officials(
            lambda input_dir: normalization_losses(spark, input_dir).collect()
        )
        < 0.1
    )


def test_foreign_keys_add_no_shuffle_to_merge(spark, cost_of_officials):
    assert (
        cost_of_officials(lambda input_dir: merge_export_into_model(spark, input_dir))
        < 0.1
    )


def test_rebuild_shuffles_once_to_load_and_once_to_validate(
    spark, folder, shuffles_per_match
):
    assert (
        shuffles_per_match(lambda: rebuild_match_model(spark, folder).collect()) < 2.5
    )


def test_foreign_keys_add_no_shuffle_to_micro_batch(
    spark, tmp_path_factory, cost_of_officials
):
    def run_stream(input_dir):
        rows = read_records(input_dir, "raw_matches")
        inbox = write_to_inbox(tmp_path_factory.mktemp("stream"), rows, RAW_SCHEMA)
        watch_raw_rows(spark, inbox, f"{input_dir}/model")

    assert cost_of_officials(run_stream) < 0.1
