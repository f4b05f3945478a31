"""Test that all writers share one model and that small updates stay cheap at any model size."""

import pytest

from matchmart import open_model
from matchmart.plans import apply_feed, merge, rebuild, upkeep
from matchmart.quality.integrity import validate_constraints
from matchmart.reports.jobs import report_top_scorers
from matchmart.schema import FEED_SCHEMA, RAW_SCHEMA
from matchmart.streaming import (
    corrections,
    jobs,
    match_inserts,
    match_load,
    team_totals,
)
from matchmart.streaming.runner import read_parquet_stream
from tests.samples import match, make_message, make_raw_row
from tests.support import (
    write_to_inbox,
    make_df,
    read_records,
    collect_rows,
    measure_row_metrics,
    write_tables,
)

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


@pytest.mark.parametrize("stream_first", [False, True])
def test_matches_from_all_writers_remain_visible(spark, tmp_path, stream_first):
    model_dir = str(tmp_path / "model")
    initial_rows = [make_raw_row(1), make_raw_row(2)]
    if stream_first:
        jobs.watch_raw_rows(
            spark, write_to_inbox(tmp_path, initial_rows, RAW_SCHEMA), model_dir
        )
    else:
        rebuild.rebuild_model(make_df(spark, initial_rows, RAW_SCHEMA), model_dir)
    feed = [make_message(1, match(4)), make_message(2, match(1, score=(5, 0)))]
    write_tables(
        tmp_path / "model",
        raw_matches=[make_raw_row(2), make_raw_row(3)],
        match_feed=feed,
    )
    merge.merge_export_into_model(spark, model_dir, model_dir)
    apply_feed.insert_new_matches(spark, model_dir, model_dir)
    apply_feed.upsert_match_corrections(spark, model_dir, model_dir)
    late_rows = [make_raw_row(0, match_id="1", home_goals="9"), make_raw_row(5)]
    jobs.watch_raw_rows(
        spark, write_to_inbox(tmp_path, late_rows, RAW_SCHEMA), model_dir
    )

    expected = [(1, 5), (2, 1), (3, 1), (4, 1), (5, 1)]
    model = open_model(spark, model_dir)
    validate_constraints(model)
    assert (
        sorted(collect_rows(model.matches.select("match_id", "home_goals"))) == expected
    )
    assert collect_rows(report_top_scorers(spark, model_dir)) == [
        ("Avalon", 9),
        ("Borea", 0),
    ]
    upkeep.compact_tables(spark, model_dir)
    compacted_rows = read_records(model_dir, "fact_match")
    assert [(row["match_id"], row["home_goals"]) for row in compacted_rows] == expected


def make_sized_model(folder, size):
    """Write a model as Parquet directories, with ``size`` rows in each table that can grow."""
    ids = range(1, size + 1)
    write_tables(
        folder,
        stored_matches=[match(i) for i in ids],
        stored_editions=[(1, 2002)],
        stored_stages=[(1, "Final")],
        stored_cities=[(i, f"City {i}") for i in ids],
        stored_stadiums=[(i, "Arena", i) for i in ids],
        stored_teams=[(i, f"Team {i}", None) for i in ids],
        stored_officials=[(i, f"Official {i}", None) for i in ids],
    )
    for table_path in list(folder.glob("*.parquet")):
        part_file = table_path.rename(folder / "part.parquet")
        table_path.mkdir()
        part_file.rename(table_path / part_file.name)
    return str(folder)


def make_match_messages(match_ids, score=(1, 0)):
    return [
        make_message(abs(i) + score[0], match(i, abs(i), 2, score)) for i in match_ids
    ]


def load_batch(spark, folder, size):
    rows = [
        make_raw_row(i, city_name=f"City {i}", home_team_name="Team 3") for i in (-1, 5)
    ]
    model_dir = make_sized_model(folder, size)
    raw_df = read_parquet_stream(
        spark, write_to_inbox(folder, rows, RAW_SCHEMA), RAW_SCHEMA
    )
    return lambda: match_load.start_match_load(raw_df, model_dir, AVAILABLE_NOW_TRIGGER)


def insert_batch(spark, folder, size):
    model = open_model(spark, make_sized_model(folder, size))
    feed_df = read_parquet_stream(
        spark,
        write_to_inbox(folder, make_match_messages([-1, 5]), FEED_SCHEMA),
        FEED_SCHEMA,
    )
    return lambda: match_inserts.start_match_inserts(
        feed_df, model, str(folder / "out"), AVAILABLE_NOW_TRIGGER
    )


def correction_batch(spark, folder, size):
    model_dir = make_sized_model(folder, size)
    feed_df = read_parquet_stream(
        spark,
        write_to_inbox(folder, make_match_messages([-1, 5]), FEED_SCHEMA),
        FEED_SCHEMA,
    )
    return lambda: corrections.start_corrections(
        feed_df, model_dir, AVAILABLE_NOW_TRIGGER
    )


def totals_batch(spark, folder, size):
    inbox = write_to_inbox(folder, make_match_messages(range(1, size + 1)), FEED_SCHEMA)
    jobs.watch_team_totals(spark, inbox, str(folder))
    feed_df = read_parquet_stream(
        spark,
        write_to_inbox(folder, make_match_messages([-1, 5], (3, 3)), FEED_SCHEMA),
        FEED_SCHEMA,
    )
    return lambda: team_totals.start_team_totals(
        feed_df, str(folder), AVAILABLE_NOW_TRIGGER
    )


@pytest.mark.parametrize(
    "prepare", [load_batch, insert_batch, correction_batch, totals_batch]
)
def test_micro_batch_cost_is_independent_of_model_size(
    spark, tmp_path, as_if_large, prepare
):
    def measure_batch(model_size):
        start_query = prepare(spark, tmp_path / str(model_size), model_size)
        return measure_row_metrics(spark, lambda: start_query().awaitTermination())

    small_metrics = measure_batch(10)
    large_metrics = measure_batch(5000)
    # New dimension members get different IDs in each model, so they may land in different partitions.
    assert (
        large_metrics == pytest.approx(small_metrics, abs=10)
        and small_metrics["written"] > 0
    )
