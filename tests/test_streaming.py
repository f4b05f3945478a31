"""Streaming jobs produce the same results as batch jobs, even when every micro-batch fails once.

Each file is dated one month earlier than the previously delivered file to simulate a backfill.
"""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds

from matchmart import open_model
from matchmart.load.facts import NAMED_COLUMNS, with_names
from matchmart.load.sql import LOADED_MATCHES, RAW_VIEWS
from matchmart.plans.sql import FEED_CTES, MAINTAINED_SCORES, REBUILT_ROW_COUNTS
from matchmart.plans.upkeep import maintain_model
from matchmart.quality.integrity import row_counts, validate_constraints
from matchmart.schema import FEED_SCHEMA, MATCHES, RAW_SCHEMA
from matchmart.sources.store import get_or_create_working_tables
from matchmart.sources.tables import read_raw
from matchmart.streaming import (
    corrections,
    csv_inbox,
    feed_health,
    jobs,
    match_inserts,
    match_load,
    runner,
    team_totals,
)
from tests.samples import match, make_message, make_dirty_tables, make_raw_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    backdate,
    write_to_inbox,
    read_records,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job on the inbox, fail it between the batch write and Spark's commit, then restart it."""
    failed_batch_ids = set()

    def start_with_injected_failure(stream_df, process_batch, *args):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise InterruptedError

        return runner.start_batches(stream_df, process_and_fail_once, *args)

    for module in (
        corrections,
        csv_inbox,
        feed_health,
        match_inserts,
        match_load,
        team_totals,
    ):
        monkeypatch.setattr(module, "start_batches", start_with_injected_failure)

    def run_with_restart(job, **parameters):
        job_dirs = str(tmp_path / "inbox"), str(tmp_path / "out")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, *job_dirs, **parameters)
        return job(spark, *job_dirs, **parameters)

    (tmp_path / "inbox").mkdir()
    return run_with_restart


def matches_by_name(model):
    return with_names(model.matches, model, col("official_name")).select(*NAMED_COLUMNS)


def split_in_half(rows):
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, run):
    # Synthetic files with deliberately malformed lines.
    (tmp_path / "inbox/b.csv").write_text(
        'Year,MatchID\n1930,1\n\n ,2\n1934\n1938,"3\n'
    )
    run(jobs.watch_csv_exports)
    (tmp_path / "inbox/a.csv").write_text("MatchID,City,Year\n4,Alfa,1950\n")
    backdate(tmp_path / "inbox/a.csv", months=1)
    (tmp_path / "inbox/c.csv").write_text("Year,MatchID\n\n")
    counts_by_file = {
        Path(file).name: counts
        for file, *counts in collect_rows(run(jobs.watch_csv_exports))
    }
    assert counts_by_file == {"a.csv": [0, 1, 1], "b.csv": [2, 2, 1]}
    raw_df = read_raw(spark, str(tmp_path / "out")).orderBy("row_no")
    assert [row.match_id for row in raw_df.collect()] == ["1", "2", "4"]


def test_out_of_order_raw_rows_match_full_rebuild(spark, odd_dir, tmp_path, run):
    team_snapshots = []
    for rows in split_in_half(make_dirty_tables()["raw_matches"]):
        write_to_inbox(tmp_path, rows, RAW_SCHEMA)
        result_df = run(jobs.watch_raw_rows)
        team_snapshots.append(read_records(tmp_path / "out", "dim_team"))

    query = f"{RAW_VIEWS} SELECT {', '.join(result_df.columns)} FROM loaded"
    assert_matches_sql(result_df, odd_dir, query)
    assert all(team in team_snapshots[1] for team in team_snapshots[0])
    model = open_model(spark, str(tmp_path / "out"))
    validate_constraints(model)
    assert_matches_sql(row_counts(model), odd_dir, REBUILT_ROW_COUNTS)
    assert_matches_sql(matches_by_name(model), odd_dir, LOADED_MATCHES)


@pytest.mark.parametrize("order", [1, -1])
def test_unnamed_official_roles_are_independent_of_arrival_order(
    spark, tmp_path, order
):
    rows = [
        make_raw_row(1, referee="NOPAREN", assistant2="NONE"),
        make_raw_row(2, assistant1="(XAB)"),
    ]
    for row in rows[::order]:
        write_to_inbox(tmp_path, [row], RAW_SCHEMA)
        jobs.watch_raw_rows(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    streamed_df = matches_by_name(open_model(spark, str(tmp_path / "out")))
    assert_matches_sql(
        streamed_df, write_tables(tmp_path / "in", raw_matches=rows), LOADED_MATCHES
    )


def test_model_is_readable_after_batch_with_no_valid_rows(spark, tmp_path, run):
    write_to_inbox(tmp_path, [make_raw_row(1, home_goals=None)], RAW_SCHEMA)
    assert run(jobs.watch_raw_rows).isEmpty()
    model = open_model(spark, str(tmp_path / "out"))
    assert (model.matches.count(), model.teams.count()) == (0, 2)


def test_new_matches_are_inserted_exactly_once(odd_dir, tmp_path, run):
    earlier, later = split_in_half(
        sorted(make_dirty_tables()["match_feed"], key=lambda row: row["message_id"])
    )
    batches = [earlier, later + random.Random(1).sample(earlier, 50)]
    for rows in batches:
        write_to_inbox(tmp_path, rows, FEED_SCHEMA)
        result_df = run(jobs.watch_new_matches, model_dir=odd_dir)

    query = f"""{FEED_CTES}
        SELECT match_id, message_id, edition_year, team_name AS away_team, home_goals
        FROM inserted NATURAL JOIN stored_editions JOIN stored_teams ON team_id = away_team_id"""
    assert_matches_sql(result_df.drop("home_team", "away_goals"), odd_dir, query)
    reasons = [
        record["reason"] for record in read_records(tmp_path / "out", "rejected_offers")
    ]
    null_id_rows = [row for rows in batches for row in rows if row["match_id"] is None]
    assert reasons.count("missing_match_id") == len(null_id_rows) > 0


def test_maintains_model_from_out_of_order_feed(spark, odd_dir, tmp_path, run):
    def run_maintenance(spark, inbox, output_dir):
        return maintain_model(spark, odd_dir, output_dir, inbox=inbox)

    feed = make_dirty_tables()["match_feed"]
    model_dir = tmp_path / "out"
    get_or_create_working_tables(open_model(spark, odd_dir), str(model_dir))
    for rows, job in zip(
        split_in_half(feed), (jobs.watch_corrections, run_maintenance)
    ):
        write_to_inbox(tmp_path, rows, FEED_SCHEMA)
        result_df = run(job)

    assert_matches_sql(result_df, odd_dir, MAINTAINED_SCORES)
    compacted_rows = [
        (row["match_id"], row["home_goals"])
        for row in read_records(model_dir, "stored_matches")
    ]
    assert_same_rows(
        compacted_rows, collect_rows(result_df.select("match_id", "home_goals"))
    )
    reasons = [
        record["reason"] for record in read_records(model_dir, "rejected_corrections")
    ]
    assert reasons.count("missing_match_id") == [row["match_id"] for row in feed].count(
        None
    )
    assert len(read_records(model_dir / "reports", "contents")) == 15


def test_team_totals_from_out_of_order_feed(odd_dir, tmp_path, run):
    for rows in split_in_half(make_dirty_tables()["match_feed"]):
        write_to_inbox(tmp_path, rows, FEED_SCHEMA)
        result_df = run(jobs.watch_team_totals)
    query = f"""{FEED_CTES}
        SELECT edition_id, team_id, count(*), count(*) FILTER (own > other), sum(own), sum(other)
        FROM (
            SELECT edition_id, unnest([home_team_id, away_team_id]) AS team_id,
                   unnest([home_goals, away_goals]) AS own,
                   unnest([away_goals, home_goals]) AS other
            FROM latest WHERE home_team_id <> away_team_id
        ) GROUP BY edition_id, team_id"""
    assert_same_rows(collect_rows(result_df), run_sql(odd_dir, query)[1])


def test_correction_retracts_previous_result(tmp_path, run):
    corrected_totals = [(1, 1, 1, 0, 0, 1), (1, 3, 1, 1, 1, 0)]
    steps = [
        (
            make_message(1, match(9, 1, 2, (2, 0)), None),
            [(1, 1, 1, 1, 2, 0), (1, 2, 1, 0, 0, 2)],
        ),
        (make_message(2, match(9, 1, 3, (0, 1)), sent_minute=30), corrected_totals),
        (make_message(3, match(9, 1, 2, (7, 7)), sent_minute=10), corrected_totals),
        (make_message(4, match(9, 3, 3), sent_minute=30), []),
    ]
    for row, expected in steps:
        write_to_inbox(tmp_path, [row], FEED_SCHEMA)
        assert sorted(collect_rows(run(jobs.watch_team_totals))) == expected


def test_late_and_duplicate_messages_update_hourly_utc_window(tmp_path, run, configure):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    feed = make_dirty_tables()["match_feed"]
    for rows in split_in_half(feed):
        write_to_inbox(tmp_path, rows, FEED_SCHEMA)
        result_df = run(jobs.watch_feed_health)

    def get_hour_start(row):
        return row["sent_at"].timestamp() // 3600 * 3600

    timestamped = [row for row in feed if row["sent_at"]]
    deduplicated = {row["message_id"]: row for row in timestamped}.values()
    incomplete = [
        row for row in deduplicated if None in map(row.get, MATCHES.required_columns)
    ]
    late = [
        row
        for row in deduplicated
        if (row["received_at"] - row["sent_at"]).total_seconds() > 3600
    ]
    hourly_counts = [
        Counter(map(get_hour_start, rows))
        for rows in (timestamped, deduplicated, incomplete, late)
    ]
    assert_same_rows(
        collect_rows(result_df.withColumn("hour_start", unix_seconds("hour_start"))),
        [
            (start, *(counter[start] for counter in hourly_counts))
            for start in hourly_counts[0]
        ],
    )
    offset_log = (tmp_path / "out/_checkpoints/feed_health/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
