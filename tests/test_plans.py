import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from matchmart import open_model
from matchmart.load.dimensions import ConflictingInitialsError
from matchmart.load.jobs import flatten_match_model, load_teams
from matchmart.plans import apply_feed, merge, rebuild
from matchmart.plans.history import matches_as_of, build_version_history
from matchmart.plans.team_merge import merge_team_spellings
from matchmart.quality.integrity import IntegrityError, validate_constraints
from matchmart.quality.jobs import quarantine_raw_rows
from matchmart.schema import FEED_SCHEMA, MATCHES, RAW_SCHEMA, TABLES
from matchmart.sources import files
from matchmart.sources.store import UnfinishedModelError
from matchmart.sources.tables import read_raw
from tests.samples import NOON, match, make_message, make_raw_row
from tests.support import (
    assert_same_rows,
    make_df,
    make_model,
    read_records,
    collect_rows,
    count_rows_read,
    measure_row_metrics,
    write_tables,
)

STORED_TABLES = {
    "stored_matches": [match(1, 40, 7, (2, 2), stadium_id=3)],
    "stored_editions": [(1, 2002)],
    "stored_stages": [(1, "Final")],
    "stored_cities": [(8, "Alfa")],
    "stored_stadiums": [(3, "Arena", 8)],
    "stored_teams": [(40, "Avalon", "AVA"), (7, "Borea", None)],
    "stored_officials": [(5, "ONE Ann", None)],
}
CONFLICTING_ROWS = [
    make_raw_row(1, home_initials="AVA"),
    make_raw_row(2, home_initials="AVL"),
]


def read_model_tables(model_dir, get_name=lambda table: table.name):
    return {
        table.name: sorted(
            read_records(model_dir, get_name(table)), key=lambda row: row[table.key]
        )
        for table in TABLES
    }


def stop_after_dimensions(step):
    if step == "dimensions":
        raise InterruptedError


@pytest.fixture(scope="module")
def undisturbed(spark, odd_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("undisturbed")
    rebuild.rebuild_model(read_raw(spark, odd_dir).repartition(5), str(model_dir))
    return read_model_tables(model_dir)


@pytest.mark.parametrize("resumes", [True, False])
def test_interrupted_rebuild_is_marked_unfinished_and_recovers(
    spark, odd_dir, tmp_path, undisturbed, monkeypatch, resumes
):
    model_dir = str(tmp_path)
    raw_df = read_raw(spark, odd_dir)
    shutil.copytree(odd_dir, model_dir, dirs_exist_ok=True)
    checkpoints_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    first_export_df = (
        raw_df if resumes else make_df(spark, CONFLICTING_ROWS, RAW_SCHEMA)
    )
    with pytest.raises(InterruptedError):
        rebuild.rebuild_model(
            first_export_df, model_dir, run_id="monday", progress=stop_after_dimensions
        )
    with pytest.raises(UnfinishedModelError):
        open_model(spark, model_dir)

    if resumes:
        monkeypatch.setattr(
            rebuild, "normalize", lambda *_, **__: pytest.fail("built again")
        )
    rebuild.rebuild_model(raw_df, model_dir, run_id="monday" if resumes else "tuesday")
    assert read_model_tables(model_dir, lambda table: table.stored_name) == undisturbed
    assert open_model(spark, model_dir).matches.count() == len(
        undisturbed[MATCHES.name]
    )
    assert not any((tmp_path / f"{table.name}.parquet").exists() for table in TABLES)
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == checkpoints_before
    )


def setup_interrupted_rebuild(spark, tmp_path, export):
    model_dir = write_tables(tmp_path, raw_matches=export, **STORED_TABLES)
    raw_df = read_raw(spark, model_dir)
    with pytest.raises(InterruptedError):
        rebuild.rebuild_model(
            raw_df, model_dir, run_id="monday", progress=stop_after_dimensions
        )
    return lambda: rebuild.rebuild_model(raw_df, model_dir, run_id="monday")


def stored_match_ids(model_dir):
    return sorted(
        row["match_id"] for row in read_records(model_dir, MATCHES.stored_name)
    )


@pytest.mark.parametrize(
    "export, ids",
    [
        (
            [
                make_raw_row(2),
                make_raw_row(2),
                make_raw_row(3),
                make_raw_row(4, match_id=None),
            ],
            [2, 3],
        ),
        ([], []),
    ],
)
def test_restart_does_not_reload_matches(spark, tmp_path, export, ids):
    restart = setup_interrupted_rebuild(spark, tmp_path, export)
    assert stored_match_ids(tmp_path) == [1]
    assert count_rows_read(spark, restart) == 0
    assert stored_match_ids(tmp_path) == ids


def test_restart_recovers_from_interrupted_match_file_move(
    spark, tmp_path, monkeypatch
):
    original_move = files.move_like

    def move_and_interrupt(*args):
        original_move(*args)
        raise InterruptedError

    restart = setup_interrupted_rebuild(
        spark, tmp_path, [make_raw_row(2), make_raw_row(3)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_like", move_and_interrupt)
        restart()
    with pytest.raises(UnfinishedModelError):
        open_model(spark, str(tmp_path))
    restart()
    assert stored_match_ids(tmp_path) == [2, 3]


def test_resumable_rebuild_writes_matches_once_and_leaves_no_staging_files(
    spark, tmp_path
):
    model_dir = write_tables(
        tmp_path, raw_matches=[make_raw_row(i) for i in range(500)]
    )
    metrics = measure_row_metrics(
        spark,
        lambda: rebuild.rebuild_match_model(spark, model_dir, model_dir, run_id="one"),
    )
    assert metrics["written"] < 750 and not list(tmp_path.glob("matchmart-*"))
    assert stored_match_ids(tmp_path) == list(range(500))


def test_conflicting_initials_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", raw_matches=CONFLICTING_ROWS)
    output_dir = str(tmp_path / "out")
    rebuild.rebuild_match_model(spark, data_dir, output_dir)
    conflicts = read_records(output_dir, "team_initials_conflicts")
    assert conflicts == [{"team_id": 1, "team_name": "Avalon", "initials": "AVA"}]

    paths_before = sorted(Path(output_dir).rglob("*"))
    for job in (rebuild.rebuild_match_model, load_teams):
        with pytest.raises(ConflictingInitialsError, match="Avalon"):
            job(spark, data_dir, output_dir, strict=True)
    assert sorted(Path(output_dir).rglob("*")) == paths_before


def test_validation_reports_all_violation_types(spark):
    model = make_model(
        spark,
        matches=[match(1, 1, 9), match(1, 1, 2, (None, 0))],
        editions=[(1, 2002)],
        stages=[(1, "Final")],
        stadiums=[(1, "Arena", 4)],
        teams=[(1, "Avalon", None), (2, "Avalon", None)],
    )
    with pytest.raises(IntegrityError) as exc_info:
        validate_constraints(model)
    assert str(exc_info.value).split("; ") == [
        "dim_stadium: city_id = 4 is unknown",
        "dim_team: team_name = Avalon is repeated",
        "fact_match: away_team_id = 9 is unknown",
        "fact_match: home_goals has nulls",
        "fact_match: match_id = 1 is repeated",
    ]


def test_merge_preserves_ids_and_is_idempotent(spark, tmp_path):
    export = [
        make_raw_row(1, home_goals="9", home_initials="NEW"),
        make_raw_row(
            2, away_team_name="Corin", city_name="Beta", referee="ONE Ann (AAA)"
        ),
        make_raw_row(3, match_id="2.0", stadium_name="Bowl", assistant1="TWO Bo (BBB)"),
    ]
    data_dir = write_tables(tmp_path / "in", raw_matches=export, **STORED_TABLES)
    output_dir = tmp_path / "out"
    merge.merge_export_into_model(spark, data_dir, str(output_dir))

    merged_model = open_model(spark, str(output_dir))
    assert set(collect_rows(merged_model.teams)) == {
        *STORED_TABLES["stored_teams"],
        (41, "Corin", None),
    }
    assert sorted(collect_rows(merged_model.stadiums)) == [
        (3, "Arena", 8),
        (4, "Arena", 9),
        (5, "Bowl", 8),
    ]
    matches_df = merged_model.matches[
        "match_id", "stadium_id", "away_team_id", "referee_id", "home_goals"
    ]
    assert sorted(collect_rows(matches_df)) == [(1, 3, 7, None, 2), (2, 4, 41, 5, 1)]

    tables_before = read_model_tables(output_dir, lambda table: table.stored_name)
    rerun_counts = merge.merge_export_into_model(
        spark, data_dir, str(output_dir)
    ).collect()
    assert set(open_model(spark, str(output_dir)).teams.inputFiles()) == set(
        merged_model.teams.inputFiles()
    )
    assert [row.rows_added for row in rerun_counts] == [0] * 7
    assert (
        read_model_tables(output_dir, lambda table: table.stored_name) == tables_before
    )


def test_duplicate_dimension_name_resolves_to_lowest_id(spark, tmp_path):
    tables = STORED_TABLES | {
        "stored_cities": [(8, "Alfa"), (2, "Alfa")],
        "stored_teams": [*STORED_TABLES["stored_teams"], (30, "Avalon", None)],
    }
    export = [make_raw_row(2), make_raw_row(3, stadium_name="Bowl")]
    data_dir = write_tables(tmp_path / "in", raw_matches=export, **tables)
    output_dir = tmp_path / "out"
    merge.merge_export_into_model(spark, data_dir, str(output_dir))

    merged_model = open_model(spark, str(output_dir))
    assert sorted(collect_rows(merged_model.stadiums)) == [
        (3, "Arena", 8),
        (4, "Bowl", 2),
    ]
    matches_df = merged_model.matches.select("match_id", "stadium_id", "home_team_id")
    assert sorted(collect_rows(matches_df)) == [(1, 3, 40), (2, 3, 30), (3, 4, 30)]


def test_rebuilt_model_can_be_extended_in_place(spark, tmp_path):
    export = [make_raw_row(2, away_team_name="Corin")]
    feed = [make_message(1, match(3))]
    model_dir = write_tables(tmp_path, raw_matches=export, match_feed=feed)
    rebuild.rebuild_model(make_df(spark, [make_raw_row(1)], RAW_SCHEMA), model_dir)
    merge.merge_export_into_model(spark, model_dir, model_dir)
    apply_feed.insert_new_matches(spark, model_dir, model_dir)
    matches_df = open_model(spark, model_dir).matches.select("match_id", "away_team_id")
    assert sorted(collect_rows(matches_df)) == [(1, 2), (2, 3), (3, 2)]


@pytest.mark.parametrize(
    "job",
    [
        merge.insert_new_officials,
        apply_feed.insert_new_matches,
        apply_feed.upsert_match_corrections,
        flatten_match_model,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, odd_dir, str(tmp_path)))
    assert_same_rows(collect_rows(job(spark, odd_dir, str(tmp_path))), first_run_rows)


def test_fixtures_are_appended_once_and_preserve_existing_rows(spark, tmp_path):
    fixture = match(2, score=(None, None), attendance=5.0, stadium_id=77)
    data_dir = write_tables(
        tmp_path / "in", match_feed=[make_message(1, fixture)] * 2, **STORED_TABLES
    )
    output_dir = str(tmp_path / "out")
    appended_counts = [
        apply_feed.append_fixtures_with_defaults(spark, data_dir, output_dir).count()
        for _ in "12"
    ]
    assert appended_counts == [1, 0]
    matches_df = open_model(spark, output_dir).matches
    actual_df = matches_df.select("match_id", "stadium_id", "home_goals", "attendance")
    assert sorted(collect_rows(actual_df)) == [(1, 3, 2, None), (2, 77, 0, None)]


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            apply_feed.insert_new_matches,
            {1: "missing_home_goals", 2: "unknown_referee_id"},
        ),
        (apply_feed.upsert_match_corrections, {1: "missing_home_goals"}),
    ],
)
def test_rejected_messages_are_saved_with_reason(spark, tmp_path, job, expected):
    feed = [
        make_message(1, match(2, 40, 7, (None, 0))),
        make_message(2, match(2, 40, 7, referee_id=6)),
        make_message(3, match(2, 40, 7, (4, 0))),
    ]
    data_dir = write_tables(tmp_path / "in", match_feed=feed, **STORED_TABLES)
    result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert sorted(collect_rows(result_df.select("match_id", "home_goals"))) == [
        (1, 2),
        (2, 4),
    ]
    rejected_rows = read_records(tmp_path / "out", "rejected_offers")
    assert {row["message_id"]: row["reason"] for row in rejected_rows} == expected


def test_dropped_rows_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    reported_count = quarantine_raw_rows(spark, odd_dir, str(tmp_path)).count()
    raw_by_row_no = {row["row_no"]: row for row in read_records(odd_dir, "raw_matches")}
    dropped_rows = read_records(tmp_path, "dropped_raw_rows")
    assert len(dropped_rows) == reported_count > 0
    assert all(
        row.items() >= raw_by_row_no[row["row_no"]].items() for row in dropped_rows
    )


def test_flat_table_is_partitioned_by_edition_year(spark, odd_dir, tmp_path):
    flat_df = flatten_match_model(spark, odd_dir, str(tmp_path))
    years = {row.edition_year for row in flat_df.collect()}
    partition_dirs = {
        path.name for path in (tmp_path / "flat_matches.parquet").glob("*/")
    }
    assert partition_dirs == {
        f"edition_year={year or '__HIVE_DEFAULT_PARTITION__'}" for year in years
    }


def test_team_merge_only_deduplicates_teams_and_remaps_ids(spark, odd_dir, tmp_path):
    merged_df = merge_team_spellings(spark, odd_dir, str(tmp_path))
    id_mapping = dict(collect_rows(merged_df.select("old_team_id", "team_id")))
    canonical_ids = set(id_mapping.values())
    team_id_columns = ("home_team_id", "away_team_id")
    teams = [
        team
        for team in read_records(odd_dir, "stored_teams")
        if team["team_id"] in canonical_ids
    ]
    matches = [
        row
        | {
            column: id_mapping.get(row[column], row[column])
            for column in team_id_columns
        }
        for row in read_records(odd_dir, "stored_matches")
    ]
    assert len(teams) == len(id_mapping) - 4

    def assert_expected_tables_written():
        for name, expected in (("stored_teams", teams), ("stored_matches", matches)):
            assert_same_rows(
                map(dict.values, read_records(tmp_path, name)),
                map(dict.values, expected),
            )

    assert_expected_tables_written()
    merge_team_spellings(spark, odd_dir, str(tmp_path))
    assert_expected_tables_written()


def test_matches_as_of_returns_point_in_time_snapshot(spark):
    feed = [
        make_message(1, match(1, score=(2, 0)), sent_minute=10),
        make_message(2, match(2, score=(3, 0)), sent_minute=20),
        make_message(3, match(1, score=(1, 0)), sent_minute=30),
    ]
    stored_df = make_df(spark, [match(1)], MATCHES.schema)
    history_df = build_version_history(stored_df, make_df(spark, feed, FEED_SCHEMA))
    snapshots = (
        matches_as_of(history_df, NOON + timedelta(minutes=minute))
        for minute in (0, 20, 30)
    )
    goals = [
        dict(collect_rows(snapshot_df.select("match_id", "home_goals")))
        for snapshot_df in snapshots
    ]
    assert goals == [{1: 1}, {1: 2, 2: 3}, {1: 1, 2: 3}]
