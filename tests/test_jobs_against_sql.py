"""Compare each job that has a SQL equivalent with that query on standard, dirty and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchmart.analytics import sql as analytics
from matchmart.cli import JOBS
from matchmart.load import sql as load
from matchmart.matching import sql as matching
from matchmart.plans import sql as plans
from matchmart.quality import sql as quality
from matchmart.reports import sql as reports
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_executed_plan

RANKINGS = {
    "raw_to_top_scorers": plans.RAW_TOP_SCORERS,
    "report_top_scorers": reports.TOP_SCORERS,
    "report_underdog_winners": reports.UNDERDOG_WINNERS,
    "report_best_debuts": reports.BEST_DEBUTS,
    "report_most_conceded": reports.MOST_CONCEDED,
    "report_scoring_editions": reports.SCORING_EDITIONS,
    "report_away_wins": reports.AWAY_WINS,
    "report_group_stage_wins": reports.GROUP_STAGE_WINS,
    "report_rivalries": reports.RIVALRIES,
    "report_unbeaten_finalists": reports.UNBEATEN_FINALISTS,
    "report_finalists_without_title": reports.FINALISTS_WITHOUT_TITLE,
    "report_edition_goals": reports.EDITION_GOALS,
    "report_draw_rate": reports.DRAW_RATE,
    "report_lowest_attendance": reports.LOWEST_ATTENDANCE,
    "report_top_attendance": reports.TOP_ATTENDANCE,
    "report_biggest_home_wins": reports.BIGGEST_HOME_WINS,
    "biggest_wins_either_side": reports.BIGGEST_WINS,
}
STATEMENTS = RANKINGS | {
    "query_model_by_sql": reports.STAGE_OVERVIEW,
    "clean_typed_rows": load.TYPED_ROWS,
    "split_official_names": load.OFFICIAL_NAMES,
    "load_editions": load.EDITION_DIMENSION,
    "load_cities": load.CITY_DIMENSION,
    "load_stadiums": load.STADIUM_DIMENSION,
    "load_teams": load.TEAM_DIMENSION,
    "load_stages": load.STAGE_DIMENSION,
    "load_officials": load.OFFICIAL_DIMENSION,
    "load_matches": load.LOADED_MATCHES,
    "flatten_match_model": load.FLAT_MATCHES,
    "rebuild_match_model": plans.REBUILT_ROW_COUNTS,
    "merge_export_into_model": plans.MERGED_ROW_COUNTS,
    "insert_new_officials": plans.OFFICIALS_AFTER_INSERT,
    "insert_new_matches": plans.MATCHES_AFTER_INSERT,
    "upsert_match_corrections": plans.MATCHES_AFTER_UPSERT,
    "append_fixtures_with_defaults": plans.APPENDED_FIXTURES,
    "merge_team_spellings": plans.MERGED_TEAM_RECORDS,
    "match_version_history": plans.MATCH_VERSIONS,
    "diff_model_versions": quality.REBUILD_DIFFERENCES,
    "audit_row_counts": quality.ROW_COUNTS,
    "check_unique_keys": quality.DUPLICATE_KEYS,
    "check_required_columns": quality.REQUIRED_COLUMN_NULLS,
    "check_foreign_keys": quality.FOREIGN_KEY_VIOLATIONS,
    "unused_dimension_members": quality.UNUSED_MEMBERS,
    "implausible_matches": quality.RULE_VIOLATIONS,
    "unclear_finals": quality.AMBIGUOUS_FINALS,
    "quarantine_raw_rows": quality.DROPPED_ROWS,
    "reconcile_load_by_year": quality.LOAD_RECONCILIATION,
    "misread_numbers": quality.MALFORMED_NUMBERS,
    "dimension_attribute_conflicts": quality.ATTRIBUTE_CONFLICTS,
    "compare_export_with_store": quality.CHANGED_SCORES,
    "normalization_losses": quality.ROUND_TRIP_MISMATCHES,
    "profile_raw_columns": quality.COLUMN_PROFILES,
    "find_column_dependencies": quality.COLUMN_DEPENDENCIES,
    "team_appearances": analytics.APPEARANCES,
    "team_all_time_records": analytics.ALL_TIME_RECORDS,
    "edition_standings": analytics.STANDINGS,
    "edition_summaries": analytics.EDITION_SUMMARIES,
    "head_to_head_records": analytics.HEAD_TO_HEAD,
    "halftime_comebacks": analytics.COMEBACKS,
    "team_form_before_match": analytics.FORM_BEFORE_MATCH,
    "longest_unbeaten_runs": analytics.LONGEST_UNBEATEN_RUNS,
    "attendance_record_history": analytics.ATTENDANCE_RECORDS,
    "venue_attendance_totals": analytics.VENUE_TOTALS,
    "kickoff_calendar": analytics.KICKOFF_CALENDAR,
    "official_workload": analytics.WORKLOADS,
    "similar_team_names": matching.SIMILAR_TEAM_NAMES,
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle.

    The dirty tables use a separate session configured to exercise the large-data code paths.
    """
    input_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def compare_with_sql(name):
        result_df = JOBS[name](session, input_dir)
        assert_matches_sql(
            result_df, input_dir, STATEMENTS[name], ordered=name in RANKINGS
        )
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_executed_plan(result_df)
        ]

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
