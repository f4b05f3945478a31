"""Check query plans for column pruning, predicate pushdown, codegen method size and shuffle count."""

import re

import pytest

from matchmart import open_model
from matchmart.load.facts import match_facts
from matchmart.quality.load_audit import find_dropped_rows
from matchmart.reports import editions, finals, teams
from matchmart.sources.tables import read_raw
from tests.support import LARGE_DATA_CONF, get_executed_plan

SCORE_COLUMNS = {"home_goals", "away_goals"}
TEAM_ID_COLUMNS = {"home_team_id", "away_team_id"}
# HotSpot does not JIT-compile larger methods, which makes a scan several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    "report, columns, pushed",
    [
        (
            teams.top_scorers,
            {"edition_id"} | TEAM_ID_COLUMNS | SCORE_COLUMNS,
            "In(edition_id",
        ),
        (
            teams.group_stage_wins,
            {"stage_id"} | TEAM_ID_COLUMNS | SCORE_COLUMNS,
            "In(stage_id",
        ),
        (
            finals.finalists_without_title,
            {"stage_id"} | TEAM_ID_COLUMNS | SCORE_COLUMNS,
            "EqualTo(stage_id",
        ),
        (
            editions.lowest_attendance,
            {"edition_id", "attendance"},
            "IsNotNull(attendance)",
        ),
        (
            teams.most_conceded,
            {"edition_id"} | TEAM_ID_COLUMNS | SCORE_COLUMNS,
            "IsNotNull(edition_id)",
        ),
    ],
)
def test_reports_prune_columns_and_push_down_filters(
    spark, data_dir, configure, report, columns, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan_lines = get_executed_plan(report(open_model(spark, data_dir))).splitlines()
    [scan] = [line for line in plan_lines if "stored_matches" in line]
    assert set(re.findall(r"(\w+):(?:bigint|double|string)", scan)) == columns
    assert pushed in scan


@pytest.mark.parametrize(
    "job", [match_facts, lambda raw_df, model: find_dropped_rows(raw_df)]
)
def test_cleaning_codegen_stays_within_jit_limit(
    spark, data_dir, configure, capsys, job
):
    configure({"spark.sql.adaptive.enabled": "false"})
    job(read_raw(spark, data_dir), open_model(spark, data_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("settings, most", [({}, 1), (LARGE_DATA_CONF, 5)])
def test_fact_load_limits_exchanges_and_shuffles_long_text_once(
    spark, data_dir, configure, settings, most
):
    configure(settings | {"spark.sql.adaptive.enabled": "false"})
    facts_df = match_facts(read_raw(spark, data_dir), open_model(spark, data_dir))
    plan = spark._jvm.PythonSQLUtils.explainString(
        facts_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(exchange_inputs) <= most
    assert sum("win_note" in columns for columns in exchange_inputs) == 1
