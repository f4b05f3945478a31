"""End-to-end tests from CSV to reports, using ten synthetic rows and hand-computed results."""

import json

import pytest

from matchmart import open_model
from matchmart.cli import main
from matchmart.reports import finals, teams
from matchmart.reports.book import REPORTS, publish_reports
from matchmart.reports.jobs import query_model_by_sql
from tests.support import read_records, collect_rows

EXPORT = """\
MatchID,Year,Stage,Stadium,City,Home Team Name,Away Team Name,Home Team Goals,Away Team Goals,\
Win conditions,Attendance,Referee,Assistant 1,Assistant 2
1,1930,Group 1,Arena,Alfa ,Avalon,Borea,5,0, ,1000,ONE Ann (AAA),TWO Bo (BBB),
1,1930,Group 1,Arena,Alfa,Avalon,Borea,9,9,,9999,,,
,,,,,,,,,,,,,
2,1930,Final,Arena,Beta,Avalon,Corin,1,1,AVALON win on penalties,2001,TWO Bo (XXX),NOPAREN,
3,2002,Group A,Bowl,Beta,Borea,Corin,0,7,,,,,ACE Cy (CCC)
4,2002,Group A,,Gama,Delos,Borea,1,0,,10,,,
5,2010,Final,Bowl,Beta,Borea,Avalon,,2,,20,,,
5,2010,Final,Bowl,Beta,Borea,Corin,2,1,,3000,,,
,2014,Group 7,Bowl,Beta,Avalon,Borea,1,0,,30,,,
6,2010,Group B,Bowl,Beta,Avalon,Avalon,1,2,,500,,,
"""

EXPECTED = {
    "report_top_scorers": [("Corin", 8), ("Borea", 2), ("Avalon", 1)],
    "report_underdog_winners": [
        ("Avalon", 2, 2, 1167),
        ("Corin", 3, 1, 2501),
        ("Borea", 3, 1, 2000),
    ],
    "report_best_debuts": [("Avalon", 1930, 2, 6, 1, 1501)],
    "report_most_conceded": [
        ("Borea", 2002, 7),
        ("Borea", 1930, 5),
        ("Avalon", 2010, 2),
        ("Corin", 2010, 2),
        ("Avalon", 1930, 1),
        ("Borea", 2010, 1),
        ("Corin", 1930, 1),
        ("Corin", 2002, 0),
    ],
    "report_scoring_editions": [("Corin", 3, 9), ("Avalon", 2, 7), ("Borea", 1, 2)],
    "report_away_wins": [],
    "report_group_stage_wins": [],
    "report_rivalries": [],
    "report_unbeaten_finalists": [("Avalon", 1, 1, 0), ("Borea", 1, 1, 0)],
    "report_finalists_without_title": [("Avalon", 1)],
    "report_edition_goals": [(1930, 2, 7, 3.5), (2002, 1, 7, 7), (2010, 2, 6, 3)],
    "report_draw_rate": [(1930, 2, 1, 50), (2002, 1, 0, 0), (2010, 2, 0, 0)],
    "report_lowest_attendance": [
        (1930, 2, 1501, 1000, 2001),
        (2010, 2, 1750, 500, 3000),
    ],
    "report_top_attendance": [
        (2010, "Borea", "Corin", 2, 1, "Bowl", "Beta", 3000),
        (1930, "Avalon", "Corin", 1, 1, "Arena", "Beta", 2001),
        (1930, "Avalon", "Borea", 5, 0, "Arena", "Alfa", 1000),
        (2010, "Avalon", "Avalon", 1, 2, "Bowl", "Beta", 500),
    ],
    "report_biggest_home_wins": [
        (1930, "Avalon", "Borea", 5, 0, 5, "Group 1"),
        (2010, "Borea", "Corin", 2, 1, 1, "Final"),
    ],
}


def read_output_rows(directory, table_name):
    return [tuple(row.values()) for row in read_records(directory, table_name)]


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    run_dir = str(tmp_path_factory.mktemp("run"))
    (input_dir / "matches.csv").write_text(EXPORT)
    main(["run_from_csv", str(input_dir), "--output-dir", run_dir], spark)
    return run_dir


@pytest.fixture(scope="module")
def model(spark, output_dir):
    return open_model(spark, output_dir)


def test_audit_row_counts(output_dir):
    assert dict(read_output_rows(output_dir, "row_counts")) == {
        "dim_edition": 4,
        "dim_city": 3,
        "dim_stadium": 3,
        "dim_team": 4,
        "dim_official": 3,
        "dim_stage": 5,
        "fact_match": 5,
    }


def test_official_country_comes_from_most_senior_role(model):
    expected_officials = [
        (1, "ACE Cy", "CCC"),
        (2, "ONE Ann", "AAA"),
        (3, "TWO Bo", "XXX"),
    ]
    assert sorted(collect_rows(model.officials)) == expected_officials
    final_match = model.matches.filter("match_id = 2").first()
    assert (final_match.referee_id, final_match.assistant1_id) == (3, None)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_rows(output_dir, name):
    assert read_output_rows(f"{output_dir}/reports", name) == EXPECTED[name]


@pytest.mark.parametrize(
    "report, parameters, expected",
    [
        (
            teams.top_scorers,
            {"first_year": 1930, "last_year": 1930, "limit": 1},
            [("Avalon", 6)],
        ),
        (teams.underdog_winners, {"max_editions": 2}, [("Avalon", 2, 2, 1167)]),
        (teams.best_debuts, {"min_goals": 7}, []),
        (
            teams.away_wins,
            {"min_matches": 1, "limit": 2},
            [("Avalon", 1, 1), ("Corin", 3, 1)],
        ),
        (
            teams.group_stage_wins,
            {"stages": ["Group B"], "min_matches": 1},
            [("Avalon", 1, 1)],
        ),
        (teams.rivalries, {"min_meetings": 2}, [("Borea", "Corin", 2, 10)]),
        (finals.unbeaten_finalists, {"stage": "Group A"}, [("Corin", 1, 1, 0)]),
        (finals.finalists_without_title, {"stage": "Group A"}, [("Borea", 1)]),
    ],
)
def test_report_parameters(model, report, parameters, expected):
    assert collect_rows(report(model, **parameters)) == expected


def test_publishes_only_selected_reports(model, tmp_path):
    report_params = {"report_rivalries": {"min_meetings": 2}}
    [entry] = publish_reports(model, str(tmp_path), report_params).collect()
    assert (entry.report_name, entry.row_count) == ("report_rivalries", 1)
    assert json.loads(entry.parameters) == {"min_meetings": 2, "limit": 10}
    assert read_output_rows(tmp_path, "report_rivalries") == [("Borea", "Corin", 2, 10)]


@pytest.mark.parametrize(
    "reports", [["report_draw_rate", "typo"], {"report_draw_rate": {"typo": 1}}]
)
def test_unknown_report_or_parameter_fails_before_writing(model, tmp_path, reports):
    with pytest.raises((ValueError, TypeError), match="typo"):
        publish_reports(model, str(tmp_path), reports)
    assert not list(tmp_path.iterdir())


def test_custom_sql_query(spark, output_dir):
    query = "SELECT count(*) FROM fact_match JOIN stored_stages USING (stage_id)"
    assert collect_rows(query_model_by_sql(spark, output_dir, statement=query)) == [
        (5,)
    ]


def test_cli_passes_parameters_and_saves_output(spark, output_dir, tmp_path):
    output_path = str(tmp_path / "best.parquet")
    main(
        ["raw_to_top_scorers", output_dir, "--set", "limit=2", "--save", output_path],
        spark,
    )
    assert read_output_rows(tmp_path, "best") == EXPECTED["report_top_scorers"][:2]
