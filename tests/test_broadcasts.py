"""Test that a table that only fits the broadcast threshold once is not broadcast repeatedly."""

import re

from matchmart import open_model
from matchmart.operators.graph import edge_join
from matchmart.operators.lookup import estimated_bytes
from matchmart.ratings import strength
from matchmart.reports.book import REPORTS
from tests.samples import match
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
TEAM_BROADCAST_PATTERN = re.compile(r"BroadcastHashJoin \[\w*(team|opponent)\w*_id")


def make_league(spark, folder, editions):
    """Build a model with 100 teams that all play in every edition."""
    team_ids = range(100)
    edition_ids = range(1, editions + 1)
    matches = [
        match(100 * edition_id + team_id, team_id, (team_id + 1) % 100)
        | {"edition_id": edition_id}
        for edition_id in edition_ids
        for team_id in team_ids
    ]
    model_dir = write_tables(
        folder,
        stored_matches=matches,
        stored_editions=[(edition_id, 2001 + edition_id) for edition_id in edition_ids],
        stored_stages=[(1, "Final")],
        stored_teams=[(team_id, f"Team {team_id}", None) for team_id in team_ids],
    )
    return open_model(spark, model_dir)


def test_elo_ratings_are_not_broadcast_for_every_edition(
    spark, tmp_path, configure, monkeypatch
):
    plans = []
    original_materialize = strength.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(strength, "materialize", materialize_spy)
    configure({BROADCAST_THRESHOLD_KEY: "3000"})
    assert (
        strength.compute_elo_by_edition(
            make_league(spark, tmp_path, editions=4)
        ).count()
        == 400
    )
    assert len(plans) == 4 and not any(map(TEAM_BROADCAST_PATTERN.search, plans))


def test_team_names_are_not_broadcast_for_every_report(spark, tmp_path, configure):
    model = make_league(spark, tmp_path, editions=1)
    configure({BROADCAST_THRESHOLD_KEY: str(estimated_bytes(model.teams))})
    plans = {name: get_executed_plan(report(model)) for name, report in REPORTS.items()}
    assert not [
        name for name, plan in plans.items() if TEAM_BROADCAST_PATTERN.search(plan)
    ]


def test_graph_iterations_share_broadcast_budget(spark, configure):
    edges_df = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    values_df = spark.range(1000).selectExpr("id AS node", "-id AS value")
    configure({BROADCAST_THRESHOLD_KEY: str(2 * estimated_bytes(values_df))})
    with edge_join(edges_df) as join:
        joined_dfs = [join(values_df) for _ in range(4)]
        uses_broadcast = [
            "BroadcastHashJoin [src" in get_executed_plan(df) for df in joined_dfs
        ]
        assert uses_broadcast == [True, True, False, False]
        assert_same_rows(collect_rows(joined_dfs[-1]), collect_rows(joined_dfs[0]))
