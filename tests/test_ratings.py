"""Compare the graph jobs with pure-Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from matchmart.operators import graph
from matchmart.operators.linear import NotConvergedError, solve_symmetric
from matchmart.ratings import jobs, network
from tests.samples import match
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    make_model,
    read_records,
    collect_rows,
)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def read_team_results(input_dir):
    """Yield (team, opponent, goal margin, edition) for both sides of each match between distinct teams."""
    for row in read_records(input_dir, "stored_matches"):
        home = row["home_team_id"]
        away = row["away_team_id"]
        if home != away:
            yield home, away, row["home_goals"] - row["away_goals"], row["edition_id"]
            yield away, home, row["away_goals"] - row["home_goals"], row["edition_id"]


def test_circuits_match_reference_connected_components(spark, folder):
    components = {
        team["team_id"]: {team["team_id"]}
        for team in read_records(folder, "stored_teams")
    }
    for team, opponent, _, _ in read_team_results(folder):
        if (
            team in components
            and opponent in components
            and components[team] is not components[opponent]
        ):
            merged = components[team] | components[opponent]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (team, min(members), len(members)) for team, members in components.items()
    ]
    assert_same_rows(collect_rows(jobs.team_circuits(spark, folder)), expected)


def test_long_path_converges_to_one_component_in_few_iterations(spark, monkeypatch):
    calls = []
    original_elect_leaders = graph._elect_leaders
    monkeypatch.setattr(
        graph,
        "_elect_leaders",
        lambda *args: calls.append(1) or original_elect_leaders(*args),
    )
    model = make_model(
        spark,
        matches=[match(team, team, team + 1) for team in range(1, 2000)],
        teams=[(team, str(team), None) for team in range(1, 2001)],
    )
    assert {row[1:] for row in collect_rows(network.find_circuits(model))} == {
        (1, 2000)
    }
    assert len(calls) < 25


def test_win_rank_matches_reference_pagerank(spark, folder):
    winners_by_loser = {team: [] for team, *_ in read_team_results(folder)}
    for team, opponent, margin, _ in read_team_results(folder):
        if margin < 0:
            winners_by_loser[team].append(opponent)
    scores = {team: 1 / len(winners_by_loser) for team in winners_by_loser}
    for _ in range(20):
        dangling_mass = sum(
            scores[team] for team, winners in winners_by_loser.items() if not winners
        )
        contributions = {team: dangling_mass / len(scores) for team in scores}
        for team, winners in winners_by_loser.items():
            for winner in winners:
                contributions[winner] += scores[team] / len(winners)
        scores = {
            team: 0.15 / len(scores) + 0.85 * contributions[team] for team in scores
        }
    assert dict(collect_rows(jobs.team_win_rank(spark, folder))) == pytest.approx(
        scores, rel=1e-10
    )


def test_draws_add_no_edges_to_win_graph(spark):
    matches_df = make_model(
        spark, matches=[match(1, 1, 2, (0, 0)), match(2, 3, 3)]
    ).matches
    assert dict(
        collect_rows(network.compute_win_rank(matches_df, iterations=2))
    ) == pytest.approx({1: 0.5, 2: 0.5})
    assert network.find_win_chains(matches_df).isEmpty()


def test_win_chains_match_reference_bfs(spark, folder):
    wins = [
        (team, opponent)
        for team, opponent, margin, _ in read_team_results(folder)
        if margin > 0
    ]
    win_counts = Counter(winner for winner, _ in wins)
    frontier = sorted(win_counts, key=lambda team: (-win_counts[team], team))[:1]
    visited = {team: (0, None) for team in frontier}
    while frontier:
        edges = sorted(
            win for win in wins if win[0] in frontier and win[1] not in visited
        )
        for winner, loser in edges:
            visited.setdefault(loser, (visited[winner][0] + 1, winner))
        frontier = {loser for _, loser in edges}
    expected = [
        (team, *distance_and_parent) for team, distance_and_parent in visited.items()
    ]
    assert_same_rows(collect_rows(jobs.win_chain_distance(spark, folder)), expected)


def test_margin_ratings_satisfy_linear_system(spark, folder):
    rows = collect_rows(jobs.team_margin_ratings(spark, folder))
    ratings = {team: rating for team, _, rating in rows}
    match_counts = Counter()
    adjusted_margins = Counter()
    for team, opponent, margin, _ in read_team_results(folder):
        match_counts[team] += 1
        adjusted_margins[team] += margin + ratings[opponent]
    assert_same_rows([row[:2] for row in rows], match_counts.items())
    expected = {
        team: adjusted_margins[team] / (match_counts[team] + 5) for team in match_counts
    }
    assert ratings == pytest.approx(expected, abs=1e-3)


def test_solver_raises_when_not_converged(spark):
    constants = [random.Random(node).random() for node in range(30)]
    equations_df = make_df_from_columns(
        spark, node=range(30), diagonal=[2.1] * 30, constant=constants
    )
    edges_df = make_df_from_columns(
        spark, src=range(29), dst=range(1, 30), weight=[1] * 29
    )
    with pytest.raises(NotConvergedError):
        solve_symmetric(
            equations_df, graph.symmetrize_edges(edges_df), 1e-9, max_iterations=2
        )


def test_elo_ratings_match_reference(spark, folder):
    year_by_edition = {
        row["edition_id"]: row["edition_year"]
        for row in read_records(folder, "stored_editions")
    }
    results_by_year = defaultdict(list)
    for *team_result, edition_id in read_team_results(folder):
        if edition_id in year_by_edition:
            results_by_year[year_by_edition[edition_id]].append(team_result)

    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year in sorted(results_by_year):
        residuals_by_team = defaultdict(list)
        for team, opponent, margin in results_by_year[year]:
            actual_score = 0.5 if margin == 0 else margin > 0
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals_by_team[team].append(actual_score - expected_score)
        for team, residuals in residuals_by_team.items():
            new_rating = ratings[team] + 100 * sum(residuals) / len(residuals)
            expected[year, team] = pytest.approx(
                (len(residuals), ratings[team], new_rating), rel=1e-12
            )
            ratings[team] = new_rating

    rows = collect_rows(jobs.team_elo_by_edition(spark, folder))
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected
