"""Evaluate the ML models on held-out editions, computing the error metrics without Spark."""

import math
from statistics import mean, median

import numpy as np
import pytest

from matchmart.learning import jobs
from matchmart.learning.evaluation import read_evaluation
from matchmart.learning.profiles import fit_team_profiles
from tests.samples import YEARS, match, make_dirty_tables
from tests.support import (
    assert_same_rows,
    make_model,
    read_records,
    collect_rows,
    write_tables,
)

PREDICTORS = [
    jobs.predict_match_goals,
    jobs.predict_match_outcome,
    jobs.estimate_attendance,
]


def split(input_dir, keep=lambda row: row["home_team_id"] != row["away_team_id"]):
    """Split matches that satisfy ``keep`` into training (before 2018) and test (2018 onward) sets."""
    year_by_edition = {
        row["edition_id"]: row["edition_year"]
        for row in read_records(input_dir, "stored_editions")
    }
    train, test = [], []
    for row in filter(keep, read_records(input_dir, "stored_matches")):
        if row["edition_id"] in year_by_edition:
            (train if year_by_edition[row["edition_id"]] < 2018 else test).append(row)
    return train, test


def collect_by_match(result_df, expected_matches):
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted(
        row["match_id"] for row in expected_matches
    )
    return {row[0]: row[1:] for row in rows}


def test_goals_model_beats_mean_baseline(spark, data_dir, tmp_path):
    def get_goals(rows):
        return np.array([(row["home_goals"], row["away_goals"]) for row in rows]).clip(
            min=0
        )

    train, test = split(data_dir)
    predictions = collect_by_match(
        jobs.predict_match_goals(spark, data_dir, str(tmp_path)), test
    )
    mse = np.mean(
        (get_goals(test) - [predictions[row["match_id"]] for row in test]) ** 2
    )
    baseline_mse = np.mean((get_goals(test) - get_goals(train).mean(axis=0)) ** 2)
    assert mse < 0.96 * baseline_mse
    evaluation = read_evaluation(spark, str(tmp_path), jobs.GOALS_TABLE)
    assert (evaluation.model, evaluation.baseline) == pytest.approx((mse, baseline_mse))


def test_outcome_model_beats_class_prior_baseline(spark, data_dir, tmp_path):
    def get_label(row):
        return 1 - np.sign(row["home_goals"] - row["away_goals"])

    train, test = split(data_dir)
    probabilities = collect_by_match(
        jobs.predict_match_outcome(spark, data_dir, str(tmp_path)), test
    )
    priors = np.bincount([get_label(row) for row in train]) / len(train)
    log_loss = mean(
        -math.log(probabilities[row["match_id"]][get_label(row)]) for row in test
    )
    baseline_log_loss = mean(-math.log(priors[get_label(row)]) for row in test)
    assert log_loss < 0.99 * baseline_log_loss
    evaluation = read_evaluation(spark, str(tmp_path), jobs.OUTCOMES_TABLE)
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (log_loss, baseline_log_loss), rel=1e-4
    )


def test_attendance_model_beats_median_baseline(spark, data_dir, tmp_path):
    train, test = split(data_dir, keep=bool)
    train_labels = [row["attendance"] for row in train if (row["attendance"] or 0) > 0]
    unlabeled_rows = [row for row in train if (row["attendance"] or 0) <= 0]
    estimates = collect_by_match(
        jobs.estimate_attendance(spark, data_dir, str(tmp_path)), test + unlabeled_rows
    )
    labeled_pairs = [pair for pair in estimates.values() if (pair[0] or 0) > 0]
    train_median = median(train_labels)
    mae = mean(abs(actual - estimate) for actual, estimate in labeled_pairs)
    baseline_mae = mean(abs(actual - train_median) for actual, _ in labeled_pairs)
    assert mae < 0.75 * baseline_mae
    evaluation = read_evaluation(spark, str(tmp_path), jobs.ATTENDANCE_TABLE)
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (mae, baseline_mae), rel=1e-3
    )


@pytest.mark.parametrize("job", PREDICTORS)
def test_holdout_results_do_not_leak_into_predictions(spark, odd_dir, tmp_path, job):
    tables = make_dirty_tables()
    holdout_edition_ids = {
        edition_id for edition_id, year in enumerate(YEARS, 1) if year >= 2018
    }
    for row in tables["stored_matches"]:
        if row["edition_id"] in holdout_edition_ids:
            row.update(
                home_goals=8,
                away_goals=row["match_id"] % 9,
                attendance=1e6,
                win_note="x",
            )
    original, altered = (
        collect_rows(job(spark, input_dir).drop("attendance"))
        for input_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert original and all(
        0 < value < math.inf for row in original for value in row[1:]
    )
    assert_same_rows(altered, original)


@pytest.mark.parametrize(
    "history",
    [
        [],
        [match(1, score=(0, 0), attendance=math.inf)],
        [
            match(1, score=(10**12, -3), attendance=1e300),
            match(2, 3, 4, attendance=1e-300),
        ],
    ],
    ids=["nothing", "goalless", "extreme"],
)
def test_predictions_are_valid_with_degenerate_training_data(spark, tmp_path, history):
    test = [match(8, edition_id=2), match(9, 77, 1, edition_id=2)]
    input_dir = write_tables(
        tmp_path, stored_matches=history + test, stored_editions=[(1, 2014), (2, 2018)]
    )
    goals, probabilities, attendance = (
        collect_by_match(job(spark, input_dir), test).values() for job in PREDICTORS
    )
    assert all(0 <= value < math.inf for row in goals for value in row)
    assert all(
        0 < min(row) and max(row) < 1 and sum(row) == pytest.approx(1)
        for row in probabilities
    )
    assert all(0 < estimate < math.inf for _, estimate in attendance)


def test_profile_clusters_are_compact(spark, data_dir):
    features_by_team = {}
    for row in read_records(data_dir, "stored_matches"):
        if row["home_team_id"] != row["away_team_id"]:
            for side, opponent_side in (("home", "away"), ("away", "home")):
                scored = row[f"{side}_goals"]
                conceded = row[f"{opponent_side}_goals"]
                features = (scored, conceded, scored > conceded, scored == conceded)
                features_by_team.setdefault(row[f"{side}_team_id"], []).append(features)
    expected = [
        (team, *np.mean(rows, axis=0))
        for team, rows in features_by_team.items()
        if len(rows) >= 6
    ]
    teams = collect_rows(jobs.cluster_team_profiles(spark, data_dir))
    assert_same_rows([team[:5] for team in teams], expected)

    points, labels = np.array([team[1:5] for team in teams]), np.array(
        [team[5] for team in teams]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    "games, score, labels", [(5, (1, 0), 0), (6, (1, 1), 1), (6, (1, 0), 2)]
)
def test_profiles_handle_fewer_teams_than_clusters(spark, games, score, labels):
    matches_df = make_model(
        spark, matches=[match(match_id, score=score) for match_id in range(games)]
    ).matches
    assert fit_team_profiles(matches_df).select("profile").distinct().count() == labels
