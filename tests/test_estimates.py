"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from matchmart import open_model
from matchmart.estimates import jobs, sketches
from matchmart.schema import ROLES, SIDES
from matchmart.views import matches_with_year
from tests.support import read_records, collect_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def read_trimmed_raw_rows(folder):
    return [
        {
            name: (text or "").strip(" ")
            for name, text in row.items()
            if name != "row_no"
        }
        for row in read_records(folder, "raw_matches")
    ]


def read_matches_with_year(folder):
    year_by_edition = {
        row["edition_id"]: row["edition_year"]
        for row in read_records(folder, "stored_editions")
    }
    matches = read_records(folder, "stored_matches")
    return [
        (year_by_edition[row["edition_id"]], row)
        for row in matches
        if row["edition_id"] in year_by_edition
    ]


def test_dimension_sizes(spark, folder):
    raw_rows = read_trimmed_raw_rows(folder)
    venues = {(row["stadium_name"], row["city_name"]) for row in raw_rows}
    officials = {row[role] for row in raw_rows for role in ROLES if "(" in row[role]}
    members = {
        "city": {row["city_name"] for row in raw_rows},
        "stadium": set(filter(all, venues)),
        "team": {row[f"{side}_team_name"] for row in raw_rows for side in SIDES},
        "stage": {row["stage_name"] for row in raw_rows},
        "official": {value.split("(")[0].strip(" ") for value in officials},
        "match": {row["match_id"] for row in raw_rows},
    }
    expected = {
        dimension: approx_estimate(len(values - {""}))
        for dimension, values in members.items()
    }
    assert dict(collect_rows(jobs.approx_dimension_sizes(spark, folder))) == expected


def assert_frequency_estimates(estimates, counts):
    total = counts.total()
    assert {
        name for name, count in counts.items() if count >= 0.0005 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.0004 * total
        assert abs(estimate - counts[name]) <= 0.0001 * total


def test_frequent_teams(spark, folder):
    names = (
        row[f"{side}_team_name"]
        for row in read_trimmed_raw_rows(folder)
        for side in SIDES
    )
    estimates = dict(collect_rows(jobs.approx_frequent_teams(spark, folder)))
    assert_frequency_estimates(estimates, Counter(filter(None, names)))


def test_frequent_teams_when_cardinality_exceeds_sketch_capacity(spark):
    raw_df = spark.range(400_000, numPartitions=3).selectExpr(
        "id AS row_no",
        "concat('Regular ', floor(sqrt(id))) AS home_team_name",
        "if(id % 3 = 0, 'Host', concat('Guest ', id)) AS away_team_name",
        "'' AS home_initials",
        "'' AS away_initials",
    )
    team_names = raw_df.select("home_team_name", "away_team_name").toArrow()
    counts = Counter(
        name for column in team_names.columns for name in column.to_pylist()
    )
    assert_frequency_estimates(
        dict(collect_rows(sketches.estimate_frequent_teams(raw_df))), counts
    )


def test_attendance_quantiles(spark, folder):
    attendance_by_year = defaultdict(list)
    for year, row in read_matches_with_year(folder):
        if row["attendance"] is not None:
            attendance_by_year[year].append(row["attendance"])
            attendance_by_year[None].append(row["attendance"])

    result = collect_rows(jobs.approx_attendance_quantiles(spark, folder))
    assert Counter(row[0] for row in result) == Counter(list(attendance_by_year))
    for year, count, *quantiles in result:
        values = sorted(attendance_by_year[year])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.005) * count + 1
            assert bisect_right(values, quantile) >= (probability - 0.005) * count - 1


def test_pairings_to_date(spark, folder):
    pairs_by_year = defaultdict(list)
    for year, row in read_matches_with_year(folder):
        if row["home_team_id"] != row["away_team_id"]:
            pairs_by_year[year].append(
                frozenset((row["home_team_id"], row["away_team_id"]))
            )
    seen_pairs, expected = set(), []
    for year, pairs in sorted(pairs_by_year.items()):
        seen_pairs.update(pairs)
        expected.append(
            (
                year,
                len(pairs),
                approx_estimate(len(set(pairs))),
                approx_estimate(len(seen_pairs)),
            )
        )
    assert sorted(collect_rows(jobs.approx_pairings_to_date(spark, folder))) == expected


def test_incremental_summaries_match_full_recompute(spark, odd_dir):
    matches_df = matches_with_year(open_model(spark, odd_dir))
    earlier_df = sketches.build_pairing_summaries(matches_df.filter("match_id < 500"))
    later_df = sketches.build_pairing_summaries(matches_df.filter("match_id >= 500"))
    expected_df = sketches.estimate_cumulative_pairings(
        sketches.build_pairing_summaries(matches_df)
    )
    assert collect_rows(
        sketches.estimate_cumulative_pairings(earlier_df.union(later_df))
    ) == collect_rows(expected_df)
