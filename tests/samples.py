"""Sample test rows. All names are fictional, and the corrupted text is intentional."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from matchmart.schema import GOAL_COLUMNS, MATCHES, ROLES

NOON = datetime(2023, 3, 6, 12, tzinfo=UTC)

BLANKS = [None, "", "  "]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *"2.7 3* +1 -1 2e1 w/o 12,500 1.25e+04 NaN Infinity .5 7. - +-2 0017 1e ٣".split(),
    " 4 ",
    "\t5",
    "6\n",
    "9223372036854775808",
]
TEAM_NAMES = [
    "Avalon",
    "Avalon II",
    "AVALON",
    "Avalo",
    "Borea",
    "Borea\t",
    "Borea\u00a0",
    "Côte",
    "CÔTE",
    "Co\u0302te",
    "C\ufffdte",
    "C\U0001f3c6te",
    "A.B (x)",
    "Delos, Isle of",
    "X",
    "Y",
]
CITY_NAMES = ["Alfa", " Alfa", "Beta", "Ömega", "\U0001f3df", "\ufb01n"]
OFFICIALS = [
    *BLANKS,
    "ONE Ann (AAA)",
    " ONE Ann (BBB) ",
    "ONE Ann",
    "one ann (aaa)",
    "TWO Bo( CCC)\t",
    "TWO Bo ()",
    "ACE Cy (DDD) (reserve)",
    "FOUR Di (EEE",
    "(FFF)",
    "FIVE) Ed",
]
KICKOFFS = [
    None,
    "",
    "07 Jun 1938 - 15:00",
    "07 June 1938 - 15:45",
    "29 Feb 2000 - 00:00",
    "30 September 1900 - 23:59",
    "29 Feb 1900 - 10:00",
    "31 Apr 1950 - 10:00",
    "00 May 1950 - 10:00",
    "01 May 1899 - 10:00",
    "01 MAY 1950 - 10:00",
    "01 Sept 1950 - 10:00",
    "1 May 1950 - 10:00",
    "01 May 1950 - 24:00",
    "01 May 1950",
    "01 May 1950 - 10:00\n",
]
NOTES = [
    None,
    None,
    None,
    "AVALON II won on penalties",
    "côte won",
    "AxB (x) won",
    "Coin toss",
]
STAGE_NAMES = [
    "Final",
    "FINAL",
    "Group 1",
    "Group 7",
    "Group H",
    "group a",
    "First round",
    "Idle",
]
YEARS = [2010, 1930, 2002, 2014, 2018, 1998, 2022, 1942]
_NAME_CHAIN = ["Guest 1", *(f"Former {i}" for i in range(30)), "Guest 2"]
_NAME_EDGES = [
    *zip(_NAME_CHAIN, _NAME_CHAIN[1:]),
    *(("Avalon", alias) for alias in (" AVALON ", "Avalo", "Avalo", "Avalon", *BLANKS)),
    *(
        ("Borea\t", "Borea"),
        ("Borea", "Borea\t"),
        ("", "X"),
        ("Y", ""),
        ("côte", "CÔTE"),
    ),
]
NAME_PAIRS = [(i, *names) for i, names in enumerate(_NAME_EDGES)]


def make_raw_row(row_no, **changes):
    """Return a valid raw row whose match id defaults to ``row_no``."""
    return {
        "row_no": row_no,
        "match_id": str(row_no),
        "edition_year": "2002",
        "stage_name": "Final",
        "stadium_name": "Arena",
        "city_name": "Alfa",
        "home_team_name": "Avalon",
        "away_team_name": "Borea",
        "home_goals": "1",
        "away_goals": "0",
    } | changes


def match(match_id, home=1, away=2, score=(1, 0), **changes):
    return {
        "match_id": match_id,
        "edition_id": 1,
        "stage_id": 1,
        "home_team_id": home,
        "away_team_id": away,
        "home_goals": score[0],
        "away_goals": score[1],
    } | changes


def make_message(message_id, row, sent_minute=0, delay_minutes=1):
    sent_at = None if sent_minute is None else NOON + timedelta(minutes=sent_minute)
    received_at = (sent_at or NOON) + timedelta(minutes=delay_minutes)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "received_at": received_at,
    } | row


def _sample_value(rng, typical_values, edge_cases, edge_case_rate=0.08):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _make_dirty_raw_row(rng, row_no):
    if rng.random() < 0.05:
        return {"row_no": row_no}
    edge_case_ids = [*EDGE_CASE_NUMBERS, "9223372036854775807", "-9223372036854775808"]
    return {
        "row_no": row_no,
        "match_id": _sample_value(
            rng, ["7", *map(str, rng.sample(range(600), 2))], edge_case_ids, 0.15
        ),
        "edition_year": _sample_value(
            rng, ["2026", *map(str, YEARS)], EDGE_CASE_NUMBERS
        ),
        "kickoff_text": rng.choice([" 07 Jun 1938 - 15:00 ", *KICKOFFS]),
        "stage_name": _sample_value(rng, [" Final", "Replay", *STAGE_NAMES], BLANKS),
        "stadium_name": _sample_value(
            rng, ["Arena", "Arena ", 'The "Old" Bowl', "Arena A"], BLANKS
        ),
        "city_name": _sample_value(rng, CITY_NAMES, BLANKS),
        "home_team_name": _sample_value(rng, [" Avalon "] * 8 + TEAM_NAMES, BLANKS),
        "away_team_name": _sample_value(rng, [*TEAM_NAMES, f"Rare {row_no}"], BLANKS),
        "home_initials": _sample_value(rng, ["AVA", " AVA"], BLANKS, 0.03),
        "away_initials": _sample_value(rng, ["AVA"], [*BLANKS, "BOR"], 0.03),
        **{
            name: _sample_value(rng, list("01234"), EDGE_CASE_NUMBERS, 0.2)
            for name in GOAL_COLUMNS
        },
        "attendance": _sample_value(rng, ["100", "2500"], EDGE_CASE_NUMBERS, 0.5),
        "win_note": rng.choice([*NOTES, " ", " padded "]),
        **{role: rng.choice(OFFICIALS) for role in ROLES},
    }


def _make_dirty_match(rng, match_id):
    """Return a random match. Team 1 hosts a third of all matches; id 99 is an orphan foreign key."""
    orphan_ids = [99]
    skewed_team_ids = [1] * 7 + list(range(-1, 14))
    return match(
        match_id,
        _sample_value(rng, skewed_team_ids, orphan_ids, 0.03),
        _sample_value(rng, [*range(-1, 14), 20 + match_id % 9], orphan_ids, 0.03),
        (_sample_value(rng, range(5), [-1, 9]), _sample_value(rng, range(4), [-2, 11])),
        edition_id=_sample_value(rng, range(1, len(YEARS)), orphan_ids, 0.03),
        stage_id=_sample_value(rng, range(1, len(STAGE_NAMES)), orphan_ids, 0.03),
        stadium_id=_sample_value(rng, [1, 1, 2, 3, 4], [None, 99]),
        **{
            f"{role}_id": _sample_value(rng, range(1, 6), [None, None, 99])
            for role in ROLES
        },
        kickoff_text=_sample_value(rng, KICKOFFS[:3], KICKOFFS, 0.4),
        home_goals_ht=_sample_value(rng, range(3), [None, -1]),
        away_goals_ht=_sample_value(rng, range(3), [None, 7]),
        attendance=_sample_value(
            rng, [rng.randrange(900) / 2, 400.0], [None, None, 0.0, -5.0], 0.3
        ),
        win_note=rng.choice(NOTES),
    )


def _make_dirty_feed(rng, stored_matches):
    feed = []
    for i in range(300):
        row = _make_dirty_match(
            rng, rng.choice([7000, *rng.sample(range(900, 1100), 2)])
        )
        if rng.random() < 0.1:
            row = dict(rng.choice(stored_matches))
        if rng.random() < 0.15:
            row |= {"home_goals": None, "away_goals": None}
        if rng.random() < 0.15:
            row[rng.choice(MATCHES.required_columns)] = None
        sent_minute = rng.choice([None, -60 * 24 * 40, *range(0, 300, 30)])
        feed.append(
            make_message(3 * i, row, sent_minute, rng.choice([-5, 1, 60, 61, 20_000]))
        )
    return feed + rng.choices(feed, k=20) + [feed[0]] * 100


def make_dirty_tables(seed=7):
    """Generate small input tables with dirty values, hot keys and orphan foreign keys."""
    rng = random.Random(seed)
    raw_rows = [_make_dirty_raw_row(rng, 2 * i - 9) for i in range(500)]
    stored_matches = [
        _make_dirty_match(rng, i) for i in [*range(-30, 1000, 3), 2**62, 2**62 + 1]
    ]
    stored_matches += [
        row | {"match_id": row["match_id"] + 1} for row in stored_matches[:12]
    ]
    feed = _make_dirty_feed(rng, stored_matches)
    for rows in (raw_rows, stored_matches, feed):
        rng.shuffle(rows)
    teams = [*enumerate(rng.sample(TEAM_NAMES, len(TEAM_NAMES)), -1)]
    teams += [(20 + i, f"Guest {9 - i}") for i in range(9)]
    return {
        "raw_matches": raw_rows,
        "match_feed": feed,
        "team_name_pairs": list(NAME_PAIRS),
        "stored_matches": stored_matches,
        "stored_editions": list(enumerate(YEARS, 1)),
        "stored_stages": list(enumerate(STAGE_NAMES, 1)),
        "stored_cities": [(5, "Alfa"), (2, "Beta"), (9, "Idle")],
        "stored_stadiums": [
            (1, "Arena", 5),
            (2, "Arena", 2),
            (3, "Bowl", 5),
            (4, "Lost", 99),
            (8, "Idle", 9),
        ],
        "stored_teams": [(*team, rng.choice([None, "", "AVA"])) for team in teams],
        "stored_officials": [
            (1, "ONE Ann", None),
            (2, "TWO Bo", ""),
            (3, "SIX Fay", "AAA"),
            (4, "SEVEN Gus", "BBB"),
            (5, "EIGHT Hal", "%s"),
            (40, "IDLE Ivy", "CCC"),
        ],
    }
