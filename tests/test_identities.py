"""Entity resolution tests. All officials are fictional, and the misspellings are intentional."""

import random
import string
from collections import defaultdict

from matchmart.matching.jobs import resolve_official_identities
from matchmart.matching.officials import resolve_identities
from matchmart.schema import RAW_SCHEMA, ROLES
from tests.samples import make_raw_row
from tests.support import make_df, read_records


def resolve(spark, crews):
    rows = [
        make_raw_row(row_no, **dict(zip(ROLES, crew)))
        for row_no, crew in enumerate(crews)
    ]
    return {
        row.written_as: row
        for row in resolve_identities(make_df(spark, rows, RAW_SCHEMA)).collect()
    }


def test_merges_name_variants_but_not_distinct_people(spark):
    ann, bo = "MÖLDER Ann (AAA)", "TREVIK Bo (BBB)"
    variants = {
        "mölder ann (aaa)": None,
        "MÖLDER  Ann( AAA)\t": None,
        "MÖLDER Ann (AAA) (reserve)": None,
        "MÖLDER Ann": None,
        'li">MÖLDER Ann (AAA)': None,
        "M\ufffdLDER Ann (AAA)": None,
        "MÖLDER Ann (QZX)": bo,
        "MÖLER Ann": bo,
    }
    non_matching_crews = [
        ["MÖLDER Ann (CCC)", "OTHER Cy (CCC)"],
        ["MÖLDER Anna (DDD)"],
        ["MÖLDER Ana (AAA)", ann],
        *[["TREVIK Jo (BBB)"]] * 9,
    ]
    resolved = resolve(
        spark,
        [*[[ann, bo]] * 10, *variants.items(), *non_matching_crews, ["(AAA)", " "]],
    )

    person = resolved[ann]
    spellings = {
        text for text, row in resolved.items() if row.person_id == person.person_id
    }
    assert spellings == {ann, *variants}
    assert (person.person_name, person.person_country) == ("MÖLDER Ann", "AAA")
    assert (person.mentions, person.person_matches) == (11, 11 + len(variants))
    assert len({row.person_id for row in resolved.values()}) == 7


def test_corrupted_mentions_resolve_to_correct_person(spark):
    rng = random.Random(5)

    def make_word(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    def make_noisy_mention(name, country):
        if rng.random() >= 0.05:
            return f"{name} ({country})"
        typo_index = rng.randrange(7)
        return rng.choice(
            [
                name,
                f"{name} ({country})".lower(),
                f"{name[:typo_index]}{name[typo_index + 1:]} ({country})",
                f"{name[:typo_index]}\ufffd{name[typo_index + 1:]} ({country})",
                f"{name} (QZX)",
            ]
        )

    regions = [
        [
            (f"{make_word(7).upper()} {make_word(4).title()}", f"X{region % 9}")
            for _ in range(6)
        ]
        for region in range(50)
    ]
    ground_truth, crews = {}, []
    for _ in range(3000):
        people = rng.sample(rng.choice(regions), 3)
        crews.append([make_noisy_mention(*person) for person in people])
        ground_truth.update(zip(crews[-1], people))

    resolved = resolve(spark, crews)
    num_correct = sum(
        (row.person_name, row.person_country) == ground_truth[text]
        for text, row in resolved.items()
    )
    assert resolved.keys() == ground_truth.keys() and num_correct >= 0.99 * len(
        ground_truth
    )
    clusters = defaultdict(set)
    for text, row in resolved.items():
        clusters[row.person_id].add(ground_truth[text])
    assert all(len(people) == 1 for people in clusters.values())


def test_every_named_mention_resolves_to_one_person(spark, odd_dir, as_if_large):
    raw_rows = read_records(odd_dir, "raw_matches")
    values = [(row[role] or "").strip(" ") for row in raw_rows for role in ROLES]
    named_mentions = [value for value in values if value.split("(")[0]]
    resolved = resolve_official_identities(spark, odd_dir).collect()
    assert sorted(row.written_as for row in resolved) == sorted(set(named_mentions))
    assert sum(row.mentions for row in resolved) == len(named_mentions)


def test_no_officials(spark, empty_dir):
    assert resolve_official_identities(spark, empty_dir).isEmpty()
