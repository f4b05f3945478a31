import random
import re
from itertools import combinations

import pytest
import xxhash

from matchmart.llm import jobs, simhash
from matchmart.llm.keepers import filter_survivors
from matchmart.llm.pigeonring import build_spanning_edges
from matchmart.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    read_records,
    collect_rows,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return signed(int("0" + "".join(bits), 2))


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return components


def hamming_components(fingerprints, distance):
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
        ),
    )


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = hamming_components(fingerprints, 4)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_fingerprints_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb"(?s).{1,%d}\S*" % stretch))
    for text in [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", make_random_text(0, 500)]:
        assert simhash.fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, bucket_rows", [(4, 2048), (4, 40), (7, 2048), (1, 8), (0, 8)]
)
def test_spanning_edge_components_match_brute_force(spark, distance, bucket_rows):
    rng = random.Random(distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randrange(2)) for centre in centres),
    }
    fingerprints |= {
        flip_random_bits(centres[5], rng.randrange(2, 8)) for _ in range(200)
    }
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = materialize(make_df_from_columns(spark, fingerprint=fingerprints))
    edges = collect_rows(build_spanning_edges(fingerprints_df, distance, bucket_rows))
    assert connected_components(fingerprints, edges) == hamming_components(
        fingerprints, distance
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, as_if_large):
    original = make_random_text(20, 900)
    near_duplicates = [(1000 + i, f"{original} extra{i}") for i in range(40)]
    rows = [*make_edge_case_rows(), *near_duplicates, (999, original.upper())]
    docs = make_documents_df(spark, rows)
    result = simhash.find_near_duplicates(docs)
    expected = list(expected_groups(rows))
    assert_same_rows([row[:4] for row in collect_rows(result)], expected)
    assert expected[-1][2:] == (999, 41)

    expected_survivors = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(
        collect_ids_and_texts(filter_survivors(docs, result)), expected_survivors
    )


def test_job_matches_all_pairs_comparison(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            component_id,
            size,
            doc_id == component_id,
        )
        for doc_id, fingerprint, component_id, size in expected_groups(rows)
    ]
    assert_same_rows(collect_rows(jobs.simhash_components(spark, data_dir)), expected)
