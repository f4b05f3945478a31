import math
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from matchmart.llm import jobs, production
from matchmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from matchmart.llm.packing_plan import fit_patterns, plan_packing
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.llm.test_token_counts import reference_token_ids
from tests.support import assert_same_rows, make_df_from_columns, read_records


def expected_pieces(rows, tokenizer_path, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_path, [text for _, text in rows])
    ):
        ends = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
        encoded = np.array([*ids, 0], "<u4")
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, encoded[start:end].tobytes()


def count_sequences(packed_rows, capacity):
    """Count the sequences, asserting that each is within capacity and has no gaps or overlaps."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_fit_recovers_patterns_from_histogram():
    lengths = [*[50, 30, 20] * 400, *[34, 33, 33] * 250, *[61, 39] * 70, *[100] * 9]
    histogram = np.bincount(lengths)
    pattern_counts = {
        pattern: round(count) for pattern, count in fit_patterns(histogram).items()
    }
    assert +Counter(pattern_counts) == {
        (50, 30, 20): 400,
        (34, 33, 33): 250,
        (61, 39): 70,
        (100,): 9,
    }
    assert (
        sum(plan_packing(histogram).values()) == 729 < best_fit_decreasing(lengths, 100)
    )


@pytest.mark.parametrize(
    "typical, common", [(20, 1), (150, 512), (150, 175), (150, 280), (400, 7)]
)
def test_plan_packs_every_piece_and_is_comparable_to_best_fit_decreasing(
    typical, common
):
    sampled_lengths = (
        np.random.default_rng(0).lognormal(math.log(typical), 0.8, 6000).astype(int)
        % 512
        + 1
    )
    lengths = [*sampled_lengths.tolist(), *[common] * 3000]
    plan = plan_packing(np.bincount(lengths, minlength=513))
    assert max(map(sum, plan)) <= 512
    assert Counter(
        length for pattern, count in plan.items() for length in pattern * count
    ) == Counter(lengths)
    assert sum(plan.values()) <= 1.005 * best_fit_decreasing(lengths, 512)


def test_plan_stays_small_for_billions_of_pieces():
    histogram = np.r_[
        0, np.random.default_rng(0).integers(10**8, 10**9, 256) // np.arange(1, 257)
    ]
    plan = plan_packing(histogram)
    assert len(plan) < 3000
    assert sum(plan.values()) <= 1.001 * (histogram @ np.arange(257)) / 256


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(
    spark, tokenizer_file, as_if_large
):
    tokenizer_path = tokenizer_file(production.BYTE_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, make_edge_case_rows()), tokenizer_path, 64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        expected_pieces(make_edge_case_rows(), tokenizer_path, 64),
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 64)
    for row in packed_rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert (row.offset, row.length, row.doc_id, row.start) in sequences[
            row.sequence_id
        ].pieces


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df_from_columns(spark, length=[5, 11, 0, None]), 10)


def test_job_sequence_count_is_near_lower_bound(spark, data_dir, tokenizer_file):
    rows = [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]
    pieces = expected_pieces(rows, tokenizer_file(production.BYTE_TOKENIZER), 2048)
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
