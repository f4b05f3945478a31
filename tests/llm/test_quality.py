import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from matchmart.llm import jobs, sql
from matchmart.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    measure_texts,
)
from matchmart.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {start + offset for start in starts for offset in range(n)}


def reference_measures(text, min_repeat):
    text, words, longest_repeat = text or "", split_words(text), 0
    lines = [line for line in text.split("\n") if split_words(line)]
    while repeated_ngram_positions(words, longest_repeat + 1):
        longest_repeat += 1
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(words, 3)),
        sum(
            len(words[position])
            for position in repeated_ngram_positions(words, min_repeat)
        ),
        longest_repeat,
    )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 20])
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    for size in range(70):
        symbols = [*rng.choices(range(alphabet), k=size), rng.choice([-1, alphabet])]
        suffixes = [symbols[start:] for start in range(len(symbols))]
        suffix_array = build_suffix_array(np.array(symbols))
        assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
        prefixes = map(commonprefix, zip([[], *sorted(suffixes)], sorted(suffixes)))
        assert list(build_lcp_array(np.array(symbols), suffix_array)) == list(
            map(len, prefixes)
        )

        ends = [
            start
            + max(
                (
                    len(commonprefix([suffix, other]))
                    for other in suffixes
                    if other is not suffix
                ),
                default=0,
            )
            for start, suffix in enumerate(suffixes)
        ]
        expected = [
            (end - start) * (end > max(ends[:start], default=0))
            for start, end in enumerate(ends)
        ]
        assert list(find_maximal_repeats(np.array(symbols))) == expected


def test_texts_in_a_batch_are_measured_independently():
    rng = random.Random(1)
    rules = QualityRules(min_repeat=4)
    texts = [
        "".join(rng.choices(["a ", "bé ", "c\n", " "], k=n % 60)) for n in range(300)
    ] * 2
    for text, metrics in zip(
        texts[5:], measure_texts(pa.array(texts)[5:], rules).to_pylist()
    ):
        spans = metrics.pop("repeated_spans")
        covered_positions = {
            span["start"] + offset for span in spans for offset in range(span["length"])
        }
        assert tuple(metrics.values()) == reference_measures(text, 4)
        assert covered_positions == repeated_ngram_positions(split_words(text), 4)


def test_long_run_of_one_word_is_a_single_repeated_span():
    [metrics] = measure_texts(pa.array(["la " * 200_000]), QualityRules()).to_pylist()
    assert metrics["longest_repeat"] == 199_999
    assert metrics["repeated_spans"] == [{"start": 0, "length": 200_000}]


def test_edge_case_rows_are_measured_and_filtered_independently(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = assess_quality(docs).drop("repeated_spans", "base_failed", "kept")
    expected = [
        (doc_id, *reference_measures(text, QualityRules.min_repeat))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(collect_rows(result), expected)
    passing_rows = [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 50
    ]
    assert_same_rows(collect_ids_and_texts(drop_low_quality(docs)), passing_rows)


def test_each_rule_rejects_independently(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        return f"{make_random_text(1, repeat_length)} {make_random_text(2, filler_length)} {make_random_text(1, repeat_length)}"

    cases = {
        make_random_text(1, 49): (True, False),
        make_random_text(1, 50): (False, True),
        make_text_with_repeat(30, 40): (True, False),
        make_text_with_repeat(22, 56): (False, False),
        make_text_with_repeat(10, 80): (False, True),
        make_text_with_repeat(151, 3000): (False, False),
        make_text_with_repeat(150, 3000): (False, True),
    }
    result = assess_quality(make_documents_df(spark, enumerate(cases))).collect()
    assert [(row.base_failed, row.kept) for row in sorted(result)] == list(
        cases.values()
    )


def test_job_base_metrics_match_reference_sql(spark, data_dir):
    result = jobs.quality_verdicts(spark, data_dir).select(
        "doc_id", *BASE_MEASURES, "base_failed"
    )
    assert_matches_sql(result, data_dir, sql.BASE_QUALITY_METRICS)
