"""Quality filters that reject short or repetitive documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchmart.llm.batches import (
    build_list_array,
    build_struct_array,
    make_text_udf,
    text_or_empty,
)
from matchmart.llm.suffix_array import repeat_coverage_mask, find_maximal_repeats
from matchmart.llm.words import Words

SYMBOL_PATTERN = "[#*$%&|<>]"
METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_chars long, longest_repeat long, repeated_spans array<struct<start: long, length: long>>
"""
# Suffix sorting is fastest when the arrays fit in the CPU cache.
BATCH_BYTES = 2**19


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent
    of them in duplicate n-grams of length ``window_words``. The repetition rules apply to maximal
    repeats: those of at least ``min_repeat`` words may cover up to ``max_covered_share`` of the
    word characters, and none may be longer than ``max_repeat``.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered_share: float = 0.35
    max_repeat: int = 150

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_window_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        return (
            ~self.base_failed(metrics)
            & (
                metrics["covered_chars"]
                <= self.max_covered_share * metrics["word_chars"]
            )
            & (metrics["longest_repeat"] <= self.max_repeat)
        )


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))
    is_duplicate = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    _, first_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.codes, return_index=True
    )
    is_duplicate[first_indices] = False
    return lines.totals(is_duplicate)


def _find_covered_spans(
    is_covered: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Return each text's spans of covered words. End-of-text sentinels are never covered."""
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    spans = build_struct_array(
        start=starts - text_starts[text_indices], length=ends - starts
    )
    return build_list_array(spans, text_indices, len(text_starts))


def measure_texts(texts: pa.StringArray, rules: QualityRules) -> pa.StructArray:
    """Compute each text's ``METRICS_SCHEMA`` fields using one word-level suffix array per batch."""
    words = Words.of(texts)
    # Each text gets a disjoint symbol range, whose highest value is its end-of-text sentinel.
    alphabet_size = len(words.distinct) + 1
    sentinels = np.arange(1, len(texts) + 1) * alphabet_size - 1
    repeat_lengths = find_maximal_repeats(
        words.with_ends(words.owners * alphabet_size + words.codes, sentinels)
    )
    is_covered = repeat_coverage_mask(repeat_lengths, rules.min_repeat)

    n_words = words.counts()
    positions = words.places()
    text_starts = np.cumsum(n_words + 1) - n_words - 1
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    return build_struct_array(
        n_words=n_words,
        word_chars=words.totals(word_lengths),
        n_symbols=pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.totals(
            repeat_coverage_mask(repeat_lengths, rules.window_words)[positions]
        ),
        covered_chars=words.totals(word_lengths * is_covered[positions]),
        longest_repeat=np.maximum.reduceat(repeat_lengths, text_starts),
        repeated_spans=_find_covered_spans(is_covered, text_starts),
    )


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> Column:
    kernel = partial(measure_texts, rules=rules)
    return make_text_udf(docs.sparkSession, kernel, METRICS_SCHEMA, BATCH_BYTES)(
        text_or_empty()
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``METRICS_SCHEMA`` fields, ``base_failed`` and ``kept`` per document.

    A repeat is a word sequence that occurs at least twice in one text, possibly overlapping. All
    occurrences count. ``repeated_spans`` is the union of repeats of at least ``rules.min_repeat``
    words, with zero-based word offsets.

    Texts are never truncated, and thresholds are inclusive. Null, empty and blank texts have zero
    metrics and fail the length check. Rows are evaluated independently, including those with null
    or duplicate ids. Other columns are ignored; empty input produces empty output.
    """
    metrics = col("measures")
    return docs.select(
        "doc_id", _compute_metrics(docs, rules).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and without a shuffle."""
    return docs.filter(rules.kept(_compute_metrics(docs, rules)))
