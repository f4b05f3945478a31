import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from matchmart.llm import jobs, word_pairs
from matchmart.llm.class_model import score_documents, train_class_model
from matchmart.llm.word_classes import (
    class_pair_counts,
    exchange_classes,
    log_likelihood,
)
from matchmart.llm.word_pairs import count_word_pairs, exchange_all_words
from matchmart.llm.words import Words
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import read_records

END_TOKEN = "\n"


def tokens_of(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def expected_unigram_scores(texts, counts):
    total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), score


def expected_class_scores(texts, training_texts, word_to_class, n_classes):
    """Yield each text's reference log probability, reusing only the model's word classes."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    bigram_counts = np.zeros((n_classes, n_classes))
    class_totals = np.ones(n_classes)
    for token, count in counts.items():
        class_totals[word_to_class[token]] += count + 1
    # Out-of-vocabulary words are never assigned to the end token's class.
    class_totals[word_to_class[END_TOKEN]] = counts[END_TOKEN] + 1
    for tokens in map(tokens_of, training_texts):
        for prev_token, token in zip([END_TOKEN, *tokens], tokens):
            bigram_counts[word_to_class[prev_token], word_to_class[token]] += 1
    class_priors = (bigram_counts.sum(axis=0) + 1) / (bigram_counts.sum() + n_classes)
    n_successors = [max(1, np.count_nonzero(row)) for row in bigram_counts]
    transition_probs = [
        (row + n * class_priors) / (row.sum() + n)
        for row, n in zip(bigram_counts, n_successors)
    ]
    assert np.allclose(np.sum(transition_probs, axis=1), 1)

    def probability(prev_token, token):
        token_class = word_to_class[token]
        return (
            transition_probs[word_to_class[prev_token]][token_class]
            * (counts[token] + 1)
            / class_totals[token_class]
        )

    for tokens in map(tokens_of, texts):
        yield sum(map(math.log10, map(probability, [END_TOKEN, *tokens], tokens)))


def assign_word_classes(words, model):
    """Map each word to its class in the model.

    Unknown words get the most common class for their suffix, or else the most common overall.
    """
    known_classes = dict(
        zip(model.tables.frequent_words.to_pylist(), model.tables.frequent_classes)
    )
    known_classes |= {row.word: row.word_class for row in model.rare_words.collect()}

    def infer_class(word):
        suffix_classes = [
            known_classes[other] for other in known_classes if other[-3:] == word[-3:]
        ]
        return np.bincount(suffix_classes or [*known_classes.values()] or [1]).argmax()

    return {
        word: known_classes[word] if word in known_classes else infer_class(word)
        for word in words
    } | {END_TOKEN: 0}


def test_exchange_clustering_recovers_word_classes_of_small_grammar():
    expected_classes = [[0], [1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
    bigram_counts = np.zeros((11, 11))
    for sentence in product(*expected_classes):
        np.add.at(bigram_counts, (sentence, np.roll(sentence, -1)), 1)
    classes = exchange_classes(bigram_counts, 4, 10)
    assert (
        sorted(np.flatnonzero(classes == class_id).tolist() for class_id in range(4))
        == expected_classes
    )


def test_exchange_clustering_converges_to_local_optimum():
    stream = np.random.default_rng(0).zipf(1.4, 3000) % 25
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (np.roll(stream, 1), stream), 1)
    classes = exchange_classes(bigram_counts, 5, 50)
    final_likelihood = log_likelihood(class_pair_counts(bigram_counts, classes, 5))
    for word, target_class in product(range(1, 25), range(1, 5)):
        reassigned = np.where(np.arange(25) == word, target_class, classes)
        assert (
            log_likelihood(class_pair_counts(bigram_counts, reassigned, 5))
            <= final_likelihood + 1e-6
        )


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    # Each synthetic word occurs once, and there are too many for each to get its own initial class.
    texts = [f"the n{n:04}ing fell" for n in range(1500)]
    texts += [f"we v{n:04}ing it" for n in range(1500)]
    model = train_class_model(make_documents_df(spark, enumerate(texts)), n_classes=7)
    eval_texts = [
        "the n1499ing fell",
        "the v1499ing fell",
        "we v1499ing it",
        "we n1499ing it",
    ]
    rows = sorted(
        score_documents(
            make_documents_df(spark, enumerate(eval_texts)), model
        ).collect()
    )
    assert rows[0].score > rows[1].score + 1
    assert rows[2].score > rows[3].score + 1


def test_exchange_over_bigram_table_picks_best_class_for_each_word(spark, monkeypatch):
    monkeypatch.setattr(word_pairs, "BLOCK_TOKENS", 200)
    streams = 1 + np.random.default_rng(0).zipf(1.4, (20, 30)) % 24
    docs = make_documents_df(
        spark, enumerate(" ".join(map(str, stream)) for stream in streams)
    )
    vocabulary = spark.range(1, 25).selectExpr("id", "string(id) AS word")
    bigram_table = count_word_pairs(docs, Words.of, vocabulary, 24, streams.size)
    stream = np.pad(streams, ((0, 0), (0, 1))).ravel()
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (np.roll(stream, 1), stream), 1)
    assert np.array_equal(bigram_table.by_class(np.arange(25), 25), bigram_counts)

    def assert_best_classes(chosen_classes, classes):
        assert chosen_classes[0] == 0
        for word in range(1, 25):
            candidates = {
                n: np.where(np.arange(25) == word, n, classes) for n in range(1, 5)
            }
            likelihoods = {
                n: log_likelihood(class_pair_counts(bigram_counts, candidates[n], 5))
                for n in candidates
            }
            assert likelihoods[chosen_classes[word]] == pytest.approx(
                max(likelihoods.values()), abs=1e-6
            )

    initial_classes = np.r_[0, 1 + np.arange(24) % 4]
    assert_best_classes(
        bigram_table.best_classes(
            initial_classes, bigram_table.by_class(initial_classes, 5)
        ),
        initial_classes,
    )
    final_classes, class_bigram_counts = exchange_all_words(
        bigram_table, initial_classes, 5, 50
    )
    assert_best_classes(final_classes, final_classes)
    assert np.array_equal(
        class_bigram_counts, class_pair_counts(bigram_counts, final_classes, 5)
    )


@pytest.mark.parametrize("training", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_match_reference_when_most_words_require_a_join(
    spark, as_if_large, training
):
    model = train_class_model(
        make_documents_df(spark, training), 6, 30, 20, max_frequent_words=50
    )
    rows = [
        *make_edge_case_rows(),
        (900, "never seen " * 50 + make_random_text(99, 100)),
    ]
    texts = [text for _, text in rows]
    words = sorted({word for text in texts for word in tokens_of(text)} - {END_TOKEN})
    word_to_class = assign_word_classes(words, model)
    counts = Counter(token for _, text in training for token in tokens_of(text))
    scores = expected_class_scores(
        texts, [text for _, text in training], word_to_class, 6
    )
    expected = [
        (doc_id or 0, *baseline, score)
        for (doc_id, _), baseline, score in zip(
            rows, expected_unigram_scores(texts, counts), scores
        )
    ]
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in score_documents(make_documents_df(spark, rows), model).collect()
    ]
    assert sorted(actual) == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens_of(texts[doc_id])
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *token_counts,
            counts.total(),
            pytest.approx(score, rel=1e-9),
        )
        for doc_id, (*token_counts, score) in zip(
            texts, expected_unigram_scores(texts.values(), counts)
        )
    ]
    rows = sorted(jobs.language_model_scores(spark, data_dir).collect())
    assert [row[:6] for row in rows] == sorted(expected)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**gain > 1.5
