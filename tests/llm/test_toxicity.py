import random
import zlib

import numpy as np
import pytest

from matchmart.llm import jobs
from matchmart.llm.pu_learning import Examples, fit_weights, compute_risks, sigmoid
from matchmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import assert_same_rows, make_df_from_columns, read_records


def make_toxic_text(seed, suffix):
    """Return random text containing a made-up insult inflected with the given suffix."""
    return f"{make_random_text(seed, 40)}, Zorblax{suffix}! {make_random_text(-seed, 30)} «zorblax{suffix}»"


def make_examples(matrix, is_positive):
    rows, columns = np.nonzero(matrix)
    return Examples(rows, columns, matrix[rows, columns], is_positive, matrix.shape[1])


def test_class_prior_corrects_for_unlabelled_positives():
    is_positive = np.arange(1100) < 100
    examples = make_examples((np.arange(1100) < 400)[:, None] * 1.0, is_positive)
    scores = sigmoid(examples.margins(fit_weights(examples, prior=0.3, sparsity=0)))
    assert scores[100:400].min() > 0.95 and scores[400:].max() < 0.05


def test_risk_stays_non_negative_when_overfitting_positives():
    is_positive = np.arange(250) < 50
    examples = make_examples(np.eye(250, 50), is_positive)
    margins = examples.margins(fit_weights(examples, prior=0.3, sparsity=0))
    assert compute_risks(margins, is_positive, 0.3)[1] > -0.01


def test_detects_unlabelled_toxic_documents_and_keeps_edge_case_rows(spark):
    rng = random.Random(0)
    toxic = [
        (1000 + n, make_toxic_text(n, rng.choice(["", "ed", "ing", "er"])))
        for n in range(1, 101)
    ]
    rows = [
        *make_edge_case_rows(),
        *toxic,
        *((2000 + n, make_random_text(500 + n, 70)) for n in range(400)),
    ]
    confirmed_df = make_df_from_columns(
        spark, doc_id=[None, 1001, 99999, *range(1001, 1041)]
    )
    prior = len(toxic) / len(rows)
    sample_limits = {"max_confirmed": 30, "max_unlabelled": 400}
    model = train_toxicity_model(
        make_documents_df(spark, rows), confirmed_df, prior, **sample_limits
    )

    long_text = " ".join(
        [
            make_random_text(779, 50_000),
            *(make_toxic_text(seed, "") for seed in range(780, 783)),
        ]
    )
    unseen = [
        (1, make_toxic_text(777, "ish")),
        (None, make_toxic_text(778, "")),
        (2, long_text),
        *toxic[40:],
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows() + unseen)
    scored = [
        (row.doc_id, round(row.score))
        for row in score_toxicity(docs_df, model).collect()
    ]
    assert_same_rows(
        scored, [(n, 0) for n, _ in make_edge_case_rows()] + [(n, 1) for n, _ in unseen]
    )
    assert_same_rows(
        collect_ids_and_texts(drop_toxic(docs_df, model)), make_edge_case_rows()
    )


@pytest.mark.parametrize("prior", [0.0, 1.0])
def test_scores_are_zero_without_confirmed_documents(spark, prior):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    model = train_toxicity_model(
        docs_df, make_df_from_columns(spark, doc_id=[99999]), prior
    )
    assert {row.score for row in score_toxicity(docs_df, model).collect()} == {0.0}


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    folder = data_dir.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_records(folder, "labels")}
    rows = jobs.toxicity_scores(spark, folder).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.01
