"""Toxicity scoring with a classifier trained by positive-unlabelled (PU) learning.

Moderation provides toxic examples but rarely non-toxic ones, so no document is treated as a known
negative. Training needs only the ids of confirmed toxic documents and the toxic class prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from matchmart.llm.batches import (
    build_list_array,
    build_struct_array,
    map_text_partitions,
    make_text_udf,
    text_or_empty,
)
from matchmart.llm.pu_learning import Examples, fit_weights, sigmoid
from matchmart.llm.word_features import build_feature_matrix, count_document_frequencies
from matchmart.operators.rows import first_per_key, top_k, union_all
from matchmart.scratch import materialize_with_metrics

THRESHOLD = 0.7
# Minimum z-score of a feature's excess frequency in toxic texts for it to be selected.
MIN_SIGNIFICANCE = 3.0
# Minimum factor by which a selected feature must raise the odds of a text being toxic.
MIN_ODDS_RATIO = 2.25
# L1 penalty per unit of weight, relative to the loss of one toxic example.
SPARSITY = 0.1
ROLES = ("confirmed", "unlabelled")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per vocabulary feature, followed by the bias."""

    vocabulary: pa.StringArray
    weights: np.ndarray

    def scores(self, texts: pa.StringArray) -> pa.Array:
        rows, columns, values = build_feature_matrix(texts, self.vocabulary)
        weighted_sums = np.bincount(rows, values * self.weights[columns], len(texts))
        return pa.array(sigmoid(weighted_sums + self.weights[-1]))


def _sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct ids."""
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    ids = df.select("doc_id").dropna()
    candidates = ids.filter(hash_fraction < 2 * limit / max(1, ids.count()))
    return top_k(candidates.distinct(), [hash_fraction], limit)


def _count_features(batches: Iterable[pa.StringArray]) -> Iterator[pa.RecordBatch]:
    for texts in batches:
        yield from count_document_frequencies(texts)


def _select_features(
    sample: DataFrame, sample_sizes: dict[str, int], prior: float, limit: int
) -> pa.StringArray:
    """Select the features most significantly overrepresented in confirmed vs. unlabelled texts."""
    counts = union_all(
        map_text_partitions(
            sample.filter(role), _count_features, "feature string, texts long"
        ).select(
            "feature",
            *((col("texts") * int(name == role)).alias(name) for name in ROLES),
        )
        for role in ROLES
    )
    confirmed, unlabelled = map(col, ROLES)
    pooled_rate = (confirmed + unlabelled) / sum(sample_sizes.values())
    toxic_rate = confirmed / sample_sizes["confirmed"]
    overall_rate = unlabelled / sample_sizes["unlabelled"]
    z_score = (toxic_rate - overall_rate) / sqrt(
        pooled_rate * sum(1 / size for size in sample_sizes.values())
    )
    non_toxic_rate = (overall_rate - prior * toxic_rate) / (1 - prior)
    candidates = (
        counts.groupBy("feature")
        .agg(*(F.sum(role).alias(role) for role in ROLES))
        .filter((confirmed > 1) & (z_score > MIN_SIGNIFICANCE))
        .filter(toxic_rate > MIN_ODDS_RATIO * non_toxic_rate)
    )
    top_features = top_k(candidates, [z_score.desc(), "feature"], limit)
    return pa.array([row.feature for row in top_features.collect()], pa.string())


def _build_examples(sample: DataFrame, vocabulary: pa.StringArray) -> Examples:
    """Build the sparse training matrix. A text sampled for both roles yields two examples."""

    def featurize(texts: pa.StringArray) -> pa.ListArray:
        rows, columns, values = build_feature_matrix(texts, vocabulary)
        entries = build_struct_array(
            column=columns.astype(np.int32), value=values.astype(np.float32)
        )
        return build_list_array(entries, rows, len(texts))

    featurize_udf = make_text_udf(
        sample.sparkSession, featurize, "array<struct<column int, value float>>"
    )
    table = sample.select(
        "doc_id", *ROLES, featurize_udf("text").alias("entries")
    ).toArrow()
    confirmed, unlabelled = (
        table.filter(table[role]).sort_by("doc_id") for role in ROLES
    )
    vectors = pa.concat_tables([confirmed, unlabelled])["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    rows = pc.list_parent_indices(vectors)
    is_positive = np.arange(len(vectors)) < len(confirmed)
    return Examples(rows.to_numpy(), columns, values, is_positive, len(vocabulary))


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    max_unlabelled: int = 30_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a classifier by non-negative positive-unlabelled learning.

    ``toxic_ids`` holds the ``doc_id`` of confirmed toxic documents, and ``prior`` is the fraction
    of ``docs`` that is toxic, confirmed or not. Training randomly samples at most
    ``max_confirmed`` confirmed documents and at most ``max_unlabelled`` from the whole corpus.

    Sampling skips null ids and deduplicates the rest. If there are no confirmed documents, the
    model scores every text as 0.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    sampled_ids = union_all(
        _sample_ids(df, limit).withColumns({name: lit(name == role) for name in ROLES})
        for role, df, limit in zip(
            ROLES, (toxic_ids, docs), (max_confirmed, max_unlabelled)
        )
    )
    sampled_ids = sampled_ids.groupBy("doc_id").agg(
        *(F.max(role).alias(role) for role in ROLES)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    sample, sample_sizes = materialize_with_metrics(
        first_per_key(texts, ["doc_id"], ["text"]),
        **{role: count_if(role) for role in ROLES},
    )
    if not all(sample_sizes.values()):
        return ToxicityModel(pa.array([], pa.string()), np.array([-np.inf]))
    vocabulary = _select_features(sample, sample_sizes, prior, max_features)
    l1_penalty = SPARSITY * prior / sample_sizes["confirmed"]
    return ToxicityModel(
        vocabulary, fit_weights(_build_examples(sample, vocabulary), prior, l1_penalty)
    )


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.scores, "double")(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

    Texts are never truncated, and null or empty texts get the model's minimum score. Rows are
    scored independently, including those with null or duplicate ids. Other columns are ignored,
    and empty input produces empty output.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold. Preserves all columns and does not shuffle."""
    return docs.filter(_score(docs, model) < threshold)
