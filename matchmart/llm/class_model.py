"""Score documents with a class-based bigram language model.

Each text is tokenized into ASCII-lowercased words followed by an end token. The probability of a
token is P(class | previous class) * P(token | class).

All counts cover the full training corpus. The vocabulary grows with the corpus, so it stays in a
DataFrame. Only a configurable number of frequent words is broadcast; the rest are looked up with a
join. During training the workers also hold the class of every word, at one byte per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    log10,
    log2,
    mode,
    monotonically_increasing_id,
    posexplode,
    right,
    sort_array,
    transform,
    when,
)

from matchmart.llm.batches import (
    build_list_array,
    map_batches,
    build_struct_array,
    map_text_partitions,
    text_buffers,
    make_text_udf,
    texts_from_buffers,
    text_or_empty,
)
from matchmart.llm.word_classes import exchange_classes
from matchmart.llm.word_pairs import (
    WordPairs,
    count_word_pairs,
    exchange_all_words,
    pack,
    unpack,
)
from matchmart.llm.words import Words, lookup_indices
from matchmart.operators.keys import number_rows
from matchmart.operators.lookup import join_lookup
from matchmart.operators.rows import top_k
from matchmart.scratch import materialize, scratch_scope

SUFFIX_CHARS = 3
END_CLASS = 0
END_UNIT, OTHER_UNIT, FIRST_WORD_UNIT = 0, 1, 2
PARTIAL_SCORES_SCHEMA = """
    n_tokens long, n_known long, log_counts double, classes binary, rare_words array<string>
"""


@dataclass(frozen=True)
class ClusteringUnits:
    """Units for the initial clustering: one per common word, with other words grouped by suffix."""

    words: pa.StringArray
    endings: pa.StringArray

    def __len__(self) -> int:
        return FIRST_WORD_UNIT + len(self.words) + len(self.endings)

    def of(self, words: pa.StringArray) -> np.ndarray:
        word_idx = lookup_indices(words, self.words)
        suffix_idx = lookup_indices(
            pc.utf8_slice_codeunits(words, -SUFFIX_CHARS), self.endings
        )
        choices = [
            FIRST_WORD_UNIT + word_idx,
            FIRST_WORD_UNIT + len(self.words) + suffix_idx,
        ]
        return np.select([word_idx >= 0, suffix_idx >= 0], choices, OTHER_UNIT)


@dataclass(frozen=True)
class BroadcastTables:
    """Lookup tables broadcast to every worker. The training parameters bound their size."""

    frequent_words: pa.StringArray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    n_texts: int

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute partial scores (``PARTIAL_SCORES_SCHEMA``) without rare-word counts and classes.

        ``classes`` holds each token's class, with ``END_CLASS`` as a placeholder for rare words.
        """
        words = _tokenize(texts)
        indices = lookup_indices(words.distinct, self.frequent_words)
        classes = np.insert(self.frequent_classes, 0, END_CLASS)[indices + 1]
        classes = words.with_ends(classes[words.codes], END_CLASS)
        n_tokens = words.counts() + 1
        offsets = np.r_[0, np.cumsum(n_tokens)] * classes.itemsize
        counts = np.r_[self.frequent_counts, 0][indices]
        is_rare = (counts == 0)[words.codes]
        log_counts = words.totals(np.log10(counts + 1)[words.codes]) + math.log10(
            self.n_texts + 1
        )
        rare_words = words.distinct.take(words.codes[is_rare])
        return build_struct_array(
            n_tokens=n_tokens,
            n_known=words.totals(~is_rare) + (self.n_texts > 0),
            log_counts=log_counts,
            classes=texts_from_buffers(classes, offsets).view(pa.binary()),
            rare_words=build_list_array(rare_words, words.owners[is_rare], len(texts)),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``rare_words`` has the ``word``, ``count`` and ``word_class`` of words that are not broadcast.
    Out-of-vocabulary words take their suffix's class from ``endings``, or else ``open_class``.

    ``steps[a, b]`` is log10(P(b | a) / total smoothed count of class ``b``). Adding
    log10(count + 1) for a token gives its log probability.
    """

    tables: BroadcastTables
    rare_words: DataFrame
    endings: DataFrame
    open_class: int
    steps: np.ndarray
    n_tokens: int
    n_distinct: int


def _word_suffix() -> Column:
    return right("word", lit(SUFFIX_CHARS))


def _tokenize(texts: pa.StringArray) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _count_words(batches: Iterable[pa.StringArray]) -> Iterator[pa.RecordBatch]:
    for words in map(_tokenize, batches):
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _find_frequency_threshold(vocabulary: DataFrame, max_words: int) -> float:
    """Find a count that at most ``max_words`` words reach, using a small log-scale histogram."""
    bins = vocabulary.groupBy(floor(8 * log2("count"))).agg(F.min("count"), count("*"))
    threshold = math.inf
    for _, min_count, n_words in sorted(bins.collect(), reverse=True):
        if (max_words := max_words - n_words) < 0:
            break
        threshold = min_count
    return threshold


def _choose_units(
    vocabulary: DataFrame, n_words: int, n_suffixes: int
) -> ClusteringUnits:
    words = top_k(vocabulary, [desc("count"), "word"], n_words).select("word").toArrow()
    top_words_df = broadcast(vocabulary.sparkSession.createDataFrame(words))
    suffix_counts = (
        vocabulary.join(top_words_df, "word", "left_anti")
        .groupBy(_word_suffix().alias("ending"))
        .agg(F.sum("count").alias("count"))
    )
    suffixes = top_k(suffix_counts, [desc("count"), "ending"], n_suffixes).toArrow()
    return ClusteringUnits(
        words["word"].combine_chunks(), suffixes["ending"].combine_chunks()
    )


def _initialize_classes(
    vocabulary: DataFrame,
    pairs: WordPairs,
    units: ClusteringUnits,
    n_classes: int,
    max_sweeps: int,
) -> np.ndarray:
    """Assign an initial class to each word id by clustering the units sequentially."""

    def assign_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            unit_ids = units.of(batch["word"])
            yield pa.record_batch({"ids": [pack(ids)], "units": [pack(unit_ids)]})

    id_to_unit = np.full(pairs.layout.n_ids, END_UNIT, np.min_scalar_type(len(units)))
    for ids, unit_ids in map_batches(
        vocabulary, assign_units, "ids binary, units binary"
    ).collect():
        id_to_unit[unpack(ids)] = unpack(unit_ids)
    classes = exchange_classes(
        pairs.by_class(id_to_unit, len(units)), n_classes, max_sweeps
    )
    return classes.astype(np.min_scalar_type(n_classes))[id_to_unit]


def _with_classes(vocabulary: DataFrame, classes: np.ndarray) -> DataFrame:
    broadcast_classes = vocabulary.sparkSession.sparkContext.broadcast(classes)

    def look_up_classes(ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_classes.value[ids.to_numpy()], pa.int32())

    word_class = arrow_udf(look_up_classes, "int")("id")
    return vocabulary.select("word", "count", word_class.alias("word_class"))


def _compute_transition_probs(class_pairs: np.ndarray) -> np.ndarray:
    """Compute class transition probabilities with Witten-Bell smoothing."""
    unigram_probs = (class_pairs.sum(axis=0) + 1) / (
        class_pairs.sum() + len(class_pairs)
    )
    n_successors = np.maximum(np.count_nonzero(class_pairs, axis=1, keepdims=True), 1)
    smoothed = class_pairs + n_successors * unigram_probs
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    starting_words: int = 1400,
    starting_endings: int = 600,
    max_sweeps: int = 6,
    max_frequent_words: int = 250_000,
) -> ClassModel:
    """Count words and bigrams, and assign every word to a class by exchange clustering.

    Each sweep reassigns every word, however rare, based on all its bigrams. Parallel updates need
    a good initialization, which comes from clustering the ``starting_words`` most common words and
    the rest grouped by ``starting_endings`` suffixes. Any word can leave its initial class.

    ``max_frequent_words`` limits the number of words broadcast and does not affect scores. Null and
    empty texts count as one end token. Every row is counted regardless of its id, and empty input
    produces a uniform model.
    """
    word_counts = map_text_partitions(docs, _count_words, "word string, count long")
    word_counts = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = number_rows(word_counts, ["count", "word"], "id")
    n_words, n_tokens = vocabulary.agg(count("*"), F.sum("count")).first()
    units = _choose_units(vocabulary, starting_words, starting_endings)
    with scratch_scope(docs.sparkSession):
        pairs = count_word_pairs(docs, _tokenize, vocabulary, n_words, n_tokens or 0)
        classes = _initialize_classes(vocabulary, pairs, units, n_classes, max_sweeps)
        classes, class_pairs = exchange_all_words(pairs, classes, n_classes, max_sweeps)
    class_sizes = np.array(
        [np.count_nonzero(classes[1:] == label) for label in range(n_classes)]
    )
    # Apply add-one smoothing within each class, with one extra count for out-of-vocabulary words.
    smoothed_totals = class_pairs.sum(axis=0) + class_sizes + 1

    words = materialize(_with_classes(vocabulary, classes))
    most_common_class = mode("word_class", deterministic=True).alias("word_class")
    is_frequent = col("count") >= _find_frequency_threshold(words, max_frequent_words)
    frequent_words = words.filter(is_frequent).toArrow()
    tables = BroadcastTables(
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        frequent_words["word_class"].to_numpy().astype(classes.dtype),
        n_texts=int(class_pairs[END_CLASS].sum()),
    )
    return ClassModel(
        tables,
        rare_words=words.filter(~is_frequent),
        endings=materialize(
            words.groupBy(_word_suffix().alias("ending")).agg(most_common_class)
        ),
        open_class=1 + int(class_sizes[1:].argmax()),
        steps=np.log10(_compute_transition_probs(class_pairs) / smoothed_totals),
        n_tokens=int(class_pairs.sum()),
        n_distinct=n_words + (tables.n_texts > 0),
    )


def _look_up_rare_words(partial_scores: DataFrame, model: ClassModel) -> DataFrame:
    """Aggregate the rare words of each ``row_no``: known count, log counts and ordered classes."""
    occurrences = partial_scores.select(
        "row_no", posexplode("rare_words").alias("place", "word")
    )
    joined_df = materialize(
        join_lookup(occurrences, model.rare_words, "word", "left")
        .withColumn("ending", when(isnull("count"), _word_suffix()))
        .drop("word")
    )
    oov_df = joined_df.filter(isnull("count")).drop("word_class")
    oov_classes_df = join_lookup(oov_df, model.endings, "ending", "left")
    n_classes = len(model.steps)
    word_class = coalesce("word_class", lit(model.open_class))
    encoded = sort_array(
        collect_list(col("place").cast("long") * n_classes + word_class)
    )
    return (
        joined_df.filter(isnotnull("count"))
        .unionByName(oov_classes_df)
        .repartition("row_no")
        .groupBy("row_no")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log"),
            transform(encoded, lambda x: (x % n_classes).cast("int")).alias(
                "rare_classes"
            ),
        )
    )


def _class_score(model: ClassModel) -> Column:
    """Fill the placeholders in ``classes`` from ``rare_classes`` and sum the transition scores."""
    weights = model.steps
    class_dtype = model.tables.frequent_classes.dtype

    def sum_transitions(classes: pa.Array, rare_classes: pa.Array) -> pa.Array:
        data, offsets = text_buffers(classes.cast(pa.binary()))
        sequence = data.copy().view(class_dtype)
        offsets = offsets // class_dtype.itemsize
        is_placeholder = sequence == END_CLASS
        is_placeholder[offsets[1:] - 1] = False
        sequence[is_placeholder] = rare_classes.flatten().to_numpy()
        return pa.array(
            np.add.reduceat(weights[np.roll(sequence, 1), sequence], offsets[:-1])
        )

    return arrow_udf(sum_transitions, "double")("classes", "rare_classes")


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each document's log probability and perplexity under the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability), ``perplexity``, and ``base_score``: the log10 probability under a baseline
    add-one unigram model with the same counts.

    Texts are never truncated, and a null or empty text is scored as a single end token. Each row
    is scored independently, even if its id is null or duplicated. Extra columns are ignored, and
    empty input produces an empty result.
    """
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast(model.tables)
    score_udf = make_text_udf(
        spark, lambda texts: tables.value.score(texts), PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize(
        docs.select("doc_id", score_udf(text_or_empty()).alias("scores")).select(
            "doc_id", monotonically_increasing_id().alias("row_no"), "scores.*"
        )
    )
    scores_df = partial_scores.join(
        _look_up_rare_words(partial_scores, model), "row_no", "left"
    )
    log_counts = col("log_counts") + coalesce("rare_log", lit(0.0))
    n_tokens = col("n_tokens")
    log_probability = log_counts + col("class_score")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scores_df.withColumn("class_score", _class_score(model)).select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        log_probability.alias("score"),
        F.pow(10, -log_probability / n_tokens).alias("perplexity"),
        (log_counts - n_tokens * log_total).alias("base_score"),
    )
