"""Jobs that run each corpus operator on a data folder with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from matchmart.llm import toxicity
from matchmart.llm.batches import text_or_empty
from matchmart.llm.class_model import score_documents, train_class_model
from matchmart.llm.exact_dedup import find_exact_duplicates
from matchmart.llm.extraction import extract_main_text
from matchmart.llm.packing import pack_pieces
from matchmart.llm.piece_coding import encode_and_decode
from matchmart.llm.production import (
    BYTE_TOKENIZER,
    KEEP_STRATEGY,
    PIECE_MODEL,
    NUM_SHARDS,
    TOKEN_LIMIT,
    build_document_pieces,
    is_language_model_holdout,
    is_toxicity_holdout,
    read_corpus_table,
    build_toxicity_model,
)
from matchmart.llm.quality import assess_quality
from matchmart.llm.sharding import assign_shards
from matchmart.llm.simhash import find_near_duplicates
from matchmart.llm.token_counts import count_tokens
from matchmart.llm.tokenizing import tokenizer_path


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return find_near_duplicates(read_corpus_table(spark, folder)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    return pack_pieces(
        build_document_pieces(read_corpus_table(spark, folder), tokenizer_dir).drop(
            "ids"
        )
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context limit."""
    docs = read_corpus_table(spark, folder)
    counts = count_tokens(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes quality rules."""
    quality_results = assess_quality(read_corpus_table(spark, folder))
    detail_cols = ["covered_chars", "longest_repeat", "repeated_spans"]
    return quality_results.select(
        *quality_results.drop(*detail_cols).columns, *detail_cols
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. One third is held out of training for evaluation."""
    docs = read_corpus_table(spark, folder)
    return toxicity.score_toxicity(docs, build_toxicity_model(docs, folder)).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignments(
    spark: SparkSession, folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    Shards are balanced by size rather than by key, so ``grown_shard`` does not apply and is null.
    """
    text = text_or_empty()
    assignments = assign_shards(
        read_corpus_table(spark, folder),
        shards,
        key=xxhash64(text),
        size=octet_length(text).cast("long") + 1,
        carry=[crc32(text).alias("text_crc32"), lit("bytes").alias("law")],
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, decoded text and whether it matches the input."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_and_decode(read_corpus_table(spark, folder), model_file).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "decoded",
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a class-based language model. One seventh is held out of training."""
    docs = read_corpus_table(spark, folder)
    is_holdout = is_language_model_holdout()
    model = train_class_model(docs.filter(~is_holdout))
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's surviving document."""
    digests = {"text_sha256": lambda text: sha2(text, 256)}
    groups = find_exact_duplicates(
        read_corpus_table(spark, folder), KEEP_STRATEGY, digests=digests
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's article text, excluding menus, adverts, comments and markup."""
    return extract_main_text(read_corpus_table(spark, folder, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )
