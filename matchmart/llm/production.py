"""Configuration and data preparation helpers shared by the corpus jobs and the pipeline.

A data directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``)
for a subset of the documents, and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from matchmart.llm.packing import tokenize_and_split
from matchmart.llm.tokenizing import tokenizer_path
from matchmart.llm.toxicity import ToxicityModel, train_toxicity_model
from matchmart.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
NUM_SHARDS = 16
# Among duplicate texts, the one with the largest id is the most recent.
KEEP_STRATEGY = "largest"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def is_language_model_holdout() -> Column:
    return _in_fold(2, 7)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on two thirds of ``docs``, using their labels for the positives and the class prior."""
    is_train = ~is_toxicity_holdout()
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(is_train)
    toxic = col("toxic").cast("int")
    [prior] = labels.agg(avg(toxic)).first()
    return train_toxicity_model(
        docs.filter(is_train), labels.filter(toxic == 1), prior or 0.0
    )


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most 2,048 tokens, each with a CRC32 of its token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return pieces.withColumn("ids_crc32", crc32("ids"))
