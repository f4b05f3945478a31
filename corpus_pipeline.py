"""Corpus pipeline: filter, deduplicate, tokenise and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last only filters rows and preserves all input columns, including extra ones. Null text
is treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.cli import main
from matchmart.llm import production
from matchmart.llm.exact_dedup import drop_exact_duplicates
from matchmart.llm.packing import pack_pieces
from matchmart.llm.quality import drop_low_quality
from matchmart.llm.simhash import drop_near_duplicates
from matchmart.llm.toxicity import drop_toxic
from matchmart.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Classification uses only the text. If no document is confirmed toxic, all rows are kept.
    """
    return drop_toxic(docs, production.build_toxicity_model(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, empty, short or repetitive text, regardless of id."""
    return drop_low_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, production.KEEP_STRATEGY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    packed = pack_pieces(production.build_document_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = production.read_corpus_table(spark, sf_dir)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
