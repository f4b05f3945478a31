"""Count tokens per document."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from matchmart.llm.batches import make_text_udf, text_or_empty
from matchmart.llm.tokenizing import library_encoder, broadcast_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without a shuffle.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece model. Counts match the
    library's output with no special tokens added, truncation or padding. Long texts are split at
    safe boundaries and encoded in equal-sized batches, and only the counts are returned to Spark.

    Null and empty texts have a count of 0. Rows are counted independently, including those with
    null or duplicate ids. Other columns are ignored; empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.StringArray) -> pa.Array:
        return pa.array(library_encoder(tokenizer.value).lengths(texts))

    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_text_udf(docs.sparkSession, count_batch_tokens, "long")(
            text_or_empty()
        ).alias("n_tokens"),
    )
