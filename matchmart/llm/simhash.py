"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from matchmart.llm.batches import make_text_udf, text_or_empty
from matchmart.llm.keepers import mark_survivors, filter_survivors, row_identity_columns
from matchmart.llm.pigeonring import build_spanning_edges
from matchmart.operators.graph import connected_components
from matchmart.operators.lookup import join_lookup
from matchmart.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
# Matches a chunk of about 1 MB, extended to the end of a word.
_STRETCH = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def _iter_shingle_batches(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches of bounded size."""
    words: list[bytes] = []
    too_short = True
    for chunk in _STRETCH.finditer(text):
        words = words[max(0, len(words) - width + 1) :] + chunk[0].lower().split()
        too_short &= len(words) < width
        yield map(b" ".join, zip(*(words[start:] for start in range(width))))
    if too_short and words:
        yield iter([b" ".join(words)])


def fingerprint(
    text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, batch, repeat(seed)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    seed: int = SEED,
) -> DataFrame:
    """Fingerprint each document and group near-duplicates into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``text_key``. Fingerprints match within a Hamming distance of ``max_distance``.
    Shingles are ASCII case-insensitive, and a text with too few words forms a single shingle.

    All shingles are used regardless of text length, and tied bits resolve to 0. Null, empty and
    blank texts have fingerprint 0, which is matched like any other. At most one copy of a duplicate
    row is kept, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored; empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words, seed) for text in encoded], pa.int64()
        )

    fingerprint_col = make_text_udf(docs.sparkSession, compute_fingerprints, "long")(
        text_or_empty()
    )
    fingerprints = materialize(
        docs.select(*row_identity_columns(), fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    edges = materialize(build_spanning_edges(distinct_fingerprints, max_distance))
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    members = join_lookup(fingerprints, components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members = members.select("doc_id", "row_no", "text_key", "fingerprint", "component")
    return mark_survivors(materialize(members), ["component"], "smallest").selectExpr(
        "doc_id",
        "fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group, preserving all columns; see :func:`find_near_duplicates`."""
    return filter_survivors(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
