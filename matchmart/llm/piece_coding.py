"""Encode text to SentencePiece ids using streaming Viterbi, and decode ids back to text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from matchmart.llm.batches import (
    balanced_slices,
    prepare_workers,
    build_struct_array,
    make_text_udf,
    text_or_empty,
)
from matchmart.llm.piece_model import PieceType, Piece, PieceModel
from matchmart.llm.tokenizing import Encoder, build_piece_encoder, broadcast_tokenizer
from matchmart.llm.viterbi import MergeSegmenter, UnigramSegmenter

DECODED_IDS_PER_BATCH = 2**20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class StreamEncoder:
    """Incrementally encodes a stream of normalised characters into token ids."""

    def __init__(self, model: PieceModel):
        ids_by_kind = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_kind[piece.kind][piece] = piece_id
        self._ids = {
            piece.text: piece_id
            for piece, piece_id in ids_by_kind[PieceType.NORMAL].items()
        }
        self._byte_ids = {
            piece.byte: piece_id
            for piece, piece_id in ids_by_kind[PieceType.BYTE].items()
        }
        [self._unknown_id] = ids_by_kind[PieceType.UNKNOWN].values()
        scores = {piece.text: piece.score for piece in ids_by_kind[PieceType.NORMAL]}
        self._segmenter = (
            MergeSegmenter(scores) if model.merges_pairs else UnigramSegmenter(scores)
        )

    def ids(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token ids, using byte fallback for unknown characters.

        If the model has no byte pieces, consecutive unknown characters yield a single unknown id.
        """
        prev_was_unknown = False
        for piece in chain.from_iterable(self._segmenter.split(characters)):
            if (piece_id := self._ids.get(piece)) is not None:
                yield piece_id
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            elif not prev_was_unknown:
                yield self._unknown_id
            prev_was_unknown = piece_id is None


class Decoder:
    """Decodes token ids to text by concatenating their surface bytes."""

    def __init__(self, model: PieceModel):
        def get_surface_bytes(piece: Piece, is_first: bool) -> bytes:
            if piece.kind == PieceType.NORMAL:
                return piece.text.removeprefix(
                    " " * (is_first and model.drops_first_space)
                ).encode()
            if piece.kind == PieceType.BYTE:
                return bytes([piece.byte])
            return model.unknown_surface if piece.kind == PieceType.UNKNOWN else b""

        # The second half of the lookup table holds each piece's start-of-text surface form.
        self._surfaces = pa.array(
            [
                get_surface_bytes(piece, is_first)
                for is_first in (False, True)
                for piece in model.pieces
            ]
        )
        self._visible = np.array(
            [piece.kind != PieceType.CONTROL for piece in model.pieces]
        )
        self._unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        vocab_size = len(self._visible)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0))]
        visible_indices = np.r_[np.flatnonzero(self._visible[ids]), len(ids)]
        first_indices = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped])


@lru_cache(maxsize=1)
def viterbi_encoder(content: bytes) -> Encoder:
    """Return the encoder for a serialised model, cached across tasks.

    If no piece spans the start of a word, all Viterbi paths converge at that boundary. In that
    case, each word is encoded independently and the ids of frequent words are cached.
    """
    stream_encoder = StreamEncoder(PieceModel.parse(content))
    return build_piece_encoder(
        content, lambda texts: [list(stream_encoder.ids(text)) for text in texts]
    )


@lru_cache(maxsize=1)
def _load_decoder(content: bytes) -> Decoder:
    return Decoder(PieceModel.parse(content))


def encode_pieces(
    docs: DataFrame, model_file: str, input_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add token ids from a unigram or BPE model, matching the SentencePiece library's output.

    No BOS or EOS id is added, and no shuffle is required. Text is never truncated, and null or
    empty text yields an empty list. Ties between equally likely paths go to the one with the longer
    final piece. Each row is encoded independently, including duplicates. Existing columns are
    preserved, except that ``output_col`` is overwritten. Empty input produces empty output.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_file)

    def encode(texts: pa.StringArray) -> pa.ListArray:
        return viterbi_encoder(model.value).encode(texts)

    encoded = make_text_udf(docs.sparkSession, encode, "array<int>")(
        text_or_empty(input_col)
    )
    return docs.withColumn(output_col, encoded)


def decode_pieces(
    encoded: DataFrame,
    model_file: str,
    input_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Add the decoded text for each list of token ids.

    Control ids are skipped, null or invalid ids map to the unknown piece, and each invalid UTF-8
    byte becomes U+FFFD. Null and empty lists yield an empty string. Each row is decoded
    independently. Existing columns are preserved, except that ``output_col`` is overwritten.
    """
    model = broadcast_tokenizer(encoded.sparkSession, model_file)
    prepare_workers(encoded.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            slices = balanced_slices(
                id_lists, id_lists.offsets.to_numpy(), DECODED_IDS_PER_BATCH
            )
            yield from map(_load_decoder(model.value).decode, slices)

    return encoded.withColumn(output_col, decode(input_col))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` as in :func:`encode_pieces`, along with their ``decoded`` text.

    Both steps run in one Python worker; chaining them would require two workers per task.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_file)

    def round_trip(texts: pa.StringArray) -> pa.StructArray:
        ids = viterbi_encoder(model.value).encode(texts)
        return build_struct_array(
            ids=ids, decoded=_load_decoder(model.value).decode(ids)
        )

    result = make_text_udf(
        docs.sparkSession, round_trip, "ids array<int>, decoded string"
    )(text_or_empty())
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
