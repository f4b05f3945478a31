import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from matchmart.llm import jobs, production
from matchmart.llm.piece_coding import (
    Decoder,
    StreamEncoder,
    decode_pieces,
    encode_pieces,
    viterbi_encoder,
)
from matchmart.llm.piece_model import PieceType, PieceModel
from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_random_text
from tests.llm.test_token_counts import reference_token_ids, generate_edge_case_texts
from tests.support import assert_same_rows, read_records


def encode_protobuf_field(field_number, payload):
    return bytes([8 * field_number + 2, len(payload)]) + payload


def make_unigram_model(pieces):
    """Serialize a synthetic unigram model from (text, score, piece type) tuples."""
    entries = (
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for text, score, piece_type in [("<unk>", 0, PieceType.UNKNOWN), *pieces]
    )
    return b"".join(
        encode_protobuf_field(1, entry) for entry in entries
    ) + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))


@pytest.fixture(scope="module")
def bpe_model(tokenizer_file):
    return Path(tokenizer_file(production.PIECE_MODEL)).read_bytes()


def test_stream_encoder_matches_sentencepiece_bpe(bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    rng = random.Random(0)
    encoder = StreamEncoder(PieceModel.parse(bpe_model))
    char_runs = [char * count for char in " a-=" for count in range(1, 70)]
    random_texts = [
        reference.decode(rng.choices(range(259, 32000), k=40)) for _ in range(100)
    ]
    for text in [
        *generate_edge_case_texts(),
        *char_runs,
        *random_texts,
        make_random_text(0, 2000).replace(" ", ""),
    ]:
        normalized = reference.normalize(text).replace("▁", " ")
        assert list(encoder.ids(normalized)) == reference.encode(text)


def test_stream_encoder_has_bounded_lookahead_on_infinite_input(bpe_model):
    model = PieceModel.parse(bpe_model)
    consumed_chars = []
    infinite_stream = (
        consumed_chars.append(char) or char
        for char in cycle(make_random_text(0, 50).replace(" ", ""))
    )
    n_emitted_chars = 0
    for token_id in islice(StreamEncoder(model).ids(infinite_stream), 2000):
        n_emitted_chars += len(model.pieces[token_id].text)
        assert len(consumed_chars) - n_emitted_chars < 48


@pytest.mark.parametrize("across_words", [False, True])
def test_unigram_encoder_finds_most_likely_segmentation(across_words):
    rng = random.Random(1)
    alphabet = "abc▁" if across_words else "abc"
    vocabulary = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(150)
    }
    vocabulary |= {"▁", "▁a", "▁bc", "dd"}
    # Scores are multiples of 1/64, so sums are exact in both single and double precision.
    pieces = [
        (text, -rng.randint(64, 999) / 64, PieceType.NORMAL)
        for text in sorted(vocabulary)
    ]
    model_proto = make_unigram_model(pieces)
    samples = [
        "".join(rng.choices("aabbcc  de", k=rng.randrange(80))) for _ in range(500)
    ]
    reference = SentencePieceProcessor(model_proto=model_proto)
    encoded = viterbi_encoder(model_proto).encode(pa.array(samples))
    assert encoded.to_pylist() == reference.encode(samples)
    decoded = Decoder(PieceModel.parse(model_proto)).decode(encoded)
    assert decoded.to_pylist() == [reference.decode(ids) for ids in encoded.to_pylist()]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(make_unigram_model([("<tag>", 0, PieceType.USER_DEFINED)]))


def test_decoder_matches_sentencepiece_on_arbitrary_ids(bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    rng = random.Random(2)
    id_lists = [
        [1, *rng.choices([0, *range(3, 400)], k=rng.randrange(9)), 2]
        for _ in range(2000)
    ]
    decode = Decoder(PieceModel.parse(bpe_model)).decode
    assert decode(pa.array(id_lists)[1:]).to_pylist() == reference.decode(id_lists[1:])
    edge_case_ids = pa.array([None, [], [None], [-1, 32000]])
    assert decode(edge_case_ids).to_pylist() == [
        "",
        "",
        reference.decode([0]),
        reference.decode([0, 0]),
    ]


def test_edge_case_rows_round_trip(spark, tokenizer_file):
    model_path = tokenizer_file(production.PIECE_MODEL)
    rows = make_edge_case_rows()
    result = decode_pieces(
        encode_pieces(make_documents_df(spark, rows), model_path), model_path
    ).collect()
    encoded = reference_token_ids(model_path, [text for _, text in rows])
    # SentencePiece's whitespace marker (U+2581) is the only character that does not round-trip.
    expected = [
        (doc_id, tuple(ids), (text or "").replace("▁", " "), "score")
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    actual = [(row.doc_id, tuple(row.ids), row.text, row.score) for row in result]
    assert_same_rows(actual, expected)


def test_job_encoding_matches_sentencepiece(spark, data_dir, tokenizer_file):
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    encoded = reference_token_ids(
        tokenizer_file(production.PIECE_MODEL), texts.values()
    )
    expected = [
        (doc_id, ids, len(ids), text, True)
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]
    assert sorted(jobs.sentencepiece_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )
