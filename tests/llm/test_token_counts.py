import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchmart.llm import jobs, production, tokenizing
from matchmart.llm.batches import balanced_batches
from matchmart.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, read_records, collect_rows

# Synthetic fragments that combine to cover token boundary edge cases.
FRAGMENTS = [
    *"a B 1 . é 梦 's 'll the <|endoftext|> <s> ▁ \u0301 \U0001f3c6".split(),
    *"     \n\t\r\u00a0\u0085\u2003\u2028\u3000\u180e\u200b\x1c\x00",
]


def generate_edge_case_texts(count=1500):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = ["", *["ab"] * 500, "x" * 5000, *["y" * 100] * 10, ""]
    batches = [
        batch.to_pylist()
        for batch in balanced_batches(pa.array(["skip", *texts])[1:], 400)
    ]
    assert sum(batches, []) == texts
    assert (
        all(len("".join(batch[:-1])) <= 400 for batch in batches) and len(batches) < 9
    )
    assert not list(balanced_batches(pa.array([], pa.string())))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_batching_and_cache_eviction_preserve_token_ids(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "SEGMENT_BYTES", 50)
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 2000)
    texts = generate_edge_case_texts()
    texts.append("".join(texts))
    encoder = tokenizing.library_encoder(Path(tokenizer_file(name)).read_bytes())
    monkeypatch.setattr(encoder, "_capacity", 300)
    expected = reference_token_ids(tokenizer_file(name), texts)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert list(encoder.lengths(pa.array(texts)[3:])) == list(map(len, expected[3:]))
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_counts_tokens_for_each_edge_case_row(spark, tokenizer_file):
    path = tokenizer_file(production.BYTE_TOKENIZER)
    rows = make_edge_case_rows()
    encoded = reference_token_ids(path, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert_same_rows(
        collect_rows(count_tokens(make_documents_df(spark, rows), path)), expected
    )


def test_job_counts_match_reference_tokenizer(spark, data_dir, tokenizer_file):
    rows = read_records(data_dir, "documents")
    encoded = reference_token_ids(
        tokenizer_file(production.BYTE_TOKENIZER), [row["text"] for row in rows]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 1024)
        for row, ids in zip(rows, encoded)
    ]
    assert_same_rows(collect_rows(jobs.token_counts(spark, data_dir)), expected)
