import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchmart.llm import jobs, production
from matchmart.scratch import materialize
from tests.llm.corpus import (
    make_documents_table,
    collect_ids_and_texts,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.llm.test_extraction import make_pages_table
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.llm.test_toxicity import make_toxic_text
from tests.support import assert_same_rows

PIECES_SCHEMA = "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint sequence_id:bigint"
EXPECTED_LEADING_COLUMNS = {
    jobs.simhash_components: "doc_id:bigint fingerprint:string component_id:bigint",
    jobs.packed_pieces: f"{PIECES_SCHEMA} offset:bigint",
    jobs.token_counts: "doc_id:bigint n_bytes:bigint n_tokens:bigint over_limit:boolean",
    jobs.quality_verdicts: """doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint
        n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean""",
    jobs.toxicity_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    jobs.shard_assignments: """doc_id:bigint size:bigint text_crc32:bigint law:string shard:int
        slot:bigint grown_shard:int""",
    jobs.sentencepiece_round_trip: "doc_id:bigint ids:array<int> n_tokens:bigint decoded:string",
    jobs.language_model_scores: """doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint
        train_tokens:bigint base_score:double score:double""",
    jobs.exact_duplicate_groups: """doc_id:bigint keep_id:bigint group_size:bigint kept:boolean
        text_sha256:string""",
    jobs.page_main_texts: "page_id:bigint url:string text:string n_chars:bigint",
    corpus_pipeline.run: f"{PIECES_SCHEMA} offset:bigint ids:binary",
}


def write_corpus(corpus_dir, rows, labels):
    ids = pa.array(labels, pa.int64())
    toxic = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": toxic}), corpus_dir / "labels.parquet"
    )
    pq.write_table(make_documents_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(make_pages_table([]), corpus_dir / "pages.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", EXPECTED_LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path, [], {}))
    expected_columns = EXPECTED_LEADING_COLUMNS[job].split()
    assert (
        list(map(":".join, result.dtypes))[: len(expected_columns)] == expected_columns
    )
    assert result.collect() == []


def test_each_stage_removes_only_the_rows_it_targets(spark, tmp_path, tokenizer_file):
    clean = [(2000 + i, make_random_text(500 + i, 70)) for i in range(150)]
    toxic = [(1000 + i, make_toxic_text(i, "")) for i in range(1, 31)]
    long_text = make_random_text(20, 900)
    repetitive = (3000, f"{make_random_text(21, 20)} " * 5)
    near_duplicate = (3002, f"{long_text} more")
    rows = [
        *make_edge_case_rows(),
        *clean,
        *toxic,
        repetitive,
        (3001, long_text),
        near_duplicate,
    ]
    labels = (
        {doc_id: 0 for doc_id, _ in rows}
        | {doc_id: 1 for doc_id, _ in toxic}
        | {2000: None}
    )
    corpus_dir = write_corpus(tmp_path, rows, labels)

    non_toxic = [row for row in rows if row not in toxic]
    high_quality = [
        row for row in non_toxic if len(split_words(row[1])) >= 50 and row != repetitive
    ]
    sorted_by_id = sorted(
        high_quality, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    exact_deduped = list(
        {text: (doc_id, text) for doc_id, text in sorted_by_id}.values()
    )
    near_deduped = [row for row in exact_deduped if row != near_duplicate]

    docs = production.read_corpus_table(spark, corpus_dir)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        (non_toxic, high_quality, exact_deduped, near_deduped),
        strict=True,
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert_same_rows(collect_ids_and_texts(docs), expected)

    packed_rows = pack(spark, docs, corpus_dir).collect()
    expected = expected_pieces(
        near_deduped, tokenizer_file(production.BYTE_TOKENIZER), 2048
    )
    assert_same_rows([(*row[:4], row.ids) for row in packed_rows], expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
