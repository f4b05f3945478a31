from collections import defaultdict

import pytest
from pyspark.sql.functions import left, lit, upper

from matchmart.llm import jobs, sql
from matchmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_rows,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def group_duplicates(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        yield text, ids, choose(
            (member_id for member_id in ids if member_id is not None), default=None
        )


def expected_dedup_results(rows, choose):
    return [
        (doc_id, keep_id, len(ids), i == ids.index(keep_id))
        for _, ids, keep_id in group_duplicates(rows, choose)
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows_are_grouped_by_text(spark, keep, choose):
    result = find_exact_duplicates(
        make_documents_df(spark, make_edge_case_rows()), keep
    )
    assert_same_rows(
        collect_rows(result.select(DEDUP_RESULT_COLUMNS)),
        expected_dedup_results(make_edge_case_rows(), choose),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    def weak_hash(text):
        return md5_bytes(left(text, lit(1)))

    result = find_exact_duplicates(
        make_documents_df(spark, make_edge_case_rows()), content_hash=weak_hash
    )
    assert_same_rows(
        collect_rows(result.select(DEDUP_RESULT_COLUMNS)),
        expected_dedup_results(make_edge_case_rows(), min),
    )


def test_texts_are_compared_after_custom_normalization(spark):
    docs = make_documents_df(spark, [(1, "Same"), (2, "same"), (3, "other")])
    result = find_exact_duplicates(
        docs, normalize=upper, digests={"compared": lambda text: text}
    )
    expected = [(1, 1, "SAME"), (2, 1, "SAME"), (3, 3, "OTHER")]
    assert_same_rows(
        collect_rows(result.select("doc_id", "keep_id", "compared")), expected
    )


def test_dedup_keeps_one_row_per_text_on_skewed_data(spark, as_if_large):
    rows = make_edge_case_rows() + [(doc_id, "copied") for doc_id in range(1000, 1600)]
    deduplicated = collect_ids_and_texts(
        drop_exact_duplicates(make_documents_df(spark, rows))
    )
    expected = [(keep_id, text) for text, _, keep_id in group_duplicates(rows, min)]
    assert_same_rows([(doc_id, text or "") for doc_id, text in deduplicated], expected)


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, data_dir, sql.EXACT_DUPLICATE_GROUPS)
