"""Tests for exact deduplication with the persistent digest index."""

import re

import pandas as pd

from keepline.llm import queries, queries_sql
from keepline.llm.exact_dedup import DigestIndex, compute_digests
from tests.llm.corpora import make_documents_df
from tests.support import assert_matches_sql


def get_retained_doc_ids(index, docs_df):
    deduplicated_df = index.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    return sorted((row.doc_id for row in deduplicated_df.collect()), key=str)


def test_deduplicates_across_sessions_and_replay_is_idempotent(spark, tmp_path):
    first_batch_df = make_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "a "), (5, "A")]
    )
    second_batch_df = make_documents_df(spark, [(6, "a"), (7, ""), (8, "b"), (9, "b")])
    with DigestIndex(spark, tmp_path, buckets=3) as index:
        assert get_retained_doc_ids(index, first_batch_df) == [2, 3, 4, 5]

    index = DigestIndex(spark, tmp_path)
    assert index.buckets == 3
    assert (
        get_retained_doc_ids(index, second_batch_df)
        == get_retained_doc_ids(index, second_batch_df)
        == [9]
    )
    assert index.entries().count() == 5


def test_handles_null_keys_duplicate_rows_and_long_texts(spark, tmp_path, as_if_large):
    long_text = "long " * 400_000
    docs_df = make_documents_df(
        spark,
        [
            (None, "a"),
            (None, "a"),
            (None, "b"),
            (1, "b"),
            (2, long_text),
            (2, long_text),
            (3, f"{long_text}!"),
        ],
    )
    index = DigestIndex(spark, tmp_path / "it's here")
    assert get_retained_doc_ids(index, docs_df) == [1, 2, 3, None]
    dedup_decisions = {
        tuple(row[:4]) for row in index.verdicts(compute_digests(docs_df)).collect()
    }
    assert dedup_decisions == {
        (None, None, 2, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
    }


def test_index_is_bucketed_sorted_and_not_shuffled_in_sort_merge_join(
    spark, tmp_path, capsys
):
    index = DigestIndex(spark, tmp_path / "index", buckets=2)
    for start_id in (0, 50):
        index.add(
            compute_digests(
                make_documents_df(
                    spark,
                    [
                        (doc_id, str(doc_id))
                        for doc_id in range(start_id, start_id + 100)
                    ],
                )
            )
        )
    compacted_index = index.copy_to(tmp_path / "compacted")
    bucket_pdfs = [
        pd.read_parquet(path) for path in (tmp_path / "compacted").glob("*.parquet")
    ]
    assert len(bucket_pdfs) == 2 and sum(map(len, bucket_pdfs)) == 150
    assert all(bucket_pdf.digest.is_monotonic_increasing for bucket_pdf in bucket_pdfs)

    compacted_index.unseen(
        compute_digests(make_documents_df(spark, [(1, "new")]))
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .* LeftAnti", plan)
    assert re.search(
        r"\+- Sort .*\n( +\+- Filter.*\n)? +\+- FileScan .*Bucketed: true", plan
    )


def test_query_matches_sql_on_sample_corpus(spark, small_dir):
    assert_matches_sql(
        queries.exact_copies(spark, small_dir),
        small_dir,
        queries_sql.EXACT_DUPLICATES_SQL,
    )
