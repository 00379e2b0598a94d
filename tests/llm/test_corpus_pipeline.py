"""End-to-end tests for the five pipeline stages, and empty-input tests for every query."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keepline.llm import queries
from keepline.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, random_text, load_texts


@pytest.fixture(scope="module")
def empty_corpus(tiny_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{table}.parquet")[:0],
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(20)
    duplicate_text = random_text(rng, 30)
    near_duplicate_text = random_text(rng, 20_000)
    benchmark_text = random_text(rng, 20)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "1 2 3"),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, near_duplicate_text),
        (7, f"{near_duplicate_text} too"),
    ]
    rows += [
        (8, f"{random_text(rng, 99)} {benchmark_text}"),
        (9, "ab"),
        (None, random_text(rng, 9)),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "if(doc_id < 9, 'xx', NULL) AS lang"
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        doc_ids_per_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [0, 4, 5, 5, 6, 7, 8, 9],
        [0, 5, 6, 7, 8, 9],
        [0, 5, 6, 8, 9],
        [0, 5, 6, 9],
        [0, 5, 6, 9],
    ]


def test_pipeline_matches_brute_force_on_sample_corpus(spark, tiny_dir):
    unique_texts = {
        doc_id: text
        for text, doc_id in {
            text: doc_id for doc_id, text in load_texts(tiny_dir).items()
        }.items()
    }
    clusters = brute_force.find_near_duplicate_clusters(unique_texts, 5, "0.8")
    contaminated_ids = {
        doc_id
        for doc_id, _ in brute_force.contained_items(
            unique_texts, load_texts(tiny_dir, "benchmark")
        )
    }
    result_pdf = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert sorted(result_pdf.doc_id) == sorted(
        {component_id for _, component_id, _ in clusters.values()} - contaminated_ids
    )
    assert (
        result_pdf.n_tokens == result_pdf.ids.map(len)
    ).all() and result_pdf.n_tokens.min() > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.near_copies,
        queries.exact_copies,
        queries.document_languages,
        queries.document_secrets,
        queries.document_tokens,
        queries.document_toxicity,
        queries.page_articles,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
