"""Tests for toxicity scoring: block-max search against brute force, and held-out scores. The toxic words are made up."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from keepline.llm import queries, toxicity
from keepline.llm.arrays import lengths_to_offsets
from keepline.llm.block_max import BlockMaxIndex
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import pairwise_auc

TOXIC_WORDS = ["zxq", "wuzz", "jöv", "hyx", "vvq"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def texts():
    """Return 800 texts where every fourth is toxic and a few non-toxic ones contain a single toxic word."""
    rng = random.Random(18)
    toxic_word_counts = (
        rng.randint(3, 6) if doc_id % 4 == 0 else doc_id % 25 == 1
        for doc_id in range(800)
    )
    return [
        " ".join([random_text(rng, 40, "aeikt"), *rng.choices(TOXIC_WORDS, k=count)])
        for count in toxic_word_counts
    ]


@pytest.fixture(scope="module")
def tables(spark, texts):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [(None, 1), (1, None), (2, 7), (0, 0), (9999, 1)]
    return make_documents_df(spark, enumerate(texts)), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(tables):
    return toxicity.fit(*tables)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_index_returns_exact_nearest_neighbours_including_ties(block_size):
    rng = np.random.default_rng(19)
    vectors = rng.integers(1, 3, (500, 12)) * (rng.random((500, 12)) < 0.2)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    index = BlockMaxIndex(
        vectors.nonzero()[1],
        vectors[vectors > 0],
        lengths_to_offsets((vectors > 0).sum(axis=1)),
        block_size,
    )
    for query in vectors[:100]:
        similarities = (vectors @ query).round(12)
        expected_ids = np.argsort(-similarities, kind="stable")[
            : min(9, np.count_nonzero(similarities))
        ]
        actual_ids, actual_similarities = index.nearest(
            query.nonzero()[0], query[query > 0], 9
        )
        assert (
            actual_ids.tolist() == expected_ids.tolist()
            and actual_similarities == pytest.approx(similarities[expected_ids])
        )


def test_neighbours_are_nearest_examples_by_tf_idf_cosine_similarity(
    tables, texts, model
):
    terms = model.vocabulary.terms.to_pylist()
    assert set(TOXIC_WORDS) <= set(terms) and len(terms) < 12
    term_counts_per_doc = [Counter(text.split()) for text in texts]
    idf = [
        1
        + math.log(
            801 / (1 + sum(term in term_counts for term_counts in term_counts_per_doc))
        )
        for term in terms
    ]
    vectors = (
        np.array(
            [
                [
                    term_counts[term] and 1 + math.log(term_counts[term])
                    for term in terms
                ]
                for term_counts in term_counts_per_doc
            ]
        )
        * idf
    )
    vectors = np.column_stack([vectors, vectors.any(axis=1) * toxicity.REST_WEIGHT])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    for row in toxicity.score(tables[0], model).collect():
        similarities = vectors[:600] @ vectors[row.doc_id]
        top_similarities = np.sort(similarities[similarities > 0])[::-1][
            : toxicity.NUM_NEIGHBOURS
        ]
        assert [neighbour.similarity for neighbour in row.neighbours] == pytest.approx(
            top_similarities
        )
        assert [
            similarities[neighbour.example_id] for neighbour in row.neighbours
        ] == pytest.approx(top_similarities)
        assert all(
            neighbour.toxic == (neighbour.example_id % 4 == 0)
            for neighbour in row.neighbours
        )
        assert row.terms == [
            term for term in terms if term in term_counts_per_doc[row.doc_id]
        ]


def test_held_out_scores_separate_classes_and_mean_matches_base_rate(tables, model):
    scores_pdf = toxicity.score(tables[0].where("doc_id >= 600"), model).toPandas()
    assert ((scores_pdf.score >= 0.5) == (scores_pdf.doc_id % 4 == 0)).mean() > 0.97
    assert scores_pdf.score.mean() == pytest.approx(0.25, abs=0.02)


def test_handles_edge_case_rows_without_truncating_long_texts(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "so " * 300_000 + "ZXQ, (wuzz)! Jöv")] * 2,
    ]
    scores_pdf = toxicity.score(make_documents_df(spark, rows), model).toPandas()
    assert len(scores_pdf) == len(rows) and scores_pdf.score.nunique() == 2
    assert (
        (scores_pdf.score > 0.9).tolist()
        == (scores_pdf.score > 0.05).tolist()
        == scores_pdf.doc_id.isna().tolist()
    )


def test_model_respects_size_limits(tables):
    small_model = toxicity.fit(*tables, max_examples=300, max_postings=40, max_terms=3)
    assert (
        len(small_model.vocabulary.terms) == 3
        and 13 <= len(small_model.example_ids) <= 40
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, labels, expected
):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None), (3, "c")])
    scores_pdf = toxicity.score(
        docs_df, toxicity.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    ).toPandas()
    assert scores_pdf.score.tolist() == pytest.approx([expected] * 3, abs=0.01)


def test_held_out_auc_and_precision_on_sample_corpus(spark, small_dir):
    scores_pdf = queries.document_toxicity(spark, small_dir).toPandas()
    assert (
        len(scores_pdf) == 1000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (
        pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.8
        and held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
    )


def test_vocabulary_excludes_common_word_weakly_associated_with_toxicity(
    spark, tables, texts
):
    rows = [
        (doc_id, f"{text} often" if doc_id % 4 < 3 else text)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        "often"
        not in toxicity.fit(
            make_documents_df(spark, rows), tables[1]
        ).vocabulary.terms.to_pylist()
    )


def test_unseen_word_forms_match_by_stem_and_single_occurrence_scores_low(spark):
    rng = random.Random(21)

    def make_text(num_toxic_words, suffix_alphabet="xyz"):
        return " ".join(
            [
                random_text(rng, 60),
                *(
                    f"zörblug{random_text(rng, 1, suffix_alphabet)}"
                    for _ in range(num_toxic_words)
                ),
            ]
        )

    examples = [
        (doc_id, make_text(rng.randint(3, 5) if doc_id % 4 == 0 else doc_id % 16 == 1))
        for doc_id in range(480)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in examples], LABEL_SCHEMA
    )
    model = toxicity.fit(make_documents_df(spark, examples), labels_df)
    unseen_df = make_documents_df(
        spark,
        [
            (num_toxic_words, make_text(num_toxic_words, "qw"))
            for num_toxic_words in (0, 1, 4)
        ],
    )
    no_match_row, single_match_row, multi_match_row = (
        toxicity.score(unseen_df, model).orderBy("doc_id").collect()
    )
    assert (no_match_row.terms, single_match_row.terms, multi_match_row.terms) == (
        [],
        ["zörbl*"],
        ["zörbl*"],
    )
    assert (
        max(no_match_row.score, single_match_row.score) < 0.1
        and multi_match_row.score > 0.9
    )
