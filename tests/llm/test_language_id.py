"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from keepline.llm import language_id, queries
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

RNG = random.Random(8)
TRAINING_TEXTS = {
    "aa": [random_text(RNG, 150, "abcé"), "a", "ab", ""],
    "bb": [random_text(RNG, 150, "abxy")] * 2,
    "cc": ["q"],
    "dd": ["q"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return spark.createDataFrame(
        [*rows, (None, "zzz"), ("ee", None), ("ff", "")], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.fit(labelled)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force_across_chunk_boundaries(
    labelled, monkeypatch, order
):
    fitted_model = language_id.fit(labelled, order)
    texts = [*EDGE_CASE_TEXTS, random_text(RNG, 30, "abcéx"), "q"]
    monkeypatch.setattr(language_id, "_PART_BYTES", 61)
    expected = [
        [
            brute_force.ppm_code_length(training_texts, text or "", order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(fitted_model.code_lengths(pa.array(texts)), expected)


def test_byte_probabilities_sum_to_one_in_full_and_pruned_trees(labelled, model):
    pruned_model = language_id.fit(labelled, max_ngrams=300)
    for tree in (model.trees["aa"], pruned_model.trees["aa"]):
        for context in (b"abc", b"zab", b"zzz", b"\xff\xff\xff", b"a \xc3"):
            assert np.exp2(
                -tree.bits(256 * int.from_bytes(context) + np.arange(256))
            ).sum() == pytest.approx(1)
    assert (
        sum(map(len, pruned_model.trees.values()))
        <= 300
        < sum(map(len, model.trees.values()))
    )


def test_handles_edge_case_rows_and_ties_without_truncating_long_texts(spark, model):
    long_text = f"{random_text(RNG, 2_000, 'abcé')} {random_text(RNG, 60_000, 'abxy')}"
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?"),
            (4, "q"),
            (5, long_text),
            (None, "céé"),
            (None, "céé"),
        ],
    )
    predictions = language_id.identify_language(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "aa",
        "aa",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 0.5, 1, 1, 1], abs=0.01
    )
    filtered_df = language_id.filter_by_language(docs_df, model, languages=["bb", "cc"])
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [5]


def test_empty_training_set_predicts_undetermined_language(spark, labelled):
    empty_model = language_id.fit(labelled.limit(0))
    assert language_id.identify_language(
        make_documents_df(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0.0, None)]


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    result_pdf = queries.document_languages(spark, small_dir).toPandas().merge(docs_pdf)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (
        len(result_pdf) == 1000
        and (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean()
        >= 0.98
    )
