"""Tests for the benchmark containment search, checked against a brute-force reference."""

import random

import pytest

from keepline.llm import queries
from keepline.llm.decontamination import (
    find_contained_items,
    build_contamination_report,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    load_texts,
)


@pytest.mark.parametrize(("words", "threshold"), [(5, "0.8"), (3, "0.45")])
def test_containment_matches_brute_force_across_item_sizes_and_perturbations(
    spark, as_if_large, words, threshold
):
    rng = random.Random(6)
    instruction = random_text(rng, 25)
    items = [
        random_text(rng, size) for size in (1, 4, 5, 6, 9, 12, 13, 20, 21, 37, 68, 300)
    ]
    items += [f"{instruction} {random_text(rng, 10)}" for _ in range(10)] + [
        None,
        "",
        "...",
        items[-1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *[instruction] * 20,
        f"{random_text(rng, 30_000)} {items[4]} {random_text(rng, 10)}",
    ]
    for item in items[:22]:
        reformatted, truncated = (
            item.upper().replace(" ", ",\n"),
            item[: int(len(item) * rng.uniform(0.7, 0.95))],
        )
        texts += [
            f"{random_text(rng, 40)} {variant} {random_text(rng, 9)}"
            for variant in (reformatted, truncated, apply_random_edits(rng, item, 1))
        ]
    texts = dict(enumerate(texts))
    items = dict(enumerate(items))
    input_dfs = make_documents_df(spark, texts.items()), make_documents_df(
        spark, items.items(), "item_id"
    )
    actual = {
        (doc_id, item_id): containment
        for doc_id, item_id, containment in find_contained_items(
            *input_dfs, words, float(threshold)
        ).collect()
    }
    assert actual == brute_force.contained_items(texts, items, words, threshold)


def test_report_handles_ties_threshold_boundary_and_null_or_duplicate_keys(spark):
    item = "a b c d e f g h i"
    benchmark_df = make_documents_df(
        spark, [(7, item), (7, item), (4, item), (None, "x")], "item_id"
    )
    docs_df = make_documents_df(
        spark, [(1, item[:-2]), (1, item[:-2]), (2, item[:-4]), (None, item), (3, "x")]
    )
    uncontaminated = (False, 0, None, 0.0)
    expected = [
        (1, True, 2, 4, 0.8),
        (1, True, 2, 4, 0.8),
        (2, *uncontaminated),
        (3, *uncontaminated),
        (None, *uncontaminated),
    ]
    assert (
        sorted(
            map(tuple, build_contamination_report(docs_df, benchmark_df).collect()),
            key=str,
        )
        == expected
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force.contained_items(
        load_texts(small_dir), load_texts(small_dir, "benchmark")
    )
    result_pdf = queries.benchmark_leaks(spark, small_dir).toPandas()
    assert len(result_pdf) == 1000 and result_pdf.n_items.sum() == len(expected) > 0
    assert set(result_pdf.doc_id[result_pdf.contaminated]) == {
        doc_id for doc_id, _ in expected
    }
