"""Tests for the Jaccard similarity join and connected components, checked against a brute-force reference."""

import random

import pytest

from keepline.llm import jaccard_join, queries, queries_sql
from keepline.llm.components import connected_components
from keepline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import assert_matches_sql


def collect_by_doc_id(df):
    return {row.doc_id: tuple(row[1:]) for row in df.collect()}


@pytest.fixture(scope="module")
def texts():
    """Return test texts keyed by document ID.

    Includes exact duplicates, a large near-duplicate cluster, templated texts above and below the
    similarity threshold, and a chain of overlapping sliding windows.
    """
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    template = random_text(rng, 50)
    long_text = random_text(rng, 20_000)
    chain_words = random_text(rng, 200).split()
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n words",
        "É b",
        "é b",
        long_text,
        apply_random_edits(rng, long_text, 100),
        template,
    ]
    corpus += [base_text] * 40
    corpus += [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    corpus += [
        f"{template} {random_text(rng, num_extra_words)}"
        for num_extra_words in (1, 7, 12)
        for _ in range(12)
    ]
    corpus += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("words", "threshold", "orders"), [(4, "0.85", 3), (2, "0.5", 8)]
)
def test_sizes_components_and_link_counts_match_brute_force_across_tiles(
    spark, texts, as_if_large, words, threshold, orders
):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()),
        words,
        float(threshold),
        orders,
        2**14,
        40_000,
    )
    assert collect_by_doc_id(clusters_df) == brute_force.find_near_duplicate_clusters(
        texts, words, threshold
    )


def test_disabling_link_counts_preserves_components(spark, texts):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), chunk_tokens=2**12, count_links=False
    )
    assert collect_by_doc_id(clusters_df) == {
        doc_id: row[:2]
        for doc_id, row in brute_force.find_near_duplicate_clusters(
            texts, 5, "0.8"
        ).items()
    }


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(21)
    original_tiles = jaccard_join._tiles
    captured_tile_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: captured_tile_dfs.append(original_tiles(*args))
        or captured_tile_dfs[0],
    )
    words = random_text(rng, 300).split()
    near_duplicates = [
        (doc_id, " ".join([*words[:doc_id], f"x{doc_id}", *words[doc_id:]]))
        for doc_id in range(300)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, near_duplicates), chunk_tokens=2**14, count_links=False
    )
    assert {row.component_id for row in clusters_df.collect()} == {
        0
    } and captured_tile_dfs[0].isEmpty()


def test_handles_threshold_boundary_and_null_or_duplicate_keys(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    rows = [
        (1, make_range_text(0, 20)),
        (2, make_range_text(0, 17)),
        (3, make_range_text(4, 20)),
        (3, "0"),
        (None, make_range_text(0, 20)),
    ]
    assert collect_by_doc_id(
        cluster_near_duplicates(make_documents_df(spark, rows * 2), 1, 0.85)
    ) == {1: (20, 1, 1), 2: (17, 1, 1), 3: (16, 3, 0)}


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(4), 200)
    docs_df = make_documents_df(
        spark, [(5, text), (2, f"{text} more"), (9, None), (8, None), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and {
        row.doc_id for row in deduplicated_df.collect()
    } == {2, 8, 9, None}


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (77, 77),
    ]
    component_by_node = dict(
        connected_components(
            spark.createDataFrame(edges, "left bigint, right bigint")
        ).collect()
    )
    assert component_by_node == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )


def test_query_matches_sql_on_sample_corpus(spark, small_dir):
    assert_matches_sql(
        queries.near_copies(spark, small_dir),
        small_dir,
        queries_sql.NEAR_DUPLICATES_SQL,
    )
