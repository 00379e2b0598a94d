"""Tests for oversampling, SMOTE and its nearest-neighbour search, checked against brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from keepline.jobs import balance
from keepline.operators import neighbours as neighbour_search
from keepline.operators.layout import COPIES_PER_CHUNK, repeat_rows
from keepline.operators.neighbours import find_nearest_neighbours
from keepline.plans.features import oversample_minority, smote_minority
from keepline.sources.tables import read_table
from tests.support import load_complete_vectors


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def read_class_counts(output_dir):
    return (
        pd.read_parquet(output_dir / balance.BALANCED_DATASET)
        .label.value_counts()
        .tolist()
    )


def test_oversampling_balances_classes_exactly_regardless_of_partitioning(
    spark, odd_dir, tmp_path
):
    original = load_complete_vectors(odd_dir, "train_vectors")
    majority_count, minority_count = original.label.value_counts()
    result = (
        oversample_minority(spark, odd_dir).toPandas().set_index("row_id").sort_index()
    )
    assert result.label.equals(original.label)
    assert set(result.copies[result.label == 0]) == {1}
    assert set(result.copies[result.label == 1]) <= {
        majority_count // minority_count,
        majority_count // minority_count + 1,
    }

    rerun_df = balance.by_repeating(
        read_table(spark, odd_dir, "train_vectors").repartition(5), tmp_path
    )
    assert rerun_df.toPandas().set_index("row_id").sort_index().equals(result)
    assert read_class_counts(tmp_path) == [majority_count, majority_count]


def test_smote_interpolates_between_minority_row_and_one_of_five_nearest_neighbours(
    spark, odd_dir, tmp_path
):
    original = load_complete_vectors(odd_dir, "train_vectors")
    minority = original[original.label == 1]
    points = np.stack(minority.features)
    result = smote_minority(spark, odd_dir).orderBy("base_row_id", "copy_no").toPandas()
    base = minority.index.get_indexer(result.base_row_id)
    neighbour = minority.index.get_indexer(result.neighbour_row_id)

    assert len(result) == len(original) - 2 * len(minority)
    assert (
        min(*base, *neighbour) >= 0
        and np.ptp(np.bincount(base, minlength=len(minority))) <= 1
    )
    assert (result.copy_no == result.groupby("base_row_id").cumcount() + 1).all()
    assert (
        pairwise_distances(points)[base, neighbour]
        <= np.sort(pairwise_distances(points))[base, 4]
    ).all()
    assert result.gap.between(0, 1).all() and result.gap.mean() == pytest.approx(
        0.5, abs=0.1
    )
    interpolated = points[base] + result.gap.to_numpy()[:, None] * (
        points[neighbour] - points[base]
    )
    np.testing.assert_allclose(np.stack(result.features), interpolated)

    rerun_df = balance.by_smote(
        read_table(spark, odd_dir, "train_vectors").repartition(5), tmp_path
    )
    assert (
        rerun_df.orderBy("base_row_id", "copy_no")
        .drop("features")
        .toPandas()
        .equals(result.drop(columns="features"))
    )
    assert read_class_counts(tmp_path) == [len(original) - len(minority)] * 2


@pytest.mark.parametrize("labels", [[], [1.0, 1.0], [0.0, 1.0, 0.0, 1.0]])
def test_adds_no_rows_when_a_class_is_missing_or_classes_are_balanced(
    spark, tmp_path, labels
):
    rows = [(row_id, [float(row_id)], label) for row_id, label in enumerate(labels)]
    vectors_df = spark.createDataFrame(
        rows, "row_id bigint, features array<double>, label double"
    ).coalesce(1)
    assert [
        row.copies for row in balance.by_repeating(vectors_df, tmp_path).collect()
    ] == [1] * len(labels)
    assert balance.by_smote(vectors_df, tmp_path).isEmpty()


def search_with_recall(spark, points, **options):
    """Run the neighbour search and return its result and recall@5, measured on every seventh row.

    A neighbour counts as correct if it is no farther away than the true fifth nearest.
    """
    points_df = spark.createDataFrame(
        pa.table({"row_id": np.arange(len(points)), "features": list(points)})
    )
    search = find_nearest_neighbours(points_df, len(points), 5, **options)
    neighbour_ids = np.array(
        [row.neighbours for row in sorted(search.neighbours.collect())]
    )
    assert all(
        len({i, *neighbours}) == 6 for i, neighbours in enumerate(neighbour_ids)
    ) and len(neighbour_ids) == len(points)
    samples = (
        (i, np.linalg.norm(points - points[i], axis=1))
        for i in range(0, len(points), 7)
    )
    return search, np.mean(
        [
            distances[neighbour_ids[i]] <= np.partition(distances, 5)[5]
            for i, distances in samples
        ]
    )


def test_finds_neighbours_across_leaves_and_among_duplicate_points(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = np.hstack(
        [rng.normal(size=(1500, 12)), rng.integers(0, 2, size=(1500, 3)) * 2.0]
    )
    points[::3] = points[0]
    search, recall = search_with_recall(spark, points, leaf_rows=30)
    assert recall >= 0.93 and search.recall == pytest.approx(recall, abs=0.03)


def test_final_search_step_materializes_one_top_k_list_per_row(spark, monkeypatch):
    points = np.random.default_rng(3).normal(size=(1500, 2))
    materialized_dfs = []
    materialize = neighbour_search.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbour_search, "materialize", materialize_spy)
    monkeypatch.setattr(neighbour_search, "PROBES", 20)
    assert search_with_recall(spark, points, leaf_rows=60)[1] >= 0.95
    assert max(df.count() for df in materialized_dfs) == len(points)
    assert {len(row.neighbours) for row in materialized_dfs[-1].collect()} == {5}


@pytest.mark.slow
def test_comparisons_per_row_grow_sublinearly(spark):
    points = np.random.default_rng(2).normal(size=(32_768, 58))
    (small, small_recall), (large, large_recall) = search_with_recall(
        spark, points[:4_096]
    ), search_with_recall(spark, points)
    assert (
        min(small_recall, large_recall) >= 0.9
        and large.comparisons <= 3 * small.comparisons
    )


def test_smote_pairs_two_minority_rows_and_skips_a_single_one(spark, tmp_path):
    rows = [(row_id, [float(row_id)], float(row_id >= 2)) for row_id in range(9)]
    vectors_df = spark.createDataFrame(
        rows, "row_id bigint, features array<double>, label double"
    ).coalesce(1)
    synthetic_rows = balance.by_smote(vectors_df, tmp_path).collect()
    assert [
        (row.label, row.base_row_id + row.neighbour_row_id) for row in synthetic_rows
    ] == [(0.0, 1)] * 5
    assert balance.by_smote(vectors_df.where("row_id > 0"), tmp_path).isEmpty()


def test_repeat_rows_numbers_copies_consecutively_across_chunks(spark):
    max_copies = 2 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        spark.createDataFrame([(max_copies,), (0,)], "copies bigint"), max_copies
    )
    assert sorted(row.copy_no for row in repeated_df.collect()) == list(
        range(1, max_copies + 1)
    )
