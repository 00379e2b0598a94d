"""An approximate k-nearest-neighbour self-join that compares each row with only a small subset of the others.

1. Random-projection trees partition the rows into leaves of bounded size, even when a third of the rows are the
   same point, and each row is compared with the others in its leaves.
2. NN-descent refines the result: a neighbour's neighbour is likely a neighbour, so the rows adjacent to each row
   are compared with one another (Dong, Charikar and Li, 2011).

The two steps alternate until the target recall is reached on a sample of probe rows, whose true neighbours are
found by a full scan. Inputs that fit in one leaf are searched by brute force.

To minimize shuffling, leaves and candidate sets are built from IDs, and vectors are joined in only for comparison.
Each row's results are shuffled as two arrays rather than as one row per pair.
"""

import functools
import itertools
import logging
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from keepline.operators.joins import join_lookup
from keepline.operators.layout import get_shuffle_partitions, repartition_small_input
from keepline.operators.ordering import add_row_number
from keepline.settings import SEED
from keepline.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_RECALL = 0.95
LEAF_ROWS = 512
PROBES = 500

_TREES_PER_STEP = 4
_TREE_DEPTH = 96
# Keep more than k neighbours, since the search expands through them. Whenever a step finds less than
# _LEAST_PROGRESS of the missing neighbours, the lists grow by another _SPARE_NEIGHBOURS and new trees are built.
_SPARE_NEIGHBOURS = 35
_LEAST_PROGRESS = 0.25
_PARTY_ROWS = 256
_ROWS_PER_TASK = 2**16
_PAIR_SCHEMA = "row_id bigint, neighbour bigint, distance double"
_LIST_SCHEMA = "row_id bigint, neighbours array<bigint>, distances array<double>"

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NeighbourSearchResult(NamedTuple):
    """The `neighbours` of each `row_id` (nearest first), the measured recall, and a bound on comparisons per row."""

    neighbours: DataFrame
    recall: float
    comparisons: int


def find_nearest_neighbours(
    points: DataFrame,
    size: int,
    k: int,
    recall: float = TARGET_RECALL,
    leaf_rows: int = LEAF_ROWS,
    seed: int = SEED,
) -> NeighbourSearchResult:
    """Find the k nearest neighbours of each of `size` points, excluding itself, iterating until `recall` is reached."""
    points = materialize(repartition_small_input(points.select("row_id", "features")))
    num_kept = k
    num_leaves = max(1, size // max(leaf_rows, k + 1))
    if num_leaves == 1:
        return NeighbourSearchResult(
            _select_neighbour_ids(
                _search_within_leaves(points.withColumn("leaf", lit(0)), k), k
            ),
            1.0,
            size - 1,
        )

    probes_pdf = (
        points.orderBy(xxhash64("row_id", lit(seed)))
        .limit(PROBES)
        .toArrow()
        .to_pandas()
    )
    ground_truth_df = materialize(_compute_kth_distances(points, probes_pdf, k))
    is_probe = col("row_id").isin(probes_pdf["row_id"].tolist())

    def measure_recall(lists_df: DataFrame) -> float:
        pairs_df = (
            _explode_neighbour_lists(lists_df.where(is_probe))
            .distinct()
            .join(broadcast(ground_truth_df), "row_id")
        )
        hits_df = pairs_df.where("distance <= reach").groupBy("row_id").count()
        return (hits_df.agg(F.sum(least("count", lit(k)))).first()[0] or 0) / (
            k * len(probes_pdf)
        )

    previous_graphs = []
    comparisons = 0
    miss_rate = 1.0
    is_stalled = True
    for step in itertools.count():
        if is_stalled:
            num_kept += _SPARE_NEIGHBOURS
            leaves_df = _assign_leaves(
                points, size, num_leaves, np.stack(probes_pdf["features"]), (seed, step)
            )
            candidates_df = _search_within_leaves(_filled(leaves_df, points), num_kept)
            comparisons += _TREES_PER_STEP * size // num_leaves
            # Search the probes' leaves first to check whether this is the last step, which needs no extra neighbours.
            if num_leaves > PROBES:
                probe_leaves = {
                    leaf
                    for row in leaves_df.where(is_probe).collect()
                    for leaf in row.leaves
                }
                if (
                    measure_recall(
                        _merge_neighbour_lists(
                            [
                                *previous_graphs,
                                _search_within_leaves(
                                    _filled(leaves_df, points, probe_leaves), num_kept
                                ),
                            ],
                            k,
                        )
                    )
                    >= recall
                ):
                    candidates_df = _truncate_neighbour_lists(candidates_df, k)
                    num_kept = k
        else:
            candidates_df = _expand_neighbour_candidates(
                points, previous_graphs[0], leaves_df, num_kept
            )
            comparisons = comparisons + 2 * num_kept**2
        graph_df = materialize(
            _merge_neighbour_lists([*previous_graphs, candidates_df], num_kept)
        )
        previous_graphs = [graph_df]
        measured_recall = measure_recall(graph_df)
        log.info(
            "Found %.1f %% of the neighbours with %d comparisons per row",
            100 * measured_recall,
            comparisons,
        )
        if measured_recall >= recall:
            return NeighbourSearchResult(
                _select_neighbour_ids(graph_df, k), measured_recall, comparisons
            )
        is_stalled = (
            not is_stalled and 1 - measured_recall > (1 - _LEAST_PROGRESS) * miss_rate
        )
        miss_rate = 1 - measured_recall


def _top_k_pairs(pairs_df: DataFrame, partition_column: str, count: int) -> DataFrame:
    """Keep the `count` nearest pairs per key. Spark also applies this limit map-side, so hot keys do not cause skew."""
    rank = row_number().over(
        Window.partitionBy(partition_column).orderBy(
            "distance", xxhash64("row_id", "neighbour")
        )
    )
    return pairs_df.withColumn("place", rank).where(col("place") <= count).drop("place")


def _explode_neighbour_lists(lists_df: DataFrame) -> DataFrame:
    return lists_df.select(
        "row_id",
        inline(arrays_zip("neighbours", "distances")).alias("neighbour", "distance"),
    )


def _truncate_neighbour_lists(lists_df: DataFrame, count: int) -> DataFrame:
    """Deduplicate each list and keep its `count` nearest entries, ordered as in `_top_k_pairs`."""

    def build_sort_key(distance: Column, neighbour: Column) -> Column:
        return struct(
            distance.alias("distance"),
            xxhash64("row_id", neighbour),
            neighbour.alias("neighbour"),
        )

    sorted_df = lists_df.select(
        "row_id",
        sort_array(zip_with("distances", "neighbours", build_sort_key)).alias("all"),
    )
    deduplicated = F.filter(
        "all",
        lambda entry, index: ~entry["neighbour"].eqNullSafe(
            get("all", index - 1)["neighbour"]
        ),
    )
    nearest_df = sorted_df.select(
        "row_id", F.slice(deduplicated, 1, count).alias("nearest")
    )
    return nearest_df.selectExpr(
        "row_id", "nearest.neighbour AS neighbours", "nearest.distance AS distances"
    )


def _merge_neighbour_lists(list_dfs: list[DataFrame], count: int) -> DataFrame:
    """Merge each row's lists, keeping the `count` nearest. A row has at most one list per leaf or candidate set."""
    collected_lists = collect_list(struct("neighbours", "distances")).alias("both")
    grouped_df = _repartition_and_group(
        functools.reduce(DataFrame.union, list_dfs), "row_id"
    ).agg(collected_lists)
    flattened_columns = (
        flatten(col("both")[name]).alias(name) for name in ("neighbours", "distances")
    )
    return _truncate_neighbour_lists(
        grouped_df.select("row_id", *flattened_columns), count
    )


def _select_neighbour_ids(lists_df: DataFrame, k: int) -> DataFrame:
    nearest_first = sort_array(F.slice(arrays_zip("distances", "neighbours"), 1, k))[
        "neighbours"
    ]
    return lists_df.select("row_id", nearest_first.alias("neighbours"))


def _pairs_to_lists(pairs_pdf: pd.DataFrame) -> pa.Table:
    """Convert pairs into one neighbour list per row. The pairs must be sorted by row_id."""
    ids, starts = np.unique(pairs_pdf["row_id"].to_numpy(np.int64), return_index=True)
    offsets = np.append(starts, len(pairs_pdf)).astype(np.int32)
    flat_arrays = pairs_pdf["neighbour"].to_numpy(np.int64), pairs_pdf[
        "distance"
    ].to_numpy(float)
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in flat_arrays)
    return pa.table([ids, *list_arrays], names=["row_id", "neighbours", "distances"])


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    """Group across all shuffle partitions. The work is CPU-bound, so small partitions must not be coalesced."""
    return rows.repartition(get_shuffle_partitions(rows), key).groupBy(key)


def _compute_kth_distances(
    points: DataFrame, probes_pdf: pd.DataFrame, k: int
) -> DataFrame:
    """Compute the squared distance from each probe to its true k-th nearest neighbour."""

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_brute_force_knn(k, probes_pdf, batch) for batch in batches)

    nearest_df = _top_k_pairs(
        points.mapInPandas(search_batches, _PAIR_SCHEMA), "row_id", k
    )
    return nearest_df.groupBy("row_id").agg(
        (F.max("distance") * (1 + 1e-9)).alias("reach")
    )


def _assign_leaves(
    points: DataFrame, size: int, num_leaves: int, sample: np.ndarray, seed: tuple
) -> DataFrame:
    """Assign each row_id its `leaves`, one per tree. Each level splits on the hyperplane midway between two sampled rows."""
    rng = np.random.default_rng(seed)
    pivots_a, pivots_b = sample[
        rng.integers(len(sample), size=(2, _TREES_PER_STEP * _TREE_DEPTH))
    ]
    normals = pivots_a - pivots_b
    directions = rng.normal(size=(sample.shape[1], _TREES_PER_STEP))
    # Jitter the offsets to keep rows off the hyperplanes, where rounding error would decide their side.
    offsets = np.einsum(
        "ij,ij->i",
        normals,
        pivots_b + normals * rng.uniform(0.49, 0.51, (len(pivots_a), 1)),
    )

    @pandas_udf("path array<binary>, position array<double>")
    def project_features(features: pd.Series) -> pd.DataFrame:
        vectors = np.stack(features)
        paths = np.packbits(
            (vectors @ normals.T > offsets).reshape(len(vectors), _TREES_PER_STEP, -1),
            axis=2,
        )
        positions = np.einsum("ij,jk->ik", vectors, directions)
        return pd.DataFrame(
            {
                "path": [[*map(bytes, row_paths)] for row_paths in paths],
                "position": list(positions),
            }
        )

    projected_df = points.select(
        "row_id", project_features("features").alias("at")
    ).select(
        "row_id",
        posexplode(arrays_zip("at.path", "at.position")).alias("tree", "order"),
    )
    ranked_df = add_row_number(
        projected_df, "rank", ["order", xxhash64("row_id", "tree")], ["tree"]
    )
    leaf = expr(f"tree * {num_leaves}L + (rank - 1) * {num_leaves} div {size}").alias(
        "leaf"
    )
    grouped_by_row = _repartition_and_group(ranked_df.select("row_id", leaf), "row_id")
    return materialize(
        grouped_by_row.agg(sort_array(collect_list("leaf")).alias("leaves"))
    )


def _filled(
    leaves_df: DataFrame, points: DataFrame, only: set[int] | None = None
) -> DataFrame:
    """Join points to their leaves, returning one row per point and `leaf`. If given, `only` restricts the leaves."""
    if only is not None:
        selected_leaves = F.filter("leaves", lambda leaf: leaf.isin(sorted(only)))
        leaves_df = leaves_df.withColumn("leaves", selected_leaves).where(
            F.size("leaves") > 0
        )
    return points.join(leaves_df.hint("shuffle_hash"), "row_id").select(
        *points.columns, explode("leaves").alias("leaf")
    )


def _search_within_leaves(leaf_points_df: DataFrame, k: int) -> DataFrame:
    def search_leaf(leaf_table: pa.Table) -> pa.Table:
        leaf_pdf = leaf_table.to_pandas()
        return _pairs_to_lists(_brute_force_knn(k, leaf_pdf, leaf_pdf))

    return _repartition_and_group(leaf_points_df, "leaf").applyInArrow(
        search_leaf, _LIST_SCHEMA
    )


def _expand_neighbour_candidates(
    points: DataFrame, graph_df: DataFrame, leaves_df: DataFrame, kept: int
) -> DataFrame:
    """Run one NN-descent step, returning lists of the candidates that improve on each row's current neighbours.

    Each row is compared with the candidate set (`circle`) of each of its neighbours (`host`): the host's neighbours
    and nearest reverse neighbours. To limit skew, a host's query rows (`guests`) are split into batches (`party`) of
    bounded size. Hosts in one leaf share most of their candidates, so their batches with the same index are
    processed in one task, which receives each vector only once.
    """
    reverse_edges_df = _explode_neighbour_lists(graph_df).selectExpr(
        "neighbour AS host", "row_id"
    )
    batch_counts_df = materialize(
        reverse_edges_df.groupBy("host").agg(
            ceil(F.count("*") / _PARTY_ROWS).alias("parties")
        )
    )
    batch_index = pmod(xxhash64("row_id"), coalesce("parties", lit(1))).alias("party")
    grouped_by_batch = join_lookup(
        reverse_edges_df, batch_counts_df.where("parties > 1"), ["host"]
    ).groupBy("host", batch_index)
    reverse_neighbours = _top_k_pairs(
        _explode_neighbour_lists(graph_df), "neighbour", kept
    ).groupBy(col("neighbour").alias("host"))
    hosts_df = graph_df.join(leaves_df, "row_id").selectExpr(
        "row_id AS host", "neighbours", "leaves[0] AS leaf"
    )
    batches_df = (
        grouped_by_batch.agg(collect_list("row_id").alias("guests"))
        .join(
            hosts_df.join(
                reverse_neighbours.agg(collect_list("row_id").alias("admirers")), "host"
            ),
            "host",
        )
        .selectExpr(
            "xxhash64(leaf, party) AS task",
            "guests",
            "array_union(neighbours, admirers) AS circle",
        )
    )

    def build_task_plan(batches: pa.Table) -> pa.Table:
        """Pack a task's batches into one row, dictionary-encoding the members as indices into its distinct `ids`."""
        id_lists = [batches[name].combine_chunks() for name in ("guests", "circle")]
        ids, member_indices = np.unique(
            np.concatenate([list_array.flatten() for list_array in id_lists]),
            return_inverse=True,
        )
        lengths = np.concatenate(
            [list_array.value_lengths() for list_array in id_lists]
        )
        return pa.table(
            {
                "task": batches["task"][:1],
                "ids": [ids],
                "members": [member_indices.astype("i4")],
                "sizes": [lengths],
            }
        )

    def evaluate_candidates(plan: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_id").to_pandas()
        ids = rows["row_id"].to_numpy()
        max_distances = rows["reach"].to_numpy()
        vectors = np.stack(rows["features"])
        member_indices, lengths = (
            plan[name][0].values.to_numpy().astype(np.int64)
            for name in ("members", "sizes")
        )
        index_lists = np.split(member_indices, np.cumsum(lengths)[:-1])
        encoded_pairs = []
        for queries, candidates in zip(
            index_lists, index_lists[len(index_lists) // 2 :]
        ):
            query_hits, candidate_hits = np.nonzero(
                _pairwise_squared_distances(vectors[queries], vectors[candidates])
                < max_distances[queries, None]
            )
            encoded_pairs.append(
                queries[query_hits] * len(ids) + candidates[candidate_hits]
            )
        left, right = np.divmod(
            np.sort(pd.unique(np.concatenate(encoded_pairs))), len(ids)
        )
        chunks = np.array_split(np.arange(len(left)), len(left) // 2**14 + 1)
        exact_distances = np.concatenate(
            [
                _squared_norms(vectors[left[chunk]] - vectors[right[chunk]])
                for chunk in chunks
            ]
        )
        pairs_pdf = pd.DataFrame(
            {"row_id": ids[left], "neighbour": ids[right], "distance": exact_distances}
        )
        return _pairs_to_lists(
            pairs_pdf[(exact_distances < max_distances[left]) & (left != right)]
        )

    plan_schema = "task bigint, ids array<bigint>, members array<int>, sizes array<int>"
    plans_df = materialize(
        _repartition_and_group(batches_df, "task").applyInArrow(
            build_task_plan, plan_schema
        )
    )
    point_lookup_df = points.join(
        graph_df.select("row_id", array_max("distances").alias("reach")), "row_id"
    )
    task_points_df = join_lookup(
        plans_df.selectExpr("task AS meeting", "explode(ids) AS row_id"),
        point_lookup_df,
        ["row_id"],
        "inner",
    )
    return (
        _repartition_and_group(plans_df, "task")
        .cogroup(_repartition_and_group(task_points_df, "meeting"))
        .applyInArrow(evaluate_candidates, _LIST_SCHEMA)
    )


def _brute_force_knn(k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Return each query's k nearest neighbours in `rows`, excluding itself, with squared distances."""
    queries = queries.sort_values("row_id")
    rows = rows.sort_values("row_id")
    query_ids = queries["row_id"].to_numpy()
    row_ids = rows["row_id"].to_numpy()
    query_vectors = np.stack(queries["features"])
    row_vectors = np.stack(rows["features"])
    distances = np.where(
        query_ids[:, None] == row_ids,
        np.inf,
        _pairwise_squared_distances(query_vectors, row_vectors),
    )
    k = min(k, len(rows))
    nearest_indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
    exact_distances = _squared_norms(
        (query_vectors[:, None, :] - row_vectors[nearest_indices]).reshape(
            nearest_indices.size, -1
        )
    )
    pairs_pdf = pd.DataFrame(
        {
            "row_id": query_ids.repeat(k),
            "neighbour": row_ids[nearest_indices].ravel(),
            "distance": exact_distances,
        }
    )
    return pairs_pdf[pairs_pdf["row_id"] != pairs_pdf["neighbour"]]


def _pairwise_squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances, subject to rounding error."""
    points = points - candidates.mean(axis=0)
    candidates = candidates - candidates.mean(axis=0)
    return (
        _squared_norms(points)[:, None]
        + _squared_norms(candidates)
        - 2 * points @ candidates.T
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
