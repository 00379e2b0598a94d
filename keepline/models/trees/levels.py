"""Level-wise tree growth: build histograms in each task, then find the best splits in the merged histograms.

Splits minimize target variance, which is equivalent to Gini impurity for 0/1 labels. Weights and targets are
quantized to multiples of a power of two, so their sums do not depend on summation order.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from keepline.models.trees.blocks import (
    Bins,
    Block,
    narrowed,
    non_zero_entries,
    to_complex_pairs,
)
from keepline.models.workers import freeze_worker_gc

ALL_ROWS = -1

_QUANTIZATION_STEP = 2.0**-16
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
# A lookup on the leading bits resolves nearly every sample. Entries at a CDF boundary are -1 and use binary search.
_POISSON_BITS = 12
_POISSON_THRESHOLDS = np.minimum(
    _POISSON_CDF * 2**_POISSON_BITS, 2**_POISSON_BITS - 1
).astype(int)
_POISSON_TABLE = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**_POISSON_BITS)
).astype(np.int8)
_POISSON_TABLE[_POISSON_THRESHOLDS] = -1
_TREES_PER_LOOKUP = 16
# Up to this depth, evaluating every node's split on all rows is cheaper than looking up each row's current node.
_TOP_LEVELS = 5
_MAX_DENSE_CELLS = 2**26
# Rows are processed in chunks small enough for their arrays to fit in the CPU cache.
_SLICE_ROWS = 2**14

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recipe(NamedTuple):
    """Hyperparameters for one ensemble, trained on all rows outside fold `held_out`. `step` is None for a forest."""

    trees: int
    depth: int
    step: float | None
    row_share: float
    slots_per_split: int
    min_leaf_rows: int
    min_gain: float
    is_weighted: bool
    seed: int
    held_out: int = ALL_ROWS


# A tree is an array of nodes in level order. A node's right child is at `left` + 1, and `left` is -1 for a leaf.
NODE_DTYPE = np.dtype(
    {
        "names": ["level", "left", "slot", "threshold", "weight", "total", "gain"],
        "formats": ["i4"] * 3 + ["f8"] * 4,
    }
)


class Histogram(NamedTuple):
    """Sparse sums of weights + weighted targets * 1j, sorted by key.

    The key is open node * `Bins.stride` + cell + 1. Cell -1 holds the total over all of the node's rows.
    """

    keys: np.ndarray
    sums: np.ndarray


class Routes(NamedTuple):
    """Compact tree sent to tasks. A row goes right if its bin exceeds the node's limit; a leaf points to itself.

    If `measured` is set, only those open nodes need a histogram, and they are renumbered by their index in it.
    """

    level: int
    n_open: int
    lefts: np.ndarray
    slots: np.ndarray
    limits: np.ndarray
    measured: np.ndarray | None = None

    @classmethod
    def of(cls, tree: np.ndarray, bins: Bins) -> "Routes":
        """Build the routing arrays for a tree trained on the given bins."""
        level = int(tree["level"][-1])
        internal_nodes = np.flatnonzero(tree["left"] >= 0)
        lefts = np.arange(len(tree))
        limits = np.zeros(len(tree), int)
        slots = tree["slot"][internal_nodes]
        lefts[internal_nodes] = tree["left"][internal_nodes]
        limits[internal_nodes] = (
            bins.cells(slots, tree["threshold"][internal_nodes])
            - bins.landmarks[0][slots]
        )
        n_open = int(np.count_nonzero(tree["level"] == level))
        return cls(
            level, n_open, narrowed(lefts), tree["slot"].copy(), narrowed(limits)
        )

    @property
    def n_measured(self) -> int:
        """Number of nodes to compute a histogram for."""
        return self.n_open if self.measured is None else len(self.measured)


class Splits(NamedTuple):
    """The first open node's totals, plus the open `nodes` to split, their bin `edges` and their left-child sums."""

    first: complex
    nodes: np.ndarray
    edges: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def create_root_tree() -> np.ndarray:
    """Create a tree containing only a root node."""
    return np.array([(0, -1, -1, 0, 0, 0, 0)], NODE_DTYPE)


def prune_to_depth(tree: np.ndarray, max_depth: int) -> np.ndarray:
    """Prune a tree to `max_depth`, giving the same result as training with that depth limit."""
    if tree["level"][-1] <= max_depth:
        return tree
    tree = tree[tree["level"] <= max_depth].copy()
    tree[["left", "slot", "threshold", "gain"]][tree["level"] == max_depth] = (
        -1,
        -1,
        0,
        0,
    )
    return tree


def compute_node_values(tree: np.ndarray) -> np.ndarray:
    """Return the mean target of each node."""
    return tree["total"] / np.maximum(tree["weight"], _QUANTIZATION_STEP)


def for_scoring(tree: np.ndarray) -> tuple:
    """Convert a tree to its depth and per-node arrays of left child, slot, and threshold (or value, for a leaf)."""
    thresholds_or_values = np.where(
        tree["left"] < 0, compute_node_values(tree), tree["threshold"]
    )
    return (
        int(tree["level"][-1]),
        tree["left"].copy(),
        tree["slot"].copy(),
        thresholds_or_values,
    )


def leaf_values(batch: pa.RecordBatch, trees: Sequence[tuple]) -> Iterator[np.ndarray]:
    """Yield each tree's prediction for every row. Trees must be in `for_scoring` format."""
    return (
        values.take(leaves)
        for (*_, values), leaves in zip(trees, predict_leaf_indices(batch, trees))
    )


def predict_leaf_indices(
    batch: pa.RecordBatch, trees: Sequence[tuple]
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf index for every row. Trees must be in `for_scoring` format.

    Trees are processed in small groups, and only the slots used by the current group are densified.
    """
    n_rows, (rows, slots, values) = len(batch), non_zero_entries(batch)
    for start in range(0, len(trees), _TREES_PER_LOOKUP):
        group = trees[start : start + _TREES_PER_LOOKUP]
        used_slots = _get_used_slots([tree_slots for _, _, tree_slots, _ in group])
        offsets = np.zeros(
            max(slots.max(initial=0), used_slots.max(initial=0)) + 2, np.intp
        )
        offsets[used_slots] = n_rows * np.arange(1, len(used_slots) + 1)
        dense = np.zeros(n_rows * (len(used_slots) + 1))
        if len(used_slots):
            dense[offsets.take(slots) + rows] = values
        for depth, lefts, tree_slots, thresholds_or_values in group:
            next_nodes = np.where(lefts < 0, np.arange(len(lefts)), lefts)
            thresholds = np.where(lefts < 0, np.inf, thresholds_or_values)
            roots = np.zeros(n_rows, np.intp)
            yield _traverse_levels(
                dense,
                np.arange(n_rows),
                roots,
                depth,
                next_nodes,
                offsets[tree_slots],
                thresholds,
            )


def task_histograms(
    recipes: Sequence[Recipe],
    bins: Mapping[int, Bins],
    growing: Sequence[tuple],
    states: Iterator[tuple],
) -> Iterator[tuple[int, tuple]]:
    """Return the index and packed histogram of each (ensemble index, tree index, routes) tuple in `growing`.

    Each state holds a held-out fold, a block of its training rows, and each boosted ensemble's current margins
    for those rows. Only one state is in memory at a time.
    """
    freeze_worker_gc()
    histograms = {}
    for fold, block, margins in states:
        fold_trees = [
            idx
            for idx, (ensemble_idx, *_) in enumerate(growing)
            if recipes[ensemble_idx].held_out == fold
        ]
        rows = BinnedRows(
            Block(*block), bins[fold], [Routes(*growing[idx][2]) for idx in fold_trees]
        )
        for idx in fold_trees:
            ensemble_idx, tree_idx, routes = growing[idx]
            partials = rows.histograms(
                Routes(*routes),
                recipes[ensemble_idx],
                tree_idx,
                margins.get(ensemble_idx),
            )
            histograms[idx] = pack_histogram(
                merge_histograms(
                    *partials,
                    *([unpacked(histograms[idx])] if idx in histograms else [])
                )
            )
    return iter(histograms.items())


class BinnedRows:
    """Task-local view of a block that caches intermediate results shared across trees."""

    def __init__(self, block: Block, bins: Bins, trees: Sequence[Routes]) -> None:
        self._block = block
        self._bins = bins
        self._size = len(block.labels)
        self._used = _get_used_slots([tree.slots for tree in trees])
        self._dense = np.zeros(0, block.tables.dtype)
        self._starts = np.full(bins.width + 1, -1)
        self._draws = {}
        self._kept_dense = block.common[:0]

    def leaves(self, tree: Routes, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of each of the given rows, or of all rows by default."""
        self._make_dense(tree.slots[tree.slots >= 0])
        nodes = np.broadcast_to(self._top_nodes(tree, 0, _TOP_LEVELS), self._size)
        nodes = (nodes if rows is None else nodes.take(rows, mode="wrap")).astype(
            np.intp
        )
        if tree.level > _TOP_LEVELS:
            rows = np.arange(self._size) if rows is None else rows
            limits = tree.limits.astype(self._dense.dtype)
            limits[tree.slots < 0] = np.iinfo(limits.dtype).max
            node_arrays = (
                tree.lefts.astype(np.intp),
                np.maximum(self._starts[tree.slots], 0),
                limits,
            )
            for chunk in _iter_row_slices(len(rows)):
                nodes[chunk] = _traverse_levels(
                    self._dense,
                    rows[chunk],
                    nodes[chunk],
                    tree.level - _TOP_LEVELS,
                    *node_arrays
                )
        return nodes

    def histograms(
        self, tree: Routes, config: Recipe, tree_idx: int, margins: np.ndarray | None
    ) -> list[Histogram]:
        """Compute the partial histograms for a tree's open nodes."""
        block = self._block
        num_features = self._bins.width
        permutation = window_starts = None
        if config.slots_per_split < num_features:
            # Feature subsampling: each node's candidates are a circular window over a random permutation of the slots.
            rng = np.random.default_rng([config.seed % 2**64, tree_idx, tree.level])
            permutation = rng.permutation(num_features)
            window_starts = rng.integers(num_features, size=tree.n_open, dtype=np.int32)
            self._kept_dense = block.common
            self._make_dense(block.common)
        rows, nodes, weights = self._in_open_nodes(tree, config, tree_idx)
        row_stats = self._amounts(rows, weights, margins, tree_idx)

        node_totals = np.zeros(tree.n_measured, row_stats.dtype)
        np.add.at(node_totals, nodes, row_stats)
        partials = [
            Histogram(
                np.flatnonzero(node_totals) * self._bins.stride,
                node_totals[node_totals != 0],
            )
        ]
        if permutation is None:
            partials += self._of_bundles(rows, nodes, row_stats, tree.n_measured)
        else:
            partials.append(
                self._of_candidates(
                    rows,
                    nodes,
                    row_stats,
                    permutation,
                    window_starts,
                    config.slots_per_split,
                )
            )
        if len(block.rare[0]):
            partials.append(
                self._of_rare_slots(
                    rows,
                    nodes,
                    row_stats,
                    permutation,
                    window_starts,
                    config.slots_per_split,
                )
            )
        return [Histogram(keys, _to_complex_sums(sums)) for keys, sums in partials]

    def _in_open_nodes(
        self, tree: Routes, config: Recipe, tree_idx: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sampled rows that reach an open node, along with their open-node indices and weights."""
        if tree.measured is not None:
            node_positions = np.full(len(tree.lefts), -1)
            node_positions[tree.measured + len(tree.lefts) - tree.n_open] = np.arange(
                tree.n_measured
            )
            nodes = node_positions.take(self.leaves(tree), mode="wrap")
            rows, weights = self._draw(config, tree_idx, np.flatnonzero(nodes >= 0))
            return rows, nodes.take(rows, mode="wrap"), weights
        rows, weights = self._drawn(config, tree_idx)
        nodes = self.leaves(tree, rows)
        nodes -= len(tree.lefts) - tree.n_open
        if nodes.min(initial=0) >= 0:
            return rows, nodes, weights
        active = np.flatnonzero(nodes >= 0)
        return tuple(
            array.take(active, mode="wrap") for array in (rows, nodes, weights)
        )

    def _amounts(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        margins: np.ndarray | None,
        tree_idx: int,
    ) -> np.ndarray:
        """Pack each row's weight and weighted target into a complex number, or an int64 if both are counts."""
        labels = self._block.labels.take(rows, mode="wrap")
        has_int_weights = weights.dtype.kind == "i"
        if margins is None and has_int_weights:
            row_stats = (weights * labels).astype(np.int64)
            row_stats <<= 32
            row_stats += weights
            return row_stats
        row_stats = np.empty(len(rows), complex)
        for chunk in _iter_row_slices(len(rows)):
            targets = _targets(
                labels[chunk],
                None if margins is None else margins.take(rows[chunk]),
                tree_idx,
            )
            row_stats.real[chunk] = chunk_weights = weights[chunk]
            row_stats.imag[chunk] = (
                chunk_weights * _quantize(targets)
                if has_int_weights
                else _quantize(chunk_weights * targets)
            )
        return row_stats

    def _of_bundles(
        self, rows: np.ndarray, nodes: np.ndarray, row_stats: np.ndarray, n_open: int
    ) -> list[Histogram]:
        """Compute the histogram of all common slots by aggregating rows by bundle code, then codes by cell."""
        n_codes = self._block.tables.shape[1]
        code_sums = np.zeros(
            (len(self._block.codes), n_open * n_codes), row_stats.dtype
        )
        for chunk in _iter_row_slices(len(rows)):
            offsets = nodes[chunk] * n_codes
            for sums, codes in zip(code_sums, self._block.codes):
                np.add.at(
                    sums,
                    offsets + codes.take(rows[chunk], mode="wrap"),
                    row_stats[chunk],
                )
        if not len(code_sums):
            return []
        (cells, indicators), code_sums = self._memberships, _to_complex_sums(code_sums)
        components = np.stack([code_sums.real, code_sums.imag], axis=1).reshape(
            -1, 2 * n_open, n_codes
        )
        weights, totals = np.hstack(
            [
                bundle_sums @ indicator
                for bundle_sums, indicator in zip(components, indicators)
            ]
        ).reshape(2, -1)
        keys = np.arange(n_open)[:, None] * self._bins.stride + cells + 1
        non_empty = np.flatnonzero(weights > 0)
        return [
            Histogram(
                keys.take(non_empty),
                to_complex_pairs(weights[non_empty], totals[non_empty]),
            )
        ]

    @cached_property
    def _memberships(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The cells of the common slots, excluding zero bins, and a code-to-cell indicator matrix per bundle."""
        block, (first_cells, zero_cells) = self._block, self._bins.landmarks
        all_cells, indicators = [], []
        for bundle_idx in range(len(block.codes)):
            slots = block.common[block.bundles == bundle_idx, None]
            cells = first_cells[slots] + block.tables[block.bundles == bundle_idx]
            slot_indices, codes = np.nonzero(cells != zero_cells[slots])
            unique_cells, cell_indices = np.unique(
                cells[slot_indices, codes], return_inverse=True
            )
            indicator = np.zeros((cells.shape[1], len(unique_cells)))
            indicator[codes, cell_indices] = 1
            all_cells.append(unique_cells)
            indicators.append(indicator)
        return np.concatenate(all_cells), indicators

    def _of_candidates(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        row_stats: np.ndarray,
        permutation: np.ndarray,
        window_starts: np.ndarray,
        window_size: int,
    ) -> Histogram:
        """Compute the unsorted histogram of the common slots in each node's candidate window.

        Rows are sorted by their node's window start, so that the rows needed for a slot are contiguous.
        """
        block, num_features, (first_cells, zero_cells) = (
            self._block,
            self._bins.width,
            self._bins.landmarks,
        )
        node_order = np.argsort(window_starts)
        ranks = (
            np.argsort(node_order)
            .astype(np.min_scalar_type(len(window_starts) - 1))
            .take(nodes, mode="wrap")
        )
        row_order = np.argsort(ranks, kind="stable")
        rows = rows.take(row_order, mode="wrap")
        row_stats = row_stats.take(row_order, mode="wrap")
        node_sizes = np.bincount(nodes, minlength=len(window_starts))
        node_order = node_order[node_sizes[node_order] > 0]
        bounds = np.append(0, np.cumsum(node_sizes[node_order]))
        node_keys = node_order * self._bins.stride + 1

        # List each slot twice to handle windows that wrap around the end of the permutation.
        positions = np.concatenate(
            [permutation[block.common], permutation[block.common] + num_features]
        )
        begins, ends = np.searchsorted(
            window_starts[node_order], [positions - window_size, positions], "right"
        )
        slot_ranges = np.column_stack(
            [np.tile(block.common, 2), np.tile(self._last_bins, 2), begins, ends]
        )[begins < ends]
        keys, sums = [node_keys[:0]], [row_stats[:0]]
        for slot, last_bin, begin, end in slot_ranges.tolist():
            row_slice = slice(bounds[begin], bounds[end])
            zero_bin = zero_cells[slot] - first_cells[slot]
            row_bins = self._line(slot).take(rows[row_slice], mode="wrap")
            if (zero_bin, last_bin) == (0, 1):
                keys.append(node_keys[begin:end] + (first_cells[slot] + 1))
                sums.append(
                    np.add.reduceat(
                        row_stats[row_slice] * row_bins,
                        bounds[begin:end] - row_slice.start,
                    )
                )
                continue
            slot_sums = np.zeros((end - begin) * (last_bin + 1), row_stats.dtype)
            indices = np.repeat(
                np.arange(0, len(slot_sums), last_bin + 1),
                node_sizes[node_order[begin:end]],
            )
            indices += row_bins
            np.add.at(slot_sums, indices, row_stats[row_slice])
            slot_sums.reshape(end - begin, -1)[:, zero_bin : zero_bin + 1] = 0
            keys.append(
                (
                    node_keys[begin:end, None]
                    + (first_cells[slot] + np.arange(last_bin + 1))
                ).ravel()
            )
            sums.append(slot_sums)
        keys = np.concatenate(keys)
        sums = np.concatenate(sums)
        return Histogram(keys[sums != 0], sums[sums != 0])

    @cached_property
    def _last_bins(self) -> np.ndarray:
        return self._block.tables.max(axis=1)

    def _of_rare_slots(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        row_stats: np.ndarray,
        permutation: np.ndarray | None,
        window_starts: np.ndarray | None,
        window_size: int,
    ) -> Histogram:
        """Return an unsorted histogram with one entry per sparse value whose slot is a candidate for its row's node."""
        positions, (rare_rows, slots, rare_bins) = (
            np.full(self._size, -1),
            self._block.rare,
        )
        positions[rows] = np.arange(len(rows))
        positions = positions.take(rare_rows)
        selected = np.flatnonzero(positions >= 0)
        if permutation is not None:
            selected = selected[
                (
                    permutation[slots[selected]]
                    - window_starts[nodes[positions[selected]]]
                )
                % self._bins.width
                < window_size
            ]
        cells = self._bins.landmarks[0][slots[selected]] + rare_bins[selected]
        return Histogram(
            nodes[positions[selected]] * self._bins.stride + cells + 1,
            row_stats[positions[selected]],
        )

    def _drawn(self, config: Recipe, tree_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's sampled rows and weights. Cached, as a grid's boosted ensembles share each round's sample."""
        cache_key = config.seed, config.row_share, config.is_weighted, tree_idx
        if cache_key not in self._draws:
            self._draws = {cache_key: self._draw(config, tree_idx)}
        return self._draws[cache_key]

    def _draw(
        self, config: Recipe, tree_idx: int, subset: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        selection = slice(None) if subset is None else subset
        group_starts = self._block.firsts
        keys = self._block.keys[selection] if group_starts is None else self._block.keys
        weights = np.empty(len(keys), np.int8)
        for chunk in _iter_row_slices(len(keys)):
            weights[chunk] = _compute_sample_counts(keys[chunk], config, tree_idx)
        if group_starts is not None:
            weights = np.add.reduceat(
                weights.astype(np.int32), group_starts, dtype=np.int32
            )[selection]
        if config.is_weighted:
            weights = weights * _quantize(self._block.weights[selection])
        sampled = np.flatnonzero(weights > 0)
        return sampled if subset is None else subset.take(sampled), weights.take(
            sampled, mode="wrap"
        )

    def _top_nodes(
        self, tree: Routes, node: int, n_levels: int
    ) -> np.ndarray | np.uint8:
        """Return the node that each row reaches after descending `n_levels` from `node`."""
        if not n_levels or tree.slots[node] < 0:
            return np.uint8(node)
        left, right = (
            self._top_nodes(tree, int(tree.lefts[node]) + side, n_levels - 1)
            for side in (0, 1)
        )
        nodes = (self._line(tree.slots[node]) > int(tree.limits[node])).view(np.uint8)
        nodes *= left ^ right
        nodes ^= left
        return nodes

    def _line(self, slot: int) -> np.ndarray:
        return self._dense[self._starts[slot] :][: self._size]

    def _make_dense(self, slots: np.ndarray) -> None:
        """Densify the slots if any is not yet cached, including the slots of all trees if the size limit allows."""
        if (self._starts[slots] < 0).any():
            fits_in_memory = len(self._used) * self._size <= _MAX_DENSE_CELLS
            slots = np.union1d(
                self._used if fits_in_memory else slots, self._kept_dense
            )
            self._dense = self._block.dense(slots, self._bins).ravel()
            self._starts[:] = -1
            self._starts[slots] = self._size * np.arange(len(slots))


def merge_histograms(*histograms: Histogram) -> Histogram:
    """Merge histograms by summing entries with the same key."""
    keys, sums = map(np.concatenate, zip(*histograms))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1) > 0)
    return Histogram(
        keys.take(group_starts), np.add.reduceat(sums.take(order), group_starts)
    )


def get_smaller_siblings(tree: np.ndarray) -> np.ndarray:
    """Return the index of the lower-weight node in each pair of open siblings."""
    sibling_weights = tree["weight"][tree["level"] == tree["level"][-1]].reshape(-1, 2)
    return 2 * np.arange(len(sibling_weights)) + sibling_weights.argmin(axis=1)


def select_node_histograms(
    histogram: Histogram, nodes: np.ndarray, bins: Bins
) -> Histogram:
    """Filter a histogram to `nodes`, which must be sorted, and renumber them by their index in that array."""
    entry_nodes, cells = np.divmod(histogram.keys, bins.stride)
    mask = np.isin(entry_nodes, nodes)
    return Histogram(
        np.searchsorted(nodes, entry_nodes[mask]) * bins.stride + cells[mask],
        histogram.sums[mask],
    )


def derive_sibling_histograms(
    histogram: Histogram, computed_nodes: np.ndarray, parent_hist: Histogram, bins: Bins
) -> Histogram:
    """Return the histogram of all open nodes. Sums are exact, so each sibling is its parent minus the computed child."""

    def reindex_nodes(child_hist: Histogram, nodes: np.ndarray) -> Histogram:
        non_empty = child_hist.sums.real > 0
        pair_indices, cells = np.divmod(child_hist.keys[non_empty], bins.stride)
        return Histogram(
            nodes[pair_indices] * bins.stride + cells, child_hist.sums[non_empty]
        )

    sibling_hist = merge_histograms(
        parent_hist, Histogram(histogram.keys, -histogram.sums)
    )
    return merge_histograms(
        reindex_nodes(histogram, computed_nodes),
        reindex_nodes(sibling_hist, computed_nodes ^ 1),
    )


def pack_histogram(histogram: Histogram) -> tuple:
    """Compress a histogram losslessly by delta-encoding its keys and downcasting its arrays."""
    return tuple(
        map(
            narrowed,
            (
                np.diff(histogram.keys, prepend=0),
                histogram.sums.real,
                histogram.sums.imag,
            ),
        )
    )


def unpacked(arrays: tuple) -> Histogram:
    """Restore a histogram from the output of `pack_histogram`."""
    return Histogram(
        np.cumsum(arrays[0], dtype=np.int64), to_complex_pairs(*arrays[1:])
    )


def find_best_splits(histogram: Histogram, bins: Bins, config: Recipe) -> Splits:
    """Find the best split for each open node that has a valid one. Ties are broken by the lowest slot."""
    nodes = histogram.keys // bins.stride
    cells = histogram.keys - nodes * bins.stride - 1
    node_totals = np.zeros(nodes.max(initial=0) + 1, complex)
    node_totals[nodes[cells < 0]] = histogram.sums[cells < 0]
    nodes = nodes[cells >= 0]
    sums = histogram.sums[cells >= 0]
    cells = cells[cells >= 0]

    # The histogram omits zeros, so a bin below the zero bin ends a left child and a bin above it starts a right child.
    first_cells, zero_cells = bins.landmarks
    slots = np.repeat(
        np.arange(bins.width), np.diff(first_cells, append=bins.stride - 1)
    )[cells]
    side = np.sign(cells - zero_cells[slots])
    is_group_start = np.diff(nodes * bins.width + slots, prepend=-1) > 0
    prefix_sums = np.concatenate([[0], np.cumsum(sums)])
    groups = np.cumsum(is_group_start)
    bounds = prefix_sums[np.append(np.flatnonzero(is_group_start), len(sums))]
    left = np.where(
        side < 0,
        prefix_sums[1:] - bounds[groups - 1],
        node_totals[nodes] - (bounds[groups] - prefix_sums[:-1]),
    )
    right = node_totals[nodes] - left

    valid = np.flatnonzero(
        (side != 0) & (np.minimum(left.real, right.real) >= config.min_leaf_rows)
    )
    gains = _compute_split_gains(left[valid], right[valid], config)
    max_gains = np.full(len(node_totals), -np.inf)
    np.maximum.at(max_gains, nodes[valid], gains)
    best = valid[
        (gains == max_gains[nodes[valid]]) & (gains > 0) & (gains >= config.min_gain)
    ]
    best = best[np.diff(nodes[best], prepend=-1) > 0]
    edges = cells[best] - slots[best] - (side[best] > 0)
    return Splits(
        complex(node_totals[0]),
        *map(narrowed, (nodes[best], edges, left[best].real, left[best].imag))
    )


def apply_splits(
    tree: np.ndarray, splits: Splits, bins: Bins, config: Recipe
) -> np.ndarray:
    """Return a copy of the tree with the splits applied to its open nodes."""
    tree, level = tree.copy(), tree["level"][-1]
    if not level:
        tree["weight"], tree["total"] = splits.first.real, splits.first.imag
    parents = splits.nodes.astype(np.intp) + np.searchsorted(tree["level"], level)
    edges = bins.edges[splits.edges]
    left = to_complex_pairs(splits.weights, splits.totals)
    right = to_complex_pairs(tree["weight"][parents], tree["total"][parents]) - left
    tree["left"][parents], tree["gain"][parents] = len(tree) + 2 * np.arange(
        len(parents)
    ), _compute_split_gains(left, right, config)
    tree["slot"][parents], tree["threshold"][parents] = edges.real, edges.imag
    children = np.repeat(create_root_tree(), 2 * len(parents))
    sums = np.column_stack([left, right]).ravel()
    children["level"], children["weight"], children["total"] = (
        level + 1,
        sums.real,
        sums.imag,
    )
    return np.concatenate([tree, children])


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, config: Recipe
) -> np.ndarray:
    n_left, n_right = left.real, right.real
    gains = (
        n_left
        * n_right
        / (n_left + n_right) ** 2
        * (left.imag / n_left - right.imag / n_right) ** 2
    )
    # Gini impurity is twice the variance of a 0/1 label.
    return gains * (1 if config.step else 2)


def _to_complex_sums(sums: np.ndarray) -> np.ndarray:
    """Convert sums of `BinnedRows._amounts` to weights + weighted targets * 1j."""
    return (
        sums
        if sums.dtype == complex
        else to_complex_pairs(sums & 2**32 - 1, sums >> 32)
    )


def _traverse_levels(
    dense: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    n_levels: int,
    *node_arrays: np.ndarray
) -> np.ndarray:
    """Return each row's node `n_levels` further down. Indices are always in range; "wrap" is NumPy's cheapest check."""
    lefts, offsets, thresholds = node_arrays
    for _ in range(n_levels):
        values = dense.take(offsets.take(nodes, mode="wrap") + rows, mode="wrap")
        nodes = lefts.take(nodes, mode="wrap") + (
            values > thresholds.take(nodes, mode="wrap")
        )
    return nodes


def _get_used_slots(slots: Sequence[np.ndarray]) -> np.ndarray:
    return np.flatnonzero(np.bincount(np.concatenate([[-1], *slots]) + 1)[1:])


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _SLICE_ROWS) for start in range(0, n_rows, _SLICE_ROWS)
    )


def _targets(
    labels: np.ndarray, margins: np.ndarray | None, tree_idx: int
) -> np.ndarray:
    """Return the regression targets for a tree.

    A forest fits the labels. As in Spark ML, boosting first fits -1/+1 labels, then the negative log loss gradient.
    """
    if margins is None:
        return labels
    signed_labels = 2.0 * labels - 1
    return 2 * (signed_labels - np.tanh(margins)) if tree_idx else signed_labels


def _compute_sample_counts(
    keys: np.ndarray, config: Recipe, tree_idx: int
) -> np.ndarray | bool:
    """Return each row's sample count for a tree: Bernoulli subsampling, times a Poisson bootstrap count for forests."""

    def hash_to_53_bits(salt: int) -> np.ndarray:
        bits = keys + np.uint64(hash((config.seed, tree_idx, salt)) % 2**64)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits ^= bits >> np.uint64(shift)
            bits *= np.uint64(multiplier)
        return (bits >> np.uint64(11)).view(np.int64)

    is_sampled = (
        config.row_share >= 1 or hash_to_53_bits(0) < config.row_share * 2.0**53
    )
    if config.step:
        return is_sampled
    hashes = hash_to_53_bits(1)
    counts = _POISSON_TABLE.take(hashes >> 53 - _POISSON_BITS, mode="wrap")
    unresolved = np.flatnonzero(counts < 0)
    counts[unresolved] = np.searchsorted(_POISSON_CDF, hashes[unresolved] / 2**53)
    return counts * is_sampled


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
