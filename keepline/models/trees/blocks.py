"""Compact binned blocks of training rows: feature values are replaced by bin indices, using a few bytes per row.

Frequently non-zero slots are bundled, much as in LightGBM (Ke et al., 2017): a single code per row encodes its bins
in several adjacent slots, such as those of one categorical column. All other slots are stored in sparse format.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_BLOCK_ROWS = 2**19
# Bundle this many of the densest slots, plus any other slot that is non-zero in at least this fraction of rows.
_MAX_BUNDLED_SLOTS = 128
_BUNDLE_DENSITY_THRESHOLD = 1 / 8
# Each bundled slot adds work for every row, so slots at or below this density always stay sparse.
_SPARSE_DENSITY_THRESHOLD = 1 / 256
_FEWEST_CODES, _MOST_CODES = 64, 2048

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Bins:
    """Sorted bin edges for all slots, encoded as slot + threshold * 1j. A slot with n thresholds has n + 1 bins."""

    edges: np.ndarray
    width: int

    def cells(self, slots: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        """Return each value's cell, which is its global bin index across all slots."""
        return np.searchsorted(self.edges, to_complex_pairs(slots, values)) + slots

    @cached_property
    def landmarks(self) -> tuple[np.ndarray, np.ndarray]:
        """The global indices of each slot's first bin and of its bin that contains zero."""
        slots = np.arange(self.width)
        return np.searchsorted(self.edges.real, slots) + slots, self.cells(slots, 0.0)

    @property
    def stride(self) -> int:
        """The total number of bins across all slots, plus one."""
        return len(self.edges) + self.width + 1


class Block(NamedTuple):
    """A block of binned rows. `weights` is None unless a fit uses them.

    `codes` has shape (bundles, rows). The bin of a row in slot `common[i]` is `tables[i, codes[bundles[i], row]]`.
    `rare` holds the row, slot and bin of each non-zero value in the remaining slots, in COO format.
    In a `merged` block each row represents a group of duplicates, and `firsts` holds each group's offset into `keys`.
    """

    keys: np.ndarray
    labels: np.ndarray
    weights: np.ndarray | None
    common: np.ndarray
    bundles: np.ndarray
    tables: np.ndarray
    codes: np.ndarray
    rare: tuple[np.ndarray, np.ndarray, np.ndarray]
    firsts: np.ndarray | None = None

    def merged(self) -> "Block":
        """Drop the weights, and deduplicate rows with identical labels and bins if that more than halves the block.

        With few features, the number of distinct bin combinations is small regardless of the row count.
        """
        rows, *sparse_entries = self.rare
        sparse_row_ids = np.zeros(len(self.keys), np.int32)
        sparse_row_ids[rows] = rows + 1
        sort_keys = sparse_row_ids, self.labels, *self.codes
        order = np.lexsort(sort_keys)
        is_group_start = np.arange(len(sparse_row_ids)) == 0
        for sort_key in sort_keys:
            is_group_start[1:] |= np.diff(sort_key.take(order)) != 0
        group_starts = np.flatnonzero(is_group_start)
        if 2 * len(group_starts) >= len(order) or not len(self.codes):
            return self._replace(weights=None)
        unique_rows = order[group_starts]
        group_ids = np.empty_like(sparse_row_ids)
        group_ids[order] = np.cumsum(is_group_start) - 1
        deduped_fields = {
            "labels": self.labels[unique_rows],
            "codes": self.codes.take(unique_rows, axis=1),
            "rare": (group_ids[rows], *sparse_entries),
        }
        return self._replace(
            keys=self.keys[order],
            weights=None,
            firsts=group_starts.astype(np.int32),
            **deduped_fields,
        )

    def dense(self, slots: np.ndarray, bins: Bins) -> np.ndarray:
        """Return a dense (slots, rows) matrix of bin indices. `slots` must be in ascending order."""
        first_cells, zero_cells = bins.landmarks
        bin_matrix = np.empty((len(slots), len(self.labels)), self.tables.dtype)
        slot_positions = np.full(bins.width, -1)
        bin_matrix[:], slot_positions[slots] = (zero_cells - first_cells)[
            slots, None
        ], np.arange(len(slots))
        for i in np.flatnonzero(slot_positions[self.common] >= 0):
            bin_matrix[slot_positions[self.common[i]]] = self.tables[i].take(
                self.codes[self.bundles[i]]
            )
        rows, sparse_slots, sparse_bins = self.rare
        selected = np.flatnonzero(slot_positions.take(sparse_slots) >= 0)
        bin_matrix[slot_positions[sparse_slots[selected]], rows[selected]] = (
            sparse_bins[selected]
        )
        return bin_matrix


def to_complex_pairs(real: np.ndarray, imag: np.ndarray | float) -> np.ndarray:
    """Pack pairs into complex numbers, which NumPy sorts lexicographically and adds componentwise."""
    pairs = real.astype(complex)
    pairs.imag = imag
    return pairs


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast an array to the smallest dtype that represents its values exactly."""
    preferred_dtype = (
        np.min_scalar_type(int(numbers.max(initial=0)))
        if numbers.min(initial=0) >= 0
        else np.float32
    )
    for dtype in (preferred_dtype, np.float32):
        if np.array_equal(downcast := numbers.astype(dtype), numbers):
            return downcast
    return numbers


def read_blocks(
    batches: Iterator[pa.RecordBatch], bins_by_fold: Mapping[int, Bins], max_depth: int
) -> Iterator[tuple[int, Block]]:
    """Yield (fold, block) pairs of the `TrainingSet.entries` rows outside each held-out fold, for trees up to `max_depth`."""
    buffers, n_rows = {fold: [] for fold in bins_by_fold}, 0
    for batch in batches:
        if n_rows >= _BLOCK_ROWS:
            yield from (
                (fold, _block(buffers.pop(fold), bins, max_depth))
                for fold, bins in bins_by_fold.items()
            )
            buffers, n_rows = {fold: [] for fold in bins_by_fold}, 0
        n_rows += len(batch)
        for fold, bins in bins_by_fold.items():
            buffers[fold].append(
                _bin_batch(batch.filter(batch["fold"].to_numpy() != fold), bins)
            )
    if n_rows:
        yield from (
            (fold, _block(buffers.pop(fold), bins, max_depth))
            for fold, bins in bins_by_fold.items()
        )


def non_zero_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, slot and value of every non-zero entry in a batch of `TrainingSet.entries`."""
    entries = (
        batch["values"].value_parent_indices(),
        batch["slots"].flatten(),
        batch["values"].flatten(),
    )
    rows, slots, values = (column.to_numpy() for column in entries)
    non_zero = np.flatnonzero(values != 0)
    return rows[non_zero], slots[non_zero], values[non_zero]


def _bin_batch(batch: pa.RecordBatch, bins: Bins) -> tuple[tuple, tuple]:
    rows, slots, values = non_zero_entries(batch)
    bin_indices = bins.cells(slots, values) - bins.landmarks[0][slots]
    row_arrays = tuple(
        batch[name].to_numpy().copy() for name in ("draw_key", "label", "class_weight")
    )
    return row_arrays, tuple(map(narrowed, (rows, slots, bin_indices)))


def _block(
    binned_batches: list[tuple[tuple, tuple]], bins: Bins, max_depth: int
) -> Block:
    keys, labels, weights = map(
        np.concatenate, zip(*(row_arrays for row_arrays, _ in binned_batches))
    )
    non_zero_counts = sum(
        np.bincount(slots, minlength=bins.width) for _, (_, slots, _) in binned_batches
    )
    is_dense_slot = non_zero_counts >= _BUNDLE_DENSITY_THRESHOLD * len(keys)
    is_dense_slot[np.argsort(-non_zero_counts, kind="stable")[:_MAX_BUNDLED_SLOTS]] = (
        True
    )
    is_dense_slot &= non_zero_counts > _SPARSE_DENSITY_THRESHOLD * len(keys)
    dense_slots = np.flatnonzero(is_dense_slot)
    slot_positions = np.cumsum(is_dense_slot) - 1

    first_cells, zero_cells = bins.landmarks
    max_bins = int(np.diff(first_cells, append=bins.stride).max(initial=0))
    bin_matrix = np.empty((len(dense_slots), len(keys)), np.min_scalar_type(max_bins))
    sparse_entries = []
    row_offset = 0
    bin_matrix[:] = (zero_cells - first_cells)[dense_slots, None]
    for (batch_keys, *_), (rows, slots, bin_indices) in binned_batches:
        rows = rows.astype(np.int32) + row_offset
        dense_mask = is_dense_slot[slots]
        bin_matrix[slot_positions[slots[dense_mask]], rows[dense_mask]] = bin_indices[
            dense_mask
        ]
        sparse_entries.append(
            (rows[~dense_mask], slots[~dense_mask], bin_indices[~dense_mask])
        )
        row_offset += len(batch_keys)
    # Histograms have one entry per active node and code, so cap the codes to keep the entry count below the row count.
    bundled = _bundle_features(
        bin_matrix, min(max(len(keys) >> max_depth + 1, _FEWEST_CODES), _MOST_CODES)
    )
    return Block(
        keys.view(np.uint64),
        labels == 1,
        weights,
        dense_slots,
        *bundled,
        tuple(map(np.concatenate, zip(*sparse_entries))),
    )


def _bundle_features(
    bin_matrix: np.ndarray, max_codes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `bundles`, `tables` and `codes`, greedily bundling adjacent slots up to `max_codes` bin combinations."""
    codes, bundle_tables = [], []
    for slot_bins in bin_matrix:
        n_bins = int(slot_bins.max()) + 1
        if codes:
            joint_codes = codes[-1].astype(np.intp) * n_bins + slot_bins
            is_present = np.bincount(joint_codes) > 0
            if len(distinct_codes := np.flatnonzero(is_present)) <= max_codes:
                codes[-1] = (
                    (np.cumsum(is_present) - 1)
                    .astype(np.min_scalar_type(len(distinct_codes) - 1))
                    .take(joint_codes)
                )
                bundle_tables[-1] = np.vstack(
                    [
                        bundle_tables[-1][:, distinct_codes // n_bins],
                        distinct_codes % n_bins,
                    ]
                )
                continue
        codes.append(slot_bins)
        bundle_tables.append(np.arange(n_bins)[None])
    bundles = np.repeat(
        np.arange(len(bundle_tables)), [len(table) for table in bundle_tables]
    )
    tables = np.zeros(
        (len(bin_matrix), max((table.shape[1] for table in bundle_tables), default=1)),
        bin_matrix.dtype,
    )
    for i, table in enumerate(bundle_tables):
        tables[bundles == i, : table.shape[1]] = table
    return bundles, tables, np.array(codes)
