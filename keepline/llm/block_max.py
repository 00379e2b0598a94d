"""Exact top-k cosine search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from keepline.llm.arrays import concat_ranges, find_run_starts

BLOCK_SIZE = 128

# Round similarities so that floating-point summation order cannot break a tie.
_ROUNDING_DIGITS = 12


class BlockMaxIndex:
    """Per-term posting lists, split into one segment per block of `block_size` examples, with each one's max weight.

    The `terms` and positive `weights` of example i lie between `offsets[i]` and `offsets[i + 1]`.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        self._block_size = block_size
        examples = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self._examples = examples[order]
        self._weights = weights[order]
        self._starts = find_run_starts(terms, self._examples // block_size)
        self._lengths = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = (
            terms[self._starts],
            self._examples[self._starts] // block_size,
        )
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to k examples that share a term with the query, and their similarities in descending order.

        Ties go to the lower example index. A block's max weights give an upper bound on its similarities. Blocks
        are scanned by descending bound, in growing batches, until no remaining block could displace the k-th best.
        """
        first_segments = np.searchsorted(self._terms, terms)
        n_segments = np.searchsorted(self._terms, terms, "right") - first_segments
        segments = concat_ranges(first_segments, n_segments)
        query_weights = np.repeat(weights, n_segments)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments]
        ).round(_ROUNDING_DIGITS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        similarities = np.empty(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_positions = np.full(len(upper_bounds), -1)
            batch_positions[batch] = np.arange(len(batch))
            in_batch = batch_positions[blocks] >= 0
            scores = self._similarities(
                segments[in_batch],
                query_weights[in_batch],
                batch_positions[blocks[in_batch]],
            )
            threshold = similarities[-1] if len(top_ids) == k else 0
            hits = np.flatnonzero((scores > 0) & (scores >= threshold))
            top_ids = np.append(
                top_ids,
                batch[hits // self._block_size] * self._block_size
                + hits % self._block_size,
            )
            similarities = np.append(similarities, scores[hits])
            order = np.lexsort((top_ids, -similarities))[:k]
            top_ids = top_ids[order]
            similarities = similarities[order]
            if len(top_ids) == k:
                could_tie = (upper_bounds[pending] == similarities[-1]) & (
                    pending * self._block_size < top_ids[-1]
                )
                pending = pending[
                    (upper_bounds[pending] > similarities[-1]) | could_tie
                ]
        return top_ids, similarities

    def _similarities(
        self,
        segments: np.ndarray,
        query_weights: np.ndarray,
        batch_positions: np.ndarray,
    ) -> np.ndarray:
        """Compute dot products over the given segments, indexed by block position in the batch, then by example."""
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        examples = self._examples[postings] + np.repeat(
            (batch_positions - self._blocks[segments]) * self._block_size, lengths
        )
        return np.bincount(
            examples, self._weights[postings] * np.repeat(query_weights, lengths)
        ).round(_ROUNDING_DIGITS)
