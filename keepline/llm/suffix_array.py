"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

The suffix array is built by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and the PLCP array from
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009). Both are vectorized with NumPy.
"""

import numpy as np

from keepline.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_words,
    concat_ranges,
    find_run_starts,
)

_UNFILLED = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `data`, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in the suffix array.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than the value at
    the previous position. Only irreducible values are computed by direct comparison.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (
        (data[:-1] == data[predecessors[1:] - 1])
        & (predecessors[1:] > 0)
        & (predecessors[1:] < size)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. `text` must have at least two symbols and end in a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    substring_order = _induced_sort(
        text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    reduced_text = _rank_lms_substrings(text, lms_positions, substring_order)
    all_unique = int(reduced_text.max()) + 1 == len(reduced_text)
    order = (
        _build_position_lookup(reduced_text, len(reduced_text))
        if all_unique
        else _sort_suffixes(reduced_text)
    )
    return _induced_sort(text, is_s_type, lms_positions[order])


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes: L-type first, then S-type.

    If the LMS suffixes are fully sorted, the result is the suffix array. If they are only bucketed by first
    symbol, each suffix is still sorted by its prefix up to the next LMS position.
    """
    max_symbol = text.max()
    l_suffixes = _induce_suffix_type(text, ~is_s_type, lms_positions)
    seeds = l_suffixes[is_s_type[l_suffixes - 1]]
    s_suffixes = np.append(
        len(text) - 1,
        _induce_suffix_type(max_symbol - text, is_s_type, seeds[::-1])[::-1],
    )
    l_counts = np.bincount(text[~is_s_type], minlength=int(max_symbol) + 1)
    bucket_sizes = np.bincount(text)
    bucket_heads = lengths_to_offsets(bucket_sizes)[:-1]
    suffixes = np.empty(len(text), np.int64)
    suffixes[concat_ranges(bucket_heads, l_counts)] = l_suffixes
    suffixes[concat_ranges(bucket_heads + l_counts, bucket_sizes - l_counts)] = (
        s_suffixes
    )
    return suffixes


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last suffix's type."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions. Equal substrings are adjacent in `substring_order`."""
    order = _build_position_lookup(lms_positions, len(text))[substring_order]
    order = order[order != _UNFILLED]
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    is_new_rank = np.append(True, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~is_new_rank)
    positions = concat_ranges(starts[same_length], lengths[same_length])
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[same_length - 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new_rank[same_length] = (
        np.diff(
            lengths_to_offsets(mismatches)[lengths_to_offsets(lengths[same_length])]
        )
        > 0
    )
    ranks = np.cumsum(is_new_rank) - 1
    reduced_text = np.empty(len(order), np.uint16 if ranks[-1] < 2**16 else np.uint32)
    reduced_text[order] = ranks
    return reduced_text


def _build_position_lookup(unique_values: np.ndarray, size: int) -> np.ndarray:
    """Map each integer below `size` to its index in `unique_values`, or to `_UNFILLED` if it is absent."""
    lookup = np.full(size, _UNFILLED)
    lookup[unique_values] = np.arange(len(unique_values))
    return lookup


def _induce_suffix_type(
    text: np.ndarray, is_induced: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes of one type, given the sorted suffixes of the other type that follow them.

    Each symbol's bucket has slots for the induced suffixes, followed by its seeds. The scan visits each slot
    once and inserts the suffix starting one position earlier at the head of that suffix's bucket. Slots up to
    the first unfilled one are processed as a single batch.
    """
    is_induced = np.append(is_induced[:-1], False)
    n_symbols = int(text.max()) + 1
    n_induced, n_seeds = (
        np.bincount(text[selector], minlength=n_symbols)
        for selector in (is_induced, seeds)
    )
    bucket_offsets = lengths_to_offsets(n_induced + n_seeds)
    bucket_heads = bucket_offsets[:-1].copy()
    slots = np.full(bucket_offsets[-1] + 1, _UNFILLED)
    slots[concat_ranges(bucket_heads + n_induced, n_seeds)] = seeds
    cursor, lookahead = 0, 64
    while cursor < bucket_offsets[-1]:
        batch = slots[cursor : cursor + lookahead]
        n_filled = int((batch == _UNFILLED).argmax()) or len(batch)
        predecessors = batch[:n_filled] - 1
        predecessors = predecessors[is_induced[predecessors]]
        if len(predecessors):
            symbols = text[predecessors]
            order = symbols.argsort(kind="stable")
            symbols = symbols[order].astype(np.intp)
            target_slots = bucket_heads[symbols] + _offsets_within_runs(symbols)
            slots[target_slots] = predecessors[order]
            np.add.at(bucket_heads, symbols, 1)
        cursor = cursor + n_filled
        lookahead = 4 * n_filled + 64
    return slots[concat_ranges(bucket_offsets[:-1], n_induced)]


def _offsets_within_runs(symbols: np.ndarray) -> np.ndarray:
    indices = np.arange(len(symbols))
    run_starts = indices.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    return indices - np.maximum.accumulate(run_starts)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing more 8-byte words per step as fewer pairs remain."""
    words = sliding_uint64_words(data)
    size = len(data)
    max_lengths = size - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
    active = np.flatnonzero((lengths == 8) & (max_lengths > 8))
    while len(active):
        n_words = 1 + 2**14 // len(active)
        offsets = lengths[active, None] + 8 * np.arange(n_words)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, size)]
            for starts in (left, right)
        )
        mismatches = left_words != right_words
        mismatches[:, -1] = True
        rows = np.arange(len(active))
        first_mismatch = mismatches.argmax(axis=1)
        matched_bytes = 8 * first_mismatch + _count_trailing_zero_bytes(
            left_words[rows, first_mismatch] ^ right_words[rows, first_mismatch]
        )
        lengths[active] += matched_bytes
        active = active[
            (matched_bytes == 8 * n_words) & (lengths[active] < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the zero bytes at the least significant end of each word."""
    return (np.bitwise_count(~words & (words - np.uint64(1))) >> 3).astype(np.int64)
