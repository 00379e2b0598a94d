"""A deterministic automaton that accepts exactly the token sequences that byte-pair encoding produces.

It is built one merge at a time (Berglund, Martens and van der Merwe, 2024), starting from a single state that
accepts any sequence of base symbols. The gadget for a merge of u and v then does two things:

- for every path u, v it adds an arc uv with the same target as v;
- it redirects the arcs u to a new copy of their target state without the arc v.

All arcs with the same label share a target, and each state has nearly every arc, so the transition table stores
only the missing arcs. Tokens are numbered so that v and all tokens later derived from it form a contiguous range.
"""

from bisect import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd

from keepline.llm.arrays import lengths_to_offsets

_NONE = -1
# Up to this many words, a scalar loop is faster than a vectorised step.
_SMALL_BATCH_WORDS = 16


class TokenAutomaton:
    """An automaton compiled from (left, right, result) merges over base `symbols`, with token ids below `n_tokens`."""

    def __init__(
        self,
        n_tokens: int,
        symbols: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
    ) -> None:
        self._n_tokens = n_tokens
        known_tokens = set(symbols)
        for left, right, result in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or result in known_tokens
            ):
                raise ValueError(
                    "Every merge must join two earlier tokens into a new one"
                )
            known_tokens.add(result)
        token_symbols, missing_arcs = self._apply_gadgets(symbols, merges)
        self._tabulate(missing_arcs)
        self._index_spellings(token_symbols)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the canonical BPE encoding of the word they form."""
        tokens = np.asarray(tokens, np.int64)
        states = np.append(0, self._targets[tokens])[:-1]
        return bool(np.all(self._has_arc(states, tokens) & (self._lengths[tokens] > 0)))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`, returning the flat tokens and each word's token offsets.

        Each prefix of a word has a unique path, so exactly one of the tokens ending at a position has an
        arc from the state reached at its start. All words advance in lockstep, one symbol per step.
        """
        word_lengths = np.diff(offsets)
        arcs = self._longest_tokens(
            symbols, np.arange(len(symbols)) - np.repeat(offsets[:-1], word_lengths)
        )
        states = np.zeros(len(symbols), np.int64)
        starts = offsets[:-1]
        active_lengths = word_lengths
        for step in range(word_lengths.max(initial=0)):
            starts = starts[active_lengths > step]
            active_lengths = active_lengths[active_lengths > step]
            if len(starts) <= _SMALL_BATCH_WORDS:
                for start, length in zip(starts.tolist(), active_lengths.tolist()):
                    self._advance_alone(
                        arcs[start : start + length],
                        states[start : start + length],
                        step,
                    )
                break
            positions = pending = starts + step
            while len(pending):
                tokens = arcs[pending]
                token_lengths = self._lengths[tokens]
                pending = pending[
                    ~self._has_arc(
                        states[pending - token_lengths] * (token_lengths <= step),
                        tokens,
                    )
                ]
                arcs[pending] = self._shorter[arcs[pending]]
            states[positions] = self._targets[arcs[positions]]

        on_path = np.zeros(len(symbols), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
            on_path[positions] = True
            positions = positions - self._lengths[arcs[positions]]
        return arcs[on_path], lengths_to_offsets(on_path)[offsets]

    def _advance_alone(
        self, arcs: np.ndarray, states: np.ndarray, first_step: int
    ) -> None:
        """Run the remaining steps of `encode` for a single word, updating `arcs` and `states` in place."""
        tables = (
            arcs,
            states,
            self._lengths,
            self._numbers,
            self._shorter,
            self._targets,
            self._gaps,
        )
        arcs, states, lengths, numbers, suffix_links, targets, gaps = map(
            memoryview, tables
        )
        for step in range(first_step, len(arcs)):
            token = arcs[step]
            while lengths[token] <= step:
                if (
                    bisect(
                        gaps,
                        states[step - lengths[token]] * (self._n_tokens + 1)
                        + numbers[token],
                    )
                    % 2
                    == 0
                ):
                    break
                token = suffix_links[token]
            arcs[step], states[step] = token, targets[token]

    def _has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                self._gaps,
                states * (self._n_tokens + 1) + self._numbers[tokens],
                "right",
            )
            % 2
            == 0
        )

    def _apply_gadgets(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> tuple[dict, dict]:
        """Apply the merges and return, per token that labels an arc, its symbols and its target's missing arc ranges."""
        subtree_sizes = [1] * self._n_tokens
        for left, _, result in reversed(merges):
            subtree_sizes[left] += subtree_sizes[result]
        numbers = [0] * self._n_tokens
        range_ends = [0] * self._n_tokens
        next_number = 0
        for symbol in symbols:
            numbers[symbol], range_ends[symbol] = next_number, (
                next_number := next_number + subtree_sizes[symbol]
            )

        token_symbols = {symbol: (symbol,) for symbol in symbols}
        missing_arcs = dict.fromkeys(symbols, np.empty((0, 2), np.int32))
        for left, right, result in merges:
            removed_range = np.array([[numbers[right], range_ends[right]]], np.int32)
            range_ends[result] = range_ends[left]
            numbers[result] = range_ends[left] = (
                range_ends[left] - subtree_sizes[result]
            )
            if left in missing_arcs and right in missing_arcs:
                starts, ends = missing_arcs[left].T
                if not np.any((starts <= numbers[right]) & (numbers[right] < ends)):
                    token_symbols[result], missing_arcs[result] = (
                        token_symbols[left] + token_symbols[right],
                        missing_arcs[right],
                    )
                    missing_arcs[left] = np.concatenate(
                        [missing_arcs[left], removed_range]
                    )
        self._numbers = np.array(numbers)
        return token_symbols, missing_arcs

    def _tabulate(self, missing_arcs: dict[int, np.ndarray]) -> None:
        """Number the states from 1, and flatten their missing arc ranges into one sorted array of starts and ends."""
        self._targets = np.zeros(self._n_tokens, np.int64)
        states, gaps = {}, [np.empty(0, np.int64)]
        for token, ranges in missing_arcs.items():
            if len(ranges) and id(ranges) not in states:
                states[id(ranges)] = len(states) + 1
                starts, ends = np.sort(ranges.astype(np.int64), axis=0).T
                is_disjoint = starts[1:] > ends[:-1]
                merged_ranges = np.column_stack(
                    [
                        starts[np.append(True, is_disjoint)],
                        ends[np.append(is_disjoint, True)],
                    ]
                )
                gaps.append(merged_ranges.ravel() + len(states) * (self._n_tokens + 1))
            self._targets[token] = states.get(id(ranges), 0)
        self._gaps = np.concatenate(gaps)

    def _index_spellings(self, token_symbols: dict[int, tuple]) -> None:
        """Build a trie of the reversed tokens, and link each token to its longest proper suffix that is a token."""
        self._lengths, self._shorter = np.zeros(self._n_tokens, np.int64), np.full(
            self._n_tokens, _NONE
        )
        edges, longest_match = {}, [_NONE]
        for token, symbols in sorted(
            token_symbols.items(), key=lambda entry: len(entry[1])
        ):
            node = 0
            for symbol in reversed(symbols):
                child = edges.setdefault(
                    node * self._n_tokens + symbol, len(longest_match)
                )
                if child == len(longest_match):
                    longest_match.append(longest_match[node])
                node = child
            self._lengths[token], self._shorter[token], longest_match[node] = (
                len(symbols),
                longest_match[node],
                token,
            )
        self._edges, self._longest = pd.Index(list(edges)), np.array(longest_match)

    def _longest_tokens(
        self, symbols: np.ndarray, positions_in_word: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that ends at each symbol and starts within the same word."""
        nodes = np.zeros(len(symbols), np.int64)
        positions, depth = np.arange(len(symbols)), 0
        while len(positions):
            children = (
                self._edges.get_indexer(
                    nodes[positions] * self._n_tokens + symbols[positions - depth]
                )
                + 1
            )
            positions = positions[children > 0]
            nodes[positions] = children[children > 0]
            depth += 1
            positions = positions[positions_in_word[positions] >= depth]
        return self._longest[nodes]
