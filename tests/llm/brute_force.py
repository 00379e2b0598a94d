"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def without_repeats(texts: dict, window_size: int = 50) -> dict:
    """Remove substrings seen in earlier documents and return the removed spans and remaining bytes per doc_id."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], remaining_bytes)
    return results


def build_shingles(words: list, shingle_size: int) -> set:
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_near_duplicate_clusters(
    texts: dict, shingle_size: int, threshold: str
) -> dict:
    """Return each doc_id's shingle count, connected component and degree in the Jaccard similarity graph."""
    shingles = {
        doc_id: build_shingles((text or "").encode().lower().split(), shingle_size)
        for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(threshold)
    neighbors = defaultdict(set)
    for left, right in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if (
            len(shingles[left]) * min_jaccard.denominator
            >= len(shingles[right]) * min_jaccard.numerator
        ):
            overlap = len(shingles[left] & shingles[right])
            if (
                overlap
                and Fraction(overlap, len(shingles[left] | shingles[right]))
                >= min_jaccard
            ):
                neighbors[left].add(right)
                neighbors[right].add(left)
    component = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    }


def contained_items(
    texts: dict, items: dict, shingle_size: int = 5, threshold: str = "0.8"
) -> dict:
    def build_shingle_sets(texts_by_id: dict) -> dict:
        return {
            key: build_shingles(
                re.findall(r"[^\W_]+", (text or "").lower()), shingle_size
            )
            for key, text in texts_by_id.items()
        }

    shingles_by_item = build_shingle_sets(items)
    return {
        (doc_id, item_id): len(item_shingles & doc_shingles) / len(item_shingles)
        for doc_id, doc_shingles in build_shingle_sets(texts).items()
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and Fraction(len(item_shingles & doc_shingles), len(item_shingles))
        >= Fraction(threshold)
    }


def ppm_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under PPM escape method C with full exclusion."""

    def get_context_byte_pairs(text: str):
        data = b"\xff" * order + text.encode()
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in context_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def find_pattern_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
