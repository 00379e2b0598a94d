"""Tests for suffix arrays and substring deduplication, checked against a brute-force reference."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import queries
from keepline.llm.substring_dedup import remove_duplicate_substrings
from keepline.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    load_texts,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abaab", b"a" * 30]), max_size=40
).map(b"".join)


def collect_by_doc_id(df):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in df.collect()
    }


@given(st.binary(max_size=200) | repetitive_bytes)
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_array_and_lcp_match_naive_sort(data):
    expected_suffixes = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        0,
        *(
            len(commonprefix([data[prev_start:], data[start:]]))
            for prev_start, start in zip(expected_suffixes, expected_suffixes[1:])
        ),
    ]
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected_suffixes
    assert (
        permuted_lcp(np.frombuffer(data, np.uint8), suffixes)[suffixes].tolist()
        == expected_lcp[: len(data)]
    )


def test_suffix_array_sorts_shard_with_many_distinct_substrings():
    random_bytes = random.Random(1).randbytes(300_000)
    data = random_bytes + random_bytes[:20]
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == sorted(
        range(len(data)), key=lambda start: data[start : start + 32]
    )


def test_removes_50_byte_duplicate_from_later_document_but_keeps_49_byte_duplicate(
    spark,
):
    fifty_byte_text = "é" * 5 + "0123456789" * 4
    split_text = "abcdefghijklmnopqrstuvwxyz" * 2
    texts = {
        7: f"<{fifty_byte_text}>",
        3: f"[{fifty_byte_text}]{fifty_byte_text}",
        9: f"({fifty_byte_text[:-1]})",
        1: split_text[:25],
        2: split_text[25:],
        4: split_text,
    }
    actual = collect_by_doc_id(
        remove_duplicate_substrings(make_documents_df(spark, texts.items()))
    )
    assert actual == {doc_id: ([], text.encode()) for doc_id, text in texts.items()} | {
        7: ([(1, 51)], b"<>")
    }


def test_edge_case_long_and_heavily_duplicated_texts_match_brute_force_across_shards(
    spark, as_if_large
):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 9_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 40),
        long_text[5_000:40_000],
        *[passage] * 30,
    ]
    texts += [
        f"{random_text(rng, 2, 'ab')} {apply_random_edits(rng, passage, i % 2)} {random_text(rng, 9, 'ab')}"
        for i in range(150)
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts.items()), shard_bytes=8_000, block_bytes=20_000
    )
    assert collect_by_doc_id(result_df) == brute_force.without_repeats(texts)


def test_handles_null_and_duplicate_keys_with_custom_min_bytes(spark):
    rows = [
        (None, "z" * 20),
        (1, "0123456789"),
        (1, "0123456789"),
        (2, "!"),
        (2, "x0123456789"),
        (3, "z" * 20),
    ]
    actual = collect_by_doc_id(
        remove_duplicate_substrings(make_documents_df(spark, rows), min_bytes=9)
    )
    assert actual == {1: ([], b"0123456789"), 2: ([(1, 11)], b"x"), 3: ([], b"z" * 20)}


def test_query_matches_brute_force_on_sample_corpus(spark, tiny_dir):
    texts = load_texts(tiny_dir)
    actual_rows = sorted(queries.repeated_passages(spark, tiny_dir).collect())
    for row, (doc_id, (removed_spans, retained_bytes)) in zip(
        actual_rows, brute_force.without_repeats(texts).items(), strict=True
    ):
        original_size = len(texts[doc_id].encode())
        assert row == (
            doc_id,
            original_size,
            original_size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
