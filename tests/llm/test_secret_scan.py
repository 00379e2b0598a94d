"""Tests for secret scanning: pattern matches against Python regexes, and randomness statistics against NumPy.

All keys and passwords in this file are synthetic test data.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from keepline.llm import queries
from keepline.llm.secret_scan import (
    ENCODING_ALPHABETS,
    RANDOM,
    randomness_tests,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, load_texts

WORDS = "get user account name list value request handler config server default item create table index".split()


def collect_spans(spark, texts, **options):
    rows = scan_secrets(make_documents_df(spark, enumerate(texts)), **options).collect()
    return [[tuple(span) for span in row.spans] for row in sorted(rows)]


def detection_rate(spark, tokens):
    return np.mean(
        [
            bool(spans)
            for spans in collect_spans(
                spark, [f"see {token} there" for token in tokens]
            )
        ]
    )


def test_pattern_spans_use_code_point_offsets(spark):
    rng = random.Random(9)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        *"=:= \"'\n\U0001f600é",
        "abc",
        "12345",
    ]
    fragments += [
        "AKIA",
        "AKIA0123456789ABCDE",
        "F",
        "0123456789abcdef0123456",
        "secret: ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "token=" + "a" * 30,
        "\U0001f600 passwd = 'hunter22' " * 3_000,
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    pattern_spans = [
        [span for span in spans if span[0] != RANDOM]
        for spans in collect_spans(spark, texts)
    ]
    assert pattern_spans == [brute_force.find_pattern_spans(text) for text in texts]


def test_randomness_statistics_match_numpy_reference(spark):
    rng = random.Random(10)
    tokens = [
        "".join(rng.choices(alphabet, k=70)) + alphabet
        for alphabet in ENCODING_ALPHABETS
    ]
    stats_df = make_documents_df(
        spark, enumerate([*tokens, "mixed/and-unspellable"])
    ).select(randomness_tests(col("text")))
    *stats_rows, (mixed_alphabet_stats,) = stats_df.collect()
    assert mixed_alphabet_stats is None
    for alphabet, token, (stats,) in zip(ENCODING_ALPHABETS, tokens, stats_rows):
        codes = np.array([*map(alphabet.index, token)])
        alphabet_size = len(alphabet)
        num_pairs = len(token) - 1
        chi_squared = (
            (np.bincount(codes) - len(token) / alphabet_size) ** 2
            / (len(token) / alphabet_size)
        ).sum()
        variance = 2 / (9 * (alphabet_size - 1))
        z_scores = (codes - (alphabet_size - 1) / 2) / np.arange(alphabet_size).std()
        assert stats.uniformity == pytest.approx(
            ((chi_squared / (alphabet_size - 1)) ** (1 / 3) - 1 + variance)
            / variance**0.5
        )
        assert stats.runs == pytest.approx(
            (np.count_nonzero(np.diff(z_scores > 0)) - num_pairs / 2)
            / (num_pairs / 4) ** 0.5
        )
        assert stats.serial == pytest.approx(
            z_scores[1:] @ z_scores[:-1] / num_pairs**0.5
        )


def test_detection_rate_across_encodings_increases_with_key_length(spark):
    rng = random.Random(11)
    short_key_rate, medium_key_rate, long_key_rate = (
        detection_rate(
            spark,
            [
                "".join(rng.choices(alphabet, k=length))
                for alphabet in ENCODING_ALPHABETS[1:] * 40
            ],
        )
        for length in (20, 40, 200)
    )
    assert (
        0.75 < short_key_rate < medium_key_rate < long_key_rate
        and medium_key_rate > 0.92
        and long_key_rate > 0.99
    )


def test_false_positive_rate_is_low_for_words_identifiers_paths_and_sequences(spark):
    rng = random.Random(12)
    tokens = [
        "Incomprehensibilities",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 15,
        "-" * 40,
        "0" * 22,
    ]
    for _ in range(100):
        words = rng.sample(WORDS, 6)
        tokens += [
            "".join(map(str.title, words)),
            "_".join(words).upper(),
            "/".join(words),
            "-".join([*words, "2024"]),
        ]
    assert detection_rate(spark, tokens) < 0.01


def test_borderline_tokens_are_reported_only_with_enough_high_confidence_tokens(spark):
    rng = random.Random(13)
    short_tokens = [
        "".join(rng.choices(ENCODING_ALPHABETS[5], k=20)) for _ in range(100)
    ]
    high_confidence_text = " ".join(
        "".join(rng.choices(ENCODING_ALPHABETS[5], k=300)) for _ in range(4)
    )
    num_detected_alone = sum(map(len, collect_spans(spark, short_tokens)))
    num_detected_in_context = sum(
        (RANDOM, 0, 20) in spans
        for spans in collect_spans(
            spark, [f"{token} {high_confidence_text}" for token in short_tokens]
        )
    )
    assert (
        sum(map(len, collect_spans(spark, short_tokens, false_discovery_rate=0.001)))
        < num_detected_alone
        < num_detected_in_context
    )


def test_handles_null_keys_duplicate_rows_and_long_tokens(spark):
    long_token = "".join(random.Random(14).choices(ENCODING_ALPHABETS[6], k=200_000))
    assert (
        scan_secrets(make_documents_df(spark, [(None, long_token)] * 2)).collect()
        == [(None, [(RANDOM, 0, len(long_token))])] * 2
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    texts = load_texts(small_dir)
    for row in queries.document_secrets(spark, small_dir).collect():
        expected_spans = brute_force.find_pattern_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
