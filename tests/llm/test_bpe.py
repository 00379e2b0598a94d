"""Test the token automaton against naive BPE merging, and full tokenizers against the tokenizers library."""

import hashlib
import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from keepline.llm import bpe, queries
from keepline.llm.arrays import lengths_to_offsets
from keepline.llm.bpe_automaton import TokenAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    load_texts,
)

WORD_LEVEL_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
BYTE_LEVEL_TOKENIZER_PATH = WORD_LEVEL_TOKENIZER_PATH.with_name("byte_bpe_50k.json")


@pytest.fixture(
    scope="module",
    params=[WORD_LEVEL_TOKENIZER_PATH, BYTE_LEVEL_TOKENIZER_PATH],
    ids=lambda path: path.stem,
)
def both(request, spark):
    return bpe.load_tokenizer(spark, request.param), tokenizers.Tokenizer.from_file(
        str(request.param)
    )


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_bpe_and_accepts_only_canonical_sequences(seed):
    rng = random.Random(seed)
    merges = []
    vocab = [(0,), (1,)]
    while len(merges) < 9:
        left, right = rng.randrange(len(vocab)), rng.randrange(len(vocab))
        if (
            vocab[left] + vocab[right] not in vocab
            and len(vocab[left] + vocab[right]) < 6
        ):
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        word = bytes(word)
        for left, right, merged_id in merges:
            word = word.replace(bytes([left, right]), bytes([merged_id]))
        return list(word)

    automaton = TokenAutomaton(len(vocab), [0, 1], merges)
    words = [
        word
        for length in range(10)
        for word in itertools.product((0, 1), repeat=length)
    ]
    words += [tuple(rng.choices((0, 1), k=300)) for _ in range(3)]
    tokens, offsets = automaton.encode(
        np.array(sum(words, ())), lengths_to_offsets([*map(len, words)])
    )
    assert [tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(apply_merges, words)
    ]
    for sequence in itertools.product(range(len(vocab)), repeat=3):
        assert automaton.accepts(sequence) == (
            apply_merges(sum((vocab[token] for token in sequence), ()))
            == list(sequence)
        )


def test_round_trip_matches_reference_on_unicode_and_special_tokens(both):
    tokenizer, reference = both
    rng = random.Random(15)
    parts = [
        *"    \n\t\xa0 　\x1c\x85'.!aZ19٣ΣςİẞǅＡ̣́é한하\U0001f600",
        "'s",
        "'LL",
        "the",
    ]
    parts += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4_000)]
    texts += [f"A{chr(code_point)}b {chr(code_point)}" for code_point in range(0x530)]
    ids = tokenizer.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == [
        reference_round_trip(reference, text) for text in texts
    ]


def test_spark_round_trip_and_separate_encode_decode_handle_edge_cases(spark, both):
    tokenizer, reference = both
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(16), 30_000), "z" * 200_000]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    actual = sorted(bpe.round_trip(docs_df, tokenizer).collect(), key=str)
    expected = [
        (row.doc_id, *reference_round_trip(reference, row.text))
        for row in docs_df.collect()
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert sorted(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect(), key=str
    ) == [row[::2] for row in actual]


def test_decodes_arbitrary_and_invalid_ids(both):
    tokenizer, reference = both
    ids = np.random.default_rng(17).integers(0, 400, (200, 6)).tolist()
    assert tokenizer.decode(pa.array(ids)).to_pylist() == reference.decode_batch(
        ids, skip_special_tokens=False
    )
    assert tokenizer.decode(
        pa.array([None, [], [None, -1, 64, 10**6]])
    ).to_pylist() == ["", "", "a"]


def test_rejects_unsupported_normalizer_and_out_of_order_merges():
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer(
            json.loads(WORD_LEVEL_TOKENIZER_PATH.read_text())
            | {"normalizer": {"type": "Strip"}}
        )
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton(4, [0, 1], [(0, 3, 2), (0, 1, 3)])


def test_document_tokens_query_matches_reference_on_sample_corpus(spark, tiny_dir):
    reference = tokenizers.Tokenizer.from_file(str(WORD_LEVEL_TOKENIZER_PATH))
    texts = load_texts(tiny_dir)
    for row in queries.document_tokens(spark, tiny_dir).collect():
        ids, decoded = reference_round_trip(reference, texts.pop(row.doc_id))
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        assert row[1:] == (len(ids), *digests)
    assert not texts
