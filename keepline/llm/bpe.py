"""Byte-pair encoding and decoding of documents with a compiled token automaton.

The tokenizer is loaded from a `tokenizers` JSON file and produces the same ids as that library, without adding
special tokens, truncation or padding. It is compiled once and broadcast; its size depends only on the vocabulary.

Normalisation and character classes follow Python's Unicode tables. The library uses other Unicode versions, so ids
can differ around recently added characters, and where a recently added combining mark is adjacent to another mark.
"""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from keepline.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    pack_binary,
    concat_ranges,
)
from keepline.llm.bpe_automaton import TokenAutomaton
from keepline.llm.frames import map_column
from keepline.session import broadcast_by_value
from keepline.sources import storage

# Default pre-tokenization regex for byte-level tokenizers, used unless the tokenizer file specifies another.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. A word may have spaces only at its start."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        added_tokens = spec.get("added_tokens") or []
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        for token in added_tokens:
            flags = (
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            _require_supported(
                " " not in token["content"] and not any(flags), "added token"
            )
        self._specials = {token["content"]: token["id"] for token in added_tokens}
        self._at_specials = (
            regex.compile(r"(\L<names>)", names=list(self._specials)).split
            if added_tokens
            else None
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_pipeline_steps(spec.get("normalizer"), "normalizers")
        ]
        self._find_words = regex.compile(
            _get_pretokenizer_pattern(
                _get_pipeline_steps(spec.get("pre_tokenizer"), "pretokenizers")
            )
        ).findall

        vocabulary = model["vocab"]
        extra_code_points = count(256)
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        suffixes = ("", model.get("end_of_word_suffix") or "")
        self._inner, self._final = (
            np.array([vocabulary[char + suffix] for char in alphabet])
            for suffix in suffixes
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        id_to_token = {
            token_id: name for name, token_id in (vocabulary | self._specials).items()
        }
        self.automaton = TokenAutomaton(
            max(id_to_token) + 1, np.union1d(self._inner, self._final).tolist(), merges
        )

        decoder = spec.get("decoder")
        _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
        to_bytes = (
            partial(_token_to_bytes, {char: byte for byte, char in enumerate(alphabet)})
            if decoder
            else str.encode
        )
        self._labels = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, splitting each distinct phrase and encoding each distinct word only once."""
        phrases, phrase_offsets = _split_at_safe_spaces(texts)
        phrases = phrases.dictionary_encode()
        phrase_words = pa.array(
            map(self._split, phrases.dictionary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        words = phrase_words.flatten().dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        ids, offsets = _concat_lists_by_group(
            ids, offsets, words.indices.to_numpy(), phrase_words.offsets.to_numpy()
        )
        ids, offsets = _concat_lists_by_group(
            ids, offsets, phrases.indices.to_numpy(), phrase_offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text by joining its tokens' bytes according to the configured decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, phrase: bytes) -> list[str | bytes]:
        """Split a phrase into normalised words. Special tokens are prefixed with 0xFF, which never occurs in UTF-8."""
        text = phrase.decode(errors="replace")
        for special in self._specials:
            if special in text:
                parts = self._at_specials(text)
                word_lists = (
                    (
                        [b"\xff" + part.encode()]
                        if part in self._specials
                        else self._words(part)
                    )
                    for part in parts
                )
                return [word for words in word_lists for word in words]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._find_words(text)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        prefixed_specials = pa.array(
            [b"\xff" + name.encode() for name in self._specials], pa.binary()
        )
        special_indices = pc.index_in(words, prefixed_specials).fill_null(-1).to_numpy()
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ids, offsets = self.automaton.encode(symbols, offsets)
        ids = np.append(ids, list(self._specials.values())).astype(np.int32)
        offsets = np.append(offsets, offsets[-1] + 1 + np.arange(len(self._specials)))
        indices = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        return _concat_lists_by_group(ids, offsets, indices, np.arange(len(words) + 1))


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read and compile a tokenizer file from any file system that Spark can access."""
    return Tokenizer(
        json.loads(
            storage.read_text(spark, storage.require_path(spark, path, "the tokenizer"))
        )
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. Null or empty text gives no ids. Other columns are ignored."""
    bc_tokenizer = broadcast_by_value(docs.sparkSession, tokenizer)
    return map_column(
        docs,
        ["doc_id"],
        "text",
        lambda texts: [bc_tokenizer.value.encode(texts)],
        "ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and the text `decoded` from `ids` for each row.

    Null and unknown ids are skipped, a null list gives an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    bc_tokenizer = broadcast_by_value(encoded.sparkSession, tokenizer)
    return map_column(
        encoded,
        ["doc_id"],
        "ids",
        lambda ids: [bc_tokenizer.value.decode(ids)],
        "decoded string",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and `decoded` (the text as a model will see it)."""
    bc_tokenizer = broadcast_by_value(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = bc_tokenizer.value.encode(texts)
        return [ids, bc_tokenizer.value.decode(ids)]

    return map_column(
        docs, ["doc_id"], "text", encode_and_decode, "ids array<int>, decoded string"
    )


def _split_at_safe_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each space adjacent to a visible ASCII character, since no word can span that point."""
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    is_split[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_split[2:-1]
    )
    split_points = np.flatnonzero(is_split)
    return pack_binary(data, split_points), np.searchsorted(split_points, offsets)


def _concat_lists_by_group(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the lists at `indices` and concatenate them per group, returning the flat values and new offsets."""
    lengths = np.diff(offsets)[indices]
    return (
        values[concat_ranges(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if config is None
        else config[steps_key] if config["type"] == "Sequence" else [config]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizer format lowercases per character, whereas `str.lower` special-cases a word-final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(
        step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        "normalizer",
    )
    return partial(regex.compile(r"\s+").sub, " ")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("The tokenizer file has a pre-tokenizer that is not supported")


def _token_to_bytes(byte_of: dict[str, int], name: str) -> bytes:
    return (
        bytes(map(byte_of.get, name))
        if all(char in byte_of for char in name)
        else name.encode()
    )


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"The tokenizer file has a {component} that is not supported")
