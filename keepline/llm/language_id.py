"""Language identification using prediction by partial matching (PPM).

Each language is modelled as a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context where it was observed, after escaping from every longer context (method C, with full exclusion).
Counts are frozen after training, so a text's code length is exact and independent of other texts. The
predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, length, lit, sequence

from keepline.llm.arrays import get_bytes_and_offsets, sliding_uint64_words
from keepline.llm.frames import checkpoint_and_release_shuffles
from keepline.operators.layout import repartition_small_input
from keepline.session import broadcast_by_value

UNDETERMINED = "und"
ORDER = 3
MAX_NGRAMS = 1_000_000
MIN_SCORE = 0.5

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_BEFORE_START = 0xFF
_PART_BYTES = 2**21
_PREDICTION = "lang_pred string, score double, bits_per_byte double"


class _ContextLevel(NamedTuple):
    """Statistics for one context length. N-grams are packed into integers: the context bytes, then the next byte."""

    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Both hold (total count, distinct byte count) per context. `own` describes the context itself, and
    # `after_escape` describes its parent with this context's bytes excluded, for use after an escape.
    own: np.ndarray
    after_escape: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language. The input counts must include every suffix of each n-gram."""

    def __init__(
        self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        self._levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            self._levels.append(
                self._next_level(ngrams[indices], counts[indices].astype(float))
            )

    def __len__(self) -> int:
        return sum(len(level.ngrams) for level in self._levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        escape_stats = np.full((len(ngrams), 2), np.nan)
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = _ngram_suffixes(ngrams[pending], order + 1)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.ngrams, suffixes)
            total, n_distinct = np.where(
                np.isnan(escape_stats[pending]),
                level.own[context_idx],
                escape_stats[pending],
            ).T
            weight = np.where(has_ngram, level.counts[ngram_idx], n_distinct)
            # An escape costs zero bits if the context is unknown or all of its bytes are excluded.
            probability[pending] *= np.where(
                has_context & (n_distinct > 0),
                weight / np.maximum(total + n_distinct, 1),
                1,
            )
            escape_stats[pending[has_context]] = level.after_escape[
                context_idx[has_context]
            ]
            pending = pending[~has_ngram]
        probability[pending] /= 256 - len(self._levels[0].ngrams)
        return -np.log2(probability)

    def _next_level(self, ngrams: np.ndarray, counts: np.ndarray) -> _ContextLevel:
        contexts, starts, n_distinct = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        context_stats = np.column_stack([np.add.reduceat(counts, starts), n_distinct])
        if not self._levels:
            return _ContextLevel(
                ngrams, counts, contexts, context_stats, np.zeros_like(context_stats)
            )
        order = len(self._levels)
        parent_level = self._levels[-1]
        excluded_counts = np.add.reduceat(
            parent_level.counts[
                np.searchsorted(parent_level.ngrams, _ngram_suffixes(ngrams, order))
            ],
            starts,
        )
        parent_stats = parent_level.own[
            np.searchsorted(parent_level.contexts, _ngram_suffixes(contexts, order - 1))
        ]
        return _ContextLevel(
            ngrams,
            counts,
            contexts,
            context_stats,
            parent_stats - np.column_stack([excluded_counts, n_distinct]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows, starts in _iter_ngram_chunks(texts, self.order):
            encoded_ngrams = pa.array(ngrams).dictionary_encode()
            codes = encoded_ngrams.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[rows, lang_idx] += np.add.reduceat(
                    tree.bits(encoded_ngrams.dictionary.to_numpy())[codes], starts
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, posterior probability under a uniform prior, and bits per byte."""
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letter & bool(self.trees)
        min_bits = bits.min(axis=1)
        language = pa.array([*self.trees, UNDETERMINED]).take(
            np.where(is_classifiable, bits.argmin(axis=1), len(self.trees))
        )
        score = pa.array(
            is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        )
        bits_per_byte = pa.array(
            min_bits / np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1),
            mask=~is_classifiable,
        )
        return pa.StructArray.from_arrays(
            [language, score, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
        )


def fit(
    labelled_docs: DataFrame, order: int = ORDER, max_ngrams: int = MAX_NGRAMS
) -> LanguageModel:
    """Train a model by counting the byte n-grams of `text` for each `lang`.

    Rows with a null in either column are skipped. All other rows are counted, including duplicates. If the
    trees exceed `max_ngrams` entries, the rarest are pruned and their bytes fall back to shorter contexts.
    This bounds the data that is collected to the driver and broadcast.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for ngrams, _, _ in _iter_ngram_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    values, counts = pc.value_counts(ngrams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(values)),
                            "ngram": values,
                            "count": counts,
                        }
                    )

    train_df = repartition_small_input(
        labelled_docs.select(col("lang").cast("string"), "text").dropna()
    )
    total_count = F.sum("count").alias("count")
    max_order_counts = (
        train_df.mapInArrow(count_ngrams, "lang string, ngram bigint, count bigint")
        .groupBy("lang", "ngram")
        .agg(total_count)
    )
    suffixes = max_order_counts.withColumn(
        "order", explode(sequence(lit(0), lit(order)))
    )
    suffix = expr("ngram & (shiftleft(1L, 8 * (order + 1)) - 1)").alias("ngram")
    counts = checkpoint_and_release_shuffles(
        suffixes.groupBy("lang", "order", suffix).agg(total_count)
    )

    frequent_ngrams = (
        counts.where(col("count") >= _get_pruning_threshold(counts, max_ngrams))
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(*group[["order", "ngram", "count"]].to_numpy().T)
        for lang, group in frequent_ngrams.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (0 to 1) and `bits_per_byte`.

    Predictions use the row's full text and ignore other columns. Text that is null or has no letters gets
    `und` with a score of 0, as does every text if the model has no languages. Ties are broken alphabetically.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with at least `min_score`, unchanged."""
    prediction = _predict_language(docs.sparkSession, model)
    allowed_languages = list(model.trees) if languages is None else languages
    return repartition_small_input(docs).where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = broadcast_by_value(spark, model)

    @arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict("text")


def _get_pruning_threshold(counts: DataFrame, max_ngrams: int) -> int:
    """Return the smallest power-of-two count threshold that retains at most `max_ngrams` entries."""
    n_retained = 0
    for bit_length, n_entries in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        n_retained += n_entries
        if n_retained > max_ngrams:
            return 2**bit_length
    return 1


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n-gram ending at each byte, row indices, row start offsets) for each bounded-size chunk of the texts."""
    data, text_offsets = get_bytes_and_offsets(texts)
    for chunk_start in range(0, len(data), _PART_BYTES):
        size = min(_PART_BYTES, len(data) - chunk_start)
        chunk = (
            data[chunk_start - order : chunk_start + size]
            if chunk_start
            else np.pad(data[:size], (order, 0))
        )
        ngrams = (
            sliding_uint64_words(chunk, ">")[:size] >> np.uint64(56 - 8 * order)
        ).view(np.int64)
        for offset in range(order):
            pad_indices = (
                text_offsets[:-1][np.diff(text_offsets) > offset] + offset - chunk_start
            )
            padding = int.from_bytes(
                bytes([_BEFORE_START] * (order - offset) + [0] * (offset + 1))
            )
            ngrams[pad_indices[(pad_indices >= 0) & (pad_indices < size)]] |= padding
        local_offsets = np.clip(text_offsets - chunk_start, 0, size)
        rows = np.flatnonzero(np.diff(local_offsets))
        yield ngrams, rows, local_offsets[rows]


def _ngram_suffixes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (256**count - 1)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values
