"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Terms are lowercased words and their stems; stemming lets rare variants of an insult share examples. Only terms
associated with the toxic label are used as features. With the full vocabulary, neighbours would be determined
by topic or language, and a few insults would have little effect. One extra residual dimension represents the
rest of the text. Without it, a text with one incidental toxic word would have the same direction as a heavily
abusive one. Inverse document frequencies are computed over the whole corpus.

Neighbour votes are weighted by inverse distance. Platt scaling, fitted on the examples' leave-one-out votes,
converts the share of toxic votes into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    element_at,
    get,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from keepline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
    to_contiguous_array,
)
from keepline.llm.block_max import BlockMaxIndex
from keepline.llm.frames import (
    SLICE_BYTES,
    select_keyed_texts,
    map_column,
    checkpoint_and_release_shuffles,
)
from keepline.llm.shingles import shingles
from keepline.operators.joins import join_lookup
from keepline.operators.layout import repartition_small_input
from keepline.session import broadcast_by_value

NUM_NEIGHBOURS = 15
MAX_EXAMPLES = 200_000
MAX_POSTINGS = 2_000_000
MAX_TERMS = 20_000
# The residual dimension has a fixed weight, about that of one fairly rare word, so long texts do not dilute an insult.
REST_WEIGHT = 5

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = (5, 7)
# Added to every distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.01
# Minimum effect size: in a large sample, even a common word that is only slightly more frequent in toxic texts is significant.
_MIN_LIFT = 4
_NEAR_DUPLICATE_SHINGLE_WORDS = 4
_VOTE_BINS = 100
_EVIDENCE_TYPE = "array<struct<example_id: bigint, toxic: int, similarity: double>>"


class _TermCounts(NamedTuple):
    """A sparse document-term count matrix in COO format, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class _TokenizedTexts:
    """A tokenized batch of texts. Each distinct whitespace-delimited chunk is processed only once."""

    def __init__(self, texts: pa.Array) -> None:
        chunk_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        chunks = chunk_lists.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(chunks.dictionary), _NON_WORD_PATTERN
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word)
        self._forms = pa.concat_arrays(
            [
                words,
                *(_prefix_stems(words, stem_length) for stem_length in _STEM_LENGTHS),
            ]
        )
        self._chunk_of_word = tokens.value_parent_indices().filter(is_word).to_numpy()
        self._n_chunks = len(tokens)
        self._chunks = chunks.indices.to_numpy()
        self._rows = chunk_lists.value_parent_indices().to_numpy()

    def all_terms(self) -> tuple[pa.Array, _TermCounts]:
        """Return the vocabulary of all words and stems in the batch, and the term counts over it."""
        vocabulary = self._forms.drop_null().unique()
        term_ids = self._places_in(vocabulary)
        return vocabulary, self._entries(
            np.nonzero(term_ids < len(vocabulary))[0],
            term_ids[term_ids < len(vocabulary)],
        )

    def known_terms(self, vocabulary: pa.Array) -> _TermCounts:
        """Return term counts over a fixed vocabulary. Each word counts only towards its earliest-listed form."""
        term_ids = self._places_in(vocabulary).min(axis=1)
        return self._entries(
            np.flatnonzero(term_ids < len(vocabulary)),
            term_ids[term_ids < len(vocabulary)],
        )

    def _places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each form of each word, or `len(vocabulary)` if it is out of vocabulary."""
        return (
            pc.index_in(self._forms, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)
            .T
        )

    def _entries(self, word_indices: np.ndarray, term_ids: np.ndarray) -> _TermCounts:
        terms_per_chunk = np.bincount(
            self._chunk_of_word[word_indices], minlength=self._n_chunks
        )
        matched = np.flatnonzero(terms_per_chunk[self._chunks])
        chunks = self._chunks[matched]
        rows = self._rows[matched].astype(np.int64)
        sizes = terms_per_chunk[chunks]
        packed_keys = np.sort(
            np.repeat(rows << 32, sizes)
            | term_ids[
                concat_ranges(lengths_to_offsets(terms_per_chunk)[chunks], sizes)
            ]
        )
        starts = find_run_starts(packed_keys)
        return _TermCounts(
            packed_keys[starts] >> 32,
            packed_keys[starts] & (2**32 - 1),
            np.diff(starts, append=len(packed_keys)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The feature terms, most discriminative first, and their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized (1 + ln tf) * idf vectors in CSR format: term IDs, weights and row offsets.

        A text with no vocabulary terms has no entries. For any other text, the last entry is the residual dimension.
        """
        rows, terms, counts = _TokenizedTexts(texts).known_terms(self.terms)
        nonempty_rows = np.unique(rows)
        row_ends = np.searchsorted(rows, nonempty_rows, "right")
        weights = np.insert(
            (1 + np.log(counts)) * self.idf[terms], row_ends, REST_WEIGHT
        )
        rows = np.insert(rows, row_ends, nonempty_rows)
        terms = np.insert(terms, row_ends, len(self.terms))
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return (
            terms,
            weights,
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        )

    def names(self, terms: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Map the term IDs from `vectors` back to words and stems, omitting the residual dimension."""
        in_vocabulary = terms < len(self.terms)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(in_vocabulary)[offsets].astype(np.int32),
            self.terms.take(terms[in_vocabulary]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: indexed examples with their IDs and labels, plus the calibration intercept and slope."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def vote(self, example_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the inverse-distance-weighted share of toxic neighbours, or zero if there are no neighbours."""
        weights = 1 / (1 - similarities + _MIN_DISTANCE)
        return (
            weights @ self.labels[example_indices] / weights.sum()
            if len(example_indices)
            else 0.0
        )

    def judge(self, texts: pa.Array) -> list[pa.Array]:
        """Return the score, matched terms and nearest examples for each text."""
        terms, weights, offsets = self.vocabulary.vectors(texts)
        knn_results = [(np.empty(0, np.int32), np.empty(0))] * len(texts)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            knn_results[row] = self.index.nearest(
                terms[row_slice], weights[row_slice], self.neighbours
            )
        intercept, slope = self.calibration
        scores = _sigmoid(
            intercept + slope * np.array([self.vote(*result) for result in knn_results])
        )
        example_indices, similarities = map(np.concatenate, zip(*knn_results))
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[example_indices],
                self.labels[example_indices],
                similarities,
            ],
            ["example_id", "toxic", "similarity"],
        )
        return [
            pa.array(scores),
            self.vocabulary.names(terms, offsets),
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(nearest) for nearest, _ in knn_results]).astype(
                    np.int32
                ),
                evidence,
            ),
        ]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`; other labels are ignored.

    Training uses a hash-based sample of at most `max_examples` documents, with at most `max_postings` vector
    entries in total and at most `max_terms` terms. These limits bound the data that is collected and broadcast.
    Identical texts are deduplicated into one example, which is toxic if any copy is. With no examples, every
    text scores 0.5.
    """
    valid_labels = labels.where(col("toxic").cast("double").isin(0, 1)).dropna(
        subset="doc_id"
    )
    any_toxic = F.max(col("toxic").cast("int")).alias("toxic")
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = join_lookup(select_keyed_texts(docs), sample, ["doc_id"], "inner")
    examples = checkpoint_and_release_shuffles(
        labelled.groupBy("text").agg(F.min("doc_id").alias("doc_id"), any_toxic)
    )
    vocabulary = _build_vocabulary(
        docs, _select_discriminative_terms(examples, max_terms)
    )

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        terms, weights, offsets = vocabulary.vectors(texts)
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            for values in (terms, weights)
        ]

    schema = "terms array<bigint>, weights array<double>"
    vectors = _limit_postings(
        checkpoint_and_release_shuffles(
            map_column(examples, ["doc_id", "toxic"], "text", vectorize, schema)
        ),
        max_postings,
    )
    # Sort by first term and residual weight so similar examples are adjacent, which keeps the block-max bounds tight.
    sort_keys = {
        "first": get("terms", 0),
        "rest": element_at("weights", -1),
        "tie": xxhash64("terms", "weights"),
    }
    indexed = vectors.where("size(terms) > 0").withColumns(sort_keys).toArrow()
    indexed = indexed.sort_by([(name, "ascending") for name in (*sort_keys, "doc_id")])
    terms = to_contiguous_array(indexed["terms"])
    weights = to_contiguous_array(indexed["weights"])
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    index = BlockMaxIndex(
        terms.flatten().to_numpy(), weights.flatten().to_numpy(), offsets
    )
    model = ToxicityModel(
        vocabulary,
        index,
        indexed["doc_id"].to_numpy(),
        indexed["toxic"].to_numpy(),
        neighbours,
    )
    return replace(model, calibration=_fit_platt_scaling(vectors, model))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (the toxicity probability) and the supporting `terms` and `neighbours` for each row.

    The score depends only on the row's full text. Stems are marked with a trailing `*`. A text that is null,
    empty or has no vocabulary terms has no neighbours and is scored as a toxic vote share of zero. Similarity
    ties are broken by the model's index order. Duplicate rows are each scored, and other columns are ignored.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    schema = f"score double, terms array<string>, neighbours {_EVIDENCE_TYPE}"
    return map_column(
        docs,
        ["doc_id"],
        "text",
        lambda texts: broadcast_model.value.judge(texts),
        schema,
    )


def _prefix_stems(words: pa.Array, stem_length: int) -> pa.Array:
    """Truncate each word to `stem_length` characters and append `*`. Shorter words become null."""
    stems = pc.utf8_replace_slice(
        pc.utf8_slice_codeunits(words, 0, stem_length), stem_length, stem_length, "*"
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), stem_length), stems, None)


def _count_document_frequencies(
    docs: DataFrame, known_terms: pa.Array | None = None
) -> DataFrame:
    """Count the total (`texts`) and `toxic` documents containing each `term`, limited to `known_terms` if given."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row_offset = batch["toxic"].to_numpy(), 0
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                tokenized = _TokenizedTexts(texts)
                vocabulary, (rows, term_ids, _) = (
                    tokenized.all_terms()
                    if known_terms is None
                    else (known_terms, tokenized.known_terms(known_terms))
                )
                doc_freq = np.bincount(term_ids, minlength=len(vocabulary))
                toxic_freq = np.bincount(
                    term_ids[labels[row_offset + rows] == 1], minlength=len(vocabulary)
                )
                yield pa.record_batch(
                    {"term": vocabulary, "texts": doc_freq, "toxic": toxic_freq}
                ).filter(doc_freq > 0)
                row_offset += len(texts)

    partial_counts = repartition_small_input(docs.select("text", "toxic")).mapInArrow(
        count_terms, "term string, texts bigint, toxic bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms that are much more frequent in toxic examples, ordered by descending G-test statistic.

    The significance threshold allows about one false positive across all terms. Near-duplicates usually share
    a MinHash (their smallest shingle hash) and are then counted once. Otherwise, every rare word in a heavily
    duplicated toxic text would appear discriminative.
    """
    minhash = array_min(
        shingles("text", _NEAR_DUPLICATE_SHINGLE_WORDS, xxhash64)
    ).alias("family")
    examples = checkpoint_and_release_shuffles(
        examples.groupBy(minhash, "toxic").agg(F.max("text").alias("text"))
    )
    n_examples, n_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_examples:
        return pa.array([], pa.string())
    counts = checkpoint_and_release_shuffles(_count_document_frequencies(examples))
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    toxic_rate = n_toxic / n_examples

    def cell_statistic(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    def row_statistic(texts: Column, toxic_texts: Column) -> Column:
        return cell_statistic(toxic_texts, texts * toxic_rate) + cell_statistic(
            texts - toxic_texts, texts * (1 - toxic_rate)
        )

    g_statistic = row_statistic(doc_freq, toxic_freq) + row_statistic(
        n_examples - doc_freq, n_toxic - toxic_freq
    )
    critical_value = NormalDist().inv_cdf(1 / (counts.count() + 2)) ** 2
    has_min_lift = toxic_freq / n_toxic >= _MIN_LIFT * (doc_freq - toxic_freq) / (
        n_examples - n_toxic
    )
    significant_terms = counts.where(has_min_lift & (g_statistic > critical_value))
    top_terms = (
        significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()
    )
    return to_contiguous_array(top_terms["term"])


def _build_vocabulary(docs: DataFrame, terms: pa.Array) -> Vocabulary:
    counts = _count_document_frequencies(
        docs.select("text", lit(0).alias("toxic")), terms
    ).toArrow()
    doc_freq = np.zeros(len(terms))
    doc_freq[pc.index_in(counts["term"], terms).to_numpy()] = counts["texts"].to_numpy()
    return Vocabulary(terms, 1 + np.log((1 + docs.count()) / (1 + doc_freq)))


def _limit_postings(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Keep the first vectors, in sampling order, whose total number of entries is at most `max_postings`."""
    sample_hash = xxhash64("doc_id")
    sizes = (
        vectors.groupBy(sample_hash.alias("draw"))
        .agg(F.sum(size("terms")).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_postings, "right")
    return (
        vectors
        if cutoff == len(sizes)
        else vectors.where(sample_hash < sizes["draw"][cutoff].as_py())
    )


def _fit_platt_scaling(vectors: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit Platt scaling on each example's leave-one-out vote and return the intercept and slope."""
    broadcast_model = broadcast_by_value(vectors.sparkSession, model)

    def compute_leave_one_out_votes(examples: pa.StructArray) -> list[pa.Array]:
        local_model, votes = broadcast_model.value, []
        for example in examples.to_pylist():
            nearest, similarities = local_model.index.nearest(
                example["terms"], example["weights"], local_model.neighbours + 1
            )
            other_indices = np.flatnonzero(
                local_model.example_ids[nearest] != example["doc_id"]
            )[: local_model.neighbours]
            votes.append(
                local_model.vote(nearest[other_indices], similarities[other_indices])
            )
        return [pa.array(votes, pa.float64())]

    examples_df = vectors.select(
        "toxic", struct("doc_id", "terms", "weights").alias("example")
    )
    votes_df = map_column(
        examples_df, ["toxic"], "example", compute_leave_one_out_votes, "vote double"
    )
    bins = (
        votes_df.groupBy(F.round(col("vote") * _VOTE_BINS) / _VOTE_BINS)
        .agg(count("*"), F.sum("toxic"))
        .collect()
    )
    votes, bin_sizes, toxic_counts = np.array(sorted(bins), float).reshape(-1, 3).T
    n_toxic = toxic_counts.sum()
    n_clean = (bin_sizes - toxic_counts).sum()
    targets = toxic_counts * (n_toxic + 1) / (n_toxic + 2) + (
        bin_sizes - toxic_counts
    ) / (n_clean + 2)
    design_matrix = np.column_stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    l2_penalty = 1e-3
    for _ in range(50):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (bin_sizes * probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty * np.eye(2)
        coefficients += np.linalg.solve(
            hessian,
            design_matrix.T @ (targets - bin_sizes * probabilities)
            - l2_penalty * coefficients,
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
