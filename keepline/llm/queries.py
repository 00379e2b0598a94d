"""Queries that run each operator on a full table in a data directory, with output that is easy to store and compare."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    octet_length,
    percentile_approx,
    sha2,
    size,
    transform,
)

from keepline.llm import bpe, language_id, secret_scan, toxicity
from keepline.llm.decontamination import build_contamination_report
from keepline.llm.exact_dedup import DigestIndex, compute_digests
from keepline.llm.frames import checkpoint_and_release_shuffles
from keepline.llm.html_extraction import extract_articles
from keepline.llm.jaccard_join import cluster_near_duplicates
from keepline.llm.substring_dedup import remove_duplicate_substrings
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the word-level tokenizer from a local directory, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_tokenizer(
        spark,
        f"file://{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 50-byte substrings seen in earlier documents."""
    n_removed = col("n_bytes") - octet_length("kept")
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of a benchmark item's five-word shingles."""
    return build_contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the newest with identical text, indexing the newer half and then backfilling the older."""
    digests = checkpoint_and_release_shuffles(
        compute_digests(read(spark, data_dir, "documents"))
    )
    median_doc_id = digests.agg(percentile_approx("doc_id", 0.5)).first()[0]
    is_newer = (col("doc_id") > median_doc_id).eqNullSafe(True)
    with DigestIndex(spark, new_scratch_path(spark, "digest-index")) as index:
        index.add(digests.where(is_newer))
        index.add(digests.where(~is_newer))
        return (
            index.verdicts(digests)
            .withColumn("text_sha256", lower(F.hex("digest")))
            .drop("digest")
        )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, plus the spans of all findings."""
    pattern_kinds = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read(spark, data_dir, "documents"), load_default_tokenizer(spark)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and contributing terms, using a model trained on 75% of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    scored = toxicity.score(
        docs, toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    evidence = array_join("terms", " ").alias("evidence")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, evidence
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
