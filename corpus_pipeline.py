"""Corpus pipeline: language filtering, exact and near deduplication, benchmark decontamination, and tokenization.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
only filter `docs`, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from keepline.llm import bpe, language_id
from keepline.llm.decontamination import drop_contaminated
from keepline.llm.exact_dedup import DigestIndex
from keepline.llm.jaccard_join import drop_near_duplicates
from keepline.llm.queries import load_default_tokenizer, read
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on rows with a `lang`, and drop texts that are null, have no letters or are unclassified."""
    return language_id.filter_by_language(docs, language_id.fit(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest doc_id."""
    with DigestIndex(spark, new_scratch_path(spark, "digest-index")) as index:
        return index.deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in `sf_dir`."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, the token `ids`, the `decoded` text and `n_tokens`."""
    return bpe.round_trip(docs, load_default_tokenizer(spark)).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_dir, name)
    return docs
