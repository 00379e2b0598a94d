"""Incremental upserts into the current scores and settled outcomes tables.

Both merge rules use only max and min aggregates, so upserts are idempotent and
independent of batch order.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keepline.functions.times import timestamp_literal
from keepline.operators.outcomes import (
    RESOLVED_OUTCOME_SCHEMA,
    combine_outcomes,
    build_outcome_updates,
)
from keepline.operators.risk import (
    CURRENT_SCORE_SCHEMA,
    combine_scores,
    build_score_updates,
)
from keepline.sources import storage
from keepline.sources.keyed_table import KeyedTable


def get_current_scores_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores each customer's latest score."""
    return KeyedTable(
        spark,
        storage.join(folder, "current_scores"),
        CURRENT_SCORE_SCHEMA,
        combine_scores,
    )


def get_outcomes_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores each customer's outcome per month."""
    path = storage.join(folder, "settled_outcomes")
    return KeyedTable(
        spark,
        path,
        RESOLVED_OUTCOME_SCHEMA,
        combine_outcomes,
        partition="outcome_month",
    )


def merge_scores(
    spark: SparkSession, deliveries: Iterable[DataFrame], folder: str
) -> KeyedTable:
    """Upsert batches of the prediction log into the current scores table, one at a time."""
    table = get_current_scores_table(spark, folder)
    for batch in deliveries:
        table.merge(build_score_updates(batch))
    return table


def merge_outcomes(
    spark: SparkSession, deliveries: Iterable[DataFrame], folder: str
) -> KeyedTable:
    """Upsert batches of outcome reports into the settled outcomes table, one at a time."""
    table = get_outcomes_table(spark, folder)
    for batch in deliveries:
        table.merge(build_outcome_updates(batch))
    return table


def split_backfill_batches(
    history: DataFrame, time_column: str, n_batches: int = 4
) -> Iterator[DataFrame]:
    """Split a full history into batches of equal time span, so that a failure loses at most one batch of work.

    The time filters are pushed down to the Parquet scan, and logs are stored roughly in time order.
    """
    event_time = col(time_column)
    min_time, max_time = history.agg(F.min(event_time), F.max(event_time)).first()
    remaining = history
    for i in range(1, n_batches if min_time != max_time else 1):
        cutoff = timestamp_literal(min_time + (max_time - min_time) * i / n_batches)
        yield remaining.where(event_time < cutoff)
        remaining = history.where(event_time >= cutoff)
    yield remaining
