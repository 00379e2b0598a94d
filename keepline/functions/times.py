"""Date and time helpers for `timestamp_ntz` values. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    naive = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive.isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(column), "month")
