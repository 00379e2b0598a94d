"""Customer history features: subscription changes over time and RFM (recency, frequency, monetary) scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    max_by,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from keepline.functions.parsing import finite_or_null
from keepline.functions.times import truncate_to_day
from keepline.operators.cleaning import UNKNOWN
from keepline.operators.ordering import add_running_totals
from keepline.schema import ID_COLUMN, SUBSCRIBER_COLUMNS, TARGET_COLUMN
from keepline.sources.scratch import materialize

ATTRIBUTE_COLUMNS = tuple(
    column for column in SUBSCRIBER_COLUMNS if column not in (ID_COLUMN, TARGET_COLUMN)
)
NUM_RFM_BUCKETS = 5

_SLOPE_EPSILON = 1e-9


def compute_customer_trends(batches_df: DataFrame) -> DataFrame:
    """Compute changes since the previous snapshot and the charges trend per known customer and batch date.

    The input must be cleaned and include the derived features. Each date is deduplicated to its highest row_id,
    so a customer's window holds at most one row per date. No output row depends on later dates.
    """
    snapshots_df = (
        batches_df.where(~col(ID_COLUMN).isin(UNKNOWN, ""))
        .groupBy(ID_COLUMN, "batch_date")
        .agg(
            max_by(struct(*ATTRIBUTE_COLUMNS, "total_services"), "row_id").alias("now")
        )
    )
    customer_window = Window.partitionBy(ID_COLUMN).orderBy("batch_date")
    current, previous = col("now"), col("before")
    changed_columns = array_compact(
        array(
            *(
                when(current[column] != previous[column], column)
                for column in ATTRIBUTE_COLUMNS
            )
        )
    )
    slope = regr_slope(current["monthly_charges"], unix_date("batch_date")).over(
        customer_window
    )
    return snapshots_df.withColumn("before", lag("now").over(customer_window)).select(
        ID_COLUMN,
        "batch_date",
        row_number().over(customer_window).alias("snapshot_no"),
        datediff("batch_date", lag("batch_date").over(customer_window)).alias(
            "days_since_previous"
        ),
        (current["monthly_charges"] - previous["monthly_charges"]).alias(
            "charges_change"
        ),
        (current["total_services"] - previous["total_services"]).alias(
            "services_change"
        ),
        when(previous.isNotNull(), changed_columns).alias("changed_columns"),
        when(F.abs(slope) < _SLOPE_EPSILON, 0.0)
        .otherwise(slope)
        .alias("charges_slope"),
    )


def compute_rfm(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend, with quintile scores among buyers.

    Ties share a score, and 5 is best. Scores are null for customers with no order that has both a date and a price.
    """
    price = finite_or_null(col("o_totalprice"))
    order_stats_df = (
        orders_df.where(col("o_orderdate").isNotNull() & price.isNotNull())
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            F.max(truncate_to_day("o_orderdate")).alias("last_day"),
            count("*").alias("frequency"),
            F.sum(price.cast("decimal(28, 2)")).alias("monetary"),
        )
    )
    rfm_df = materialize(
        customers_df.select("c_custkey").join(order_stats_df, "c_custkey", "left")
    )
    measures = {
        "recency": unix_date("last_day"),
        "frequency": col("frequency"),
        "monetary": col("monetary"),
    }
    thresholds = _compute_score_thresholds(
        rfm_df.select(
            *(
                measure.cast("decimal(38, 2)").alias(name)
                for name, measure in measures.items()
            )
        )
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = (
            when(measures[name] >= threshold.least, threshold.score)
            for threshold in thresholds
            if threshold.measure == name
        )
        return coalesce(*candidate_scores, lit(None)).cast("int").alias(f"{name}_score")

    return rfm_df.select(
        "c_custkey",
        datediff(rfm_df.select(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        coalesce("frequency", lit(0)).alias("frequency"),
        coalesce(col("monetary").cast("double"), lit(0.0)).alias("monetary"),
        *map(build_score_column, measures),
    )


def _compute_score_thresholds(measures_df: DataFrame) -> list:
    """Collect the minimum value (`least`) per `measure` and `score`, highest first, to avoid joining ranks back."""
    counts_df = (
        measures_df.dropna()
        .unpivot([], measures_df.columns, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked_df = add_running_totals(
        counts_df, ["measure"], ["value"], {"buyers": col("count")}
    )
    score = expr(
        f"1 + {NUM_RFM_BUCKETS} * (buyers_so_far - count) div buyers_total"
    ).alias("score")
    return sorted(
        ranked_df.groupBy("measure", score)
        .agg(F.min("value").alias("least"))
        .collect(),
        reverse=True,
    )
