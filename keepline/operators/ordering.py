"""Running totals and ranks over groups of any size.

A window over a whole group sorts it in a single task. Here each group is range-partitioned by its sort
order; each range is summed independently and then offset by the totals of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from keepline.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running total `<name>_so_far` (including the current row) and group total `<name>_total` for each amount."""
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )
    range_window = Window.partitionBy("_group", "_range")
    cumulative_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = {
        f"{name}_so_far": F.sum(amount).over(cumulative_window)
        for name, amount in amounts.items()
    }
    if partitioned_df.rdd.getNumPartitions() <= 1:
        group_totals = {
            f"{name}_total": F.sum(amount).over(range_window)
            for name, amount in amounts.items()
        }
        result_df = partitioned_df.withColumns(running_totals | group_totals)
    else:
        offset_totals = {
            name: col(name) + range_running_total
            for name, range_running_total in running_totals.items()
        }
        result_df = partitioned_df.join(
            _compute_range_offsets(partitioned_df, amounts), ["_group", "_range"]
        ).withColumns(offset_totals)
    return result_df.drop("_group", "_range")


def _compute_range_offsets(
    partitioned_df: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """For each group and range, sum each amount over the preceding ranges and over the whole group."""
    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy("_group")
    return subtotals_df.select(
        "_group",
        "_range",
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"{name}_so_far"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )


def add_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1, without gaps.

    Ties are broken by source partition ID, so a heavily repeated sort key can span several ranges.
    """
    with_partition_id_df = df.withColumn("_origin", spark_partition_id())
    numbered_df = add_running_totals(
        with_partition_id_df, group_by, [*order_by, "_origin"], {"_rows": lit(1)}
    )
    return numbered_df.withColumnRenamed("_rows_so_far", name).drop(
        "_rows_total", "_origin"
    )
