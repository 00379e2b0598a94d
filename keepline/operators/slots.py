"""Look up categorical values in a table of vector slots."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, count, row_number

from keepline.functions.constants import map_lookup
from keepline.operators.joins import join_lookups

MAX_INLINE_SLOTS = 64


class SlotTable:
    """A lookup table with one row per slot: `slot`, `source_column`, `category` (null if numeric) and value columns.

    Free text in a categorical column can make its cardinality unbounded, so only the first few slots of
    each column are collected to the driver. Columns with at most `inline` slots are inlined into the
    query plan as literals. High-cardinality columns (`long_columns`) are looked up with a join.
    """

    def __init__(self, slots: DataFrame, inline: int = MAX_INLINE_SLOTS) -> None:
        self.rows = slots
        window = Window.partitionBy("source_column").orderBy(
            col("category").isNotNull(), "slot"
        )
        top_slots = slots.withColumn("place", row_number().over(window)).where(
            col("place") <= inline + 1
        )
        self.numeric: dict[str, Row] = {}
        self.commonest: dict[str, list[Row]] = defaultdict(list)
        self.long_columns: list[str] = []
        for slot in sorted(top_slots.collect(), key=lambda slot: slot.slot):
            if slot.category is None:
                self.numeric[slot.source_column] = slot
            else:
                self.commonest[slot.source_column].append(slot)
            if slot.place > inline:
                self.long_columns.append(slot.source_column)
        self.category_counts = {
            column: len(column_slots) for column, column_slots in self.commonest.items()
        }
        if self.long_columns:
            high_cardinality_slots = slots.where(
                col("source_column").isin(self.long_columns)
            )
            self.category_counts.update(
                high_cardinality_slots.groupBy("source_column")
                .agg(count("category"))
                .collect()
            )

    def match(
        self, df: DataFrame, field: str, columns: Collection[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the joined DataFrame and, per categorical column, the matching slot's `field` (null if unmatched)."""
        matches, lookups = {}, []
        for column in columns:
            if column in self.long_columns:
                join_key, value_column = f"_{column}_key", f"_{column}_{field}"
                slots = (
                    self.rows.where(col("source_column") == column)
                    .select("category", field)
                    .toDF(join_key, value_column)
                )
                df, matches[column] = df.withColumn(
                    join_key, col(column).cast("string")
                ), col(value_column)
                lookups.append((slots, [join_key]))
            else:
                mapping = {
                    slot.category: slot.asDict(recursive=True)[field]
                    for slot in self.commonest[column]
                }
                matches[column] = map_lookup(
                    col(column), mapping, dict(self.rows.dtypes)[field]
                )
        return (
            join_lookups(df, lookups).drop(*(join_key for _, (join_key,) in lookups)),
            matches,
        )
