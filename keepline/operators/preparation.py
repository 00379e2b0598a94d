"""Convert feature columns to scaled vectors using category indexing, one-hot encoding and standard scaling.

The fitted state is a table with one row per vector slot. It can be queried and saved like any other
table, provides slot names for feature importance reports, and does not have to fit in one machine's memory.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from keepline.functions.constants import constant_array
from keepline.functions.metrics import safe_divide
from keepline.functions.vectors import structs_to_vectors, sparse_vector_struct
from keepline.operators.features import (
    FeatureColumns,
    feature_columns,
    build_scoring_features,
)
from keepline.operators.layout import (
    add_column_with_pushdown_barrier,
    add_codegen_barrier,
)
from keepline.operators.ordering import add_running_totals
from keepline.operators.slots import MAX_INLINE_SLOTS, SlotTable
from keepline.schema import RAW_TYPES
from keepline.settings import DEFAULT_FEATURE_RULES, FeatureRules
from keepline.sources import storage
from keepline.sources.scratch import materialize
from keepline.sources.tables import write_table

log = logging.getLogger(__name__)

SLOT_SCHEMA = "slot int, source_column string, category string, category_index int, category_rows bigint, divisor double"
_SLOTS_PATH = "preparation/slots"
_RULES_PATH = "preparation/feature_rules.json"


def fit_slots(train_df: DataFrame, columns: FeatureColumns | None = None) -> DataFrame:
    """Fit the slot table on training data: numeric columns first, then categories by descending frequency.

    A slot's divisor is its sample standard deviation. For a one-hot slot this is derived from the
    category count, so fitting does not need to build any vectors.
    """
    columns = columns or feature_columns(train_df)
    if columns.unusable:
        log.warning(
            "Columns that are neither numbers nor text are not features: %s",
            ", ".join(columns.unusable),
        )
    slot_stats = add_running_totals(
        _compute_slot_stats(train_df, columns),
        ["source_column"],
        [col("rows").desc(), "category"],
        {"slots": lit(1), "rows": col("rows")},
    )
    slot_counts = dict(slot_stats.groupBy("source_column").count().collect())
    offset_map_args, offset = [], 0
    for column in [*columns.numeric, *columns.categorical]:
        offset_map_args += [lit(column), lit(offset)]
        offset += slot_counts.get(column, 0)

    index = (col("slots_so_far") - 1).cast("int")
    count = col("rows").cast("double")
    total = col("rows_total").cast("double")
    return slot_stats.select(
        (create_map(*offset_map_args)[col("source_column")] + index).alias("slot"),
        "source_column",
        "category",
        when(count.isNotNull(), index).alias("category_index"),
        col("rows").alias("category_rows"),
        coalesce(
            "spread", sqrt(safe_divide(count * (total - count), total * (total - 1)))
        ).alias("divisor"),
    )


def _compute_slot_stats(train_df: DataFrame, columns: FeatureColumns) -> DataFrame:
    """Compute numeric standard deviations (`spread`) and category counts (`rows`) in a single aggregation."""

    def build_cell(category: Column, number: Column) -> Column:
        return struct(
            category.cast("string").alias("category"),
            number.cast("double").alias("number"),
        )

    null = lit(None)
    is_numeric = col("_at") < len(columns.numeric)
    numeric_cells = (
        build_cell(null, _to_double_or_zero(name)) for name in columns.numeric
    )
    category_cells = (build_cell(col(name), null) for name in columns.categorical)
    # Add a null placeholder per numeric column so it gets a slot even when the input is empty.
    placeholders = train_df.sparkSession.range(len(columns.numeric), numPartitions=1)
    return (
        train_df.select(
            posexplode(array(*numeric_cells, *category_cells)).alias("_at", "cell")
        )
        .union(placeholders.select(col("id").cast("int"), build_cell(null, null)))
        .groupBy("_at", "cell.category")
        .agg(F.count("*").alias("rows"), spread_of("cell.number").alias("spread"))
        .where(is_numeric | col("category").isNotNull())
        .select(
            _column_name([*columns.numeric, *columns.categorical]),
            "category",
            when(~is_numeric, col("rows")).alias("rows"),
            when(is_numeric, col("spread")).alias("spread"),
        )
    )


def _column_name(columns: Sequence[str]) -> Column:
    """Map the column position `_at` back to its name. Grouping uses the position, which is much cheaper to hash."""
    return constant_array(list(columns), "string")[col("_at")].alias("source_column")


def _to_double_or_zero(column: str) -> Column:
    return coalesce(col(column).try_cast("double"), lit(0.0))


def spread_of(column: str) -> Column:
    """Aggregate to the sample standard deviation. A constant column yields exactly 0, without rounding error."""
    return when(F.min(column) < F.max(column), stddev_samp(column)).otherwise(0.0)


def category_counts(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, `source_column` and `category`, covering all columns in a single aggregation."""
    cells = posexplode(array(*(col(column).cast("string") for column in columns)))
    return (
        df.select(*group_columns, cells.alias("_at", "category"))
        .where(col("category").isNotNull())
        .groupBy(*group_columns, "_at", "category")
        .agg(F.count("*").alias("rows"))
        .select(*group_columns, _column_name(columns), "category", "rows")
    )


class Preparation:
    """Fitted preprocessor that encodes any DataFrame with the same feature columns into the same vector layout.

    The feature engineering `rules` are stored with the slots, so scoring derives the same features as training.
    """

    def __init__(
        self,
        slots: DataFrame,
        rules: FeatureRules = DEFAULT_FEATURE_RULES,
        inline: int = MAX_INLINE_SLOTS,
    ):
        self.slots = slots
        self.rules = rules
        entry = _slot_entry(col("slot"), safe_divide(lit(1.0), col("divisor")))
        self._table = SlotTable(slots.withColumn("entry", entry), inline)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: FeatureColumns | None = None,
        rules: FeatureRules = DEFAULT_FEATURE_RULES,
    ) -> "Preparation":
        """Fit on training data only, to avoid leakage from the test set."""
        return cls(materialize(fit_slots(train_df, columns)), rules)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        """Load a saved preparation from a directory."""
        rules_path = storage.require_path(
            spark, storage.join(directory, _RULES_PATH), "the fitted preparation"
        )
        slots = spark.read.schema(SLOT_SCHEMA).parquet(
            storage.join(directory, _SLOTS_PATH)
        )
        return cls(slots, FeatureRules(**storage.read_json(spark, rules_path)))

    @classmethod
    def find(cls, spark: SparkSession, directory: str) -> "Preparation | None":
        """Load a saved preparation from a directory, or return None if there is none."""
        return (
            cls.load(spark, directory)
            if storage.exists(spark, storage.join(directory, _RULES_PATH))
            else None
        )

    def save(self, directory: str) -> None:
        """Write the slots and rules to a directory, overwriting any existing preparation."""
        write_table(self.slots, directory, _SLOTS_PATH)
        storage.write_json(
            self.slots.sparkSession,
            storage.join(directory, _RULES_PATH),
            asdict(self.rules),
        )

    @property
    def source_columns(self) -> list[str]:
        """The feature columns, in slot order."""
        return [*self._table.numeric, *self._table.category_counts]

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self._table.numeric) + sum(self._table.category_counts.values())

    def with_indexes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_idx` for the given categorical columns. All unseen values map to the first unused index."""
        counts = {
            column: self._table.category_counts.get(column, 0) for column in columns
        }
        matched_df, matches = self._table.match(df, "category_index", counts)
        indexes = [
            coalesce(index, lit(counts[column])).alias(f"{column}_idx")
            for column, index in matches.items()
        ]
        return matched_df.select(*df.columns, *indexes)

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the scaled sparse vector `features`. Unseen categories are encoded as all zeros."""
        return structs_to_vectors(self.with_vector_parts(df))

    def with_vector_parts(self, df: DataFrame) -> DataFrame:
        """Like `with_vectors`, but `features` is the plain struct built by `sparse_vector_struct`."""
        matched_df, matches = self._table.match(
            add_codegen_barrier(df), "entry", self._table.category_counts
        )
        numeric_entries = (
            _slot_entry(
                lit(slot.slot),
                _to_double_or_zero(column) / slot.divisor if slot.divisor else lit(0.0),
            )
            for column, slot in self._table.numeric.items()
        )
        entries = array_compact("_entries")
        vector = sparse_vector_struct(self.width, entries["slot"], entries["value"])
        entries_df = add_column_with_pushdown_barrier(
            matched_df, "_entries", array(*numeric_entries, *matches.values())
        )
        return entries_df.select(*df.drop("features").columns, vector.alias("features"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw customer records, derive features and add vectors. Missing columns are treated as null."""
        return structs_to_vectors(self.prepare_parts(raw_df))

    def prepare_parts(self, raw_df: DataFrame) -> DataFrame:
        """Like `prepare`, but `features` is the plain struct built by `sparse_vector_struct`."""
        missing = [
            column
            for column in self.source_columns
            if column not in (*RAW_TYPES, *raw_df.columns)
        ]
        null_columns = {
            name: lit(None).cast("double" if name in self._table.numeric else "string")
            for name in missing
        }
        return self.with_vector_parts(
            build_scoring_features(raw_df.withColumns(null_columns), self.rules)
        )


def _slot_entry(slot: Column, value: Column) -> Column:
    return struct(slot.alias("slot"), value.alias("value"))
