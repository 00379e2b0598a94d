"""Data quality reports. Each report checks all of its columns in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from keepline.functions.hashing import row_fingerprint
from keepline.functions.parsing import is_blank, parse_amount
from keepline.operators.cleaning import (
    UNKNOWN,
    clean_export,
    fill_missing,
    is_missing,
    trim_text,
)
from keepline.operators.joins import join_lookup
from keepline.operators.layout import add_codegen_barrier
from keepline.schema import ID_COLUMN, TARGET_COLUMN

# Reciprocal of the relative rank error of approximate quantiles; ten times tighter than the guaranteed 0.001.
QUANTILE_ACCURACY = 10_000

VALIDATED_COLUMNS = (TARGET_COLUMN, "monthly_charges", "tenure")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values and blank strings per column, omitting columns that have none."""
    column_stats = df.agg(missing_counts_by_column(df).alias("columns")).select(
        inline("columns")
    )
    return column_stats.where((col("missing_count") > 0) | (col("blank_count") > 0))


def missing_counts_by_column(df: DataFrame) -> Column:
    """Aggregate to an array of the counts reported by `count_missing_values`, with one struct for every column."""

    def build_column_stats(field: StructField) -> Column:
        blank = (
            is_blank(col(field.name))
            if isinstance(field.dataType, StringType)
            else lit(False)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count_if(is_missing(field)).alias("missing_count"),
            count_if(blank).alias("blank_count"),
            try_divide(100.0 * count_if(is_missing(field)), count("*")).alias(
                "missing_pct"
            ),
        )

    return array(*map(build_column_stats, df.schema))


def compute_value_distribution(df: DataFrame, column: str = TARGET_COLUMN) -> DataFrame:
    """Return the row count and share for each distinct value of a column, including null."""
    counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "row_share", col("row_count") / counts.select(F.sum("row_count")).scalar()
    )


def require_target(columns: list[str]) -> None:
    """Raise ValueError if the target column is missing."""
    if TARGET_COLUMN not in columns:
        raise ValueError(
            f"The target column '{TARGET_COLUMN}' is absent; found {', '.join(columns) or 'no known column'}"
        )


def validate(cleaned_df: DataFrame) -> DataFrame:
    """Return one row of sanity checks. Invalid values are reported, not raised; checks on missing columns are null."""
    require_target(cleaned_df.columns)

    def if_present(column: str, check: Column, sql_type: str) -> Column:
        return check if column in cleaned_df.columns else lit(None).cast(sql_type)

    return cleaned_df.agg(
        count("*").alias("row_count"),
        sort_array(collect_set(TARGET_COLUMN)).alias("target_values"),
        (count("*") - count_if(col(TARGET_COLUMN).isin("Yes", "No"))).alias(
            "unlabelled_rows"
        ),
        if_present(
            "monthly_charges", count_if(col("monthly_charges") < 0), "bigint"
        ).alias("negative_charge_rows"),
        if_present("tenure", F.min("tenure"), "int").alias("min_tenure"),
        if_present("tenure", F.max("tenure"), "int").alias("max_tenure"),
    )


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count distinct rows in the raw data, after filling missing values, and after also trimming strings.

    Only row fingerprints are shuffled. Each aggregation rolls up the groups and counts of the previous one.
    """
    columns = raw_df.columns
    raw_hashes = row_fingerprint([*columns, *map(isnull, columns)], "_delivered")
    filled_hashes = row_fingerprint(columns, "_filled")
    trimmed_hashes = row_fingerprint(columns, "_trimmed")
    group_counts = (
        trim_text(
            fill_missing(
                add_codegen_barrier(raw_df.withColumns(raw_hashes))
            ).withColumns(filled_hashes)
        )
        .withColumns(trimmed_hashes)
        .groupBy(*trimmed_hashes, *filled_hashes, *raw_hashes)
        .agg(count("*").alias("raw"))
        .groupBy(*trimmed_hashes, *filled_hashes)
        .agg(F.sum("raw").alias("raw"), count("*").alias("distinct"))
        .groupBy(*trimmed_hashes)
        .agg(
            F.sum("raw").alias("raw"),
            F.sum("distinct").alias("distinct"),
            count("*").alias("cleaned"),
        )
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return group_counts.agg(
        sum_or_zero("raw").alias("raw_rows"),
        sum_or_zero("distinct").alias("distinct_raw_rows"),
        sum_or_zero("cleaned").alias("cleaned_rows"),
        (sum_or_zero("raw") - sum_or_zero("cleaned")).alias("removed_rows"),
        count("*").alias("distinct_trimmed_rows"),
    )


def find_conflicting_records(raw_df: DataFrame) -> DataFrame:
    """Find known customer IDs with multiple distinct records after cleaning, and list the columns that differ.

    Most customers appear once, so IDs are counted first and only rows with a duplicate ID are cleaned.
    Differences are detected by comparing each column's min and max, which avoids collecting a customer's values.
    """
    identified_df = raw_df.withColumn("_id", trim(ID_COLUMN)).where(
        col("_id") != UNKNOWN
    )
    duplicate_ids = (
        identified_df.groupBy("_id").count().where(col("count") > 1).select("_id")
    )
    diff_exprs = [
        when(F.min(column) != F.max(column), column)
        for column in sorted(set(raw_df.columns) - {ID_COLUMN})
    ]
    return (
        clean_export(
            join_lookup(identified_df, duplicate_ids, ["_id"], "left_semi").select(
                *raw_df.columns
            )
        )
        .groupBy(*raw_df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(ID_COLUMN)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            array_compact(array(*diff_exprs)).alias("differing_columns"),
            (
                bool_or(col(TARGET_COLUMN) == "Yes")
                & bool_or(col(TARGET_COLUMN) == "No")
            ).alias("label_conflict"),
        )
        .where(col("version_count") > 1)
    )


def approximate_median(raw_df: DataFrame, column: str = "total_charges") -> DataFrame:
    """Estimate the median of the parseable amounts in a string column using a mergeable sketch."""
    return raw_df.select(parse_amount(col(column)).alias("amount")).agg(
        count("amount").alias("value_count"),
        (count("*") - count("amount")).alias("skipped_count"),
        percentile_approx("amount", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )
