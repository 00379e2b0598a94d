"""Parse lines of CSV exports into typed subscriber records, using each file's own header.

Spark's CSV reader applies one column order to all files and cannot report which line it dropped.
These functions take rows of file_name, line_no and line_text, and join each line to its file's header,
so a file of any size is parsed in parallel.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    replace,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import AtomicType

from keepline.functions.parsing import (
    ASCII_WHITE_SPACE,
    split_csv_line,
    parse_decimal,
    parse_integer,
    quotes_are_closed,
)
from keepline.operators.cleaning import LINEAGE_COLUMNS, clean_records
from keepline.operators.joins import join_lookup
from keepline.operators.layout import (
    add_column_with_pushdown_barrier,
    add_codegen_barrier,
    repartition_small_input,
)
from keepline.schema import (
    BATCH_TYPES,
    ID_COLUMN,
    RAW_TYPES,
    SUBSCRIBER_COLUMNS,
    TARGET_COLUMN,
)
from keepline.sources.scratch import materialize

LINE_KEY = ("file_name", "line_no")

# Column types from narrowest to widest; any value that fits one type also fits the next.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _normalize_header(name: Column) -> Column:
    return lower(replace(name, lit("_")))


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Rename and cast an external table's subscriber columns and row keys to match the batch schema.

    Names are matched like CSV headers, ignoring case and underscores. Values that cannot be cast become null.
    Extra columns of atomic types are appended with snake_case names.
    """
    columns_by_key = {column.replace("_", "").lower(): column for column in df.columns}
    source_columns = {
        column: columns_by_key.get(column.replace("_", "")) for column in BATCH_TYPES
    }
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return df.select(
        *(
            col(source).try_cast(BATCH_TYPES[column]).alias(column)
            for column, source in source_columns.items()
            if source
        ),
        *(
            col(f"`{names[0]}`").alias(column)
            for column, names in _get_extra_column_names(atomic_columns).items()
        ),
    )


def _get_extra_column_names(names: Iterable[str]) -> dict[str, list[str]]:
    """Map snake_case names to their source names, excluding subscriber, lineage and unnamed columns."""
    known_keys = {
        column.replace("_", "")
        for column in (*SUBSCRIBER_COLUMNS, *LINEAGE_COLUMNS, "")
    }
    source_names = defaultdict(list)
    for name in names:
        column = re.sub(r"\W+|(?<=[a-z0-9])(?=[A-Z])", "_", name).strip("_").lower()
        if column.replace("_", "") not in known_keys:
            source_names[column].append(name)
    return source_names


def add_extra_columns(
    records_df: DataFrame, lines_df: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    """Add the files' extra columns (all, or those in `include`) to accepted records, each cast to its narrowest type."""
    headers_df = parse_file_headers(lines_df).select("file_name", "names")
    source_names = _get_extra_column_names(
        sorted(
            name for (name,) in headers_df.select(explode("names")).distinct().collect()
        )
    )
    raw_values = []
    for column, names in source_names.items():
        if include is None or column in include:
            position = array_max(
                array(*(array_position("names", name) for name in names))
            ).cast("int")
            raw_values.append(
                nullif(trim(get("fields", position - 1)), lit("")).alias(column)
            )
    if not raw_values:
        return records_df
    extra_df = join_lookup(_split_lines(lines_df), headers_df, ["file_name"]).select(
        *LINE_KEY, *raw_values
    )
    joined_df = materialize(records_df.join(extra_df, list(LINE_KEY)))
    extra_columns = extra_df.columns[len(LINE_KEY) :]
    type_indices = joined_df.agg(
        *(F.max(_narrowest_type_index(col(column))) for column in extra_columns)
    ).first()
    dtypes = (INFERRED_TYPES[-1 if index is None else index] for index in type_indices)
    return joined_df.withColumns(
        {
            column: col(column).try_cast(dtype)
            for column, dtype in zip(extra_columns, dtypes)
        }
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index of the first type in `INFERRED_TYPES` that fits the string, or null for null input."""
    return (
        when(parse_integer(value, "int").isNotNull(), 0)
        .when(parse_integer(value, "bigint").isNotNull(), 1)
        .when(parse_decimal(btrim(value, lit(ASCII_WHITE_SPACE))).isNotNull(), 2)
        .when(value.isNotNull(), 3)
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line, column names and subscriber column positions (1-based, 0 if missing)."""
    headers_df = lines_df.where(col("line_no") == 1).select(
        "file_name",
        col("line_text").alias("header_text"),
        split_csv_line(col("line_text")).alias("names"),
    )
    positions = [
        array_position("keys", column.replace("_", "")).cast("int")
        for column in SUBSCRIBER_COLUMNS
    ]
    return (
        headers_df.withColumn("keys", transform("names", _normalize_header))
        .withColumn("positions", array(*positions))
        .drop("keys")
    )


def _column_position(column: str) -> Column:
    return col("positions")[SUBSCRIBER_COLUMNS.index(column)]


def get_header_columns(lines_df: DataFrame) -> list[str]:
    """Return the subscriber columns present in at least one file."""
    max_positions = (
        parse_file_headers(lines_df)
        .agg(*(F.max(_column_position(column)) for column in SUBSCRIBER_COLUMNS))
        .first()
    )
    return [
        column
        for column, position in zip(SUBSCRIBER_COLUMNS, max_positions)
        if position
    ]


def _split_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line into `fields`, and set `reason` for lines that are not well-formed records."""
    headers_df = parse_file_headers(lines_df).select(
        "file_name", "header_text", "positions", size("names").alias("width")
    )
    line_text = col("line_text")
    reason = (
        when(col("line_no") == 1, "header")
        .when(line_text == "", "empty_line")
        .when(line_text == col("header_text"), "repeated_header")
        .when(col("header_text").isNull(), "no_header")
        .when(~quotes_are_closed(line_text), "open_quote")
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    split_df = add_column_with_pushdown_barrier(
        join_lookup(repartition_small_input(lines_df), headers_df, ["file_name"]),
        "fields",
        split_csv_line(line_text),
    )
    return split_df.withColumn("reason", reason)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line into typed values with a `status` of 'header', 'skipped', 'rejected' or 'accepted'.

    `reason` says why a line was not accepted.
    """
    raw_values = {
        column: nullif(get("fields", _column_position(column) - 1), lit(""))
        for column in SUBSCRIBER_COLUMNS
    }
    numeric_values = {
        column: (
            parse_integer(trim(column))
            if dtype == "int"
            else parse_decimal(trim(column))
        )
        for column, dtype in RAW_TYPES.items()
        if dtype != "string"
    }
    parse_errors = [
        when(
            col(name).isNotNull() & numeric_values[name].isNull(), f"unreadable_{name}"
        )
        for name in numeric_values
    ]
    reason = col("reason")
    status = (
        when(reason.isNull(), "accepted")
        .when(reason == "header", "header")
        .when(reason.isin("empty_line", "repeated_header"), "skipped")
        .otherwise("rejected")
    )
    return (
        add_column_with_pushdown_barrier(
            _split_lines(lines_df).withColumns(raw_values),
            "reason",
            coalesce(reason, *parse_errors),
        )
        .withColumns({**numeric_values, "status": status})
        .select(
            *LINE_KEY, *SUBSCRIBER_COLUMNS, "status", "reason", "line_text", "positions"
        )
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted subscriber records. Columns missing from a file are null."""
    return parsed_df.where(col("status") == "accepted").select(
        *LINE_KEY, *SUBSCRIBER_COLUMNS
    )


def summarize_line_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file, status and reason."""
    return parsed_df.groupBy("file_name", "status", "reason").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def clean_present_columns(parsed_df: DataFrame) -> DataFrame:
    """Clean the accepted records, leaving columns that are missing from their source file null."""
    records_df = parsed_df.where(col("status") == "accepted").select(
        *LINE_KEY, *SUBSCRIBER_COLUMNS, "positions"
    )
    masked_columns = [
        when(_column_position(column) > 0, col(column)).alias(column)
        for column in SUBSCRIBER_COLUMNS
    ]
    return add_codegen_barrier(
        clean_records(records_df).select(*LINE_KEY, *masked_columns)
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and the feature role, for each column of each file."""
    value = col("value")
    column_stats_df = (
        _split_lines(lines_df)
        .where(col("reason").isNull())
        .select("file_name", posexplode("fields").alias("index", "value"))
        .where(value != "")
        .groupBy("file_name", "index")
        .agg(
            count("*").alias("filled_values"),
            F.max(_narrowest_type_index(value)).alias("widest"),
        )
    )
    normalized_name = _normalize_header(col("column_name"))
    inferred_type = coalesce(get(lit(list(INFERRED_TYPES)), "widest"), lit("string"))
    feature_role = (
        when(normalized_name == _normalize_header(lit(ID_COLUMN)), "id")
        .when(normalized_name == TARGET_COLUMN, "target")
        .when(inferred_type == "string", "categorical")
        .otherwise("numeric")
    )
    return (
        parse_file_headers(lines_df)
        .select("file_name", posexplode("names").alias("index", "column_name"))
        .join(column_stats_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            "column_name",
            coalesce("filled_values", lit(0)).alias("filled_values"),
            inferred_type.alias("inferred_type"),
            feature_role.alias("feature_role"),
        )
    )
