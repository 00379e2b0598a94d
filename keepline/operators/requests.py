"""Parse JSON scoring requests, which may be partial or malformed, into complete subscriber records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    transform,
    trim,
    when,
    xxhash64,
)

from keepline.functions.parsing import finite_or_null
from keepline.functions.times import truncate_to_day
from keepline.operators.layout import add_column_with_pushdown_barrier
from keepline.schema import CLEAN_TYPES, SOURCE_NAMES, SUBSCRIBER_COLUMNS, TARGET_COLUMN

REQUEST_COLUMNS = tuple(
    column for column in SUBSCRIBER_COLUMNS if column != TARGET_COLUMN
)
REQUIRED_COLUMNS = ("customer_id", "tenure", "monthly_charges")

# Defaults for fields missing from a request. Optional string fields not listed here default to 'No'.
DEFAULTS = {
    "gender": "Male",
    "senior_citizen": 0,
    "phone_service": "Yes",
    "internet_service": "DSL",
    "contract": "Month-to-month",
    "paperless_billing": "Yes",
    "payment_method": "Electronic check",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_request_body(requests: DataFrame) -> DataFrame:
    """Add `given`, a struct of the known fields as variants, or null unless the body is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in a
    two-element array whose second element is a sentinel holding the body's hash, which the body cannot spoof.
    """
    body_hash = xxhash64("body")
    fields_ddl = ", ".join(
        f"{SOURCE_NAMES[column]}: variant" for column in REQUEST_COLUMNS
    )
    wrapped_body = concat(
        lit("["), "body", lit(',{"_seal":'), body_hash.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_body,
        f"array<struct<{fields_ddl}, _seal: variant>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (array_size("_pair") == 2) & (
        get("_pair", 1)["_seal"].try_cast("bigint") == body_hash
    )
    return add_column_with_pushdown_barrier(requests, "_pair", parsed).withColumn(
        "given", when(is_valid, get("_pair", 0))
    )


def _cast_json_value(value: Column, sql_type: str) -> Column:
    """Cast a JSON value to `sql_type`, returning null if it is empty or has the wrong JSON type."""
    json_type = schema_of_variant(value)
    if sql_type == "string":
        return when(
            json_type == "STRING", nullif(trim(value.try_cast("string")), lit(""))
        )
    if sql_type == "int":
        return when(json_type == "BIGINT", value.try_cast("int"))
    return when(
        json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite_or_null(value.try_cast("double")),
    )


def complete_requests(
    requests: DataFrame, passthrough_columns: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Parse each request, fill in defaults and add an `error` message, which is null for valid requests."""
    values = {name: col("given")[SOURCE_NAMES[name]] for name in REQUEST_COLUMNS}
    # Cast all string fields in one transform rather than one expression each, to keep the generated code small.
    string_columns = [name for name in REQUEST_COLUMNS if CLEAN_TYPES[name] == "string"]
    string_values = transform(
        array(*map(values.get, string_columns)),
        lambda value: _cast_json_value(value, "string"),
    )

    def extract_field(name: str) -> Column:
        if name in string_columns:
            return get("_texts", string_columns.index(name))
        return _cast_json_value(values[name], CLEAN_TYPES[name])

    parse_error = when(col("given").isNull(), "the body is not one JSON object").alias(
        "error"
    )
    parsed_df = (
        _parse_request_body(requests)
        .withColumn("_texts", string_values)
        .select(
            *passthrough_columns,
            parse_error,
            *(extract_field(name).alias(name) for name in REQUEST_COLUMNS),
        )
    )
    field_errors = [
        when(col(name).isNull(), f"{SOURCE_NAMES[name]} is missing or invalid")
        for name in REQUIRED_COLUMNS
    ]
    fallbacks = {
        name: lit(DEFAULTS.get(name, "No"))
        for name in REQUEST_COLUMNS
        if name not in REQUIRED_COLUMNS
    }
    fallbacks["total_charges"] = col("tenure") * col("monthly_charges")
    filled_df = parsed_df.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )
    return filled_df.withColumn("error", coalesce("error", *field_errors))


def summarize_daily_requests(requests: DataFrame) -> DataFrame:
    """Count deduplicated requests per day and `error` (null if valid), with their share of the daily total."""
    day_total = F.sum(count("*")).over(Window.partitionBy("request_date"))
    return (
        complete_requests(requests, ("request_id", "received_at"))
        .select(
            "request_id", truncate_to_day("received_at").alias("request_date"), "error"
        )
        .distinct()
        .groupBy("request_date", "error")
        .agg(
            count("*").alias("request_count"),
            (count("*") / day_total).alias("day_share"),
        )
    )
