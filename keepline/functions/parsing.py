"""Strict parsers for numbers and CSV fields in string columns. Malformed input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# All quantifiers are possessive, so matching takes linear time and constant stack space on long strings.
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits, returning null if the value overflows `sql_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount from a billing system, ignoring any whitespace (e.g. '1 204.15')."""
    stripped = regexp_substr(regexp_replace(text, r"\s+", ""), lit(_DECIMAL_PATTERN))
    number = (
        when(text.rlike(_DECIMAL_PATTERN), text).otherwise(stripped).try_cast("double")
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only ASCII whitespace."""
    return text.rlike(r"\A\s*+\z")


def quotes_are_closed(line: Column) -> Column:
    """Check whether every quoted CSV field has a closing quote."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields. All quoted fields must be closed.

    `from_csv` needs the field count in advance and does not report how many fields it found.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}"\z'), unquoted).otherwise(
        field
    )
