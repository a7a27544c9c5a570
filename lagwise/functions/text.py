"""Column expressions for parsing numbers from strings and serializing values as CSV and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    replace,
    size,
    transform,
    trim,
    when,
)

from lagwise.functions.columns import finite_or_null

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim_and_nullify_missing(field: Column) -> Column:
    """Trim surrounding spaces and convert missing-value tokens to null."""
    text = trim(field)
    return when(~text.isin(*MISSING_TOKENS), text)


def is_integer_text(text: Column) -> Column:
    return text.rlike(_INTEGER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with an optional sign and exponent, returning null for invalid input."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_ball(text: Column) -> Column:
    """Parse a ball number of one to nine digits, returning null for invalid input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def csv_line(fields: Column) -> Column:
    """Format a string array as a CSV record, writing nulls as empty fields and quoting only where needed."""

    def escape_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

    return array_join(transform(fields, escape_field), ",", "")


def build_name_value_map(names: Column, values: Column) -> Column:
    """Map names to values. If any name is duplicated, suffix every key with ``#position`` so no value is lost."""
    suffixed_names = transform(
        names, lambda name, index: concat_ws("#", name, index + 1)
    )
    unique_names = when(size(array_distinct(names)) == size(names), names).otherwise(
        suffixed_names
    )
    return map_from_arrays(unique_names, values)
