"""Parsers for ids, numbers, timestamps and CSV fields. Invalid input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, nullif, replace, when

# Accepted formats. Eighteen digits always fit in a bigint.
ID_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"

# Possessive quantifiers avoid recursion in Java's regex engine, so fields can be any length.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return text.rlike(rf"\A *{pattern} *\z")


def parse_decimal(text: Column) -> Column:
    """Parse an unsigned decimal as a double. Return null for signs, exponents and 'NaN'."""
    return when(matches_pattern(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds as a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    seconds = when(
        matches_pattern(text, EPOCH_SECONDS_PATTERN), text.try_cast("bigint")
    )
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '1' SECOND") * seconds
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
