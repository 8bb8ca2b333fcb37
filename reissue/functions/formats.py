r"""Strict casts from raw strings. Each returns null if the input does not match its format.

Spark's own casts are more lenient than the reports' formats (they read ``2023`` as a date and ignore tabs), so input
is validated against a regex first. Patterns end in ``\z`` because ``$`` would accept a trailing line break.

The rules are defined as SQL strings because the staged models are stored in the catalog as views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reissue.registry import Format

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PLAIN_AMOUNT_PATTERN = r"-?+[0-9]{1,7}+\.[0-9]++"

# Text that doesn't match is malformed. Text that does may still be out of range or an invalid date.
_FORMAT_PATTERNS = {
    Format.INTEGER: " *[+-]?[0-9]+ *",
    Format.AMOUNT: r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *",
    Format.DAY: _DATE_PATTERN,
    Format.EVENT_DATE: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}


def strict_cast_sql(expr: str, value_format: Format) -> str:
    return f"CASE WHEN {_full_match_sql(expr, _FORMAT_PATTERNS[value_format])} THEN {cast_sql(expr, value_format)} END"


def is_malformed_sql(expr: str, value_format: Format) -> str:
    """Build a predicate for whether a non-null string fails the strict cast. Common number formats take a fast path."""
    cast_is_null = f"{strict_cast_sql(expr, value_format)} IS NULL"
    if value_format is Format.INTEGER:
        # Failed casts are slow, so short-circuit on empty strings and decimals, which can fill a whole column.
        round_trips = f"CAST({cast_sql(expr, value_format)} AS string) <=> {expr}"
        return f"({expr} = '' OR contains({expr}, '.') OR NOT {round_trips}) AND {cast_is_null}"
    if value_format is Format.AMOUNT:
        return f"NOT {_full_match_sql(expr, _PLAIN_AMOUNT_PATTERN)} AND {cast_is_null}"
    return cast_is_null


def cast_sql(expr: str, value_format: Format) -> str:
    """Build the cast for a string that is already known to match its format's pattern."""
    if value_format is Format.TEXT:
        return expr
    if value_format is Format.AMOUNT:
        # Rounding 1e-999999999 digit by digit would stall a task, so values that clearly round to zero skip the cast.
        rounds_to_zero = f"(contains({expr}, 'e') OR contains({expr}, 'E')) AND abs(try_cast({expr} AS double)) < 1e-3"
        return f"if({rounds_to_zero}, CAST(0 AS decimal(10,2)), try_cast({expr} AS decimal(10,2)))"
    return f"try_cast({expr} AS {'int' if value_format is Format.INTEGER else 'date'})"


def as_integer(column: str) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces."""
    return F.expr(strict_cast_sql(column, Format.INTEGER))


def as_amount(column: str) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to fit decimal(10,2)."""
    return F.expr(strict_cast_sql(column, Format.AMOUNT))


def as_day(column: str) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return F.expr(strict_cast_sql(column, Format.DAY))


def as_event_date(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date."""
    return F.expr(strict_cast_sql(column, Format.EVENT_DATE))


def event_year(column: str) -> Column:
    """Extract the year from an event date."""
    return F.year(as_event_date(column))


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^{pattern}\z'"
