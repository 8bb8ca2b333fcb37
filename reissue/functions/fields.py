"""Split lines in the retailer's CSV dialect and look up fields by column name.

The exports are unquoted: every comma is a delimiter, and quotes and backslashes are literal data. Spark's CSV
reader cannot tell an empty field from a missing one and skips blank lines, so lines are split here instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reissue.functions.sql import string_array_sql


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. An empty line yields an empty array."""
    return F.when(line == "", F.array()).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields in a line without splitting it."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line == "", 0).otherwise(comma_count + 1)


def field_at(line: Column, index: int) -> Column:
    """Extract the field at ``index`` without splitting the line. The index must be in range."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def find_field_positions(field_names: Sequence[str], header_column: str) -> Column:
    """Return the first index of each field name in the array column ``header_column``, or -1 if it is absent."""
    return F.transform(
        F.expr(string_array_sql(field_names)),
        lambda name: F.array_position(header_column, name).cast("int") - 1,
    )


def select_fields_by_position(
    columns: Sequence[str], fields_column: str, positions_column: str
) -> list[Column]:
    """Select the fields at the indexes from ``find_field_positions`` as ``columns``. Missing fields are null."""
    return [
        F.expr(f"get({fields_column}, {positions_column}[{index}]) AS {name}")
        for index, name in enumerate(columns)
    ]
