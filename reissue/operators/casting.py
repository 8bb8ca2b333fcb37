"""Strict casting of raw rows: each row is either fully cast or quarantined with the names of its malformed columns.

The ``_sql`` functions return SQL expressions shared by the DataFrame operators and the published views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reissue.functions.formats import cast_sql, is_malformed_sql
from reissue.registry import Field, Report


def cast_valid_rows(df: DataFrame, report: Report, strict: bool = False) -> DataFrame:
    """Return valid rows cast and renamed to the staged schema. With ``strict``, a malformed row fails the query."""
    return df.filter(is_castable_sql(report, strict)).selectExpr(
        *typed_columns_sql(report)
    )


def get_malformed_rows(df: DataFrame, report: Report) -> DataFrame:
    """Return the raw rows rejected by ``cast_valid_rows``, with their ``malformed_columns``."""
    return df.filter(f"NOT {is_castable_sql(report)}").selectExpr(
        "*", malformed_columns_sql(report)
    )


def is_castable_sql(report: Report, strict: bool = False) -> str:
    """Build a predicate that checks all of a row's values can be cast. With ``strict``, a malformed value raises.

    Spark must not push this predicate down to superseded rows. It is therefore a single CASE expression, which
    cannot be split, and the error message uses the nondeterministic ``spark_partition_id`` to block pushdown.
    """

    def build_rejection_sql(field: Field) -> str:
        format_args = f"'{report.model}: malformed {field.name}: %s (in partition %d)', {field.name}, spark_partition_id()"
        return f"raise_error(format_string({format_args}))" if strict else "false"

    branches = (
        f"WHEN {_is_field_malformed_sql(report, field)} THEN {build_rejection_sql(field)}"
        for field in report.typed_fields
    )
    return f"CASE {' '.join(branches)} ELSE true END"


def typed_columns_sql(report: Report) -> list[str]:
    """Build the select list for the report's staged model. Rows must already be validated as castable."""
    cast_exprs = {
        field.name: cast_sql(_field_text_sql(report, field), field.format)
        for field in report.fields
    }
    return [
        f"{cast_exprs.get(name, name)} AS {staged_name}"
        for name, staged_name in report.staged_names.items()
    ]


def malformed_columns_sql(report: Report) -> str:
    name_exprs = (
        f"if({_is_field_malformed_sql(report, field)}, '{field.name}', NULL)"
        for field in report.typed_fields
    )
    return f"array_compact(array({', '.join(name_exprs)})) AS malformed_columns"


def _is_field_malformed_sql(report: Report, field: Field) -> str:
    return f"{_field_text_sql(report, field)} IS NOT NULL AND {is_malformed_sql(field.name, field.format)}"


def _field_text_sql(report: Report, field: Field) -> str:
    return (
        f"if({field.name} = '', NULL, {field.name})"
        if report.empty_is_null
        else field.name
    )
