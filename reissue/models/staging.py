"""Staged models: the current version of each report, cast to its target types.

Casting happens after the current records are selected. Malformed values in superseded records therefore have no
effect, and a malformed current record is quarantined without falling back to an older version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reissue.operators import casting, versions
from reissue.registry import Format, Report, VideoReport


def get_current_records(history: DataFrame, report: Report) -> DataFrame:
    """Return the raw history records that have not been superseded by a later version."""
    if isinstance(report, VideoReport):
        return versions.get_latest_rows(history, report)
    return versions.get_latest_export_rows(history)


def staged(history: DataFrame, report: Report, strict: bool = False) -> DataFrame:
    """Build the report's staged model. Malformed current records are excluded, or fail the query if ``strict``."""
    return casting.cast_valid_rows(get_current_records(history, report), report, strict)


def get_quarantined_records(history: DataFrame, report: Report) -> DataFrame:
    """Return the current records excluded from the staged model, with their ``malformed_columns``."""
    return casting.get_malformed_rows(get_current_records(history, report), report)


def publish(
    spark: SparkSession,
    report: Report,
    history_table: str,
    view_name: str,
    strict: bool = False,
) -> DataFrame:
    """Publish the staged model as a view over ``history_table`` and return it.

    The view is stored as SQL, so every query reads the current state of the history table.
    """
    return publish_typed_views(
        spark,
        report,
        f"({current_records_sql(report, history_table)})",
        view_name,
        strict,
    )


def publish_typed_views(
    spark: SparkSession,
    report: Report,
    relation: str,
    view_name: str,
    strict: bool = False,
) -> DataFrame:
    """Publish ``relation`` as the typed view ``view_name`` and the view ``view_name + "_quarantine"``.

    The views are temporary unless the name is qualified with a namespace.
    """
    create_clause = (
        "CREATE OR REPLACE VIEW"
        if "." in view_name
        else "CREATE OR REPLACE TEMPORARY VIEW"
    )
    spark.sql(f"""
        {create_clause} {view_name} AS
        SELECT {", ".join(casting.typed_columns_sql(report))}
        FROM {relation}
        WHERE {casting.is_castable_sql(report, strict)}
    """)
    spark.sql(f"""
        {create_clause} {view_name}_quarantine AS
        SELECT {", ".join(report.columns)}, {casting.malformed_columns_sql(report)}
        FROM {relation}
        WHERE NOT {casting.is_castable_sql(report)}
    """)
    return spark.table(view_name)


def current_records_sql(report: Report, history_table: str) -> str:
    """Return the SQL equivalent of ``get_current_records`` over ``history_table``."""
    if isinstance(report, VideoReport):
        # Rows enter the shuffle sorted by key. They compress better when date columns sort last, keeping each time
        # series contiguous, and when columns with repeated values are adjacent.
        date_cols = [
            field.name for field in report.fields if field.format is Format.DAY
        ]
        key_cols = sorted(report.key, key=lambda name: name in date_cols)
        select_list = ", ".join([*report.lineage, *key_cols, *report.metrics])
        row_number = versions.row_number_sql(
            key_cols, versions.latest_row_order_sql(report)
        )
        return f"SELECT * FROM (SELECT {select_list}, {row_number} AS place FROM {history_table}) WHERE place = 1"
    # The collected list has one entry per data year, regardless of history size. The refresh_date lower bound is
    # logically redundant, but is pushed down to the scan and skips most superseded files.
    row_number = versions.row_number_sql(
        [versions.DATA_YEAR_SQL], versions.LATEST_FILE_ORDER
    )
    return f"""
        WITH history AS (SELECT * FROM {history_table}),
        files AS (SELECT DISTINCT source_csv, refresh_date FROM history),
        newest AS (SELECT * FROM (SELECT *, {row_number} AS place FROM files) WHERE place = 1)
        SELECT * FROM history
        WHERE refresh_date >= (SELECT min(refresh_date) FROM newest)
            AND array_contains(
                (SELECT collect_list((source_csv, refresh_date)) FROM newest), (source_csv, refresh_date)
            )
    """
