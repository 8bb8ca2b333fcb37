"""Select the latest version of data that has been delivered more than once.

Sort orders are defined as SQL strings so that these DataFrame operators and the published views can share them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.operators.combine import filter_by_keys
from reissue.registry import VideoReport

DATA_YEAR_SQL = "substring_index(source_csv, '-', 1)"
LATEST_FILE_ORDER = "refresh_date DESC, source_csv"


def latest_row_order_sql(report: VideoReport) -> str:
    """Return the ORDER BY expression that sorts a key's rows from latest to oldest.

    Rows are sorted by run timestamp, with nulls treated as latest. Load timestamp and metric values break ties, so
    the result is deterministic regardless of read order.
    """
    return ", ".join(
        [
            "s3_run_ts DESC NULLS FIRST",
            "wh_loaded_at DESC",
            *(f"{name} DESC" for name in report.metrics),
        ]
    )


def row_number_sql(keys: Sequence[str], order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles one row per input task.
    """
    return (
        df.withColumn("_place", F.expr(row_number_sql(keys, order_by)))
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_rows(history: DataFrame, report: VideoReport) -> DataFrame:
    """Return the latest row for each key. Keys missing from later runs keep their older row."""
    return get_latest_per_key(history, report.key, latest_row_order_sql(report))


def deduplicate_within_runs(history: DataFrame, report: VideoReport) -> DataFrame:
    """Return the latest row for each key within each run, excluding rows with a null run timestamp."""
    return get_latest_per_key(
        history.filter("s3_run_ts IS NOT NULL"),
        [*report.key, "s3_run_ts"],
        latest_row_order_sql(report),
    )


def get_latest_export_files(history: DataFrame) -> DataFrame:
    """Return the ``source_csv`` and ``refresh_date`` of the latest export for each data year."""
    return get_latest_per_key(
        history.select("source_csv", "refresh_date").distinct(),
        [DATA_YEAR_SQL],
        LATEST_FILE_ORDER,
    )


def get_latest_export_rows(history: DataFrame) -> DataFrame:
    """Return all rows of each data year's latest export. Identical rows are separate sales and are not deduplicated.

    Only the file list is ranked, so the data rows are filtered without a shuffle.
    """
    return filter_by_keys(history, get_latest_export_files(history))
