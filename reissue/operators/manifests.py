"""Build manifests from landing file names and lake object keys, and identify unloaded batches.

These functions use only file listings, so an incremental load opens only new files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.functions.formats import as_day
from reissue.functions.sql import literal
from reissue.functions.times import parse_run_ts
from reissue.registry import (
    REFERRAL_REPORTS,
    VIDEO_REPORTS,
    ReferralReport,
    VideoReport,
)

_FILE_NAME_PATTERN = (
    r"^([0-9]{1,9})-([^-]*-[^-]*)-([0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9})\.csv\z"
)
_RUN_FOLDER_PATTERN = r"^(.+)/run_ts=([^/]+)\z"
_OBJECT_KEY_PATTERN = r"^(.+)/run_ts=([^/]+)/[^/]+\.parquet\z"


def build_landing_manifest(
    files: DataFrame, reports: Sequence[ReferralReport] = REFERRAL_REPORTS
) -> DataFrame:
    """Parse and route each ``file_name`` of the form ``2024-Fee-Orders-2025-09-02.csv``.

    A usable name gets its ``report_name``, ``target_table``, ``data_year`` and ``refresh_date``. Any other gets the
    first ``reject_reason`` that applies.
    """
    file_name = F.col("file_name")
    data_year, report_name, *date_parts = (
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in range(1, 6)
    )
    padded_date = F.format_string(
        "%04d-%02d-%02d", *(part.try_cast("int") for part in date_parts)
    )
    parsed_cols = {
        "report_name": report_name,
        "target_table": _lookup_route(
            report_name, {report.name: report.history for report in reports}
        ),
        "data_year": data_year.try_cast("int"),
        "refresh_date": as_day("padded_date"),
    }
    reject_reason = (
        F.when(~file_name.endswith(".csv"), "suffix")
        .when(F.size(F.split(file_name, "-")) != 6, "piece_count")
        .when(~file_name.rlike(_FILE_NAME_PATTERN), "not_integer")
        .when(F.isnull("target_table"), "unknown_report")
        .when(F.isnull("refresh_date"), "invalid_date")
    )
    validated_cols = (
        F.when(F.isnull("reject_reason"), F.col(column)).alias(column)
        for column in parsed_cols
    )
    return (
        files.withColumn("padded_date", padded_date)
        .withColumns(parsed_cols)
        .withColumn("reject_reason", reject_reason)
        .select(*files.columns, "reject_reason", *validated_cols)
    )


def build_valid_landing_manifest(
    files: DataFrame, reports: Sequence[ReferralReport] = REFERRAL_REPORTS
) -> DataFrame:
    """Build the landing manifest for files with valid names."""
    return (
        build_landing_manifest(files, reports)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )


def build_lake_manifest(
    objects: DataFrame, reports: Sequence[VideoReport] = VIDEO_REPORTS
) -> DataFrame:
    """Return the reports' data objects, with ``report_name``, ``target_table``, ``run_ts`` and ``s3_run_ts``.

    ``run_ts`` is the raw string from the object key, and ``s3_run_ts`` is the parsed timestamp, or null if invalid.
    Marker files, other sources and reports that only share a name prefix are excluded.
    """
    return _with_run_metadata(objects, "object_key", _OBJECT_KEY_PATTERN, reports)


def build_run_manifest(
    folders: DataFrame, reports: Sequence[VideoReport] = VIDEO_REPORTS
) -> DataFrame:
    """Like ``build_lake_manifest``, but with one row per ``run_folder`` instead of per object."""
    return _with_run_metadata(folders, "run_folder", _RUN_FOLDER_PATTERN, reports)


def filter_by_report(
    manifest: DataFrame, report: ReferralReport | VideoReport
) -> DataFrame:
    """Return the rows whose ``report_name`` matches the report."""
    return manifest.filter(F.col("report_name") == report.name)


def filter_unloaded(
    manifest: DataFrame, ledger: DataFrame, batch_column: str
) -> DataFrame:
    """Return the manifest rows whose batch is not in the load ledger for their ``target_table``.

    This uses an anti join rather than a high-water mark, so late-arriving batches are still loaded. Rows with a null
    target table or batch cannot be loaded and are excluded.
    """
    join_keys = ["target_table", batch_column]
    return manifest.dropna(subset=join_keys).join(ledger, join_keys, "left_anti")


def _with_run_metadata(
    listing: DataFrame, column: str, pattern: str, reports: Sequence[VideoReport]
) -> DataFrame:
    folder, run_ts = (F.regexp_extract(column, pattern, group) for group in (1, 2))
    return listing.select(
        "*",
        _lookup_route(
            folder, {report.lake_folder: report.name for report in reports}
        ).alias("report_name"),
        _lookup_route(
            folder, {report.lake_folder: report.history for report in reports}
        ).alias("target_table"),
        run_ts.alias("run_ts"),
        parse_run_ts(run_ts).alias("s3_run_ts"),
    ).filter("report_name IS NOT NULL")


def _lookup_route(key: Column, routes: Mapping[str, str]) -> Column:
    map_args = ", ".join(map(literal, chain.from_iterable(routes.items())))
    return F.try_element_at(
        F.expr(f"CAST(map({map_args}) AS map<string, string>)"), key
    )
