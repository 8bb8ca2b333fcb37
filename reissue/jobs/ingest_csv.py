"""Append new CSV exports to the referral history tables.

Files are identified by name only: new content under a loaded name is ignored, and loaded content under a new name is
loaded again. Rejected files are not recorded in the history table, so the next load retries them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.times import timestamp
from reissue.jobs.audit import audit_row_counts
from reissue.jobs.ledger import build_load_ledger
from reissue.operators import csv_lines, manifests
from reissue.operators.combine import filter_by_keys, union_all
from reissue.operators.versions import get_latest_export_files
from reissue.registry import REFERRAL_REPORTS, ReferralReport
from reissue.session import map_concurrently, materialize, create_local_frame
from reissue.sources.drop import DropSource, collect_file_names
from reissue.warehouse import Partition, Table, Warehouse, retry_on_conflict

log = logging.getLogger(__name__)

_FILE_STATUS_SCHEMA = "file_name string, status string, detail string"


def ingest_csv_reports(
    drop: DropSource,
    warehouse: Warehouse,
    loaded_at: datetime,
    reports: Sequence[ReferralReport] = REFERRAL_REPORTS,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Atomically load each new file in the drop source, restricted to ``files_df`` if given.

    Returns each file's ``target_table``, ``status``, ``rows_added``, current row count in the table (``table_rows``)
    and rejection ``detail``. The status is the first match among 'bad_name', 'already_loaded', 'no_header',
    'bad_encoding', 'bad_header', 'bad_line', 'empty' and 'loaded'.
    """
    listing_df = (drop.files() if files_df is None else files_df).select(
        "file_name", F.col("file_name").alias("source_csv")
    )
    manifest_df = manifests.build_landing_manifest(listing_df, reports)
    validation_results = validate_files(
        drop,
        manifests.filter_unloaded(
            manifest_df, build_load_ledger(warehouse, reports), "source_csv"
        ),
        reports,
    )
    load_results = map_concurrently(
        lambda report: _append_valid_files(
            warehouse, report, *validation_results[report], loaded_at
        ),
        reports,
    )

    skipped_status = F.when(F.isnull("reject_reason"), "already_loaded").otherwise(
        "bad_name"
    )
    return (
        manifest_df.join(
            create_local_frame(
                warehouse.spark, chain(*load_results), _FILE_STATUS_SCHEMA
            ),
            "file_name",
            "left",
        )
        .join(
            build_load_ledger(warehouse, reports),
            ["target_table", "source_csv"],
            "left",
        )
        .select(
            "file_name",
            "target_table",
            F.coalesce("status", skipped_status).alias("status"),
            F.when(F.col("status") == "loaded", F.col("table_rows")).alias(
                "rows_added"
            ),
            "table_rows",
            F.coalesce("detail", "reject_reason").alias("detail"),
        )
        .fillna(0)
    )


def validate_files(
    drop: DropSource, manifest_df: DataFrame, reports: Sequence[ReferralReport]
) -> dict[ReferralReport, tuple[DataFrame, DataFrame]]:
    """Validate a manifest's files in one scan. Returns each report's lines, and its files with a ``fault`` column."""
    files_df = materialize(
        manifest_df.filter(
            F.col("report_name").isin(*(report.name for report in reports))
        )
    )
    line_dfs = map_concurrently(
        lambda report: drop.lines(
            collect_file_names(manifests.filter_by_report(files_df, report))
        ),
        reports,
    )
    profiles_df = csv_lines.profile_files(
        union_all(line_dfs), drop.keeps_byte_order_mark
    )
    profiled_files_df = materialize(files_df.join(profiles_df, "file_name", "left"))
    return {
        report: (
            lines_df,
            csv_lines.validate_by_header(
                manifests.filter_by_report(profiled_files_df, report), report
            ),
        )
        for report, lines_df in zip(reports, line_dfs, strict=True)
    }


def preview_ingest(
    drop: DropSource,
    manifest_df: DataFrame,
    history_df: DataFrame,
    report: ReferralReport,
) -> DataFrame:
    """Return the rows that would be current after loading the manifest's files, without writing anything."""
    loaded_files_df = materialize(history_df.select(*report.batch_columns).distinct())
    new_files_df = manifest_df.withColumn("source_csv", F.col("file_name")).join(
        loaded_files_df, "source_csv", "left_anti"
    )
    lines_df, validation_df = validate_files(drop, new_files_df, [report])[report]
    valid_files_df = validation_df.filter("fault IS NULL")
    latest_files_df = materialize(
        get_latest_export_files(union_all([loaded_files_df, valid_files_df]))
    )
    incoming_df = csv_lines.parse_by_header(
        lines_df, filter_by_keys(valid_files_df, latest_files_df), report
    )
    return union_all([filter_by_keys(history_df, latest_files_df), incoming_df])


def _append_valid_files(
    warehouse: Warehouse,
    report: ReferralReport,
    lines_df: DataFrame,
    validation_df: DataFrame,
    loaded_at: datetime,
) -> list[tuple[str, str, str | None]]:
    """Append the valid files in one write, and return the name, status and detail of each file in ``validation_df``."""
    validation_rows = validation_df.select(
        "file_name", "data_lines", "fault", "detail"
    ).collect()
    history = warehouse.history(report)
    written_partitions = []
    if expected_counts := [
        (name, row_count) for name, row_count, error, _ in validation_rows if not error
    ]:
        parsed_df = csv_lines.parse_by_header(
            lines_df, validation_df.filter("fault IS NULL"), report
        )
        written_partitions = audit_row_counts(
            history.write(parsed_df.withColumn("wh_loaded_at", timestamp(loaded_at))),
            "source_csv",
            expected_counts,
        )
    published_files = _publish_new_files(history, written_partitions)
    for name, _, error, detail in validation_rows:
        if error:
            log.warning("Rejected %s: %s", name, detail or error)
    return [
        (
            name,
            error or ("loaded" if name in published_files else "already_loaded"),
            detail,
        )
        for name, _, error, detail in validation_rows
    ]


@retry_on_conflict
def _publish_new_files(
    history: Table, written_partitions: Sequence[Partition]
) -> set[str]:
    """Publish the written files that a concurrent load has not already added, and return their names."""
    version = history.version()
    loaded_files = {partition.key["source_csv"] for partition in version.stored}
    new_partitions = [
        partition
        for partition in written_partitions
        if partition.key["source_csv"] not in loaded_files
    ]
    history.publish(version, add=new_partitions)
    return {partition.key["source_csv"] for partition in new_partitions}
