"""Plans for tables where each newer export overwrites its year's partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.functions.measures import total
from reissue.jobs import backfill
from reissue.jobs.exports import list_exports_by_arrival
from reissue.jobs.ingest_csv import preview_ingest
from reissue.jobs.newest_years import load_latest_exports
from reissue.jobs.replace_year import plan_replacement, preview_exports, replace_years
from reissue.operators.combine import union_all
from reissue.operators.manifests import build_landing_manifest
from reissue.operators.versions import get_latest_export_rows
from reissue.plans.sandbox import JOB_TIME, Sandbox
from reissue.quality import reconcile
from reissue.registry import (
    COMMISSIONS,
    DAILY_CLICKS,
    ORDERS,
    REFERRAL_REPORTS,
    ReferralReport,
)
from reissue.session import map_concurrently
from reissue.sources.drop import DropSource
from reissue.sources.snapshot import Snapshot
from reissue.warehouse import Version

BACKFILL_YEARS = (2023, 2024, 2025)
BACKFILL_REFRESH = date(2025, 9, 2)


def replace_year_commissions(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Apply the commission exports to an empty table in arrival order, and return the table."""
    return _build_year_replaced_table(Sandbox(spark, folder), COMMISSIONS, drop)


def replace_year_orders(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Apply the order exports to an empty table in arrival order, and return the table."""
    return _build_year_replaced_table(Sandbox(spark, folder), ORDERS, drop)


def replace_year_daily_clicks(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Apply the daily clicks exports to an empty table in arrival order, and return the table."""
    return _build_year_replaced_table(Sandbox(spark, folder), DAILY_CLICKS, drop)


def replace_year_log(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Dry-run all exports against empty tables in arrival order, and return each export's deletes and inserts."""
    drop = drop or Snapshot(spark, folder).drop()
    exports = list_exports_by_arrival(drop)
    dry_runs = map_concurrently(
        lambda report: plan_replacement(
            spark, Version(), report, drop, exports[report]
        ),
        exports,
    )
    return union_all(dry_run.log for dry_run in dry_runs).drop("reason")


def replace_year_preview(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Preview what each export would delete from the current history rows and whether it would be accepted."""
    snapshot = Snapshot(spark, folder)
    manifest = build_landing_manifest((drop or snapshot.drop()).files())

    def preview_report(report: ReferralReport) -> DataFrame:
        return preview_exports(
            manifest, get_latest_export_rows(snapshot.history(report)), report
        )

    return union_all(map_concurrently(preview_report, REFERRAL_REPORTS))


def replace_year_guarded(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Load each year's latest export with no out-of-year rows, and summarise current, rejected and superseded files."""
    sandbox = Sandbox(spark, folder)
    warehouse, drop = sandbox.warehouse, drop or sandbox.snapshot.drop()
    exports = list_exports_by_arrival(drop)

    def load_report(report: ReferralReport) -> DataFrame:
        return load_latest_exports(warehouse, report, drop, exports[report], JOB_TIME)

    file_statuses = union_all(map_concurrently(load_report, REFERRAL_REPORTS))
    row_counts = union_all(
        warehouse.current(report).sizes() for report in REFERRAL_REPORTS
    )
    status = F.col("status")
    return (
        file_statuses.join(
            row_counts.selectExpr("source_csv AS file_name", "row_count"),
            "file_name",
            "left",
        )
        .groupBy("report_name", "data_year")
        .agg(
            F.max(F.when(status == "current", F.col("file_name"))).alias("source_csv"),
            F.max(F.when(status == "current", F.col("refresh_date"))).alias(
                "refresh_date"
            ),
            total("row_count").alias("num_rows"),
            F.count_if(status == "rejected").alias("files_rejected"),
            F.count_if(status == "superseded").alias("files_superseded"),
        )
    )


def backfill_years(
    spark: SparkSession,
    folder: str,
    drop: DropSource | None = None,
    years: Sequence[int] = BACKFILL_YEARS,
    refresh_date: date = BACKFILL_REFRESH,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Seed tables from the current history rows, backfill ``years`` from one refresh, and summarise before and after."""
    sandbox = Sandbox(spark, folder)
    histories = sandbox.snapshot.histories(*REFERRAL_REPORTS)
    map_concurrently(
        lambda report: backfill.seed_from_history(
            sandbox.warehouse, report, histories[report]
        ),
        histories,
    )
    return backfill.backfill_years(
        drop or sandbox.snapshot.drop(), sandbox.warehouse, years, refresh_date, now
    ).summary


def reconcile_load_paths(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Reconcile the current rows that the append-only and year-replacement loads produce from the drop folder."""
    snapshot = Snapshot(spark, folder)
    drop = drop or snapshot.drop()
    manifest = build_landing_manifest(drop.files())
    exports = list_exports_by_arrival(drop)

    def reconcile_report(report: ReferralReport) -> DataFrame:
        appended_df = preview_ingest(drop, manifest, snapshot.history(report), report)
        replacement = plan_replacement(spark, Version(), report, drop, exports[report])
        return reconcile.load_paths(
            appended_df, replacement.contents.rows(replacement.incoming), report
        )

    return union_all(map_concurrently(reconcile_report, REFERRAL_REPORTS))


def _build_year_replaced_table(
    sandbox: Sandbox, report: ReferralReport, drop: DropSource | None
) -> DataFrame:
    drop = drop or sandbox.snapshot.drop()
    replace_years(
        sandbox.warehouse, report, drop, list_exports_by_arrival(drop)[report], JOB_TIME
    )
    return sandbox.warehouse.current(report).read()
