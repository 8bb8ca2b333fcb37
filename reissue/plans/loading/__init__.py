"""Plans for append-only loads, from listing inputs to loading a source end to end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reissue.functions.measures import total
from reissue.functions.times import timestamp
from reissue.jobs import ingest_csv, refresh
from reissue.models import referral
from reissue.operators import manifests
from reissue.operators.combine import union_labelled
from reissue.plans.sandbox import JOB_TIME, Sandbox
from reissue.quality import loads
from reissue.registry import (
    COMMISSIONS,
    DAILY_CLICKS,
    DAILY_VIDEO,
    ORDERS,
    REFERRAL_REPORTS,
    REPORTS,
    VIDEO_REPORTS,
)
from reissue.session import map_concurrently
from reissue.sources.drop import DropSource
from reissue.sources.lake import Lake, ParquetLake
from reissue.sources.service import NO_WAIT_RETRY_POLICY, RecordedClient
from reissue.sources.snapshot import Snapshot


def provision_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a warehouse, restore the five history tables, provision it again, and return its inventory."""
    sandbox = Sandbox(spark, folder)
    warehouse = sandbox.warehouse
    warehouse.provision(reset=True)
    map_concurrently(
        lambda report: warehouse.history(report).append(
            sandbox.snapshot.history(report)
        ),
        REPORTS,
    )
    warehouse.provision()
    return warehouse.inventory()


def landing_manifest(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """List the drop folder's files with metadata parsed from their names, or a reject reason for invalid names."""
    return manifests.build_landing_manifest(
        (drop or Snapshot(spark, folder).drop()).files().select("file_name")
    )


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List the files and runs that the next load would attempt to ingest."""
    snapshot = Snapshot(spark, folder)
    return loads.get_pending_batches(
        snapshot.drop().files(), snapshot.lake().listing, snapshot.histories(*REPORTS)
    )


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List every loaded file and run with its size, load timestamps and whether it arrived late."""
    return loads.build_load_ledger(Snapshot(spark, folder).histories(*REPORTS))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and latest refresh per event year for each referral history table."""
    return loads.build_load_summary(
        Snapshot(spark, folder).histories(*REFERRAL_REPORTS)
    )


def ingest_csv_reports(
    spark: SparkSession,
    folder: str,
    drop: DropSource | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Ingest the drop folder into the referral history tables, and return each file's load status."""
    sandbox = Sandbox(spark, folder, *REFERRAL_REPORTS)
    return ingest_csv.ingest_csv_reports(
        drop or sandbox.snapshot.drop(), sandbox.warehouse, now
    ).drop("detail")


def append_csv_rows(
    spark: SparkSession,
    folder: str,
    drop: DropSource | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Ingest new commission exports, and return the rows appended to the history table."""
    sandbox = Sandbox(spark, folder, COMMISSIONS)
    ingest_csv.ingest_csv_reports(
        drop or sandbox.snapshot.drop(), sandbox.warehouse, now, [COMMISSIONS]
    )
    return sandbox.rows_added(COMMISSIONS)


def referral_end_to_end(
    spark: SparkSession,
    folder: str,
    drop: DropSource | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Load and stage the referral reports, and return their monthly totals."""
    sandbox = Sandbox(spark, folder, *REFERRAL_REPORTS)
    models = refresh.refresh_referral(
        drop or sandbox.snapshot.drop(), sandbox.warehouse, now
    ).models
    return referral.compute_monthly_totals(
        models[COMMISSIONS], models[ORDERS], models[DAILY_CLICKS]
    )
