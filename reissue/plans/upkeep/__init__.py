"""Plans for rebuilding, repairing and compacting the video history tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reissue.jobs import maintenance, refresh, upsert
from reissue.plans.sandbox import JOB_TIME, Sandbox
from reissue.registry import DAILY_VIDEO, VIDEO_DEVICE, VIDEO_REPORTS

ARCHIVE_BEFORE = datetime(2025, 8, 20, tzinfo=timezone.utc)


def rebuild_from_lake(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Rebuild the staged device model using only the data in the lake."""
    sandbox = Sandbox(spark, folder)
    return refresh.rebuild_from_lake(
        sandbox.snapshot.lake(), sandbox.warehouse, VIDEO_DEVICE, now
    ).models[VIDEO_DEVICE]


def merge_daily_video_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily video history into an empty table one load at a time, and return each load's merge results."""
    sandbox = Sandbox(spark, folder)
    target_table = upsert.winners_table(sandbox.warehouse, DAILY_VIDEO)
    return upsert.merge_loads(
        sandbox.snapshot.history(DAILY_VIDEO), target_table, DAILY_VIDEO
    )


def repair_partial_runs(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Reconcile loaded runs against the lake, reload any that differ, and return each run's outcome."""
    sandbox = Sandbox(spark, folder, *VIDEO_REPORTS)
    return maintenance.repair_runs(sandbox.snapshot.lake(), sandbox.warehouse, now)


def rollback_newest_run(
    spark: SparkSession, folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Roll back a run of the daily video history (the latest by default), and return the versions its keys revert to."""
    warehouse = Sandbox(spark, folder, DAILY_VIDEO).warehouse
    return maintenance.withdraw_run(
        warehouse,
        DAILY_VIDEO,
        run_time or maintenance.get_latest_run_time(warehouse, DAILY_VIDEO),
    )


def compact_video_history(
    spark: SparkSession, folder: str, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive superseded device history rows older than ``cutoff``, and return a retention summary per run."""
    return maintenance.compact_history(
        Sandbox(spark, folder, VIDEO_DEVICE).warehouse, VIDEO_DEVICE, cutoff
    )
