"""Plans for the staged models and their change history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reissue.models import restatements, staging
from reissue.registry import (
    COMMISSIONS,
    DAILY_CLICKS,
    DAILY_VIDEO,
    ORDERS,
    VIDEO_DEVICE,
    Report,
)
from reissue.sources.snapshot import Snapshot

AS_OF = datetime(2025, 8, 19, tzinfo=timezone.utc)


def stg_daily_video(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return the current typed metrics per video and day."""
    return _publish_and_read_model(spark, folder, DAILY_VIDEO, strict)


def stg_daily_video_devicetype(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return the current typed metrics per video, day and device."""
    return _publish_and_read_model(spark, folder, VIDEO_DEVICE, strict)


def stg_commissions(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return the current typed rows for shipments and returns."""
    return _publish_and_read_model(spark, folder, COMMISSIONS, strict)


def stg_orders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return the current typed rows for ordered items."""
    return _publish_and_read_model(spark, folder, ORDERS, strict)


def stg_daily_clicks(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return the current typed rows for daily link traffic."""
    return _publish_and_read_model(spark, folder, DAILY_CLICKS, strict)


def daily_video_as_of(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the staged daily video model as the warehouse showed it at the ``as_of`` timestamp."""
    return restatements.get_staged_as_of(
        Snapshot(spark, folder).history(DAILY_VIDEO), DAILY_VIDEO, as_of
    )


def video_metric_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each video-day as validity periods (SCD Type 2)."""
    return restatements.build_validity_periods(
        Snapshot(spark, folder).history(DAILY_VIDEO), DAILY_VIDEO
    )


def restatements_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the additions and restatements in each run."""
    return restatements.count_restatements_by_run(
        Snapshot(spark, folder).history(DAILY_VIDEO), DAILY_VIDEO
    )


def restatement_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the restatement lookback: how many days back runs still restate data."""
    return restatements.compute_restatement_lookback(
        Snapshot(spark, folder).history(DAILY_VIDEO), DAILY_VIDEO
    )


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each commission export against the previous refresh of the same year."""
    return restatements.compute_refresh_changes(
        Snapshot(spark, folder).history(COMMISSIONS)
    )


def _publish_and_read_model(
    spark: SparkSession, folder: str, report: Report, strict: bool
) -> DataFrame:
    """Publish the model and its quarantined rows as temporary views, and read the model's view."""
    return staging.publish(
        spark,
        report,
        Snapshot(spark, folder).view(report.history),
        report.model,
        strict,
    )
