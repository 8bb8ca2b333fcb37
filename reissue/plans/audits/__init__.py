"""Plans for data quality tests, freshness checks and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reissue.functions.times import as_utc
from reissue.jobs.land import FIRST_REPORTED_DAY
from reissue.plans.sandbox import JOB_TIME, Sandbox, build_staged_models
from reissue.quality import checks, coverage, freshness, reconcile, values
from reissue.registry import (
    DAILY_CLICKS,
    DAILY_VIDEO,
    ORDERS,
    REPORTS,
    VIDEO_DEVICE,
    VIDEO_REPORTS,
    Report,
)
from reissue.sources.snapshot import Snapshot


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared data quality checks on the video history tables and their staged models."""
    return checks.run_checks(
        checks.get_tables_to_check(Snapshot(spark, folder).histories(*VIDEO_REPORTS))
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find device types that are not in the accepted set."""
    return checks.find_failing_values(
        Snapshot(spark, folder).history(VIDEO_DEVICE), checks.ACCEPTED_DEVICE_CHECK
    )


def check_source_freshness(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Return each source's freshness status, based on the age of its latest version."""
    return freshness.check_freshness(
        _read_histories_with_thresholds(spark, folder), now
    )


def freshness_timeline(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Return the freshness status as of noon on each past day."""
    histories = _read_histories_with_thresholds(spark, folder)
    return freshness.build_freshness_timeline(
        histories, FIRST_REPORTED_DAY, as_utc(now).date()
    )


def malformed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find string values that fail strict casting, and report whether they reach staging."""
    return values.find_malformed_values(Snapshot(spark, folder).histories(*REPORTS))


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every payload column of the five history tables."""
    return values.profile_columns(Snapshot(spark, folder).histories(*REPORTS))


def duplicate_run_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that are duplicated within a single run."""
    return coverage.find_duplicate_run_keys(
        Snapshot(spark, folder).histories(*VIDEO_REPORTS)
    )


def stale_video_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos whose current metrics come from older runs."""
    return coverage.find_stale_keys(
        Snapshot(spark, folder).history(DAILY_VIDEO), DAILY_VIDEO
    )


def video_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges missing from each video's history."""
    return coverage.find_day_gaps(Snapshot(spark, folder).history(DAILY_VIDEO))


def video_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the list of videos to fetch with the videos in the two history tables."""
    snapshot = Snapshot(spark, folder)
    return coverage.compute_video_list_coverage(
        snapshot.table("video_list"),
        snapshot.history(DAILY_VIDEO),
        snapshot.history(VIDEO_DEVICE),
    )


def reconcile_device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find video-days where the device report's totals don't match the daily report."""
    return reconcile.device_totals(
        *build_staged_models(Snapshot(spark, folder), DAILY_VIDEO, VIDEO_DEVICE)
    )


def reconcile_orders_with_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ordered items per day between the order report and the daily trends report."""
    return reconcile.orders_with_trends(
        *build_staged_models(Snapshot(spark, folder), ORDERS, DAILY_CLICKS)
    )


def _read_histories_with_thresholds(
    spark: SparkSession, folder: str
) -> dict[Report, DataFrame]:
    monitored_reports = (
        report for report in REPORTS if report.history in freshness.FRESHNESS_THRESHOLDS
    )
    return Snapshot(spark, folder).histories(*monitored_reports)
