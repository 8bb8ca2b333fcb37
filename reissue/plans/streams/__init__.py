"""Plans that replay a snapshot's tables through the streaming jobs and return the final sink contents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reissue.plans.sandbox import JOB_TIME, Sandbox
from reissue.registry import COMMISSIONS, DAILY_VIDEO, ORDERS, VIDEO_DEVICE
from reissue.streaming import models, monitors


def stream_staged_daily_video(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the typed daily video model from a stream of restated rows."""
    sandbox = Sandbox(spark, folder)
    stream_df = sandbox.snapshot.stream(DAILY_VIDEO.history)
    models.stream_staged(
        stream_df, sandbox.warehouse, DAILY_VIDEO, sandbox.stream_run
    ).awaitTermination()
    return spark.table(models.live_model_name(sandbox.warehouse, DAILY_VIDEO))


def stream_current_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest refresh of each year from a stream of commission rows."""
    sandbox = Sandbox(spark, folder)
    stream_df = sandbox.snapshot.stream(COMMISSIONS.history)
    models.stream_current_rows(
        stream_df, sandbox.warehouse, COMMISSIONS, sandbox.stream_run
    ).awaitTermination()
    return models.current_rows_table(sandbox.warehouse, COMMISSIONS).read()


def stream_device_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per device as new runs restate the underlying rows."""
    sandbox = Sandbox(spark, folder)
    stream_df = sandbox.snapshot.stream(VIDEO_DEVICE.history)
    models.stream_device_totals(
        stream_df, sandbox.warehouse, sandbox.stream_run
    ).awaitTermination()
    return models.device_totals_table(sandbox.warehouse).read()


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality check failures per run over a stream of device rows."""
    sandbox = Sandbox(spark, folder)
    stream_df = sandbox.snapshot.stream(VIDEO_DEVICE.history)
    monitors.stream_quality_counters(
        stream_df, sandbox.warehouse, sandbox.stream_run
    ).awaitTermination()
    return monitors.quality_counters_table(sandbox.warehouse).read()


def stream_report_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Report matched and unmatched video-days between the daily and device streams for each run."""
    sandbox = Sandbox(spark, folder)
    daily_df, device_df = (
        sandbox.snapshot.stream(report.history)
        for report in (DAILY_VIDEO, VIDEO_DEVICE)
    )
    monitors.stream_report_pairing(
        daily_df, device_df, sandbox.warehouse, sandbox.stream_run
    ).awaitTermination()
    return monitors.pairing_table(sandbox.warehouse).read()
