"""Plans for sketches and statistical models. Predictions are out-of-sample: training uses only data before a cutoff."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reissue.estimates import effects, lift, returns, segments, sketches, views
from reissue.plans.sandbox import Sandbox, build_staged_models
from reissue.registry import COMMISSIONS, DAILY_VIDEO, VIDEO_DEVICE
from reissue.sources.snapshot import Snapshot

FIRST_NOWCAST_RUN = datetime(2025, 8, 15, tzinfo=timezone.utc)
FIRST_FORECAST_DAY = date(2025, 8, 15)
FIRST_RETURNS_MONTH = date(2025, 1, 1)


def approx_key_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-run and cumulative distinct key counts of the device report."""
    sandbox = Sandbox(spark, folder)
    return sketches.key_growth(
        sandbox.warehouse, sandbox.snapshot.history(VIDEO_DEVICE), VIDEO_DEVICE
    )


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct products shipped by month, by year and overall."""
    return sketches.estimate_distinct_products(
        Snapshot(spark, folder).history(COMMISSIONS)
    )


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily views per video, by month and device."""
    return sketches.estimate_view_quantiles(
        *build_staged_models(Snapshot(spark, folder), VIDEO_DEVICE)
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent products in the current commission rows."""
    return sketches.find_frequent_products(Snapshot(spark, folder).history(COMMISSIONS))


def video_day_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate multiplicative effects on views for each video and, channel-wide, for each day."""
    return effects.estimate_video_day_effects(
        *build_staged_models(Snapshot(spark, folder), DAILY_VIDEO)
    )


def settled_views_nowcast(
    spark: SparkSession, folder: str, cutoff: datetime = FIRST_NOWCAST_RUN
) -> DataFrame:
    """Nowcast the final view counts, after restatements, of recently reported days."""
    return views.nowcast_settled_views(
        Snapshot(spark, folder).history(DAILY_VIDEO), cutoff
    )


def video_views_forecast(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each active video's daily views for the week beginning on ``start_date``."""
    return views.forecast_views(
        *build_staged_models(Snapshot(spark, folder), DAILY_VIDEO), start_date
    )


def expected_returns(
    spark: SparkSession, folder: str, start_month: date = FIRST_RETURNS_MONTH
) -> DataFrame:
    """Predict the number of returned items per category and month."""
    return returns.expected_returns(
        *build_staged_models(Snapshot(spark, folder), COMMISSIONS), start_month
    )


def device_mix_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster videos into at most three segments by audience device share."""
    return segments.cluster_by_device_share(
        *build_staged_models(Snapshot(spark, folder), VIDEO_DEVICE)
    )


def video_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the commission lift from each video's release on its linked products."""
    snapshot = Snapshot(spark, folder)
    return lift.estimate_sales_lift(
        snapshot.table("video_list"),
        *build_staged_models(snapshot, DAILY_VIDEO, COMMISSIONS),
    )
