"""Plans for the business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reissue.jobs.refresh import refresh_overview
from reissue.models import channel, referral, video
from reissue.plans.sandbox import Sandbox, build_staged_models
from reissue.registry import (
    COMMISSIONS,
    DAILY_VIDEO,
    ORDERS,
    REFERRAL_REPORTS,
    VIDEO_DEVICE,
)
from reissue.sources.snapshot import Snapshot


def channel_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Combine video and referral metrics by day, and store the result as a table in the marts namespace."""
    sandbox = Sandbox(spark, folder)
    return refresh_overview(
        sandbox.warehouse, sandbox.snapshot.histories(DAILY_VIDEO, *REFERRAL_REPORTS)
    )


def video_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank videos by lifetime views."""
    snapshot = Snapshot(spark, folder)
    return video.compute_lifetime_totals(
        *build_staged_models(snapshot, DAILY_VIDEO), snapshot.table("video_list")
    )


def video_rolling_views(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling and cumulative views per video and day."""
    return video.compute_rolling_views(
        *build_staged_models(Snapshot(spark, folder), DAILY_VIDEO)
    )


def view_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a video's views far exceed its recent baseline, indicating a real surge or a bad extract."""
    return video.detect_view_spikes(
        *build_staged_models(Snapshot(spark, folder), DAILY_VIDEO)
    )


def device_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute watch time and share of views per device and month."""
    return video.compute_device_mix_monthly(
        *build_staged_models(Snapshot(spark, folder), VIDEO_DEVICE)
    )


def commission_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shipments, returns and commission by year, tracking ID and category, with subtotals."""
    return referral.build_commission_rollup(
        *build_staged_models(Snapshot(spark, folder), COMMISSIONS)
    )


def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by net commission for each month."""
    return referral.rank_top_products_monthly(
        *build_staged_models(Snapshot(spark, folder), COMMISSIONS)
    )


def order_to_shipment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag in days from order to shipment, when commission is earned."""
    return referral.compute_order_to_shipment_lag(
        *build_staged_models(Snapshot(spark, folder), COMMISSIONS, ORDERS)
    )


def product_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group product codes that are linked by renames and relistings."""
    return referral.build_product_identity_groups(
        Snapshot(spark, folder).histories(COMMISSIONS, ORDERS).values()
    )


def video_commission_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each product's monthly commission across the videos that link to it."""
    snapshot = Snapshot(spark, folder)
    return channel.attribute_commissions(
        *build_staged_models(snapshot, COMMISSIONS, DAILY_VIDEO),
        snapshot.table("video_list"),
    )
