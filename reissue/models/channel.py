"""Reports that combine video metrics with referral sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.measures import (
    MONEY_TYPE,
    sum_money,
    truncate_to_month,
    safe_divide,
    total,
)
from reissue.models.video import filter_valid_video_days
from reissue.operators.combine import look_up, union_all
from reissue.session import checkpoint_frame


def build_daily_overview(
    daily: DataFrame, commissions: DataFrame, orders: DataFrame, daily_clicks: DataFrame
) -> DataFrame:
    """Aggregate views, clicks, orders, ad revenue and commission by date, without time zone conversion."""
    events = union_all(
        [
            daily.select("activity_date", "views", "ad_revenue_usd"),
            commissions.selectExpr("date_shipped AS activity_date", "commission"),
            orders.selectExpr("order_date AS activity_date", "qty_ordered"),
            daily_clicks.selectExpr("snapshot_date AS activity_date", "daily_clicks"),
        ]
    )
    return (
        events.filter("activity_date IS NOT NULL")
        .groupBy("activity_date")
        .agg(
            total("views").alias("views"),
            total("daily_clicks").alias("link_clicks"),
            total("qty_ordered").alias("items_ordered"),
            sum_money("ad_revenue_usd").alias("ad_revenue_usd"),
            sum_money("commission").alias("commission_usd"),
        )
        .select(
            "*",
            (F.col("ad_revenue_usd") + F.col("commission_usd"))
            .cast(MONEY_TYPE)
            .alias("total_income_usd"),
            safe_divide(100 * F.col("items_ordered"), F.col("link_clicks")).alias(
                "conversion_pct"
            ),
        )
    )


def get_product_links(video_list: DataFrame) -> DataFrame:
    """Return the distinct (video, linked product) pairs."""
    return video_list.select("video_id", "product_asin").dropna().distinct()


def attribute_commissions(
    commissions: DataFrame, daily: DataFrame, video_list: DataFrame
) -> DataFrame:
    """Allocate each product's monthly commission to the videos that link to it, weighted by views.

    Commission with no linked video viewed that month gets a null ``video_id``, so monthly totals reconcile.
    Sales are aggregated by product and month before the join to avoid fan-out on best-selling products.
    """
    product_month_keys = ["product_asin", "event_month"]
    linked_video_views = checkpoint_frame(
        filter_valid_video_days(daily)
        .groupBy("video_id", truncate_to_month("activity_date").alias("event_month"))
        .agg(F.sum("views").alias("views"))
        .filter("views > 0")
        .join(get_product_links(video_list), "video_id")
    )
    sales = commissions.filter("date_shipped IS NOT NULL").select(
        "product_asin",
        truncate_to_month("date_shipped").alias("event_month"),
        "commission",
    )
    product_totals = (
        union_all([sales.fillna({"commission": 0}), linked_video_views])
        .groupBy(*product_month_keys)
        .agg(
            F.sum("commission").alias("commission"),
            F.sum("views").alias("claimed_views"),
        )
        .filter("commission IS NOT NULL")
    )
    share = F.col("commission").cast("double") * F.col("views") / F.col("claimed_views")
    attributed = look_up(linked_video_views, product_totals, product_month_keys).select(
        "event_month", "video_id", share.alias("share")
    )
    unattributed = product_totals.filter("claimed_views IS NULL").selectExpr(
        "event_month", "CAST(commission AS double) AS share"
    )
    return (
        union_all([attributed, unattributed])
        .groupBy("event_month", "video_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("share").alias("attributed_commission"),
        )
    )
