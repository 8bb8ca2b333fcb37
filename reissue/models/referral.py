"""Referral sales reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.measures import sum_money, truncate_to_month, safe_divide, total
from reissue.operators.combine import look_up, union_all
from reissue.operators.components import connected_components
from reissue.session import checkpoint_frame


def compute_monthly_totals(
    commissions: DataFrame, orders: DataFrame, daily_clicks: DataFrame
) -> DataFrame:
    """Aggregate staged clicks, orders, shipments and commission by month. Rows without a date get a null month."""
    events = union_all(
        [
            daily_clicks.selectExpr("snapshot_date AS day", "daily_clicks"),
            orders.selectExpr("order_date AS day", "qty_ordered"),
            commissions.selectExpr(
                "date_shipped AS day",
                "qty_shipped",
                "is_return",
                "revenue",
                "commission",
            ),
        ]
    )
    return events.groupBy(truncate_to_month("day").alias("event_month")).agg(
        total("daily_clicks").alias("link_clicks"),
        total("qty_ordered").alias("items_ordered"),
        total("qty_shipped").alias("items_shipped"),
        total("is_return").alias("items_returned"),
        sum_money("revenue").alias("revenue"),
        sum_money("commission").alias("commission"),
    )


def build_commission_rollup(commissions: DataFrame) -> DataFrame:
    """Roll up totals by year, tracking ID and category. ``depth`` is the number of columns a row is grouped by."""
    group_cols = ["event_year", "associate_tracking_id", "category_name"]
    counts = {
        "row_count": F.lit(1),
        "items_shipped": F.col("qty_shipped"),
        "items_returned": F.col("is_return"),
    }
    amounts = {
        "revenue": F.col("revenue"),
        "net_commission": F.col("commission"),
        "reversed_commission": F.least("commission", F.lit(0)),
    }
    # Pre-aggregate at the finest grain, because rollup replicates its input once per grouping level.
    pre_aggregated = (
        commissions.withColumn("event_year", F.year("date_shipped"))
        .groupBy(*group_cols)
        .agg(*(F.sum(value).alias(name) for name, value in (counts | amounts).items()))
    )
    return (
        pre_aggregated.rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            *(total(name).alias(name) for name in counts),
            *(sum_money(name).alias(name) for name in amounts),
        )
        .select("depth", *group_cols, *counts, *amounts)
        .withColumn(
            "return_rate", safe_divide(F.col("items_returned"), F.col("items_shipped"))
        )
    )


def rank_top_products_monthly(commissions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top products by net commission, breaking ties by ascending ASIN.

    Each task emits only its local ``top_n`` rows per month, so no single task ranks all of a month's products.
    """
    rank = F.row_number().over(
        Window.partitionBy("event_month").orderBy(
            F.desc("net_commission"), "product_asin"
        )
    )
    return (
        commissions.filter("date_shipped IS NOT NULL AND product_asin IS NOT NULL")
        .groupBy(truncate_to_month("date_shipped").alias("event_month"), "product_asin")
        .agg(
            F.min("product_name").alias("product_name"),
            total("qty_shipped").alias("items_shipped"),
            sum_money("commission").alias("net_commission"),
        )
        .select(
            "event_month",
            rank.alias("place"),
            "product_asin",
            "product_name",
            "items_shipped",
            "net_commission",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_order_to_shipment_lag(
    commissions: DataFrame, orders: DataFrame, max_lag_days: int = 30
) -> DataFrame:
    """Count monthly shipments by days since the latest order with the same product and tracking ID.

    Both inputs are aggregated to one row per product, tracking ID and day, so the as-of window is bounded by the
    number of calendar days even for best-selling products.
    """
    key_cols = ["product_asin", "associate_tracking_id"]
    events = union_all(
        [
            commissions.filter("qty_shipped > 0").selectExpr(
                *key_cols, "date_shipped AS day", "qty_shipped"
            ),
            orders.dropna(subset=key_cols).selectExpr(
                *key_cols, "order_date AS day", "order_date"
            ),
        ]
    )
    last_order_date = F.max("order_date").over(
        Window.partitionBy(*key_cols).orderBy("day")
    )
    lag = F.col("lag")
    return (
        events.filter("day IS NOT NULL")
        .groupBy(*key_cols, "day")
        .agg(
            F.max("order_date").alias("order_date"),
            F.count("qty_shipped").alias("shipments"),
            F.sum("qty_shipped").alias("items"),
        )
        .withColumn("lag", F.datediff("day", last_order_date))
        .filter("shipments > 0")
        .groupBy(
            truncate_to_month("day").alias("ship_month"),
            F.when(lag <= max_lag_days, lag).alias("lag_days"),
        )
        .agg(
            F.sum("shipments").alias("shipments"), F.sum("items").alias("items_shipped")
        )
    )


def build_product_identity_groups(histories: Iterable[DataFrame]) -> DataFrame:
    """Group ASINs that are transitively connected by shared product names, across all refreshes in the histories.

    Each ASIN is linked only to the minimum ASIN for each of its names, so a widely shared name produces a star
    graph rather than an edge for every pair.
    """
    listings = checkpoint_frame(
        union_all(
            history.select("product_asin", "product_name") for history in histories
        )
        .filter("product_asin <> ''")
        .select("product_asin", F.trim("product_name").alias("name"))
        .distinct()
    )
    named_listings = listings.filter("name <> ''")
    hubs = named_listings.groupBy("name").agg(
        F.min("product_asin").alias("hub"), F.count("*").alias("codes")
    )
    edges = look_up(named_listings, hubs.filter("codes > 1"), ["name"]).select(
        "product_asin", "hub"
    )
    members = connected_components(edges).toDF("product_asin", "component")
    groups = members.groupBy("component").agg(
        F.min("product_asin").alias("smallest"), F.count("*").alias("codes")
    )
    return (
        listings.select("product_asin")
        .distinct()
        .join(look_up(members, groups, ["component"]), "product_asin", "left")
        .select(
            "product_asin",
            F.coalesce("smallest", "product_asin").alias("group_asin"),
            F.coalesce("codes", F.lit(1)).alias("group_size"),
        )
    )
