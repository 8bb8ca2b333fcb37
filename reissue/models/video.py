"""Reports built on the staged video models.

Each video has at most one staged daily row per calendar day, so per-video window partitions stay small regardless
of how many versions the history contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reissue.functions.measures import sum_money, truncate_to_month, safe_divide, total
from reissue.operators.combine import look_up
from reissue.operators.ranking import rank_by
from reissue.registry import ACCEPTED_DEVICES
from reissue.session import checkpoint_frame


def filter_valid_video_days(daily: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null ``video_id`` and ``activity_date``."""
    return daily.filter("video_id IS NOT NULL AND activity_date IS NOT NULL")


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-video window from day offset ``start`` through ``end``. Missing dates don't widen the range."""
    return (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(start, end)
    )


def has_accepted_device() -> Column:
    return F.col("device_type").isin(*ACCEPTED_DEVICES)


def compute_lifetime_totals(daily: DataFrame, video_list: DataFrame) -> DataFrame:
    """Return each video's title, lifetime totals and ``views_rank``. Videos with equal views share a rank."""
    totals = checkpoint_frame(
        filter_valid_video_days(daily)
        .groupBy("video_id")
        .agg(
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            F.count("*").alias("active_days"),
            total("views").alias("views"),
            total("minutes_watched").alias("minutes_watched"),
            (total("subscribers_gained") - total("subscribers_lost")).alias(
                "net_subscribers"
            ),
            sum_money("ad_revenue_usd").alias("ad_revenue_usd"),
        )
        .withColumn(
            "revenue_per_1000_views",
            safe_divide(1000 * F.col("ad_revenue_usd"), F.col("views")),
        )
    )
    ranks = rank_by(
        totals.groupBy("views").count(),
        [],
        -F.col("views"),
        "views_rank",
        weight="count",
    )
    titles = video_list.groupBy("video_id").agg(F.min("title").alias("title"))
    return (
        look_up(totals, ranks, ["views"])
        .join(titles, "video_id", "left")
        .select("video_id", "title", *totals.drop("video_id").columns, "views_rank")
    )


def compute_rolling_views(daily: DataFrame) -> DataFrame:
    """Compute cumulative views and trailing 7- and 28-calendar-day views for each video and date."""
    cumulative_window = day_range_window(Window.unboundedPreceding, 0)
    daily_views = filter_valid_video_days(daily).withColumn(
        "views", F.coalesce("views", F.lit(0)).cast("bigint")
    )
    return daily_views.select(
        "video_id",
        "activity_date",
        F.datediff(
            "activity_date", F.min("activity_date").over(cumulative_window)
        ).alias("age_days"),
        "views",
        F.sum("views").over(day_range_window(-6, 0)).alias("views_7d"),
        F.sum("views").over(day_range_window(-27, 0)).alias("views_28d"),
        F.sum("views").over(cumulative_window).alias("views_to_date"),
    )


def detect_view_spikes(
    daily: DataFrame,
    window_days: int = 28,
    min_days: int = 7,
    factor: int = 4,
    min_views: int = 20,
) -> DataFrame:
    """Return days whose views exceed both ``min_views`` and ``factor`` times the prior ``window_days`` median."""
    views = F.col("views")
    baseline = F.col("baseline")
    baseline_days = F.col("baseline_days")
    median_low, median_high = (
        F.get(baseline, F.shiftright(n, 1)) for n in (baseline_days - 1, baseline_days)
    )
    return (
        filter_valid_video_days(daily)
        .select("video_id", "activity_date", "views")
        .withColumn(
            "baseline", F.collect_list(views).over(day_range_window(-window_days, -1))
        )
        .withColumns(
            {"baseline": F.sort_array(baseline), "baseline_days": F.size(baseline)}
        )
        .filter((views > min_views) & (baseline_days >= min_days))
        .withColumn("baseline_median", (median_low.cast("double") + median_high) / 2)
        .filter(views > factor * F.col("baseline_median"))
        .drop("baseline")
    )


def compute_device_mix_monthly(by_device: DataFrame) -> DataFrame:
    """Compute video count, views, watch time and view share by month and device. Unknown devices map to 'OTHER'."""
    device = F.when(has_accepted_device(), F.col("device_type")).otherwise("OTHER")
    return (
        by_device.filter("activity_date IS NOT NULL")
        .groupBy(
            truncate_to_month("activity_date").alias("activity_month"),
            device.alias("device"),
        )
        .agg(
            F.count_distinct("video_id").alias("videos"),
            total("views").alias("views"),
            total("minutes_watched").alias("minutes_watched"),
        )
        .withColumn(
            "view_share",
            safe_divide(
                F.col("views"),
                F.sum("views").over(Window.partitionBy("activity_month")),
            ),
        )
    )
