"""Estimate the commission lift on linked products after a video's release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.formats import as_day
from reissue.functions.measures import sum_money, safe_divide, total
from reissue.models.channel import get_product_links
from reissue.models.video import filter_valid_video_days
from reissue.operators.combine import look_up, union_all
from reissue.session import checkpoint_frame

_WINDOW_KEYS = ["released_on", "window_days"]


def estimate_sales_lift(
    videos_df: DataFrame,
    daily_df: DataFrame,
    commissions_df: DataFrame,
    max_window_days: int = 28,
) -> DataFrame:
    """Estimate lift on each video's products by difference-in-differences, with all other products as the control.

    ``expected_after`` is the pre-release commission scaled by the control group's trend over the same period, and
    ``lift`` is actual minus expected commission. ``standard_error`` assumes sales are independent, so a lift within
    about two standard errors of zero is not significant.

    The release date is the listed publish date, falling back to the first day with metrics. Near either end of the
    sales data both windows shrink equally, and videos without at least one day on each side are excluded. Overlapping
    releases for the same product are each credited in full, so lift is not additive across videos.
    """
    sales_df = checkpoint_frame(
        commissions_df.filter("date_shipped IS NOT NULL")
        .groupBy("product_asin", F.col("date_shipped").alias("day"))
        .agg(
            total("commission").alias("commission"),
            total(F.pow("commission", 2)).alias("variance"),
        )
    )
    links_df = checkpoint_frame(
        get_product_links(videos_df).join(
            _get_release_windows(videos_df, daily_df, sales_df, max_window_days),
            "video_id",
        )
    )
    per_video_df = (
        look_up(
            links_df,
            _aggregate_pre_post_release(links_df, sales_df, ["product_asin"]),
            ["product_asin", *_WINDOW_KEYS],
            "left",
        )
        .groupBy("video_id", *_WINDOW_KEYS)
        .agg(
            F.count("*").alias("products"),
            *(
                sum_money(name).alias(name)
                for name in ("commission_before", "commission_after")
            ),
            *(
                total(name).alias(name)
                for name in ("variance_before", "variance_after")
            ),
        )
    )
    total_sales_df = sales_df.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("commission", "variance"))
    )
    overall_df = _aggregate_pre_post_release(links_df, total_sales_df, []).selectExpr(
        *_WINDOW_KEYS,
        "commission_before AS all_before",
        "commission_after AS all_after",
    )

    before = F.col("commission_before")
    after = F.col("commission_after")
    control_before = F.col("all_before") - before
    control_after = F.col("all_after") - after
    trend = F.when(
        (control_before > 0) & (control_after > 0),
        safe_divide(control_after, control_before),
    ).otherwise(1.0)
    return look_up(per_video_df, overall_df, _WINDOW_KEYS, "left").select(
        "video_id",
        *_WINDOW_KEYS,
        "products",
        before,
        after,
        (trend * before).alias("expected_after"),
        (after - trend * before).alias("lift"),
        F.sqrt(
            F.col("variance_after") + trend * trend * F.col("variance_before")
        ).alias("standard_error"),
    )


def _get_release_windows(
    videos_df: DataFrame, daily_df: DataFrame, sales_df: DataFrame, max_window_days: int
) -> DataFrame:
    """Return each video's ``released_on`` date and the ``window_days`` of sales data available on both sides of it."""
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in sales_df.agg(F.min("day"), F.max("day")).first()
    )
    available_days = F.least(
        F.datediff("released_on", first_day), F.datediff(last_day, "released_on") + 1
    )
    publish_dates_df = videos_df.select(
        "video_id", as_day("published_on").alias("published_on")
    )
    return (
        union_all(
            [
                publish_dates_df,
                filter_valid_video_days(daily_df).select("video_id", "activity_date"),
            ]
        )
        .groupBy("video_id")
        .agg(
            F.coalesce(F.min("published_on"), F.min("activity_date")).alias(
                "released_on"
            )
        )
        .filter(available_days > 0)
        .withColumn("window_days", F.least(available_days, F.lit(max_window_days)))
    )


def _aggregate_pre_post_release(
    links_df: DataFrame, sales_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Sum pre- and post-release commission and variance, once per distinct release window and join key."""
    released_on = F.col("released_on")
    window_days = F.col("window_days")
    periods = {
        "before": F.col("day") < released_on,
        "after": F.col("day") >= released_on,
    }
    days = F.sequence(
        F.date_sub(released_on, window_days), F.date_add(released_on, window_days - 1)
    )
    agg_exprs = (
        total(F.when(in_period, F.col(measure))).alias(f"{measure}_{period}")
        for measure in ("commission", "variance")
        for period, in_period in periods.items()
    )
    windows_df = links_df.select(*join_keys, *_WINDOW_KEYS).distinct()
    return (
        windows_df.withColumn("day", F.explode(days))
        .join(sales_df, [*join_keys, "day"])
        .groupBy(windows_df.columns)
        .agg(*agg_exprs)
    )
