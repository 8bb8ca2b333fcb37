"""Nowcast settled view counts for recently reported days and forecast future daily views."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.formats import as_day, as_integer
from reissue.functions.times import timestamp
from reissue.models.video import day_range_window, filter_valid_video_days
from reissue.operators.versions import deduplicate_within_runs
from reissue.registry import DAILY_VIDEO
from reissue.session import checkpoint_frame

FRESH_DAYS = 3
SETTLED_AFTER_DAYS = 8

DAYS_PER_WEEK = 7
LEVEL_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 10
# Clip daily levels to this distance from the median, in log views, so one spike cannot inflate a week's forecast.
OUTLIER_LIMIT = 0.4


def nowcast_settled_views(daily_history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict settled views for the recently reported days in each run at or after ``cutoff``.

    Views are initially underreported and revised upward for about a week. The model fits one correction factor per
    lag on the runs before the cutoff: the median ratio of settled to reported views, weighted by reported views,
    which minimises absolute error.
    """
    run_ts = F.col("s3_run_ts")
    reported = F.col("reported_views")
    lag = F.col("lag_days")
    is_train = run_ts < timestamp(cutoff)
    is_settled = lag >= SETTLED_AFTER_DAYS

    def get_latest_views(condition: Column) -> Column:
        return F.max_by(reported, F.when(condition, run_ts)).over(
            Window.partitionBy("video_id", "activity_date")
        )

    recent_df = checkpoint_frame(
        deduplicate_within_runs(_filter_fresh_days(daily_history_df), DAILY_VIDEO)
        .select(
            "video_id",
            as_day("day").alias("activity_date"),
            run_ts,
            as_integer("views").alias("reported_views"),
        )
        .filter("video_id IS NOT NULL AND reported_views >= 0")
        .withColumn("lag_days", F.datediff(run_ts, "activity_date"))
        .withColumns(
            {
                "settled_views": get_latest_views(is_settled),
                "known_views": get_latest_views(is_settled & is_train),
            }
        )
        .filter(lag.between(1, FRESH_DAYS))
    )
    # Rounding to 1% steps leaves at most a few thousand distinct log ratios, which bounds the exact median's state.
    log_ratio = F.round(F.ln(F.greatest("known_views", F.lit(1)) / reported), 2)
    factors_by_lag = dict(
        recent_df.filter(is_train & (reported > 0) & F.isnotnull("known_views"))
        .groupBy(lag)
        .agg(F.exp(F.percentile(log_ratio, 0.5, reported)))
        .collect()
    )
    factor = F.element_at(
        F.lit([factors_by_lag.get(days, 1.0) for days in range(1, FRESH_DAYS + 1)]), lag
    )
    return recent_df.filter(~is_train).select(
        "video_id",
        "activity_date",
        run_ts,
        lag,
        reported,
        "settled_views",
        (factor * reported).alias("predicted_views"),
    )


def forecast_views(
    daily_df: DataFrame, start_date: date, horizon_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast daily views from ``start_date`` for each video with data in the preceding week.

    Log views are modelled as a per-video level plus age decay plus a weekday effect. Decay and weekday effects are
    fitted across all videos, and the level on each video's recent days, using only data before ``start_date``.
    Actual views and the preceding week's mean are included for comparison.
    """
    day = F.col("activity_date")
    start = F.lit(start_date)
    end = F.lit(start_date + timedelta(days=horizon_days - 1))
    video_window = Window.partitionBy("video_id")
    observed_df = checkpoint_frame(
        filter_valid_video_days(daily_df)
        .filter(F.isnotnull("views") & (day <= end))
        .select(
            "video_id", day, "views", F.min(day).over(video_window).alias("released_on")
        )
    )
    train_df = observed_df.filter(day < start).withColumn(
        "log_views", F.log1p(F.greatest("views", F.lit(0)))
    )
    age_weekday_effect = _fit_age_weekday_effects(train_df)

    days_back = F.datediff(start, day)
    median = F.median("level").over(video_window)
    weight = F.pow(0.5, days_back / LEVEL_HALF_LIFE_DAYS)
    levels_df = (
        train_df.filter(days_back <= LEVEL_DAYS)
        .withColumn("level", F.col("log_views") - age_weekday_effect)
        .withColumn(
            "tamed",
            F.greatest(
                F.least("level", median + OUTLIER_LIMIT), median - OUTLIER_LIMIT
            ),
        )
        .groupBy("video_id", "released_on")
        .agg(
            (F.sum(weight * F.col("tamed")) / F.sum(weight)).alias("level"),
            F.avg(F.when(days_back <= DAYS_PER_WEEK, F.col("views"))).alias(
                "baseline_views"
            ),
        )
        .filter("baseline_views IS NOT NULL")
    )
    return (
        levels_df.withColumn("activity_date", F.explode(F.sequence(start, end)))
        .join(
            observed_df.filter(day >= start).drop("released_on"),
            ["video_id", "activity_date"],
            "left",
        )
        .select(
            "video_id",
            day.alias("forecast_date"),
            F.col("views").alias("actual_views"),
            "baseline_views",
            F.greatest(F.expm1(F.col("level") + age_weekday_effect), F.lit(0.0)).alias(
                "predicted_views"
            ),
        )
    )


def _filter_fresh_days(daily_history_df: DataFrame) -> DataFrame:
    """Keep rows dated 1 to ``FRESH_DAYS`` days before any run. Other days are not used for training or prediction."""
    run_dates = (
        daily_history_df.select(F.to_date("s3_run_ts")).distinct().dropna().collect()
    )
    days = {
        str(run_date - timedelta(days=lag))
        for (run_date,) in run_dates
        for lag in range(1, FRESH_DAYS + 1)
    }
    return daily_history_df.filter(F.col("day").isin(*days))


def _fit_age_weekday_effects(train_df: DataFrame) -> Column:
    """Fit age decay and weekday effects, and return an expression for their contribution to log views."""
    log_views = F.col("log_views")
    weekday = F.weekday("activity_date")
    log_age = F.log1p(F.datediff("activity_date", "released_on"))
    week_lag_window = day_range_window(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    centred_window = day_range_window(-(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2)
    has_full_week = F.count("*").over(centred_window) == DAYS_PER_WEEK
    # Week-over-week differencing cancels weekday effects; subtracting the centred weekly mean removes most decay.
    contrasts_df = train_df.select(
        weekday.alias("weekday"),
        (log_views - F.max(log_views).over(week_lag_window)).alias("change"),
        (log_age - F.max(log_age).over(week_lag_window)).alias("ageing"),
        F.when(has_full_week, log_views - F.avg(log_views).over(centred_window)).alias(
            "gap"
        ),
    )
    weekday_stats = (
        contrasts_df.groupBy("weekday")
        .agg(
            F.avg("gap").alias("effect"),
            F.sum(F.col("change") * F.col("ageing")).alias("products"),
            F.sum(F.pow("ageing", 2)).alias("squares"),
        )
        .fillna(0)
        .collect()
    )
    decay = sum(row.products for row in weekday_stats) / (
        1 + sum(row.squares for row in weekday_stats)
    )
    weekday_effects = {row.weekday: row.effect for row in weekday_stats}
    return decay * log_age + F.get(
        F.lit([weekday_effects.get(i, 0.0) for i in range(DAYS_PER_WEEK)]), weekday
    )
