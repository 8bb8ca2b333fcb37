"""Source freshness checks. Age is measured from the latest version's timestamp, not from its load time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reissue.functions.times import timestamp
from reissue.operators.combine import union_labelled
from reissue.registry import COMMISSIONS, DAILY_VIDEO, VIDEO_DEVICE, Report
from reissue.session import create_local_frame


@dataclass(frozen=True)
class FreshnessThresholds:
    warn_after: timedelta
    error_after: timedelta

    def grade(self, age_seconds: Column) -> Column:
        """Return the status for an age. Thresholds must be strictly exceeded; a null age (no version) is an error."""
        return (
            F.when(
                age_seconds.isNull() | (age_seconds > self.error_after.total_seconds()),
                "error",
            )
            .when(age_seconds > self.warn_after.total_seconds(), "warn")
            .otherwise("pass")
        )


FRESHNESS_THRESHOLDS = {
    DAILY_VIDEO.history: FreshnessThresholds(
        warn_after=timedelta(days=3), error_after=timedelta(days=7)
    ),
    VIDEO_DEVICE.history: FreshnessThresholds(
        warn_after=timedelta(days=3), error_after=timedelta(days=7)
    ),
    COMMISSIONS.history: FreshnessThresholds(
        warn_after=timedelta(days=7), error_after=timedelta(days=30)
    ),
}


def check_freshness(
    histories: Mapping[Report, DataFrame],
    now: datetime,
    thresholds: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return ``newest_version``, ``age_seconds`` and ``status`` for each history table that has thresholds."""
    latest_version_dfs = {
        report.history: history_df.agg(_newest_version(report))
        for report, history_df in histories.items()
        if report.history in thresholds
    }
    if not latest_version_dfs:
        empty_df = create_local_frame(
            SparkSession.active(), [], "table_name string, newest_version timestamp"
        )
        return _with_freshness_status(empty_df, timestamp(now), thresholds)
    return _with_freshness_status(
        union_labelled("table_name", latest_version_dfs), timestamp(now), thresholds
    )


def build_freshness_timeline(
    histories: Mapping[Report, DataFrame],
    start_date: date,
    end_date: date,
    check_hour: int = 12,
    thresholds: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Backfill the results of a daily freshness check at ``check_hour``, from ``start_date`` through ``end_date``.

    Dates before a table's first load are omitted. Each table is aggregated to at most two rows per calendar day
    before sorting.
    """

    def get_check_time(day: Column) -> Column:
        return F.timestamp_add("hour", F.lit(check_hour), day.cast("timestamp"))

    load_date = F.to_date("wh_loaded_at")
    group_cols = load_date.alias("load_date"), (
        F.col("wh_loaded_at") <= get_check_time(load_date)
    ).alias("in_time")
    daily_load_dfs = {
        report.history: history_df.groupBy(*group_cols).agg(_newest_version(report))
        for report, history_df in histories.items()
        if report.history in thresholds
    }
    # A load is visible to the next day's check, and to the same day's check if it happened by the check time.
    is_visible = F.col("in_time") | (F.col("seen_on") > F.col("load_date"))
    date_window = Window.partitionBy("table_name").orderBy("seen_on")
    periods_df = (
        union_labelled("table_name", daily_load_dfs)
        .withColumn(
            "seen_on", F.explode(F.array("load_date", F.date_add("load_date", 1)))
        )
        .select(
            "table_name",
            F.max(F.when(is_visible, F.col("newest_version")))
            .over(date_window)
            .alias("newest_version"),
            F.greatest("seen_on", F.lit(start_date)).alias("since"),
            F.least(
                F.date_sub(F.lead("seen_on").over(date_window), 1), F.lit(end_date)
            ).alias("until"),
        )
    )
    checks_df = periods_df.filter("since <= until").select(
        "table_name",
        F.explode(F.sequence("since", "until")).alias("check_date"),
        "newest_version",
    )
    return _with_freshness_status(
        checks_df, get_check_time(F.col("check_date")), thresholds
    ).drop("age_seconds")


def _newest_version(report: Report) -> Column:
    return F.max(report.version_column).cast("timestamp").alias("newest_version")


def _with_freshness_status(
    df: DataFrame, checked_at: Column, thresholds: Mapping[str, FreshnessThresholds]
) -> DataFrame:
    age = F.col("age_seconds")
    status = F.coalesce(
        *(
            F.when(F.col("table_name") == name, threshold.grade(age))
            for name, threshold in thresholds.items()
        )
    )
    with_age_df = df.withColumn(
        "age_seconds", F.unix_seconds(checked_at) - F.unix_seconds("newest_version")
    )
    return with_age_df.withColumn("status", status)
