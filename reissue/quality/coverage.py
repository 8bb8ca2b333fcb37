"""Key coverage checks for the video reports: duplicate, stale and missing keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.formats import as_day
from reissue.functions.hashes import row_hash
from reissue.operators.combine import filter_by_hashes, union_all, union_labelled
from reissue.registry import VideoReport
from reissue.session import map_concurrently


def find_duplicate_run_keys(histories: Mapping[VideoReport, DataFrame]) -> DataFrame:
    """Return keys that are duplicated within a run. Duplicates are harmless if ``distinct_payloads`` is 1."""
    key_cols = list(dict.fromkeys(name for report in histories for name in report.key))
    duplicates_df = union_all(
        map_concurrently(
            lambda report: _find_duplicate_keys(histories[report], report), histories
        )
    )
    return duplicates_df.select(
        "table_name", "s3_run_ts", *key_cols, "copies", "distinct_payloads", "loads"
    )


def find_stale_keys(history_df: DataFrame, report: VideoReport) -> DataFrame:
    """Return videos with keys that are missing from the latest run and so take their values from older runs."""
    is_stale = F.col("all_timed") & (
        F.col("last_run") < history_df.agg(F.max("s3_run_ts")).scalar()
    )
    return (
        history_df.groupBy(*report.key)
        .agg(
            F.max("s3_run_ts").alias("last_run"),
            F.bool_and(F.isnotnull("s3_run_ts")).alias("all_timed"),
        )
        .withColumn("stale_run", F.when(is_stale, F.col("last_run")))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("total_keys"),
            F.count("stale_run").alias("stale_keys"),
            F.min("stale_run").alias("oldest_run"),
            F.max("stale_run").alias("newest_run"),
        )
        .filter("stale_keys > 0")
        .withColumn("wholly_stale", F.col("stale_keys") == F.col("total_keys"))
    )


def find_day_gaps(history_df: DataFrame) -> DataFrame:
    """Return the date ranges between each video's first and last day that are missing from every run."""
    previous_day = F.lag("activity_date").over(
        Window.partitionBy("video_id").orderBy("activity_date")
    )
    gap_start = F.date_add(previous_day, 1)
    gap_end = F.date_sub("activity_date", 1)
    return (
        _get_distinct_video_days(history_df)
        .filter("activity_date IS NOT NULL")
        .select("video_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .filter("gap_start <= gap_end")
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
    )


def compute_video_list_coverage(
    video_list_df: DataFrame, daily_df: DataFrame, device_df: DataFrame
) -> DataFrame:
    """Classify each video's coverage in the history tables: 'unlisted', 'never_loaded', 'one_report' or 'covered'."""
    source_dfs = {
        "daily": _get_distinct_video_days(daily_df),
        "device": _get_distinct_video_days(device_df),
        "list": video_list_df.select("video_id").dropna(),
    }
    in_daily, in_device, in_list = (F.col("seen_in") == source for source in source_dfs)
    status = (
        F.when(~F.bool_or(in_list), "unlisted")
        .when(F.bool_and(in_list), "never_loaded")
        .when(F.bool_or(in_daily) & F.bool_or(in_device), "covered")
        .otherwise("one_report")
    )
    has_valid_date = F.isnotnull("activity_date")
    return (
        union_labelled("seen_in", source_dfs)
        .groupBy("video_id")
        .agg(
            status.alias("status"),
            F.count_if(in_daily & has_valid_date).alias("daily_days"),
            F.count_if(in_device & has_valid_date).alias("device_days"),
            F.max("last_run").alias("last_run"),
        )
    )


def _get_distinct_video_days(history_df: DataFrame) -> DataFrame:
    """Deduplicate by video and raw day string. Each date has one valid format, so parsed dates are distinct too."""
    return (
        history_df.filter("video_id IS NOT NULL")
        .groupBy("video_id", "day")
        .agg(F.max("s3_run_ts").alias("last_run"))
        .select("video_id", as_day("day").alias("activity_date"), "last_run")
    )


def _find_duplicate_keys(history_df: DataFrame, report: VideoReport) -> DataFrame:
    """Find duplicate keys per run. They are rare, so filtering by key hash first avoids shuffling most payloads."""
    run_key = ["s3_run_ts", *report.key]
    duplicate_hashes_df = (
        history_df.groupBy(row_hash(run_key).alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    return (
        filter_by_hashes(history_df, run_key, duplicate_hashes_df)
        .groupBy(*run_key)
        .agg(
            F.lit(report.history).alias("table_name"),
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*report.metrics)).alias("distinct_payloads"),
            F.count_distinct("wh_loaded_at").alias("loads"),
        )
        .filter("copies > 1")
    )
