"""Summaries of loaded and pending batches for the history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.formats import event_year
from reissue.functions.times import RUN_TS_FORMAT
from reissue.operators import manifests
from reissue.operators.combine import union_labelled
from reissue.registry import ReferralReport, Report, VideoReport


def summarise_years(counts_df: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Sum ``row_count`` by ``table_key`` and ``event_year``, adding the latest refresh date and the table total.

    Results are sorted by table and ascending year, with null years last.
    """
    return (
        counts_df.groupBy(*table_key, "event_year")
        .agg(
            F.sum("row_count").alias("num_rows"),
            F.max("refresh_date").alias("latest_refresh_date"),
        )
        .withColumn(
            "table_rows", F.sum("num_rows").over(Window.partitionBy(*table_key))
        )
        .orderBy(*table_key, F.asc_nulls_last("event_year"))
    )


def build_load_summary(histories: Mapping[ReferralReport, DataFrame]) -> DataFrame:
    """Summarise each referral history table by event year. Rows without a valid event date have a null year."""
    event_year_dfs = {
        report.history: history_df.select(
            event_year(report.event_date).alias("event_year"), "refresh_date"
        )
        for report, history_df in histories.items()
    }
    return summarise_years(
        union_labelled("table_name", event_year_dfs).withColumn("row_count", F.lit(1)),
        ["table_name"],
    )


def build_load_ledger(histories: Mapping[Report, DataFrame]) -> DataFrame:
    """Return one row per loaded file or run. ``is_late`` flags batches that were loaded after a newer version."""
    newer_versions_window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_micros("version_time").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = F.min("first_loaded_at").over(newer_versions_window) < F.col(
        "first_loaded_at"
    )
    batch_dfs = {
        report.history: _summarise_batches(df, report)
        for report, df in histories.items()
    }
    is_late = F.coalesce(F.isnotnull("version_time") & is_out_of_order, F.lit(False))
    return union_labelled("table_name", batch_dfs).withColumn("is_late", is_late)


def get_loaded_batches(histories: Mapping[Report, DataFrame]) -> DataFrame:
    """Return the distinct runs or files in each history table, with the table name in ``target_table``."""
    batch_dfs = {
        report.history: df.select(report.batch_column)
        for report, df in histories.items()
    }
    return union_labelled("target_table", batch_dfs).distinct()


def get_pending_batches(
    files_df: DataFrame, objects_df: DataFrame, histories: Mapping[Report, DataFrame]
) -> DataFrame:
    """Return the listed files and runs that the next load would attempt, without reading their contents."""
    referral_dfs = {
        report: df
        for report, df in histories.items()
        if isinstance(report, ReferralReport)
    }
    video_dfs = {
        report: df
        for report, df in histories.items()
        if isinstance(report, VideoReport)
    }
    exports_df = manifests.build_landing_manifest(
        files_df, list(referral_dfs)
    ).withColumnRenamed("file_name", "source_csv")
    new_files_df = manifests.filter_unloaded(
        exports_df, get_loaded_batches(referral_dfs), "source_csv"
    ).select(
        "target_table",
        "source_csv",
        F.col("refresh_date").cast("timestamp"),
        "arrived_at",
    )
    new_runs_df = (
        manifests.filter_unloaded(
            manifests.build_lake_manifest(objects_df, list(video_dfs)),
            get_loaded_batches(video_dfs),
            "s3_run_ts",
        )
        .groupBy("target_table", "run_ts", "s3_run_ts")
        .agg(F.max("arrived_at"))
    )
    return new_files_df.union(new_runs_df).toDF(
        "table_name", "batch", "version_time", "arrived_at"
    )


def _summarise_batches(history_df: DataFrame, report: Report) -> DataFrame:
    batches_df = history_df.groupBy(F.col(report.batch_column).alias("batch")).agg(
        F.count("*").alias("row_count"),
        F.max(report.version_column).cast("timestamp").alias("version_time"),
        F.min("wh_loaded_at").alias("first_loaded_at"),
        F.max("wh_loaded_at").alias("last_loaded_at"),
    )
    if isinstance(report, VideoReport):
        return batches_df.withColumn("batch", F.date_format("batch", RUN_TS_FORMAT))
    return batches_df
