"""Reconciliation checks between reports that should agree.

Each check unions both sides and aggregates once, which allows partial aggregation before the shuffle and avoids
an outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.formats import event_year
from reissue.functions.measures import total
from reissue.operators.combine import compare_multisets, union_all, union_labelled
from reissue.registry import ReferralReport


def device_totals(daily_df: DataFrame, device_df: DataFrame) -> DataFrame:
    """Return each video and date where the staged per-device views don't sum to the staged daily views.

    If the rows come from different runs (see ``same_run``), a restatement between them explains the mismatch.
    """
    key_cols = ["video_id", "activity_date"]
    run_col = "last_refreshed_utc"
    combined_df = union_all(
        df.select(*key_cols, run_col, F.coalesce("views", F.lit(0)).alias(name))
        for name, df in {"daily_views": daily_df, "device_views": device_df}.items()
    )
    mismatch_type = (
        F.when(F.isnull("device_views"), "no_device_rows")
        .when(F.isnull("daily_views"), "no_daily_row")
        .otherwise("differs")
    )
    same_run = (mismatch_type == "differs") & F.col("one_run")
    return (
        combined_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum("daily_views").alias("daily_views"),
            F.sum("device_views").alias("device_views"),
            (
                F.bool_and(F.isnotnull(run_col)) & (F.min(run_col) == F.max(run_col))
            ).alias("one_run"),
        )
        .filter(~F.equal_null("daily_views", "device_views"))
        .select(
            *key_cols,
            mismatch_type.alias("problem"),
            "daily_views",
            "device_views",
            same_run.alias("same_run"),
        )
    )


def orders_with_trends(orders_df: DataFrame, daily_clicks_df: DataFrame) -> DataFrame:
    """Compare the number of items ordered per day between the staged orders and the staged daily trends."""
    source_dfs = {
        "orders": orders_df.selectExpr("order_date AS event_date", "qty_ordered"),
        "trends": daily_clicks_df.withColumnRenamed("snapshot_date", "event_date"),
    }
    status = (
        F.when(~F.col("has_trend_rows"), "no_trend_rows")
        .when(
            F.col("trend_items") != F.col("trend_items_by_seller"), "trend_inconsistent"
        )
        .when(F.col("trend_items") != F.col("order_items"), "differs")
        .otherwise("match")
    )
    return (
        union_labelled("side", source_dfs)
        .filter("event_date IS NOT NULL")
        .groupBy("event_date")
        .agg(
            total("qty_ordered").alias("order_items"),
            total("qty_ordered_all").alias("trend_items"),
            (total("qty_ordered_amz") + total("qty_ordered_other")).alias(
                "trend_items_by_seller"
            ),
            F.bool_or(F.col("side") == "trends").alias("has_trend_rows"),
        )
        .withColumn("status", status)
        .drop("has_trend_rows")
    )


def load_paths(
    appended_df: DataFrame, replaced_df: DataFrame, report: ReferralReport
) -> DataFrame:
    """Compare a history table's current rows with the replace-by-year table, as payload multisets per event year.

    The two load modes store empty fields differently, so empty strings and nulls are treated as equal.
    """

    def normalise(df: DataFrame) -> DataFrame:
        return df.select(
            event_year(report.event_date).alias("event_year"), *report.payload
        ).fillna("")

    return (
        compare_multisets(
            normalise(appended_df), normalise(replaced_df), ["event_year"]
        )
        .toDF(
            "event_year", "append_rows", "replace_rows", "only_append", "only_replace"
        )
        .select(F.lit(report.name).alias("report_name"), "*")
    )
