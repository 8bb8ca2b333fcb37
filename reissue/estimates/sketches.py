"""Approximate counts and quantiles using fixed-size, mergeable sketches to avoid shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.formats import as_event_date
from reissue.functions.hashes import row_hash
from reissue.functions.measures import truncate_to_month
from reissue.models.video import has_accepted_device
from reissue.operators.combine import filter_by_keys
from reissue.operators.versions import get_latest_export_rows
from reissue.registry import VideoReport
from reissue.session import materialize
from reissue.warehouse import DEV, Warehouse, retry_on_conflict

# 2**16 HyperLogLog registers give a standard error of about 0.4%.
HLL_BITS = 16
# The frequent-items sketch's count error is at most 3.5 / MAX_TRACKED_ITEMS of the total row count.
MAX_TRACKED_ITEMS = 10_000
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000


@retry_on_conflict
def key_growth(
    warehouse: Warehouse, history_df: DataFrame, report: VideoReport
) -> DataFrame:
    """Return each run's row count with approximate per-run and cumulative distinct key counts.

    One sketch per run is stored in ``dev``. For runs that already have one, only the run timestamp is read, to count
    rows. A sketch is recomputed if its run's row count has changed, and dropped if the run no longer exists.
    """
    schema = {"s3_run_ts": "timestamp", "row_count": "bigint", "sketch": "binary"}
    sketch_table = warehouse.table(DEV, f"{report.table}_key_sketches", schema)
    version = sketch_table.version()
    counts_df = materialize(
        history_df.filter("s3_run_ts IS NOT NULL")
        .groupBy("s3_run_ts")
        .agg(F.count("*").alias("row_count"))
    )
    stored_df = sketch_table.read(version.partitions)
    new_sketches_df = (
        filter_by_keys(
            history_df,
            counts_df.join(stored_df, counts_df.columns, "left_anti").select(
                "s3_run_ts"
            ),
        )
        .groupBy("s3_run_ts")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(row_hash(report.key), HLL_BITS).alias("sketch"),
        )
    )
    current_df = stored_df.join(counts_df, counts_df.columns, "left_semi").unionByName(
        new_sketches_df
    )
    version = sketch_table.publish(
        version, add=sketch_table.write(current_df), drop=version.partitions
    )
    return sketch_table.read(version.partitions).select(
        "s3_run_ts",
        "row_count",
        _estimate_cardinality(F.col("sketch")).alias("run_keys"),
        _estimate_cardinality(
            F.hll_union_agg("sketch").over(Window.orderBy("s3_run_ts"))
        ).alias("keys_so_far"),
    )


def estimate_distinct_products(commission_history_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct products ever reported as shipped, at 'month', 'year' and 'all' grains.

    Sketches are built once per month and merged for the coarser grains.
    """
    return (
        commission_history_df.filter("product_asin <> ''")
        .groupBy(truncate_to_month(as_event_date("date_shipped")).alias("month"))
        .agg(F.hll_sketch_agg(F.xxhash64("product_asin"), HLL_BITS).alias("sketch"))
        .filter("month IS NOT NULL")
        .withColumns(
            {"year": F.trunc("month", "year"), "all": F.lit(None).cast("date")}
        )
        .unpivot("sketch", ["month", "year", "all"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(_estimate_cardinality(F.hll_union_agg("sketch")).alias("products"))
    )


def estimate_view_quantiles(device_df: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 of daily views per month and device."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "views", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        device_df.filter("activity_date IS NOT NULL AND views IS NOT NULL")
        .filter(has_accepted_device())
        .groupBy(
            truncate_to_month("activity_date").alias("activity_month"), "device_type"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("views").alias("min_views"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("views").alias("max_views"),
        )
    )


def find_frequent_products(
    commission_history_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all products that account for at least ``min_share`` of the latest export rows.

    The result may include false positives just below that share.
    """
    threshold = min_share - 4 / MAX_TRACKED_ITEMS
    if threshold < 1 / MAX_TRACKED_ITEMS:
        raise ValueError(
            f"min_share must be at least {5 / MAX_TRACKED_ITEMS}, to stand out from the sketch's error"
        )
    # Upper bound on the number of products that can reach the threshold.
    max_products = math.ceil(1 / threshold)
    top_k = F.call_function(
        "approx_top_k",
        F.col("product_asin"),
        F.lit(max_products),
        F.lit(MAX_TRACKED_ITEMS),
    )
    return (
        get_latest_export_rows(commission_history_df)
        .filter("product_asin <> ''")
        .agg(top_k.alias("leaders"), F.count("*").alias("total_rows"))
        .select(
            F.inline("leaders").alias("product_asin", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The sketch is first merged with itself, because an unmerged sketch's estimate depends on insertion order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
