"""Cluster videos into segments by their share of views per device type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reissue.functions.measures import total
from reissue.models.video import has_accepted_device
from reissue.registry import ACCEPTED_DEVICES
from reissue.session import checkpoint_frame

DEVICE_SHARE_COLUMNS = {
    f"{device.lower()}_share": device for device in ACCEPTED_DEVICES
}
# View share above which a video is initially assigned to the desktop or TV cluster.
DOMINANT_SHARE = 0.4


def cluster_by_device_share(device_df: DataFrame, tolerance: float = 1e-2) -> DataFrame:
    """Return each video's view share per device and its ``segment``, numbered from 1 in descending order of size.

    Runs k-means initialised with desktop, TV and other clusters. The cost never increases, so the result is no worse
    than the initial assignment. Each iteration is one aggregation that collects up to three centroids. Iteration
    stops when the relative cost reduction is at most ``tolerance``.
    """
    share_exprs = (
        (
            total(F.when(F.col("device_type") == device, F.col("views")))
            / F.sum("views")
        ).alias(name)
        for name, device in DEVICE_SHARE_COLUMNS.items()
    )
    shares_df = checkpoint_frame(
        device_df.filter("video_id IS NOT NULL AND views > 0")
        .filter(has_accepted_device())
        .groupBy("video_id")
        .agg(F.sum("views").alias("views"), *share_exprs)
    )
    agg_exprs = [
        F.count("*").alias("videos"),
        F.min("video_id").alias("first_video"),
        F.array(*map(F.avg, DEVICE_SHARE_COLUMNS)).alias("centre"),
        (F.count("*") * sum(map(F.var_pop, DEVICE_SHARE_COLUMNS))).alias("cost"),
    ]

    def collect_cluster_stats(assignment: Column) -> list[Row]:
        return shares_df.groupBy(assignment.alias("cluster")).agg(*agg_exprs).collect()

    assignment = (
        F.when(F.col("desktop_share") > DOMINANT_SHARE, 0)
        .when(F.col("tv_share") > DOMINANT_SHARE, 1)
        .otherwise(2)
    )
    clusters = collect_cluster_stats(assignment)
    while len(clusters) > 1:
        previous_cost = _total_cost(clusters)
        assignment = _nearest_cluster(clusters)
        clusters = collect_cluster_stats(assignment)
        if _total_cost(clusters) >= previous_cost * (1 - tolerance):
            break
    ids_by_size = [
        row.cluster
        for row in sorted(clusters, key=lambda row: (-row.videos, row.first_video))
    ]
    return shares_df.withColumn(
        "segment",
        F.array_position(F.lit(ids_by_size).cast("array<int>"), assignment).cast("int"),
    )


def _nearest_cluster(clusters: Sequence[Row]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = F.zip_with(
            F.array(*DEVICE_SHARE_COLUMNS),
            F.lit(centroid),
            lambda share, mean: share - mean,
        )
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    candidates = (
        F.struct(squared_distance(row.centre), F.lit(row.cluster).alias("cluster"))
        for row in clusters
    )
    return F.least(*candidates)["cluster"]


def _total_cost(clusters: Sequence[Row]) -> float:
    return sum(row.cost for row in clusters)
