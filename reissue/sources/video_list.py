"""The manually maintained list of videos to pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The CSV dialect that spreadsheets export: quotes are escaped by doubling, and quoted fields may span lines.
QUOTED_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


def read_video_list(
    spark: SparkSession, path: str, id_column: str = "video_id"
) -> DataFrame:
    """Read the video list as strings from a quoted CSV with a header, renaming ``id_column`` to ``video_id``."""
    return (
        spark.read.options(**QUOTED_CSV_OPTIONS)
        .csv(path)
        .withColumnRenamed(id_column, "video_id")
    )


def get_video_ids(video_list: DataFrame) -> DataFrame:
    """Return the distinct non-empty video IDs, without normalization, and their row counts as ``list_rows``."""
    return (
        video_list.filter("video_id <> ''")
        .groupBy("video_id")
        .agg(F.count("*").alias("list_rows"))
    )
