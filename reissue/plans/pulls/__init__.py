"""Plans for fetching the video reports. They replay the snapshot's recorded responses instead of calling the API."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.functions.times import format_run_ts
from reissue.jobs.land import land_reports
from reissue.operators.combine import union_labelled
from reissue.operators.replies import summarise_request_outcomes
from reissue.plans.sandbox import JOB_TIME
from reissue.registry import VIDEO_DEVICE, VIDEO_REPORTS
from reissue.session import scratch_folder
from reissue.sources.lake import ParquetLake
from reissue.sources.service import NO_WAIT_RETRY_POLICY, RecordedClient
from reissue.sources.snapshot import Snapshot
from reissue.sources.video_list import read_video_list, get_video_ids

_VIEW_METRICS = (
    "views",
    "engaged_views",
    "estimated_minutes_watched",
    "estimated_revenue",
)
_ENGAGEMENT_METRICS = (
    "comments",
    "likes",
    "dislikes",
    "shares",
    "subscribers_gained",
    "subscribers_lost",
)


def seed_video_ids(
    spark: SparkSession, folder: str, csv_path: str | None = None
) -> DataFrame:
    """Return the distinct video IDs to fetch, from ``csv_path`` if given or else the snapshot's video list."""
    return get_video_ids(
        read_video_list(spark, csv_path)
        if csv_path
        else Snapshot(spark, folder).table("video_list")
    )


def api_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise attempts, wait time and row count per recorded request, to identify videos that would fail a run."""
    snapshot = Snapshot(spark, folder)
    return summarise_request_outcomes(
        snapshot.table("api_responses"), snapshot.table("video_list")
    )


def land_api_reports(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Fetch both reports for every listed video into an empty lake, and return the landed rows."""
    snapshot = Snapshot(spark, folder)
    lake = ParquetLake(spark, scratch_folder(spark, "lake"))
    client = RecordedClient(snapshot.table("api_responses"))
    land_reports(
        snapshot.table("video_list"), client, lake, now, retries=NO_WAIT_RETRY_POLICY
    )
    landed_df = union_labelled(
        "report_name",
        {report.name: lake.read_run(report, now) for report in VIDEO_REPORTS},
    )
    run_ts = F.lit(format_run_ts(now)).alias("run_ts")
    return landed_df.select(
        "report_name", run_ts, *VIDEO_DEVICE.key, *_VIEW_METRICS, *_ENGAGEMENT_METRICS
    )
