"""Plans that stop after a single load step to expose its intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.functions.times import as_utc
from reissue.jobs.ingest_csv import validate_files
from reissue.jobs.land import FIRST_REPORTED_DAY
from reissue.models.staging import get_quarantined_records
from reissue.operators import casting, csv_lines, manifests, versions
from reissue.operators.combine import union_all, union_labelled
from reissue.operators.replies import flatten_api_responses
from reissue.plans.sandbox import JOB_TIME
from reissue.registry import (
    DAILY_VIDEO,
    REFERRAL_REPORTS,
    REPORTS,
    VIDEO_DEVICE,
    VIDEO_REPORTS,
    ReferralReport,
    Report,
    VideoReport,
)
from reissue.session import map_concurrently, materialize, checkpoint_frame
from reissue.sources import service
from reissue.sources.drop import DropSource, collect_file_names
from reissue.sources.lake import Lake
from reissue.sources.snapshot import Snapshot
from reissue.sources.video_list import get_video_ids


def api_fetch_daily(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Fetch daily metrics for each listed video, and return each request's final API response."""
    return _fetch_responses(Snapshot(spark, folder), DAILY_VIDEO, now)


def api_fetch_device(
    spark: SparkSession, folder: str, now: datetime = JOB_TIME
) -> DataFrame:
    """Fetch metrics by device for each listed video, and return each request's final API response."""
    return _fetch_responses(Snapshot(spark, folder), VIDEO_DEVICE, now)


def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every successful recorded response into rows, using the history tables' column names."""
    responses = Snapshot(spark, folder).table("api_responses")

    def flatten_report(report: VideoReport) -> DataFrame:
        return flatten_api_responses(responses, report).select(
            "response_id", "row_no", *report.payload
        )

    return _union_per_report(flatten_report, VIDEO_REPORTS)


def landing_rejects(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """List the drop folder's files that are rejected for invalid names, with their reject reasons and line counts.

    Only rejected files are read. ``line_count`` is null for hidden files, which Spark cannot read.
    """
    drop = drop or Snapshot(spark, folder).drop()
    rejects = manifests.build_landing_manifest(drop.files()).filter(
        "reject_reason IS NOT NULL"
    )
    readable_files = list(filter(drop.is_readable, collect_file_names(rejects)))
    line_count = F.when(
        F.col("file_name").isin(readable_files), F.coalesce("count", F.lit(0))
    ).alias("line_count")
    rejects_with_counts = rejects.join(
        drop.lines(readable_files).groupBy("file_name").count(), "file_name", "left"
    )
    return rejects_with_counts.select(
        "file_name", "arrived_at", "reject_reason", line_count
    )


def file_quarantine(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """List each validly named file, loaded or not, with its data line count and any error that would block loading."""
    drop = drop or Snapshot(spark, folder).drop()
    validation_results = validate_files(
        drop, manifests.build_landing_manifest(drop.files()), REFERRAL_REPORTS
    )
    file_statuses = union_all(files for _, files in validation_results.values())
    return file_statuses.select(
        "file_name", "report_name", "data_lines", "fault"
    ).fillna(0)


def csv_scan_by_header(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Parse all valid files using each file's own header, as the append-only load does."""
    drop = drop or Snapshot(spark, folder).drop()
    validation_results = validate_files(
        drop, manifests.build_landing_manifest(drop.files()), REFERRAL_REPORTS
    )

    def scan_report(report: ReferralReport) -> DataFrame:
        lines, file_statuses = validation_results[report]
        parsed_df = csv_lines.parse_by_header(
            lines, file_statuses.filter("fault IS NULL"), report
        )
        return parsed_df.select("source_csv", "refresh_date", *report.payload)

    return _union_per_report(scan_report, REFERRAL_REPORTS)


def csv_scan_positional(
    spark: SparkSession, folder: str, drop: DropSource | None = None
) -> DataFrame:
    """Parse all validly named files by column position, as year replacement does, with any error for each data line."""
    drop = drop or Snapshot(spark, folder).drop()
    manifest = manifests.build_landing_manifest(drop.files())

    def scan_report(report: ReferralReport) -> DataFrame:
        lines = drop.lines(
            collect_file_names(manifests.filter_by_report(manifest, report))
        )
        data_lines = csv_lines.get_data_lines(
            lines, materialize(csv_lines.get_header_line_numbers(lines))
        )
        parsed_df = csv_lines.parse_by_position(
            csv_lines.validate_by_position(data_lines, report), report
        )
        return parsed_df.select("file_name", "line_no", "fault", *report.payload)

    return _union_per_report(scan_report, REFERRAL_REPORTS)


def latest_per_key(
    spark: SparkSession, folder: str, report: VideoReport = DAILY_VIDEO
) -> DataFrame:
    """Return the latest row for each key in a video history table, before type casting."""
    return versions.get_latest_rows(Snapshot(spark, folder).history(report), report)


def typed_projection(
    spark: SparkSession, folder: str, report: Report = DAILY_VIDEO
) -> DataFrame:
    """Cast every valid history row, including superseded ones, to the staged model's column names and types."""
    return casting.cast_valid_rows(Snapshot(spark, folder).history(report), report)


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current rows quarantined from each staged model, grouped by their malformed columns."""
    snapshot = Snapshot(spark, folder)

    def get_quarantine_reasons(report: Report) -> DataFrame:
        names = F.array_join("malformed_columns", ",").alias("malformed_columns")
        return get_quarantined_records(snapshot.history(report), report).select(
            F.lit(report.history).alias("table_name"), names
        )

    return (
        _union_per_report(get_quarantine_reasons, REPORTS)
        .groupBy("table_name", "malformed_columns")
        .agg(F.count("*").alias("row_count"))
    )


def _union_per_report(
    build_df: Callable[[Report], DataFrame], reports: Sequence[Report]
) -> DataFrame:
    names = (report.name for report in reports)
    return union_labelled(
        "report_name",
        dict(zip(names, map_concurrently(build_df, reports), strict=True)),
    )


def _fetch_responses(
    snapshot: Snapshot, report: VideoReport, now: datetime
) -> DataFrame:
    ids = get_video_ids(snapshot.table("video_list"))
    client = service.RecordedClient(snapshot.table("api_responses"))
    responses = service.fetch_reports(
        ids,
        [report],
        client,
        FIRST_REPORTED_DAY,
        as_utc(now).date(),
        service.NO_WAIT_RETRY_POLICY,
    )
    return responses.drop("earlier_answers")
