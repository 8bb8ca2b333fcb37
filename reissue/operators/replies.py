"""Flatten video API responses into rows and summarise request outcomes."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.fields import select_fields_by_position, find_field_positions
from reissue.functions.replies import parse_response, quote_floats, get_response_rows
from reissue.operators.manifests import filter_by_report
from reissue.registry import VideoReport
from reissue.sources.service import DEFAULT_RETRY_POLICY, HTTP_OK, RetryPolicy


def flatten_api_responses(responses: DataFrame, report: VideoReport) -> DataFrame:
    """Explode the report's successful responses into rows with a ``row_no`` and string payload columns.

    Values are mapped using each response's column headers and keep their raw text. ``video_id`` comes from the request.
    """
    fields = [field for field in report.fields if field.name != "video_id"]
    passthrough_cols = [name for name in responses.columns if name != "body"]
    positions = find_field_positions(
        [field.source_name for field in fields], "reply.columnHeaders.name"
    )
    payload_cols = select_fields_by_position(
        [field.name for field in fields], "cells", "positions"
    )
    return (
        filter_by_report(responses, report)
        .filter(F.col("http_status") == HTTP_OK)
        .select(
            *passthrough_cols,
            parse_response(quote_floats(F.col("body"))).alias("reply"),
        )
        .select(
            *passthrough_cols,
            positions.alias("positions"),
            get_response_rows(F.col("reply")).alias("rows"),
        )
        # With a non-outer explode, Spark would infer an upstream filter that parses each body a second time.
        .select(
            *passthrough_cols,
            "positions",
            F.posexplode_outer("rows").alias("index", "cells"),
        )
        .filter("index IS NOT NULL")
        .select(*passthrough_cols, (F.col("index") + 1).alias("row_no"), *payload_cols)
    )


def get_invalid_responses(responses: DataFrame, report: VideoReport) -> DataFrame:
    """Return the report's invalid responses, with ``problem`` set to 'failed' (HTTP status) or 'unreadable' (body)."""
    has_no_headers = parse_response(F.col("body"))["columnHeaders"].isNull()
    error_code = F.when(F.col("http_status") != HTTP_OK, "failed").when(
        has_no_headers, "unreadable"
    )
    return (
        filter_by_report(responses, report)
        .withColumn("problem", error_code)
        .filter("problem IS NOT NULL")
    )


def summarise_request_outcomes(
    responses: DataFrame,
    video_list: DataFrame,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Return the outcome, attempt count, total backoff time and row count for each recorded request."""
    is_success = (F.col("http_status") == HTTP_OK) & F.col("attempt").between(
        1, retry_policy.attempts
    )
    # Reduce response bodies to row counts before the shuffle.
    row_count = (
        F.coalesce(F.array_size(get_response_rows(F.col("parsed"))), F.lit(0))
        .cast("bigint")
        .alias("rows")
    )
    first_successes = (
        responses.withColumn(
            "parsed", F.when(is_success, parse_response(F.col("body")))
        )
        .withColumn(
            "reply", F.when(is_success, F.struct("attempt", "response_id", row_count))
        )
        .groupBy("report_name", "video_id")
        .agg(F.min("reply").alias("reply"))
    )
    listed_videos = video_list.select(
        "video_id", F.lit(True).alias("listed")
    ).distinct()
    attempts = F.coalesce("reply.attempt", F.lit(retry_policy.attempts))
    outcome = (
        F.when(F.isnull("reply"), "exhausted")
        .when(F.col("reply.rows") == 0, "no_rows")
        .otherwise("ok")
    )
    return first_successes.join(listed_videos, "video_id", "left").select(
        "report_name",
        "video_id",
        outcome.alias("outcome"),
        attempts.alias("attempts"),
        F.element_at(
            F.lit(list(accumulate(retry_policy.waits, initial=0))), attempts
        ).alias("wait_seconds"),
        F.coalesce("reply.rows", F.lit(0)).alias("reply_rows"),
        F.isnotnull("listed").alias("listed"),
    )
