"""Fetch the video reports from the service and land them in the lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.times import as_utc
from reissue.operators.replies import flatten_api_responses
from reissue.registry import VIDEO_REPORTS, VideoReport
from reissue.session import map_concurrently
from reissue.sources import service
from reissue.sources.lake import ParquetLake
from reissue.sources.video_list import get_video_ids

log = logging.getLogger(__name__)

FIRST_REPORTED_DAY = date(2023, 8, 23)


@dataclass(frozen=True)
class LandingResult:
    """Whether the run landed, the requests that exhausted their retries, and the response to every attempt."""

    landed: bool
    exhausted: DataFrame
    responses: DataFrame


def land_reports(
    video_list: DataFrame,
    client: service.ServiceClient,
    lake: ParquetLake,
    run_time: datetime,
    start_date: date = FIRST_REPORTED_DAY,
    reports: Sequence[VideoReport] = VIDEO_REPORTS,
    retries: service.RetryPolicy = service.DEFAULT_RETRY_POLICY,
    connections: int | None = None,
) -> LandingResult:
    """Fetch every listed video's full history and store it as one run per report, all under ``run_time``.

    All requests complete before any write, and nothing is written if one exhausts its retries: a partial run would
    be mistaken for a complete restatement. Rerunning with the same ``run_time`` overwrites only that run.
    ``connections`` limits concurrent requests and defaults to one per core.
    """
    end_date = as_utc(run_time).date()
    responses_df = service.fetch_reports(
        get_video_ids(video_list),
        reports,
        client,
        start_date,
        end_date,
        retries,
        connections,
    )
    failed_df = responses_df.filter(F.col("http_status") != service.HTTP_OK).drop(
        "earlier_answers"
    )
    if failure_count := failed_df.count():
        log.error(
            "Nothing landed: %d requests failed %d times each",
            failure_count,
            retries.attempts,
        )
    else:
        # Repartition so that the connection limit doesn't also limit parse and write parallelism.
        repartitioned_df = (
            responses_df.repartition(2 * lake.spark.sparkContext.defaultParallelism)
            if connections
            else responses_df
        )
        map_concurrently(
            lambda report: lake.write_run(
                flatten_api_responses(repartitioned_df, report), report, run_time
            ),
            reports,
        )
    return LandingResult(not failure_count, failed_df, service.responses(responses_df))
