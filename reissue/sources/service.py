"""API clients and request handling for the video service.

The service reports on only one video at a time, so a pull sends one request per video and report. Requests run on
the executors, and the partition count sets the number of concurrent connections.
"""

from __future__ import annotations

import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reissue.registry import VideoReport
from reissue.session import checkpoint_frame

HTTP_OK = 200
CONNECTION_LOST = 0

_RESPONSE_SCHEMA = pa.schema(
    {
        "report_name": pa.string(),
        "video_id": pa.string(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "earlier_answers": pa.list_(
            pa.struct({"http_status": pa.int32(), "body": pa.string()})
        ),
    }
)
# A response body can reach 100 KB, so tasks emit responses in small batches.
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class RetryPolicy:
    """The backoff before each retry and the maximum jitter after a request, in seconds.

    Setting ``sleep`` to None disables all delays.
    """

    waits: tuple[int, ...] = (2, 4)
    max_pause: float = 1.0
    sleep: Callable[[float], None] | None = time.sleep

    @property
    def attempts(self) -> int:
        return len(self.waits) + 1

    def wait(self, seconds: float) -> None:
        if self.sleep and seconds:
            self.sleep(seconds)


DEFAULT_RETRY_POLICY = RetryPolicy()
NO_WAIT_RETRY_POLICY = RetryPolicy(sleep=None)


class ServiceClient(ABC):
    """Base class for clients that send requests from executor tasks. Implementations must be picklable."""

    def prepare(self, requests: DataFrame, attempts: int) -> DataFrame:
        """Add any request columns that ``send`` needs. Each request is sent up to ``attempts`` times."""
        return requests

    @abstractmethod
    def send(self, request: dict, attempt: int) -> tuple[int, str | None]:
        """Return the HTTP status and body for a ``report_name``, ``video_id`` and query ``parameters``.

        Any exception is treated as a lost connection.
        """


@dataclass
class HttpClient(ServiceClient):
    """Queries the service's reports endpoint. ``token`` returns a currently valid bearer token."""

    endpoint: str
    token: Callable[[], str]
    timeout: float = 60.0

    def send(self, request: dict, attempt: int) -> tuple[int, str | None]:
        url = f"{self.endpoint}?{urlencode(request['parameters'])}"
        http_request = Request(url, headers={"Authorization": f"Bearer {self.token()}"})
        try:
            with urlopen(http_request, timeout=self.timeout) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")


class RecordedClient(ServiceClient):
    """Replays responses from a table of recorded attempts. An unrecorded request gets an empty response.

    Recorded responses are joined to their requests, so no task needs the whole table.
    """

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def __getstate__(self) -> dict:
        return {}

    def prepare(self, requests: DataFrame, attempts: int) -> DataFrame:
        response = F.struct("http_status", "body")
        successes_first = F.struct(F.col("http_status") != HTTP_OK, "response_id")
        attempt_responses = [
            F.min_by(response, F.when(F.col("attempt") == n, successes_first))
            for n in range(1, attempts + 1)
        ]
        recorded_df = self.responses.groupBy("report_name", "video_id").agg(
            F.array(*attempt_responses).alias("answers")
        )
        return requests.join(
            recorded_df.hint("merge"), ["report_name", "video_id"], "left"
        )

    def send(self, request: dict, attempt: int) -> tuple[int, str | None]:
        if request["answers"] is None:
            return HTTP_OK, None
        response = request["answers"][attempt - 1]
        return (
            (response["http_status"], response["body"])
            if response
            else (CONNECTION_LOST, None)
        )


def build_query_parameters(
    report: VideoReport, start: date, end: date
) -> dict[str, str]:
    """Build a report's query parameters for ``start`` through ``end`` inclusive, without the video filter."""
    service_names = dict(zip(report.payload, report.source_names, strict=True))
    return {
        "ids": "channel==MINE",
        "startDate": start.isoformat(),
        "endDate": end.isoformat(),
        "metrics": ",".join(service_names[name] for name in report.metrics),
        "dimensions": ",".join(service_names[name] for name in report.dimensions),
        "sort": "day",
    }


def fetch_reports(
    video_ids: DataFrame,
    reports: Sequence[VideoReport],
    client: ServiceClient,
    start: date,
    end: date,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    connections: int | None = None,
) -> DataFrame:
    """Request each report for each video, and return its ``attempts`` and the final ``http_status`` and ``body``.

    ``earlier_answers`` holds the responses to the preceding failed attempts. The result is checkpointed, so
    downstream actions do not call the service again.
    """
    queries = {
        report.name: build_query_parameters(report, start, end) for report in reports
    }
    connections = connections or video_ids.sparkSession.sparkContext.defaultParallelism
    requests = video_ids.select(
        F.explode(F.lit(list(queries))).alias("report_name"), "video_id"
    )
    prepared_df = client.prepare(
        requests.repartition(connections, "report_name", "video_id"), retries.attempts
    )
    return checkpoint_frame(
        prepared_df.mapInArrow(
            partial(_send_requests, client, retries, queries),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
    )


def responses(fetched_df: DataFrame) -> DataFrame:
    """Explode ``fetch_reports`` output into one row per ``attempt``, in the schema that ``RecordedClient`` replays."""
    attempt_responses = F.array_append(
        "earlier_answers", F.struct("http_status", "body")
    )
    return fetched_df.select(
        "report_name",
        "video_id",
        F.posexplode(attempt_responses).alias("index", "answer"),
    ).select(
        F.xxhash64("report_name", "video_id", "index").alias("response_id"),
        "report_name",
        "video_id",
        (F.col("index") + 1).alias("attempt"),
        "answer.*",
    )


def send_with_retries(
    client: ServiceClient, retries: RetryPolicy, request: dict
) -> dict:
    """Send a request, retrying on failure.

    Return the request with its ``attempts``, the final ``http_status`` and ``body``, and the ``earlier_answers``.
    """
    attempt_responses = []
    for attempt, delay in enumerate((0, *retries.waits), start=1):
        retries.wait(delay)
        try:
            status, body = client.send(request, attempt)
        except Exception as error:
            status, body = CONNECTION_LOST, repr(error)
        attempt_responses.append({"http_status": status, "body": body})
        if status == HTTP_OK:
            break
    retries.wait(random.uniform(0, retries.max_pause))
    return (
        request
        | attempt_responses[-1]
        | {
            "attempts": len(attempt_responses),
            "earlier_answers": attempt_responses[:-1],
        }
    )


def _send_requests(
    client: ServiceClient,
    retries: RetryPolicy,
    queries: Mapping[str, dict],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def send_request(request: dict) -> dict:
        parameters = queries[request["report_name"]] | {
            "filters": f"video=={request['video_id']}"
        }
        return send_with_retries(client, retries, request | {"parameters": parameters})

    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            requests = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [send_request(request) for request in requests], _RESPONSE_SCHEMA
            )
