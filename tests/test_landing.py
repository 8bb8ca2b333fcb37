import io
import json
import re
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from reissue.functions.replies import _SKIP_TOKEN_PATTERN
from reissue.jobs.land import land_reports
from reissue.operators.replies import (
    flatten_api_responses,
    summarise_request_outcomes,
    get_invalid_responses,
)
from reissue.registry import DAILY_VIDEO, VIDEO_DEVICE, VIDEO_REPORTS
from reissue.session import create_local_frame
from reissue.sources import service
from reissue.sources.lake import ParquetLake
from reissue.sources.video_list import read_video_list, get_video_ids
from tests.builders import NOW, august_timestamp, collect_sorted, values

HEADERS = '"columnHeaders": [{"name": "day"}, {"name": "views"}]'


def client(views=1, failures=None, calls=None):
    """Return a fake API client that fails the first ``failures[report, video]`` attempts of a request."""

    class FakeClient(service.ServiceClient):
        def send(self, request, attempt):
            if calls is not None:
                calls.add(1)
            if attempt <= (failures or {}).get(
                (request["report_name"], request["video_id"]), 0
            ):
                raise ConnectionError("made-up outage")
            params = request["parameters"]
            rows = [
                [
                    f"{params['startDate']}/{params['endDate']}/{params['filters']}",
                    views,
                ]
            ]
            return service.HTTP_OK, f'{{{HEADERS}, "rows": {json.dumps(rows)}}}'

    return FakeClient()


@pytest.fixture
def lake(spark, tmp_path):
    return ParquetLake(spark, str(tmp_path))


@pytest.fixture
def video_list(spark):
    return create_local_frame(
        spark, [["a"], ["b"], ["a"], [""], [None]], "video_id string"
    )


def make_responses_df(spark, *bodies):
    rows = (
        (response_id, DAILY_VIDEO.name, "v", service.HTTP_OK, body)
        for response_id, body in enumerate(bodies)
    )
    schema = "response_id long, report_name string, video_id string, http_status int, body string"
    return create_local_frame(spark, rows, schema)


def test_lands_both_reports_under_same_run_timestamp(spark, video_list, lake, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    flaky_client = client(failures={(DAILY_VIDEO.name, "a"): 2}, calls=calls)
    assert land_reports(
        video_list, flaky_client, lake, NOW, retries=service.NO_WAIT_RETRY_POLICY
    ).landed
    assert calls.value == 4 + 2
    for report in VIDEO_REPORTS:
        run_df = spark.read.parquet(
            f"{tmp_path}/raw/source=videoanalytics_v2/report={report.name}/run_ts=20250905120000"
        )
        assert run_df.columns == sorted(report.source_names)
        assert values(run_df, "day") == [
            "2023-08-23/2025-09-05/video==a",
            "2023-08-23/2025-09-05/video==b",
        ]


def test_no_report_lands_when_one_request_exhausts_retries(video_list, lake):
    failing_client = client(failures={(VIDEO_DEVICE.name, "b"): 3})
    result = land_reports(
        video_list, failing_client, lake, NOW, retries=service.NO_WAIT_RETRY_POLICY
    )
    assert not result.landed
    assert collect_sorted(result.exhausted, "report_name", "video_id", "attempts") == [
        (VIDEO_DEVICE.name, "b", 3)
    ]
    assert lake.runs(VIDEO_REPORTS).isEmpty()


def test_every_attempt_is_recorded(video_list, lake):
    flaky_client = client(failures={(DAILY_VIDEO.name, "a"): 2})
    result = land_reports(
        video_list,
        flaky_client,
        lake,
        NOW,
        reports=[DAILY_VIDEO],
        retries=service.NO_WAIT_RETRY_POLICY,
    )
    attempts = collect_sorted(result.responses, "video_id", "attempt", "http_status")
    assert attempts == [("a", 1, 0), ("a", 2, 0), ("a", 3, 200), ("b", 1, 200)]
    assert "made-up outage" in values(result.responses, "body")[0]
    outcomes_df = summarise_request_outcomes(result.responses, video_list)
    assert collect_sorted(outcomes_df, "video_id", "attempts", "wait_seconds") == [
        ("a", 3, 6),
        ("b", 1, 0),
    ]


def test_rerun_overwrites_only_its_own_partition(video_list, lake):
    for run_time, views in ((august_timestamp(1), 1), (NOW, 2), (NOW, 3)):
        land_reports(
            video_list,
            client(views),
            lake,
            run_time,
            reports=[DAILY_VIDEO],
            retries=service.NO_WAIT_RETRY_POLICY,
        )
    assert values(lake.read_run(DAILY_VIDEO, august_timestamp(1)), "views") == [
        "1",
        "1",
    ]
    assert values(lake.read_run(DAILY_VIDEO, NOW), "views") == ["3", "3"]


@pytest.mark.parametrize(
    ("failures", "waits", "status"),
    [(0, [], 200), (1, [2], 200), (2, [2, 4], 200), (3, [2, 4], 0)],
)
def test_retries_back_off_exponentially_then_throttle(failures, waits, status):
    sleep_durations = []
    parameters = {"startDate": "", "endDate": "", "filters": ""}
    request = {"report_name": "r", "video_id": "v", "parameters": parameters}
    policy = service.RetryPolicy(sleep=sleep_durations.append)
    response = service.send_with_retries(
        client(failures={("r", "v"): failures}), policy, request
    )
    assert (response["http_status"], response["attempts"], sleep_durations[:-1]) == (
        status,
        len(waits) + 1,
        waits,
    )
    assert 0 <= sleep_durations[-1] <= 1


def test_http_client_sends_query_and_returns_error_response(monkeypatch):
    sent_requests = []

    def raise_rate_limit_error(request, timeout):
        sent_requests.append(request)
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(service, "urlopen", raise_rate_limit_error)
    parameters = service.build_query_parameters(
        VIDEO_DEVICE, date(2024, 1, 1), date(2024, 2, 1)
    )
    # The URL and token are dummy values.
    http_client = service.HttpClient(
        "https://service.invalid/reports", token=lambda: "not-a-token"
    )
    assert http_client.send({"parameters": parameters}, attempt=1) == (429, "slow down")
    query = parse_qs(urlsplit(sent_requests[0].full_url).query)
    assert query["dimensions"] == ["day,deviceType"]
    assert query["metrics"] == ["engagedViews,estimatedMinutesWatched,views"]
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-token"


def test_flatten_preserves_literal_text_of_values(spark):
    literals = [
        "12",
        "-0",
        "1.50",
        "1e-05",
        "1E+2",
        "0.1234567890123456789",
        "123456789012345678901234567890",
        "true",
    ]
    cells = [*literals, "null", r'"a \"1.50\", b"', '"1.50]"']
    body = f'{{"rows": [{", ".join(f"[0.0, {cell}]" for cell in cells)}], {HEADERS}}}'
    actual = collect_sorted(
        flatten_api_responses(make_responses_df(spark, body), DAILY_VIDEO),
        "row_no",
        "views",
    )
    assert [views for _, views in actual] == [*literals, None, 'a "1.50", b', "1.50]"]


@pytest.mark.parametrize("indent", [None, 2])
def test_skip_pattern_consumes_consecutive_integers_in_one_match(indent):
    rows_json = json.dumps([list(range(100))] * 3, indent=indent)
    assert re.findall(_SKIP_TOKEN_PATTERN, rows_json) == [rows_json]


@pytest.mark.parametrize("comma", [",", ", ", "\r\n\t, "])
def test_flatten_preserves_literals_between_integers_and_in_ragged_rows(spark, comma):
    literals = ["0", "100", "100.10", "100e2", "-100", "-0", "-0.0", "false"]
    rows = [
        *(["10", cell, "20"] for cell in literals),
        ["10", "null"],
        ["10", '"1, 2.50, 3"'],
        ["1.0"],
        [],
    ]
    body = f'{{{HEADERS}, "rows": [{comma.join(f"[{comma.join(row)}]" for row in rows)}{comma}null]}}'
    expected = [("10", cell) for cell in (*literals, None, "1, 2.50, 3")] + [
        ("1.0", None),
        (None, None),
        (None, None),
    ]
    flattened_df = flatten_api_responses(
        make_responses_df(spark, body, None, body), DAILY_VIDEO
    )
    assert [
        row[2:]
        for row in collect_sorted(flattened_df, "response_id", "row_no", "day", "views")
    ] == expected * 2


def test_large_response_is_not_truncated(spark):
    body = f'{{{HEADERS}, "rows": {json.dumps([["2025-01-01", n] for n in range(50_000)] + [["last", 0.5]])}}}'
    flattened_df = flatten_api_responses(make_responses_df(spark, body), DAILY_VIDEO)
    assert collect_sorted(flattened_df.filter("row_no >= 50000"), "day", "views") == [
        ("2025-01-01", "49999"),
        ("last", "0.5"),
    ]


def test_malformed_bodies_yield_no_rows_and_are_reported_as_invalid(spark):
    valid_body = f'{{{HEADERS}, "rows": [["d", 1]]}}'
    # These bodies are intentionally malformed.
    malformed = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body[:-4],
        f"{valid_body} x",
        f"[{valid_body}]",
        '{"rows": [["d", 1]]}',
    ]
    malformed += [
        valid_body.replace('"', "'"),
        valid_body.replace("1]", "01]"),
        valid_body + "}",
        valid_body + "]",
    ]
    malformed += [
        "{}," + valid_body,
        valid_body + ",{}",
        valid_body + ",{}] junk",
        f"{valid_body},{valid_body}",
    ]
    responses_df = make_responses_df(
        spark, *malformed, f"{{{HEADERS}}}", f'{{{HEADERS}, "rows": []}}'
    )
    assert values(flatten_api_responses(responses_df, DAILY_VIDEO), "response_id") == []
    assert values(
        get_invalid_responses(responses_df, DAILY_VIDEO), "response_id"
    ) == list(range(len(malformed)))


def test_video_list_is_parsed_with_standard_csv_quoting(spark, tmp_path):
    (tmp_path / "videos.csv").write_text(
        'title,id\n"One, ""two""\nthree",a\nagain,a\nback\\, A\nnone,\n'
    )
    videos_df = read_video_list(spark, str(tmp_path / "videos.csv"), id_column="id")
    assert collect_sorted(get_video_ids(videos_df)) == [(" A", 1), ("a", 2)]
