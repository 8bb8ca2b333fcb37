from datetime import timedelta

import pytest

from reissue.quality import checks, freshness
from reissue.registry import COMMISSIONS, DAILY_VIDEO, VIDEO_DEVICE
from tests.builders import (
    august_timestamp,
    history,
    collect_sorted,
    make_referral_row,
    values,
    make_video_row,
)


def test_nulls_fail_only_not_null_and_invalid_values_fail_only_accepted_values(spark):
    history_df = history(
        spark,
        VIDEO_DEVICE,
        [make_video_row(device_type=device) for device in ("TV", None, "", "tv", "tv")],
    )
    results_df = checks.run_checks(
        checks.get_tables_to_check({VIDEO_DEVICE: history_df})
    )
    failures = collect_sorted(
        results_df.filter("status = 'fail'"), "column_name", "test_name", "failing_rows"
    )
    assert failures == [
        ("device_type", "accepted_values", 3),
        ("device_type", "not_null", 1),
    ]
    assert results_df.count() == 5


def test_runs_custom_checks(spark):
    custom_checks = {
        "numbers": [
            checks.Check("positive", "id", lambda value: value <= 0),
            checks.not_null("id"),
        ]
    }
    assert collect_sorted(
        checks.run_checks({"numbers": spark.range(-2, 5)}, custom_checks)
    ) == [
        ("numbers", "id", "not_null", 0, "pass"),
        ("numbers", "id", "positive", 3, "fail"),
    ]


@pytest.mark.parametrize(
    ("days", "seconds", "status"),
    [(-1, 0, "pass"), (3, 0, "pass"), (3, 1, "warn"), (7, 0, "warn"), (7, 1, "error")],
)
def test_age_equal_to_freshness_threshold_is_not_a_breach(spark, days, seconds, status):
    history_df = history(
        spark,
        DAILY_VIDEO,
        [make_video_row(1, wh_loaded_at=august_timestamp(30)), make_video_row(None)],
    )
    freshness_df = freshness.check_freshness(
        {DAILY_VIDEO: history_df}, august_timestamp(1) + timedelta(days, seconds)
    )
    assert values(freshness_df, "status") == [status]


def test_freshness_thresholds_are_per_source_and_empty_source_is_error(spark):
    histories = {
        DAILY_VIDEO: history(spark, DAILY_VIDEO, []),
        COMMISSIONS: history(
            spark, COMMISSIONS, [make_referral_row(refresh="2025-08-01")]
        ),
    }
    freshness_df = freshness.check_freshness(histories, august_timestamp(9, hour=0))
    assert collect_sorted(freshness_df, "age_seconds", "status") == [
        (None, "error"),
        (8 * 86_400, "warn"),
    ]
    relaxed_thresholds = {
        COMMISSIONS.history: freshness.FreshnessThresholds(
            timedelta(days=10), timedelta(days=20)
        )
    }
    assert values(
        freshness.check_freshness(histories, august_timestamp(9), relaxed_thresholds),
        "status",
    ) == ["pass"]
