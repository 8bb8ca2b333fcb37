from datetime import date
from decimal import Decimal

import pytest

from reissue.jobs.refresh import publish_models
from reissue.models import staging
from reissue.registry import COMMISSIONS, DAILY_VIDEO, VIDEO_REPORTS
from tests.builders import (
    august_timestamp,
    history,
    collect_sorted,
    make_referral_row,
    values,
    make_video_row,
)


def test_deduplication_keeps_latest_row_without_merging_columns(spark):
    rows = [
        make_video_row(2, video_id="newer run", views="2"),
        make_video_row(
            1,
            video_id="newer run",
            views="9",
            likes="9",
            wh_loaded_at=august_timestamp(20),
        ),
        make_video_row(1, video_id="absent later"),
        make_video_row(None, video_id="no run time", views="3"),
        make_video_row(2, video_id="no run time"),
        make_video_row(
            1, video_id="later load", views="4", wh_loaded_at=august_timestamp(3)
        ),
        make_video_row(1, video_id="later load", views="8"),
        make_video_row(1, video_id=None, views="10"),
        make_video_row(1, video_id=None, views="5"),
        make_video_row(1, video_id=None, views=None),
    ]
    staged_df = staging.staged(history(spark, DAILY_VIDEO, rows), DAILY_VIDEO)
    expected = {
        "newer run": 2,
        "absent later": 1,
        "no run time": 3,
        "later load": 4,
        None: 5,
    }
    assert dict(collect_sorted(staged_df, "video_id", "views")) == expected
    assert values(staged_df, "likes") == [None] * 5


def test_only_latest_record_per_key_is_validated(spark):
    valid_latest_rows = [
        make_video_row(1, views="x"),
        make_video_row(2, views=" 7 ", estimated_revenue="0.005", comments="many"),
    ]
    malformed_latest_rows = [
        make_video_row(1, video_id="v2"),
        make_video_row(2, video_id="v2", views="", likes="12.0"),
    ]
    history_df = history(spark, DAILY_VIDEO, valid_latest_rows + malformed_latest_rows)
    assert collect_sorted(
        staging.staged(history_df, DAILY_VIDEO), "views", "ad_revenue_usd"
    ) == [(7, Decimal("0.01"))]
    assert values(
        staging.get_quarantined_records(history_df, DAILY_VIDEO), "malformed_columns"
    ) == [["likes", "views"]]
    assert (
        staging.staged(
            history(spark, DAILY_VIDEO, valid_latest_rows), DAILY_VIDEO, strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match=r"malformed likes: 12\.0"):
        staging.staged(history_df, DAILY_VIDEO, strict=True).count()


def test_video_view_reflects_appends_to_history_table(spark, warehouse):
    publish_models(warehouse, [DAILY_VIDEO])
    view = f"{warehouse.prefix}dev.stg_daily_video"
    assert spark.table(view).isEmpty()
    warehouse.history(DAILY_VIDEO).append(
        history(spark, DAILY_VIDEO, [make_video_row(1, views="5")])
    )
    assert values(spark.table(view), "views") == [5]
    warehouse.history(DAILY_VIDEO).append(
        history(spark, DAILY_VIDEO, [make_video_row(2, views="five")])
    )
    assert spark.table(view).isEmpty()
    assert values(spark.table(f"{view}_quarantine"), "views") == ["five"]


def test_strict_referral_view_uses_latest_file_per_year_and_ignores_superseded_errors(
    spark, warehouse
):
    publish_models(warehouse, [COMMISSIONS], strict=True)
    rows = [
        make_referral_row(2023, "2025-08-01", seller=""),
        make_referral_row(2024, "2025-09-01", revenue="$5"),
        *[
            make_referral_row(
                2024,
                "2025-09-02",
                seller="kept",
                date_shipped="2023-12-31 23:59:59",
                revenue="",
            )
        ]
        * 2,
        make_referral_row(
            2024, "2025-09-02", source_csv="2024-export-2025-9-2.csv", revenue="$5"
        ),
    ]
    warehouse.history(COMMISSIONS).append(history(spark, COMMISSIONS, rows))
    actual = collect_sorted(
        spark.table(f"{warehouse.prefix}dev.stg_commissions"),
        "seller",
        "date_shipped",
        "revenue",
    )
    assert actual == [
        (None, date(2023, 3, 1), None),
        *[("kept", date(2023, 12, 31), None)] * 2,
    ]


@pytest.mark.parametrize("report", VIDEO_REPORTS, ids=lambda report: report.model)
def test_published_views_match_staging_model_on_edge_cases(spark, warehouse, report):
    null_or_empty_keys = [
        {column: value} for column in report.key for value in (None, "")
    ]
    rows = [
        make_video_row(run, views=views, **key)
        for key in null_or_empty_keys
        for run in (1, 2)
        for views in ("5", "10", None)
    ]
    rows += [make_video_row(None, views="3"), make_video_row(2)]
    history_df = history(spark, report, rows * 2)
    warehouse.history(report).append(history_df)
    model_df = publish_models(warehouse, [report])[report]
    assert values(model_df, "views") == [3] + [5] * (len(null_or_empty_keys) - 1)
    assert collect_sorted(model_df) == collect_sorted(
        staging.staged(history_df, report)
    )
    quarantine_df = spark.table(f"{warehouse.prefix}dev.{report.model}_quarantine")
    assert collect_sorted(quarantine_df, "day", "views") == [("", "5")]
    assert collect_sorted(quarantine_df) == collect_sorted(
        staging.get_quarantined_records(history_df, report)
    )
