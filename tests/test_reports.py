"""Test the business reports on small inputs against hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from reissue.plans import reports, staged
from tests.builders import (
    august_timestamp,
    collect_sorted,
    make_referral_row,
    make_video_row,
)

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
JULY = date(2025, 7, 1)


def date_at_offset(days):
    return JULY + timedelta(days)


def make_daily_view_rows(video_id, views_by_day):
    return [
        make_video_row(video_id=video_id, day=str(date_at_offset(day)), views=views)
        for day, views in views_by_day.items()
    ]


def test_daily_overview_rounds_amounts_before_summing(on_rows):
    result_df = on_rows(
        reports.channel_daily_overview,
        raw_daily_video=[
            make_video_row(video_id=video_id, views="5", estimated_revenue="0.005")
            for video_id in ("a", None)
        ],
        raw_commissions=[
            make_referral_row(date_shipped="2025-07-01 23:59:59", commission=amount)
            for amount in ("2", "2", "-0.5")
        ],
        raw_orders=[
            make_referral_row(order_date=day, qty_ordered="3")
            for day in ("2025-07-01", "2025-07-02", "")
        ],
        raw_daily_clicks=[
            make_referral_row(snapshot_date="2025-07-01", daily_clicks="4")
        ]
        * 2,
    )
    assert collect_sorted(result_df) == [
        (JULY, 10, 8, 3, Decimal("0.02"), Decimal("3.50"), Decimal("3.52"), 37.5),
        (date_at_offset(1), 0, 0, 3, 0, 0, 0, None),
    ]


def test_lifetime_totals_deduplicate_restated_days_and_rank_ties_equally(on_rows):
    history = [
        make_video_row(1, video_id="a", views="999"),
        make_video_row(
            2, video_id="a", views="30", estimated_revenue="1", subscribers_gained="4"
        ),
        make_video_row(
            1,
            video_id="a",
            day="2025-07-09",
            views="10",
            subscribers_lost="5",
            estimated_minutes_watched="7",
        ),
        make_video_row(1, video_id="b", views="40"),
        make_video_row(1, video_id="c", views=None),
        make_video_row(1, video_id="undated", day=None),
    ]
    videos = [{"video_id": "a", "title": title} for title in ("Second", "First", None)]
    assert collect_sorted(
        on_rows(
            reports.video_lifetime_totals, raw_daily_video=history, video_list=videos
        )
    ) == [
        ("a", "First", JULY, date_at_offset(8), 2, 40, 7, -1, 1, 25.0, 1),
        ("b", None, JULY, JULY, 1, 40, 0, 0, 0, 0.0, 1),
        ("c", None, JULY, JULY, 1, 0, 0, 0, 0, None, 3),
    ]


def test_rolling_windows_count_calendar_days(on_rows):
    history = make_daily_view_rows(
        "a", {0: "1", 6: "10", 7: "100", 27: None, 28: "1000"}
    )
    assert collect_sorted(
        on_rows(reports.video_rolling_views, raw_daily_video=history).drop(
            "video_id", "activity_date"
        )
    ) == [
        (0, 1, 1, 1, 1),
        (6, 10, 11, 11, 11),
        (7, 100, 110, 111, 111),
        (27, 0, 0, 111, 111),
        (28, 1000, 1000, 1110, 1111),
    ]


def test_spike_requires_enough_baseline_days_and_over_four_times_exact_median(on_rows):
    even_length_baseline = dict(enumerate("1 2 3 5 8 9 9 9".split()))
    flat_baseline = dict.fromkeys(range(7), "1")
    history = [
        *make_daily_view_rows("above", even_length_baseline | {8: "27"}),
        *make_daily_view_rows("exactly four times", even_length_baseline | {8: "26"}),
        *make_daily_view_rows("only twenty", flat_baseline | {7: "20"}),
        *make_daily_view_rows("first day still counts", flat_baseline | {28: "21"}),
        *make_daily_view_rows("first day too old", flat_baseline | {29: "21"}),
    ]
    assert collect_sorted(on_rows(reports.view_spikes, raw_daily_video=history)) == [
        ("above", date_at_offset(8), 27, 8, 6.5),
        ("first day still counts", date_at_offset(28), 21, 7, 1.0),
    ]


def test_device_mix_maps_unknown_devices_to_other_and_has_null_share_without_views(
    on_rows,
):
    history = [
        make_video_row(views="6", estimated_minutes_watched="9"),
        make_video_row(device_type="tv"),
        make_video_row(device_type=None, video_id=None),
        make_video_row(day="2025-08-31", views="0"),
    ]
    assert collect_sorted(
        on_rows(reports.device_mix_monthly, raw_video_device=history)
    ) == [
        (JULY, "OTHER", 1, 2, 0, 0.25),
        (JULY, "TV", 1, 6, 9, 0.75),
        (date(2025, 8, 1), "TV", 1, 0, 0, None),
    ]


def test_rollup_distinguishes_subtotals_from_null_keys(on_rows):
    sale = make_referral_row(
        associate_tracking_id="t",
        category_name="Toys",
        qty_shipped="2",
        revenue="10",
        commission="1",
    )
    refund = make_referral_row(
        associate_tracking_id="t",
        category_name="",
        is_return="1",
        revenue="-5",
        commission="-0.5",
    )
    refund_commission = Decimal("-0.5")
    totals = (3, 4, 1, 15, Decimal("1.5"), Decimal("-0.5"), 0.25)
    assert collect_sorted(
        on_rows(reports.commission_rollup, raw_commissions=[sale, sale, refund])
    ) == [
        (0, None, None, None, *totals),
        (1, 2024, None, None, *totals),
        (2, 2024, "t", None, *totals),
        (3, 2024, "t", None, 1, 0, 1, -5, refund_commission, refund_commission, None),
        (3, 2024, "t", "Toys", 2, 4, 0, 20, 2, 0, 0.0),
    ]


def test_top_products_breaks_tenth_place_tie_by_lowest_asin(on_rows):
    commissions = [
        *((asin, 20 - i) for i, asin in enumerate("abcdefghi")),
        ("z", 5),
        ("y", 50),
        ("y", -45),
    ]
    history = [
        make_referral_row(product_asin=asin, commission=str(amount))
        for asin, amount in commissions
    ]
    history.append(
        make_referral_row(
            date_shipped="2024-04-30",
            product_asin="z",
            product_name="Kite",
            qty_shipped="2",
        )
    )
    actual = collect_sorted(
        on_rows(reports.top_products_monthly, raw_commissions=history)
    )
    assert "".join(asin for _, _, asin, *_ in actual) == "abcdefghiyz"
    assert actual[-2:] == [(MARCH, 10, "y", None, 0, 5), (APRIL, 1, "z", "Kite", 2, 0)]


def test_shipments_match_orders_within_thirty_days(on_rows):
    join_key = {"product_asin": "p", "associate_tracking_id": "t"}
    orders = [
        make_referral_row(order_date=day, **join_key)
        for day in ("2024-02-20", "2024-03-01 23:00:00", "2024-03-01")
    ]
    orders += [
        make_referral_row(order_date="2024-04-02", **join_key),
        make_referral_row(order_date="2024-03-01", product_asin="p"),
    ]
    shipments = [
        make_referral_row(date_shipped=f"2024-{day}", qty_shipped="2", **join_key)
        for day in ("03-01", "03-31", "04-01")
    ]
    shipments += [
        shipments[1],
        make_referral_row(product_asin="p", qty_shipped="1"),
        make_referral_row(qty_shipped="0", **join_key),
    ]
    assert collect_sorted(
        on_rows(
            reports.order_to_shipment_lag, raw_commissions=shipments, raw_orders=orders
        )
    ) == [
        (MARCH, None, 1, 1),
        (MARCH, 0, 1, 2),
        (MARCH, 30, 2, 4),
        (APRIL, None, 1, 2),
    ]


def test_shared_product_names_group_asins_transitively(on_rows):
    def make_product_rows(*pairs):
        return [
            make_referral_row(product_asin=asin, product_name=name)
            for asin, name in pairs
        ]

    result_df = on_rows(
        reports.product_identity_groups,
        raw_commissions=make_product_rows(
            ("c", "Kite"), ("b", " Kite "), ("d", "kite"), ("d", ""), ("", "Kite")
        ),
        raw_orders=make_product_rows(("b", "Red kite"), ("a", "Red kite"), ("e", " ")),
    )
    assert collect_sorted(result_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_commission_is_allocated_by_views_and_remainder_is_unattributed(on_rows):
    commission_by_asin = {"p": "8", "q": "3", None: "1"}
    views_by_video = {"a": "30", "b": "10", "c": "0"}
    result_df = on_rows(
        reports.video_commission_attribution,
        raw_commissions=[
            make_referral_row(product_asin=asin, commission=amount)
            for asin, amount in commission_by_asin.items()
        ],
        raw_daily_video=[
            make_video_row(video_id=video_id, day="2024-03-31", views=views)
            for video_id, views in views_by_video.items()
        ],
        video_list=[
            {"video_id": video_id, "product_asin": asin}
            for video_id, asin in ("ap", "ap", "bp", "cp", "cq")
        ],
    )
    assert collect_sorted(result_df) == [
        (MARCH, None, 2, 4.0),
        (MARCH, "a", 1, 6.0),
        (MARCH, "b", 1, 2.0),
    ]


def test_as_of_query_excludes_rows_loaded_after_cutoff(on_rows):
    history = [
        make_video_row(1, views="1", wh_loaded_at=august_timestamp(19, 0)),
        make_video_row(2, views="2", wh_loaded_at=august_timestamp(19, 1)),
    ]
    result_df = on_rows(staged.daily_video_as_of, raw_daily_video=history)
    assert collect_sorted(result_df, "views", "last_refreshed_utc") == [
        (1, august_timestamp(1))
    ]


@pytest.fixture
def restated():
    """Return history where one key changes from 5 to 9 views and back, and is missing from one intermediate run."""
    history = (1, "5"), (1, "5"), (3, "5"), (4, "9"), (5, "5"), (None, "7")
    v1_rows = [make_video_row(run, views=views) for run, views in history]
    return [
        *v1_rows,
        make_video_row(2, video_id="v2"),
        make_video_row(4, video_id="v2", views="many"),
    ]


def test_reverted_value_starts_new_validity_period(on_rows, restated):
    result_df = on_rows(staged.video_metric_versions, raw_daily_video=restated).filter(
        "video_id = 'v1'"
    )
    assert collect_sorted(
        result_df, "period_no", "valid_from", "valid_to", "runs_seen", "views"
    ) == [
        (1, august_timestamp(1), august_timestamp(4), 2, "5"),
        (2, august_timestamp(4), august_timestamp(5), 1, "9"),
        (3, august_timestamp(5), None, 1, "5"),
    ]


def test_restatements_compare_against_previous_run_containing_key(on_rows, restated):
    assert collect_sorted(
        on_rows(staged.restatements_by_run, raw_daily_video=restated)
    ) == [
        (august_timestamp(1), 1, 0, 0, 0, 0),
        (august_timestamp(2), 1, 0, 0, 0, 0),
        (august_timestamp(3), 0, 0, 1, 0, 0),
        (august_timestamp(4), 0, 2, 0, 4, 0),
        (august_timestamp(5), 0, 1, 0, 0, 4),
    ]


def test_restatement_lookback_five_week_bucket_starts_at_35_days(on_rows, restated):
    lookback_df = on_rows(staged.restatement_reach, raw_daily_video=restated)
    assert collect_sorted(lookback_df) == [(4, 3, 2, 4, 0.5), (5, 1, 1, 4, 1.0)]


def test_refresh_changes_count_duplicate_rows(on_rows):
    before = [
        make_referral_row(refresh="2025-01-01", commission="2", seller=seller)
        for seller in ("s", "s", "s", None)
    ]
    after = [
        make_referral_row(refresh="2025-02-01", commission="2", seller=seller)
        for seller in ("s", "s", "")
    ]
    assert collect_sorted(
        on_rows(staged.refresh_changes, raw_commissions=before + after).drop(
            "refresh_date"
        )
    ) == [
        ("2024-export-2025-01-01.csv", None, 0, 4, 0, 8),
        ("2024-export-2025-02-01.csv", "2024-export-2025-01-01.csv", 2, 1, 2, -2),
    ]
