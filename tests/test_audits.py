"""Audit tests on small inputs with hand-computed expected results. All data quality issues are synthetic."""

from datetime import date

from reissue.plans import audits, loading, replacing, steps
from reissue.registry import DAILY_VIDEO, ORDERS
from reissue.sources.drop import DropFolder
from tests.builders import (
    august_timestamp,
    make_csv_line,
    collect_sorted,
    make_referral_row,
    make_video_row,
    write_export,
)

HEADER = ",".join(ORDERS.source_names)


def export_file_name(day, year=2024):
    return f"{year}-Fee-Orders-2025-08-{day:02d}.csv"


def drop(files):
    """Build the drop_files and drop_lines rows for files that arrived in the given order."""
    file_rows = [
        {"file_id": n, "file_name": name, "arrived_at": august_timestamp(n + 1)}
        for n, name in enumerate(files)
    ]
    line_rows = [
        {"file_id": n, "line_no": 10 * line_index, "line_text": text}
        for n, lines in enumerate(files.values())
        for line_index, text in enumerate(lines)
    ]
    return {"drop_files": file_rows, "drop_lines": line_rows}


def make_lake_object(run_day, columns, name="data"):
    return {
        "object_id": hash((run_day, name)),
        "object_key": f"{DAILY_VIDEO.lake_folder}/run_ts=202508{run_day:02d}060000/{name}.parquet",
        "arrived_at": august_timestamp(run_day, len(name)),
        "column_names": columns and [name for name, _ in columns],
        "column_types": columns and [data_type for _, data_type in columns],
    }


def test_finds_duplicate_keys_within_run(on_rows):
    daily_rows = [
        make_video_row(1),
        make_video_row(1),
        make_video_row(1, views=None, wh_loaded_at=august_timestamp(9)),
        make_video_row(2),
    ]
    device_rows = [
        make_video_row(None),
        make_video_row(None),
        make_video_row(None, device_type="tv"),
    ]
    assert collect_sorted(
        on_rows(
            audits.duplicate_run_keys,
            raw_daily_video=daily_rows,
            raw_video_device=device_rows,
        )
    ) == [
        ("raw_daily_video", august_timestamp(1), "v1", "2025-07-01", None, 3, 2, 2),
        ("raw_video_device", None, "v1", "2025-07-01", "TV", 2, 1, 1),
    ]


def test_finds_keys_missing_from_latest_run(on_rows):
    history = [
        make_video_row(run_day, day=day)
        for run_day, day in (
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (3, "c"),
            (1, "d"),
            (None, "d"),
        )
    ]
    assert collect_sorted(
        on_rows(
            audits.stale_video_keys,
            raw_daily_video=[*history, make_video_row(2, video_id=None)],
        )
    ) == [
        (None, 1, 1, august_timestamp(2), august_timestamp(2), True),
        ("v1", 4, 2, august_timestamp(1), august_timestamp(2), False),
    ]


def test_finds_gaps_between_valid_dates(on_rows):
    days = (
        "2024-02-27",
        "2024-02-28",
        "2024-03-01",
        "2024-03-01",
        "2024-3-3",
        "2024-03-05",
    )
    assert collect_sorted(
        on_rows(
            audits.video_day_gaps,
            raw_daily_video=[make_video_row(day=day) for day in days],
        )
    ) == [
        ("v1", date(2024, 2, 29), date(2024, 2, 29), 1),
        ("v1", date(2024, 3, 2), date(2024, 3, 4), 3),
    ]


def test_reports_video_list_coverage(on_rows):
    result = on_rows(
        audits.video_list_coverage,
        video_list=[
            {"video_id": video_id} for video_id in ("v1", "v1", "half", "new", None)
        ],
        raw_daily_video=[
            make_video_row(1),
            make_video_row(2),
            make_video_row(1, video_id="V1"),
        ],
        raw_video_device=[
            make_video_row(3, day="soon"),
            make_video_row(None, video_id="half"),
        ],
    )
    assert collect_sorted(result) == [
        ("V1", "unlisted", 1, 0, august_timestamp(1)),
        ("half", "one_report", 0, 1, None),
        ("new", "never_loaded", 0, 0, None),
        ("v1", "covered", 1, 0, august_timestamp(3)),
    ]


def test_reconciles_device_totals_with_daily_views(on_rows):
    daily_rows = [
        make_video_row(video_id=video_id, views="2")
        for video_id in ("agrees", "restated", "short", "alone")
    ]
    device_rows = [
        make_video_row(video_id=video_id) for video_id in ("agrees", "short")
    ]
    device_rows += [
        make_video_row(video_id="agrees", device_type=None),
        make_video_row(2, video_id="restated", views="3"),
    ]
    device_rows += [make_video_row(video_id="orphan", views=None)]
    result = on_rows(
        audits.reconcile_device_totals,
        raw_daily_video=daily_rows,
        raw_video_device=device_rows,
    )
    assert collect_sorted(result.drop("activity_date")) == [
        ("alone", "no_device_rows", 2, None, False),
        ("orphan", "no_daily_row", None, 0, False),
        ("restated", "differs", 2, 3, False),
        ("short", "differs", 2, 1, True),
    ]


def test_reconciles_orders_with_daily_trends(on_rows):
    orders = [
        make_referral_row(order_date=f"2024-03-0{day}", qty_ordered="1")
        for day in (1, 1, 2, 3, 4)
    ]
    trends = [
        make_referral_row(
            snapshot_date=f"2024-03-0{day}",
            qty_ordered_all=total_qty,
            qty_ordered_amz=amz_qty,
        )
        for day, total_qty, amz_qty in (
            (1, "1", "1"),
            (1, "1", "1"),
            (2, "5", "5"),
            (3, "1", "2"),
        )
    ]
    result = on_rows(
        audits.reconcile_orders_with_trends, raw_orders=orders, raw_daily_clicks=trends
    )
    assert [row[1:] for row in collect_sorted(result)] == [
        (2, 2, 2, "match"),
        (1, 5, 5, "differs"),
        (1, 1, 2, "trend_inconsistent"),
        (1, 0, 0, "no_trend_rows"),
    ]


def test_load_paths_differ_for_file_with_swapped_columns(on_rows):
    swapped_header = HEADER.replace("Category,Name", "Name,Category")
    lines = [
        make_csv_line(ORDERS, product_name="Kite"),
        *[make_csv_line(ORDERS, link_type="")] * 2,
    ]
    result = on_rows(
        replacing.reconcile_load_paths,
        **drop({export_file_name(1): [swapped_header, *lines]}),
    )
    assert collect_sorted(result) == [("Fee-Orders", 2024, 3, 3, 1, 1)]


def test_malformed_values_are_blocking_only_in_current_rows(on_rows):
    daily_rows = [
        make_video_row(1, video_id=video_id, views="12.0") for video_id in ("v1", "v2")
    ]
    daily_rows.append(make_video_row(2, likes="", comments="x"))
    sales_rows = [
        make_referral_row(refresh="2025-01-01", revenue="$5"),
        make_referral_row(revenue="", qty_shipped="2147483648"),
    ]
    assert collect_sorted(
        on_rows(
            audits.malformed_values,
            raw_daily_video=daily_rows,
            raw_commissions=sales_rows,
        )
    ) == [
        ("raw_commissions", "qty_shipped", "2147483648", 1, 1),
        ("raw_commissions", "revenue", "$5", 1, 0),
        ("raw_daily_video", "likes", "", 1, 1),
        ("raw_daily_video", "views", "12.0", 2, 1),
    ]


def test_profile_counts_code_points_and_includes_empty_tables(on_rows):
    history = [
        make_video_row(views=text) for text in (None, "", " a", "a", "a", "A", "😀é語")
    ]
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted(
            on_rows(audits.profile_raw_columns, raw_daily_video=history)
        )
    }
    assert len(profile) == 46
    assert profile["raw_daily_video", "views"] == (7, 1, 1, 1, 5, 3)
    assert profile["raw_orders", "link_type"] == (0, 0, 0, 0, 0, None)


def test_age_equal_to_freshness_threshold_is_not_a_breach(on_rows):
    history = [
        make_video_row(
            s3_run_ts=august_timestamp(27, 12), wh_loaded_at=august_timestamp(27, 13)
        ),
        make_video_row(1, wh_loaded_at=august_timestamp(29)),
    ]
    timeline = collect_sorted(
        on_rows(audits.freshness_timeline, raw_daily_video=history),
        "check_date",
        "status",
    )
    assert (timeline[0][0], timeline[-1][0]) == (date(2025, 8, 27), date(2025, 9, 5))
    assert [status for _, status in timeline] == [
        "error",
        *["pass"] * 3,
        *["warn"] * 4,
        "error",
        "error",
    ]


def test_run_is_late_if_loaded_after_newer_run(on_rows):
    history = [
        make_video_row(1, wh_loaded_at=august_timestamp(9)),
        make_video_row(2, wh_loaded_at=august_timestamp(10)),
    ]
    history += [make_video_row(2), make_video_row(None)]
    assert collect_sorted(
        on_rows(loading.load_ledger, raw_daily_video=history).drop("table_name")
    ) == [
        (None, 1, None, august_timestamp(1, 7), august_timestamp(1, 7), False),
        (
            "20250801060000",
            1,
            august_timestamp(1),
            august_timestamp(9),
            august_timestamp(9),
            True,
        ),
        (
            "20250802060000",
            2,
            august_timestamp(2),
            august_timestamp(2, 7),
            august_timestamp(10),
            False,
        ),
    ]


def test_older_batch_is_pending_until_loaded(on_rows):
    result = on_rows(
        loading.pending_batches,
        raw_daily_video=[make_video_row(2)],
        raw_orders=[make_referral_row(source_csv=export_file_name(9))],
        lake_objects=[
            make_lake_object(1, None),
            make_lake_object(1, None, "second"),
            make_lake_object(2, None),
        ],
        **drop({export_file_name(9): [], export_file_name(3): [], "notes.csv": []}),
    )
    assert collect_sorted(result) == [
        (
            "raw_daily_video",
            "20250801060000",
            august_timestamp(1),
            august_timestamp(1, 6),
        ),
        (
            "raw_orders",
            export_file_name(3),
            august_timestamp(3, 0),
            august_timestamp(2),
        ),
    ]


def test_line_count_scans_only_rejected_files(spark, tmp_path):
    write_export(tmp_path, ORDERS, [make_csv_line(ORDERS)])
    for name, text in {
        "notes.txt": "a\nb\n",
        "_hidden.csv": "a\n",
        "empty.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    rejects_df = steps.landing_rejects(
        spark, "no snapshot", DropFolder(spark, str(tmp_path))
    )
    assert collect_sorted(rejects_df, "file_name", "line_count") == [
        ("_hidden.csv", None),
        ("empty.csv", 0),
        ("notes.txt", 2),
    ]
    assert {path.rpartition("/")[2] for path in rejects_df.inputFiles()} <= {
        "notes.txt",
        "empty.csv",
    }
