"""Validate estimates against exact results, injected synthetic effects, and held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reissue.estimates import effects, lift, returns, segments, sketches, views
from reissue.plans import estimating, sql
from reissue.plans.index import PLANS
from reissue.registry import ACCEPTED_DEVICES, DAILY_VIDEO, VIDEO_DEVICE
from reissue.session import create_local_frame
from tests.builders import (
    august_timestamp,
    history,
    collect_sorted,
    values,
    make_video_row,
)
from tests.comparing import run_duckdb_query, run_plans_concurrently

DAILY_SCHEMA = "video_id string, activity_date date, views int"
VIDEO_LIST_SCHEMA = "video_id string, published_on string, product_asin string"
SALES_SCHEMA = "product_asin string, date_shipped date, commission decimal(10,2)"
FIRST_DAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def estimates(spark, data_dir):
    plans = {
        name: plan
        for name, plan in PLANS.items()
        if plan.__module__ == estimating.__name__
    }
    futures = run_plans_concurrently(spark, plans, data_dir / "sf0.1")
    return {name: future.result().to_pandas() for name, future in futures.items()}


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return a function that computes a plan's exact result by running its reference SQL in DuckDB."""
    return lambda name: run_duckdb_query(
        sql.statement(name), data_dir / "sf0.1"
    ).to_pandas()


def assert_same_rows(actual, expected, key):
    actual, expected = (
        pdf[expected.columns].sort_values(key, ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual.where(actual.notna()), expected, check_dtype=False
    )


def day(offset):
    return FIRST_DAY + timedelta(days=offset)


def first_of_month(date_value):
    return date_value.replace(day=1)


def test_approx_key_counts_are_within_three_percent(estimates, data_dir):
    keys = pd.read_parquet(
        data_dir / "sf0.1" / "raw_video_device.parquet",
        columns=["s3_run_ts", *VIDEO_DEVICE.key],
    )
    assert len(estimates["approx_key_growth"]) == keys.s3_run_ts.nunique()
    for run_ts, row_count, run_keys, cumulative_keys in estimates[
        "approx_key_growth"
    ].itertuples(index=False):
        assert row_count == (keys.s3_run_ts == run_ts).sum()
        assert run_keys == pytest.approx(
            len(keys[keys.s3_run_ts == run_ts].drop_duplicates()), rel=0.03
        )
        assert cumulative_keys == pytest.approx(
            len(keys[keys.s3_run_ts <= run_ts].iloc[:, 1:].drop_duplicates()), rel=0.03
        )


def test_key_growth_sketches_new_runs_incrementally(spark, warehouse):
    edge_case_rows = [
        make_video_row(1, video_id=None, day="x"),
        make_video_row(1, video_id="x", day=None),
        make_video_row(1, video_id=""),
    ]
    sketches.key_growth(
        warehouse,
        history(spark, VIDEO_DEVICE, [*edge_case_rows * 2, make_video_row(None)]),
        VIDEO_DEVICE,
    )
    skipped_rows = [make_video_row(1, video_id="unread")] * 6
    updated_df = history(
        spark,
        VIDEO_DEVICE,
        [*skipped_rows, make_video_row(2, video_id=""), make_video_row(2)],
    )
    assert collect_sorted(sketches.key_growth(warehouse, updated_df, VIDEO_DEVICE)) == [
        (august_timestamp(1), 6, 3, 3),
        (august_timestamp(2), 2, 2, 4),
    ]


def test_key_growth_recomputes_run_with_new_rows_and_drops_withdrawn_run(
    spark, warehouse
):
    sketches.key_growth(
        warehouse,
        history(spark, VIDEO_DEVICE, [make_video_row(1), make_video_row(2)]),
        VIDEO_DEVICE,
    )
    updated_df = history(
        spark,
        VIDEO_DEVICE,
        [make_video_row(2, video_id=video_id) for video_id in "abcdef"],
    )
    assert collect_sorted(sketches.key_growth(warehouse, updated_df, VIDEO_DEVICE)) == [
        (august_timestamp(2), 6, 6, 6)
    ]


def test_approx_product_counts_are_within_five_percent(spark):
    sales_df = spark.range(120_000).selectExpr(
        "if(id % 50 = 0, '', CAST(id % 30000 AS string)) AS product_asin",
        "elt(CAST(id / 20000 AS int) + 1, '2024-01-05', '2024-01-06 10:00:00', "
        "'2024-02-01', '2025-01-01', 'soon', NULL) AS date_shipped",
    )
    actual = {
        (grain, str(start)): products
        for grain, start, products in collect_sorted(
            sketches.estimate_distinct_products(sales_df)
        )
    }
    assert actual == pytest.approx(
        {
            ("all", "None"): 29_400,
            ("year", "2024-01-01"): 29_400,
            ("year", "2025-01-01"): 19_600,
            ("month", "2024-01-01"): 29_400,
            ("month", "2024-02-01"): 19_600,
            ("month", "2025-01-01"): 19_600,
        },
        rel=0.05,
    )


def test_approx_product_counts_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id) AS product_asin", "'2024-01-05' AS date_shipped"
    )
    duplicated_df = sales_df.union(sales_df).repartition(3)
    assert collect_sorted(
        sketches.estimate_distinct_products(sales_df)
    ) == collect_sorted(sketches.estimate_distinct_products(duplicated_df))


def test_quantile_rank_error_is_within_half_a_percent(estimates, exact):
    staged = exact("stg_daily_video_devicetype").dropna(
        subset=["activity_date", "views"]
    )
    staged = staged[staged.device_type.isin(ACCEPTED_DEVICES)]
    groups = staged.groupby(
        [staged.activity_date.map(first_of_month), "device_type"]
    ).views.agg(sorted)
    assert len(estimates["approx_view_quantiles"]) == len(groups)
    for month, device, count, min_views, *quantiles, max_views in estimates[
        "approx_view_quantiles"
    ].itertuples(index=False):
        sorted_views = groups[month, device]
        assert (count, min_views, max_views) == (
            len(sorted_views),
            sorted_views[0],
            sorted_views[-1],
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert quantile in sorted_views[max(min_rank - 1, 0) : max_rank]


def test_small_group_quantiles_exclude_invalid_rows(spark):
    valid_rows = [(day(n % 31), "TV", n) for n in range(1, 101)] + [
        (day(31), "TV", -7)
    ] * 3
    invalid_rows = [
        (None, "TV", 999),
        (day(0), "TV", None),
        (day(0), "tv", 999),
        (day(0), None, 999),
    ]
    quantiles_df = sketches.estimate_view_quantiles(
        create_local_frame(
            spark,
            valid_rows + invalid_rows,
            "activity_date date, device_type string, views int",
        )
    )
    assert collect_sorted(quantiles_df) == [
        (day(0), "TV", 100, 1, 50, 90, 99, 100),
        (day(31), "TV", 3, *[-7] * 5),
    ]


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE
        WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 335 THEN 'just in' WHEN id % 1000 < 338 THEN 'out'
        WHEN id % 1000 = 338 THEN '' WHEN id % 1000 > 339 THEN CAST(id AS string)
    END AS product_asin"""
    products_df = spark.range(200_000).selectExpr(
        product_expr, "'2024-a.csv' AS source_csv", "DATE '2025-01-01' AS refresh_date"
    )
    actual = collect_sorted(sketches.find_frequent_products(products_df))
    assert {product: count for product, count, _ in actual} == pytest.approx(
        {"hot": 66_000, "just in": 1_000}, abs=199
    )
    assert {total for *_, total in actual} == {199_600}


def test_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(0)
    valid_rows = [
        (f"v{video}", day(n), rng.randrange(10 ** (1 + video % 4)))
        for video in range(12)
        for n in range(video, 15)
    ]
    invalid_rows = [
        (None, day(1), 5),
        ("v1", None, 5),
        ("v99", day(1), None),
        ("v98", day(1), -1),
    ]
    members = sorted(
        {
            member
            for video, activity_date, _ in valid_rows
            for member in (video, str(activity_date))
        }
    )
    design = np.array(
        [
            [member in (video, str(activity_date)) for member in members]
            for video, activity_date, _ in valid_rows
        ],
        dtype=float,
    )
    log_views = np.log1p([count for *_, count in valid_rows])
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(members)),
        design.T @ (log_views - log_views.mean()),
    )

    effects_df = effects.estimate_video_day_effects(
        create_local_frame(spark, valid_rows + invalid_rows, DAILY_SCHEMA)
    )
    names, observations, factors = zip(
        *collect_sorted(effects_df, "member", "observations", "factor"), strict=True
    )
    assert (list(names), list(observations)) == (members, list(design.sum(axis=0)))
    assert factors == pytest.approx(np.exp(coefficients), rel=1e-3)


def test_nowcast_halves_error_of_reported_views(estimates):
    settled = estimates["settled_views_nowcast"].dropna()
    errors = (
        settled[["predicted_views", "reported_views"]]
        .sub(settled.settled_views, axis=0)
        .abs()
        .sum()
    )
    assert len(settled) >= 500
    assert errors.predicted_views <= 0.5 * errors.reported_views


def test_nowcast_covers_all_preliminary_versions_after_cutoff(estimates, data_dir):
    raw = pd.read_parquet(data_dir / "sf0.1" / "raw_daily_video.parquet").dropna(
        subset=["s3_run_ts", "video_id"]
    )
    versions = raw.sort_values(
        ["s3_run_ts", "wh_loaded_at", *DAILY_VIDEO.metrics], na_position="first"
    )
    versions = versions.drop_duplicates(["s3_run_ts", *DAILY_VIDEO.key], keep="last")
    day_and_views = versions.day + "/" + versions.views
    versions = versions[
        day_and_views.str.fullmatch(r"\d{4}-\d\d-\d\d/ *\+?\d{1,9} *", na=False)
    ]
    days = pd.to_datetime(versions.day, errors="coerce", utc=True)
    versions = versions.assign(
        activity_date=days.dt.date,
        lag_days=(versions.s3_run_ts - days).dt.days,
        reported_views=versions.views.map(int),
    )
    key = ["video_id", "activity_date"]
    settled = (
        versions[versions.lag_days >= 8]
        .groupby(key)
        .reported_views.last()
        .rename("settled_views")
    )
    preliminary = versions[
        versions.lag_days.between(1, 3)
        & (versions.s3_run_ts >= estimating.FIRST_NOWCAST_RUN)
    ]
    expected = preliminary[[*key, "s3_run_ts", "lag_days", "reported_views"]].join(
        settled, on=key
    )
    assert_same_rows(estimates["settled_views_nowcast"], expected, [*key, "s3_run_ts"])


def test_nowcast_trains_only_on_runs_before_cutoff(spark):
    train_rows = [
        make_video_row(2, day="2025-08-01", views="50"),
        make_video_row(10, day="2025-08-01", views="100"),
    ]
    holdout_rows = [
        make_video_row(20, day=f"2025-08-{n:02d}", views=count)
        for n, count in ((1, "900"), (19, "10"), (18, "10"))
    ]
    invalid_rows = [
        make_video_row(20, day="2025-08-17", views="-1"),
        make_video_row(20, day="2025-08-19", video_id=None),
    ]
    nowcast_df = views.nowcast_settled_views(
        history(spark, DAILY_VIDEO, train_rows + holdout_rows + invalid_rows),
        august_timestamp(15),
    )
    assert dict(
        collect_sorted(nowcast_df, "lag_days", "predicted_views")
    ) == pytest.approx({1: 20, 2: 10}, rel=0.01)


def test_forecast_outperforms_previous_week_mean(estimates):
    labeled = estimates["video_views_forecast"].dropna()
    errors = (
        labeled[["predicted_views", "baseline_views"]]
        .sub(labeled.actual_views, axis=0)
        .abs()
        .sum()
    )
    assert len(labeled) >= 1_000
    assert errors.predicted_views <= 0.8 * errors.baseline_views


def test_forecast_covers_seven_days_per_active_video(estimates, exact):
    forecast_dates = [
        estimating.FIRST_FORECAST_DAY + timedelta(days=n) for n in range(7)
    ]
    daily = exact("stg_daily_video")[["video_id", "activity_date", "views"]].dropna()
    previous_week = daily[
        daily.activity_date.isin(
            [forecast_date - timedelta(days=7) for forecast_date in forecast_dates]
        )
    ]
    baselines = previous_week.groupby("video_id", as_index=False).agg(
        baseline_views=("views", "mean")
    )
    expected = pd.concat(
        baselines.assign(forecast_date=forecast_date)
        for forecast_date in forecast_dates
    ).merge(
        daily.set_axis(["video_id", "forecast_date", "actual_views"], axis=1),
        how="left",
    )
    assert_same_rows(
        estimates["video_views_forecast"], expected, ["video_id", "forecast_date"]
    )


def test_forecast_has_no_leakage_from_forecast_week(spark):
    rows = [("steady", day(n), 100 + 50 * (n % 7 == 0)) for n in range(42)]
    rows += [
        ("new", day(34), -5),
        ("dormant", day(1), 9),
        ("unknown", day(34), None),
        (None, day(34), 1),
    ]
    daily_df = create_local_frame(spark, rows, DAILY_SCHEMA)
    masked_df = daily_df.withColumn(
        "views", F.when(F.col("activity_date") >= day(35), 0).otherwise(F.col("views"))
    )
    forecast, masked_forecast = (
        collect_sorted(
            views.forecast_views(df, day(35)),
            "video_id",
            "forecast_date",
            F.round("predicted_views", 6),
        )
        for df in (daily_df, masked_df)
    )
    assert forecast == masked_forecast
    assert [predicted for *_, predicted in forecast[7:]] == pytest.approx(
        [150, *[100] * 6], rel=0.01
    )
    assert all(
        video == "new" and 0 <= predicted < 1 for video, _, predicted in forecast[:7]
    )


def test_predicted_returns_outperform_overall_rate_baseline(estimates):
    predictions = estimates["expected_returns"]
    errors = (
        predictions[["predicted_returns", "baseline_returns"]].sub(
            predictions.items_returned, axis=0
        )
        ** 2
    ).sum()
    assert errors.predicted_returns <= 0.8 * errors.baseline_returns


def test_predicted_returns_cover_every_holdout_month_and_category(estimates, exact):
    sales = exact("stg_commissions").dropna(subset="date_shipped")
    sales = sales.assign(event_month=sales.date_shipped.map(first_of_month))
    is_train = sales.event_month < estimating.FIRST_RETURNS_MONTH
    key = ["event_month", "category_name"]
    holdout_groups = sales[~is_train].groupby(key, dropna=False, as_index=False)
    expected = holdout_groups.agg(
        items_shipped=("qty_shipped", "sum"), items_returned=("is_return", "sum")
    )
    return_rate = sales[is_train].is_return.sum() / sales[is_train].qty_shipped.sum()
    expected["baseline_returns"] = return_rate * expected.items_shipped
    assert_same_rows(estimates["expected_returns"], expected, key)


def test_category_return_rates_are_fit_only_on_data_before_cutoff(spark):
    returns_by_category = {"shoes": 3_000, None: 1_000}
    train_rows = [
        (date(2024, month, 1), category, 10_000, count)
        for month in (11, 12)
        for category, count in returns_by_category.items()
    ]
    holdout_rows = [
        (FIRST_DAY, "shoes", 100, 99),
        (FIRST_DAY, None, 100, None),
        (FIRST_DAY, "new", 100, 0),
        (None, "x", 1, 1),
    ]
    sales_df = create_local_frame(
        spark,
        train_rows + holdout_rows,
        "date_shipped date, category_name string, qty_shipped int, is_return int",
    )
    predictions_df = returns.expected_returns(sales_df, FIRST_DAY)
    predicted = dict(
        collect_sorted(predictions_df, "category_name", "predicted_returns")
    )
    assert predicted == pytest.approx({"shoes": 30, None: 10, "new": 20}, abs=1)
    assert values(predictions_df, "baseline_returns") == pytest.approx([20] * 3)


def test_segments_are_no_worse_than_heuristic_baseline(estimates):
    videos = estimates["device_mix_segments"]
    shares = videos[list(segments.DEVICE_SHARE_COLUMNS)]

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(videos.segment) <= compute_inertia(
        np.select([videos.desktop_share > 0.4, videos.tv_share > 0.4], [0, 1], 2)
    )
    assert [segment for segment, _ in Counter(videos.segment).most_common()] == [
        1,
        2,
        3,
    ]
    assert shares.sum(axis=1).tolist() == pytest.approx([1] * len(videos))


def test_segments_include_device_shares_for_every_viewed_video(estimates, exact):
    staged = exact("stg_daily_video_devicetype").query("views > 0")
    by_device = staged.pivot_table("views", "video_id", "device_type", "sum")[
        list(ACCEPTED_DEVICES)
    ].dropna(how="all")
    shares = (
        by_device.div(by_device.sum(axis=1), axis=0)
        .fillna(0)
        .set_axis(list(segments.DEVICE_SHARE_COLUMNS), axis=1)
    )
    expected = shares.assign(views=by_device.sum(axis=1)).reset_index()
    assert_same_rows(estimates["device_mix_segments"], expected, "video_id")


def test_segments_are_numbered_by_size_then_min_video_id(spark):
    rows = [("d", "TV", 5), ("c", "TV", 50), ("b", "DESKTOP", 1), ("a", "MOBILE", 1)]
    rows += [
        ("a", "tv", 99),
        ("a", "TV", -9),
        ("e", None, 1),
        ("f", "TV", 0),
        (None, "TV", 1),
    ]
    segments_df = segments.cluster_by_device_share(
        create_local_frame(
            spark, rows, "video_id string, device_type string, views int"
        )
    )
    assert dict(collect_sorted(segments_df, "video_id", "segment")) == {
        "c": 1,
        "d": 1,
        "a": 2,
        "b": 3,
    }


def test_video_just_below_heuristic_threshold_is_assigned_to_nearest_cluster(spark):
    tv_views = {"a": 45, "b": 44, "c": 39, "d": 1, "e": 2}
    rows = [
        row
        for video, n in tv_views.items()
        for row in ((video, "TV", n), (video, "MOBILE", 100 - n))
    ]
    segments_df = segments.cluster_by_device_share(
        create_local_frame(
            spark, rows, "video_id string, device_type string, views int"
        )
    )
    assert dict(collect_sorted(segments_df, "video_id", "segment")) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 2,
        "e": 2,
    }


def test_lift_standard_errors_are_calibrated_under_null_hypothesis(spark):
    rng = random.Random(0)
    sales = [
        (
            f"p{rng.randrange(200)}",
            day(rng.randrange(60)),
            Decimal(rng.choice([1, 2, 9])),
        )
        for _ in range(20_000)
    ]
    videos = [(f"v{n}", str(day(30)), f"p{n}") for n in range(200)]
    lift_df = lift.estimate_sales_lift(
        create_local_frame(spark, videos, VIDEO_LIST_SCHEMA),
        create_local_frame(spark, [], DAILY_SCHEMA),
        create_local_frame(spark, sales, SALES_SCHEMA),
    )
    z_scores = [
        estimate / std_error
        for estimate, std_error in collect_sorted(lift_df, "lift", "standard_error")
    ]
    assert (np.mean(z_scores), np.std(z_scores)) == pytest.approx((0, 1), abs=0.2)


def test_recovers_injected_lift_despite_overall_sales_increase(spark):
    def compute_commission(product, day_offset):
        return Decimal(
            (20 if day_offset >= 30 else 10)
            + (5 if product == "promoted" and day_offset >= 30 else 0)
        )

    sales = [
        (product, day(n), compute_commission(product, n))
        for product in ("promoted", "other", None)
        for n in range(100)
    ]
    videos = [("hit", str(day(30)), "promoted")] * 2 + [
        ("flop", "soon", "other"),
        ("too early", str(day(0)), "other"),
    ]
    videos += [("no product", str(day(30)), None), (None, str(day(30)), "other")]
    lift_df = lift.estimate_sales_lift(
        create_local_frame(spark, videos, VIDEO_LIST_SCHEMA),
        create_local_frame(spark, [("flop", day(90), 1)], DAILY_SCHEMA),
        create_local_frame(spark, sales, SALES_SCHEMA),
    )
    assert collect_sorted(lift_df, "video_id", "window_days", "lift") == [
        ("flop", 10, 0),
        ("hit", 28, pytest.approx(140)),
    ]
