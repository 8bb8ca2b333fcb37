import random
import threading
from collections import Counter
from datetime import date

import pytest

from reissue.jobs.backfill import backfill_years
from reissue.jobs.exports import Export, list_exports_by_arrival
from reissue.jobs.newest_years import load_latest_exports
from reissue.jobs.replace_year import preview_exports, replace_year, replace_years
from reissue.operators.manifests import build_landing_manifest
from reissue.quality.loads import build_load_summary
from reissue.registry import COMMISSIONS, DAILY_CLICKS, ORDERS
from reissue.session import map_concurrently
from reissue.sources.drop import DropFolder
from reissue.warehouse import Table
from tests.builders import (
    INVALID_EXPORT_LAYOUTS,
    NOW,
    make_csv_line,
    collect_sorted,
    values,
    write_export,
    write_folder,
)
from tests.faults import SimulatedCrash, crash_at


@pytest.fixture
def drop(spark, tmp_path):
    return DropFolder(spark, str(tmp_path / "drop"))


@pytest.fixture
def export(tmp_path):
    def create_export(year, day, ship_dates):
        """Write an export refreshed on ``day`` of September, one row per ship date. ``seller`` identifies the refresh."""
        lines = [
            make_csv_line(COMMISSIONS, ship_date, seller=str(day))
            for ship_date in ship_dates
        ]
        path = write_export(
            tmp_path / "drop", COMMISSIONS, lines, year, september_date(day)
        )
        return Export(path.name, year, september_date(day))

    return create_export


@pytest.fixture
def apply(warehouse, drop):
    def apply_exports(*exports, strict=False):
        results_df = replace_years(warehouse, COMMISSIONS, drop, exports, NOW, strict)
        return [
            row[1:]
            for row in collect_sorted(
                results_df, "load_no", "action", "rows_deleted", "rows_inserted"
            )
        ]

    return apply_exports


def september_date(day):
    return date(2025, 9, day)


def stored(warehouse):
    return collect_sorted(
        warehouse.current(COMMISSIONS).read(), "date_shipped", "seller"
    )


def test_newer_refresh_replaces_year_and_older_refresh_is_ignored(
    warehouse, export, apply
):
    row_counts = {2023: 767, 2024: 1954, 2025: 1643}
    steps = [
        (2023, 2, 767, {2023: 2}),
        (2023, 1, 767, {2023: 2}),
        (2023, 3, 767, {2023: 3}),
        (2025, 2, 2410, {2023: 3, 2025: 2}),
        (2024, 4, 4364, {2023: 3, 2024: 4, 2025: 2}),
    ]
    for year, day, table_rows, latest_refresh_days in steps:
        apply(export(year, day, [f"{year}-03-01 10:00:00"] * row_counts[year]))
        summary_df = build_load_summary(
            {COMMISSIONS: warehouse.current(COMMISSIONS).read()}
        ).drop("table_name")
        assert summary_df.collect() == [
            (year, row_counts[year], september_date(day), table_rows)
            for year, day in latest_refresh_days.items()
        ]


def test_single_file_load_maps_columns_by_position_and_empty_fields_to_null(
    warehouse, tmp_path
):
    path = tmp_path / "any náme +%41.txt"
    path.write_text('whatever\n2024-01-01,, 2,"3,4\\,5\n')
    replace_year(warehouse, DAILY_CLICKS, str(path), 2024, september_date(2), NOW)
    expected_row = (
        "2024-01-01",
        None,
        " 2",
        '"3',
        "4\\",
        "5",
        NOW,
        "any náme +%41.txt",
        september_date(2),
    )
    assert collect_sorted(warehouse.current(DAILY_CLICKS).read()) == [expected_row]


@pytest.mark.parametrize("name", ["drop", "drop/", "drop/absent.csv"])
def test_invalid_export_path_deletes_no_rows(warehouse, export, apply, tmp_path, name):
    apply(export(2024, 1, ["2024-01-01"]))
    with pytest.raises(FileNotFoundError):
        replace_year(
            warehouse, COMMISSIONS, f"{tmp_path}/{name}", 2024, september_date(2), NOW
        )
    assert stored(warehouse) == [("2024-01-01", "1")]


def test_newer_empty_export_clears_year_but_keeps_null_date_rows(
    warehouse, export, apply
):
    apply(export(2024, 1, ["2024-01-01", ""]))
    assert apply(export(2024, 2, [])) == [("applied", 1, 0)]
    assert stored(warehouse) == [(None, "1")]


@pytest.mark.parametrize(
    ("strict", "effects"),
    [
        (False, [("applied", 0, 2), ("refused", 1, 0)]),
        (True, [("skipped", 0, 0), ("applied", 1, 1)]),
    ],
)
def test_out_of_year_row_blocks_reload_of_its_year_unless_strict(
    export, apply, strict, effects
):
    initial_export = export(2023, 1, ["2023-01-01"])
    mixed_year_export = export(2024, 5, ["2024-01-01", "2023-12-31"])
    assert (
        apply(
            initial_export,
            mixed_year_export,
            export(2023, 3, ["2023-01-01"]),
            strict=strict,
        )[1:]
        == effects
    )


def test_malformed_file_or_failed_load_preserves_existing_year(
    warehouse, export, apply
):
    apply(export(2024, 1, ["2024-01-01"]))
    assert (
        apply(export(2024, 2, ["2024-01-02", "soon"]), export(2024, 3, ["2024,01"]))
        == [("skipped", 0, 0)] * 2
    )
    newer_export = export(2024, 4, ["2024-01-04"])
    with crash_at(Table, "write", after=True), pytest.raises(SimulatedCrash):
        apply(newer_export)
    assert stored(warehouse) == [("2024-01-01", "1")]
    apply(newer_export)
    assert stored(warehouse) == [("2024-01-04", "4")]


@pytest.mark.parametrize("in_parts", [False, True])
def test_invalid_export_folder_layout_deletes_no_rows(
    warehouse, export, apply, tmp_path, in_parts
):
    apply(export(2024, 1, ["2024-01-01"]))
    for day, file_names in enumerate(INVALID_EXPORT_LAYOUTS, start=2):
        folder = tmp_path / "drop" / f"2024-Fee-Earnings-{september_date(day)}.csv"
        write_folder(folder, file_names, f"header\n{make_csv_line(COMMISSIONS)}\n")
        with pytest.raises(FileNotFoundError):
            replace_year(
                warehouse,
                COMMISSIONS,
                str(folder),
                2024,
                september_date(day),
                NOW,
                in_parts=in_parts,
            )
    assert (
        len(
            list_exports_by_arrival(
                DropFolder(warehouse.spark, str(tmp_path / "drop"), in_parts)
            )[COMMISSIONS]
        )
        == 1
    )
    assert stored(warehouse) == [("2024-01-01", "1")]


def test_corrected_file_with_same_name_populates_empty_year(warehouse, export, apply):
    assert apply(export(2024, 1, [])) == [("applied", 0, 0)]
    corrected_export = export(2024, 1, ["2024-01-01", "2024-01-02"])
    assert apply(corrected_export) == [("applied", 0, 2)]
    assert apply(corrected_export) == [("repeated", 0, 0)]
    assert stored(warehouse) == [("2024-01-01", "1"), ("2024-01-02", "1")]


@pytest.mark.parametrize("seed", range(3))
def test_random_load_sequence_with_restart_matches_reference_implementation(
    warehouse, export, apply, seed
):
    rng = random.Random(seed)
    exports, expected = [], []
    for year, day in rng.sample(
        [(year, day) for year in (2023, 2024, 2025) for day in range(1, 7)], 12
    ):
        ship_dates = rng.choices(
            [*[f"{year}-05-05"] * 6, "2024-06-06", ""], k=rng.randrange(4)
        )
        exports.append(export(year, day, ship_dates))
        expected = [
            (ship_date, stored_day)
            for ship_date, stored_day in expected
            if not (ship_date.startswith(str(year)) and stored_day < day)
        ]
        if not any(ship_date.startswith(str(year)) for ship_date, _ in expected):
            expected += [(ship_date, day) for ship_date in ship_dates]
    apply(*exports[:7])
    apply(*exports)
    assert Counter(stored(warehouse)) == Counter(
        (ship_date or None, str(day)) for ship_date, day in expected
    )


def test_preview_matches_actual_load(warehouse, drop, export, apply):
    apply(export(2024, 2, ["2024-01-01"] * 2))
    older_export = export(2024, 1, [])
    newer_export = export(2024, 3, [])
    preview_df = preview_exports(
        build_landing_manifest(drop.files()),
        warehouse.current(COMMISSIONS).read(),
        COMMISSIONS,
    )
    by_refresh = [
        row[1:]
        for row in collect_sorted(preview_df, "file_name", "admitted", "stale_rows")
    ]
    assert by_refresh == [(False, 0), (False, 0), (True, 2)]
    assert apply(older_export, newer_export) == [("refused", 0, 0), ("applied", 2, 0)]


def test_backfill_loads_all_reports_and_flags_missing_files(
    spark, warehouse, drop, tmp_path
):
    row_counts = {
        COMMISSIONS: (767, 1954, 1643),
        ORDERS: (700, 1721, 1500),
        DAILY_CLICKS: (104, 366, 244),
    }
    for report, counts in row_counts.items():
        for year, count in enumerate(counts, start=2023):
            write_export(
                tmp_path / "drop",
                report,
                [make_csv_line(report, f"{year}-09-01")] * count,
                year,
            )
    expected = {
        ("after", "commissions", 4364),
        ("after", "orders", 3921),
        ("after", "daily_clicks", 714),
    }

    first_run = backfill_years(
        drop, warehouse, range(2022, 2026), september_date(2), NOW
    )
    assert Counter(values(first_run.files, "action")) == {"applied": 9, "missing": 3}
    assert (
        set(collect_sorted(first_run.summary, "stage", "table_name", "table_rows"))
        == expected
    )
    second_run = backfill_years(
        drop, warehouse, range(2023, 2026), september_date(2), NOW
    )
    assert set(values(second_run.files, "action")) == {"repeated"}
    assert spark.table(warehouse.current(ORDERS).view).count() == 3921


def test_load_latest_exports_keeps_latest_valid_file_and_is_idempotent(
    warehouse, drop, export
):
    export(2024, 1, ["2024-01-01"])
    export(2024, 2, ["2024-01-02"])
    export(2024, 3, ["2024-01-03", "2023-01-03"])
    export(2024, 4, [""])
    exports = list_exports_by_arrival(drop)[COMMISSIONS]
    for _ in range(2):
        statuses_df = load_latest_exports(warehouse, COMMISSIONS, drop, exports, NOW)
        by_refresh = [
            row[1:]
            for row in collect_sorted(statuses_df, "file_name", "status", "reason")
        ]
        assert by_refresh == [
            ("superseded", None),
            ("current", None),
            *[("rejected", "off_year")] * 2,
        ]
    assert stored(warehouse) == [("2024-01-02", "2")]
    assert warehouse.current(COMMISSIONS).version().number == 1


def test_readers_see_only_complete_years_during_concurrent_writes(
    warehouse, drop, export
):
    exports = [
        export(year, day, [f"{year}-01-01"] * 10 * day)
        for day in (1, 3, 2, 4)
        for year in (2023, 2024)
    ]
    writes_done, snapshots = threading.Event(), []

    def run_writers():
        try:
            map_concurrently(
                lambda export_file: load_latest_exports(
                    warehouse, COMMISSIONS, drop, [export_file], NOW
                ),
                exports,
            )
        finally:
            writes_done.set()

    def run_reader():
        while not writes_done.is_set():
            snapshots.append(Counter(stored(warehouse)))

    map_concurrently(lambda task: task(), [run_writers, run_reader])
    for snapshot in snapshots:
        assert len({ship_date for ship_date, _ in snapshot}) == len(snapshot)
        assert all(count == 10 * int(day) for (_, day), count in snapshot.items())
    assert Counter(stored(warehouse)) == {
        ("2023-01-01", "4"): 40,
        ("2024-01-01", "4"): 40,
    }
