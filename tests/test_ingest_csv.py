from datetime import date

import pytest

from reissue.jobs.audit import InputChangedError
from reissue.jobs.ingest_csv import ingest_csv_reports
from reissue.operators.manifests import build_landing_manifest
from reissue.registry import COMMISSIONS, ORDERS
from reissue.session import map_concurrently
from reissue.sources.drop import DropFolder
from reissue.warehouse import Table
from tests.builders import (
    BYTE_ORDER_MARK,
    INVALID_EXPORT_LAYOUTS,
    NOW,
    make_csv_line,
    collect_sorted,
    values,
    write_export,
    write_folder,
)
from tests.faults import SimulatedCrash, session_setting, crash_at


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "dépôt [1] +%41"
    folder.mkdir()
    return folder


@pytest.fixture
def ingest(spark, drop, warehouse):
    def run_ingest(in_parts=False):
        outcomes_df = ingest_csv_reports(
            DropFolder(spark, str(drop), in_parts), warehouse, NOW, [ORDERS]
        )
        return {
            name: tuple(rest)
            for name, *rest in collect_sorted(
                outcomes_df.drop("target_table", "detail")
            )
        }

    return run_ingest


def test_invalid_file_name_gets_first_matching_reject_reason(spark, drop):
    expected = {
        "_notes.txt": "suffix",
        "2023-Fee-Orders-2025-09-02.CSV": "suffix",
        "2023-Fee-Orders.csv": "piece_count",
        "20x3-Fee-Other-2025-09-02.csv": "not_integer",
        "2023-Fee-Other-2025-13-02.csv": "unknown_report",
        "2023-Fee-Orders-2025-02-29.csv": "invalid_date",
        "2023-Fee-Orders-10000-1-1.csv": "invalid_date",
        "2023-Fee-Orders-2025-9-2.csv": None,
    }
    (drop / "older").mkdir()
    for name in [*expected, "older/2023-Fee-Orders-2025-09-01.csv"]:
        (drop / name).touch()
    manifest_df = build_landing_manifest(DropFolder(spark, str(drop)).files())
    assert dict(collect_sorted(manifest_df, "file_name", "reject_reason")) == expected
    parsed_df = manifest_df.select(
        "report_name", "target_table", "data_year", "refresh_date"
    ).dropna(how="all")
    assert collect_sorted(parsed_df) == [
        ("Fee-Orders", "raw_orders", 2023, date(2025, 9, 2))
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_maps_columns_by_header_and_preserves_raw_values(
    drop, ingest, warehouse, line_end
):
    lines = [' 2,27" \\', ",", ",", "Qty,Name"]
    name = write_export(
        drop, ORDERS, lines, header=f"{BYTE_ORDER_MARK}Qty,Name", line_end=line_end
    ).name
    assert ingest() == {name: ("loaded", 4, 4)}
    history_df = warehouse.history(ORDERS).read()
    assert collect_sorted(history_df, "qty_ordered", "product_name") == [
        ("", ""),
        ("", ""),
        (" 2", '27" \\'),
        ("Qty", "Name"),
    ]
    lineage = collect_sorted(
        history_df, "product_asin", "wh_loaded_at", "source_csv", "refresh_date"
    )
    assert set(lineage) == {(None, NOW, name, date(2025, 9, 2))}


def test_rejects_entire_invalid_file_and_loads_valid_files(drop, ingest, warehouse):
    # These test cases include intentionally malformed content.
    cases = [
        (b"", "no_header"),
        (b"Qty,Name\n1,caf\xe9\r\n", "bad_encoding"),
        (b"Qty,name\n1,a\n", "bad_header"),
        (b"Qty,Qty\n1,2\n", "bad_header"),
        (b"Qty,source_csv\n1,a\n", "bad_header"),
        (b'Qty,Name\n1,a\n1,"a,b"\n', "bad_line"),
        (b"Qty,Name\n1,a\n1\n", "bad_line"),
        (b"Qty\n1\n\n2\n", "bad_line"),
        (b"Qty,Name\n", "empty"),
        (b"Qty,Name\nmany,no line end", "loaded"),
    ]
    expected = {}
    for year, (content, status) in enumerate(cases, start=2000):
        path = write_export(drop, ORDERS, [], year)
        path.write_bytes(content)
        expected[path.name] = status
    assert {name: status for name, (status, *_) in ingest().items()} == expected
    assert values(warehouse.history(ORDERS).read(), "product_name") == ["no line end"]


def test_skips_loaded_files_by_name_and_retries_rejected_files(drop, ingest):
    loaded_file = write_export(drop, ORDERS, [make_csv_line(ORDERS)], 2023).name
    retried_file = write_export(drop, ORDERS, ["short"], 2024).name
    ingest()
    write_export(drop, ORDERS, [make_csv_line(ORDERS)] * 5, 2023)
    write_export(drop, ORDERS, [make_csv_line(ORDERS)], 2024)
    unregistered_file = write_export(
        drop, COMMISSIONS, [make_csv_line(COMMISSIONS)]
    ).name
    assert ingest() == {
        loaded_file: ("already_loaded", 0, 1),
        retried_file: ("loaded", 1, 1),
        unregistered_file: ("bad_name", 0, 0),
    }


def test_skips_only_header_when_file_spans_multiple_splits(
    spark, drop, ingest, warehouse
):
    for year in (2023, 2024):
        write_export(
            drop,
            ORDERS,
            [f"{number:05d}" for number in range(5_000)],
            year,
            header="Qty",
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        ingest()
    assert values(warehouse.history(ORDERS).read(), "qty_ordered") == [
        f"{n // 2:05d}" for n in range(10_000)
    ]


def test_multipart_export_loads_as_single_file(spark, drop, ingest, warehouse):
    single_file = write_export(drop, ORDERS, ["7"], 2023, header="Qty").name
    multipart_dir = drop / "2024-Fee-Orders-2025-09-02.csv"
    multipart_dir.mkdir()
    parts = {
        "part-10.csv": "5\n" * 9,
        "part-2-any.txt": "3\n4\n",
        "part-00000": "Qty\n2\n",
        "_SUCCESS": "",
    }
    for part, text in parts.items():
        (multipart_dir / part).write_text(text)
    lines = collect_sorted(
        DropFolder(spark, str(drop), in_parts=True).lines([multipart_dir.name]),
        "line_no",
        "line_text",
    )
    assert [text for _, text in lines] == ["Qty", *"234555555555"]
    assert ingest() == {single_file: ("loaded", 1, 1)}
    assert ingest(in_parts=True) == {
        single_file: ("already_loaded", 0, 1),
        multipart_dir.name: ("loaded", 12, 12),
    }
    assert "Qty" not in values(warehouse.history(ORDERS).read(), "qty_ordered")


@pytest.mark.parametrize("in_parts", [False, True])
def test_invalid_multipart_layout_loads_no_rows(drop, ingest, warehouse, in_parts):
    for year, names in enumerate(INVALID_EXPORT_LAYOUTS, start=2020):
        write_folder(drop / f"{year}-Fee-Orders-2025-09-02.csv", names, "Qty\n1\n")
    assert ingest(in_parts) == {}
    assert warehouse.history(ORDERS).version().stored == []


def test_missing_drop_folder_raises(spark, drop, warehouse):
    with pytest.raises(FileNotFoundError):
        ingest_csv_reports(DropFolder(spark, str(drop / "mistyped")), warehouse, NOW)


def test_rejection_includes_error_detail(spark, drop, warehouse, caplog):
    write_export(drop, ORDERS, ["1,2,3"], 2023, header="Qty,Colour,Qty")
    write_export(drop, COMMISSIONS, ["a", "a,b,c"], 2024, header="Name,ASIN")
    (drop / "notes.txt").touch()
    outcomes_df = ingest_csv_reports(DropFolder(spark, str(drop)), warehouse, NOW)
    assert collect_sorted(outcomes_df, "status", "detail") == [
        ("bad_header", 'unknown or repeated columns ["Colour","Qty"]'),
        ("bad_line", "lines have 1 to 3 fields, the header 2"),
        ("bad_name", "suffix"),
    ]
    assert "Colour" in caplog.text


@pytest.mark.parametrize("after", [False, True])
def test_restart_after_crash_loads_file_exactly_once(drop, ingest, after):
    name = write_export(drop, ORDERS, [make_csv_line(ORDERS)] * 3).name
    with crash_at(Table, "publish", after), pytest.raises(SimulatedCrash):
        ingest()
    assert ingest() == {name: ("already_loaded", 0, 3) if after else ("loaded", 3, 3)}


def test_file_modified_after_validation_is_not_published(
    drop, ingest, warehouse, monkeypatch
):
    path = write_export(drop, ORDERS, ["1", "2"], header="Qty")
    original_write = Table.write

    def modify_file_then_write(*args):
        path.write_text("Qty\n123\n")
        return original_write(*args)

    monkeypatch.setattr(Table, "write", modify_file_then_write)
    with pytest.raises(InputChangedError, match=path.name):
        ingest()
    assert warehouse.history(ORDERS).read().isEmpty()


def test_concurrent_ingests_load_file_exactly_once(drop, ingest):
    name = write_export(drop, ORDERS, [make_csv_line(ORDERS)] * 3).name
    outcomes = map_concurrently(lambda _: ingest()[name], range(3))
    assert sorted(outcomes) == [
        ("already_loaded", 0, 3),
        ("already_loaded", 0, 3),
        ("loaded", 3, 3),
    ]
