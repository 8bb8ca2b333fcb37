import json
from datetime import date

import pytest

from reissue.cli import main
from reissue.registry import COMMISSIONS, REPORTS
from reissue.sources.registry_file import read_registry
from reissue.sources.service import HTTP_OK, ServiceClient
from tests.builders import make_csv_line, collect_sorted, write_export, write_folder


def make_client():
    class OneDayClient(ServiceClient):
        def send(self, request, attempt):
            return (
                HTTP_OK,
                '{"columnHeaders": [{"name": "day"}, {"name": "views"}], "rows": [["2025-09-01", 4321]]}',
            )

    return OneDayClient()


@pytest.fixture
def reissue(warehouse, capsys):
    def run_command(command, *args):
        common_args = [
            "--prefix",
            warehouse.prefix,
            "--lake-source",
            "other_v3",
            "--now",
            "2025-09-05T12:00:00",
        ]
        exit_code = main(
            [*common_args, command, "--warehouse", warehouse.root.uri, *map(str, args)]
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_video_pipeline_end_to_end(reissue, warehouse, tmp_path):
    (tmp_path / "videos.csv").write_text("id\nv1\n")
    extract_args = [
        "--videos",
        tmp_path / "videos.csv",
        "--id-column",
        "id",
        "--client",
        f"{__name__}:make_client",
    ]
    for expected in ("|loaded", "|already_loaded"):
        exit_code, output = reissue(
            "refresh-video", *extract_args, "--lake", tmp_path / "lake"
        )
        assert (exit_code, output.count(expected)) == (0, 2)
    assert (tmp_path / "lake/raw/source=other_v3").is_dir()
    assert (
        "4321"
        in reissue(
            "sql", f"SELECT sum(views) FROM {warehouse.prefix}dev.stg_daily_video"
        )[1]
    )
    exit_code, output = reissue("test")
    assert (exit_code, output.count("|fail ")) == (1, 1)
    assert "4321" in reissue("merge", "--table", "daily_video")[1]
    assert reissue("compact-merged")[0] == 0
    assert (
        "removed"
        in reissue(
            "withdraw", "--table", "daily_video", "--run", "2025-09-05T12:00:00"
        )[1]
    )
    reissue("merge", "--table", "daily_video", "--from-scratch")
    assert warehouse.spark.table(f"{warehouse.prefix}dev.daily_video_newest").isEmpty()


def test_video_stage_and_maintenance_commands_run_individually(reissue, tmp_path):
    (tmp_path / "videos.csv").write_text("video_id\nv1\n")
    lake_args = ["--lake", str(tmp_path / "lake")]
    table_args = ["--table", "daily_video"]
    extract_args = [
        "--videos",
        str(tmp_path / "videos.csv"),
        "--client",
        f"{__name__}:make_client",
        "--connections",
        "1",
    ]
    assert (
        main(
            [
                "--lake-source",
                "other_v3",
                "--now",
                "2025-09-04T12:00:00",
                "land",
                *extract_args,
                *lake_args,
            ]
        )
        == 0
    )
    assert (
        reissue(
            "watch-lake", *lake_args, *table_args, "--checkpoint", tmp_path / "progress"
        )[0]
        == 0
    )
    output = reissue("ingest-lake", *lake_args)[1]
    assert (output.count("|already_loaded"), output.count("|loaded")) == (1, 1)
    assert reissue("repair", *lake_args)[1].count("|intact") == 2
    assert (
        "rows_archived" in reissue("compact", *table_args, "--before", "2025-09-05")[1]
    )
    assert "|loaded" in reissue("rebuild", *lake_args, *table_args)[1]
    exit_code, output = reissue("freshness")
    assert (exit_code, output.count("|pass"), output.count("|error")) == (1, 2, 1)


def test_referral_stage_commands_run_individually(reissue, warehouse, tmp_path):
    drop_args = ["--drop", tmp_path / "drop"]
    write_export(tmp_path / "drop", COMMISSIONS, [make_csv_line(COMMISSIONS)])
    assert (
        reissue(
            "watch-drop",
            *drop_args,
            "--table",
            "commissions",
            "--checkpoint",
            tmp_path / "progress",
        )[0]
        == 0
    )
    assert "|already_loaded" in reissue("ingest-csv", *drop_args)[1]
    assert "|current" in reissue("keep-newest", *drop_args)[1]
    assert reissue("publish", "--strict")[0] == 0
    assert warehouse.spark.table(f"{warehouse.prefix}dev.stg_commissions").count() == 1


def test_referral_pipeline_with_append_and_replace_loads(reissue, tmp_path):
    drop_dir = tmp_path / "drop"
    path = write_export(drop_dir, COMMISSIONS, [make_csv_line(COMMISSIONS)] * 123)
    assert "|loaded" in reissue("refresh-referral", "--drop", drop_dir)[1]
    exit_code, output = reissue(
        "replace-year",
        "--table",
        "commissions",
        "--file",
        path,
        "--year",
        2024,
        "--refresh-date",
        "2025-09-02",
    )
    assert (exit_code, "applied" in output) == (0, True)
    assert "|123" in reissue("summary")[1]
    assert "|123.00" in reissue("overview")[1]
    assert "|123" in reissue("summary", "--current")[1]
    assert (
        reissue(
            "backfill",
            "--drop",
            drop_dir,
            "--years",
            2024,
            "--refresh-date",
            "2025-09-02",
        )[0]
        == 1
    )
    assert "|123" not in reissue("provision", "--reset")[1]
    schemas_with_unused_data = sorted(
        folder.split("/")[-4]
        for folder in reissue("unused")[1].splitlines()
        if "/data/" in folder
    )
    assert schemas_with_unused_data == [
        "dev",
        "prod_marts",
        "raw_referral",
        "raw_referral_current",
    ]


def test_registry_file_can_define_custom_report(spark, warehouse, tmp_path, capsys):
    assert main(["registry"]) == 0
    path = tmp_path / "reports.json"
    path.write_text(capsys.readouterr().out)
    assert read_registry(path) == REPORTS

    fields = [
        {"source_name": "Date", "name": "paid_on", "format": "event date"},
        {"source_name": "Kind", "name": "kind"},
    ]
    report_config = {
        "name": "Fee-Bounties",
        "history": "raw_bounties",
        "table": "bounties",
        "model": "stg_bounties",
    }
    path.write_text(
        json.dumps(
            {"referral": [report_config | {"fields": fields, "event_date": "paid_on"}]}
        )
    )
    write_folder(
        tmp_path / "drop",
        ["2025-Fee-Bounties-2025-09-02.csv"],
        "Kind,Date\ntrial,2025-01-31\n",
    )
    path_args = ["--warehouse", warehouse.root.uri, "--drop", str(tmp_path / "drop")]
    assert (
        main(
            [
                "--registry",
                str(path),
                "--prefix",
                warehouse.prefix,
                "refresh-referral",
                *path_args,
            ]
        )
        == 0
    )
    staging_df = spark.table(f"{warehouse.prefix}dev.stg_bounties")
    assert collect_sorted(staging_df, "paid_on", "kind") == [
        (date(2025, 1, 31), "trial")
    ]

    path.write_text(
        json.dumps(
            {"referral": [report_config | {"fields": fields, "event_date": "sold_on"}]}
        )
    )
    with pytest.raises(ValueError, match="sold_on"):
        read_registry(path)


def test_plan_command_writes_output(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "plan",
                "check_source_freshness",
                str(data_dir / "sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
