"""Builders for small test inputs. All ids, names and figures are synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reissue.functions.sql import to_ddl
from reissue.registry import VideoReport
from reissue.session import create_local_frame

NOW = datetime(2025, 9, 5, 12, tzinfo=timezone.utc)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Folder layouts that must never be accepted as an export.
INVALID_EXPORT_LAYOUTS = (
    ["data.csv"],
    ["part-00000", "rest.csv"],
    ["part-00000", "_rest.csv"],
    ["part-0/data.csv"],
    [],
)


def august_timestamp(day, hour=6):
    return datetime(2025, 8, day, hour, tzinfo=timezone.utc)


def make_video_row(run=1, **values):
    """Build a row for either video history table. ``run`` is the day in August on which it was extracted."""
    lineage = {
        "s3_run_ts": run and august_timestamp(run),
        "wh_loaded_at": august_timestamp(run or 1, 7),
    }
    return (
        {"video_id": "v1", "day": "2025-07-01", "device_type": "TV", "views": "1"}
        | lineage
        | values
    )


def make_referral_row(year=2024, refresh="2025-09-02", **values):
    lineage = {
        "source_csv": f"{year}-export-{refresh}.csv",
        "refresh_date": date.fromisoformat(refresh),
    }
    return {"wh_loaded_at": NOW, "date_shipped": f"{year}-03-01"} | lineage | values


def history(spark, report, rows):
    return create_local_frame(
        spark,
        ([row.get(name) for name in report.columns] for row in rows),
        to_ddl(report.columns),
    )


def make_csv_line(report, day="2024-03-01", **values):
    return ",".join(
        ({report.event_date: day} | values).get(name, "1") for name in report.payload
    )


def write_export(
    folder, report, lines, year=2024, refresh="2025-09-02", header=None, line_end="\n"
):
    path = Path(folder, f"{year}-{report.name}-{refresh}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    header = ",".join(report.source_names) if header is None else header
    path.write_bytes("".join(line + line_end for line in (header, *lines)).encode())
    return path


def write_folder(folder, file_names, text):
    folder.mkdir(parents=True)
    for name in file_names:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text)
    return folder


def write_object(root, report: VideoReport, run_ts, columns, name="data"):
    path = Path(root, report.lake_folder, f"run_ts={run_ts}", f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        columns if isinstance(columns, pa.Table) else pa.table(columns), path
    )
    return path


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC and nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df, column):
    return [value for (value,) in collect_sorted(df, column)]
