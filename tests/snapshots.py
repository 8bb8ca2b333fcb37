"""Snapshot builders for tests. The data is synthetic, and much of it is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reissue.registry import REFERRAL_REPORTS, VIDEO_REPORTS, Format
from reissue.sources.snapshot import SCHEMAS
from tests.builders import BYTE_ORDER_MARK

RUN_TIMES = [datetime(2025, 8, day, 6, tzinfo=timezone.utc) for day in (1, 12, 18, 25)]
VIDEO_IDS = ["a", "A", "b", " b", "c'${x}", "é", "😀", "ｚ"]

TYPICAL_VALUES = {
    Format.INTEGER: ["0", "1", "2", "7", "30", "900"],
    Format.AMOUNT: ["0.0", "1.5", "19.99", "-2.50"],
    Format.DAY: [str(date(2025, 7, 28) + timedelta(days)) for days in range(22)],
    Format.EVENT_DATE: [
        "2023-12-31 23:59:59",
        "2024-01-15",
        "2024-02-29 00:00:00",
        "2025-07-20",
        "2025-08-03",
    ],
    Format.TEXT: ["TV", "MOBILE", "DESKTOP", "p1", "p2", '27" \\'],
}
EDGE_CASE_VALUES = {
    Format.INTEGER: [
        "",
        " 5 ",
        "+3",
        "-4",
        "007",
        "12.0",
        "1e3",
        "2147483647",
        "2147483648",
        "\t1",
        "٣",
        "x",
    ],
    Format.AMOUNT: [
        "",
        " 5 ",
        "5.",
        ".5",
        "1e-05",
        "0.005",
        "-0.005",
        "99999999.994",
        "99999999.995",
        "NaN",
        "$5",
    ],
    Format.DAY: [
        "",
        "2025-8-1",
        "2025-02-29",
        "2024-02-29",
        " 2025-08-01",
        "2025",
        "0000-01-01",
        "1999-12-31",
    ],
    Format.EVENT_DATE: [
        "",
        "2024-13-01",
        "2024-01-15 24:00:00",
        "2024-01-15T10:00:00",
        "01/15/2024",
        "2024-01-15 ",
    ],
    Format.TEXT: ["", " ", "tv", " p1", "P1", "é", "😀", "ｚ"],
}


def write_snapshot(folder, tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def generate_edge_case_tables(seed=0):
    """Generate snapshot tables with low-cardinality keys so that ties, duplicates and conflicts are common."""
    rng = random.Random(seed)
    histories = {
        report.history: _generate_video_history(rng, report) for report in VIDEO_REPORTS
    }
    histories |= {
        report.history: _generate_referral_history(rng, report)
        for report in REFERRAL_REPORTS
    }
    return (
        histories
        | _generate_api_tables(rng)
        | _generate_lake_tables(rng, histories)
        | _generate_drop_tables(rng)
    )


def _generate_value(rng, field, edge_case_rate=0.04, nullable=True):
    if rng.random() < edge_case_rate:
        return rng.choice([*EDGE_CASE_VALUES[field.format], *[None] * 3 * nullable])
    return rng.choice(
        VIDEO_IDS if field.name == "video_id" else TYPICAL_VALUES[field.format]
    )


def _generate_payload(rng, report):
    return {field.name: _generate_value(rng, field) for field in report.fields}


def _generate_video_history(rng, report):
    def generate_lineage():
        loaded_at = rng.choice(RUN_TIMES) + timedelta(hours=rng.choice([6, 9]))
        return {
            "s3_run_ts": rng.choice([*RUN_TIMES * 5, None]),
            "wh_loaded_at": loaded_at,
        }

    rows = [_generate_payload(rng, report) | generate_lineage() for _ in range(700)]
    return [*rows, *rows[:60], *(row | generate_lineage() for row in rows[:200])]


def _generate_referral_history(rng, report):
    file_names = [
        f"{year}-{report.name}-2025-{day}.csv"
        for year in (2023, 2024)
        for day in ("08-18", "8-18", "09-03")
    ]
    files = [
        (name, date(2025, *map(int, name[:-4].split("-")[-2:])))
        for name in file_names[:-1]
    ]
    files += [
        ("", date(2025, 1, 1)),
        ("by hand", date(2025, 1, 1)),
        ("by hand", date(2025, 2, 1)),
    ]
    files += [("2025-it's \\ ${odd}", date(2025, 8, 30))]
    sales = [_generate_payload(rng, report) for _ in range(70)]
    return [
        sale
        | {
            "source_csv": name,
            "refresh_date": refresh_date,
            "wh_loaded_at": rng.choice(RUN_TIMES),
        }
        for name, refresh_date in files
        for sale in rng.choices(sales, k=50)
    ]


def _generate_api_tables(rng):
    video_list = [
        {
            "video_id": video_id,
            "title": rng.choice(
                [None, "", 'A "quoted", title', "two\nlines", "back\\slash"]
            ),
            "published_on": rng.choice([None, "soon", "2025-07-25"]),
            "product_asin": rng.choice([None, "", "p1", "p2", "TV"]),
        }
        for video_id in [*VIDEO_IDS[1:] * 2, "never answered", "", None]
    ]
    responses = []
    for report in VIDEO_REPORTS:
        for video_id in VIDEO_IDS:
            columns = rng.choices([*report.source_names, "unknown"], k=8)
            cell_values = [
                12,
                -3,
                0.25,
                None,
                "2025-08-02",
                'x "1.50", y',
                "",
                "TV",
                True,
            ]
            rows = [
                rng.choices(cell_values, k=rng.choice([0, 5, 8, 8, 9]))
                for _ in range(6)
            ]
            valid_json = json.dumps(
                {
                    "kind": 1.5,
                    "rows": rows,
                    "columnHeaders": [{"name": name} for name in columns],
                }
            )
            body = rng.choice(
                [
                    valid_json,
                    valid_json,
                    valid_json,
                    valid_json,
                    valid_json[:-9],
                    valid_json + "x",
                    None,
                    "[]",
                    '{"columnHeaders": []}',
                ]
            )
            statuses = (
                [500, 0, 503, 200]
                if video_id == "a"
                else rng.choice([[200], [429, 200, 200], [None, 0, 200]])
            )
            responses += [
                {
                    "report_name": report.name,
                    "video_id": video_id,
                    "attempt": n,
                    "http_status": status,
                    "body": body,
                }
                for n, status in enumerate(statuses, start=1)
                if status is not None
            ]
    return {
        "video_list": video_list,
        "api_responses": _with_row_ids(responses, "response_id"),
    }


def _generate_lake_tables(rng, histories):
    contents = {"raw/read me.txt": (None, [])}
    for report in VIDEO_REPORTS:
        columns = report.source_names

        def generate_rows(count=9, report=report):
            return [list(_generate_payload(rng, report).values()) for _ in range(count)]

        loaded_rows = [
            row for row in histories[report.history] if row["s3_run_ts"] == RUN_TIMES[0]
        ]
        first_run_rows = [[row[name] for name in report.payload] for row in loaded_rows]
        runs = {
            "20250801060000": [(columns, first_run_rows)],
            "20250812060000": [(columns, first_run_rows[:40] * 2)],
            "20250818060000": [(columns, [])],
            "20250825060000": [(columns, [*generate_rows(), ["short"]])],
            "20250701000000": [
                (columns[::-1], [row[::-1] for row in generate_rows(40)]),
                (columns[1:], [r[1:] for r in generate_rows()]),
            ],
            "20250901000000": [
                ([*columns, "s3_run_ts"], [[*row, "then"] for row in generate_rows()]),
                ([], [[], []]),
            ],
            "20250902000000": [
                (columns, generate_rows()),
                (None, generate_rows()),
                (["Views"], [["1"]]),
            ],
            "20250903000000": [
                (columns, generate_rows()),
                (["day", "day", None], [["1", "2", "3"]]),
            ],
            "20250904000000": [
                (columns, generate_rows()),
                (columns, [*generate_rows(), []]),
            ],
            "20250230000000": [(columns, generate_rows())],
            "2025-09-04 10:00": [(columns, generate_rows())],
        }
        for run_ts, objects in runs.items():
            partition_path = f"{report.lake_folder}/run_ts={run_ts}"
            contents |= {
                f"{partition_path}/data {n}+%20[x].parquet": content
                for n, content in enumerate(objects)
            }
        contents[f"{report.lake_folder}/run_ts=20250701000000/data.parquet.tmp"] = (
            columns,
            generate_rows(),
        )
        contents[f"{report.lake_folder}-trial/run_ts=20250701000000/data.parquet"] = (
            columns,
            generate_rows(),
        )

    listing = [
        {
            "object_key": key,
            "arrived_at": rng.choice(RUN_TIMES),
            "column_names": columns,
            "column_types": columns
            and rng.choices(["string", "bigint", "double", None], k=len(columns)),
        }
        for key, (columns, _) in contents.items()
    ]
    lake_rows = [
        {"object_id": object_id, "row_no": 3 * row_no, "cells": row}
        for object_id, (_, rows) in enumerate(
            [*contents.values(), (None, [["unlisted"]])]
        )
        for row_no, row in enumerate(rows)
    ]
    return {"lake_objects": _with_row_ids(listing, "object_id"), "lake_rows": lake_rows}


def _generate_drop_tables(rng):
    invalid_file_names = [
        "_notes.txt",
        ".csv",
        "a-b.csv",
        "-----.csv",
        "2024-Fee-Other-2025-9-1.csv",
        "x: y.CSV",
    ]
    invalid_file_names += [
        "2024-Fee-Orders-2025-2-29.csv",
        "2024-Fee-Orders-0-1-1.csv",
        "1234567890-Fee-Orders-2025-1-1.csv",
    ]
    contents = {
        name: rng.choice([[], ["a", "b"], ["b", "a"]]) for name in invalid_file_names
    }
    for report in REFERRAL_REPORTS:
        for year in (2023, 2024, 2025):
            for refresh_date in (
                "1899-1-1",
                "2025-08-18",
                "2025-09-01",
                "2025-09-02",
                "2025-9-2",
                "2025-09-04",
            ):
                contents[f"{year}-{report.name}-{refresh_date}.csv"] = (
                    _generate_export_lines(rng, report, year)
                )
    lines = [
        {"file_id": file_id, "line_no": 50_000 * (line_no - 2), "line_text": text}
        for file_id, file_lines in enumerate([*contents.values(), ["unlisted"]])
        for line_no, text in enumerate(file_lines)
    ]
    listing = [
        {"file_name": name, "arrived_at": rng.choice(RUN_TIMES)} for name in contents
    ]
    return {
        "drop_files": _with_row_ids(listing, "file_id"),
        "drop_lines": rng.sample(lines, len(lines)),
    }


def _generate_export_lines(rng, report, year):
    def generate_line(event_date=f"{year}-03-01 10:00:00"):
        cells = {
            field.name: _generate_value(rng, field, nullable=False)
            for field in report.fields
        }
        return ",".join((cells | {report.event_date: event_date}).values())

    columns = report.source_names
    standard_header = ",".join(columns)
    edge_case_headers = [
        BYTE_ORDER_MARK + standard_header,
        2 * BYTE_ORDER_MARK + standard_header,
        standard_header.lower(),
        "",
        generate_line(),
    ]
    edge_case_headers += [",".join(columns[::-1]), ",".join([columns[1], *columns[1:]])]
    header = rng.choice([*[standard_header] * 12, *edge_case_headers])
    edge_case_lines = [
        "",
        header,
        generate_line(""),
        generate_line("2024-06-01"),
        generate_line("soon"),
        generate_line().replace(",", ",x,", 1),
    ]
    extra_line = rng.choice([*[None] * 7, *edge_case_lines])
    data_lines = [generate_line() for _ in range(rng.choice([0, 3, 3, 6]))]
    return (
        []
        if rng.random() < 0.05
        else [
            header,
            *data_lines,
            *data_lines[:1],
            *([] if extra_line is None else [extra_line]),
        ]
    )


def _with_row_ids(rows, id_column):
    return [row | {id_column: row_id} for row_id, row in enumerate(rows)]
