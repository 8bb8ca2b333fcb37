from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reissue.functions.fields import field_count, split_fields
from reissue.functions.formats import (
    as_amount,
    as_day,
    as_event_date,
    as_integer,
    is_malformed_sql,
)
from reissue.functions.sql import literal
from reissue.functions.times import parse_run_ts
from reissue.registry import Format
from reissue.session import create_local_frame
from tests.builders import collect_sorted, values

CASES = {
    "integer": (
        as_integer,
        {
            "7": 7,
            " -7 ": -7,
            "+007": 7,
            "-0": 0,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        [
            "",
            " ",
            "12.0",
            "1e3",
            "1 000",
            "2147483648",
            "\t7",
            "7\n",
            "- 7",
            "٧",
            "0x10",
        ],
    ),
    "amount": (
        as_amount,
        {
            text: Decimal(value)
            for text, value in {
                "5": "5",
                " 5. ": "5",
                "+.5": "0.5",
                "0.005": "0.01",
                "-0.005": "-0.01",
                "1.5E2": "150",
                "1e-05": "0",
                "1e-999999999": "0",
                "0e999": "0",
                "99999999.994": "99999999.99",
                "0.00499999999999999999999999999999999999999999": "0",
            }.items()
        },
        [
            "",
            ".",
            "NaN",
            "Infinity",
            "$5",
            "1,5",
            "1e",
            "5d",
            "99999999.995",
            "1e999999999",
            "5\n",
        ],
    ),
    "day": (
        as_day,
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date.min,
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "",
            "2023",
            "2023-02-29",
            "2024-2-9",
            " 2024-02-09",
            "2024-02-09 10:00:00",
            "0000-01-01",
            "2024-02-09\n",
        ],
    ),
    "event date": (
        as_event_date,
        {"2024-12-31": date(2024, 12, 31), "2024-12-31 23:59:59": date(2024, 12, 31)},
        [
            "",
            "2024-12-31 24:00:00",
            "2024-12-31T10:00:00",
            "2024-12-31 10:00",
            "2024-12-31 ",
            "12/31/2024",
        ],
    ),
    "run time": (
        lambda column_name: parse_run_ts(F.col(column_name)),
        {"20240229235959": datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc)},
        [
            "",
            "latest",
            "20230229000000",
            "20241301000000",
            "20240101240000",
            "2024010100000",
            "202401010000000",
        ],
    ),
}


def make_text_df(spark, *texts):
    return create_local_frame(spark, ([text] for text in texts), "text string")


@pytest.mark.parametrize("name", CASES)
def test_parses_valid_text_and_returns_null_otherwise(spark, name):
    parse, well_formed, malformed = CASES[name]
    parsed = collect_sorted(
        make_text_df(spark, None, *well_formed, *malformed),
        "text",
        parse("text").alias("value"),
    )
    assert dict(parsed) == well_formed | dict.fromkeys([None, *malformed])


@pytest.mark.parametrize(
    "value_format", [Format.INTEGER, Format.AMOUNT, Format.DAY, Format.EVENT_DATE]
)
def test_is_malformed_sql_is_consistent_with_parser(spark, value_format):
    _, well_formed, malformed = CASES[value_format.value]
    malformed_df = make_text_df(spark, *well_formed, *malformed).filter(
        is_malformed_sql("text", value_format)
    )
    assert values(malformed_df, "text") == sorted(malformed)


def test_splits_fields_on_every_comma(spark):
    expected = {
        "": [],
        " ": [" "],
        ",": ["", ""],
        '"a,b",c\\,': ['"a', 'b"', "c\\", ""],
        "é,😀": ["é", "😀"],
    }
    line_col = F.col("text")
    actual = collect_sorted(
        make_text_df(spark, *expected),
        line_col,
        split_fields(line_col),
        field_count(line_col),
    )
    assert actual == sorted(
        (text, fields, len(fields)) for text, fields in expected.items()
    )


def test_sql_literal_round_trips(spark):
    text = "it's \\n ${env:HOME} \\% {x}\n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
