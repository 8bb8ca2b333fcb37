"""Validate CSV files and parse their numbered lines into rows.

Validation results are aggregated to one row per file, and lines are only joined to those aggregates. No step
collects a file's lines into one partition, so a single large file parallelises as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.fields import (
    select_fields_by_position,
    field_at,
    field_count,
    find_field_positions,
    split_fields,
)
from reissue.functions.formats import event_year
from reissue.operators.columns import breaks_contract, offending_names
from reissue.registry import ReferralReport

# Validation errors for lines parsed by position, in order of precedence.
LINE_ERRORS = ("bad_encoding", "bad_line", "bad_date")


def get_header_line_numbers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` without reading the line text."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))


def profile_files(lines: DataFrame, has_byte_order_marks: bool) -> DataFrame:
    """Return one profile row per non-empty file.

    Each profile contains the first line's ``header_no`` and ``column_names``, the number of ``data_lines``, the
    ``fewest_fields`` and ``most_fields`` per line, whether those counts differ (``ragged``), and whether all lines
    are ``valid_utf8``.
    """
    header = F.make_valid_utf8(F.min_by("line_text", "line_no"))
    if has_byte_order_marks:
        header = F.regexp_replace(header, r"^\x{FEFF}", "")
    with_field_counts = lines.withColumn("n_fields", field_count(F.col("line_text")))
    return with_field_counts.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        split_fields(header).alias("column_names"),
        (F.count("*") - 1).alias("data_lines"),
        F.min("n_fields").alias("fewest_fields"),
        F.max("n_fields").alias("most_fields"),
        (F.min("n_fields") < F.max("n_fields")).alias("ragged"),
        F.bool_and(F.is_valid_utf8("line_text")).alias("valid_utf8"),
    )


def validate_by_header(file_profiles: DataFrame, report: ReferralReport) -> DataFrame:
    """Add each profiled file's first blocking validation error, if any, as ``fault`` and ``detail``."""
    error_code = (
        F.when(F.isnull("header_no"), "no_header")
        .when(~F.col("valid_utf8"), "bad_encoding")
        .when(breaks_contract(report), "bad_header")
        .when(F.col("ragged"), "bad_line")
        .when(F.col("data_lines") == 0, "empty")
    )
    field_count_message_sql = "printf('lines have %d to %d fields, the header %d', fewest_fields, most_fields, size(column_names))"
    error_detail = F.when(F.col("fault") == "bad_header", offending_names(report)).when(
        F.col("fault") == "bad_line", F.expr(field_count_message_sql)
    )
    return file_profiles.withColumn("fault", error_code).withColumn(
        "detail", error_detail
    )


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines after each file's ``header_no``, excluding files that are not in ``headers``."""
    return lines.join(headers, "file_name").filter("line_no > header_no")


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column."""
    return lines.withColumn("fields", split_fields(F.col("line_text")))


def parse_by_header(
    lines: DataFrame, files: DataFrame, report: ReferralReport
) -> DataFrame:
    """Parse the data lines of validated ``files`` into payload columns, ``source_csv`` and ``refresh_date``.

    Fields are mapped using each file's ``column_names``. Empty fields stay empty strings, and missing columns are null.
    """
    positions = find_field_positions(report.source_names, "column_names").alias(
        "positions"
    )
    split_lines = with_fields(
        get_data_lines(
            lines, files.select("file_name", "refresh_date", "header_no", positions)
        )
    )
    payload_cols = select_fields_by_position(report.payload, "fields", "positions")
    return split_lines.select(
        *payload_cols, F.col("file_name").alias("source_csv"), "refresh_date"
    )


def parse_by_position(lines: DataFrame, report: ReferralReport) -> DataFrame:
    """Add payload columns parsed in the report's column order. Empty fields become null."""
    payload_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(report.payload)
    )
    return with_fields(lines).selectExpr(*lines.columns, *payload_exprs)


def validate_by_position(lines: DataFrame, report: ReferralReport) -> DataFrame:
    """Add each line's ``event_year`` and ``fault`` (one of ``LINE_ERRORS``, or null). Empty dates are allowed."""
    line = F.col("line_text")
    error_code = (
        F.when(~F.is_valid_utf8(line), "bad_encoding")
        .when(field_count(line) != len(report.fields), "bad_line")
        .when((F.col("event_text") != "") & F.isnull("event_year"), "bad_date")
    )
    return (
        lines.withColumn(
            "event_text", field_at(line, report.payload.index(report.event_date))
        )
        .withColumn("event_year", event_year("event_text"))
        .select(*lines.columns, "event_year", error_code.alias("fault"))
    )


def count_by_year(lines: DataFrame, report: ReferralReport) -> DataFrame:
    """Return the ``row_count`` of data lines per file, ``event_year`` and ``fault``, with the file's ``header_no``.

    The header is counted with the other lines and then subtracted from its group, avoiding an extra pass to find it.
    """
    contains_header = (F.col("first_line") == F.col("header_no")).cast("int")
    return (
        validate_by_position(lines, report)
        .groupBy("file_name", "event_year", "fault")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .withColumn(
            "header_no", F.min("first_line").over(Window.partitionBy("file_name"))
        )
        .select(
            "file_name",
            "header_no",
            "event_year",
            "fault",
            (F.col("lines") - contains_header).alias("row_count"),
        )
        .filter("row_count > 0")
    )
