"""Validation and profiling of the raw string values in the history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.hashes import row_hash
from reissue.operators.casting import get_malformed_rows
from reissue.operators.combine import (
    filter_by_hashes,
    filter_by_keys,
    union_all,
    union_labelled,
)
from reissue.operators.versions import get_latest_export_files, get_latest_rows
from reissue.registry import Report, VideoReport
from reissue.session import map_concurrently, create_local_frame, checkpoint_frame


def find_malformed_values(histories: Mapping[Report, DataFrame]) -> DataFrame:
    """Count each value that fails strict casting, overall (``row_count``) and in staging input (``blocking_rows``)."""
    cells_df = union_all(
        map_concurrently(
            lambda report: _find_malformed_cells(histories[report], report), histories
        )
    )
    return cells_df.groupBy("table_name", "column_name", "bad_value").agg(
        F.count_if(F.col("among") == "all").alias("row_count"),
        F.count_if(F.col("among") == "current").alias("blocking_rows"),
    )


def profile_columns(histories: Mapping[Report, DataFrame]) -> DataFrame:
    """Compute null, empty, padded and distinct counts and the maximum length for each payload column.

    Rows are grouped by value first, so each distinct value is checked once and frequent values are partially
    aggregated before the shuffle.
    """
    profile_dfs = {
        report.history: _profile_history(df, report) for report, df in histories.items()
    }
    stats_df = union_labelled("table_name", profile_dfs)
    all_columns_df = create_local_frame(
        stats_df.sparkSession,
        (
            (report.history, *column)
            for report in histories
            for column in enumerate(report.payload)
        ),
        "table_name string, position int, column_name string",
    )
    count_cols = [name for name in stats_df.columns if name.endswith("_count")]
    return (
        all_columns_df.join(stats_df, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0, count_cols)
    )


def _find_malformed_cells(history_df: DataFrame, report: Report) -> DataFrame:
    """Return malformed cells in 'all' rows and 'current' rows, labelled in ``among``. Only affected keys are ranked."""
    typed_cols = [field.name for field in report.typed_fields]
    key_cols = report.key if isinstance(report, VideoReport) else report.batch_columns
    malformed_df = checkpoint_frame(
        get_malformed_rows(
            history_df.select(*dict.fromkeys([*key_cols, *typed_cols])), report
        )
    )
    if isinstance(report, VideoReport):
        affected_df = filter_by_hashes(
            history_df, report.key, malformed_df.select(row_hash(report.key)).distinct()
        )
        current_df = get_malformed_rows(get_latest_rows(affected_df, report), report)
    else:
        current_df = filter_by_keys(malformed_df, get_latest_export_files(history_df))
    return (
        union_labelled("among", {"all": malformed_df, "current": current_df})
        .unpivot(["among", "malformed_columns"], typed_cols, "column_name", "bad_value")
        .filter(F.array_contains("malformed_columns", F.col("column_name")))
        .select(
            F.lit(report.history).alias("table_name"),
            "column_name",
            "bad_value",
            "among",
        )
    )


def _profile_history(history_df: DataFrame, report: Report) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    return (
        history_df.select(
            F.posexplode(F.array(*report.payload)).alias("position", "value")
        )
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.sum(F.when(value.startswith(" ") | value.endswith(" "), frequency)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
