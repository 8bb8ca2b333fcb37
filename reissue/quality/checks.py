"""Data quality checks, declared per table and column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.models.staging import staged
from reissue.operators.combine import union_labelled
from reissue.registry import ACCEPTED_DEVICES, DAILY_VIDEO, VIDEO_DEVICE, Report
from reissue.session import create_local_frame

_RESULTS_SCHEMA = "table_name string, column_name string, test_name string, failing_rows bigint, status string"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. ``is_bad`` builds the predicate that matches failing values."""

    name: str
    column: str
    is_bad: Callable[[Column], Column]

    @property
    def fails(self) -> Column:
        return self.is_bad(F.col(self.column))


def not_null(column: str) -> Check:
    """Build a check that fails on nulls. Empty strings pass."""
    return Check("not_null", column, F.isnull)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a case- and whitespace-sensitive check against ``values``. Nulls pass, since ``not_null`` covers them."""
    return Check("accepted_values", column, lambda value: ~value.isin(*values))


ACCEPTED_DEVICE_CHECK = accepted_values("device_type", ACCEPTED_DEVICES)

DECLARED_CHECKS = {
    DAILY_VIDEO.history: (not_null("day"), not_null("video_id")),
    VIDEO_DEVICE.history: (
        not_null("day"),
        not_null("video_id"),
        not_null("device_type"),
        ACCEPTED_DEVICE_CHECK,
    ),
    DAILY_VIDEO.model: (not_null("activity_date"),),
    VIDEO_DEVICE.model: (not_null("activity_date"),),
}


def get_tables_to_check(histories: Mapping[Report, DataFrame]) -> dict[str, DataFrame]:
    """Return the history tables and their staged models, keyed by the table names used to declare checks."""
    raw_tables = {report.history: history for report, history in histories.items()}
    return raw_tables | {
        report.model: staged(history, report) for report, history in histories.items()
    }


def run_checks(
    tables: Mapping[str, DataFrame],
    table_checks: Mapping[str, Sequence[Check]] = DECLARED_CHECKS,
) -> DataFrame:
    """Run the checks declared for ``tables``, and return one row per check. Each table is scanned once."""
    results = {
        name: _count_failures(df, table_checks[name])
        for name, df in tables.items()
        if table_checks.get(name)
    }
    if not results:
        return create_local_frame(SparkSession.active(), [], _RESULTS_SCHEMA)
    return union_labelled("table_name", results).withColumn(
        "status", status_from_failures(F.col("failing_rows"))
    )


def find_failing_values(history: DataFrame, check: Check) -> DataFrame:
    """Return the values in a video history table that fail ``check``, with their row counts and first and last runs."""
    return (
        history.filter(check.fails)
        .groupBy(check.column)
        .agg(
            F.count("*").alias("row_count"),
            F.min("s3_run_ts").alias("first_run"),
            F.max("s3_run_ts").alias("last_run"),
        )
    )


def fails_any(checks: Sequence[Check]) -> Column:
    return reduce(or_, (check.fails for check in checks))


def status_from_failures(failure_count: Column) -> Column:
    return F.when(failure_count == 0, "pass").otherwise("fail")


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    result_structs = (
        F.struct(F.lit(check.column), F.lit(check.name), F.count_if(check.fails))
        for check in checks
    )
    # Filter first so that predicate pushdown can skip passing rows in the scan and passing keys in a model's window.
    counts_df = df.filter(fails_any(checks)).agg(
        F.array(*result_structs).alias("results")
    )
    return counts_df.select(
        F.inline("results").alias("column_name", "test_name", "failing_rows")
    )
