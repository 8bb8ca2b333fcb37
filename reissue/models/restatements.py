"""Changes in reported values between successive versions of a report.

Windows in this module cover only one key's versions (at most one per run), calendar weeks or the list of files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reissue.functions.formats import as_amount, as_day, as_integer
from reissue.functions.hashes import FINGERPRINT_COLUMNS, fingerprint, row_hash
from reissue.functions.measures import sum_money, safe_divide, total
from reissue.functions.times import timestamp
from reissue.models.staging import staged
from reissue.operators.versions import DATA_YEAR_SQL, deduplicate_within_runs
from reissue.registry import COMMISSIONS, Report, VideoReport
from reissue.session import materialize


def get_staged_as_of(history: DataFrame, report: Report, as_of: datetime) -> DataFrame:
    """Return the staged model at time ``as_of``. Rows loaded later are excluded, regardless of the data's age."""
    return staged(history.filter(F.col("wh_loaded_at") <= timestamp(as_of)), report)


def build_validity_periods(history: DataFrame, report: VideoReport) -> DataFrame:
    """Collapse each key's consecutive runs with the same payload into one SCD Type 2 validity period."""
    run_window = _run_order_window(report)
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = (
        _with_previous_payload(history, report)
        .withColumns(
            {
                "version_no": F.row_number().over(run_window),
                "versions": F.count("*").over(full_window),
            }
        )
        .filter(~F.equal_null("payload", "previous"))
    )
    next_period_version = F.coalesce(
        F.lead("version_no").over(run_window), F.col("versions") + 1
    )
    return period_starts.select(
        *report.key,
        F.row_number().over(run_window).alias("period_no"),
        F.col("s3_run_ts").alias("valid_from"),
        F.lead("s3_run_ts").over(run_window).alias("valid_to"),
        (next_period_version - F.col("version_no")).alias("runs_seen"),
        "payload.*",
    )


def count_restatements_by_run(history: DataFrame, report: VideoReport) -> DataFrame:
    """Count new, changed and unchanged keys per run, and sum the increases and decreases in views."""
    payload = F.col("payload")
    previous = F.col("previous")
    views_delta = F.col("change")
    return (
        _with_previous_payload(history, report)
        .withColumn("change", _views_delta())
        .groupBy("s3_run_ts")
        .agg(
            F.count_if(previous.isNull()).alias("new_keys"),
            F.count_if(payload != previous).alias("changed_keys"),
            F.count_if(payload == previous).alias("unchanged_keys"),
            F.sum(F.greatest(views_delta, F.lit(0))).alias("views_raised"),
            F.sum(F.greatest(-views_delta, F.lit(0))).alias("views_lowered"),
        )
    )


def compute_restatement_lookback(history: DataFrame, report: VideoReport) -> DataFrame:
    """Summarise restatements by data age, to help size the lookback window for extracts.

    Versions are grouped by whole weeks between the activity date and the run. ``share_so_far`` is the cumulative
    fraction of ``views_moved`` that a lookback through that week would have captured.
    """
    age_weeks = F.floor(F.datediff("s3_run_ts", as_day("day")) / 7).cast("int")
    cumulative_window = Window.orderBy("age_weeks")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _with_previous_payload(history, report)
        .filter("previous IS NOT NULL")
        .groupBy(age_weeks.alias("age_weeks"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("payload") != F.col("previous")).alias("changed_versions"),
            total(F.abs(_views_delta())).alias("views_moved"),
        )
        .filter("age_weeks IS NOT NULL")
        .withColumn(
            "share_so_far",
            safe_divide(
                F.sum("views_moved").over(cumulative_window),
                F.sum("views_moved").over(full_window),
            ),
        )
    )


def compute_refresh_changes(commission_history: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows in each commission export against its data year's previous refresh.

    Rows have no primary key, so files are compared as multisets. A single aggregation counts each row once for its
    own file and once for the next, which avoids joining duplicate rows to each other.
    """
    refresh_window = Window.partitionBy(F.expr(DATA_YEAR_SQL)).orderBy(
        "refresh_date", "source_csv"
    )
    files = materialize(
        commission_history.select("source_csv", "refresh_date")
        .distinct()
        .withColumn("file_id", row_hash(["source_csv", "refresh_date"]))
        .select(
            "*",
            F.lag("source_csv").over(refresh_window).alias("previous_csv"),
            F.array_compact(
                F.array("file_id", F.lead("file_id").over(refresh_window))
            ).alias("counted_for"),
        )
    )
    is_current_file = F.col("step") == 0
    current_count = F.col("now")
    previous_count = F.col("before")
    row_counts = (
        commission_history.select(
            "source_csv",
            "refresh_date",
            "commission",
            *fingerprint(COMMISSIONS.payload),
        )
        .join(files, ["source_csv", "refresh_date"])
        .select(
            *FINGERPRINT_COLUMNS,
            "commission",
            F.posexplode("counted_for").alias("step", "file_id"),
        )
        .groupBy("file_id", *FINGERPRINT_COLUMNS, "commission")
        .agg(
            F.count_if(is_current_file).alias("now"),
            F.count_if(~is_current_file).alias("before"),
        )
    )
    unchanged_count = F.least(current_count, previous_count)
    changes = row_counts.groupBy("file_id").agg(
        F.sum(unchanged_count).alias("rows_kept"),
        F.sum(current_count - unchanged_count).alias("rows_added"),
        F.sum(previous_count - unchanged_count).alias("rows_removed"),
        sum_money(
            F.when(
                current_count != previous_count,
                (current_count - previous_count) * as_amount("commission"),
            )
        ).alias("commission_change"),
    )
    return files.join(changes, "file_id").drop("file_id", "counted_for")


def _run_order_window(report: VideoReport) -> WindowSpec:
    return Window.partitionBy(*report.key).orderBy("s3_run_ts")


def _views_delta() -> Column:
    """Return the change in views, or null unless both values are valid integers and their raw strings differ."""
    difference = as_integer("payload.views").cast("bigint") - as_integer(
        "previous.views"
    )
    return F.when(F.col("payload.views") != F.col("previous.views"), difference)


def _with_previous_payload(history: DataFrame, report: VideoReport) -> DataFrame:
    """Return each version with its ``payload`` and the same key's ``previous`` payload, based on run time."""
    return (
        deduplicate_within_runs(history, report)
        .select(*report.key, "s3_run_ts", F.struct(*report.metrics).alias("payload"))
        .withColumn("previous", F.lag("payload").over(_run_order_window(report)))
    )
