"""Maintenance of the video history tables: repairing, withdrawing and compacting runs.

Rows removed from a history table are archived or quarantined in the same commit, so an interruption loses no data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.measures import total
from reissue.functions.times import as_utc, timestamp
from reissue.jobs.audit import audit_row_counts
from reissue.jobs.ingest_lake import (
    inspect_objects,
    list_objects,
    list_runs,
    read_objects,
    write_runs,
)
from reissue.operators.combine import (
    broadcast_if_small,
    compare_multisets,
    look_up,
    union_all,
    union_labelled,
)
from reissue.operators.versions import get_latest_rows
from reissue.registry import VIDEO_REPORTS, VideoReport
from reissue.session import map_concurrently, materialize
from reissue.sources.lake import Lake
from reissue.warehouse import Partition, Table, Warehouse, retry_on_conflict
from reissue.warehouse.table import ARCHIVE, QUARANTINE


def repair_runs(
    lake: Lake,
    warehouse: Warehouse,
    loaded_at: datetime,
    reports: Sequence[VideoReport] = VIDEO_REPORTS,
) -> DataFrame:
    """Reconcile each loaded run with its copy in the lake, and reload the ones that differ.

    A run's ``action`` is 'intact' or 'repaired', or 'unverifiable' if the lake has no valid copy of it or part of it
    was intentionally archived. Runs that are only in the lake are left to the regular load.
    """
    result_dfs = map_concurrently(
        lambda report: _repair_history(
            lake, warehouse.history(report), report, loaded_at
        ),
        reports,
    )
    return union_labelled(
        "table_name",
        {report.history: df for report, df in zip(reports, result_dfs, strict=True)},
    )


def get_latest_run_time(warehouse: Warehouse, report: VideoReport) -> datetime | None:
    """Return the latest run time in the report's history table, or None if there is none."""
    return max(
        filter(
            None,
            map(
                _get_partition_run_time, warehouse.history(report).version().partitions
            ),
        ),
        default=None,
    )


@retry_on_conflict
def withdraw_run(
    warehouse: Warehouse, report: VideoReport, run_time: datetime | None
) -> DataFrame:
    """Move a run from the history table to quarantine. This rewrites no data and prevents the run from reloading.

    Returns the keys whose latest row came from the run, each either 'reverted' to an older row or 'removed'.
    """
    history = warehouse.history(report)
    version = history.version()

    def filter_to_run(partitions: list[Partition]) -> list[Partition]:
        return [
            partition
            for partition in partitions
            if run_time and _get_partition_run_time(partition) == as_utc(run_time)
        ]

    run_partitions = filter_to_run(version.partitions)
    version = history.publish(
        version,
        add=(partition.on(QUARANTINE) for partition in run_partitions),
        drop=run_partitions,
    )

    withdrawn_df = get_latest_rows(
        history.read(filter_to_run(version.on(QUARANTINE))), report
    )
    fallback_df = get_latest_rows(history.read(version.partitions), report).select(
        *report.key,
        F.lit("reverted").alias("effect"),
        F.col("views").alias("views_after"),
        F.col("s3_run_ts").alias("restored_run_ts"),
    )
    return (
        look_up(withdrawn_df, fallback_df, report.key, "left")
        .filter("effect IS NULL OR restored_run_ts < s3_run_ts")
        .select(
            *report.key,
            "effect",
            F.col("views").alias("views_before"),
            "views_after",
            "restored_run_ts",
        )
        .fillna({"effect": "removed"})
    )


@retry_on_conflict
def compact_history(
    warehouse: Warehouse, report: VideoReport, cutoff: datetime
) -> DataFrame:
    """Archive the superseded rows of runs before ``cutoff``.

    Every key keeps its latest run, so the staged model doesn't change. Only the old runs are rewritten, and their
    retained and archived partitions are published atomically. Returns the retained and archived row counts per run.
    """
    history = warehouse.history(report)
    version = history.version()
    old_partitions = [
        part
        for part in version.partitions
        if _get_partition_run_time(part)
        and _get_partition_run_time(part) < as_utc(cutoff)
    ]
    # Later runs restate nearly every key, so usually only a few keys still depend on an old run.
    retained_keys_df = (
        history.read(version.partitions)
        .groupBy(*report.key)
        .agg(
            F.max("s3_run_ts").alias("s3_run_ts"),
            F.bool_and(F.isnotnull("s3_run_ts")).alias("needed"),
        )
        .filter(F.col("needed") & (F.col("s3_run_ts") < timestamp(cutoff)))
    )
    old_rows_df = look_up(
        history.read(old_partitions),
        broadcast_if_small(retained_keys_df),
        [*report.key, "s3_run_ts"],
        "left",
    )

    written_partitions = history.write(old_rows_df, also_by=["needed"])
    retained_partitions = [
        partition for partition in written_partitions if partition.key["needed"]
    ]
    archived_partitions = [
        partition.on(ARCHIVE)
        for partition in written_partitions
        if not partition.key["needed"]
    ]
    if archived_partitions:
        version = history.publish(
            version, add=retained_partitions + archived_partitions, drop=old_partitions
        )
    else:
        history.refresh_view()

    retained_counts_df = (
        history.read(version.partitions)
        .groupBy("s3_run_ts", *report.key)
        .agg(F.count("*").alias("kept"))
    )
    archived_counts_df = history.sizes(archived_partitions).withColumnRenamed(
        "row_count", "archived"
    )
    return (
        union_all([retained_counts_df, archived_counts_df])
        .groupBy("s3_run_ts")
        .agg(
            (total("kept") + total("archived")).alias("rows_before"),
            total("kept").alias("rows_kept"),
            total("archived").alias("rows_archived"),
            F.count("kept").alias("keys_kept"),
        )
    )


@retry_on_conflict
def _repair_history(
    lake: Lake, history: Table, report: VideoReport, loaded_at: datetime
) -> DataFrame:
    version = history.version()
    run_key = F.col("s3_run_ts").cast("string")
    excluded_runs = {
        partition.key["s3_run_ts"] for partition in version.stored if partition.shelf
    }
    complete_runs = (
        {partition.key["s3_run_ts"] for partition in version.partitions}
        - excluded_runs
        - {None}
    )
    objects_df = list_objects(
        lake, list_runs(lake, [report]).filter(run_key.isin(*complete_runs)), [report]
    )
    valid_objects_df = inspect_objects(lake, objects_df, report).filter("fault IS NULL")

    def get_run_partitions(runs_df: DataFrame) -> list[Partition]:
        run_timestamps = {run_ts for (run_ts,) in runs_df.select(run_key).collect()}
        return [
            partition
            for partition in version.partitions
            if partition.key["s3_run_ts"] in run_timestamps
        ]

    comparison_df = materialize(
        _compare_runs(
            lake,
            valid_objects_df,
            history.read(get_run_partitions(valid_objects_df)),
            report,
        )
    )
    mismatched_df = comparison_df.filter("action = 'repaired'")
    if expected_counts := dict(mismatched_df.select(run_key, "lake_rows").collect()):
        reloaded_partitions = write_runs(
            lake,
            history,
            report,
            valid_objects_df.filter(run_key.isin(*expected_counts)),
            loaded_at,
        )
        history.publish(
            version,
            add=audit_row_counts(
                reloaded_partitions, "s3_run_ts", expected_counts.items()
            ),
            drop=get_run_partitions(mismatched_df),
        )
    else:
        history.refresh_view()

    counts_before_df = (
        history.sizes(version.partitions)
        .groupBy("s3_run_ts")
        .agg(F.sum("row_count").alias("rows_before"))
    )
    return (
        counts_before_df.filter("s3_run_ts IS NOT NULL")
        .join(comparison_df, "s3_run_ts", "left")
        .select(
            "s3_run_ts",
            "action",
            "rows_before",
            "lake_rows",
            "missing_rows",
            "surplus_rows",
        )
        .withColumn("rows_after", F.coalesce("lake_rows", "rows_before"))
        .fillna({"action": "unverifiable"})
    )


def _compare_runs(
    lake: Lake, valid_objects_df: DataFrame, history_df: DataFrame, report: VideoReport
) -> DataFrame:
    """For each fully readable lake run, count its rows and the history table's missing and surplus rows."""
    columns = ["s3_run_ts", *report.payload]
    lake_df = read_objects(lake, valid_objects_df, report)
    declared_counts_df = valid_objects_df.select(
        "s3_run_ts", F.col("declared_rows").alias("lake_rows")
    )
    has_mismatch = F.col("missing_rows") + F.col("surplus_rows") > 0
    return (
        compare_multisets(
            lake_df.select(columns), history_df.select(columns), ["s3_run_ts"]
        )
        .toDF("s3_run_ts", "lake_rows", "stored_rows", "missing_rows", "surplus_rows")
        .join(declared_counts_df, ["s3_run_ts", "lake_rows"], "left_semi")
        .withColumn("action", F.when(has_mismatch, "repaired").otherwise("intact"))
    )


def _get_partition_run_time(partition: Partition) -> datetime | None:
    run_ts = partition.key["s3_run_ts"]
    return as_utc(datetime.fromisoformat(run_ts)) if run_ts else None
