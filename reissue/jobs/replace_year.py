"""Maintain tables in which each newer export overwrites the data for its year.

The tables are partitioned by event year and file, so deleting a year's stale rows drops whole partitions without
rewriting any data. All deletes and inserts of a load are committed atomically.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.functions.formats import event_year
from reissue.functions.measures import total
from reissue.jobs.exports import Export, ExportStats, YearSlice, get_stored_year_slices
from reissue.operators.manifests import filter_by_report
from reissue.registry import ReferralReport
from reissue.session import create_local_frame
from reissue.sources.drop import DropSource, DropFolder
from reissue.warehouse import Version, Warehouse, retry_on_conflict

log = logging.getLogger(__name__)

NEVER_REFRESHED = date(1900, 1, 1)


class RefreshOutcome(NamedTuple):
    """The result of applying one export to its table."""

    action: str
    rows_deleted: int = 0
    rows_inserted: int = 0
    reason: str | None = None


class ReplacementPlan(NamedTuple):
    """An uncommitted load: its ``log``, the resulting year slices and the idempotency keys of processed exports."""

    log: DataFrame
    held: list[YearSlice]
    taken: set[str]
    contents: ExportStats

    @property
    def incoming(self) -> list[YearSlice]:
        return [year_slice for year_slice in self.held if year_slice.partition is None]


_LOG_SCHEMA = (
    "file_name string, report_name string, load_no int, "
    "action string, rows_deleted bigint, rows_inserted bigint, reason string, table_rows bigint"
)


def replace_year(
    warehouse: Warehouse,
    report: ReferralReport,
    path: str,
    year: int,
    refresh_date: date,
    loaded_at: datetime,
    strict: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Load one file as the given refresh of ``year``, regardless of its name. See ``replace_years``.

    Raises an error and leaves the table unchanged if ``path`` is not a file or, with ``in_parts``, a directory
    containing only part files.
    """
    directory, separator, file_name = str(path).rpartition("/")
    source = DropFolder(warehouse.spark, directory + separator or ".", in_parts)
    return replace_years(
        warehouse,
        report,
        source,
        [Export(file_name, year, refresh_date)],
        loaded_at,
        strict,
    )


@retry_on_conflict
def replace_years(
    warehouse: Warehouse,
    report: ReferralReport,
    source: DropSource,
    exports: Sequence[Export],
    loaded_at: datetime,
    strict: bool = False,
) -> DataFrame:
    """Apply exports in order, and return each one's ``RefreshOutcome`` and the resulting ``table_rows``.

    Each export deletes its year's rows from older refreshes. If no rows remain for that year, the export is 'applied'
    and all its rows are inserted, including undated and out-of-year rows; otherwise it is 'refused'. A file with a
    malformed line is 'skipped' and changes nothing. Out-of-year rows can block the load of the year they belong to;
    ``strict`` prevents this by skipping files that contain any.

    Loads are idempotent: the table tracks processed exports, and a rerun logs them as 'repeated' without applying
    them. A file rewritten under the same name counts as a new export.
    """
    table = warehouse.current(report)
    version = table.version()
    plan = plan_replacement(warehouse.spark, version, report, source, exports, strict)
    table.publish(
        version,
        add=plan.contents.write(table, plan.incoming, loaded_at),
        drop=set(version.partitions)
        - {year_slice.partition for year_slice in plan.held},
        progress={"taken": sorted(plan.taken)},
    )
    return plan.log


def plan_replacement(
    spark: SparkSession,
    version: Version,
    report: ReferralReport,
    source: DropSource,
    exports: Sequence[Export],
    strict: bool = False,
) -> ReplacementPlan:
    """Validate the exports and plan the changes ``replace_years`` would make to ``version``, without writing."""
    processed_keys = set(version.progress.get("taken", []))
    file_stamps = source.stamps({export.file_name for export in exports})
    export_keys = {
        export: _idempotency_key(export, file_stamps[export.file_name])
        for export in exports
    }
    stats = ExportStats(
        source,
        report,
        [export for export in exports if export_keys[export] not in processed_keys],
    )
    slices = get_stored_year_slices(version)
    log_entries = []
    for load_no, export in enumerate(exports, start=1):
        if export_keys[export] in processed_keys:
            outcome = RefreshOutcome("repeated")
        elif error := stats.fault(export, strict):
            log.warning("Skipped %s: %s", export.file_name, error)
            outcome = RefreshOutcome("skipped", reason=error)
        else:
            processed_keys.add(export_keys[export])
            slices, outcome = apply_refresh(slices, export, stats.years(export))
        log_entries.append(
            (export.file_name, report.name, load_no, *outcome, _total_row_count(slices))
        )
    return ReplacementPlan(
        create_local_frame(spark, log_entries, _LOG_SCHEMA),
        slices,
        processed_keys,
        stats,
    )


def apply_refresh(
    slices: list[YearSlice], export: Export, incoming: list[YearSlice]
) -> tuple[list[YearSlice], RefreshOutcome]:
    """Apply one valid export to a table's year slices, and return the resulting slices and the outcome."""
    retained = drop_stale_year(slices, export.data_year, export.refresh_date)
    rows_deleted = _total_row_count(slices) - _total_row_count(retained)
    if export.refresh_date > year_high_water_mark(retained, export.data_year):
        return retained + incoming, RefreshOutcome(
            "applied", rows_deleted, _total_row_count(incoming)
        )
    return retained, RefreshOutcome("refused", rows_deleted)


def drop_stale_year(
    slices: list[YearSlice], year: int, refresh_date: date
) -> list[YearSlice]:
    """Filter out the slices of ``year`` refreshed before ``refresh_date``. Undated rows are always retained."""
    return [
        year_slice
        for year_slice in slices
        if year_slice.event_year != year or year_slice.refresh_date >= refresh_date
    ]


def year_high_water_mark(slices: list[YearSlice], year: int) -> date:
    """Return the latest refresh date among the slices of ``year``."""
    return max(
        (
            year_slice.refresh_date
            for year_slice in slices
            if year_slice.event_year == year
        ),
        default=NEVER_REFRESHED,
    )


def preview_exports(
    manifest: DataFrame, stored_df: DataFrame, report: ReferralReport
) -> DataFrame:
    """Dry-run each of the report's manifest files against ``stored_df``, assuming it is valid and applied next.

    Returns the ``high_water_mark`` of the file's year, the number of ``stale_rows`` it would delete, and whether it
    would be ``admitted``. No export is opened and nothing is modified.
    """
    counts_df = (
        stored_df.groupBy(event_year(report.event_date), "refresh_date")
        .count()
        .toDF("data_year", "held_from", "rows")
    )
    stale_rows = F.when(F.col("held_from") < F.col("refresh_date"), F.col("rows"))
    return (
        filter_by_report(manifest, report)
        .join(counts_df, "data_year", "left")
        .groupBy("file_name", "report_name", "refresh_date")
        .agg(
            F.coalesce(F.max("held_from"), F.lit(NEVER_REFRESHED)).alias(
                "high_water_mark"
            ),
            total(stale_rows).alias("stale_rows"),
        )
        .withColumn(
            "admitted",
            F.col("refresh_date")
            > F.greatest("high_water_mark", F.lit(NEVER_REFRESHED)),
        )
        .drop("refresh_date")
    )


def _idempotency_key(export: Export, file_stamp: str) -> str:
    return f"{export.data_year}/{export.refresh_date}/{export.file_name}/{file_stamp}"


def _total_row_count(slices: list[YearSlice]) -> int:
    return sum(year_slice.row_count for year_slice in slices)
