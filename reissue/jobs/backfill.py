"""Backfill the year-replaced tables from the history tables or from a single multi-year refresh."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from reissue.functions.formats import event_year
from reissue.jobs.exports import Export
from reissue.jobs.replace_year import replace_years
from reissue.operators.combine import union_all, union_labelled
from reissue.operators.versions import get_latest_export_rows
from reissue.quality.loads import summarise_years
from reissue.registry import REFERRAL_REPORTS, ReferralReport
from reissue.session import map_concurrently, create_local_frame
from reissue.sources.drop import DropSource, collect_file_names
from reissue.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """Each expected file's ``action`` (possibly 'missing'), and a per-year table summary 'before' and 'after'."""

    files: DataFrame
    summary: DataFrame


def seed_from_history(
    warehouse: Warehouse, report: ReferralReport, history_df: DataFrame
) -> None:
    """Seed a year-replaced table with the current rows of the report's append-only history."""
    latest_df = get_latest_export_rows(history_df).withColumnRenamed(
        "wh_loaded_at", "etl_loaded_at"
    )
    warehouse.current(report).overwrite(
        latest_df.withColumn("event_year", event_year(report.event_date))
    )


def backfill_years(
    drop: DropSource,
    warehouse: Warehouse,
    years: Sequence[int],
    refresh_date: date,
    loaded_at: datetime,
    reports: Sequence[ReferralReport] = REFERRAL_REPORTS,
) -> BackfillResult:
    """Load each report's ``refresh_date`` export for each of ``years``, creating the tables if needed."""
    available_files = set(collect_file_names(drop.files()))

    def get_row_counts() -> DataFrame:
        return union_labelled(
            "table_name",
            {report.table: warehouse.current(report).sizes() for report in reports},
        )

    def backfill_report(report: ReferralReport) -> DataFrame:
        expected = expected_exports(report, years, refresh_date)
        found = [export for export in expected if export.file_name in available_files]
        missing = [
            (export.file_name, report.name, "missing")
            for export in expected
            if export not in found
        ]
        for file_name, *_ in missing:
            log.warning("Missing %s", file_name)
        applied_df = replace_years(warehouse, report, drop, found, loaded_at)
        warehouse.register(warehouse.current(report))
        missing_df = create_local_frame(
            warehouse.spark,
            missing,
            "file_name string, report_name string, action string",
        )
        return union_all([applied_df, missing_df])

    counts_before_df = get_row_counts()
    file_actions_df = union_all(map_concurrently(backfill_report, reports))
    stage_counts_df = union_labelled(
        "stage", {"before": counts_before_df, "after": get_row_counts()}
    )
    return BackfillResult(
        file_actions_df, summarise_years(stage_counts_df, ["stage", "table_name"])
    )


def expected_exports(
    report: ReferralReport, years: Sequence[int], refresh_date: date
) -> list[Export]:
    """List the exports expected in one refresh, using the retailer's file naming convention."""
    return [
        Export(
            f"{year}-{report.name}-{refresh_date.isoformat()}.csv", year, refresh_date
        )
        for year in years
    ]
