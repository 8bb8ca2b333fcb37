"""CSV exports for the year-replacement loads, parsed by position and validated before anything is written."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.formats import event_year
from reissue.functions.times import timestamp
from reissue.jobs.audit import audit_row_counts
from reissue.operators import csv_lines, manifests
from reissue.operators.combine import look_up
from reissue.registry import REFERRAL_REPORTS, ReferralReport
from reissue.session import create_local_frame
from reissue.sources.drop import DropSource
from reissue.warehouse import Partition, Table, Version


class Export(NamedTuple):
    """A file that restates ``data_year`` as of ``refresh_date``. ``arrival`` is in microseconds since the epoch."""

    file_name: str
    data_year: int
    refresh_date: date
    arrival: int = 0


class YearSlice(NamedTuple):
    """One file's rows for one event year (None if undated). ``partition`` is set once they are stored."""

    source_csv: str
    refresh_date: date
    event_year: int | None
    row_count: int
    partition: Partition | None = None


def list_exports_by_arrival(
    drop: DropSource, reports: Sequence[ReferralReport] = REFERRAL_REPORTS
) -> dict[ReferralReport, list[Export]]:
    """List each report's validly named files in arrival order."""
    manifest_df = manifests.build_landing_manifest(drop.files(), reports).withColumn(
        "arrival", F.unix_micros("arrived_at")
    )
    manifest_rows = sorted(
        manifest_df.select("report_name", *Export._fields).collect(),
        key=attrgetter("arrival", "file_name"),
    )
    return {
        report: [
            Export(*fields) for name, *fields in manifest_rows if name == report.name
        ]
        for report in reports
    }


def get_stored_year_slices(version: Version) -> list[YearSlice]:
    """Return the year slices stored in a version of a year-replaced table."""

    def to_year_slice(partition: Partition) -> YearSlice:
        year = partition.key["event_year"]
        refresh_date = date.fromisoformat(partition.key["refresh_date"])
        return YearSlice(
            partition.key["source_csv"],
            refresh_date,
            year and int(year),
            partition.rows,
            partition,
        )

    return [to_year_slice(partition) for partition in version.partitions]


class ExportStats:
    """Row counts and validation errors for a set of exports, computed in one aggregation over their lines.

    Whether a refresh deletes or inserts depends only on each file's row count per event year. A load can therefore
    be planned from those counts, and rows replaced by a later file in the same load are never written.
    """

    def __init__(
        self, drop: DropSource, report: ReferralReport, exports: Sequence[Export]
    ):
        self._report = report
        self._lines = drop.lines({export.file_name for export in exports})
        self._counts = defaultdict(list)
        for row in csv_lines.count_by_year(self._lines, report).collect():
            self._counts[row.file_name].append(row)

    def fault(self, export: Export, strict: bool) -> str | None:
        """Return the file's validation error, if any. With ``strict``, all rows must also be in its ``data_year``."""
        year_counts = self._counts[export.file_name]
        for error in csv_lines.LINE_ERRORS:
            if any(row.fault == error for row in year_counts):
                return error
        if strict and any(row.event_year != export.data_year for row in year_counts):
            return "off_year"
        return None

    def years(self, export: Export) -> list[YearSlice]:
        """Return the year slices that loading a valid file would add."""
        return [
            YearSlice(
                export.file_name, export.refresh_date, row.event_year, row.row_count
            )
            for row in self._counts[export.file_name]
        ]

    def rows(self, year_slices: Sequence[YearSlice]) -> DataFrame:
        """Return the slices' payload columns, plus ``source_csv``, ``refresh_date`` and ``event_year``."""
        spark = self._lines.sparkSession
        headers_df = create_local_frame(
            spark,
            {
                (
                    year_slice.source_csv,
                    self._counts[year_slice.source_csv][0].header_no,
                )
                for year_slice in year_slices
            },
            "file_name string, header_no bigint",
        )
        slices_df = create_local_frame(
            spark,
            (
                (year_slice.source_csv, year_slice.refresh_date, year_slice.event_year)
                for year_slice in year_slices
            ),
            "source_csv string, refresh_date date, event_year int",
        )
        parsed_df = csv_lines.parse_by_position(
            csv_lines.get_data_lines(self._lines, headers_df), self._report
        ).select(
            *self._report.payload,
            F.col("file_name").alias("source_csv"),
            event_year(self._report.event_date).alias("event_year"),
        )
        return look_up(parsed_df, slices_df, ["source_csv", "event_year"])

    def write(
        self, table: Table, year_slices: Sequence[YearSlice], loaded_at: datetime
    ) -> list[Partition]:
        """Store the slices in a single write and return their unpublished partitions."""
        if not year_slices:
            return []
        partitions = table.write(
            self.rows(year_slices).withColumn("etl_loaded_at", timestamp(loaded_at))
        )
        return audit_row_counts(
            partitions,
            "source_csv",
            (
                (year_slice.source_csv, year_slice.row_count)
                for year_slice in year_slices
            ),
        )
