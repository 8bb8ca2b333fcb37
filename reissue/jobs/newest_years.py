"""Year replacement with strict validation: each year contains exactly its latest valid export.

An export is valid here only if all its rows are dated in its own year, so an out-of-year row cannot block another
year's load. The result is therefore independent of the order of the exports and of how they are batched across calls,
and any number of writers can update a table concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reissue.jobs.exports import Export, ExportStats, get_stored_year_slices
from reissue.registry import ReferralReport
from reissue.session import create_local_frame
from reissue.sources.drop import DropSource
from reissue.warehouse import Partition, Table, Version, Warehouse, retry_on_conflict

log = logging.getLogger(__name__)

_EXPORT_STATUS_SCHEMA = "file_name string, report_name string, data_year int, refresh_date date, status string, reason string"


def load_latest_exports(
    warehouse: Warehouse,
    report: ReferralReport,
    drop: DropSource,
    exports: Sequence[Export],
    loaded_at: datetime,
) -> DataFrame:
    """Overwrite each year with its top-ranked valid export, unless the table already has a higher-ranked one.

    Returns each export's ``status``: 'current', 'superseded', or 'rejected' with a ``reason``.
    """
    table = warehouse.current(report)
    stats = ExportStats(drop, report, exports)
    errors = {export: stats.fault(export, strict=True) for export in exports}
    candidates = _select_candidates(
        (export for export in exports if not errors[export]), table.version()
    )
    written_partitions = stats.write(
        table,
        [year_slice for export in candidates for year_slice in stats.years(export)],
        loaded_at,
    )
    version = _publish_candidates(table, candidates, written_partitions)

    def get_status(export: Export) -> str:
        if errors[export]:
            log.warning("Rejected %s: %s", export.file_name, errors[export])
            return "rejected"
        return (
            "current"
            if version.progress.get(_year_winner_key(export))
            == _export_sort_key(export)
            else "superseded"
        )

    status_rows = (
        (
            export.file_name,
            report.name,
            export.data_year,
            export.refresh_date,
            get_status(export),
            errors[export],
        )
        for export in exports
    )
    return create_local_frame(warehouse.spark, status_rows, _EXPORT_STATUS_SCHEMA)


@retry_on_conflict
def _publish_candidates(
    table: Table, candidates: Sequence[Export], written_partitions: Sequence[Partition]
) -> Version:
    """Publish the candidates that still rank first. A commit conflict retries only this step, not the write."""
    version = table.version()
    winners = _select_candidates(candidates, version)
    years = {str(export.data_year) for export in winners}
    return table.publish(
        version,
        add=(
            partition
            for partition in written_partitions
            if partition.key["event_year"] in years
        ),
        drop=(
            partition
            for partition in version.partitions
            if partition.key["event_year"] in years
        ),
        # An empty export writes no partition, so also record the winners in the version metadata.
        progress={
            _year_winner_key(export): _export_sort_key(export) for export in winners
        },
    )


def _select_candidates(
    valid_exports: Iterable[Export], version: Version
) -> list[Export]:
    """Return each year's top-ranked export if it supersedes that year's data in ``version``."""
    best_by_year = {
        export.data_year: export
        for export in sorted(valid_exports, key=_export_sort_key, reverse=True)
    }
    stored_slices = get_stored_year_slices(version)

    def supersedes_current(export: Export) -> bool:
        current_sort_key = version.progress.get(_year_winner_key(export))
        is_stale = any(
            year_slice.event_year == export.data_year
            and year_slice.refresh_date > export.refresh_date
            for year_slice in stored_slices
        )
        return not is_stale and (
            current_sort_key is None or _export_sort_key(export) < current_sort_key
        )

    return [export for export in best_by_year.values() if supersedes_current(export)]


def _export_sort_key(export: Export) -> list:
    """Return a sort key that ranks exports by latest refresh date, then earliest arrival, then ascending file name."""
    return [-export.refresh_date.toordinal(), export.arrival, export.file_name]


def _year_winner_key(export: Export) -> str:
    return f"winner_of_{export.data_year}"
