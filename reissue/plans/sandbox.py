"""An isolated warehouse backed by a snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reissue.models import staging
from reissue.registry import Report
from reissue.session import map_concurrently, scratch_folder
from reissue.sources.snapshot import Snapshot
from reissue.streaming.running import StreamRun
from reissue.warehouse import Warehouse

# Fixed default for "now", so that plan results are reproducible.
JOB_TIME = datetime(2025, 9, 5, 12, tzinfo=timezone.utc)


class Sandbox:
    """An isolated warehouse with the history tables of ``reports`` seeded from the snapshot. Other tables start empty.

    Seeded tables are copy-on-write: they reference the snapshot's files, and all writes go to the sandbox.
    """

    def __init__(self, spark: SparkSession, folder: str, *reports: Report):
        self.snapshot = Snapshot(spark, folder)
        self.root = scratch_folder(spark, "sandbox")
        self.warehouse = Warehouse(
            spark, f"{self.root}/warehouse", prefix=f"sandbox_{self.root[-12:]}_"
        )
        self.stream_run = StreamRun(f"{self.root}/checkpoints")
        map_concurrently(
            lambda report: self.warehouse.history(report).adopt(
                self.snapshot.path(report.history)
            ),
            reports,
        )

    def rows_added(self, report: Report) -> DataFrame:
        """Return the history rows written in the sandbox, excluding those seeded from the snapshot."""
        history = self.warehouse.history(report)
        partitions = history.version().partitions
        return history.read(
            partition
            for partition in partitions
            if partition.folder.startswith(history.folder.uri)
        )


def build_staged_models(snapshot: Snapshot, *reports: Report) -> list[DataFrame]:
    """Build staged models from the snapshot's history tables, and return them in the order of ``reports``."""
    return map_concurrently(
        lambda report: staging.staged(snapshot.history(report), report), reports
    )
