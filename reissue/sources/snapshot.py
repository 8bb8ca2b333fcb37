"""Snapshots of the history tables and all their inputs, stored as Parquet tables in one folder.

Snapshots are read-only. They are used to run models and audits outside production, and for dry runs of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reissue.functions.sql import to_ddl, literal
from reissue.registry import REPORTS, Report
from reissue.session import configure, materialize
from reissue.sources.drop import CapturedDrop
from reissue.sources.files import escape_glob
from reissue.sources.lake import CapturedLake

SCHEMAS = {
    "video_list": "video_id string, title string, published_on string, product_asin string",
    "api_responses": (
        "response_id bigint, report_name string, video_id string, attempt int, http_status int, body string"
    ),
    "lake_objects": (
        "object_id bigint, object_key string, arrived_at timestamp, "
        "column_names array<string>, column_types array<string>"
    ),
    "lake_rows": "object_id bigint, row_no bigint, cells array<string>",
    "drop_files": "file_id bigint, file_name string, arrived_at timestamp",
    "drop_lines": "file_id bigint, line_no bigint, line_text string",
    **{report.history: to_ddl(report.columns) for report in REPORTS},
}

_STREAM_BYTES_PER_CORE = 128 * 2**20


class Snapshot:
    """The tables in ``SCHEMAS``, each stored in ``folder`` as a file or folder named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )

    def view(self, name: str) -> str:
        """Register a table as a temporary view and return the view name."""
        location = literal(escape_glob(self.path(name)))
        view_name = f"snapshot_{name}"
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view_name} ({SCHEMAS[name]}) USING parquet OPTIONS (path {location})"
        )
        return view_name

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with micro-batches sized to about one split per core."""
        batch_bytes = (
            _STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # The file stream source only accepts a single file when its path is a glob pattern.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )

    def history(self, report: Report) -> DataFrame:
        return self.table(report.history)

    def histories(self, *reports: Report) -> dict[Report, DataFrame]:
        return {report: self.history(report) for report in reports}

    def drop(self) -> CapturedDrop:
        return CapturedDrop(
            materialize(self.table("drop_files")), self.table("drop_lines")
        )

    def lake(self) -> CapturedLake:
        return CapturedLake(
            materialize(self.table("lake_objects")), self.table("lake_rows")
        )
