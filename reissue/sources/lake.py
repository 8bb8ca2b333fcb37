"""Access to the data lake, which stores each pull of a video report as one run of Parquet objects."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reissue.functions.fields import select_fields_by_position, find_field_positions
from reissue.functions.sql import to_ddl
from reissue.functions.times import format_run_ts
from reissue.operators.combine import filter_by_keys, union_all
from reissue.registry import VideoReport
from reissue.session import configure, materialize, create_local_frame
from reissue.sources.files import Folder, escape_glob, open_filesystem

# Arrow-to-Spark type names for the types that the service's values are stored as.
_ARROW_TO_SPARK_TYPES = {
    "string": "string",
    "large_string": "string",
    "int32": "int",
    "int64": "bigint",
    "double": "double",
}

_FOOTER_SCHEMA = pa.schema(
    {
        "column_names": pa.list_(pa.string()),
        "column_types": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "read_error": pa.string(),
    }
)
_LISTING_SCHEMA = pa.schema(
    {"object_key": pa.string(), "arrived_at": pa.timestamp("us", "UTC")}
)
_OPEN_OBJECTS_PER_TASK = 16


class StorageReadError(Exception):
    """The storage layer failed to return an object's bytes. This does not imply that the object is corrupt."""


class Lake(Protocol):
    """A collection of objects, each with its own stored schema."""

    def runs(self, reports: Sequence[VideoReport]) -> DataFrame:
        """List each ``run_folder`` of the reports without listing its contents. May include other folders."""

    def objects(self, runs: DataFrame) -> DataFrame:
        """List the ``object_key`` and ``arrived_at`` of the objects directly under each ``run_folder`` in ``runs``."""

    def describe(self, objects: DataFrame, full_scan: bool = False) -> DataFrame:
        """Add each object's ``column_names``, ``column_types`` and ``row_count``, or its ``read_error``.

        ``read_error`` is only set for corrupt objects; a storage failure fails the job. With ``full_scan``, the
        entire object is read rather than just its schema.
        """

    def rows(self, validated_objects: DataFrame, report: VideoReport) -> DataFrame:
        """Read the ``object_key`` and payload of described, validated objects as strings. Missing columns are null.

        Rows that cannot be fully read are dropped, which callers detect by comparing against ``row_count``.
        """


class ParquetLake:
    """A lake backed by Parquet files under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root)

    def runs(self, reports: Sequence[VideoReport]) -> DataFrame:
        report_folders = filter(
            self.root.exists, (report.lake_folder for report in reports)
        )
        entries = (
            (folder, entry)
            for folder in report_folders
            for entry in self.root.entries(folder)
            if not entry.is_file
        )
        run_folders = ([f"{folder}/{entry.base_name}"] for folder, entry in entries)
        return create_local_frame(self.spark, run_folders, "run_folder string")

    def objects(self, runs: DataFrame) -> DataFrame:
        """List the objects in each run folder on the executors."""
        return runs.select("run_folder").mapInArrow(
            partial(_list_folders, self.root.uri), from_arrow_schema(_LISTING_SCHEMA)
        )

    def arrivals(self, report: VideoReport) -> DataFrame:
        """Return a streaming listing of the report's objects."""
        return self.root.watch(f"{escape_glob(report.lake_folder)}/run_ts=*").toDF(
            *_LISTING_SCHEMA.names
        )

    def describe(self, objects: DataFrame, full_scan: bool = False) -> DataFrame:
        """Read Parquet footers on the executors, repartitioning first because a single task lists each run."""
        schema = StructType([*objects.schema, *from_arrow_schema(_FOOTER_SCHEMA)])
        return objects.repartition("object_key").mapInArrow(
            partial(_read_footers, self.root.uri, full_scan), schema
        )

    def rows(self, validated_objects: DataFrame, report: VideoReport) -> DataFrame:
        """Read rows with one scan per distinct schema, since types drift between runs and Spark cannot merge them.

        A run with a uniform schema is read through a single glob pattern, regardless of its object count.
        """
        objects_to_scan = validated_objects.where(
            "if(run_is_uniform, leads AND declared_rows > 0, row_count > 0)"
        )
        paths_by_schema = defaultdict(list)
        for obj in objects_to_scan.select(
            "object_key", "column_names", "column_types", "run_is_uniform"
        ).collect():
            stored_types = dict(zip(obj.column_names, obj.column_types, strict=True))
            schema = tuple(
                stored_types.get(name, "string") for name in report.source_names
            )
            path = escape_glob(f"{self.root.uri}/{obj.object_key}")
            paths_by_schema[schema].append(
                f"{path.rpartition('/')[0]}/*.parquet" if obj.run_is_uniform else path
            )
        if not paths_by_schema:
            return create_local_frame(
                self.spark, [], _build_string_schema(["object_key", *report.payload])
            )
        df = union_all(
            self._scan(paths, schema, report)
            for schema, paths in paths_by_schema.items()
        )
        key_segments = len(f"{report.lake_folder}/run/object".split("/"))
        return df.withColumn(
            "object_key",
            _decode_path(F.substring_index("object_key", "/", -key_segments)),
        )

    def write_run(self, df: DataFrame, report: VideoReport, run_time: datetime) -> None:
        """Write payload rows as one run, using the service's column names in alphabetical order.

        The run is written to a staging folder and then moved into place, so loads never see a partial run. Any
        previous attempt at the same run is archived under ``_replaced``.
        """
        run_folder = _run_folder(report, run_time)
        attempt_id = uuid.uuid4().hex
        output_df = (
            df.select(*report.payload)
            .toDF(*report.source_names)
            .select(*sorted(report.source_names))
        )
        output_df.write.parquet(f"{self.root.uri}/_landing/{attempt_id}")
        if self.root.exists(run_folder):
            self.root.move(run_folder, f"_replaced/{attempt_id}/{run_folder}")
        self.root.move(f"_landing/{attempt_id}", run_folder)

    def read_run(self, report: VideoReport, run_time: datetime) -> DataFrame:
        """Read the payload of a run written by ``write_run``. Return an empty DataFrame if the run is missing."""
        run_folder = _run_folder(report, run_time)
        paths = (
            [escape_glob(f"{self.root.uri}/{run_folder}")]
            if self.root.exists(run_folder)
            else []
        )
        return (
            self.spark.read.schema(_build_string_schema(report.source_names))
            .parquet(*paths)
            .toDF(*report.payload)
        )

    def _scan(
        self, paths: list[str], types: tuple[str, ...], report: VideoReport
    ) -> DataFrame:
        # A corrupt object must not block other runs. Its missing rows cause only its own run to be rejected.
        reader = self.spark.read.option("ignoreCorruptFiles", "true")
        if set(types) <= set(_ARROW_TO_SPARK_TYPES.values()):
            reader = reader.schema(
                to_ddl(dict(zip(report.source_names, types, strict=True)))
            )
        raw_df = reader.option("mergeSchema", "true").parquet(*paths)
        column_exprs = (
            f"`{name}`" if name in raw_df.columns else "NULL"
            for name in report.source_names
        )
        string_df = raw_df.selectExpr(
            "_metadata.file_path", *(f"CAST({expr} AS string)" for expr in column_exprs)
        )
        return string_df.toDF("object_key", *report.payload)


class CapturedLake:
    """A lake captured as two tables joined on ``object_id``: an object listing and rows of string cells."""

    def __init__(self, listing: DataFrame, content: DataFrame):
        self.listing = listing
        self.content = content

    def runs(self, reports: Sequence[VideoReport]) -> DataFrame:
        return materialize(
            self.listing.select(
                _parent_folder("object_key").alias("run_folder")
            ).distinct()
        )

    def objects(self, runs: DataFrame) -> DataFrame:
        objects_df = self.listing.select("object_key", "arrived_at")
        return objects_df.join(
            runs, _parent_folder("object_key") == F.col("run_folder"), "left_semi"
        )

    def describe(self, objects: DataFrame, full_scan: bool = False) -> DataFrame:
        row_counts = self.content.groupBy("object_id").agg(
            F.count("*").alias("row_count")
        )
        metadata_df = objects.join(self.listing.drop("arrived_at"), "object_key")
        error = F.when(F.isnull("column_names"), "No schema was captured")
        return (
            metadata_df.join(row_counts, "object_id", "left")
            .fillna({"row_count": 0})
            .withColumn("read_error", error)
        )

    def rows(self, validated_objects: DataFrame, report: VideoReport) -> DataFrame:
        layouts = validated_objects.select(
            "object_id",
            "object_key",
            F.size("column_names").alias("width"),
            find_field_positions(report.source_names, "column_names").alias(
                "positions"
            ),
        )
        return (
            filter_by_keys(self.content, validated_objects.select("object_id"))
            .join(layouts, "object_id")
            .where("size(cells) = width")
            .select(
                "object_key",
                *select_fields_by_position(report.payload, "cells", "positions"),
            )
        )


def _run_folder(report: VideoReport, run_time: datetime) -> str:
    return f"{report.lake_folder}/run_ts={format_run_ts(run_time)}"


def _parent_folder(key_column: str) -> Column:
    return F.regexp_replace(key_column, r"/[^/]*\z", "")


def _decode_path(encoded: Column) -> Column:
    """Percent-decode a path from Spark's ``_metadata``, where a plus sign is a literal and not a space."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def _build_string_schema(column_names: list[str]) -> str:
    return to_ddl(dict.fromkeys(column_names, "string"))


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for folder in (
        folder for batch in batches for folder in batch["run_folder"].to_pylist()
    ):
        entries = filesystem.get_file_info(
            FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        )
        files = [entry for entry in entries if entry.is_file]
        columns = [f"{folder}/{file.base_name}" for file in files], [
            file.mtime for file in files
        ]
        yield pa.record_batch(list(columns), schema=_LISTING_SCHEMA)


def _read_footers(
    root: str, full_scan: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append Parquet footer metadata to each batch, using a thread pool because the reads are I/O-bound."""
    filesystem, base_path = open_filesystem(root)
    with ThreadPoolExecutor(_OPEN_OBJECTS_PER_TASK) as pool:
        for batch in batches:
            paths = (f"{base_path}/{key}" for key in batch["object_key"].to_pylist())
            footers = pa.RecordBatch.from_pylist(
                list(pool.map(partial(_read_footer, filesystem, full_scan), paths)),
                _FOOTER_SCHEMA,
            )
            yield pa.record_batch(
                [*batch.columns, *footers.columns],
                [*batch.column_names, *footers.column_names],
            )


def _read_footer(filesystem: FileSystem, full_scan: bool, path: str) -> dict:
    with filesystem.open_input_file(path) as file:
        try:
            parquet_file = pq.ParquetFile(_StorageReader(file))
            schema = parquet_file.schema_arrow
            if full_scan:
                parquet_file.scan_contents()
        except MemoryError:
            raise
        except (OSError, pa.ArrowException) as error:
            return {"read_error": str(error).strip()}
    types = [
        _ARROW_TO_SPARK_TYPES.get(str(arrow_type), str(arrow_type))
        for arrow_type in schema.types
    ]
    return {
        "column_names": schema.names,
        "column_types": types,
        "row_count": parquet_file.metadata.num_rows,
    }


class _StorageReader:
    """A file wrapper that distinguishes storage failures from malformed content, as Arrow raises OSError for both."""

    closed = False

    def __init__(self, file: pa.NativeFile):
        self.seek = file.seek
        self.tell = file.tell
        self._read = file.read

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._read(size)
        except OSError as error:
            raise StorageReadError(str(error)) from error
