"""Partitioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Loading a file must be atomic, as must the delete and insert of a refresh. Overwriting Parquet folders in place
guarantees neither. Instead, Spark writes new partitions alongside the existing ones, the job validates their row
counts, and a small versioned manifest then commits the table's partition list. Readers always see a consistent
snapshot, a job that fails before committing leaves the table unchanged, and files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reissue.functions.hashes import row_hash
from reissue.functions.sql import to_ddl, build_key_predicate
from reissue.session import create_local_frame
from reissue.sources.files import Folder, escape_glob

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Values of ``Partition.shelf``: retention areas for rows removed from a table.
ARCHIVE = "archive"
QUARANTINE = "quarantine"

# Defaults for columns missing from the input. All other columns default to null.
_COLUMN_DEFAULTS = {
    "wh_loaded_at": "current_timestamp()",
    "etl_loaded_at": "current_timestamp()",
}


class WriteConflict(Exception):
    """A concurrent writer committed after this writer read its base version."""


def retry_on_conflict(
    change: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry ``change`` on ``WriteConflict`` without limit, since each conflict means another writer made progress."""

    @wraps(change)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        while True:
            with suppress(WriteConflict):
                return change(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Partition:
    """Stored rows that share a partition ``key``, such as one run or one file. Key values are stored as strings.

    ``sharers`` is the number of partitions in the folder, which exceeds one only for external data added by
    ``Table.adopt``. A partition with a ``shelf``, such as the archive, is retained but excluded from the active rows.
    """

    folder: str
    key: dict[str, str | None] = field(hash=False)
    rows: int
    sharers: int = 1
    shelf: str | None = None

    def on(self, shelf: str) -> Partition:
        return replace(self, shelf=shelf)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Jobs store checkpoints in ``progress`` so that they are committed atomically with the data."""

    number: int = 0
    stored: list[Partition] = field(default_factory=list)
    progress: dict = field(default_factory=dict)

    @property
    def partitions(self) -> list[Partition]:
        return self.on(shelf=None)

    def on(self, shelf: str | None) -> list[Partition]:
        return [partition for partition in self.stored if partition.shelf == shelf]


class Table:
    """A versioned Parquet table stored under ``path``.

    ``columns`` and ``partition_by`` map names to data types; partition keys need not be table columns. Once the
    table is registered, every ``publish`` updates the catalog ``view`` to the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Mapping[str, str] | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = dict(columns)
        self.partition_by = dict(partition_by or {})
        self.view = view

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default. Version 0 is the initial empty table."""
        if number is None:
            number = int(
                (self.folder.last_matching("version-*") or "0").removeprefix("version-")
            )
        if number == 0:
            return Version()
        manifest = json.loads(self.folder.read_text(_version_file(number)))
        return Version(
            number,
            [Partition(**partition) for partition in manifest["stored"]],
            manifest["progress"],
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the latest version, or the given partitions. Later commits don't affect the result."""
        paths, filters = _plan_folder_reads(
            self.version().partitions if partitions is None else partitions
        )
        reader = self.spark.read.schema(to_ddl(self.columns))
        df = reader.parquet(*paths) if paths else self.spark.sql(self._query([]))
        for folder, predicate in filters.items():
            df = df.union(reader.parquet(folder).filter(predicate))
        return df

    def sizes(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return each partition's ``partition_by`` values, ``shelf`` and ``row_count`` as recorded at write time."""
        partitions = self.version().partitions if partitions is None else partitions
        records = [
            (*map(part.key.get, self.partition_by), part.shelf, part.rows)
            for part in partitions
        ]
        metadata = {"shelf": "string", "row_count": "bigint"}
        df = create_local_frame(
            self.spark,
            records,
            to_ddl(dict.fromkeys(self.partition_by, "string") | metadata),
        )
        return df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in self.partition_by.items()),
            *metadata,
        )

    def write(self, df: DataFrame, also_by: Sequence[str] = ()) -> list[Partition]:
        """Stage ``df``, matching columns by name, and return the uncommitted partitions with their row counts.

        There is no shuffle, so a partition of any size is written by as many tasks as produced it.
        """
        keys = [*self.partition_by, *also_by]
        expressions = _COLUMN_DEFAULTS | {name: name for name in df.columns}
        conformed_df = df.selectExpr(
            *(
                f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *(name for name in keys if name not in self.columns),
        )
        output_path = f"{self.folder.uri}/data/{uuid.uuid4().hex}"
        if not keys:
            conformed_df.write.parquet(output_path)
            count = self._open(output_path, conformed_df.schema).count()
            return [Partition(output_path, {}, count)] if count else []
        # Partition by a hash of the key, since folder names cannot distinguish an empty string from null.
        hashed_df = conformed_df.withColumn("part", row_hash(keys))
        hashed_df.write.partitionBy("part").parquet(output_path)
        counts = _count_by_partition(
            self._open(output_path, hashed_df.schema), ["part", *keys]
        )
        return [
            Partition(f"{output_path}/part={key.pop('part')}", key, count)
            for key, count in counts
        ]

    def publish(
        self,
        base: Version,
        add: Iterable[Partition] = (),
        drop: Iterable[Partition] = (),
        progress: Mapping | None = None,
    ) -> Version:
        """Atomically add and drop partitions. Raises ``WriteConflict`` if ``base`` is no longer the latest version."""
        dropped = set(drop)
        stored = [
            *(partition for partition in base.stored if partition not in dropped),
            *add,
        ]
        return self._succeed(base, stored, base.progress | dict(progress or {}))

    def append(self, df: DataFrame) -> None:
        self._swap(self.write(df), replaces=lambda partition: False)

    def overwrite(self, df: DataFrame) -> None:
        self._swap(self.write(df), replaces=lambda partition: True)

    def adopt(self, path: str) -> None:
        """Add fully written external Parquet data to the table in place, without copying or ever modifying it."""
        folder = Folder(self.spark, path).uri
        counts = _count_by_partition(
            self._open(folder, to_ddl(self.columns)), list(self.partition_by)
        )
        partitions = [
            Partition(folder, key, count, sharers=len(counts)) for key, count in counts
        ]
        self._swap(partitions, replaces=lambda partition: partition.folder == folder)

    @retry_on_conflict
    def clear(self) -> None:
        """Truncate the table, including archived and quarantined partitions, and reset its checkpoints."""
        self._succeed(self.version(), stored=[], progress={})

    def register(self) -> None:
        """Register the table as ``view``, and its archived and quarantined rows as ``<view>_<shelf>``."""
        registered_number = None
        # Recheck the version afterwards so that a slow writer cannot leave the view stale.
        while (version := self.version()).number != registered_number:
            for shelf in (None, ARCHIVE, QUARANTINE):
                view = f"{self.view}_{shelf}" if shelf else self.view
                partitions = version.on(shelf)
                if self.spark.catalog.tableExists(view):
                    self.spark.sql(f"ALTER VIEW {view} AS {self._query(partitions)}")
                elif partitions or not shelf:
                    self.spark.sql(
                        f"CREATE VIEW IF NOT EXISTS {view} AS {self._query(partitions)}"
                    )
            registered_number = version.number

    def refresh_view(self) -> None:
        """Refresh a registered view, including one left stale by a crash or by a writer using another catalog."""
        if self.view and self.spark.catalog.tableExists(self.view):
            self.register()

    def unused_folders(self) -> list[str]:
        """List older versions and data not referenced by the latest one, including running jobs' in-flight writes."""
        version = self.version()
        used = {
            partition.folder.removeprefix(f"{self.folder.uri}/")
            for partition in version.stored
        }
        used_parents = {name.rpartition("/")[0] for name in used}
        write_dirs = [
            name for name in self.folder.matching("data/*") if name not in used_parents
        ]
        part_dirs = [
            name
            for name in self.folder.matching("data/*/part=*")
            if name.rpartition("/")[0] in used_parents
        ]
        old_versions = [
            name
            for name in self.folder.matching("version-*")
            if name < _version_folder(version.number)
        ]
        return sorted(
            f"{self.folder.uri}/{d}"
            for d in (*write_dirs, *part_dirs, *old_versions)
            if d not in used
        )

    def _open(self, folder: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(folder))

    @retry_on_conflict
    def _swap(
        self, new_partitions: list[Partition], replaces: Callable[[Partition], bool]
    ) -> None:
        version = self.version()
        self.publish(version, new_partitions, drop=filter(replaces, version.partitions))

    def _succeed(
        self, base: Version, stored: list[Partition], progress: dict
    ) -> Version:
        version = base
        if (stored, progress) != (base.stored, base.progress):
            version = Version(base.number + 1, stored, progress)
            if not self.folder.claim(
                _version_file(version.number), json.dumps(asdict(version))
            ):
                raise WriteConflict(self.folder.uri)
        self.refresh_view()
        return version

    def _query(self, partitions: Sequence[Partition]) -> str:
        if not partitions:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        paths, filters = _plan_folder_reads(partitions)
        data_prefix = escape_glob(f"{self.folder.uri}/data/")
        sources = {
            folder: "true" for folder in paths if not folder.startswith(data_prefix)
        } | filters
        if internal_paths := [
            folder.removeprefix(data_prefix)
            for folder in paths
            if folder.startswith(data_prefix)
        ]:
            sources[data_prefix + "{" + ",".join(internal_paths) + "}"] = "true"
        return " UNION ALL ".join(
            f"SELECT {', '.join(self.columns)} FROM parquet.`{pattern}` WHERE {predicate}"
            for pattern, predicate in sources.items()
        )


def _version_folder(number: int) -> str:
    return f"version-{number:012d}"


def _version_file(number: int) -> str:
    return f"{_version_folder(number)}/partitions.json"


def _count_by_partition(df: DataFrame, keys: Sequence[str]) -> list[tuple[dict, int]]:
    """Return each partition's key and row count."""
    counts_df = (
        df.groupBy(*keys)
        .count()
        .selectExpr(*(f"CAST({key} AS string)" for key in keys), "count")
    )
    return [
        (dict(zip(keys, values, strict=True)), count)
        for *values, count in counts_df.collect()
    ]


def _plan_folder_reads(
    partitions: Iterable[Partition],
) -> tuple[list[str], dict[str, str]]:
    """Return the folders to read in full, and a filter predicate for each folder to read in part."""
    partitions_by_folder = defaultdict(list)
    for partition in partitions:
        partitions_by_folder[escape_glob(partition.folder)].append(partition)
    filters = {
        folder: build_key_predicate(partition.key for partition in selected)
        for folder, selected in partitions_by_folder.items()
        if len(selected) < selected[0].sharers
    }
    return [folder for folder in partitions_by_folder if folder not in filters], filters
