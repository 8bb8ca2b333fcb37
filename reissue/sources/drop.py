"""Readers for the drop folder where the retailer's CSV exports land."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import Protocol
from urllib.parse import unquote

from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.session import configure, create_local_frame
from reissue.sources.files import Folder, escape_glob

log = logging.getLogger(__name__)

_LISTING_SCHEMA = "file_name string, arrived_at timestamp"
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)")
# Success markers and checksum files that Spark writes alongside part files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_LINE_NUMBERS_PER_PART = 2**42


class DropSource(Protocol):
    """A source of text files that can be listed without reading their contents."""

    keeps_byte_order_mark: bool

    def files(self) -> DataFrame:
        """Return ``file_name`` and ``arrived_at`` for each file."""

    def unwatched(self) -> list[str]:
        """Return the names of files that the file arrival stream does not detect."""

    def stamps(self, file_names: Collection[str]) -> dict[str, str]:
        """Return a fingerprint for each given file that changes whenever the file is rewritten."""

    def lines(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the given files (default: all readable files) as ``file_name``, ``line_no`` and ``line_text`` rows.

        Line numbers increase within a file but are not consecutive.
        """

    def is_readable(self, file_name: str) -> bool:
        """Return whether ``lines`` can read a listed file with this name."""


def collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect a listing's file names to the driver, since Spark readers take paths as a list."""
    return [row.file_name for row in files_df.select("file_name").collect()]


class DropFolder:
    """A drop source for a folder's top-level files. Subfolders are ignored, and a missing folder is an error.

    With ``in_parts``, an export too large for one file may be a subfolder of the same name, with its lines split
    across ``part-00000``, ``part-00001`` and so on. It must be complete before it is moved in. A subfolder with no
    part files or with unexpected entries is logged and skipped entirely.
    """

    keeps_byte_order_mark = False

    def __init__(self, spark: SparkSession, path: str, in_parts: bool = False):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.in_parts = in_parts

    def files(self) -> DataFrame:
        arrivals = (
            (name, max(part.mtime for part in parts))
            for name, parts in self._exports().items()
        )
        return create_local_frame(self.spark, arrivals, _LISTING_SCHEMA)

    def arrivals(self) -> DataFrame:
        """Return a stream of the single-file exports in ``files``, excluding those listed by ``unwatched``."""
        return (
            self.folder.watch()
            .filter(~F.col("name").contains("/"))
            .toDF("file_name", "arrived_at")
        )

    def unwatched(self) -> list[str]:
        return [
            name
            for name, (first_file, *_) in self._exports().items()
            if not (
                first_file.base_name == name
                and first_file.size
                and self.is_readable(name)
            )
        ]

    def stamps(self, file_names: Collection[str]) -> dict[str, str]:
        return {
            name: f"{sum(part.size for part in parts)}@{max(part.mtime_ns for part in parts)}"
            for name, parts in self._exports(file_names).items()
        }

    def is_readable(self, file_name: str) -> bool:
        return not file_name.startswith(("_", "."))

    def lines(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the files as lines, splitting large files for parallel reads.

        Line numbers depend on the input splits, which are stable as long as the session configuration is unchanged.
        Loads don't rely on this: they publish only if each file's written and validated row counts match.
        """
        if hidden_names := [
            name for name in file_names or () if not self.is_readable(name)
        ]:
            raise ValueError(
                f"Spark cannot read files whose names start with '_' or '.': {hidden_names}"
            )
        exports = {
            name: parts
            for name, parts in self._exports(file_names).items()
            if self.is_readable(name)
        }
        if not exports:
            return create_local_frame(
                self.spark, [], "file_name string, line_no bigint, line_text string"
            )
        text_df = self.spark.read.text(
            [escape_glob(f"{self.folder.uri}/{name}") for name in exports], lineSep="\n"
        )
        parts = _iter_part_files(text_df.inputFiles(), exports)
        # A task's line count is below twice the split size in bytes, so 2 * offset + row index preserves line order.
        part_line_no = 2 * F.col(
            "_metadata.file_block_start"
        ) + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return (
            text_df.select(
                F.substring_index("_metadata.file_path", "/", -2), part_line_no, "value"
            )
            .toDF("path", "in_part", "value")
            .join(
                create_local_frame(
                    self.spark, parts, "path string, file_name string, part bigint"
                ),
                "path",
            )
            .select(
                "file_name",
                (F.col("part") * _LINE_NUMBERS_PER_PART + F.col("in_part")).alias(
                    "line_no"
                ),
                _strip_carriage_return(F.col("value")).alias("line_text"),
            )
        )

    def _exports(
        self, file_names: Collection[str] | None = None
    ) -> dict[str, list[FileInfo]]:
        """Map the given exports (default: all) to their ordered files. Raise FileNotFoundError if any is missing."""
        requested = None if file_names is None else set(file_names)
        entries = (
            entry
            for entry in self.folder.entries()
            if requested is None or entry.base_name in requested
        )
        exports = {
            entry.base_name: files
            for entry in entries
            if (files := self._files_of(entry))
        }
        if missing := sorted((requested or set()) - exports.keys()):
            raise FileNotFoundError(
                f"No export in {self.folder.uri} is called {', '.join(missing)}"
            )
        return exports

    def _files_of(self, entry: FileInfo) -> list[FileInfo]:
        if entry.is_file:
            return [entry]
        if not (self.in_parts and entry.base_name.endswith(".csv")):
            return []
        children = [
            file
            for file in self.folder.entries(entry.base_name)
            if not _MARKER_FILE_PATTERN.fullmatch(file.base_name)
        ]
        unexpected = [
            file.base_name
            for file in children
            if not (file.is_file and _PART_FILE_PATTERN.match(file.base_name))
        ]
        if unexpected or not children:
            log.warning(
                "Rejected the folder %s: it holds %s",
                entry.base_name,
                ", ".join(unexpected) or "no part",
            )
            return []
        return sorted(
            children,
            key=lambda part: (
                int(_PART_FILE_PATTERN.match(part.base_name)[1]),
                part.base_name,
            ),
        )


class CapturedDrop:
    """A snapshot of a drop folder, stored as a file listing table and a lines table joined on ``file_id``."""

    keeps_byte_order_mark = True

    def __init__(self, listing_df: DataFrame, content_df: DataFrame):
        self.listing = listing_df
        self.content = content_df

    def files(self) -> DataFrame:
        return self.listing.select("file_name", "arrived_at")

    def unwatched(self) -> list[str]:
        return []

    def stamps(self, file_names: Collection[str]) -> dict[str, str]:
        return {
            name: str(file_id)
            for file_id, name in self._names_by_id(file_names).items()
        }

    def is_readable(self, file_name: str) -> bool:
        return True

    def lines(self, file_names: Collection[str] | None = None) -> DataFrame:
        names_by_id = self._names_by_id(file_names)
        return (
            self.content.filter(F.col("file_id").isin(*names_by_id))
            .join(
                create_local_frame(
                    self.content.sparkSession,
                    names_by_id.items(),
                    "file_id bigint, file_name string",
                ),
                "file_id",
            )
            .select("file_name", "line_no", "line_text")
        )

    def _names_by_id(self, file_names: Collection[str] | None) -> dict[int, str]:
        requested = None if file_names is None else set(file_names)
        listing_rows = self.listing.select("file_id", "file_name").collect()
        return {
            file_id: name
            for file_id, name in listing_rows
            if requested is None or name in requested
        }


def _iter_part_files(
    uris: Iterable[str], exports: Mapping[str, list[FileInfo]]
) -> Iterator[tuple[str, str, int]]:
    """Yield the URI suffix, export name and part index of each Spark input file."""
    parts_by_suffix = {
        "/".join(file.path.split("/")[-2:]): (name, part_index)
        for name, files in exports.items()
        for part_index, file in enumerate(files)
    }
    for uri in uris:
        suffix = "/".join(uri.split("/")[-2:])
        if unquote(suffix) not in parts_by_suffix:
            raise OSError(f"{uri} appeared while its export was being read")
        yield suffix, *parts_by_suffix[unquote(suffix)]


def _strip_carriage_return(line: Column) -> Column:
    # Truncate as binary to preserve any trailing invalid UTF-8 for later validation.
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)
