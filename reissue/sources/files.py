"""File system operations that Spark's readers and writers do not provide.

Publishing uses the session's Hadoop file systems. Listings and executor-side I/O use Arrow file systems, because
Python workers have no JVM and Spark's own listing skips empty files and names that start with ``_``.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a qualified Hadoop path, and the path within that file system."""
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


class Folder:
    """A folder on any file system accessible to the session. ``uri`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._hadoop = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._hadoop.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._hadoop.exists(self._path(name))

    def entries(self, name: str = "") -> list[FileInfo]:
        """List the direct children of this folder or of subfolder ``name``. Raise if the folder is missing."""
        filesystem, base_path = open_filesystem(self.uri)
        return filesystem.get_file_info(FileSelector(f"{base_path}/{name}".rstrip("/")))

    def watch(self, pattern: str = "") -> DataFrame:
        """Stream the ``name`` and ``modified_at`` of non-hidden, non-empty files without opening them.

        A glob ``pattern`` restricts the stream to files in the matching subfolders.
        """
        if not self.exists():
            raise FileNotFoundError(f"No folder at {self.uri}")
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.option("recursiveFileLookup", "true").load(
            f"{escape_glob(self.uri)}/{pattern}"
        )
        return files.select(
            F.substr("path", F.lit(len(self.uri) + 2)), "modificationTime"
        ).toDF("name", "modified_at")

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        return [self._name_of(entry) for entry in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last glob match, without fetching the others from the JVM."""
        entries = self._glob(pattern)
        return self._name_of(entries[len(entries) - 1]) if entries else None

    def read_text(self, name: str) -> str:
        stream = self._hadoop.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a subfolder. The target must not already exist."""
        target = self._path(new_name)
        self._hadoop.mkdirs(target.getParent())
        if self._hadoop.exists(target) or not self._hadoop.rename(
            self._path(name), target
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}")

    def claim(self, name: str, text: str) -> bool:
        """Atomically create ``subfolder/file``. Return False if another writer created the subfolder first.

        The subfolder is written under a temporary name and then renamed. If the target already exists, Hadoop either
        rejects the rename or moves the temporary folder *into* it, so the first writer's file is never overwritten.
        """
        subfolder, file_name = name.split("/")
        temp_folder = f"_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(f"{temp_folder}/{file_name}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        renamed = self._hadoop.rename(self._path(temp_folder), self._path(subfolder))
        if not renamed and not self.exists(subfolder):
            raise OSError(f"Could not create {subfolder} in {self.uri}")
        return renamed and not self.exists(f"{subfolder}/{temp_folder}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def _glob(self, pattern: str):
        return (
            self._hadoop.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def _name_of(self, entry) -> str:
        return entry.getPath().toString().removeprefix(f"{self.uri}/")
