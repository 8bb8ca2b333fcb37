"""Fixity auditing of replicated web archives using Merkle trees.

Each replica is read once, in place, and hashed into a tree. The levels are records, short and long offset ranges,
files, shelves (hash buckets of files), and the root. An audit reads only the trees: it compares the roots, then
descends level by level into the children of mismatched nodes. Ranges are determined by offset and buckets by file
name hash, so corruption never shifts neighbouring nodes.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reissue.llm.warc import PLAIN_SUFFIX, GZIP_SUFFIX, Record, scan_records
from reissue.operators.combine import filter_by_keys, union_labelled
from reissue.session import checkpoint_frame, scratch_folder
from reissue.sources.files import Folder, escape_glob, open_filesystem

RECORD, SHORT_RANGE, LONG_RANGE, FILE, SHELF, ROOT = range(6)
RANGE_BYTES = 2**16
RANGES_PER_NODE = 64

_HASH_PREFIX_DIGITS = 3
_NODES_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "fault": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def build_merkle_tree(
    spark: SparkSession,
    folder: str,
    tree_folder: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Recursively hash the archives in ``folder`` and write the tree to a new folder (a scratch folder by default).

    Each node has a ``level``, a ``node`` name, a ``parent`` and a ``digest``. Files are streamed, so they can be of
    any size. Empty files are treated as missing, and a replica with no archives produces an empty tree.
    Only files ending in ``.warc.gz`` or ``.warc`` are read.
    """
    uri = Folder(spark, folder).uri
    tree_folder = tree_folder or scratch_folder(spark, "fixity")

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_name = path.removeprefix(f"{uri}/")
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{file_name}"), 2**20
            ) as file:
                for nodes in _build_file_nodes(
                    file_name,
                    scan_records(file, file_name.endswith(GZIP_SUFFIX)),
                    range_bytes,
                ):
                    yield pa.record_batch(
                        list(zip(*nodes, strict=True)), schema=_NODES_SCHEMA
                    )

    archive_glob = f"*{{{GZIP_SUFFIX},{PLAIN_SUFFIX}}}"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=archive_glob
    )
    lower_levels = (
        reader.load(escape_glob(uri))
        .select("path")
        .mapInArrow(hash_files, from_arrow_schema(_NODES_SCHEMA))
    )
    lower_levels.write.partitionBy("level").parquet(tree_folder)

    buckets = _build_parent_nodes(
        read_merkle_tree(spark, tree_folder).where(F.col("level") == FILE),
        SHELF,
        F.lit("root"),
    )
    upper_levels = buckets.union(
        _build_parent_nodes(buckets, ROOT, F.lit(None).cast("string"))
    )
    upper_levels.write.partitionBy("level").mode("append").parquet(tree_folder)
    return read_merkle_tree(spark, tree_folder)


def read_merkle_tree(spark: SparkSession, tree_folder: str) -> DataFrame:
    """Read a stored Merkle tree. Auditing a replica against its own earlier tree shows what has changed since."""
    return spark.read.schema(from_arrow_schema(_NODES_SCHEMA)).parquet(
        escape_glob(tree_folder)
    )


def audit_replicas(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the named replicas and return one row per ``replica``, ``file`` and ``offset`` that needs repair.

    At each location, the intact version held by the most replicas is trusted. The output includes its ``record_id``,
    ``url`` and ``length``, and a replica to ``repair_from``. The ``finding`` is a fault from ``scan_records``,
    ``missing`` if no record starts at that offset, or ``altered`` if an intact record differs from the trusted one.
    If intact versions tie, each is ``disputed`` and none is trusted. Replicas that are identical or all empty produce
    no rows, so corruption shared by every replica appears only in the trees' ``fault`` column.
    """
    nodes = union_labelled("replica", trees)
    candidates = nodes.where(F.col("level") == ROOT)
    for level in reversed(range(ROOT)):
        mismatched_parents = checkpoint_frame(
            _find_mismatched_nodes(candidates, len(trees)).select(
                F.col("node").alias("parent")
            )
        )
        candidates = filter_by_keys(
            nodes.where(F.col("level") == level), mismatched_parents
        )

    copies = F.collect_list(
        F.struct("replica", "digest", "length", "fault", "record_id", "url")
    )
    mismatches = _find_mismatched_nodes(
        candidates, len(trees), F.min("file"), F.min("offset"), F.sort_array(copies)
    )
    return _build_audit_findings(
        mismatches.toDF("node", "file", "offset", "copies"), list(trees)
    )


def _build_file_nodes(
    file_name: str, records: Iterable[Record], range_bytes: int
) -> Iterator[list[tuple]]:
    """Yield a file's nodes, one long range at a time. Each record belongs to the range containing its start offset."""

    def make_node(level: int, node_name: str, parent: str, content: Record) -> tuple:
        return level, node_name, parent, file_name, *content

    long_ranges = []
    for long_index, long_group in groupby(
        records, lambda record: record.offset // (range_bytes * RANGES_PER_NODE)
    ):
        long_name, short_ranges, nodes = f"{file_name}#{long_index}", [], []
        for short_index, short_group in groupby(
            long_group, lambda record: record.offset // range_bytes
        ):
            short_name, range_records = (
                f"{long_name}.{short_index % RANGES_PER_NODE}",
                list(short_group),
            )
            short_ranges.append(_combine_records(range_records))
            nodes += [
                make_node(RECORD, f"{file_name}@{record.offset}", short_name, record)
                for record in range_records
            ]
            nodes.append(
                make_node(SHORT_RANGE, short_name, long_name, short_ranges[-1])
            )
        long_ranges.append(_combine_records(short_ranges))
        yield [*nodes, make_node(LONG_RANGE, long_name, file_name, long_ranges[-1])]
    if long_ranges:
        yield [
            make_node(
                FILE,
                file_name,
                hashlib.sha256(file_name.encode()).hexdigest()[:_HASH_PREFIX_DIGITS],
                _combine_records(long_ranges),
            )
        ]


def _combine_records(children: list[Record]) -> Record:
    digest = hashlib.sha256(
        b"".join(child.offset.to_bytes(8) + child.digest for child in children)
    ).digest()
    return Record(
        children[0].offset, sum(child.length for child in children), digest, fault=None
    )


def _build_parent_nodes(
    children: DataFrame, level: int, grandparent: Column
) -> DataFrame:
    digest = F.expr(
        "unhex(sha2(listagg(sha2(node, 256) || hex(digest)) WITHIN GROUP (ORDER BY node), 256))"
    )
    parents = children.groupBy("parent").agg(digest).toDF("node", "digest")
    return parents.withColumns({"level": F.lit(level), "parent": grandparent})


def _find_mismatched_nodes(
    nodes: DataFrame, n_replicas: int, *extra_aggs: Column
) -> DataFrame:
    """Return the nodes that are missing from a replica or whose digests differ across replicas."""
    is_mismatched = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    return (
        nodes.groupBy("node")
        .agg(is_mismatched.alias("differs"), *extra_aggs)
        .where("differs")
        .drop("differs")
    )


def _build_audit_findings(mismatches: DataFrame, replicas: list[str]) -> DataFrame:
    def count_votes(copy: Column) -> Column:
        return F.size(F.filter("intact", lambda other: other.digest == copy.digest))

    max_votes = F.array_max(F.transform("intact", count_votes))
    finding = (
        F.when(F.isnull("own"), "missing")
        .when(F.isnotnull("own.fault"), F.col("own.fault"))
        .when(F.isnull("trusted"), "disputed")
        .when(F.col("own.digest") != F.col("trusted.digest"), "altered")
    )
    return (
        mismatches.withColumn(
            "intact", F.filter("copies", lambda copy: copy.fault.isNull())
        )
        .withColumn(
            "leading", F.filter("intact", lambda copy: count_votes(copy) == max_votes)
        )
        .withColumn(
            "trusted", F.when(F.size("leading") == max_votes, F.get("leading", 0))
        )
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn(
            "own",
            F.get(F.filter("copies", lambda copy: copy.replica == F.col("replica")), 0),
        )
        # Don't report a byte range as missing if it exists only as corrupt data in other replicas.
        .where("own IS NOT NULL OR size(intact) > 0")
        .withColumns({"finding": finding, "shown": F.coalesce("trusted", "own")})
        .where("finding IS NOT NULL")
        .select(
            "replica",
            "file",
            "offset",
            "shown.length",
            "finding",
            "shown.record_id",
            "shown.url",
            F.col("trusted.replica").alias("repair_from"),
        )
    )
