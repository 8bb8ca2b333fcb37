"""Tests for WARC fixity audits, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
import shutil

import pytest
from pyspark.sql import functions as F

from reissue.llm import fixity
from reissue.llm.warc import scan_records, write_warc_archive
from reissue.session import map_concurrently, create_local_frame
from tests.builders import NOW, collect_sorted
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "url string, html string, offset string"


def make_gzip_record(body, digest=None, length=None):
    """Build a gzipped WARC record as another tool might. Compression level 0 gives equal-length bodies the same stored size."""
    digest = base64.b32encode(hashlib.sha1(body if digest is None else digest).digest())
    template = (
        b"warc-record-id: <%b>\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: %d"
    )
    headers = template % (body, digest, length or len(body))
    return gzip.compress(
        b"WARC/1.0\r\n%b\r\n\r\n%b\r\n\r\n" % (headers, body), 0, mtime=0
    )


def make_uncompressed_record(body, **overrides):
    return gzip.decompress(make_gzip_record(body, **overrides))


def compute_tree_hashes(spark, root, replica_names):
    trees = map_concurrently(
        lambda name: fixity.build_merkle_tree(spark, str(root / name), range_bytes=512),
        replica_names,
    )
    return dict(zip(replica_names, trees, strict=True))


def test_audit_traces_bit_flip_to_corrupted_record(spark, tmp_path):
    rng = random.Random(0)
    root = tmp_path / "the archives [1]"
    pages = [
        (f"https://pages.invalid/{n}", generate_text(rng, 80), "theirs")
        for n in range(300)
    ]
    edge_cases = [
        (None, None, None),
        ("https://pages.invalid/\r\né", "", None),
        ("long", generate_text(rng, 60_000), None),
        pages[0],
    ]
    index = collect_sorted(
        write_warc_archive(
            create_local_frame(spark, pages + edge_cases, PAGE_SCHEMA).repartition(3),
            str(root / "a"),
            NOW,
        )
    )
    file_bytes = {name: (root / "a" / name).read_bytes() for name, *_ in index}
    bodies = [
        gzip.decompress(file_bytes[name][offset : offset + size]).split(b"\r\n\r\n")[1]
        for name, offset, size, *_ in index
    ]
    assert sorted(bodies) == sorted(
        (html or "").encode() for _, html, _ in pages + edge_cases
    )
    with pytest.raises(FileExistsError):
        write_warc_archive(
            create_local_frame(spark, pages, PAGE_SCHEMA), str(root / "a"), NOW
        )

    shutil.copytree(root / "a", root / "b")
    corrupted_records = {
        index[0]: "b",
        index[150]: "a",
        index[151]: "a",
        index[-1]: "b",
    }
    for (name, offset, size, *_), replica in corrupted_records.items():
        content = bytearray((root / replica / name).read_bytes())
        content[offset + size // 2] ^= 1
        (root / replica / name).write_bytes(content)
    trees = compute_tree_hashes(spark, root, "ab")
    findings = collect_sorted(
        fixity.audit_replicas(trees),
        "file",
        "offset",
        "length",
        "record_id",
        "replica",
        "finding",
        "repair_from",
    )
    repair_sources = {"a": "b", "b": "a"}
    assert findings == [
        (*record[:4], replica, "unreadable", repair_sources[replica])
        for record, replica in corrupted_records.items()
    ]

    # Matching root hashes short-circuit the audit, so lower tree levels are never compared.
    corrupted_tree = trees["a"].withColumn(
        "digest", F.when(F.col("level") == fixity.ROOT, F.col("digest")).otherwise(b"x")
    )
    assert (
        fixity.audit_replicas({"a": trees["a"], "again": corrupted_tree}).collect()
        == []
    )


def test_majority_vote_detects_valid_but_altered_record(spark, tmp_path):
    record_one = make_gzip_record(b"one")
    record_two = make_gzip_record(b"two")
    record_size = len(make_gzip_record(b"one"))
    files = {
        "altered": (
            record_one + record_two,
            record_one + make_gzip_record(b"owt"),
            record_one + record_two,
        ),
        "cut": (record_one + record_two, record_one + record_two, record_one),
        "deep/lost": (None, record_one, record_one),
        "disputed": (record_one, record_two, make_gzip_record(b"six", digest=b"ten")),
        "grown": (record_one, record_one + b"junk", record_one),
        "same": (record_one, record_one, record_one),
    }
    for name, versions in files.items():
        for replica, content in zip("abc", versions, strict=True):
            if content:
                path = tmp_path / replica / f"{name}.warc.gz"
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(content)
    findings = fixity.audit_replicas(compute_tree_hashes(spark, tmp_path, "abc"))
    assert collect_sorted(
        findings, "file", "offset", "replica", "finding", "repair_from"
    ) == [
        ("altered.warc.gz", record_size, "b", "altered", "a"),
        ("cut.warc.gz", record_size, "c", "missing", "a"),
        ("deep/lost.warc.gz", 0, "a", "missing", "b"),
        ("disputed.warc.gz", 0, "a", "disputed", None),
        ("disputed.warc.gz", 0, "b", "disputed", None),
        ("disputed.warc.gz", 0, "c", "wrong_digest", None),
        ("grown.warc.gz", record_size, "b", "unreadable", None),
    ]


def test_gzip_scan_covers_every_byte():
    segments = [
        (b"x" * 8_191, "unreadable"),
        (make_gzip_record(b"sound"), None),
        (make_gzip_record(b"short", length=9), "malformed"),
        (gzip.compress(b"no record"), "malformed"),
        (b"y" * 20_000, "unreadable"),
        (make_gzip_record(b"changed", digest=b"original"), "wrong_digest"),
        (make_gzip_record(b"cut off")[:-5], "unreadable"),
    ]
    records = scan_records(io.BytesIO(b"".join(segment for segment, _ in segments)))
    expected = [
        (len(segment), hashlib.sha256(segment).digest(), fault)
        for segment, fault in segments
    ]
    assert [
        (record.length, record.digest, record.fault) for record in records
    ] == expected


def test_uncompressed_scan_covers_every_byte():
    segments = [
        (b"x" * 8_190, "unreadable"),
        (make_uncompressed_record(b"sound"), None),
        (make_uncompressed_record(b"short", length=9), "unreadable"),
        (make_uncompressed_record(b"quotes WARC/1.0"), None),
        (make_uncompressed_record(b"endless", length=10**18), "unreadable"),
        (make_uncompressed_record(b"changed", digest=b"original"), "wrong_digest"),
        (make_uncompressed_record(b"cut off")[:-5], "unreadable"),
    ]
    records = scan_records(
        io.BytesIO(b"".join(segment for segment, _ in segments)), compressed=False
    )
    expected = [
        (len(segment), hashlib.sha256(segment).digest(), fault)
        for segment, fault in segments
    ]
    assert [
        (record.length, record.digest, record.fault) for record in records
    ] == expected


def test_audit_detects_corruption_in_uncompressed_archive(spark, tmp_path):
    first_record = make_uncompressed_record(b"one")
    for replica, second_record in {
        "a": make_uncompressed_record(b"two"),
        "b": make_uncompressed_record(b"twi", digest=b"two"),
    }.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "pages.warc").write_bytes(
            first_record + second_record + make_uncompressed_record(b"three")
        )
        (tmp_path / replica / "pages.warc.gz").write_bytes(make_gzip_record(b"same"))
    findings = collect_sorted(
        fixity.audit_replicas(compute_tree_hashes(spark, tmp_path, "ab")),
        "file",
        "offset",
        "finding",
        "repair_from",
    )
    assert findings == [("pages.warc", len(first_record), "wrong_digest", "a")]


def test_empty_replicas_produce_no_findings(spark, tmp_path):
    for replica in "ab":
        assert (
            write_warc_archive(
                create_local_frame(spark, [], PAGE_SCHEMA), str(tmp_path / replica), NOW
            ).collect()
            == []
        )
    assert (
        fixity.audit_replicas(compute_tree_hashes(spark, tmp_path, "ab")).collect()
        == []
    )
