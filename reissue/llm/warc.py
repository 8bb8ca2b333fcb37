"""Read and write WARC web archives (ISO 28500). Files are uncompressed or have one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.session import checkpoint_frame
from reissue.sources.files import Folder, open_filesystem

GZIP_SUFFIX = ".warc.gz"
PLAIN_SUFFIX = ".warc"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/"
_RECORD_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**16
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


class Record(NamedTuple):
    """A byte range of a file and the SHA-256 of its stored bytes. ``fault`` is None for a valid record."""

    offset: int
    length: int
    digest: bytes
    fault: str | None
    record_id: str | None = None
    url: str | None = None


def write_warc_archive(
    pages: DataFrame, output_dir: str, fetched_at: datetime, compression_level: int = 6
) -> DataFrame:
    """Write each row's ``url`` and ``html`` as a resource record, with one file per non-empty partition.

    Returns an index of each record's ``file``, ``offset``, ``length``, ``record_id`` and ``url``. Null HTML is written
    as an empty block and a null URL as ``about:blank``. Duplicate rows become separate records. Each file is written
    to a temporary path and renamed once complete. Raises ``FileExistsError`` if ``output_dir`` already has archives.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.matching(f"*{GZIP_SUFFIX}"):
        raise FileExistsError(f"{output_dir} already holds archives")
    uri = target.uri
    date = f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    filesystem, base_path = open_filesystem(uri)
    filesystem.create_dir(base_path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        if (first_batch := next(non_empty_batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06}{GZIP_SUFFIX}"
        temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            offset = 0
            for batch in chain([first_batch], non_empty_batches):
                index_rows = []
                for url, html in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                ):
                    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {filename} {offset}').urn}>"
                    length = file.write(
                        gzip.compress(
                            _build_resource_record(record_id, date, url, html or b""),
                            compression_level,
                            mtime=0,
                        )
                    )
                    index_rows.append((filename, offset, length, record_id, url))
                    offset += length
                yield pa.record_batch(
                    list(zip(*index_rows, strict=True)), schema=_INDEX_SCHEMA
                )
        filesystem.move(temp_path, f"{base_path}/{filename}")

    rows = pages.select("url", F.col("html").cast("binary"))
    return checkpoint_frame(
        rows.mapInArrow(
            write_partition,
            "file string, offset long, length long, record_id string, url string",
        )
    )


def scan_records(file: BinaryIO, compressed: bool = True) -> Iterator[Record]:
    """Yield records covering every byte of a seekable file, holding one record in memory at a time.

    Bytes that can't be decompressed are marked ``unreadable`` up to the next possible gzip member. A member that is
    not exactly one record is marked ``malformed``, and a block digest mismatch is marked ``wrong_digest``. If the
    file isn't ``compressed``, a record is ``unreadable`` unless its header is at most 64 KiB and it ends where its
    Content-Length specifies.
    """
    offset, file_size = 0, file.seek(0, 2)
    while offset < file_size:
        if compressed:
            record = _read_gzip_record(file, offset) or _scan_unreadable_range(
                file, offset, _GZIP_MAGIC
            )
        else:
            record = _read_uncompressed_record(
                file, offset, file_size
            ) or _scan_unreadable_range(file, offset, _PLAIN_MAGIC)
        offset += record.length
        yield record


def _build_resource_record(
    record_id: str, date: str, url: str | None, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR


def _read_gzip_record(file: BinaryIO, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    hasher = hashlib.sha256()
    parts = []
    file.seek(offset)
    while not decompressor.eof:
        if not (chunk := file.read(_READ_BYTES)):
            return None
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        hasher.update(chunk[: len(chunk) - len(decompressor.unused_data)])
    return _validate_record(
        b"".join(parts),
        offset,
        file.tell() - len(decompressor.unused_data) - offset,
        hasher.digest(),
    )


def _read_uncompressed_record(
    file: BinaryIO, offset: int, file_size: int
) -> Record | None:
    file.seek(offset)
    header, terminator, _ = file.read(_MAX_HEADER_BYTES).partition(_RECORD_TERMINATOR)
    content_length = _fields(header).get("content-length", "")
    if not (
        terminator
        and header.startswith(_PLAIN_MAGIC)
        and re.fullmatch("[0-9]{1,19}", content_length)
    ):
        return None
    end = offset + len(header) + int(content_length) + 2 * len(_RECORD_TERMINATOR)
    if end > file_size:
        return None
    # Check the terminator before reading the record, since a corrupt Content-Length could span most of the file.
    file.seek(end - len(_RECORD_TERMINATOR))
    if file.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        return None
    file.seek(offset)
    content = file.read(end - offset)
    return _validate_record(
        content, offset, len(content), hashlib.sha256(content).digest()
    )


def _validate_record(content: bytes, offset: int, length: int, digest: bytes) -> Record:
    header, _, body = content.partition(_RECORD_TERMINATOR)
    fields = _fields(header)
    block = body.removesuffix(_RECORD_TERMINATOR)
    if (
        header.startswith(_PLAIN_MAGIC)
        and body.endswith(_RECORD_TERMINATOR)
        and fields.get("content-length") == str(len(block))
    ):
        fault = (
            None
            if _matches_digest(block, fields.get("warc-block-digest", ""))
            else "wrong_digest"
        )
    else:
        fault = "malformed"
    return Record(
        offset,
        length,
        digest,
        fault,
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a hex or Base32 digest. Return True if the digest is missing or its algorithm unknown."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _scan_unreadable_range(file: BinaryIO, offset: int, magic: bytes) -> Record:
    hasher = hashlib.sha256()
    end = offset
    magic_offset = -1
    while magic_offset < 0:
        file.seek(end)
        if not (chunk := file.read(_READ_BYTES + len(magic))):
            break
        magic_offset = chunk.find(magic, 1)
        skipped = chunk[: _READ_BYTES if magic_offset < 0 else magic_offset]
        hasher.update(skipped)
        end += len(skipped)
    return Record(offset, end - offset, hasher.digest(), "unreadable")
