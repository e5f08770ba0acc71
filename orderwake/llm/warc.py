"""Write pages to WARC 1.1 archives with revisit records, and read them back.

An archive is a ``.warc.gz`` file with one gzip member per record. Tasks stream their archives to a folder
accessible to PyArrow (``file:``, ``hdfs:``, ``s3:``, ``gs:``). A manifest, committed by Spark, lists the
archives from successful task attempts; orphaned files from a lost executor are not listed and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderwake.llm.staging import salt, stored
from orderwake.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    text_or_empty,
    slice_by_text_bytes,
)
from orderwake.sources.locations import Location

# Roll over to a new archive at either limit. The record limit bounds the size of each archive's sorted index run.
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 100_000

_MANIFEST_SCHEMA = "archive string, records long"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 14
_PLACEHOLDER_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """Page metadata and archive location of a WARC record."""

    captured_at: datetime
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    archive: str
    offset: int
    length: int


CAPTURE_SCHEMA = pa.schema(
    {
        "captured_at": pa.timestamp("us", "UTC"),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for every ``(page_id, url, html)`` row into a new folder, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits of it. Null html becomes an empty payload, and null ids sort last.
    Duplicate rows produce duplicate records. Invalid URL characters are percent-encoded, and a null URL
    round-trips as null. Timestamps are truncated to seconds and default to the time of the call.
    """
    location = Location(pages.sparkSession, folder)
    location.make_folder()
    now = F.lit(int(datetime.now(UTC).timestamp()))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        (F.coalesce(F.unix_seconds(time_column), now) if time_column else now)
        .cast("long")
        .alias("seconds"),
        text_or_empty("html").alias("text"),
    )
    write_partition = partial(_write, folder=location.qualified())
    manifest = map_batches(
        _with_revisit_targets(rows, min_revisit_bytes),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    return stored(manifest, (location / "manifest").uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``(archive, records)`` manifest from a folder written by ``write_archives``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Return one row per record with the ``Capture`` fields and ``payload``, which is null for revisits."""
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Batches) -> Batches:
        for archive in iter_archive_paths(batches):
            for _, records in itertools.groupby(
                read_archive(archive), lambda record: record[0].offset // SLICE_BYTES
            ):
                rows = [(*capture, payload) for capture, payload in records]
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    return map_batches(
        repartition_by_archive(manifest), read_partition, from_arrow_schema(schema)
    )


def repartition_by_archive(manifest: DataFrame) -> DataFrame:
    return manifest.select("archive").repartitionByRange(
        max(1, manifest.count()), "archive"
    )


def iter_archive_paths(batches: Batches) -> Iterator[str]:
    return (archive for batch in batches for archive in batch["archive"].to_pylist())


def read_archive(archive: str) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield an archive's response and revisit records. Raise on a truncated file or a payload digest mismatch."""
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in _iter_gzip_members(stream):
            fields, body = _parse_headers(record)
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            http_headers, payload = _parse_headers(
                body[: int(fields["content-length"])]
            )
            digest, is_response = (
                fields["warc-payload-digest"].removeprefix("sha1:"),
                fields["warc-type"] == "response",
            )
            if is_response and _payload_digest(payload) != digest:
                raise ValueError(
                    f"the payload at byte {offset} of {archive} does not match its digest"
                )
            page_id, refers_to = (
                fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
            )
            capture = Capture(
                captured_at=datetime.fromisoformat(fields["warc-date"]),
                page_id=page_id and int(page_id),
                url=(
                    None
                    if fields["warc-target-uri"] == _PLACEHOLDER_URL
                    else fields["warc-target-uri"]
                ),
                record_type=fields["warc-type"],
                refers_to=refers_to and int(refers_to),
                payload_bytes=(
                    len(payload) if is_response else int(http_headers["content-length"])
                ),
                payload_digest=digest,
                archive=archive,
                offset=offset,
                length=length,
            )
            yield capture, payload if is_response else None


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Pair each page with the original it revisits, if any. Salting prevents skew from frequent payloads."""
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", "seconds")
    keyed = pages.withColumns(
        {
            "page": page,
            "content": F.sha2("text", 256),
            "salt": salt(pages.sparkSession, "page_id"),
        }
    )
    first_per_salt = keyed.groupBy("content", "salt").agg(F.min("page").alias("first"))
    originals = first_per_salt.select(
        "content",
        "salt",
        F.min("first").over(Window.partitionBy("content")).alias("first"),
    )
    is_revisit = ~F.col("first.page_id").eqNullSafe(F.col("page.page_id")) & (
        F.octet_length("text") >= min_revisit_bytes
    )
    matched = keyed.join(originals.hint("shuffle_hash"), ["content", "salt"])
    return matched.select(
        "page", F.when(is_revisit, F.col("first")).alias("original"), "text"
    )


def _write(batches: Batches, folder: str) -> Batches:
    records = (
        _serialise_record(*row)
        for batch in slice_by_text_bytes(batches)
        for row in zip(
            batch["page"].to_pylist(),
            batch["original"].to_pylist(),
            batch["text"].cast("binary").to_pylist(),
            strict=True,
        )
    )
    for first_record in records:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in itertools.chain([first_record], records):
                stream.write(zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS))
                record_count += 1
                if record_count >= ARCHIVE_RECORDS or stream.tell() >= ARCHIVE_BYTES:
                    break
        yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _serialise_record(page: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _payload_digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    record_id, target_uri, date = _record_identity(page, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        record_id, target_uri, date = _record_identity(original, digest)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _record_identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return the record id, target URI and date. The id is deterministic so any task can reference the record."""
    target_uri = (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], safe=string.punctuation)
    )
    date = (
        datetime.fromtimestamp(page["seconds"], UTC).isoformat().replace("+00:00", "Z")
    )
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {date} {page['page_id']} {digest}"
    )
    return f"<{record_uuid.urn}>", target_uri, date


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    )
