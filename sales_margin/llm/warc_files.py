"""Read and write WARC archives as tables of payload chunks, without buffering whole records.

A record is one or more rows with the same ``record_id``, numbered by ``chunk_no`` from 0:

- ``header``: the record's raw WARC header fields, one per line.
- ``http_head``: the HTTP status line and headers before the payload, if present.
- ``data``: this chunk of the payload. A record with no payload has a single empty chunk.
- ``is_last``: whether this is the record's final chunk.

The reader also adds the source ``archive``, and the cumulative ``payload_bytes`` and
``payload_digest`` (base32 SHA-1) of the payload up to and including the chunk.

Tasks open archives through Arrow filesystems: shared mounts, HDFS and common object stores.
Paths without a scheme resolve as they do in Spark, never accidentally to an executor's local disk.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.llm.tasks import Batches, map_batches
from sales_margin.session import shuffle_partitions
from sales_margin.sources.files import qualify_path

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
MAX_HEAD_BYTES = 1 << 26

_WRITTEN_COLUMNS = ("record_id", "chunk_no", "header", "http_head", "data", "is_last")
_CHUNK_TYPES = {
    "archive": "string",
    "record_id": "string",
    "chunk_no": "bigint",
    "header": "string",
    "http_head": "binary",
    "data": "binary",
    "is_last": "boolean",
    "payload_bytes": "bigint",
    "payload_digest": "string",
}
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 22
_HEADER_FIELD_PATTERN = re.compile(
    r"\n(content-length|content-type|warc-record-id):[ \t]*([^\r\n]*)", re.IGNORECASE
)


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is missing or empty."""
    value = F.regexp_extract("header", rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunks by record, then deduplicate and sort them, after a join or shuffle."""
    return (
        chunks.select(*_WRITTEN_COLUMNS)
        .repartition("record_id")
        .dropDuplicates(["record_id", "chunk_no"])
        .sortWithinPartitions("record_id", "chunk_no")
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write records as gzip members to a new directory and return the archive manifest.

    Each record's chunks must be contiguous and ordered within a partition, or the job fails. Files
    roll over after the record that reaches ``archive_bytes``. Each task attempt writes its own
    files, and only successful attempts appear in the manifest, a Parquet table of ``archive``,
    ``records`` and ``bytes`` in ``<output_dir>/manifest``. Read the archives through the manifest
    rather than by listing the directory.
    """
    output_dir = qualify_path(chunks.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for first_row in rows:
            archive = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            filesystem, path = _resolve_filesystem(archive)
            filesystem.create_dir(path.rpartition("/")[0])
            num_records = bytes_written = 0
            with filesystem.open_output_stream(path, None, _BUFFER_BYTES) as file:
                for first_chunk in chain([first_row], rows):
                    bytes_written += _write_record(
                        file, chain([first_chunk], rows), gzip_level
                    )
                    num_records += 1
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "archive": [archive],
                    "records": [num_records],
                    "bytes": [bytes_written],
                }
            )

    schema = "archive string, records bigint, bytes bigint"
    map_batches(
        chunks.select(*_WRITTEN_COLUMNS), write_partition, schema
    ).write.parquet(f"{output_dir}/manifest")
    return chunks.sparkSession.read.schema(schema).parquet(f"{output_dir}/manifest")


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record chunks from the plain or gzipped files listed in the ``archive`` column.

    A truncated or non-WARC file fails the job with an error naming the file. Empty files and null
    paths produce no records.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            for row in read_archive_chunks(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += (
                    len(row["header"]) + len(row["http_head"]) + len(row["data"])
                )
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    spark = manifest.sparkSession
    archives = (
        manifest.select(_archive_uri(spark))
        .dropna()
        .repartition(shuffle_partitions(spark))
    )
    return map_batches(
        archives, read_partition, ", ".join(map(" ".join, _CHUNK_TYPES.items()))
    )


def read_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream the chunk rows of a single archive."""
    filesystem, path = _resolve_filesystem(archive)
    with io.BufferedReader(
        filesystem.open_input_stream(path, None), _BUFFER_BYTES
    ) as raw:
        file = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == _GZIP_MAGIC
            else raw
        )
        try:
            while version := file.readline(64):
                if version.startswith(b"WARC/1."):
                    yield from _read_record_chunks(file, archive, chunk_bytes)
                elif version.strip():
                    raise ValueError(f"a record begins with {version!r}")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{archive} is damaged: {error!r}") from error


def _write_record(file: BinaryIO, rows: Iterator[tuple], gzip_level: int) -> int:
    """Write the next record from ``rows`` and return its compressed size in bytes."""
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_MEMBER)
    bytes_written = 0
    for expected_chunk_no, (
        record_id,
        chunk_no,
        header,
        http_head,
        data,
        is_last,
    ) in enumerate(rows):
        if expected_chunk_no == 0:
            current_id = record_id
            remaining = int(_parse_header_fields(header)["content-length"]) - len(
                http_head
            )
            bytes_written += file.write(
                compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode() + http_head)
            )
        remaining -= len(data)
        if (
            (record_id, chunk_no) != (current_id, expected_chunk_no)
            or is_last
            and remaining
        ):
            break
        bytes_written += file.write(compressor.compress(data))
        if is_last:
            return bytes_written + file.write(
                compressor.compress(_RECORD_END) + compressor.flush()
            )
    raise ValueError(
        f"the chunks of record {current_id} are incomplete or out of order"
    )


def _read_record_chunks(
    file: BinaryIO, archive: str, chunk_bytes: int
) -> Iterator[dict]:
    header = (
        _read_header_block(file, MAX_HEAD_BYTES).decode(errors="replace").rstrip("\r\n")
        + "\r\n"
    )
    fields = _parse_header_fields(header)
    content_length = int(fields["content-length"])
    if content_length < 0:
        raise ValueError("a record has a negative length")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header_block(file, min(content_length, MAX_HEAD_BYTES))
        if is_http
        else b""
    )
    payload_length = content_length - len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_length, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_length)
        data = file.read(stop - start)
        if (
            len(data) < stop - start
            or stop == payload_length
            and file.read(4) != _RECORD_END
        ):
            raise EOFError("a record does not end where its length says")
        digest.update(data)
        yield {
            "archive": archive,
            "record_id": fields["warc-record-id"],
            "chunk_no": chunk_no,
            "header": header,
            "http_head": http_head,
            "data": data,
            "is_last": stop == payload_length,
            "payload_bytes": stop,
            "payload_digest": base64.b32encode(digest.digest()).decode(),
        }


def _read_header_block(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    lines = []
    while line := file.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header_fields(header: str) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall("\n" + header)
    }


def _archive_uri(spark: SparkSession) -> Column:
    archive = F.col("archive")
    prefix = (
        F.when(archive.rlike(r"^[\w+.-]+:/"), "")
        .when(archive.startswith("/"), qualify_path(spark, "/").removesuffix("/"))
        .otherwise(qualify_path(spark, ".").removesuffix("/") + "/")
    )
    return F.concat(prefix, archive).alias("archive")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
