"""Tests for the WARC on-disk format, lossless round trips and corrupt files. All pages are synthetic."""

import base64
import gzip
import hashlib
import os
import tracemalloc
import zlib
from datetime import datetime, timezone
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sales_margin.llm import warc_files
from sales_margin.llm.queries import warc_round_trip
from sales_margin.llm.warc_files import (
    regroup_record_chunks,
    read_archives,
    write_archives,
)
from sales_margin.llm.warc_pages import extract_archived_pages, pages_to_chunks
from tests.helpers import to_sorted_tuples
from tests.llm import corpora

CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
NESTED_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\n取付\x00\r\n\r\n"
PAGES = [
    (7, "http://a.example/7", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/a b\r\nPage-ID: 99", NESTED_RECORD),
    (8, "http://a.example/long", corpora.LONG_TEXT),
    (9, "http://a.example/twice", "twice"),
    (9, "http://a.example/twice", "twice"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return corpora.with_clashing_columns(df)


def make_manifest_df(spark, *paths):
    return spark.createDataFrame([(str(path),) for path in paths], "archive string")


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    chunks_df = pages_to_chunks(
        make_pages_df(spark, PAGES), CAPTURED_AT, chunk_bytes=7001
    )
    return write_archives(
        chunks_df, f"file:{tmp_path_factory.mktemp('warc')}", archive_bytes=600
    )


def test_pages_round_trip_and_revisit_records_refer_to_smallest_id(manifest):
    result = extract_archived_pages(
        read_archives(manifest, chunk_bytes=50_000)
    ).toArrow()
    revisit_targets = {7: 3, None: 3, 5: 4}
    record_types = ("response", "revisit")
    expected = [
        (
            page_id,
            len(body),
            digest(body),
            record_types[page_id in revisit_targets],
            revisit_targets.get(page_id),
        )
        for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 0)
        for body in [(html or "").encode()]
    ]
    assert to_sorted_tuples(result, *result.column_names[:5]) == expected
    assert all(result["intact"].to_pylist())


def test_each_record_is_a_gzip_member_in_standard_warc_format(manifest):
    manifest_rows, records = manifest.collect(), []
    for archive, _, size in manifest_rows:
        remaining = Path(archive.removeprefix("file:")).read_bytes()
        assert len(remaining) == size
        while remaining:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(manifest_rows) > 2 and len(records) == sum(
        row.records for row in manifest_rows
    ) == len(PAGES)
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-03-01T12:00:00Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        else:
            assert (
                payload == b"" and "identical-payload-digest" in fields["WARC-Profile"]
            )


def test_chunks_include_cumulative_payload_digest(manifest):
    chunks_df = read_archives(manifest, 4096).filter(F.col("header").contains("/long"))
    payload = b""
    columns = ("chunk_no", "data", "payload_bytes", "payload_digest", "is_last")
    for index, (chunk_no, data, size, running_digest, is_last) in enumerate(
        to_sorted_tuples(chunks_df, *columns)
    ):
        payload += data
        assert (chunk_no, size, running_digest) == (
            index,
            len(payload),
            digest(payload),
        )
        assert len(data) <= 4096 and is_last == (len(payload) == len(corpora.LONG_TEXT))
    assert payload == corpora.LONG_TEXT.encode()


def test_rearchiving_accepts_shuffled_chunks_and_rejects_incomplete_records(
    manifest, folder
):
    def read_payloads(manifest_df):
        rows = to_sorted_tuples(
            read_archives(manifest_df), "record_id", "header", "data"
        )
        return [row for row, _ in groupby(rows)]

    shuffled_df = read_archives(manifest, 5000).repartition(3, "chunk_no")
    copy_manifest_df = write_archives(
        regroup_record_chunks(shuffled_df), f"{folder}/copy"
    )
    assert read_payloads(copy_manifest_df) == read_payloads(manifest)
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_archives(
            regroup_record_chunks(shuffled_df.filter("chunk_no != 2")),
            f"{folder}/broken",
        )


def test_tasks_receive_fully_qualified_paths(spark, folder):
    chunks_df = pages_to_chunks(make_pages_df(spark, PAGES[:1]), CAPTURED_AT)
    [(archive, _, _)] = write_archives(chunks_df, os.path.relpath(folder)).collect()
    assert archive.startswith(f"file:{folder}/")
    path = archive.removeprefix("file:")
    manifest_rows = [(archive,), (path,), (os.path.relpath(path),), (None,)]
    rows = to_sorted_tuples(
        read_archives(spark.createDataFrame(manifest_rows, "archive string")), "archive"
    )
    assert len(rows) == 3 and all(uri.startswith("file:/") for uri, in rows)


def make_record_header(content_length):
    return (
        b"WARC/1.0\r\nwarc-record-id: <urn:x:1>\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )


def test_reads_uncompressed_and_empty_files_and_names_truncated_file_in_error(
    spark, tmp_path
):
    record = make_record_header(5) + b"hello\r\n\r\n"
    for name, content in {
        "plain.warc": record,
        "empty.warc": b"",
        "cut.warc": record[:-6],
    }.items():
        (tmp_path / name).write_bytes(content)
    valid_manifest_df = make_manifest_df(
        spark, tmp_path / "plain.warc", tmp_path / "empty.warc"
    )
    assert to_sorted_tuples(read_archives(valid_manifest_df), "record_id", "data") == [
        ("<urn:x:1>", b"hello")
    ]
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_archives(make_manifest_df(spark, tmp_path / "cut.warc")).collect()


def test_large_record_is_read_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.warc.gz", "wb", 1) as file:
        file.writelines(
            [make_record_header(64 << 20), *[bytes(1 << 20)] * 64, b"\r\n\r\n"]
        )
    tracemalloc.start()
    num_chunks = sum(
        1
        for _ in warc_files.read_archive_chunks(str(tmp_path / "huge.warc.gz"), 1 << 20)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_chunks == 64 and peak_bytes < 16 << 20


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    chunks_df = pages_to_chunks(
        make_pages_df(spark, PAGES[:5]), CAPTURED_AT, min_revisit_bytes=1
    )
    rows = chunks_df.select(
        *map(warc_files.header_field, ("Page-ID", "WARC-Type"))
    ).collect()
    assert {page_id for page_id, record_type in rows if record_type == "revisit"} == {
        "7",
        None,
    }


def test_empty_input_produces_no_archives(spark, folder):
    manifest = write_archives(
        pages_to_chunks(make_pages_df(spark, []), CAPTURED_AT), folder
    )
    assert (
        manifest.collect()
        == extract_archived_pages(read_archives(manifest)).collect()
        == []
    )


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    pages = corpora.read_sample_rows(sample_dir, "pages", "page_id", "html")
    rows = to_sorted_tuples(
        warc_round_trip(spark, sample_dir), "page_id", "payload_bytes", "payload_digest"
    )
    assert rows == sorted(
        (page_id, len(html.encode()), digest(html.encode())) for page_id, html in pages
    )
