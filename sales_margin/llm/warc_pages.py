"""Convert web pages to and from WARC records, deduplicating payloads with revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.llm.rows import text_or_empty
from sales_margin.llm.salting import join_salted
from sales_margin.llm.warc_files import CHUNK_BYTES, header_field
from sales_margin.sources.scratch import store

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to a WARC record, chunked for writing.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among duplicate payloads of at
    least ``min_revisit_bytes``, the page with the smallest ID (nulls last) becomes the response
    record and the rest become revisit records. Rows tied for the smallest ID are all responses,
    and rows identical in all three columns share a record ID. A missing URL is written as
    ``about:blank``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        _target_uri().alias("uri"),
        payload.alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.length("payload")})
    sort_key = F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "uri")
    duplicate_digests = store(
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first.page_id")
    )
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    records = join_salted(
        hashed_pages, duplicate_digests, "digest", "page_id"
    ).withColumns(
        {
            "revisits": is_revisit,
            "record_id": _record_id("page_id", "uri"),
            "http_head": http_head.cast("binary"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    last_chunk_no = F.greatest(F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0))
    chunk_start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return (
        records.withColumn("header", _build_warc_header(captured_at))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .select(
            "record_id",
            "chunk_no",
            "header",
            "http_head",
            F.substring("payload", chunk_start, chunk_bytes).alias("data"),
            (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        )
    )


def extract_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in chunks read from an archive.

    ``payload_bytes`` and ``payload_digest`` describe the payload actually read. For a revisit, they
    come from the referenced response, whose page ID is ``refers_to``, and are null if that response
    is not in ``chunks``. ``intact`` indicates whether the digest matches the declared digest.
    """
    records = store(
        chunks.filter("is_last").select(
            header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest").alias("declared"),
            header_field("WARC-Refers-To").alias("original"),
            "record_id",
        )
    )
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = store(
        responses.select(
            F.col("record_id").alias("original"),
            F.col("page_id").alias("refers_to"),
            *payload_cols,
        )
        .distinct()
        .join(
            revisits.groupBy("original").agg(F.count("*").alias("copies")), "original"
        )
    )
    resolved = join_salted(
        revisits.drop(*payload_cols), originals, "original", "record_id"
    )
    intact = F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        "record_id",
        intact.alias("intact"),
    )


def _target_uri() -> Column:
    """Return the URL, percent-encoding whitespace that would terminate or pad a header line."""
    uri = F.coalesce(F.nullif(text_or_empty("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response in any output file."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest", uri_col)
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, r"<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_warc_header(captured_at: datetime) -> Column:
    date = F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("revisits")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first.page_id", "first.uri")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + F.length("payload").cast("bigint"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _hex_to_base32(hex_digest: str) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten hex digits at a time."""
    parts = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
