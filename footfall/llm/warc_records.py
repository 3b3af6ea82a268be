"""Convert web pages to and from WARC 1.1 records using column expressions and joins."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import broadcast_if_small, lookup
from footfall.operators.ranking import first_row_per_key
from footfall.sources.scratch import materialize

_LINE_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_NO_URL = "about:blank"
_FIRST_PAGE_ROW_BYTES = 96

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_RADIX_DIGITS = (string.digits + string.ascii_uppercase)[:32]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of a binary column in uppercase Base32."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _RADIX_DIGITS, _BASE32_DIGITS)


def page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Serialise each ``(page_id, url, html)`` row as a binary WARC ``record``.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls last) becomes a
    response record and the rest become revisit records. Rows tied for that ID are all responses.
    Rows with the same ID and payload are duplicates of one record and share a ``WARC-Record-ID``.

    Null URLs are written as ``about:blank``, and whitespace in URLs is percent-encoded. Other
    columns are ignored.

    Only digests are aggregated. Pages are shuffled only if the table of duplicate digests is too
    large to broadcast.
    """
    payload = F.col("payload")
    meets_min_size = F.length("payload") >= min_revisit_bytes
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("content", F.sha2(payload, 256))
    duplicates = materialize(
        pages.where(meets_min_size)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates = broadcast_if_small(
        duplicates, duplicates.count(), _FIRST_PAGE_ROW_BYTES
    )

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    http_header = F.concat(F.lit(_HTTP_HEADER), F.length(payload), F.lit(2 * _LINE_END))
    body = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    record = F.concat(headers.cast("binary"), body, F.lit(2 * _LINE_END.encode()))
    return lookup(pages, duplicates, ["content"], "left").select(record.alias("record"))


def record_pages(records: DataFrame) -> DataFrame:
    """Parse responses and revisits from ``(header, payload)`` rows. Revisit payloads are empty."""
    pages = records.select(
        _header_field("Page-ID").try_cast("long").alias("page_id"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Type").alias("record_type"),
        _header_field("WARC-Record-ID").alias("record_id"),
        _header_field("WARC-Refers-To").alias("revisited_id"),
        "payload",
    )
    return pages.where(F.col("record_type").isin("response", "revisit"))


def resolve_revisits(pages: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page's ID as ``refers_to``.

    These values are null if the response is missing. ``pages`` is scanned twice.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = pages.where(~is_revisit).select(
        F.col("record_id").alias("response_id"),
        F.struct("page_id", *columns).alias("response"),
    )
    # Responses use their own ID as the join key to avoid skew on null keys.
    joined = lookup(
        pages.withColumn("response_id", F.coalesce("revisited_id", "record_id")),
        first_row_per_key(responses, "response_id", F.lit(0)),
        ["response_id"],
        "left",
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col("response")[name]) for name in columns
    }
    return joined.withColumns(
        {name: value.otherwise(F.col(name)) for name, value in resolved_cols.items()}
        | {"refers_to": F.when(is_revisit, F.col("response.page_id"))}
    ).drop("response_id", "response")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID that is stable across task retries and derivable by revisits."""
    digest = F.md5(F.concat_ws(" ", "content", F.col(page_id_col).cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit(_NO_URL))
    for character in string.whitespace:
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _header_field(name: str) -> Column:
    return F.get(
        F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )
