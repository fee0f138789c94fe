"""Serialize and parse WARC 1.1 records using column expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from mealdesk.llm.columns import text_or_empty
from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import materialize

# Below this size, replacing a payload with a reference to another record saves no space.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build a ``record_id`` and binary ``record`` for each (``page_id``, ``url``, ``html``) row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record, and the rest become revisit records that reference it. Null ids sort last,
    and ties are broken by URL.
    """
    payload = text_or_empty("html").cast("binary")
    escaped_url = regexp_replace(regexp_replace("url", r"\r", "%0D"), r"\n", "%0A")
    capture = struct(
        col("page_id").isNull().alias("is_unnumbered"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(escaped_url, lit("about:blank")).alias("uri"),
        sha2(payload, 256).alias("digest"),
    )
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    revisits = _find_revisits(captures.filter(length("payload") >= min_revisit_bytes))
    return lookup(captures, revisits, ["capture"]).select(
        _record_id(col("capture")).alias("record_id"),
        "capture.page_id",
        _serialize_record(captured_at).alias("record"),
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each duplicate ``capture`` to its ``original`` by digest, without shuffling payloads."""
    digests = materialize(captures.select("capture", "capture.digest"), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(digests, originals, ["digest"], "inner").filter(
        "capture != original"
    )
    return materialize(duplicates.select("capture", "original").distinct(), "revisits")


def _record_id(capture: Column) -> Column:
    """Return a name-based UUID, so record ids are deterministic across task retries."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(to_json(capture)), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(captured_at: datetime) -> Column:
    capture = col("capture")
    original = col("original")
    is_revisit = original.isNotNull()
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = format_string(_HTTP_HEADER_TEMPLATE + _BLANK_LINE, length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": capture["uri"],
        "WARC-Payload-Digest": concat(lit("sha256:"), capture["digest"]),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": capture["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE), http_header
    )
    return concat(headers.cast("binary"), body, lit(_BLANK_LINE.encode()))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns. Revisits have an ``original_id`` but no ``payload``."""
    headers = substring_index(col("record").cast("string"), _BLANK_LINE, 2)

    def get_header(name: str) -> Column:
        return nullif(regexp_extract("heads", rf"\r\n{name}: ([^\r]*)", 1), lit(""))

    header_bytes = octet_length("heads") + len(_BLANK_LINE)
    payload_bytes = length("record") - header_bytes - len(_BLANK_LINE)
    payload = substring("record", header_bytes + 1, payload_bytes)
    return records.select("record", headers.alias("heads")).select(
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("Page-ID").cast("long").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Refers-To").alias("original_id"),
        when(get_header("WARC-Type") == "response", payload).alias("payload"),
    )
