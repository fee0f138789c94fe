"""Tests that WARC archives round-trip exactly, via the index and with standard Zstandard tools."""

import hashlib
import io
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
import zstandard

from mealdesk.llm.seekable import SeekableReader
from mealdesk.llm.warc import (
    ARCHIVED_PAGES_SQL,
    BundleLayout,
    WarcArchive,
    archived_pages,
    compute_payload_digests,
)
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, to_sorted_tuples, make_prose, table

PAGES = "page_id long, url string, html string"

# A synthetic page body that looks like a WARC record header.
FAKE_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 7\r\nWARC-Refers-To: <x>\r\n\r\n"
BODIES = [
    *EDGE_CASE_TEXTS,
    FAKE_WARC_HEADER,
    make_prose(0, 20_000),
    *(make_prose(n, 150) for n in range(1, 40)),
]
BODIES += ["é" * 50] * 3 + ["x" * 99] * 3 + [None, ""] + [make_prose(1, 150)] * 20
ROWS = [(100 - n, f"http://example.com/{n}", body) for n, body in enumerate(BODIES)]
ROWS += [
    (500, None, "no address"),
    (501, "http://example.com/a\r\nPage-ID: 9", "line break"),
]
EDGE_CASE_ROWS = ROWS + [
    ROWS[20],
    ROWS[-5],
    (None, "http://example.org", make_prose(2, 150)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    layout = BundleLayout(frame_bytes=4_000, bundle_bytes=3_000)
    pages = table(spark, EDGE_CASE_ROWS, PAGES)
    WarcArchive(spark, str(folder)).write(
        pages, datetime(2024, 3, 30, tzinfo=UTC), layout
    )
    return folder


def test_all_payloads_round_trip(spark, folder):
    expected = []
    for page_id, _, html in EDGE_CASE_ROWS:
        payload = (html or "").encode()
        original_id = min(
            i for i, _, body in EDGE_CASE_ROWS if body == html and i is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    digests = compute_payload_digests(WarcArchive(spark, str(folder)).read())
    assert to_sorted_tuples(digests.collect()) == to_sorted_tuples(expected)


def test_bundles_are_plain_zstandard_streams_of_warc_records(folder):
    bundles = list(folder.glob("bundles/*"))
    record_count = 0
    assert len(bundles) > 4
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), 2**16, True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().strip().split(": ", 1) for line in lines)
            _, _, payload = stream.read(int(headers["Content-Length"])).partition(
                b"\r\n\r\n"
            )
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert headers["WARC-Date"] == "2024-03-30T00:00:00Z"
            if headers["WARC-Type"] == "response":
                digest = hashlib.sha256(payload).hexdigest()
                assert headers["WARC-Payload-Digest"] == f"sha256:{digest}"
            else:
                assert not payload and headers["WARC-Refers-To"].startswith(
                    "<urn:uuid:"
                )
            record_count += 1
    assert record_count == len(EDGE_CASE_ROWS)


def test_reads_single_record_from_its_frame(spark, folder):
    archive = WarcArchive(spark, str(folder))
    filtered_index = archive.index().filter("page_id = 501")
    (record,) = archive.read(filtered_index).collect()
    assert (record.url, record.payload) == (
        "http://example.com/a%0D%0APage-ID: 9",
        b"line break",
    )

    for entry in archive.index().filter("frame > 0 AND offset > 0").take(3):
        with pa.OSFile(str(folder / "bundles" / entry.bundle)) as file:
            frame = SeekableReader(file).read_frame(entry.frame)
        assert (
            entry.record_id.encode()
            in frame[entry.offset :][: entry.length].splitlines()[2]
        )


@pytest.mark.parametrize("kept", [0, -1])
def test_rejects_truncated_bundle(folder, kept):
    data = next(folder.glob("bundles/*")).read_bytes()[:kept]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data))


@pytest.mark.parametrize("rows", [ROWS, []])
def test_archived_pages_match_reference_sql(spark, tmp_path, rows):
    table(spark, rows, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_table(archived_pages(spark, str(tmp_path)).toArrow(), expected)
