"""Web archives stored as seekable Zstandard bundles of WARC records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``. Records are grouped into
independent frames, which compress nearly as well as a whole file, and the index maps each record id
to its bundle, its frame and its offset within the frame. Fetching one record reads the bundle's
seek table and one frame.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    sha2,
    sort_array,
    when,
)

from mealdesk.llm.batches import Batches, flatten_bytes, map_batches, text_slices
from mealdesk.llm.seekable import SeekableReader, SeekableWriter
from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.warc_records import build_warc_records, parse_records
from mealdesk.operators.joins import lookup
from mealdesk.session import get_shuffle_partitions
from mealdesk.sources.files import SharedPath
from mealdesk.sources.workspace import materialize, new_scratch_path

_INDEX_SCHEMA = "record_id string, page_id long, frame long, offset long, length long, bundle string"
_FRAMES_PER_READ = 4

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


@dataclass(frozen=True)
class BundleLayout:
    """Target frame size (uncompressed), target bundle size (compressed) and compression level."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    compression_level: int = 3


class WarcArchive:
    """A WARC archive on storage that executors can write to via pyarrow: a mount, HDFS or S3."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index_path = f"{folder}/index"
        self._bundles = SharedPath(spark, f"{folder}/bundles")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        layout: BundleLayout = BundleLayout(),
    ) -> None:
        """Write a new archive with one record per (``page_id``, ``url``, ``html``) row.

        Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id omits
        the Page-ID header. Duplicate rows produce identical records, and records never span frames.
        Empty input produces an empty archive. Other columns are ignored.

        The index is committed last and determines which bundles belong to the archive. Bundles are
        renamed to their content hash only once complete, so failed or retried tasks are safe.
        """
        records = build_warc_records(pages, captured_at or datetime.now(UTC))
        self._bundles.make_folder()
        write_bundles = partial(_write_bundles, uri=self._bundles.uri(), layout=layout)
        map_batches(records, write_bundles, _INDEX_SCHEMA).write.parquet(
            self._index_path
        )

    def index(self) -> DataFrame:
        """Return each record's ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read records as parsed by ``parse_records``, optionally filtered to ``record_ids``."""
        index = self.index()
        if record_ids is not None:
            index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
        # Index rows are small but costly to process, so repartition to prevent AQE coalescing.
        read_requests = (
            index.withColumn("read", floor(col("frame") / _FRAMES_PER_READ))
            .repartition(get_shuffle_partitions(self._spark), "bundle", "read")
            .groupBy("bundle", "read")
            .agg(
                sort_array(collect_list(array("frame", "offset", "length"))).alias(
                    "places"
                )
            )
        )
        fetch = partial(_fetch_records, uri=self._bundles.uri())
        return parse_records(map_batches(read_requests, fetch, "record binary"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_bundles(batches: Batches, uri: str, layout: BundleLayout) -> Batches:
    frames = (
        batch[part]
        for batch in batches
        for part in text_slices(batch["record"], layout.frame_bytes)
    )
    for first_frame in frames:
        yield from _write_bundle(chain([first_frame], frames), uri, layout)


def _write_bundle(
    frames: Iterator[pa.RecordBatch], uri: str, layout: BundleLayout
) -> Batches:
    """Write frames until the bundle reaches its target size, then yield their index entries."""
    fs, folder = _resolve_filesystem(uri)
    temp_path = f"{folder}/.{uuid4().hex}"
    content_hash = sha256()
    index_entries = []
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, layout.compression_level)
        for records in frames:
            data, offsets = flatten_bytes(records["record"])
            content_hash.update(data)
            content_hash.update(offsets)
            # take() copies the id columns, so the index doesn't keep whole batches in memory.
            ids = records.select(["record_id", "page_id"]).take(np.arange(len(records)))
            frame_indices = np.full(len(records), writer.write_frame(data.tobytes()))
            index_entries.append(
                [*ids.columns, frame_indices, offsets[:-1], np.diff(offsets)]
            )
            if stream.tell() >= layout.bundle_bytes:
                break
        writer.write_seek_table()
    bundle_name = f"{content_hash.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{folder}/{bundle_name}")
    columns = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
    for entry in index_entries:
        yield pa.record_batch([*entry, pa.repeat(bundle_name, len(entry[0]))], columns)


def _fetch_records(batches: Batches, uri: str) -> Batches:
    fs, folder = _resolve_filesystem(uri)
    for batch in batches:
        for bundle_name, locations in zip(batch["bundle"], batch["places"]):
            with fs.open_input_file(f"{folder}/{bundle_name}") as file:
                reader = SeekableReader(file)
                for frame_index, entries in groupby(locations.as_py(), itemgetter(0)):
                    data = reader.read_frame(frame_index)
                    records = [
                        data[offset : offset + length] for _, offset, length in entries
                    ]
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def compute_payload_digests(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-256, resolving revisits to their originals."""
    digests = records.select(
        "page_id",
        "record_type",
        coalesce("original_id", "record_id").alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    digests = materialize(digests, "records")
    responses = (
        digests.filter("record_type = 'response'")
        .selectExpr(
            "response_id",
            "payload_bytes",
            "payload_digest",
            "page_id AS response_page_id",
        )
        .distinct()
    )
    references = digests.select("page_id", "record_type", "response_id")
    return lookup(references, responses, ["response_id"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response_page_id")).alias(
            "refers_to"
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and report record types, payload sizes and digests."""
    archive = WarcArchive(spark, destination or new_scratch_path(spark, "warc"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    return compute_payload_digests(archive.read())
