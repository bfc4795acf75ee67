"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

Records in the same frame are compressed together, and an index provides random access to each one::

    archive/bundles/<digest>.warc.zst   frames of complete records, followed by the seek table
    archive/index/                      Parquet: maps record id to bundle, frame and in-frame offset
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from wordloom.llm.batches import Batches, split_by_bytes
from wordloom.llm.files import SharedFolder
from wordloom.llm.groups import skew_join_groups
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.llm.seekable import SeekableReader, SeekableWriter
from wordloom.plans.lineage import scratch_tables, store
from wordloom.plans.parallelism import get_default_task_count

UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
# RFC 3986 reserved characters, plus "%" to avoid double-encoding existing escapes.
_URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


class Archive:
    """Reader for an archive created by ``write_archive``."""

    def __init__(self, spark: SparkSession, path: str):
        self.index = spark.read.parquet(f"{path}/index")
        self._folder = SharedFolder(spark, f"{path}/bundles")

    def records(self) -> DataFrame:
        """Read ``(record_id, page_id, url, record_type, refers_to, payload)`` from all bundles.

        Revisit records have a null payload; ``refers_to`` is the id of the record that stores it.
        """
        folder = self._folder

        def scan_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                with folder.open(row["bundle"]) as file:
                    reader = SeekableReader(file)
                    for frame in map(reader.frame, range(reader.n_frames)):
                        yield pa.RecordBatch.from_pylist(
                            list(parse_records(frame)), _RECORDS_SCHEMA
                        )

        bundles = self.index.select("bundle").distinct()
        repartitioned = bundles.repartition(
            get_default_task_count(bundles.sparkSession)
        )
        return repartitioned.mapInArrow(
            scan_bundles, from_arrow_schema(_RECORDS_SCHEMA)
        )

    def fetch(self, keys: DataFrame, by: str = "record_id") -> DataFrame:
        """Look up records by the ``record_id`` or ``page_id`` in ``keys``, using random access."""
        folder = self._folder

        def seek_records(batches: Batches) -> Iterator[pa.RecordBatch]:
            for bundle, bundle_entries in groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with folder.open(bundle) as file:
                    reader = SeekableReader(file)
                    for frame_index, entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        records = [
                            next(parse_records(frame, entry["offset"]))
                            for entry in entries
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

        locations = self.index.join(keys.select(by), by, "left_semi").repartition(
            "bundle"
        )
        ordered = locations["bundle", "frame", "offset"].sortWithinPartitions(
            "bundle", "frame"
        )
        return ordered.mapInArrow(seek_records, from_arrow_schema(_RECORDS_SCHEMA))

    def payload_report(self) -> DataFrame:
        """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per record.

        Size and SHA-256 are computed from the stored payload. A revisit record inherits both from
        the response it references, and reports that response's page id as ``refers_to``.
        """
        summary = self.records().select(
            "page_id",
            "record_type",
            coalesce("refers_to", "record_id").alias("holder"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
        records = store(summary, "warc-records")
        groups = records.groupBy("holder").agg(
            count("*").alias("size"),
            F.max("payload_bytes").alias("payload_bytes"),
            F.max("payload_digest").alias("payload_digest"),
            F.max(when(col("record_type") == "response", col("page_id"))).alias(
                "response"
            ),
        )
        joined = skew_join_groups(
            records.select("page_id", "record_type", "holder"), groups, "holder"
        )
        refers_to = when(col("record_type") == "revisit", col("response")).alias(
            "refers_to"
        )
        return joined.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
) -> Archive:
    """Write one WARC record per row of ``pages(page_id, url, html)`` to a new ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id becomes the
    response record and its duplicates become revisit records. Null html becomes an empty payload,
    a null url becomes ``UNKNOWN_URL``, and invalid URL characters are percent-encoded. Pages are
    never split across frames. Empty input produces an empty archive. Null and duplicate ids are
    handled as in ``deduplicate_by_id``; other columns are ignored.
    """
    spark = pages.sparkSession
    folder = SharedFolder(spark, f"{path}/bundles")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def flush_bundle(writer: SeekableWriter, entries: list[tuple]) -> pa.RecordBatch:
        bundle = folder.put(writer.finish(), ".warc.zst")
        return pa.record_batch(
            [*map(list, zip(*entries)), [bundle] * len(entries)], _INDEX_SCHEMA
        )

    def write_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
        writer, entries = SeekableWriter(frame_bytes), []
        for page in _iter_rows(split_by_bytes(batches, "payload")):
            record_id, record = _build_record(date=date, **page)
            entries.append((record_id, page["page_id"], *writer.add(record)))
            if writer.n_bytes >= bundle_bytes:
                yield flush_bundle(writer, entries)
                writer, entries = SeekableWriter(frame_bytes), []
        if entries:
            yield flush_bundle(writer, entries)

    payloads = select_deduplicated_texts(
        pages, "url", id_column="page_id", content="html"
    ).select(
        "page_id",
        col("url").cast("binary"),
        col("html").cast("binary").alias("payload"),
    )
    with scratch_tables(spark, "warc-digests") as stage:
        candidates = payloads.where(octet_length("payload") >= min_revisit_bytes)
        digests = stage(
            candidates.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
        )
        groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("size")
        )
        duplicates = skew_join_groups(
            digests, stage(groups.where("size > 1")), "digest"
        )
        revisits = stage(
            duplicates.where("page_id != original").select("page_id", "original")
        )
        joined = payloads.join(revisits, "page_id", "left")
        joined.mapInArrow(
            write_bundles, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{path}/index")
    return Archive(spark, path)


def _build_record(
    page_id: int, url: bytes | None, payload: bytes, original: int | None, date: str
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or a revisit of page ``original`` if set."""
    digest = hashlib.sha256(payload).hexdigest()

    def make_record_id(page: int) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page}/{digest}").urn

    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (payload if original is None else b"")
    )
    record_id = make_record_id(page_id)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, _URL_SAFE_CHARS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{make_record_id(original)}>",
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return record_id, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(frame: bytes, offset: int = 0) -> Iterator[dict]:
    """Parse the WARC records in a decompressed frame, starting at ``offset``."""
    while offset < len(frame):
        header_end = frame.index(_BLANK_LINE, offset)
        version, *lines = frame[offset:header_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields["Content-Length"])
        if not version.startswith("WARC/") or not frame.startswith(_BLANK_LINE, end):
            raise ValueError(f"no whole WARC record at offset {offset}")
        is_revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": int(fields["WARC-Page-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
            "payload": (
                None if is_revisit else frame[start:end].partition(_BLANK_LINE)[2]
            ),
        }
        offset = end + len(_BLANK_LINE)


def _iter_rows(batches: Batches) -> Iterable[dict]:
    return (row for batch in batches for row in batch.to_pylist())
