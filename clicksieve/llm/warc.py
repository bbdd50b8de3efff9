"""Write web pages to indexed WARC archives and read selected records back.

The index stores the file, offset, length, URL and digest of every record. Readers filter the
index and fetch only the selected byte ranges, sorted and coalesced into a few large reads.

The index also serves as the commit manifest. Each task attempt writes uniquely named files, and
only files from successful attempts are indexed, so a lost executor can leave an orphaned file but
never a duplicate or missing record. Executors access the folder through pyarrow, which supports
local, HDFS, S3, GCS and Azure URIs.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicksieve.folders import Folder, resolve_executor_filesystem
from clicksieve.llm import warc_format
from clicksieve.llm.blocks import to_record_batches, iter_rows
from clicksieve.operators.skew import join_back
from clicksieve.session import materialize, write_parquet

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Placeholder target URI for pages with a null URL.
_NO_URL = "about:invalid"


@dataclass(frozen=True)
class RangeReadSettings:
    """Tuning options for coalescing byte ranges. They do not affect the records returned."""

    # Reading through a gap up to this size is cheaper than issuing another request.
    max_gap: int = 64 << 10
    max_read: int = 8 << 20
    bytes_per_task: int = 64 << 20


@dataclass(frozen=True)
class Archive:
    """A folder with `.warc.gz` files in `records` and their Parquet index in `index`."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 1000,
        max_file_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row. The archive must not already exist.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the page with the highest id is written as a response
        and the others as revisits of it. Duplicate rows produce duplicate records. A page with a
        null id is always a response. Empty input produces an empty index and no WARC files.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        pages = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.length(payload).alias("payload_bytes"),
            F.sha1(payload).alias("payload_digest"),
        )
        revisits_df = _find_revisits(pages, min_revisit_bytes)
        records_df = pages.join(revisits_df, ["page_id", "payload_digest"], "left")
        write_files = partial(
            _write_files,
            folder=self._records().create().uri(),
            date=(captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ"),
            max_file_bytes=max_file_bytes,
        )
        write_parquet(
            records_df.mapInArrow(write_files, from_arrow_schema(_INDEX_SCHEMA)),
            self._index(),
        )

    def index(self) -> DataFrame:
        """Return the index, with one row per record. Filter or join it to select what to read."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index()
        )

    def read_records(
        self, selected_df: DataFrame, reads: RangeReadSettings = RangeReadSettings()
    ) -> DataFrame:
        """Read the records for the selected index rows as stored. Raises on corrupt records.

        A revisit has a null `payload` and references its response in `refers_to_record`. `url` is
        the record's target URI, with whitespace and control characters percent-encoded.
        """
        ranges_df = selected_df.select("file", "offset", "length")
        (total_bytes,) = ranges_df.agg(F.sum("length")).first()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil((total_bytes or 0) / reads.bytes_per_task)
        )
        partitioned_df = ranges_df.repartitionByRange(num_partitions, "file", "offset")
        read_ranges = partial(_read_ranges, folder=self._records().uri(), reads=reads)
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(
        self, selected_df: DataFrame, reads: RangeReadSettings = RangeReadSettings()
    ) -> DataFrame:
        """Read `page_id`, `url`, `record_type`, `refers_to` and full `payload` of selected records.

        A revisit resolves to the payload of its response, whose page id is in `refers_to`. That
        response does not need to be selected, and is fetched once for all of its revisits.
        """
        is_revisit = F.col("record_type") == "revisit"
        responses_df = self.read_records(selected_df.where(~is_revisit), reads)
        revisits_df = materialize(
            self.read_records(selected_df.where(is_revisit), reads), "revisits"
        )
        ref_counts_df = revisits_df.groupBy(
            F.col("refers_to_record").alias("record_id")
        ).count()
        ranges_df = (
            self.index().join(ref_counts_df, "record_id").dropDuplicates(["record_id"])
        )
        ranges_df = materialize(ranges_df, "original-places")
        originals_df = materialize(
            self.read_records(ranges_df, reads)
            .join(ranges_df.select("record_id", "count"), "record_id")
            .selectExpr(
                "record_id AS original", "page_id AS refers_to", "payload", "count"
            ),
            "originals",
        )
        revisits_df = revisits_df.drop("payload").withColumnRenamed(
            "refers_to_record", "original"
        )
        resolved_df = join_back(
            revisits_df, originals_df, ["original"], "count", "left"
        )
        pages = responses_df.unionByName(resolved_df, allowMissingColumns=True)
        return pages.select("page_id", "url", "record_type", "refers_to", "payload")

    def _records(self) -> Folder:
        return Folder(self.spark, self.path) / "records"

    def _index(self) -> str:
        return (Folder(self.spark, self.path) / "index").path


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit page to its `original`, shuffling digests and ids rather than payloads."""
    dedup_keys = ["payload_digest", "payload_bytes"]
    candidates_df = materialize(
        pages.where(f"payload_bytes >= {min_bytes} AND page_id IS NOT NULL").drop(
            "payload"
        ),
        "payload-digests",
    )
    duplicates_df = (
        candidates_df.groupBy(*dedup_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    revisits_df = join_back(candidates_df, duplicates_df, dedup_keys, "pages").where(
        "page_id != original.page_id"
    )
    revisits_df = revisits_df.select("page_id", "payload_digest", "original").distinct()
    return materialize(revisits_df, "revisits")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def write_records(pages: Iterator[dict]) -> Iterator[dict]:
        fs, root = resolve_executor_filesystem(folder)
        for first_page in pages:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{root}/{filename}", None, buffer_size=1 << 20
            ) as out:
                out.write(_build_warcinfo(filename, date))
                for page in chain([first_page], pages):
                    entry, record = _build_record(page, date)
                    yield {
                        "file": filename,
                        "offset": out.tell(),
                        "length": len(record),
                        **entry,
                    }
                    out.write(record)
                    if out.tell() >= max_file_bytes:
                        break

    return to_record_batches(write_records(iter_rows(batches)), _INDEX_SCHEMA)


def _build_warcinfo(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.pack(
        headers, b"software: clicksieve\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's index entry (without file, offset and length) and its compressed record."""
    original = page["original"]
    digest = page["payload_digest"]
    entry = {
        "url": page["url"],
        "payload_digest": digest,
        "record_id": _record_id(page, digest),
        "record_type": "revisit" if original else "response",
        "page_id": page["page_id"],
    }
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    block = warc_format.build_http_header(page["payload_bytes"])
    if not original:
        return entry, warc_format.pack(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return entry, warc_format.pack(headers | revisit_headers, block)


def _target_uri(page: dict) -> str:
    return (
        _NO_URL if page["url"] is None else warc_format.encode_header_uri(page["url"])
    )


def _record_id(page: dict, digest: str) -> str:
    """Derive a deterministic record id from the page so that other tasks can reference it."""
    page_hash = hashlib.sha1(
        repr((page["page_id"], page["url"], digest)).encode()
    ).digest()
    return f"<{uuid.UUID(bytes=page_hash[:16], version=5).urn}>"


def coalesce_ranges(
    byte_ranges: Iterable[dict], reads: RangeReadSettings
) -> Iterator[list[dict]]:
    """Group nearby byte ranges into single reads. Input must be sorted by file and offset."""
    group: list[dict] = []
    for byte_range in byte_ranges:
        if group and (
            byte_range["file"] != group[0]["file"]
            or byte_range["offset"] - _end(group[-1]) > reads.max_gap
            or _end(byte_range) - group[0]["offset"] > reads.max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _end(byte_range: dict) -> int:
    return byte_range["offset"] + byte_range["length"]


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, reads: RangeReadSettings
) -> Iterator[pa.RecordBatch]:
    def fetch_records(groups: Iterator[list[dict]]) -> Iterator[dict]:
        fs, root = resolve_executor_filesystem(folder)
        for filename, file_groups in groupby(groups, lambda group: group[0]["file"]):
            with fs.open_input_file(f"{root}/{filename}") as source:
                for group in file_groups:
                    start = group[0]["offset"]
                    data = source.read_at(_end(group[-1]) - start, start)
                    for byte_range in group:
                        yield _parse_record(
                            data[
                                byte_range["offset"] - start : _end(byte_range) - start
                            ]
                        )

    groups = coalesce_ranges(iter_rows(batches), reads)
    return to_record_batches(
        fetch_records(groups), _RECORD_SCHEMA, lambda row: len(row["payload"] or b"")
    )


def _parse_record(member: bytes) -> dict:
    headers, block = warc_format.unpack(member)
    record_type = headers["WARC-Type"]
    target_uri = headers["WARC-Target-URI"]
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": record_type,
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": None if target_uri == _NO_URL else target_uri,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": (
            warc_format.extract_http_payload(block)
            if record_type == "response"
            else None
        ),
    }
