from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from clicksieve.llm import warc_format
from clicksieve.llm.warc import Archive, RangeReadSettings, coalesce_ranges
from tests.llm.made_up import (
    collect_by_key,
    collect_dicts,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages; one body and one URL attempt WARC header injection.
SHARED, SHORT = "é" * 500, "x" * 999
ROWS = [
    *((n, f"http://example.com/{n}", SHARED) for n in (1, 2, 2, 9, 9)),
    *((n, "http://example.com/short", SHORT) for n in (3, 4)),
    (5, None, None),
    (6, "", ""),
    (7, "http://example.com/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (8, "http://example.com/ü", random.Random(1).randbytes(1_500_000).hex()),
    (None, "http://example.com/no-id", SHARED),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = Archive(spark, str(tmp_path_factory.mktemp("warc") / "with space"))
    pages_df = with_conflicting_columns(
        table(spark, ROWS, PAGES_SCHEMA), "payload", "original"
    ).coalesce(2)
    warc_archive.write(pages_df, max_file_bytes=1500)
    return warc_archive


@pytest.mark.parametrize(
    "reads", [RangeReadSettings(), RangeReadSettings(0, 1, 100_000)]
)
def test_all_pages_round_trip(archive, reads):
    pages = collect_dicts(archive.read_pages(archive.index(), reads))
    actual = [
        (page["page_id"], page["payload"].decode(), page["refers_to"]) for page in pages
    ]
    expected = [(n, html or "", 9 if n in (1, 2) else None) for n, _, html in ROWS]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        (page["record_type"] == "revisit") == bool(page["refers_to"]) for page in pages
    )
    urls = {page["page_id"]: page["url"] for page in pages}
    assert [urls[n] for n in (5, 6, 8)] == [None, "", "http://example.com/ü"]
    assert urls[7] == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"


def test_selected_revisit_resolves_to_original_response_payload(archive):
    revisit_df = archive.index().filter("url = 'http://example.com/1'")
    assert (
        collect_by_key(archive.read_records(revisit_df), "page_id")[1]["payload"]
        is None
    )
    (page,) = collect_dicts(archive.read_pages(revisit_df))
    assert (page["page_id"], page["payload"]) == (1, SHARED.encode())


def test_index_entries_point_to_contiguous_gzip_members(archive):
    records_dir = Path(archive.path, "records")
    entries = collect_dicts(archive.index())
    payloads = {n: (html or "").encode() for n, _, html in ROWS}
    for entry in entries:
        member = (records_dir / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["length"]
        ]
        record = gzip.decompress(member)
        payload = payloads[entry["page_id"]]
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry['record_type']}\r\n".encode()
        )
        stored_payload = payload if entry["record_type"] == "response" else b""
        assert record.endswith(
            b"Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), stored_payload)
        )
        assert entry["payload_digest"] == hashlib.sha1(payload).hexdigest()

    files = list(records_dir.glob("*.warc.gz"))
    assert len(files) > 2
    for file in files:
        indexed_bytes = sum(
            entry["length"] for entry in entries if entry["file"] == file.name
        )
        assert (
            warc_format.unpack(file.read_bytes()[:-indexed_bytes]).headers["WARC-Type"]
            == "warcinfo"
        )


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "lost.warc.gz").write_bytes(b"made up to be cut off")
    empty_archive = Archive(spark, str(tmp_path))
    empty_archive.write(table(spark, [], PAGES_SCHEMA))
    assert collect_dicts(empty_archive.read_pages(empty_archive.index())) == []


def test_coalesces_ranges_across_small_gaps_within_a_file():
    spans = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 50),
        ("a", 81, 60),
        ("b", 141, 1),
    ]
    entries = [dict(zip(("file", "offset", "length"), span)) for span in spans]
    groups = coalesce_ranges(entries, RangeReadSettings(max_gap=5, max_read=100))
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 0, 15], [31], [81], [141]]


def test_unpack_rejects_corrupt_records():
    record = gzip.decompress(
        warc_format.pack({"WARC-Record-ID": "<made-up>"}, b"payload")
    )
    for corrupt_record in (
        record.replace(b"payload", b"payl0ad"),
        record[:-2],
        record[1:],
    ):
        with pytest.raises(ValueError):
            warc_format.unpack(gzip.compress(corrupt_record))
