"""Round-trip tests for WARC files. The pages and the external archive are synthetic."""

import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.samples import by_id
from weirhouse.llm.revisits import (
    deduplicate,
    deduplicate_archives,
    build_captures,
    resolve_revisits,
)
from weirhouse.llm.warc import read_archives, write_archives


def read_gzip_members(archive_dir):
    for path in Path(archive_dir).glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(data)
            assert decompressor.eof
            data = decompressor.unused_data


def make_external_warc_record(record_type, name, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{name}>",
        *extra_headers,
    ]
    headers += [
        f"WARC-Target-URI: http://{name}.example/",
        "WARC-Date: 2020-01-01T00:00:00Z",
    ]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", block, "", ""])


def test_round_trip_preserves_payloads_and_deduplicates_large_ones(spark, table, root):
    large, small = "é" * 500, "x" * 999
    pages = {
        **dict.fromkeys(range(1, 40), large),
        **dict.fromkeys((40, 41), small),
        42: None,
        43: "",
        44: "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
        -(2**62): "long " * 3_500_000,
    }
    urls = {1: None, 2: "", 39: "http://a.example/ä b\r\nWARC-Type: forged"}
    rows = [
        (page_id, urls.get(page_id, "http://a.example/"), html, "x")
        for page_id, html in pages.items()
    ]
    dirty_df = table(
        [*rows, rows[0], (None, None, large, None)],
        "page_id bigint, url string, html string, payload string",
    )
    write_archives(
        deduplicate(build_captures(dirty_df, datetime(2024, 7, 1))), f"{root}/out", 10
    )

    written = b"".join(read_gzip_members(f"{root}/out"))
    assert (written.count(large.encode()), written.count(small.encode())) == (1, 2)
    assert written.count(b"\r\nWARC-Refers-To-Date: 2024-07-01T00:00:00Z\r\n") == 38
    assert [member[:8] for member in read_gzip_members(f"{root}/out")] == [
        b"WARC/1.1"
    ] * len(pages)
    records = by_id(resolve_revisits(read_archives(spark, f"{root}/out")), "page_id")
    assert {
        page_id: row.payload.decode() for page_id, row in records.items()
    } == pages | {42: ""}
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(1, 39), 39)
    assert records[1].url == "urn:page:1"
    assert records[1].refers_to_url == "http://a.example/ä%20b%0D%0AWARC-Type:%20forged"


def test_deduplicates_external_archives(spark, tmp_path, no_broadcasts):
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    body = "body " * 300
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_text(
        make_external_warc_record("warcinfo", "info", "software: test")
        + make_external_warc_record("response", "a", http_header + body) * 2
        + make_external_warc_record("response", "b", http_header + body)
        + make_external_warc_record(
            "revisit", "c", http_header, "WARC-Refers-To: <urn:x:a>"
        )
        + make_external_warc_record(
            "revisit", "lost", http_header, "WARC-Refers-To: <urn:x:elsewhere>"
        ),
        newline="",
    )
    deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert b"".join(read_gzip_members(tmp_path / "out")).count(body.encode()) == 1
    records = by_id(resolve_revisits(read_archives(spark, f"{tmp_path}/out")), "url")
    assert [records[url].payload for url in sorted(records)] == [body.encode()] * 3 + [
        None
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_text(
        make_external_warc_record("response", "a", "0123456789")[:-8], newline=""
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()
