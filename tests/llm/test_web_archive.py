"""Archives: exact payloads, one stored copy of each, and chunks smaller than a record."""

from __future__ import annotations

import base64
import hashlib

import pytest

from vitrine.llm.web_archive import read_archives, write_archives

PAGES = [(5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (9, None, "<p>same</p>"),
         (1, "http://a/\r\nX: 1", "é" * 50_000), (2, "http://a/2", None), (4, "http://a/4", ""),
         (6, "http://a/6", "\r\n\r\nWARC/1.1\r\n\r\n"), (7, "http://a/7", "x" * 4096), (8, "http://a/8", "ab")]


@pytest.mark.parametrize("chunk,min_bytes", [(1 << 20, 0), (4096, 0), (7001, 5)])
def test_pages_round_trip(spark, scratch, chunk, min_bytes):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, _page string")
    archives = write_archives(pages.repartition(3), scratch, min_bytes, chunk)
    rows = read_archives(archives, scratch, chunk).collect()
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i] if len(payloads[i]) >= min_bytes else i, i)
    assert sum(r.is_last for r in rows) == len(PAGES)
    for i, payload in payloads.items():
        mine = sorted((r for r in rows if r.page_id == i), key=lambda r: r.chunk_no)
        owner = first[payload if len(payload) >= min_bytes else i]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (mine[-1].payload_bytes, mine[-1].payload_digest) == (len(payload), digest)
        assert (mine[-1].record_type, mine[-1].refers_to) == (("response", None) if owner == i else ("revisit", owner))
        assert b"".join(bytes(r.data) for r in mine) == (payload if owner == i else b"")
        assert all(len(r.data) <= chunk for r in mine)
        if owner == i:
            sizes = [sum(len(r.data) for r in mine[:n + 1]) for n in range(len(mine))]
            assert [r.payload_bytes for r in mine] == sizes


def test_repeated_rows_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([PAGES[0], PAGES[0]], "page_id long, url string, html string")
    got = read_archives(write_archives(pages, scratch + "/a"), scratch + "/a").collect()
    assert [(r.page_id, r.record_type) for r in got] == [(5, "response")] * 2
    assert read_archives(write_archives(pages.limit(0), scratch + "/b"), scratch + "/b").count() == 0
