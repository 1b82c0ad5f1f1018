from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from paylens.llm.queries import archived_pages
from paylens.llm.staging import fresh_path
from paylens.llm.warc_archive import members, read_archives, write_archives


def test_stored_pages_round_trip(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for key, body in pages:
        if key is not None and len(body) >= 100:
            first[body] = min(key, first.get(body, key))
    expected = []
    for key, body in pages:
        to = first.get(body) if key is not None and first.get(body) != key else None
        expected.append((key, len(body), hashlib.sha256(body).hexdigest(), "revisit" if to is not None else "response", to, True))
    found = [tuple(r) for r in archived_pages(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_odd_pages(spark):
    big = os.urandom(9 << 20).hex()
    rows = [(1, "http://a/\r\nx", big, 0), (2, None, big, 0), (3, "", None, 0), (None, "http://b/", "é\r\n\r\n" * 50, 0), (5, "u", "short", 0), (6, "u", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, digest int")
    path = fresh_path(spark, "archives")
    write_archives(pages, path, date="2024-01-01T00:00:00Z")
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == 6 and all(r.valid for r in found.values())
    assert found["<urn:page:2>"].refers_to == "<urn:page:1>"
    assert found["<urn:page:2>"].payload_bytes == len(big)
    assert found["<urn:page:1>"].target_uri == "http://a/%0D%0Ax"
    assert found["<urn:page:6>"].record_type == "response"
    write_archives(pages.limit(0), path + "-empty", date="")
    assert read_archives(spark, path + "-empty").count() == 0


def test_archives_are_plain_gzip(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 30) for i in range(50)], "page_id int, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "w"), date="2024-01-01T00:00:00Z")
    (part,) = (tmp_path / "w").glob("part-*")
    data = part.read_bytes()
    assert gzip.decompress(data).count(b"WARC/1.1") == 50
    with pytest.raises(ValueError):
        [list(chunks) for chunks in members(data[:-5])]
