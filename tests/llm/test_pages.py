"""Archives, the capture index and URL verdicts, on pages made up here."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import re

from saleshouse.llm import archives, hosts


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CAPTURES", 3)
    html = ["<p>same</p>" * 20, "short", None, "", "é" * 200, "<p>same</p>" * 20, "short", "x\r\n\r\ny" * 40, "<p>same</p>" * 20]
    urls = ["http://b.example.org/x", "http://a.example.org/x", None, "no scheme", "HTTP://A.Example.org/x", "http://a.example.org/x",
            "http://a.example.org/x?q=1", "http://a.example.org/ x\n", "http://a.example.org/x"]
    rows = spark.createDataFrame([(i, u, h, "extra") for i, (u, h) in enumerate(zip(urls, html))], "capture_id long, url string, html string, size string")
    archive = archives.write_archive(rows)
    found = archives.find_captures(archive, rows.select("url", "capture_id"))
    records = {r.capture_id: r for r in archives.read_records(archive, found).collect()}
    assert sorted(records) == list(range(9))
    for i, own in enumerate(html):
        payload = (own or "").encode()
        again = {5: 0, 8: 0}.get(i)
        assert (records[i].refers_to, records[i].record_type) == (again, "response" if again is None else "revisit")
        assert records[i].payload_bytes == len(payload) and records[i].payload_digest == hashlib.sha256(payload).hexdigest()
        assert again is not None or bytes(records[i].payload) == payload
    wanted = spark.createDataFrame([("https://a.example.org/x", None), ("http://nowhere.example.org/", None)], "url string, capture_id long")
    assert sorted(r.capture_id for r in archives.find_captures(archive, wanted).collect()) == [1, 4, 5, 8]


def test_records_are_valid_and_captures_may_repeat_or_lack_an_id(spark):
    page = "p" * 200
    rows = [(7, "http://a.test/", page), (7, "http://a.test/", page), (None, "http://a.test/", page), (None, "http://b.test/", "q" * 150),
            (None, None, None), (9, "http://c.test/", page)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, html string")
    archive = archives.write_archive(captures, captured_at=dt.datetime(2025, 1, 2, 3, 4, 5))
    records = archives.read_records(archive, archives.find_captures(archive, captures.select("url", "capture_id"))).collect()
    assert sorted((r.capture_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in records) == [
        (0, "response", 0, 0), (0, "response", 0, 150), (0, "revisit", 7, 200), (7, "response", 0, 200), (7, "response", 0, 200), (9, "revisit", 7, 200)]
    heads = [h for f in glob.glob(f"{archive.folder.removeprefix('file:')}/*.warc.gz") for h in gzip.open(f, "rt", newline="").read().split("WARC/1.1\r\n")[1:]]
    assert len({re.search("WARC-Record-ID: <urn:uuid:([0-9a-f-]{36})>\r\n", h)[1] for h in heads}) == len(rows)
    assert all("WARC-Date: 2025-01-02T03:04:05Z\r\n" in h for h in heads)
    assert sum("WARC-Refers-To-Target-URI: http://a.test/\r\n" in h for h in heads) == 2


def test_archive_without_captures(spark):
    none = spark.createDataFrame([], "capture_id long, url string, html string")
    archive = archives.write_archive(none)
    assert archives.read_records(archive, archives.find_captures(archive, none)).count() == 0


def test_rules_and_reputation(spark):
    urls = ["http://bad.example.com/1", "http://good.example.com/1", "http://new.example.com/", "http://x.NET/a", "http://example.net/en/b?c",
            "http://notnet/x", "http://example.net", None, "mailto:a", "http://sub.bad.example.com/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, "http://bad.example.com/p", "h") for i in range(60)]
                                  + [(200 + i, f"http://g{i % 9}.example.com/p", "h") for i in range(200)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(200)] + [(0, None), (9999, 1)], "page_id long, bad int")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    rows = {r.page_id: r for r in hosts.judge_urls(pages, outcomes, rules).collect()}
    assert len(rows) == 270
    assert [(rows[i].rule, rows[i].verdict) for i in range(10)] == [
        (None, "block"), (None, "allow"), (None, "allow"), ("net/", "block"), ("example.net/en/", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow")]
    assert rows[200].rate < rows[2].rate < rows[0].rate
    assert (rows[6].host, rows[6].path, rows[7].host, rows[4].path) == ("example.net", "", "", "/en/b")
    assert {r.verdict for r in hosts.judge_urls(pages.limit(3), outcomes.limit(0), []).collect()} == {"allow"}
