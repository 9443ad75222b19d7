"""Operators on web pages. All pages are made up."""

import base64
import collections
import hashlib
import random
import time

from marketlens.llm import url_filter, warc
from marketlens.llm.tables import store_uri
from marketlens.session import fresh_dir

PAGES = "page_id long, url string, html string, host string, rule string"


def test_longest_rule_decides(spark, stored):
    urls = {"http://www.Example.com/en/1?q": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
            "http://example.com/de/x#y": ("com/", "allow"), "http://x.net/fr/": ("net/fr/", "block"), "http://x.net/frx": (None, "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://com": (None, "allow"), "no address": (None, "allow"),
            "": (None, "allow"), None: (None, "allow"), "http://x.org/http://x.net/es/": (None, "allow")}
    pages = stored([(n, url, None, "x", "x") for n, url in enumerate(urls)] * 2, PAGES)
    found = url_filter.judge_urls(pages, url_filter.rule_table(spark))
    assert found.count() == 2 * len(urls)
    assert {row.url: (row.rule, row.verdict) for row in found.collect()} == urls
    assert "Python" not in found._jdf.queryExecution().toString()
    assert url_filter.judge_urls(pages, url_filter.rule_table(spark).limit(0)).where("rule is not null").count() == 0


def test_long_lists_are_exact(spark, stored):
    rules = stored([(f"h{n}.org", "/", "block") for n in range(3000)], "host string, path string, verdict string", "rules")
    pages = stored([(n, f"http://h{n}.org/x", None, "", "") for n in range(0, 6000, 7)], PAGES)
    found = url_filter.judge_urls(pages, rules).collect()
    assert all((row.verdict == "block") == (row.page_id < 3000) for row in found)


def test_folders_of_a_cluster_are_known():
    named = {"s3a://bucket/run/x": "s3://bucket/run/x", "dbfs:/run/x": "file:///dbfs/run/x", "dbfs:///run/x": "file:///dbfs/run/x",
             "hdfs://host:1/run": "hdfs://host:1/run", "file:/run/x": "file:/run/x", "/run/x": "/run/x"}
    assert {path: store_uri(path) for path in named} == named


def test_archives_give_back_what_they_got(spark, stored):
    html = ["<p>é</p>", "<p>é</p>", "", None, "long " * 300_000, "\r\n\r\nWARC/1.1\r\n\r\n"]
    rows = [(n, f"http://a.b/ {n}\r\nX: y", text, "", "") for n, text in enumerate(html)] + [(1, None, "<p>é</p>", "", ""), (None, "u", "", "", "")]
    pages = stored(rows, PAGES)
    found = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "archives"), archive_bytes=1000)).collect()
    assert len(found) == len(rows) and all(row.intact for row in found)
    kept = {row.page_id: row for row in found if row.record_type == "response"}
    assert {page: row.payload.decode() for page, row in kept.items()} == {0: html[0], 2: "", 4: html[4], 5: html[5]}
    assert sorted((row.page_id is None, row.page_id, row.refers_to) for row in found if row.record_type == "revisit") == [
        (False, 1, 0), (False, 1, 0), (False, 3, 2), (True, None, 2)]
    for row in found:
        text = "" if row.page_id is None else html[row.page_id] or ""
        assert row.payload_bytes == len(text.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    none = warc.write_archives(stored([], PAGES, "none"), fresh_dir(spark, "archives"))
    assert warc.read_archives(none).count() == 0
