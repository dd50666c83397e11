"""Round trip through WARC files and lookups in their index."""

from __future__ import annotations

import random

from incidentlens.llm.web_archive import find_captures, read_archives, write_archives
from incidentlens.session import new_scratch_path


def test_round_trip_with_revisits_and_lookup(spark):
    rows = [(1, "http://www.a.example/x?q=1", "same é"), (2, "https://b.example:80/", "same é"), (3, None, None), (4, "http://a.example/\r\nX: y", "<p>\r\n\r\n</p>"), (5, "http://b.example/", "")]
    folder = new_scratch_path(spark, "archives")
    directory = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in read_archives(directory, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload) for k, r in found.items()} == {
        1: ("revisit", 2, None), 2: ("response", None, "same é"), 3: ("revisit", 5, None), 4: ("response", None, "<p>\r\n\r\n</p>"), 5: ("response", None, ""),
    }
    assert found[1].payload_bytes == found[2].payload_bytes == 7 and found[1].payload_digest == found[2].payload_digest
    urls = spark.createDataFrame([("http://B.example/",), ("http://none.example/",), ("http://b.example/",)], "url string")
    assert sorted(r.page_id for r in find_captures(directory, folder, urls).collect()) == [2, 5]


def test_small_payloads_are_always_stored(spark):
    folder = new_scratch_path(spark, "archives")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab")], "page_id long, url string, html string")
    assert {r.record_type for r in read_archives(write_archives(pages, folder, least_revisit_bytes=3), folder).collect()} == {"response"}
    assert read_archives(write_archives(pages.where("false"), folder), folder).count() == 0


def test_lookups_find_what_a_scan_finds(spark):
    # Small blocks, and one URL that fills several blocks and archives.
    pick = random.Random(5)
    urls = [pick.choice([None, "http://hot.example/", f"http://{pick.choice('abc')}.example/{pick.randint(0, 99)}"]) for _ in range(600)]
    pages = spark.createDataFrame([(k, url, f"page {k}") for k, url in enumerate(urls)], "page_id long, url string, html string")
    folder = new_scratch_path(spark, "archives")
    directory = write_archives(pages.repartition(4), folder, block_captures=7)
    assert directory.count() > 80
    for wanted in ([None], ["http://hot.example/"], urls, ["http://a.example/7", "http://b.example/1", "http://z.example/"], []):
        found = find_captures(directory, folder, spark.createDataFrame([(x,) for x in wanted], "url string")).collect()
        assert sorted(r.page_id for r in found) == [k for k, url in enumerate(urls) if url in wanted]
        assert all(r.payload == f"page {r.page_id}" for r in found)


def test_lookup_in_empty_archives(spark):
    pages = spark.createDataFrame([(1, "u", "ab")], "page_id long, url string, html string")
    folder = new_scratch_path(spark, "archives")
    assert find_captures(write_archives(pages.where("false"), folder), folder, pages).count() == 0
