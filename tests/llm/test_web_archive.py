"""Round trip of pages through the archive, with repeated, empty and awkward payloads."""

import base64
import hashlib
import random

from sectorflow.llm import web_archive

SCHEMA = "page_id long, url string, html string, first_id string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, scratch_dir):
    rng = random.Random(8)
    bodies = ["<p>é 日本</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 300_000, "\n", "\r\n\r\n"]
    pages = {i: (f"http://site/{i}\r\nX: y" if i % 3 else None, rng.choice(bodies) if i % 4 else f"only {i}") for i in range(200)}
    frame = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in pages.items()], SCHEMA).repartition(6)
    for least, name in ((0, "all"), (10, "long")):
        web_archive.write_archive(frame, f"{scratch_dir}/{name}", "2024-01-02T03:04:05Z", least, 100_000)
        got = {r.page_id: r for r in web_archive.read_archive(spark, f"{scratch_dir}/{name}").collect()}
        assert got.keys() == pages.keys()
        for i, (url, html) in pages.items():
            size, row = len((html or "").encode()), got[i]
            first = min(j for j, (_, h) in pages.items() if (h or "") == (html or "")) if size >= least else i
            assert (row.payload_bytes, row.payload_digest) == (size, digest(html))
            assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
            assert row.html == ((html or "") if first == i else None)
            assert row.url == (None if url is None else f"http://site/{i} X: y")


def test_missing_and_repeated_ids_and_no_pages(spark, scratch_dir):
    rows = [(None, "u", "same", ""), (None, None, None, ""), (5, "u", "same", ""), (5, "u", "same", ""), (6, "u", "same", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    web_archive.write_archive(frame, f"{scratch_dir}/odd")
    got = web_archive.read_archive(spark, f"{scratch_dir}/odd").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (0, "response", None), (5, "response", None), (5, "response", None), (6, "revisit", 5)]
    web_archive.write_archive(frame.limit(0), f"{scratch_dir}/none")
    assert web_archive.read_archive(spark, f"{scratch_dir}/none").count() == 0
