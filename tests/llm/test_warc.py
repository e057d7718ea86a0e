"""Archives written, indexed and read back."""

import base64
import gzip
import hashlib
import re

from aerolake.llm import warc

DATE = "2026-01-31T00:00:00Z"
# Made-up pages: equal payloads, null and empty ones, text that looks like headers, odd URLs.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"), (2, "http://b.example/?q=a b\r\nX: y", "<p>same</p>"), (3, None, None),
    (4, "http://c.example/ü", ""), (5, "http://d.example/", "a\r\n\r\nContent-Length: 3\r\n\r\nb"), (7, "x", "é" * 70_000),
    (None, "y", "<p>same</p>"), (None, "z", "no equal page has an id"), (9, "u", "twice"), (9, "v", "twice"), (8, "w", "twice"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(pages):
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    for page_id, _, html in pages:
        holder = largest[html or ""]
        refers_to = holder if holder >= 0 and page_id != holder else None
        yield (page_id, len((html or "").encode()), digest(html), "response" if refers_to is None else "revisit", refers_to)


def test_round_trip(spark, tmp_path, small_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    stored = spark.read.parquet(f"{small_dir}/pages.parquet")
    for pages in (spark.createDataFrame(PAGES, "page_id long, url string, html string"), stored):
        index = warc.write_pages(pages, str(tmp_path), DATE)
        got = warc.read_records(index, str(tmp_path)).collect()
        rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
        assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)
        assert index.where("url = 'x'").count() == sum(r[1] == "x" for r in rows)


def test_selected_records_are_read_alone(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = warc.write_pages(pages, str(tmp_path), DATE)
    got = warc.read_records(index.where("page_id in (5, 1)"), str(tmp_path)).collect()
    assert {(r.page_id, r.record_type) for r in got} == {(5, "response"), (1, "revisit")}
    assert warc.read_records(warc.write_pages(pages.limit(0), str(tmp_path), DATE), str(tmp_path)).count() == 0


def test_archives_are_plain_warc_files(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    warc.write_pages(pages, str(tmp_path), DATE)
    records = 0
    for file in tmp_path.glob("*.warc.gz"):
        rest = gzip.decompress(file.read_bytes())
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and b"\nX: y" not in head
            size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            assert rest[size:size + 4] == b"\r\n\r\n"
            rest, records = rest[size + 4:], records + 1
    assert records == len(PAGES)


def test_neighbours_are_read_in_one_range():
    place = lambda path, offset, length: {"path": path, "offset": offset, "length": length}
    entries = [place("a", 0, 10), place("a", 10, 5), place("a", 20, 5), place("a", 10**6, 5), place("b", 10**6 + 5, 5),
               place("b", 10**6 + 10, 9 << 20)]
    assert [len(g) for g in warc.byte_ranges(entries)] == [3, 1, 1, 1]
