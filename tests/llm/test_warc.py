from __future__ import annotations

import random
import zlib

import pytest

from fundlens.llm import warc
from fundlens.session import work_dir

DATE = "2024-01-01T00:00:00Z"
PAGES = [
    (5, "http://a.example/x y\r\nInjected: 1", "<p>é🙂</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, None, "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (4, "http://b.example/", None),
    (7, "http://c.example/", ""),
    (8, "http://d.example/", "long " * 200_000),
]


def stream(records, members=1):
    """Gzip of all records; with several members they end anywhere, not at records."""
    data = b"".join(records)
    step = -(-len(data) // members) or 1
    return b"".join(warc.gzip_member(data[i : i + step]) for i in range(0, len(data) or 1, step))


@pytest.mark.parametrize("members", [1, 7])
def test_round_trip_with_index(spark, members):
    folder = work_dir(spark, "warc_test")
    records = warc.page_records(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()
    whole = [warc.record_bytes(*row, DATE) for row in records]
    files = [(stream(whole[:4], members),), (stream(whole[4:], members),), (stream([]),)]
    warc.write_files(spark.createDataFrame(files, "data binary").repartition(3), f"{folder}/streams")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records", archive_bytes=500)

    got = {r.page_id: r for r in warc.resolve_revisits(warc.read_pages(spark, f"{folder}/records")).collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "") == (html or ""))
        row = got.pop(page)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))
    assert not got

    index = warc.read_index(spark, f"{folder}/records")
    assert index.count() == len(PAGES) and index.select("archive").distinct().count() > 2
    fetched = warc.fetch_records(spark, f"{folder}/records", index).collect()
    assert sorted(bytes(r.record) for r in fetched) == sorted(whole)


def test_small_payloads_can_be_kept_out_of_revisits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    kinds = {r.page_id: r.record_type for r in warc.page_records(pages, least_revisit_bytes=1).collect()}
    assert [i for i, kind in kinds.items() if kind == "revisit"] == [9]
    assert warc.page_records(pages.limit(0)).collect() == []


def test_repeated_and_missing_page_ids(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, None, "b"), (2, None, "a"), (3, None, "b"), (None, None, "a"), (None, None, "c")]
    folder = work_dir(spark, "warc_test")
    records = warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    warc.write_page_archives(records, f"{folder}/streams", DATE, archive_bytes=100)
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    got = warc.resolve_revisits(warc.read_pages(spark, f"{folder}/records")).collect()
    want = [(page, 1, warc.payload_digest(html.encode()), 1 if page in (2, 3) else None) for page, _, html in rows]
    assert sorted(map(str, ((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got))) == sorted(map(str, want))


def test_bytes_that_are_no_text_are_written_unchanged(spark):
    data = warc.gzip_member(random.Random(1).randbytes(100_000))
    folder = work_dir(spark, "warc_test")
    warc.write_files(spark.createDataFrame([(data,)], "data binary"), f"{folder}/files")
    assert [bytes(r.content) for r in warc.read_files(spark, f"{folder}/files").collect()] == [data + warc.gzip_member(b"")]


def test_a_cut_archive_is_an_error():
    record = warc.record_bytes(1, None, "<p>", "X", "response", None, DATE)
    assert [r for _, r in warc.split_records(warc.inflated(warc.gzip_member(record * 2)))] == [record] * 2
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc.split_records([record + record[:-9]]))
    assert b"".join(warc.inflated(zlib.compress(b"x", wbits=31) * 3)) == b"xxx"
