"""Archives and their index. All pages are made up for the tests."""

import datetime as dt
import heapq
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxforge.llm import jobs, warc

SCHEMA = "page_id long, url string, html string, at timestamp_ntz, digest string, salt int, refers_to string"
LONG = "é" * 60


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_merge_is_sorted_and_stable(runs):
    tagged = [sorted((v, i) for v in run) for i, run in enumerate(runs)]
    assert list(warc.merge_runs(tagged)) == list(heapq.merge(*tagged))
    assert list(warc.merge_runs([sorted(run) for run in runs])) == sorted(v for run in runs for v in run)


def test_url_keys():
    assert [warc.url_key(u) for u in ("https://News.Example.com/A?b#c", "example.com", "http://x.org?q=a/b", "")] == [
        "com,example,news)/A?b", "com,example)/", "org,x)?q=a/b", ")/"
    ]


def pages(spark):
    day = dt.datetime(2024, 5, 6, 7, 8, 9)
    rows = [
        (7, "http://b.org/1", LONG, day), (3, "http://a.org/x\r\nWARC-Type: forged", LONG, day), (9, None, LONG, None),
        (4, "http://a.org/s", "short", day), (5, "http://a.org/s", "short", day - dt.timedelta(1)), (6, "http://a.org/s", None, day),
        (None, "http://c.org", LONG, day), (8, "http://d.org", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9, day), (8, "http://d.org", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9, day),
    ]
    return spark.createDataFrame([(*r, "extra", 1, "extra") for r in rows], SCHEMA).repartition(3)


def test_records_survive_the_way_through_an_archive(spark, scratch):
    warc.write_archives(pages(spark), f"{scratch}/crawl", captured_at=F.col("at"))
    files = spark.read.format("binaryFile").load(f"{scratch}/crawl").collect()
    records = [r for f in files for r in warc.read_records(f.content)]
    stored = sorted((h["warc-record-id"], payload.decode()) for h, _, payload in records if h["warc-type"] == "response")
    forged = "a\r\n\r\nWARC/1.1\r\n\r\n" * 9
    assert stored == [("<urn:page:3>", LONG), ("<urn:page:4>", "short"), ("<urn:page:5>", "short"), ("<urn:page:6>", ""),
                      ("<urn:page:8>", forged), ("<urn:page:8>", forged)]
    assert {h["warc-refers-to"] for h, _, payload in records if h["warc-type"] == "revisit" and not payload} == {"<urn:page:3>"}
    assert {h.get("warc-target-uri") for h, _, _ in records} >= {None, "http://a.org/x%0D%0AWARC-Type: forged"}


def test_index_is_in_order_over_many_ranges(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ENTRIES_PER_RANGE", 3)
    warc.write_archives(pages(spark), f"{scratch}/crawl", captured_at=F.col("at"))
    index = warc.capture_index(spark, f"{scratch}/crawl").collect()
    assert len({r.range for r in index}) > 1
    in_order = sorted(index, key=lambda r: (r.range, r.place))
    keys = [(r.url_key, r.captured_at, r.record_id) for r in in_order]
    assert keys == sorted(keys) and keys[0][0] == ""
    history = [(r.captured_at, r.record_id) for r in in_order if r.url_key == "org,a)/s"]
    assert history == [("2024-05-05T07:08:09Z", "5"), ("2024-05-06T07:08:09Z", "4"), ("2024-05-06T07:08:09Z", "6")]
    revisit = next(r for r in index if r.record_id == "7")
    assert (revisit.record_type, revisit.payload_bytes, revisit.refers_to) == ("revisit", 120, "3")
    assert revisit.payload_digest == sha256(LONG.encode()).hexdigest()


def test_no_pages(spark, scratch):
    warc.write_archives(pages(spark).where("page_id > 99"), f"{scratch}/none")
    assert warc.capture_index(spark, f"{scratch}/none").collect() == []


def test_job_over_the_given_pages(spark, data_dir):
    given_pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()
    first = {}
    for page in sorted(given_pages, key=lambda p: p.page_id):
        first.setdefault(page.html or "", page.page_id)
    want = {}
    for page in given_pages:
        payload = (page.html or "").encode()
        at = first[page.html or ""] if len(payload) >= 100 else page.page_id
        kind = ("response", None) if at == page.page_id else ("revisit", at)
        want[page.page_id] = (len(payload), sha256(payload).hexdigest(), *kind)
    got = jobs.archived_pages(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == len(given_pages) and {r.page_id: tuple(r)[1:5] for r in got} == want
