"""Web archives (WARC 1.1): writing pages, reading them back, and one index over all archives.

Spark's text writer makes the files: a record is one row, and the two line breaks that end
it are the row separator. So archives appear whole or not at all, on any storage.

The index lists all captures of each URL in order of time. Every archive gives a run of
entries sorted by URL key and time. The runs are cut at common borders into ranges of
bounded size, and each range is merged from its pieces by a tree of losers.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.plans.publish import stage

# Shorter payloads are stored again rather than referred to.
LEAST_REVISITED = 100
ARCHIVE_BYTES = 16_000_000
ENTRIES_PER_RANGE = 100_000
# Tasks that share the copies of one payload.
SALTS = 8
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = "url_key string, captured_at string, record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string"
ORDER = ["url_key", "captured_at", "record_id"]


# Writing -------------------------------------------------------------------------------


def _line(name: str, value: Column) -> Column:
    """A header line; none for a NULL value, and line breaks inside a value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(BREAK)), F.lit(""))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _record() -> Column:
    """A page as the text of a WARC record, without the line breaks that end it."""
    refers = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html;charset=utf-8{BREAK}"), _line("Content-Length", F.col("n_bytes")), F.lit(BREAK)
    )
    payload = F.when(refers, F.lit("")).otherwise(F.col("payload"))
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _line("WARC-Type", F.when(refers, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _record_id(F.col("id"))),
        _line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(refers, _record_id(F.col("refers_to")))),
        _line("WARC-Profile", F.when(refers, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length(http) + F.octet_length(payload)),
        F.lit(BREAK),
        http,
        payload,
    )


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", captured_at: Column | None = None
) -> None:
    """Write a record per page to gzip-compressed archives in a new ``folder``.

    Of pages with one payload of at least ``LEAST_REVISITED`` bytes, that with the smallest key
    is stored whole; the others refer to it. ``captured_at`` is the time of capture in UTC
    (timestamp without zone); NULL or not given, it is now. A NULL payload counts as empty, and
    a page without a URL or a key gets a record without it. Rows that repeat a key and payload
    are equals: all are stored whole, or refer to the same page. Other columns are ignored.
    """
    now = F.expr("convert_timezone(current_timezone(), 'UTC', localtimestamp())")
    taken = pages.select(
        F.col(key).alias("id"),
        F.col(url).alias("url"),
        F.coalesce(html, F.lit("")).alias("payload"),
        (now if captured_at is None else F.coalesce(captured_at, now)).alias("at"),
    ).withColumns({"digest": F.sha2("payload", 256), "n_bytes": F.octet_length("payload")})
    payloads = stage(
        taken.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes")),
        "payloads",
    )
    size = payloads.agg((F.sum(F.col("n_bytes") * F.col("copies")) / F.sum("copies")).alias("mean")).first()["mean"]
    copied = payloads.where(f"copies > 1 AND n_bytes >= {LEAST_REVISITED}").select(
        "digest", "refers_to", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])).alias("salt")
    )
    first = F.col("refers_to").eqNullSafe(F.col("id"))
    (
        taken.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)))
        .join(copied, ["digest", "salt"], "left")
        .withColumn("refers_to", F.when(~first, F.col("refers_to")))
        .select(_record().alias("value"))
        .write.option("lineSep", BREAK * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / ((size or 0) + 500))))
        .text(folder)
    )


# Reading -------------------------------------------------------------------------------


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one; names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of a compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
            headers = _headers(stream)
            block = io.BytesIO(stream.read(int(headers["content-length"])))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {headers.get('warc-record-id')} is longer than it says")
            block.readline()
            http = _headers(block)
            yield headers, http, block.read()


def url_key(url: str) -> str:
    """A URL with its host turned round, so that the pages of a domain are neighbours.

    ``https://News.Example.com/a#top`` becomes ``com,example,news)/a``.
    """
    rest = url.partition("#")[0]
    rest = rest.partition("://")[2] or rest
    cut = min((i for c in "/?" if (i := rest.find(c)) >= 0), default=len(rest))
    return f"{','.join(reversed(rest[:cut].lower().split('.')))}){rest[cut:] or '/'}"


def _page_of(record_id: str | None) -> str | None:
    return record_id[len("<urn:page:") : -1] or None if record_id else None


def _entry(headers: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha256:")
    size = int(http["content-length"])
    if kind == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    url = headers.get("warc-target-uri")
    return (
        "" if url is None else url_key(url),
        headers["warc-date"],
        _page_of(headers["warc-record-id"]) or "",
        kind,
        digest,
        size,
        _page_of(headers.get("warc-refers-to")),
    )


def _sorted_runs(frames):
    for frame in frames:
        for path, content in zip(frame["path"], frame["content"]):
            entries = sorted((_entry(*record) for record in read_records(content)), key=lambda e: e[: len(ORDER)])
            run = pd.DataFrame(entries, columns=[field.split()[0] for field in ENTRY.split(", ")])
            yield run.assign(run=path, place=range(len(run)))


def merge_runs(runs: list[list]) -> Iterator:
    """Items of all sorted runs in order; equal ones in the order of their runs.

    The inner nodes of a tree over the runs remember who lost there. After the winner's run
    moves on, only its way up is played again.
    """
    count, done = len(runs), object()
    left = [iter(run) for run in runs]
    heads = [next(run, done) for run in left]

    def beats(i: int, j: int) -> bool:
        if heads[i] is done or heads[j] is done:
            return heads[j] is done
        return heads[i] < heads[j] or (heads[i] == heads[j] and i < j)

    losers: list[int | None] = [None] * count

    def play(i: int) -> int | None:
        """The winner of the whole tree after run ``i`` has changed; None while places are free."""
        node = (i + count) // 2
        while node:
            if losers[node] is None:
                losers[node] = i
                return None
            if beats(losers[node], i):
                i, losers[node] = losers[node], i
            node //= 2
        return i

    winner = None
    for i in range(count):
        winner = play(i)
    while winner is not None and heads[winner] is not done:
        yield heads[winner]
        heads[winner] = next(left[winner], done)
        winner = play(winner)


def _merged(frames):
    """Entries of one range, which arrive run by run, in the order of the index."""
    runs: dict[str, list[tuple]] = {}
    names = None
    for frame in frames:
        names = list(frame.columns)
        for row in frame.itertuples(index=False, name=None):
            runs.setdefault(row[names.index("run")], []).append(row)
    if runs:
        width = len(ORDER)
        keyed = [[(row[:width], row) for row in run] for run in runs.values()]
        merged = pd.DataFrame([row for _, row in merge_runs(keyed)], columns=names)
        yield merged.drop(columns=["run", "place"]).assign(place=range(len(merged)))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, by URL key, time and page.

    Columns: ``url_key``, ``captured_at`` (as in the archive), ``record_id`` (the page's key,
    empty if it had none), ``record_type``, ``payload_digest`` and ``payload_bytes`` (of the full
    payload, also for revisits), ``refers_to`` (the page that holds a revisit's payload), and
    ``range`` and ``place``, by which the whole index is in order. Payloads are checked against
    their digests. Pages without a URL come first.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stage(files.mapInPandas(_sorted_runs, f"{ENTRY}, run string, place long"), "runs")
    ranges = max(1, -(-runs.count() // ENTRIES_PER_RANGE))
    return (
        runs.repartitionByRange(ranges, *ORDER, "run", "place")
        .sortWithinPartitions("run", "place")
        .mapInPandas(_merged, f"{ENTRY}, place long")
        .withColumn("range", F.spark_partition_id())
    )
