"""Removing long byte strings that occur more than once in a corpus.

The corpus is far too large for one suffix array, so equal windows are brought together
first. Each window of the given length is keyed by the smallest hash among the short
strings inside it, which depends on nothing but its bytes: equal windows have equal keys
wherever they are. Neighbouring windows with one key form a region. Regions whose key
stands in one place only hold no repeat and end there; of regions that are equal, one
goes on with their number. What remains is dealt by key to blocks of bounded size, and
each block's repeated windows are found by a Burrows-Wheeler transform (``repeats``).

A key that stands in very many different surroundings, such as a passage quoted all over
the corpus, would fill a block without bound. The windows of its regions are keyed again by
longer inner strings, which tell more surroundings apart, until every key fits its block. As
long as a window itself, the inner string is all there is, and no surroundings are left.

Where a text repeats a few bytes over and over, such as a ruled line, its windows come round
again with every period. One period then stands for all of them, however long the stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from fxforge.llm.columns import put_back, set_aside
from fxforge.llm.range_hash import prefix_sums, range_hashes, window_hashes
from fxforge.llm.repeats import repeated_windows
from fxforge.plans.publish import stage

MIN_LENGTH = 400
# Lengths of the strings that key a window, as shares of the window, from the first choice on.
# The last ones are close together: a region gives a row for each different key in it.
KEY_SHARES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.975, 0.99, 1)
BLOCK_BYTES = 500_000
# Different regions of one key that one block takes.
CROWDED_BYTES = 1_000_000

REGION = StructType(
    [
        StructField("key", LongType()),
        StructField("region", LongType()),
        StructField("start", IntegerType()),
        StructField("windows", IntegerType()),
        StructField("marks", IntegerType()),
        StructField("times", IntegerType()),
        StructField("reach", IntegerType()),
    ]
)
SPAN = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])


def _rounds(marks: np.ndarray, length: int, part: int) -> list[tuple[int, int, int]]:
    """Stretches of windows that come round again: first window, windows in a period, periods.

    ``marks`` are the places of one string of ``part`` bytes. Where it stands at equal
    distances and overlaps or touches itself, everything between has that period.
    """
    gaps = np.diff(marks)
    opens = np.flatnonzero(np.diff(gaps, prepend=0))
    closes = np.append(opens[1:], len(gaps))
    period = gaps[opens]
    times = (marks[closes] - marks[opens] + part - length + 1) // period
    found = (period <= part) & (times > 1)
    return list(zip(marks[opens][found].tolist(), period[found].tolist(), times[found].tolist()))


def text_regions(text: str | None, length: int, part: int, inside: list | None = None) -> dict[str, np.ndarray]:
    """Runs of windows with one key: key, hash of the run's bytes, first window, windows.

    The key is the smallest hash of ``part`` bytes in a window. ``inside`` may name regions
    outside of which no window counts. ``marks`` counts the places in the run where the key's
    string stands. A run can only repeat windows of its own if there are several. A run that
    follows itself stands there once, with the number of ``times`` and, as ``reach``, how many
    bytes after the first the last one starts.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = len(data) - length + 1
    if n <= 0:
        return {name: np.zeros(0, np.int64) for name in REGION.names}
    sums = prefix_sums(data)
    hashes = least = window_hashes(sums, part)
    # Smallest hash in each window, by doubling the stretch that is covered.
    places, covered = length - part + 1, 1
    while covered < places:
        step = min(covered, places - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    changes = np.concatenate(([True], least[1:] != least[:-1]))
    if inside is not None:
        owner = np.full(n, -1)
        for number, region in enumerate(inside):
            owner[region["start"] : region["start"] + region["windows"]] = number
        changes[1:] |= owner[1:] != owner[:-1]
    first = np.flatnonzero(changes)
    stop = np.append(first[1:], n)
    times, reach = np.ones_like(first), np.zeros_like(first)
    if inside is not None:
        held = owner[first] >= 0
        first, stop = first[held], stop[held]
        times, reach = (np.array([region[name] for region in inside])[owner[first]] for name in ("times", "reach"))
    bounds = zip(first.tolist(), (stop + places - 1).tolist(), least[first])
    marks = np.array([np.count_nonzero(hashes[a:b] == key) for a, b, key in bounds], np.int64)
    runs = (first, stop - first, marks * times, times, reach)

    whole, pieces = np.ones(len(first), bool), []
    for run in np.flatnonzero((marks > 2) & (times == 1)).tolist():
        begin, end, count = int(first[run]), int(stop[run]), int(marks[run])
        at = begin + np.flatnonzero(hashes[begin : end + places - 1] == least[begin])
        for start, period, rounds in _rounds(at, length, part):
            whole[run] = False
            pieces.append((begin, start - begin, count, 1, 0))
            pieces.append((start, period, count, rounds, (rounds - 1) * period))
            begin = start + rounds * period
        if not whole[run]:
            pieces.append((begin, end - begin, count, 1, 0))
    if pieces:
        cut = zip(*[piece for piece in pieces if piece[1]])
        runs = (np.append(column[whole], more) for column, more in zip(runs, cut))
    start, windows, marks, times, reach = runs
    return {
        "key": least[start].view(np.int64),
        "region": range_hashes(sums, start, start + windows + length - 1).view(np.int64),
        "start": start,
        "windows": windows,
        "marks": marks,
        "times": times,
        "reach": reach,
    }


def _rows(frames, regions_of):
    for frame in frames:
        if frame.empty:
            continue
        found = [regions_of(row) for row in frame.itertuples()]
        counts = [len(f["key"]) for f in found]
        keys = frame[["id", "mark"]].loc[frame.index.repeat(counts)].reset_index(drop=True)
        yield keys.assign(**{name: np.concatenate([f[name] for f in found]) for name in REGION.names})


def _shared(regions: DataFrame) -> DataFrame:
    """Regions whose key stands in several places."""
    keys = regions.groupBy("key").agg(F.sum("marks").alias("n")).where("n > 1")
    return regions.join(keys, "key", "left_semi")


def _distinct(regions: DataFrame) -> DataFrame:
    """Different regions with their number and the first place of each."""
    place = F.struct("id", "mark", "start", "windows")
    return regions.groupBy("key", "region").agg(F.sum("times").alias("copies"), F.min(place).alias("at"))


def _with_regions(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """``id, mark, text, regions`` of the texts that hold some of the given regions."""
    held = regions.groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.collect_list(F.struct(*[c for c in regions.columns if c not in ("id", "mark")])).alias("regions")
    )
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark"))
    return texts.join(held, same).drop("of", "of_mark")


def _split_regions(length: int, part: int):
    return lambda frames: _rows(frames, lambda r: text_regions(r.text, length, part, r.regions))


def _blocks_of_repeats(length: int):
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        # Where whole rows of the corpus are equal, each brings the region; ``copies`` has counted them.
        frame = frame.drop_duplicates(["key", "region"])
        runs = repeated_windows(
            frame["bytes"].tolist(), frame["windows"].to_numpy(np.int64), frame["copies"].to_numpy(np.int64), length
        )
        found = frame[["key", "region"]].assign(
            runs=[[{"start": start, "stop": stop} for start, stop in r.tolist()] for r in runs]
        )
        return found[found["runs"].map(len) > 0]

    return find


@F.pandas_udf(ArrayType(SPAN))
def _merge_spans(spans: pd.Series) -> pd.Series:
    """Maximal runs covered by overlapping or touching spans, in order."""

    def merge(found):
        merged = []
        for start, stop in sorted((s["start"], s["stop"]) for s in found):
            if merged and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], stop)
            else:
                merged.append({"start": start, "stop": stop})
        return merged

    return spans.map(merge)


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = MIN_LENGTH) -> DataFrame:
    """``id, mark, spans``: byte ranges of each text made of ``length`` bytes or more that repeat elsewhere.

    ``mark`` is the text's hash; with the key it tells rows apart. Rows equal in both are
    copies of each other and share their spans. Texts without a repeat have no row.
    """
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    long_enough = texts.where(F.octet_length("text") >= length)
    parts = [max(1, int(length * share)) for share in KEY_SHARES]
    row = StructType([*long_enough.select("id", "mark").schema.fields, *REGION.fields])
    found = long_enough.mapInPandas(lambda frames: _rows(frames, lambda r: text_regions(r.text, length, parts[0])), row)
    regions = stage(_shared(stage(found, "regions")), "shared_regions")
    distinct = stage(_distinct(regions), "distinct_regions")
    size = F.sum(F.col("at.windows") + length)
    for part in parts[1:]:
        crowded = stage(distinct.groupBy("key").agg(size.alias("size")).where(F.col("size") > CROWDED_BYTES), "crowded")
        if crowded.isEmpty():
            break
        held = regions.join(crowded, "key", "left_semi").drop("key", "region", "marks").distinct()
        found = _with_regions(long_enough, held).mapInPandas(_split_regions(length, part), row)
        regions = stage(regions.join(crowded, "key", "left_anti").unionByName(_shared(stage(found, "split"))), "regions")
        distinct = stage(_distinct(regions), "distinct_regions")

    blocks = 1 + (distinct.agg(size).first()[0] or 0) // BLOCK_BYTES
    cut = (
        _with_regions(long_enough, distinct.select("at.id", "at.mark", "at.start", "at.windows", "key", "region", "copies"))
        .select(F.col("text").cast("binary").alias("data"), F.explode("regions").alias("r"))
        .select(
            "r.key",
            "r.region",
            "r.copies",
            "r.windows",
            F.substring("data", F.col("r.start") + 1, F.col("r.windows") + length - 1).alias("bytes"),
        )
    )
    repeats = stage(
        cut.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")).applyInPandas(
            _blocks_of_repeats(length), "key long, region long, runs array<struct<start:int,stop:int>>"
        ),
        "repeats",
    )
    # From window starts in a region to bytes of the text. A period is no longer than a
    # window, so the bytes that its rounds cover join up.
    covered = F.transform(
        "runs",
        lambda run: F.struct(
            (F.col("start") + run["start"]).alias("start"),
            (F.col("start") + F.col("reach") + run["stop"] + length - 1).alias("stop"),
        ),
    )
    return (
        regions.join(repeats, ["key", "region"])
        .groupBy("id", "mark")
        .agg(F.flatten(F.collect_list(covered)).alias("spans"))  # of one text
        .select("id", "mark", _merge_spans("spans").alias("spans"))
    )


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = MIN_LENGTH) -> DataFrame:
    """Add a ``repeats`` struct: ``kept`` (remaining bytes) and ``spans`` (removed ranges).

    A byte is removed if a string of ``length`` bytes that covers it starts anywhere
    else in the corpus too, the same text included; strings are judged on the input. All
    other columns and rows stay, whatever their names; one named ``repeats`` is replaced. A
    NULL text counts as empty, and rows without a key take part like others. An empty table
    gives an empty one.
    """
    spans = stage(repeated_spans(docs, text, key, length), "spans").withColumnsRenamed(
        {"id": "_id", "mark": "_mark", "spans": "_spans"}
    )
    columns = [c for c in docs.columns if c != "repeats"]
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # From the end of each removed range to the start of the next.
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("_spans")),
        lambda i: F.struct(
            F.coalesce(F.get("_spans", i - 1)["stop"], F.lit(0)).alias("start"),
            F.coalesce(F.get("_spans", i)["start"], F.octet_length(text)).alias("stop"),
        ),
    )
    pieces = F.transform(gaps, lambda g: F.substring(data, g["start"] + 1, g["stop"] - g["start"]))
    kept = F.when(F.col("_spans").isNull(), data).otherwise(
        F.aggregate(pieces, F.lit(b""), lambda joined, piece: F.concat(joined, piece))
    )
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_mark"))
    cut = set_aside(docs.select(*[f"`{c}`" for c in columns]), text, key).join(spans, same, "left")
    repeats = F.struct(kept.alias("kept"), F.coalesce("_spans", F.array().cast(ArrayType(SPAN))).alias("spans"))
    return put_back(cut.withColumn("repeats", repeats), [*columns, "repeats"], text, key, "repeats")


def drop_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = MIN_LENGTH) -> DataFrame:
    """The same rows and columns with repeated strings of ``length`` bytes taken out of the text.

    Where a cut falls inside a character, the character's remaining bytes go too. NULL texts
    stay NULL; for all else see ``remove_repeats``.
    """

    @F.pandas_udf("string")
    def readable(data: pd.Series) -> pd.Series:
        return data.map(lambda b: b.decode("utf-8", "ignore"))

    cut = remove_repeats(set_aside(docs, text, key), text, key, length)
    changed = F.size("repeats.spans") > 0
    # Only changed texts are sent to Python; an empty value stands for the others.
    decoded = readable(F.when(changed, F.col("repeats.kept")).otherwise(F.lit(b"")))
    cut = cut.withColumn(text, F.when(changed, decoded).otherwise(F.col(text)))
    return put_back(cut, docs.columns, text, key)
