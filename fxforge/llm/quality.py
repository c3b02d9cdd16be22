"""Quality rules for documents, with line frequencies counted across documents.

Each text is judged on its own (length, repeated 8-word windows) and against its
host: lines that stand in many different documents of the host are boilerplate and
are removed; a document that consists mostly of them is rejected. Near copies of one
document are not different, so a story that is copied often keeps its lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fxforge.llm.columns import put_back, set_aside
from fxforge.llm.simhash import fingerprint, near_copies
from fxforge.plans.publish import stage

SPACE = " \t\n\r\x0b\x0c"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
HASH_FACTOR = 0x9E3779B97F4A7C15

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A line is boilerplate of its host when it stands in more than this many documents that
# are no near copies of each other, however long the line or large the host is.
MAX_LINE_DOCS = 10
# Share of its words that a document may lose.
MAX_LOST_SHARE = 0.6


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a window of eight words that occurs more than once."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for width in (1, 2, 4):
        h = h[:-width] * np.uint64(pow(HASH_FACTOR, width, 1 << 64)) + h[width:]
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(windows, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_measures(t) for t in texts], columns=MEASURES)


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _line_key(line: Column, host: str) -> Column:
    """Hash of a host's line without regard to case, digits and white space around it."""
    plain = F.translate(F.lower(F.trim(line)), "123456789\r\t", "000000000")
    return F.xxhash64(F.col(host).isNull(), F.col(host), plain)


def _mark(text: str, host: str) -> Column:
    """With the key, tells rows apart whose lines are judged differently."""
    return F.xxhash64(F.col(host).isNull(), F.col(host), F.col(text))


def common_lines(lines: DataFrame) -> DataFrame:
    """Boilerplate among the lines (``line, fingerprint, _id``) of documents: ``line, first``.

    Near copies of a document count once, however many there are. ``first`` is the smallest
    key of a document with the line.
    """
    often = lines.groupBy("line").agg(F.count_distinct("fingerprint").alias("n"), F.min("_id").alias("first"))
    often = stage(often.where(F.col("n") > MAX_LINE_DOCS).select("line", "first"), "frequent_lines")
    lines = lines.select("line", "fingerprint")
    roots = near_copies(lines.select("fingerprint").distinct()).withColumnRenamed("node", "fingerprint")
    common = (
        lines.join(often, "line", "left_semi")
        .distinct()
        .join(roots, "fingerprint", "left")
        .groupBy("line")
        .agg(F.count_distinct(F.coalesce("root", "fingerprint")).alias("n"))
        .where(F.col("n") > MAX_LINE_DOCS)
    )
    return often.join(common, "line", "left_semi")


def boilerplate_of(docs: DataFrame, text: str, host: str, key: str) -> DataFrame:
    """``_id, _mark, _lines, _lost``: each document's boilerplate lines and the words in them.

    Documents without such lines have no row. The first document with a line keeps it: copies
    may differ too much to be known as near copies, and one of them has to stay whole.
    """
    lines = F.transform(
        _lines(text),
        lambda line, at: F.struct(
            at.alias("at"), _line_key(line, host).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")
        ),
    )
    held = stage(
        docs.select(
            F.col(key).alias("_id"),
            _mark(text, host).alias("_mark"),
            fingerprint(F.col(text)).alias("fingerprint"),
            F.filter(lines, lambda line: line["words"] > 0).alias("lines"),
        ),
        "lines",
    )
    held = held.select("_id", "_mark", "fingerprint", F.explode("lines").alias("l")).select("*", "l.line")
    common = stage(common_lines(held.select("line", "fingerprint", "_id")), "common_lines")
    # A set, as repeated rows bring the same lines again.
    found = held.join(common, "line").where(F.coalesce(F.col("_id") != F.col("first"), F.lit(True)))
    found = found.groupBy("_id", "_mark").agg(F.collect_set("l").alias("found"))
    return found.select(
        "_id",
        "_mark",
        F.array_distinct("found.line").alias("_lines"),
        F.aggregate("found.words", F.lit(0).cast("long"), lambda total, words: total + words).alias("_lost"),
    )


def judge_quality(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """Add a ``quality`` struct to every row and leave all other columns as they are.

    Fields: the measures in ``MEASURES``; ``lost_words``, the words in boilerplate
    lines; ``base_failed``; ``kept``. ``keep_good_documents`` gives the texts without
    those lines.

    A NULL text has no words and fails; rows without a host share one; repeated rows
    are judged alike; an empty table gives an empty one. Other columns may have any
    names; one already named ``quality`` is replaced.
    """
    columns = [c for c in docs.columns if c != "quality"]
    judged = _judge(set_aside(docs.select(*[f"`{c}`" for c in columns]), text, host, key), text, host, key)
    return put_back(judged, [*columns, "quality"], text, host, key, "quality")


def _judge(docs: DataFrame, text: str, host: str, key: str) -> DataFrame:
    """``judge_quality`` with the keys of each row's boilerplate lines in ``_lines``."""
    # Written, so that its size is known when the join with it is planned.
    boilerplate = stage(boilerplate_of(docs, text, host, key), "boilerplate").withColumnsRenamed(
        {"_id": "_of", "_mark": "_of_mark"}
    )
    # Measured before the join, which then carries texts only where they are asked for.
    measured = docs.withColumns({"_measures": measure(F.col(text)), "_mark": _mark(text, host)})
    same = F.col(key).eqNullSafe(F.col("_of")) & (F.col("_mark") == F.col("_of_mark"))
    judged = measured.join(boilerplate, same, "left")
    words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    lost = F.coalesce("_lost", F.lit(0).cast("long"))
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return judged.withColumn(
        "quality",
        F.struct(
            "_measures.*",
            lost.alias("lost_words"),
            failed.alias("base_failed"),
            (~failed & (lost <= MAX_LOST_SHARE * words)).alias("kept"),
        ),
    ).drop("_of", "_of_mark", "_mark", "_measures", "_lost")


def keep_good_documents(
    docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id"
) -> DataFrame:
    """Documents that pass, without their host's boilerplate lines; same columns."""
    rest = F.filter(_lines(text), lambda line: ~F.array_contains("_lines", _line_key(line, host)))
    cleaned = F.when(F.col("_lines").isNotNull(), F.array_join(rest, "\n")).otherwise(F.col(text))
    kept = _judge(set_aside(docs, text, host, key), text, host, key).where("quality.kept")
    return put_back(kept.withColumn(text, cleaned), docs.columns, text, host, key)
