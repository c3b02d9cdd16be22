"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints within two differing bits of each other are linked, and linked documents
form a group. A fingerprint is cut into four segments, and there is a table for each of
them, which lists all fingerprints by their other three segments. Where two fingerprints
differ in one segment only, they stand in one list of its table. Where they differ by a
bit in each of two, a look-up in the table of the later one finds the partner once the
bit of the earlier one is flipped. What the tables give is then compared in full.

Only distinct fingerprints are looked up, so exact copies cost nothing. Those of one list
share 48 bits, which keeps lists short within dense groups of near copies too, and no
fingerprint has more than 2,080 others within two bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from fxforge.llm.columns import put_back, set_aside
from fxforge.llm.components import connected_components
from fxforge.plans.publish import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
SEGMENTS, SEGMENT_BITS = 4, 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes.

    Upper-case A-Z count as lower case. Fewer words than a shingle make one shingle;
    no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for begin in range(0, n, 1 << 16):
        part = hashes[begin : begin + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprints as signed 64-bit integers."""
    return pd.Series([simhash(t) for t in texts], dtype="uint64").astype("int64")


def _bits(*places: int) -> int:
    """Number with the given bits set, as a signed 64-bit integer."""
    number = sum(1 << place for place in places)
    return number - (number >> 63 << 64)


def _segment(number: int) -> range:
    return range(number * SEGMENT_BITS, (number + 1) * SEGMENT_BITS)


def _numbers(rows: list[tuple[int, ...]], *names: str) -> Column:
    """A constant array of structs of whole numbers."""
    return F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, row)]) for row in rows])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of fingerprints (distinct ``fingerprint``) within ``MAX_BITS``.

    Of two that differ in a bit, one has it unset. So only unset bits are flipped for a
    look-up, and the partner need not look back.
    """
    listed_by = [(table, _bits(*(set(range(64)) - set(_segment(table))))) for table in range(SEGMENTS)]
    balls = [
        (table, others, flip)
        for table, others in listed_by
        for flip in (0, *[_bits(bit) for earlier in range(table) for bit in _segment(earlier)])
    ]
    tables = prints.select(F.col("fingerprint").alias("listed"), F.inline(_numbers(listed_by, "table", "others")))
    tables = tables.select("table", F.col("listed").bitwiseAND(F.col("others")).alias("key"), "listed")
    wanted = prints.select("fingerprint", F.inline(_numbers(balls, "table", "others", "flip")))
    wanted = wanted.where(F.col("fingerprint").bitwiseAND(F.col("flip")) == 0).select(
        "table", F.col("fingerprint").bitwiseOR(F.col("flip")).bitwiseAND(F.col("others")).alias("key"), "fingerprint"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("listed")))
    # Spark estimates both sides as if each fingerprint gave one row, and would broadcast dozens for each.
    found = wanted.hint("merge").join(tables, ["table", "key"]).where(distance.between(1, MAX_BITS))
    return found.select(F.least("fingerprint", "listed").alias("a"), F.greatest("fingerprint", "listed").alias("b")).distinct()


def near_copies(prints: DataFrame) -> DataFrame:
    """``node, root`` of every fingerprint (distinct ``fingerprint``) that is linked to another."""
    return stage(connected_components(fingerprint_links(prints)), "roots")


def _members(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``id, mark, fingerprint, root, component_id`` of every row; ``mark`` is the text's hash."""
    marked = stage(
        docs.select(
            F.col(key).alias("id"), F.xxhash64(text).alias("mark"), fingerprint(F.col(text)).alias("fingerprint")
        ),
        "prints",
    )
    prints = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_prints")
    linked = prints.join(near_copies(prints).withColumnRenamed("node", "fingerprint"), "fingerprint").select(
        "fingerprint", "root", "first_id"
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    reached = stage(linked.join(smallest, "root").select("fingerprint", "root", "smallest"), "reached")
    groups = stage(
        prints.join(reached, "fingerprint", "left").select(
            "fingerprint",
            F.coalesce("root", "fingerprint").alias("root"),
            F.coalesce("smallest", "first_id").alias("component_id"),
        ),
        "groups",
    )
    return marked.join(groups, "fingerprint")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links, the row's own included.
    NULL and empty texts have fingerprint 0 and are linked like any other. Rows without
    a key get no ``component_id`` of their own but take that of their group. The key
    column keeps its name.
    """
    return _members(docs, text, key).select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group, the one with the smallest key; same columns.

    Rows without a key are kept. Where that key stands on several rows of the group, one
    of them stays; its rows in other groups are judged there.
    """
    chosen = (
        _members(docs, text, key)
        .where("id = component_id")
        .groupBy("root")
        .agg(F.min(F.struct("id", "mark")).alias("first"))
        .select("first.*")
    )
    rows = set_aside(docs.where(F.col(key).isNotNull()), text, key).withColumn("_mark", F.xxhash64(text))
    same = (F.col(key) == F.col("id")) & (F.col("_mark") == F.col("mark"))
    one = F.row_number().over(Window.partitionBy(key, "_mark").orderBy("_mark"))
    kept = rows.join(chosen, same, "left_semi").withColumn("_row", one).where("_row = 1")
    return put_back(kept, docs.columns, text, key).unionByName(docs.where(F.col(key).isNull()))
