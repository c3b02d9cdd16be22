"""Which conversations begin alike, and how many tokens shared beginnings could save.

Every beginning of a conversation is a node of a trie. Whole conversations are collapsed
first: equal ones become one sequence with a weight and the list of those that end there.
Sequences that begin another one are told from leaves by an anti-join. Only then are the
sequences' beginnings listed and added up, by weight, so copies cost nothing.

A node is known by two hashes of its turns. A hash adds up one number per turn and place,
so that it can be continued from one range of turns to the next: a conversation of any
length is dealt over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxforge.plans.publish import stage

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["a", "b"]
ROOT = 0
# Turns of one conversation, or ids of conversations that end alike, taken by one task at a time.
TURNS_PER_CELL = 4096
IDS_PER_CELL = 4096
# Tasks that share the children of one node.
SALTS = 8


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, from 1, within each group in the given order (NULL first).

    The rows are sorted into ranges across all groups, so a group of any size is split;
    places continue from one range to the next.
    """
    ranges = stage(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy(group, "_range")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = ranges.withColumn("place", place).join(starts, [group, "_range"])
    return placed.withColumn("place", F.col("place") + F.col("_before")).drop("_range", "_before")


def _exact(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def _cell(place: Column) -> Column:
    return F.floor((place - 1) / TURNS_PER_CELL)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its node, the node before, and words up to it.

    ``id, depth, a, b, up_a, up_b, words`` (of the last turn) and ``total`` (of all turns).
    """
    said = turns.select("id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = said.select(
        "id",
        "turn",
        F.xxhash64("role", "text").alias("p"),
        F.xxhash64("text", "role", F.lit(1)).alias("q"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    placed = stage(
        numbered(hashed, "id", "turn", "p", "q").select(
            "id",
            "place",
            _cell(F.col("place")).alias("cell"),
            F.xxhash64("p", "place").cast("decimal(20,0)").alias("p"),
            F.xxhash64("q", "place").cast("decimal(20,0)").alias("q"),
            "words",
        ),
        "placed_turns",
    )
    summed = ("p", "q", "words")
    earlier = Window.partitionBy("id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("id", "cell")
        .agg(*[F.sum(c).alias(c) for c in summed])
        .select("id", "cell", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in summed])
    )
    so_far = Window.partitionBy("id", "cell").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.select("*", *[F.sum(c).over(so_far).alias(f"{c}_sum") for c in summed]).join(starts, ["id", "cell"])
    up_to = {c: F.col(f"{c}_before") + F.col(f"{c}_sum") for c in summed}

    def node(c: str) -> Column:
        return F.xxhash64(_exact(up_to[c]), "place")

    def node_before(c: str) -> Column:
        return F.when(F.col("place") == 1, F.lit(ROOT)).otherwise(F.xxhash64(_exact(up_to[c] - F.col(c)), F.col("place") - 1))

    return sums.select(
        "id",
        "cell",
        F.col("place").alias("depth"),
        node("p").alias("a"),
        node("q").alias("b"),
        node_before("p").alias("up_a"),
        node_before("q").alias("up_b"),
        "words",
        up_to["words"].alias("total"),
    )


def _hash_ids(frames):
    """Digest of each node's ids, from rows sorted by node and id; ids are never all in memory."""
    node, digest = None, None
    for frame in frames:
        done = []
        for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def end_digests(finals: DataFrame) -> DataFrame:
    """Per node, SHA-256 of the ids of conversations ending there, ascending and comma-joined."""
    cells = finals.groupBy(*NODE, F.floor(F.col("id") / IDS_PER_CELL).alias("cell")).agg(
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids")  # at most IDS_PER_CELL, as ids are unique
    )
    in_order = cells.repartition(*NODE).sortWithinPartitions(*NODE, "cell")
    return in_order.mapInPandas(_hash_ids, "a long, b long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    Turns are taken in order of ``turn`` (NULL first, ties in a fixed order); a NULL role or
    text counts as empty. ``conversations`` may list ids (integers) that include those of
    conversations without turns, which end at the root. Rows without an id take no part, other
    columns are ignored, and without conversations there is no node.

    Columns: the key (smallest conversation that begins so), ``depth``, ``parent_<key>``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below), ``saved_tokens``
    (words that need not be read again if every node at or below is read once), and
    ``ends_sha256`` (digest of the ids of conversations that end here).
    """
    turns = turns.select(*[F.col(c).alias(name) for c, name in ((key, "id"), (turn, "turn"), (role, "role"), (text, "text"))])
    turns = turns.where(F.col("id").isNotNull())
    prefixes = stage(_prefixes(turns), "prefixes")

    whole = prefixes.groupBy("id").agg(F.max_by(F.struct("a", "b", "depth", "total"), "depth").alias("end")).select("id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
        root = [F.lit(ROOT).cast("long").alias(c) for c in ("a", "b", "depth", "total")]
        whole = whole.unionByName(ids.join(whole, "id", "left_anti").select("id", *root))
    whole = stage(whole, "whole_conversations")
    sequences = stage(
        whole.groupBy(*NODE).agg(
            F.min("id").alias("id"), F.count("*").alias("weight"), F.first("depth").alias("length"), F.first("total").alias("all_words")
        ),
        "sequences",
    )

    def paths(of: DataFrame) -> DataFrame:
        """All beginnings of the sequences ``of``, with its columns."""
        of = of.drop(*NODE)
        cells = of.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), _cell(F.col("length")))))
        start = [F.lit(ROOT).cast("long").alias(c) for c in ("depth", "a", "b", "words", "total")]
        nowhere = [F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")]
        return (
            prefixes.join(cells.where("length > 0"), ["id", "cell"]).drop("cell").unionByName(of.select("*", *start, *nowhere))
        )

    listed = paths(sequences)
    inner = listed.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("id", F.lit(1).alias("leaf"))
    # A node belongs to the smallest sequence through it. On any path these are the last nodes,
    # so sums over subtrees need no walk: each sequence brings the words of its own nodes.
    owned = listed.groupBy(*NODE).agg(F.min("id").alias("id"), F.first("words").alias("words")).groupBy("id").agg(F.sum("words").alias("own_words"))
    known = sequences.join(leaves, "id", "left").join(owned, "id", "left").fillna(0, ["leaf", "own_words"])

    before = F.first(F.col("total") - F.col("words"))
    first = F.min(F.struct("id", "all_words", "own_words"))
    all_read = F.sum(F.col("weight") * F.col("all_words")) - F.sum("weight") * before
    read_once = F.sum("own_words") - first["own_words"] + first["all_words"] - before
    nodes = stage(
        paths(stage(known, "known_sequences"))
        .groupBy(*NODE)
        .agg(
            F.min("id").alias("id"),
            F.first("depth").alias("depth"),
            F.first("up_a").alias("up_a"),
            F.first("up_b").alias("up_b"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").cast("long").alias("n_leaves"),
            (all_read - read_once).alias("saved_tokens"),
        ),
        "nodes",
    )
    up = [F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    salted = nodes.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    parents = nodes.join(children, NODE, "left_semi").select(
        F.col("a").alias("up_a"),
        F.col("b").alias("up_b"),
        F.col("id").alias("parent"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"),
    )
    return (
        salted.join(parents, ["up_a", "up_b", "salt"], "left")
        .join(children, NODE, "left")
        .join(end_digests(whole), NODE, "left")
        .select(
            F.col("id").alias(key),
            "depth",
            F.col("parent").alias(f"parent_{key}"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
