"""The trie of conversation beginnings against one built in memory. All turns are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest

from fxforge.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, salt int"


def expected(turns, ids):
    """Rows of the trie, straight from the definition."""
    rebuilt = {c: () for c in ids}
    for c, _, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        rebuilt[c] += ((role or "", text or ""),)
    members = defaultdict(list)
    for c, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        leaves = not children[node]
        for child in children[node]:
            more = below(child)
            saved, leaves = saved + more[0], leaves + more[1]
        return saved, int(leaves)

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        saved, leaves = below(node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     len(children[node]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


def compare(spark, turns, ids=()):
    table = spark.createDataFrame(turns, SCHEMA).repartition(3)
    listed = spark.createDataFrame([(c,) for c in ids], "conv_id long") if ids else None
    got = [tuple(r) for r in prefix_trie.prefix_trie(table, listed).collect()]
    assert sorted(got, key=str) == sorted(expected(turns, set(ids) | {t[0] for t in turns if t[0] is not None}), key=str)
    return got


def said(conv, *texts):
    return [(conv, i, "user" if i % 2 == 0 else "assistant", t, "x", 1) for i, t in enumerate(texts)]


def test_branches_copies_and_conversations_without_turns(spark):
    turns = [
        *said(9, "hi there", "yes", "go on"), *said(2, "hi there", "yes", "go on"), *said(10, "hi there", "yes"),
        *said(4, "hi there", "no\tnot at  all"), *said(1, "hi there"), *said(7, "bye"), *said(100, "hi there", "yes", "go on", "end here now"),
        (5, None, None, None, None, None), (5, 0, "user", "", None, None), (6, None, "", "", None, None),
    ]
    got = compare(spark, turns, ids=[1, 2, 3, 30, 5])
    assert sha256(b"3,30").hexdigest() in {r[7] for r in got}


def test_random_families(spark, monkeypatch):
    """Few texts and short cells, so beginnings meet often and long conversations are cut."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_CELL", 3)
    monkeypatch.setattr(prefix_trie, "IDS_PER_CELL", 4)
    turns = []
    for c in range(-5, 90):
        turns += said(c, *["ab a"[(c * 7 + i * i) % (2 + c % 3) :] for i in range((c * 5) % 11)])
    compare(spark, turns, ids=range(-5, 95))


def test_one_conversation_and_none(spark):
    turns = said(3, *["again and again"] * 500)
    assert len(compare(spark, turns)) == 501
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(nothing).collect() == [] and prefix_trie.prefix_trie(nothing, nothing).collect() == []
    no_id = spark.createDataFrame([(None, 1, "user", "lost", None, None)], SCHEMA)
    assert prefix_trie.prefix_trie(no_id, no_id).collect() == []


@pytest.mark.parametrize("parts", [1, 7])
def test_places_continue_across_ranges(spark, parts):
    rows = spark.createDataFrame([("one", i) for i in range(300)] + [("two", None), ("two", 5)], "g string, v int")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {(r.g, r.v): r.place for r in prefix_trie.numbered(rows, "g", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert got == {("one", i): i + 1 for i in range(300)} | {("two", None): 1, ("two", 5): 2}
