"""Deduplication against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from fxforge.llm import repeats, simhash, suffix_dedup
from fxforge.llm.components import connected_components
from fxforge.llm.repeats import repeated_windows

LENGTH = suffix_dedup.MIN_LENGTH


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))


def union(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("alphabet", [b"a", b"ab", bytes([0, 255, 10])])
def test_transform_finds_the_windows_that_counting_finds(alphabet):
    rng = random.Random(3)
    for length in (21, 22, 40, 70):
        shared = bytes(rng.choices(alphabet, k=200))
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(0, 40))) + shared[rng.randint(0, 60) : rng.randint(60, 200)]
            + bytes(rng.choices(alphabet, k=rng.randint(length, 90)))
            for _ in range(9)
        ]
        windows = np.array([rng.randint(1, len(s) - length + 1) for s in strings])
        copies = np.array([rng.choice([1, 1, 2]) for _ in strings])
        seen = Counter()
        for s, w, n in zip(strings, windows, copies):
            for i in range(w):
                seen[s[i : i + length]] += n
        found = repeated_windows(strings, windows, copies, length)
        for s, w, runs in zip(strings, windows, found):
            assert [i for a, b in runs for i in range(a, b)] == [i for i in range(w) if seen[s[i : i + length]] > 1]


@pytest.mark.parametrize("size", [(1 << 21) - 100_000, 3_300_000])
def test_transform_of_more_places_than_short_ranks_can_number(size):
    rng = np.random.default_rng(size)
    # A passage in many surroundings, each copy cut at other places.
    passage = rng.bytes(300)
    strings = []
    for i in range(size // 1000):
        begin, end = sorted(rng.integers(0, 300, 2))
        strings.append(rng.bytes(400) + passage[begin:end] + rng.bytes(599 - end + begin))
    length = 40
    seen = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
    windows = np.array([len(s) - length + 1 for s in strings])
    found = repeated_windows(strings, windows, np.ones(len(strings), int), length)
    for s, w, runs in zip(strings, windows, found):
        assert [i for a, b in runs.tolist() for i in range(a, b)] == [i for i in range(w) if seen[s[i : i + length]] > 1]


def test_transform_needs_little_memory_for_each_byte():
    data = random.Random(1).randbytes(400_000)
    tracemalloc.start()
    repeated_windows([data], np.array([len(data) - 399]), np.array([1]), 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70 * len(data)


def test_too_many_symbols_are_refused(monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SYMBOLS", 99)
    one = np.ones(2, int)
    assert len(repeated_windows([b"a" * 48, b"a" * 49], one, one, 40)) == 2
    with pytest.raises(ValueError):
        repeated_windows([b"a" * 49, b"a" * 49], one, one, 40)


def expected_rest(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d) + 1, int)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                covered[i] += 1
                covered[i + LENGTH] -= 1
        keep = np.cumsum(covered)[: len(d)] == 0
        spans = int((np.diff((~keep).astype(int), prepend=0) == 1).sum())
        out.append((hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[keep])).hexdigest(), spans))
    return out


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED_BYTES, 900, 0])
def test_repeated_strings_are_removed_everywhere(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", crowded)
    passage = words(0, 120)
    texts = [
        None, "", "short", words(1, 300), words(1, 300), words(2, 200) + passage + words(3, 50), passage[7:] + words(4, 90),
        "é" * 450, "no no " * 200, words(5, 400), words(6, 80) + passage[:LENGTH - 40] + words(7, 80),
        words(8, 150) + "\x00" + words(8, 150), passage,
    ]
    rows = [(i if i % 4 else None, t, "kept as it is") for i, t in enumerate(texts)]
    rows += [rows[3], rows[9]]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string").repartition(3)
    got = Counter(
        (r.text, hashlib.sha256(bytes(r.repeats.kept)).hexdigest(), len(r.repeats.spans))
        for r in suffix_dedup.remove_repeats(docs).collect()
    )
    assert got == Counter((r[1], *e) for r, e in zip(rows, expected_rest([r[1] for r in rows])))
    assert suffix_dedup.drop_repeats(docs).columns == docs.columns
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_a_region_of_equal_rows_is_searched_once():
    region = (1, 2, 3, 5, words(1, 90)[: LENGTH + 4].encode())
    frame = pd.DataFrame([region] * 3, columns=["key", "region", "copies", "windows", "bytes"])
    found = suffix_dedup._blocks_of_repeats(LENGTH)(frame)
    assert found["runs"].tolist() == [[{"start": 0, "stop": 5}]]


@pytest.mark.parametrize("unit", ["-", "so it is ", words(11, 16)])
def test_a_text_going_round_has_few_regions(unit):
    """However long it goes on, and at every length of the keys, each window is in one region."""
    text = words(1, 90) + unit * (9000 // len(unit)) + words(2, 90)
    n = len(text.encode()) - LENGTH + 1
    inside = None
    for share in suffix_dedup.KEY_SHARES:
        found = suffix_dedup.text_regions(text, LENGTH, int(LENGTH * share), inside)
        inside = [dict(zip(found, row)) for row in zip(*(column.tolist() for column in found.values()))]
        held = Counter()
        for r in inside:
            step = r["reach"] // max(1, r["times"] - 1)
            held.update(r["start"] + turn * step + i for turn in range(r["times"]) for i in range(r["windows"]))
        assert held == Counter(range(n))
        assert not [r for r in inside if 1500 < r["start"] < 7000]


def test_shorter_passages_go_from_both_texts(spark):
    """Two documents share 55 words of fewer than 400 bytes, and have columns of unlucky names."""
    shared = " ".join("".join(random.Random(i).choices("aeinorst", k=1 + i % 8)) for i in range(55))
    assert 200 < len(shared) < LENGTH
    rows = [(1, f"{words(1, 60)} {shared} {words(2, 60)}"), (2, f"{words(3, 60)} {shared}"), (3, words(4, 200)), (4, None)]
    docs = spark.createDataFrame([(*r, 1, "m", 2) for r in rows], "doc_id long, text string, _id int, _mark string, _spans int")
    assert suffix_dedup.drop_repeats(docs).orderBy("doc_id").collect() == docs.collect()
    cut = suffix_dedup.drop_repeats(docs, length=200).orderBy("doc_id")
    assert cut.columns == docs.columns
    got = [r.text for r in cut.collect()]
    assert got[2:] == [rows[2][1], None] and shared not in got[0] + got[1]
    assert len(got[0]) + len(shared) <= len(rows[0][1]) + 2 and got[1].startswith(words(3, 60))


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)] + [(5000, 5000), (7, None)]
    edges += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(70)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if b is not None and a != b]
    want = union(real, {n for e in real for n in e})
    groups, wanted = defaultdict(set), defaultdict(set)
    for r in found:
        groups[r.root].add(r.node)
    for node, root in want.items():
        wanted[root].add(node)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_fingerprints_link_within_two_bits(spark):
    rng = random.Random(9)
    prints = set()
    for _ in range(12):
        near = rng.getrandbits(64)
        for _ in range(12):
            near ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) * rng.randrange(2)
            prints.add(near - (near >> 63 << 64))
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert sorted((r.a, r.b) for r in links) == sorted(close)


def test_every_pair_of_bits_is_looked_up(spark):
    """Around one fingerprint with mixed bits: all 2,080 others within two bits, and some at three."""
    centre = 0x5A3C_96E1_0FF0_8001
    near = {centre ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)} | {centre ^ (1 << i) for i in range(64)}
    far = {centre ^ (7 << i) for i in range(0, 62, 5)}
    signed = {p - (p >> 63 << 64) for p in near | far | {centre}}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    reached = {(r.a if r.a != centre else r.b) % (1 << 64) for r in links.where((F.col("a") == centre) | (F.col("b") == centre)).collect()}
    assert reached == near


def fingerprint_by_definition(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64(s.encode("utf-8"), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_lookups_of_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    simhash.fingerprint_links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_follow_their_definition():
    texts = [None, "", " \t\n", "one", "One TWO", "a b a b a b a b", "Élan\u00a0vital \x1c É", words(3, 500), "x " * 70_000]
    assert [simhash.simhash(t) for t in texts] == [fingerprint_by_definition(t) for t in texts]


def test_near_duplicate_groups(spark):
    text = words(1, 400)
    texts = [text, text + " x", None, "", " \n", "one two", "ONE  two", words(2, 300), text.upper().replace("É", "é")]
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)] + [(None, text), (10, text)], "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs).collect()
    marks = {t: simhash.simhash(t) for t in [*texts]}
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in rows if r.doc_id} == {(i + 10, marks[t]) for i, t in enumerate(texts)}
    group = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert group[12] == group[13] == group[14] == 12 and group[15] == group[16] == 15 and group[10] == group[18] == 10
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).select("doc_id").collect()]
    assert sorted(k for k in kept if k) == sorted(set(group.values())) and None in kept
    assert simhash.near_duplicate_groups(docs.where(F.lit(False))).count() == 0
