"""Ready-made jobs and the whole pipeline over the given tables, against plain recomputations."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
import tiktoken
import xxhash

import corpus_pipeline
from fxforge.llm import bpe, jobs
from fxforge.llm.simhash import MAX_BITS
from fxforge.plans.publish import stage

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def fingerprint(text):
    """Bit by bit, from the definition."""
    words = WORD.findall(text.lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            least = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= MAX_BITS)
            changed |= least < group[a]
            group[a] = min(least, group[a])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, tables).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_passages(spark, tables, texts):
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    want = {}
    for doc, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[doc] = (len(t), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, tables).collect()} == want


def test_encoded_documents_and_token_totals(spark, tables, texts):
    ranks = bpe.PieceEncoder(bpe.read_rank_file(jobs.rank_file())).token_bytes
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={b: i for i, b in ranks.items()}, special_tokens={})
    ids = {i: plain.encode_ordinary(t.decode()) for i, t in texts.items()}
    packed = {i: b"".join(n.to_bytes(4, "little") for n in found) for i, found in ids.items()}
    got = {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, tables).collect()}
    assert got == {i: (len(ids[i]), sha256(packed[i]).hexdigest(), sha256(t).hexdigest()) for i, t in texts.items()}
    totals = jobs.token_totals_by_context(spark, tables)
    assert "ArrowEvalPython" not in totals._jdf.queryExecution().toString()  # texts are encoded before, once
    lengths = [len(found) for found in ids.values()]
    assert {r.length: r.truncated_tokens for r in totals.collect()} == {n: sum(min(n, m) for m in lengths) for n in set(lengths)}


def test_document_quality_and_mix(spark, tables, texts):
    for r in jobs.document_quality(spark, tables).collect():
        text = texts[r.doc_id].decode()
        words = [w.decode() for w in WORD.findall(texts[r.doc_id])]
        lines = [line for line in text.split("\n") if WORD.search(line.encode())]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        measures = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == failed and not (failed and r.kept)
    mixed = jobs.source_mix(spark, tables).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert sum({r.source_size: r.target for r in mixed}.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in mixed)


def test_toxicity_of_unseen_labels(spark, tables):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scored = jobs.toxicity_scores(spark, tables).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in scored)
    unseen = [(r.predicted, labels[r.doc_id]) for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in unseen) >= 0.9 * len(unseen)


def test_addresses_and_neighbours(spark, tables):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for r in jobs.url_verdicts(spark, tables).collect():
        fits = [n for n in rules if f".{r.host}".endswith(f".{n.split('/')[0]}") and r.path.startswith(n[n.index("/"):])]
        assert r.rule == max(fits, key=len, default=None) and (not fits or r.verdict == rules[r.rule])
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    found = jobs.nearest_vectors(spark, tables).collect()
    right = total = 0
    for query in {r.query_id for r in found}:
        near = sorted((sum((a - b) ** 2 for a, b in zip(v, vectors[query])), i) for i, v in vectors.items() if i != query)[:10]
        right += len({i for _, i in near} & {r.vec_id for r in found if r.query_id == query})
        total += len(near)
    assert right >= 0.9 * total and {r.query_id for r in found} == {i for i in vectors if i % 100 == 0}


def test_pipeline_leaves_no_long_passage_twice(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, apply in corpus_pipeline.STAGES[:3]:
        docs = stage(apply(spark, docs, tables), "kept")
        assert docs.columns == columns, name
    seen = Counter()
    for r in docs.collect():
        words = (r.text or "").split()
        seen.update({tuple(words[i : i + 50]) for i in range(len(words) - 49)})
    assert seen and max(seen.values()) == 1
    tokens = corpus_pipeline.run(spark, tables)
    assert set(tokens.columns) == set(columns) - {"text"} | {"token_ids"} and tokens.count() > 0
