"""Extra columns and repeated keys in documents. All texts are made up for the tests."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from fxforge.llm import bpe, mixing, quality, simhash, suffix_dedup, toxicity, url_filter

EXTRA = ["quality", "mix", "repeats", "id", "mark", "row", "others", "col1", "size", "host", "root", "a.b"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize(
    "keep",
    [quality.keep_good_documents, simhash.drop_near_duplicates, suffix_dedup.drop_repeats, mixing.mix_documents],
)
def test_extra_columns_keep_their_values(spark, keep):
    rows = [(i, prose(i, 90), "web", *[f"{c} {i}" for c in EXTRA]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *EXTRA])
    kept = keep(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted(map(tuple, kept.collect())) == rows


@pytest.mark.parametrize(
    "judge, added",
    [
        (quality.judge_quality, ["quality"]), (mixing.plan_mix, ["mix"]), (suffix_dedup.remove_repeats, ["repeats"]),
        (url_filter.filter_urls, ["host", "path", "rule", "verdict"]),
    ],
)
def test_names_used_inside_an_operator_are_free_outside(spark, judge, added):
    names = ["_of", "_id", "_mark", "_size", "_run", "_draw", "_alias", "_blocked", "_spans", "_lines", "_lost", "_source", "_others"]
    rows = [(i, prose(i, 30), "web", f"http://{i}.org/", "", *[f"{c} {i}" for c in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "url", "html", *names])
    judged = judge(judge(docs))  # its own columns are replaced
    assert judged.columns == [*docs.columns, *added]
    assert sorted(tuple(r)[: len(docs.columns)] for r in judged.collect()) == rows


def test_encoding_keeps_extra_columns_of_long_and_short_texts(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"  # every byte is a token
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    rows = [(i, prose(i, 5 + 60 * i), *[f"{c} {i}" for c in EXTRA]) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *EXTRA])
    got = bpe.encode_texts(docs, str(ranks), chunk_chars=100).orderBy("doc_id").collect()
    assert [(r[0], *r[1:-1]) for r in got] == [(r[0], *r[2:]) for r in rows]
    assert [bytes(r.token_ids)[::4].decode() for r in got] == [r[1] for r in rows]
    texts = bpe.encode_texts(docs.select("text"), str(ranks), chunk_chars=100)
    assert texts.columns == ["token_ids"] and texts.count() == 4


def test_a_key_on_different_texts_loses_no_group(spark):
    first, second, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, first), (5, second), (5, second), (7, second), (9, third), (9, first)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(5, first), (5, second), (9, third)])


def test_a_labelled_key_may_stand_on_many_texts(spark):
    docs = spark.createDataFrame([(1, prose(i, 9)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    slots, weights = toxicity.train(docs, labels, max_rows=10)
    assert len(slots) == len(weights)
    assert toxicity.train(docs.where(F.lit(False)), labels)[0].size == 0


def test_urls_without_a_scheme_have_no_aliases(spark):
    link = '<link rel="canonical" href="http://a.net/es/x">'
    pages = spark.createDataFrame([(1, "no scheme", link), (2, "other", ""), (3, "http://b.org/", link)], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert verdicts == {1: "allow", 2: "allow", 3: "block"}
