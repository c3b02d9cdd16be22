"""Quality rules, mixing, tokens, extraction and toxicity. All texts are made up for the tests."""

import base64
import os
import random
from collections import Counter

import pandas as pd
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxforge.llm import bpe, html_text, mixing, quality, simhash, token_counts, toxicity, url_filter
from fxforge.llm.batches import bound_text_batches

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ENCODER = bpe.PieceEncoder(bpe.read_rank_file(RANKS))


def tiktoken_ids(text):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


# Quality ------------------------------------------------------------------------


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \t\n\x0b\x0c\r\xa0#é", max_size=200))
def test_measures_match_their_definitions(text):
    words = regex.findall(quality.WORD, text)
    lines = [x for x in text.split("\n") if regex.search(quality.WORD, x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    want = (len(words), sum(map(len, words)), len(regex.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
    assert quality.text_measures(text) == want


def test_boilerplate_lines_go_and_good_documents_stay(spark):
    menu = "Home | Contact us | Legal notice"
    rows = [(i, f"{prose(i, 60)}\n{menu}\n{prose(i + 500, 30)}", "a", "x") for i in range(30)]
    rows += [(100, "\n".join([menu] * 12), "a", "x"), (101, None, "a", "x"), (102, "too short", None, "x")]
    rows += [(200 + i, prose(7, 50) + "\nA copied story, line by line", "b", "x") for i in range(40)]  # one text, many copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality string")
    judged = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect()}
    assert judged[100].lost_words == judged[100].n_words and not judged[100].kept
    assert judged[101].base_failed and judged[101].n_words == 0 and judged[102].base_failed
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert set(kept) == {*range(30), *range(200, 240)}
    assert kept[3] == f"{prose(3, 60)}\n{prose(503, 30)}" and kept[200].endswith("line by line")
    assert quality.keep_good_documents(docs.limit(0)).columns == docs.columns


def test_one_whole_document_of_many_near_copies_stays(spark):
    story = "\n".join(prose(900 + i, 40) for i in range(10))
    rows = [(i, f"{story} {prose(i, 1)}", "a") for i in range(60)] + [(100 + i, prose(i, 60), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(quality.keep_good_documents(docs)).collect()
    assert {r.text for r in kept if r.doc_id < 100} & {text for _, text, _ in rows[:60]}
    assert sum(r.doc_id >= 100 for r in kept) == 40


def test_one_of_many_loose_copies_stays_whole(spark):
    story = [prose(900 + i, 20) for i in range(10)]
    rows = [(i, "\n".join([*story, prose(i, 60)]), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert rows[0][1] in {r.text for r in quality.keep_good_documents(docs).collect()}


def test_boilerplate_of_any_length_goes_from_hosts_of_any_size(spark):
    licence = prose(1, 100)  # in 5 % of the documents
    rows = [(i, prose(10 + i, 300) + (f"\n{licence}" if i < 15 else ""), "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i: prose(10 + i, 300) for i in range(300)} | {0: rows[0][1]}  # the first one keeps it


# Mixing -------------------------------------------------------------------------


def targets(sizes):
    """Targets by repeated sharing of what limited sources leave."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_ = [n for n in names if n not in fixed]
        share = {n: rest * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = [n for n in open_ if share[n] >= 3 * sizes[n]]
        if not over:
            return fixed | share
        fixed |= {n: 3 * sizes[n] for n in over}


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_RUN", 100)
    rng = random.Random(2)
    many = {"a": 30, "b": 700, "c": 250, "d": 5, None: 200}
    rows = [(s, "w " * int(rng.paretovariate(1.2) * 5)) for s, n in many.items() for _ in range(n)]
    rows = [(i, t, s, "mine") for i, (s, t) in enumerate(rows)] + [(90_000, None, "a", "mine"), (90_001, "", "e", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string").repartition(5)
    mixed = mixing.plan_mix(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * r.mix.copies
        target[r.source] = r.mix.target
        assert 0 <= r.mix.copies <= 3 and r.mix["size"] == len((r.text or "").split())
    want = targets({s: size[s] for s in {r.source for r in mixed}})
    largest = max(r.mix["size"] for r in mixed)
    for source in target:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= 3 * largest
    assert Counter((r.doc_id, r.mix.copies) for r in mixing.plan_mix(docs).collect()) == Counter((r.doc_id, r.mix.copies) for r in mixed)
    assert mixing.mix_documents(docs).count() == sum(r.mix.copies for r in mixed)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


# Tokens -------------------------------------------------------------------------


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", " ", "\n", "'s", "12", "...", "　", "日本", "'", "don't", "\x00", "  "]), max_size=60).map("".join))
def test_chunks_are_stitched_to_the_library_encoding(text):
    parts = bpe.overlapping_chunks(text, 7)
    ids = bpe.stitch([bpe.encode_chunk(ENCODER, s, c) for s, c in parts])
    assert ids == ENCODER.encode(text)
    assert ENCODER.decode(ids) == text.encode()


def test_chunks_of_a_long_run_without_spaces_stay_within_bounds():
    for text in ("x" * 300_000 + " y", "a b" + "é" * 50_000 + "\t\n end " * 2000, "1" * 70_000):
        chunks = bpe.overlapping_chunks(text, 1000)
        assert sum(len(chunk) for _, chunk in chunks) < 3 * len(text)
        ends = [start + len(chunk) for start, chunk in chunks]
        assert ends[-1] == len(text) and all(start < end for (start, _), end in zip(chunks[1:], ends))


def test_encoding_of_short_and_long_texts(spark):
    texts = [None, "", "Hello  world's end\n\n", prose(1, 400), "x" * 3000, " " * 2000, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "l") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = bpe.encode_texts(docs, RANKS, chunk_chars=500).collect()
    assert {r.doc_id: [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)] for r in rows} == {
        i: tiktoken_ids(t or "") for i, t in enumerate(texts)
    }


def test_workers_get_long_texts_in_small_batches(spark):
    bound_text_batches(spark)
    docs = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("long text "), 2000).alias("text"))
    sizes = docs.mapInPandas(lambda frames: (pd.DataFrame({"n": [f["text"].str.len().sum()]}) for f in frames), "n long")
    sizes = [r.n for r in sizes.collect()]
    assert sum(sizes) == 400 * 20_000 and max(sizes) < 2_000_000


def test_totals_for_every_context_limit(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE", 10)
    lengths = [random.Random(4).randint(0, 60) for _ in range(1)] + [random.Random(i).randint(0, 60) for i in range(200)] + [None]
    got = token_counts.context_limit_totals(
        token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    ).collect()
    real = [n or 0 for n in lengths]
    assert {r.length for r in got} == set(real)
    for r in got:
        assert r.n_docs == real.count(r.length)
        assert r.docs_over == sum(n > r.length for n in real) and r.tokens_over == sum(n for n in real if n > r.length)
        assert r.truncated_tokens == sum(min(n, r.length) for n in real)


# Pages --------------------------------------------------------------------------

PAGE = """<!DOCTYPE html><html><head><title>Tab</title><script>var a = "</p>";</script></head><body>
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/x">More</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site and all of its pages work for you.</p></div>
<main><article><h1>Bread &amp; butter</h1><p>First <b>bold</b>&nbsp;
 line<br>goes on.<p>Unclosed &lt;p&gt;<div class="ad">Buy now</div><p>Short.</p>
<form><label>Mail</label><input></form><aside>Aside</aside></article>
<section id="comments"><p>I do not agree with this at all, and I said so to the author.</p></section></main>
<footer>&copy; Me</footer></body>"""


def test_article_text_is_extracted():
    assert html_text.main_text(PAGE) == "Bread & butter\nFirst bold line goes on.\nUnclosed <p>\nShort."
    plain = "The cat and the dog sat in the house, and it was one of the days that you would have liked to see. " * 3
    page = f"<body><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><h2>Cats</h2><p>{plain}</p><p>The end.</p></body>"
    assert html_text.main_text(page) == f"Cats\n{plain.strip()}\nThe end." or html_text.main_text(page) == f"{plain.strip()}\nThe end."
    for odd in (None, "", "<", "<p", "<a href='x>", "&#xZZ; &amp", "<article>" * 50, "text only"):
        assert isinstance(html_text.main_text(odd), str)


def test_short_and_foreign_articles_without_a_mark_are_found():
    menu = "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul>"
    short = ["The shop is closed.", "It will be open again in May, and all of us look forward to it.", "See you then."]
    body = "".join(f"<p>{p}</p>" for p in short)
    for page in (body, menu + body + menu, "<p>Closed.</p>"):
        assert html_text.main_text(page) == ("Closed." if "Closed" in page else "\n".join(short))
    finnish = "Kissa istui talon katolla koko pitkän päivän, eikä kukaan naapureista huomannut sitä ennen iltaa. " * 3
    assert html_text.main_text(f"{menu}<p>{finnish}</p><p>{finnish[:99]}</p>{menu}") == f"{finnish.strip()}\n{finnish[:99].strip()}"
    assert html_text.main_text(menu + "<p>(c) Me</p>") == ""


def test_block_rules_decide_inside_a_marked_article():
    plain = "The cat and the dog sat in the house, and it was one of the days that you would have liked to see. " * 3
    links = "<ul>" + "<li><a href=1>Another story of ours</a>" * 3 + "</ul>"
    few_function_words = "Ingredients: flour, yeast, butter, milk, sugar, eggs, salt, lemon zest, vanilla, almonds, raisins."
    page = f"<article><h1>Cake</h1><p>{plain}</p><p>{few_function_words}</p>{links}</article>"
    assert html_text.main_text(page) == f"Cake\n{plain.strip()}\n{few_function_words}"
    assert html_text.main_text(f"<article><p>Closed.</p>{links}</article>") == "Closed."


def test_class_words_do_not_drop_what_holds_the_article():
    text = "<p>The first part.</p><p>The second part.</p>"
    comments = "<div class=comments><article class=comment><p>I do not agree.</p></article></div>"
    for page in (
        f"<div class='page with-sidebar'><div class=sidebar>Side</div><article>{text}</article>{comments}</div>",
        f"<div class=related><article>Card</article></div><main class='has-sidebar'>{text}</main>{comments}",
        f"<main><div class='share-bar-on'><article class='post comments-open'>{text}{comments}</article></div></main>",
        f"<article class='post comments-open'>{text}<article class=comment>No.</article></article>",
    ):
        assert html_text.main_text(page) == "The first part.\nThe second part."
    plain = f"<div class='page with-sidebar'><h1>A title of the page</h1>{text * 3}</div>"
    assert html_text.main_text(plain).count("part.") == 6


def test_url_rules_reach_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'
    rows = [
        (1, "https://shop.example.com/en/a", ""), (2, "http://WWW.Example.com/en/b", ""), (3, "http://x.net/fr/c?q#f", None),
        (4, "http://alias.org/1", canonical.format("http://x.net/es/other")),
        (5, "http://alias.org/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (6, "http://free.org/1", canonical.format("http://x.net/fr/c") + canonical.format("https://www.example.com/en/b")),
        (7, None, canonical.format("http://x.net/fr/c")), (8, "no scheme", ""), (9, "http://badcom/x", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got == {
        1: ("shop.example.com", "/en/a", "example.com/en/", "block"), 2: ("www.example.com", "/en/b", "www.example.com/en/", "allow"),
        3: ("x.net", "/fr/c", "net/fr/", "block"), 4: ("alias.org", "/1", None, "block"), 5: ("alias.org", "/2", None, "block"),
        6: ("free.org", "/1", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("badcom", "/x", None, "allow"),
    }


# Toxicity -----------------------------------------------------------------------


def test_toxicity_is_learned_from_labels(spark):
    insults = ["vilewort", "nastling", "crudbag"]  # invented
    rows = [(i, prose(i, 40) + (f" you {insults[i % 3]} there " if i % 4 == 0 else " ") + prose(i + 900, 20)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, "x"), (9_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(spark, "text", model).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 97 and all(0 <= s <= 1 for s in scores.values()) and 9_000 in scores
    nothing = toxicity.train(docs, labels.limit(0))
    assert docs.limit(1).select(toxicity.toxicity_score(spark, "text", nothing)).first()[0] == 0.5
