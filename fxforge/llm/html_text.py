"""Main text of web pages by block rules in two passes.

Markup cuts a page into blocks. The first pass judges each block by itself, from its
length, the share of its text in links and the share of frequent function words; the
second lets short or doubtful blocks inherit the label of the nearest decided ones.
If no block of a page is long enough to be sure of, neighbouring blocks count together.
Elements that are never article text are skipped. Where a page marks its article, only
blocks inside it are candidates, and few function words leave a block undecided instead of
speaking against it.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORT, LONG = 70, 200
MAX_LINK_SHARE = 0.5
LOW_STOP_SHARE, HIGH_STOP_SHARE = 0.2, 0.3

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a about all an and are as at be been but by can for from had has have he her his i if in is it its
    not of on or our she so that the their there they this to was we were what which who will with you
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas
    plus pour qu que qui sa se ses son sont sur un une vous
    aber als am an auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich
    im in ist mit nach nicht noch oder sich sie sind so über um und von war wie wir zu zum zur
    al como con del el ella en era es esta fue ha hay la las lo los más me no o para pero por se si sin
    sobre su sus también un una y ya
    """.split()
)

INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr
    """.split()
)
RAW = "script|style|noscript|template|textarea|title|iframe|svg|math|select|object|canvas|audio|video"
SKIPPED = frozenset("head nav footer aside form button dialog menu".split())
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    """
    ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer form gdpr login menu modal nav
    navbar navigation newsletter notice notices notification popup promo promotion related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
    """.split()
)
# Elements without an end tag of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An unclosed one of these ends where the next block starts.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*>)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|display\s*:\s*none""", re.I)
_NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_LETTERS = re.compile(r"[^\W\d_]+")


class Block:
    __slots__ = ("parts", "linked", "declared")

    def __init__(self, declared: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.declared = declared


def _hidden(attributes: str) -> bool:
    return bool(_HIDDEN.search(attributes))


def _surrounds(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    names = " ".join(_NAMES.findall(attributes))
    words = {w.lower() for w in _NAME_WORD.findall(names)}
    return not words.isdisjoint(SURROUNDINGS)


def _around_content(html: str) -> set[int]:
    """Where the elements start that hold the page's content, whatever their class says.

    The content is the first <main> and the first <article> in it, or else the first
    <article>, or else the first <h1>. Later articles may be comments or teasers, so what
    holds only those is judged by its class.
    """
    first: dict[str, set[int]] = {}
    open_elements: dict[str, list[int]] = {}
    for token in _TOKEN.finditer(html):
        name = (token[3] or "").lower()
        if not name or name in VOID or name in SELF_ENDING:
            continue
        places = open_elements.setdefault(name, [])
        if token[2]:
            if places:
                places.pop()
            continue
        places.append(token.start())
        if name in ("main", "article", "h1") and name not in first:
            if name == "main":
                first.clear()
            elif "main" in first and not open_elements["main"]:
                continue
            first[name] = {place for places in open_elements.values() for place in places}
    if "main" in first or "article" in first:
        return first.get("main", set()) | first.get("article", set())
    return first.get("h1", set())


def page_blocks(html: str) -> list[Block]:
    """Blocks of text outside skipped elements; unclosed and cut-off markup is tolerated."""
    blocks = [Block(False)]
    skipped, depth = "", 0
    content = {"article": 0, "main": 0}
    in_link, position = False, 0
    kept = _around_content(html)

    def add(raw: str) -> None:
        if raw and not skipped:
            blocks[-1].parts.append(raw)
            if in_link:
                blocks[-1].linked += len(raw.strip())

    for token in _TOKEN.finditer(html):
        add(html[position : token.start()])
        position = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing = bool(token[2])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if name == "body" and skipped == "head":
                depth = 0
            if skipped in SELF_ENDING and name not in INLINE:
                depth = 0
            if depth > 0:
                continue
            ended, skipped, depth = skipped, "", 0
            if closing and name == ended:
                continue
        if name == "a":
            in_link = not closing
        if name == "br":
            add(" ")
        if name in INLINE and (closing or name in VOID):
            continue
        inside = content["article"] + content["main"] > 0
        if not closing and name not in VOID and name not in ("html", "body"):
            # An article inside another one may be a comment on it.
            own = name == "main" or (name == "article" and not content["article"]) or token.start() in kept
            named = not own and _surrounds(token[4])
            if name in SKIPPED or (name == "header" and not inside) or named or _hidden(token[4]):
                skipped, depth = name, 1
                in_link = False
        if name in INLINE:
            continue
        if name in content and not skipped:
            content[name] = max(0, content[name] + (-1 if closing else 1))
        blocks.append(Block(content["article"] + content["main"] > 0))
        in_link = False
    add(html[position:])
    return blocks


def _stop_share(text: str) -> float:
    words = _LETTERS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _judge(text: str, linked: int, declared: bool, known: bool) -> bool | None:
    """First pass: True for article text, False for anything else, None if undecided.

    ``known`` tells whether function words of the page's language are listed; if not,
    length and links decide.
    """
    if linked > MAX_LINK_SHARE * len(text):
        return False
    if len(text) < SHORT:
        return False if linked and not declared else None
    share = _stop_share(text) if known else 1
    if share >= HIGH_STOP_SHARE and len(text) >= LONG:
        return True
    return None if declared or share >= LOW_STOP_SHARE else False


def _settle_short_article(labels: list[bool | None], sizes: list[int], declared: bool) -> None:
    """Where no block is surely article text, undecided neighbours are judged as one block.

    In a declared article, they are text however short.
    """
    if True in labels:
        return
    runs = [(label, list(run)) for label, run in groupby(range(len(labels)), labels.__getitem__)]
    for label, run in runs:
        if label is None and (declared or len(run) == len(labels) or sum(sizes[i] for i in run) >= SHORT):
            for i in run:
                labels[i] = True


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided ones, the earlier in a tie."""
    n = len(labels)
    before, after = [(n, False)] * n, [(n, False)] * n
    for order, near in ((range(n), before), (range(n - 1, -1, -1), after)):
        last = (n, False)
        for i in order:
            last = (0, labels[i]) if labels[i] is not None else (last[0] + 1, last[1])
            near[i] = last
    return [a[1] if a[0] <= b[0] else b[1] for a, b in zip(before, after)]


def main_text(html: str | None) -> str:
    """Article text: one line per block, white space within a block as one space."""
    found = []
    for block in page_blocks(html or ""):
        text = " ".join(unescape("".join(block.parts)).split())
        if text:
            found.append((text, block.linked, block.declared))
    declared = any(f[2] for f in found)
    if declared:
        found = [f for f in found if f[2]]
    known = any(_stop_share(text) >= HIGH_STOP_SHARE for text, _, _ in found if len(text) >= SHORT)
    labels = [_judge(*f, known) for f in found]
    _settle_short_article(labels, [len(text) for text, _, _ in found], declared)
    labels = _inherit(labels)
    return "\n".join(text for (text, _, _), good in zip(found, labels) if good)


@F.pandas_udf(StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """Main text of each page; a NULL or empty page, or one without an article, gives ''."""
    return pd.Series([main_text(page) for page in pages], dtype=object)
