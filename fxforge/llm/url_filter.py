"""URL rules that reach a page's aliases over redirects and canonical links.

A rule decides the pages it fits. A page without a rule shares the fate of its aliases:
URLs joined by redirects and canonical links form a component, and a component with an
explicitly allowed URL is allowed, otherwise one with a blocked URL is blocked.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fxforge.llm.columns import put_back, set_aside
from fxforge.llm.components import connected_components
from fxforge.plans.publish import stage

ALLOW, BLOCK = "allow", "block"

# Verdict, then host and path of the rule.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

_COMMENT = regex.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)", regex.S | regex.I)
_HINT = regex.compile(r"<(?:link|meta)\b[^>]*>", regex.I)
_ATTRIBUTE = regex.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = regex.compile(r"""^\s*[\d.]*\s*[;,]?\s*url\s*=\s*['"]?([^'"]*)""", regex.I)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_identity(url: Column) -> Column:
    """One form for spellings of the same address: no scheme, no fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.lit("://"), url_host(url), rest)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts its path.

    Rules are configuration, a few hundred at most.
    """
    found = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = (host == domain) | host.endswith("." + domain)
        found.append(F.when(fits & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def rule_verdict(rule: Column, rules=RULES) -> Column:
    verdicts = F.create_map(*[F.lit(x) for verdict, name in rules for x in (name, verdict)])
    return F.when(rule.isNotNull(), verdicts[rule])


def page_targets(url: str | None, html: str | None) -> list[str]:
    """Absolute URLs that a page names as its canonical address or redirects to."""
    targets = []
    for tag in _HINT.findall(_COMMENT.sub(" ", html or "")):
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(tag)}
        target = None
        if "canonical" in values.get("rel", "").lower().split():
            target = values.get("href")
        elif values.get("http-equiv", "").lower() == "refresh":
            found = _REFRESH.match(values.get("content", ""))
            target = found and found[1]
        if target:
            try:
                targets.append(urljoin(url or "", target.strip().replace("&amp;", "&")))
            except ValueError:  # not a URL
                continue
    return targets


@F.pandas_udf(ArrayType(StringType()))
def _targets(urls: pd.Series, pages: pd.Series) -> pd.Series:
    return pd.Series([page_targets(u, h) for u, h in zip(urls, pages)], dtype=object)


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``a, b``: URLs that a redirect or canonical link joins, in one spelling each."""
    hints = pages.where(F.col(url).contains("://") & F.col(html).rlike("(?i)canonical|refresh"))
    return (
        hints.select(url_identity(F.col(url)).alias("a"), F.explode(_targets(url, html)).alias("to"))
        .where(F.col("to").contains("://"))
        .select("a", url_identity(F.col("to")).alias("b"))
    )


def filter_urls(pages: DataFrame, rules=RULES, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; these names are replaced, all others stay.

    A NULL URL or one without ``://`` has an empty host and path, fits no rule, has no
    aliases and is allowed. Repeated URLs get the same verdict.
    """
    aliases = stage(connected_components(alias_links(pages, url, html)), "aliases")
    own = rule_verdict(matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules), rules)
    decided = aliases.withColumn("own", own).groupBy("root").agg(
        F.coalesce(F.max(F.col("own") == ALLOW), F.lit(False)).alias("allowed"),
        F.coalesce(F.max(F.col("own") == BLOCK), F.lit(False)).alias("blocked"),
    )
    spread = stage(
        aliases.join(decided.where("blocked and not allowed"), "root").select(F.col("node").alias("_alias")),
        "blocked_aliases",
    ).withColumn("_blocked", F.lit(True))
    host, path = url_host(F.col(url)), url_path(F.col(url))
    made = ("host", "path", "rule", "verdict")
    columns = [c for c in pages.columns if c not in made]
    kept = set_aside(pages.select(*[f"`{c}`" for c in columns]), url)
    judged = kept.withColumns({"host": host, "path": path}).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    judged = judged.join(spread, url_identity(F.col(url)) == F.col("_alias"), "left").withColumn(
        "verdict", F.coalesce(rule_verdict(F.col("rule"), rules), F.when(F.col("_blocked"), BLOCK), F.lit(ALLOW))
    )
    return put_back(judged, [*columns, *made], url, *made)
