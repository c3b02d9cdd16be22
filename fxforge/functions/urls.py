"""URL parts by plain text cuts: no decoding, fragments stay attached.

These differ on purpose from ``parse_url``: a host is found without a scheme,
the port is kept, and a path has no leading slash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes removed before taking the host, in the order they are removed.
HOST_SCHEMES = ["android-app://", "http://", "https://"]
# Schemes removed before taking the path.
PATH_SCHEMES = ["http://", "https://"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(url: Column, schemes: list[str]) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme), F.lit(""))
    return url


def url_host(url: str | Column) -> Column:
    """Text before the first '/' and then before the first '?', after removing schemes."""
    rest = _strip(_c(url), HOST_SCHEMES)
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: str | Column) -> Column:
    """Text after the first '/' up to the first '?'; a bare host comes back whole, '' if it has a query."""
    rest = _strip(_c(url), PATH_SCHEMES)
    slash = F.instr(rest, "/")
    after_slash = F.substring(rest, slash + 1, 2147483647)
    return (
        F.when(rest.isNull(), F.lit(None).cast("string"))
        .when(slash == 0, F.when(F.instr(rest, "?") == 0, rest).otherwise(F.lit("")))
        .otherwise(F.split_part(after_slash, F.lit("?"), F.lit(1)))
    )


def url_parameter(url: str | Column, name: str) -> Column:
    """Value after the first 'name=' up to the next 'name=' or '&'; NULL if absent or empty."""
    after = F.split_part(_c(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
