"""Deterministic hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL field when hashing, so that NULL and '' differ.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(fields: list[str | Column], null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lowercase hex MD5 of the fields' text joined by '-', NULLs replaced by a token.

    Fields are not escaped, so ('a-b', 'c') and ('a', 'b-c') collide; keep
    delimiters out of key fields.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(_as_col(f).cast("string"), F.lit(null_token)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
