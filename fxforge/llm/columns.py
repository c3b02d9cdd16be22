"""Carrying columns that an operator doesn't use past the columns it makes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct that no other name can clash with."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*[F.col(f"`{c}`") for c in used], F.struct(*(others or [F.lit(0)])).alias("_others"))


def put_back(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """``columns`` in order, from a table that ``set_aside`` made with the same ``used``."""
    others = F.col("_others")
    return docs.select(*[F.col(f"`{c}`") if c in used else others.getField(c).alias(c) for c in columns])
