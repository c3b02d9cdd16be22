"""Previous or next row within a group, without funnelling a whole group into one task.

A window over a group puts the whole group in one task. When a group may be
huge (a handful of connections, say, each with a third of the rows), the
rows are also split by a coarse bucket of the ordering value, such as its
month. The neighbour is found inside each (group, bucket); the first and last
rows of each bucket go into a small edge table, one row per (group, bucket),
where the neighbour across a bucket edge is found and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


RANGES = 1024


def _range_of(rows: DataFrame, value: str) -> Column | None:
    kind = rows.schema[value].dataType
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.trunc(value, "month")
    if isinstance(kind, NumericType):
        least, greatest = (rows.agg(f(value).cast("double")).scalar() for f in (F.min, F.max))
        return F.floor(F.try_divide(F.col(value).cast("double") - least, greatest - least) * RANGES)
    return None


def neighbour_in_order(
    rows: DataFrame,
    keys: list[str],
    value: str,
    tiebreak: str | None = None,
    direction: str = "previous",
    bucket: Column | None = None,
) -> DataFrame:
    """Add the neighbouring row's ``value`` in (value, tiebreak) order within ``keys``.

    Adds ``_prev`` (direction 'previous') or ``_next`` (direction 'next'),
    NULL at the group's edge, and ``_is_first`` / ``_is_last`` flags.
    ``bucket`` must be a non-decreasing function of ``value``; by default it is the month
    of a date or time, and one of ``RANGES`` equal ranges of a number. The input is read
    twice (rows and bucket edges), so pass a stored table or a cheap scan rather than an
    expensive plan. Only values of other types are ordered a whole group at a time.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    order = [F.col(value).asc_nulls_first()] + ([F.col(tiebreak).asc_nulls_first()] if tiebreak else [])
    out_col = "_prev" if direction == "previous" else "_next"
    shift = F.lag if direction == "previous" else F.lead
    if bucket is None:
        bucket = _range_of(rows, value)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return rows.select(
            "*",
            shift(F.col(value)).over(w).alias(out_col),
            F.lag(F.lit(1)).over(w).isNull().alias("_is_first"),
            F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        )

    data_cols = rows.columns
    bucketed = rows.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    inside = bucketed.select(
        "*",
        shift(F.col(value)).over(w).alias("_inside"),
        F.lag(F.lit(1)).over(w).isNull().alias("_first_in_b"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last_in_b"),
    )
    # One row per (group, bucket): the bucket's smallest and largest values.
    edges = bucketed.groupBy(*keys, "_b").agg(
        F.min(F.col(value)).alias("_b_min"), F.max(F.col(value)).alias("_b_max")
    )
    we = Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first())
    edges = edges.select(
        *keys,
        "_b",
        F.lag("_b_max").over(we).alias("_before"),
        F.lead("_b_min").over(we).alias("_after"),
        F.lag(F.lit(1)).over(we).isNull().alias("_first_b"),
        F.lead(F.lit(1)).over(we).isNull().alias("_last_b"),
    )
    cond = _null_safe_on(inside, edges, keys) & inside["_b"].eqNullSafe(edges["_b"])
    joined = inside.join(edges, cond, "inner")
    across = F.col("_before") if direction == "previous" else F.col("_after")
    at_edge = F.col("_first_in_b") if direction == "previous" else F.col("_last_in_b")
    return joined.select(
        *[inside[c] for c in data_cols],
        F.when(at_edge, across).otherwise(F.col("_inside")).alias(out_col),
        (F.col("_first_in_b") & F.col("_first_b")).alias("_is_first"),
        (F.col("_last_in_b") & F.col("_last_b")).alias("_is_last"),
    )
