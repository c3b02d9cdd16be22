"""Data checks. Each returns its violations as a DataFrame; an empty result passes.

Grouped checks aggregate with partial (map-side) aggregation, and row-order
checks run per group and time bucket with bucket edges stitched through a
small table, so no check needs one task to hold a whole table or group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxforge.functions.dates import wall_clock
from fxforge.operators.sequence import neighbour_in_order


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _filtered(df: DataFrame, where: Column | str | None) -> DataFrame:
    return df if where is None else df.where(where)


def check_not_null(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Rows whose column is NULL, all columns kept."""
    return _filtered(df, where).where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    rows = _filtered(df, where).where(F.col(column).isNotNull())
    counted = rows.groupBy(F.col(column).alias("unique_field")).agg(F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: list, where: Column | str | None = None
) -> DataFrame:
    """Distinct non-NULL values outside the list, with their row count."""
    rows = _filtered(df, where).where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return rows.groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
    where: Column | str | None = None,
) -> DataFrame:
    """Rows whose value lies outside the bounds; either bound may be omitted, NULL passes."""
    if min_value is None and max_value is None:
        raise ValueError("check_accepted_range needs a bound")
    value = F.col(column)
    bad = F.lit(False)
    lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
    hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
    if min_value is not None:
        bad = bad | ((value < lo) if inclusive else (value <= lo))
    if max_value is not None:
        bad = bad | ((value > hi) if inclusive else (value >= hi))
    return _filtered(df, where).where(F.coalesce(bad, F.lit(False)))


def check_not_accepted_values(
    df: DataFrame, column: str, values: list, where: Column | str | None = None
) -> DataFrame:
    """Distinct values of the column found in the deny list."""
    rows = _filtered(df, where).where(F.col(column).isin(values))
    return rows.select(F.col(column).alias("value_field")).distinct()


def check_expression_is_true(
    df: DataFrame, expression: str, column: str | None = None, where: Column | str | None = None
) -> DataFrame:
    """Rows where the predicate is false (NULL passes); with ``column`` it is a suffix like '> 0'."""
    predicate = F.expr(f"`{column}` {expression}" if column else expression)
    return _filtered(df, where).where(~F.coalesce(predicate, F.lit(True)))


def check_not_empty_string(
    df: DataFrame, column: str, trim_whitespace: bool = True, where: Column | str | None = None
) -> DataFrame:
    """Rows whose value is '' (after trimming spaces by default); NULL passes."""
    value = F.btrim(F.col(column), F.lit(" ")) if trim_whitespace else F.col(column)
    return _filtered(df, where).where(value == F.lit(""))


def check_at_least_one(
    df: DataFrame, column: str, group_by: list[str] | None = None, where: Column | str | None = None
) -> DataFrame:
    """Groups (or the whole table) holding no non-NULL value of the column.

    Every group present is tested, so a group of NULLs fails.
    """
    rows = _filtered(df, where)
    n_values = F.count(F.col(column)).alias("n_values")
    if group_by:
        return rows.groupBy(*group_by).agg(n_values).where(F.col("n_values") == 0)
    return rows.agg(n_values).where(F.col("n_values") == 0)


def check_not_constant(
    df: DataFrame, column: str, group_by: list[str] | None = None, where: Column | str | None = None
) -> DataFrame:
    """Groups whose non-NULL values are exactly one distinct value."""
    rows = _filtered(df, where)
    distinct = F.count_distinct(F.col(column)).alias("_n")
    grouped = rows.groupBy(*(group_by or [])).agg(distinct)
    return grouped.where(F.col("_n") == 1).select(
        *(group_by or []), F.lit(1).cast("long").alias("filler_column_count")
    )


def check_not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: list[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    rows = _filtered(df, where)
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    grouped = rows.groupBy(*(group_by or [])).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return grouped.where((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_unique_combination(
    df: DataFrame, columns: list[str], where: Column | str | None = None
) -> DataFrame:
    """Key tuples occurring in more than one row (NULLs group together), with their count."""
    counted = _filtered(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: dt.datetime,
    ignore_time_component: bool = False,
    group_by: list[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """The newest value is older than ``as_of`` minus the interval; an empty table passes."""
    units = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY", "week": "WEEK",
             "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}
    threshold = F.timestamp_add(units[datepart], F.lit(-interval), wall_clock(as_of))
    rows = _filtered(df, where)
    newest = rows.groupBy(*(group_by or [])).agg(F.max(F.col(field)).alias("most_recent"))
    out = newest.where(F.col("most_recent").isNotNull()).withColumn("threshold", threshold)
    if ignore_time_component:
        stale = F.to_date("most_recent") < F.to_date("threshold")
    else:
        stale = F.col("most_recent") < F.col("threshold")
    return out.where(stale).select(*(group_by or []), "most_recent", "threshold")


def check_relationships_where(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; each side filtered first."""
    kids = _filtered(child, from_condition).where(F.col(column).isNotNull()).select(
        F.col(column).alias("from_field")
    )
    parents = _filtered(parent, to_condition).select(F.col(field).alias("_to")).distinct()
    return kids.join(parents, F.col("from_field") == F.col("_to"), "left_anti")


_STEP_UNITS = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
               "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: list[str] | None = None,
    bucket: Column | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Rows whose value differs from the previous row's value plus one step.

    The first row of each group passes and equal consecutive values fail.
    ``bucket`` (a coarse function of the value, such as its month) lets the
    previous-row lookup run per bucket with the edges stitched afterwards.
    """
    extra = [bucket.alias("_bk")] if bucket is not None else []
    rows = _filtered(df, where).select(*(group_by or []), F.col(column).alias("_v"), *extra)
    bucket_col = F.col("_bk") if bucket is not None else None
    with_prev = neighbour_in_order(rows, group_by or [], "_v", direction="previous", bucket=bucket_col)
    prev = F.col("_prev")
    if datepart:
        expected = F.timestamp_add(_STEP_UNITS[datepart], F.lit(interval), prev)
        if dict(rows.dtypes)["_v"] == "date":
            expected = F.to_date(expected)
    else:
        expected = prev + F.lit(interval)
    failing = with_prev.where(prev.isNotNull() & ~F.coalesce(F.col("_v") == expected, F.lit(False)))
    return failing.select(
        *(group_by or []), F.col("_v").alias(column), prev.alias(f"previous_{column}")
    )


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: list[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Rows, in (lower, upper) order per partition, that break the range rules.

    bounds_ok: lower < upper (<= when zero-length ranges are allowed); NULL
    bounds fail. gap_ok: upper vs the next row's lower is <= ('allowed'),
    = ('not_allowed') or < ('required'); true for the last row.
    """
    ops = {"allowed": lambda a, b: a <= b, "not_allowed": lambda a, b: a == b, "required": lambda a, b: a < b}
    if gaps not in ops:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    keys = partition_by or []
    extra = [bucket.alias("_bk")] if bucket is not None else []
    rows = df.select(*keys, F.col(lower_bound_column).alias("_lo"), F.col(upper_bound_column).alias("_hi"), *extra)
    bucket_col = F.col("_bk") if bucket is not None else None
    nxt = neighbour_in_order(rows, keys, "_lo", tiebreak="_hi", direction="next", bucket=bucket_col)
    lo, hi, next_lo = F.col("_lo"), F.col("_hi"), F.col("_next")
    bounds = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    bounds_ok = F.coalesce(bounds, F.lit(False))
    gap_ok = F.when(F.col("_is_last"), F.lit(True)).otherwise(F.coalesce(ops[gaps](hi, next_lo), F.lit(False)))
    out = nxt.select(
        *keys,
        lo.alias(lower_bound_column),
        hi.alias(upper_bound_column),
        next_lo.alias(f"next_{lower_bound_column}"),
        bounds_ok.alias("bounds_ok"),
        gap_ok.alias("gap_ok"),
    )
    return out.where(~F.col("bounds_ok") | ~F.col("gap_ok"))


def _group_counts(df: DataFrame, group_by: list[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, group_by: list[str]) -> DataFrame:
    ca = _group_counts(a, group_by, "count_a")
    cb = _group_counts(b, group_by, "count_b")
    if not group_by:
        # two one-row aggregates, matched on a constant key
        return ca.withColumn("_k", F.lit(1)).join(cb.withColumn("_k", F.lit(1)), "_k").drop("_k")
    cond = [ca[g].eqNullSafe(cb[g]) for g in group_by]
    joined = ca.join(cb, cond, "full")
    keys = [F.coalesce(ca[g], cb[g]).alias(g) for g in group_by]
    return joined.select(
        *keys, F.coalesce("count_a", F.lit(0)).alias("count_a"), F.coalesce("count_b", F.lit(0)).alias("count_b")
    )


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Groups whose row counts differ (a missing side counts 0); failures = sum of ``diff``."""
    counts = _compare_counts(a, b, group_by or [])
    return counts.withColumn("diff", F.abs(F.col("count_a") - F.col("count_b"))).where(F.col("diff") > 0)


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Groups where a does not have strictly fewer rows than b; failures = excess, or 1 when equal."""
    counts = _compare_counts(a, b, group_by or [])
    failures = F.when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(
        F.col("count_a") - F.col("count_b")
    )
    return counts.where(F.col("count_a") >= F.col("count_b")).withColumn("failures", failures.cast("long"))


def check_equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None) -> DataFrame:
    """Symmetric set difference of the two relations, tagged ``which_diff``."""
    cols = compare_columns or a.columns
    sa, sb = a.select(*cols), b.select(*cols)
    a_minus_b = sa.subtract(sb).withColumn("which_diff", F.lit("a_minus_b"))
    b_minus_a = sb.subtract(sa).withColumn("which_diff", F.lit("b_minus_a"))
    return a_minus_b.unionByName(b_minus_a)


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, row count) pairs present on one side only, tagged ``which_side``."""
    ca = a.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    cb = b.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    return ca.subtract(cb).withColumn("which_side", F.lit("a_only")).unionByName(
        cb.subtract(ca).withColumn("which_side", F.lit("b_only"))
    )


def failure_count(violations: DataFrame, weight: str | None = None) -> Column:
    """Aggregate giving a check's failure count from its violations."""
    return F.sum(F.col(weight)) if weight else F.count(F.lit(1))

