"""Generic table operators: selection, reshaping, dedup, top values, unions and spines.

Each takes and returns DataFrames. Column lists and names are resolved on the
driver from the schema (metadata only); rows never leave the executors.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fxforge.functions.dates import wall_clock
from fxforge.plans.publish import stage


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Selection -----------------------------------------------------------------------


def filtered_columns(df: DataFrame, except_: list[str] | None = None) -> list[str]:
    """Column names in table order, minus the excluded ones (matched ignoring case)."""
    excluded = {c.lower() for c in (except_ or [])}
    return [c for c in df.columns if c.lower() not in excluded]


def star(df: DataFrame, except_: list[str] | None = None, prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones, in order, renamed prefix + name + suffix."""
    cols = filtered_columns(df, except_)
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in cols])


def nullcheck(columns: list[str]) -> list[Column]:
    """The given text columns with empty strings turned into NULL (no trimming)."""
    return [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; nothing is trimmed."""
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            col = F.nullif(col, F.lit(""))
        out.append(col.alias(field.name))
    return df.select(*out)


# Reshaping -----------------------------------------------------------------------


def unpivot(
    df: DataFrame,
    exclude: list[str] | None = None,
    remove: list[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Wide to long in one scan: ``exclude`` columns stay as ids, ``remove`` columns are dropped.

    Every other column gives one row per input row, its value cast to
    ``cast_to``; NULL values keep their row.
    """
    ids = list(exclude or [])
    dropped = {c.lower() for c in (remove or [])} | {c.lower() for c in ids}
    values = [c for c in df.columns if c.lower() not in dropped]
    if not values:
        raise ValueError("unpivot has no value columns left")
    casted = df.select(*[F.col(c) for c in ids], *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(ids, values, field_name, value_name)


def slugify(text: str) -> str:
    """Column-name form of a value: lower case, spaces/dashes to '_', other symbols dropped."""
    slug = re.sub(r"[ -]+", "_", text.lower())
    slug = re.sub(r"[^a-z0-9_]", "", slug)
    return f"_{slug}" if slug[:1].isdigit() else slug


_COMPARE = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}


def pivot_columns(
    column: str | Column,
    values: list,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    quote_identifiers: bool = False,
    distinct: bool = False,
) -> list[Column]:
    """One conditional aggregate per value: ``agg(case when column cmp value then a else b end)``."""
    if agg not in _AGGREGATES or cmp not in _COMPARE:
        raise ValueError("unsupported agg or cmp")
    out = []
    for value in values:
        cell = F.when(_COMPARE[cmp](_c(column), F.lit(value)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            agg_col = F.sum_distinct(cell) if agg == "sum" else F.count_distinct(cell)
        else:
            agg_col = _AGGREGATES[agg](cell)
        name = f"{prefix}{value}{suffix}"
        out.append(agg_col.alias(name if quote_identifiers else slugify(name)))
    return out


def pivot(df: DataFrame, group_by: list[str | Column], column: str | Column, values: list, **kwargs) -> DataFrame:
    """Group rows and add one conditional aggregate column per listed value.

    A plain aggregation with partial pre-aggregation; unlike ``GroupedData.pivot``
    it supports any comparison and a value for non-matching rows.
    """
    return df.groupBy(*group_by).agg(*pivot_columns(column, values, **kwargs))


def group_by_leading(df: DataFrame, selection: list[Column], n: int) -> DataFrame:
    """Aggregate by the first ``n`` selected expressions; the rest are aggregates."""
    if n < 1 or n >= len(selection):
        raise ValueError("group_by_leading needs 1 <= n < number of selected expressions")
    return df.groupBy(*selection[:n]).agg(*selection[n:])


# Dedup and top values ------------------------------------------------------------


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row of each key under ``order_by``, all columns kept (NULL keys form a group).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key holding a third of the rows ships one row per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a global order without moving them to one task.

    The rows are range-partitioned by the order and written with the number of
    their range; each range's row count goes into a small table of offsets,
    which is broadcast back. Work stays distributed; only one row per range is
    gathered.
    """
    ranges = stage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    tagged = ranges.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranges.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def column_values(
    df: DataFrame,
    column: str,
    where: Column | None = None,
    order_by: Column | None = None,
    max_records: int | None = None,
    default: list | None = None,
) -> DataFrame:
    """Distinct non-NULL values of a column, most frequent first (ties by value), numbered.

    ``order_by`` is an aggregate over each value's rows (default the row
    count). With ``max_records`` only the top k are kept; ``default`` rows are
    returned when nothing qualifies.
    """
    rows = df if where is None else df.where(where)
    agg_expr = F.count(F.lit(1)) if order_by is None else order_by
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        agg_expr.alias("n_records")
    )
    order = [F.col("n_records").desc(), F.col("value").asc()]
    if max_records is not None:
        top = counted.orderBy(*order).limit(max_records)
        result = top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "value", "n_records"
        )
    else:
        result = with_global_position(counted, order).select("position", "value", "n_records")
    if default and result.isEmpty():
        spark = df.sparkSession
        rows_ = [(i + 1, v, None) for i, v in enumerate(default)]
        value_type = dict(result.dtypes)["value"]
        return spark.createDataFrame(rows_, f"position int, value {value_type}, n_records bigint")
    return result


# Unions --------------------------------------------------------------------------


def union_relations(
    relations: list[tuple[str, DataFrame]],
    column_override: dict[str, str] | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    source_column_name: str | None = "_source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """UNION ALL over the superset of columns, in first-seen order.

    Missing columns are NULL; each column takes the type where first seen (or
    ``column_override``). A leading source column names each row's relation.
    """
    if include and exclude:
        raise ValueError("union_relations takes include or exclude, not both")
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    included = {c.lower() for c in (include or [])}
    excluded = {c.lower() for c in (exclude or [])}
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in relations:
        for field in df.schema.fields:
            key = field.name.lower()
            if included and key not in included:
                continue
            if key in excluded or key in types:
                continue
            order.append(field.name)
            types[key] = override.get(key, field.dataType.simpleString())
    if not order:
        raise ValueError("union_relations has no columns left")
    parts = []
    for name, df in relations:
        present = {c.lower(): c for c in df.columns}
        if where is not None:
            df = df.where(where)
        cols = []
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        for col in order:
            key = col.lower()
            src = F.col(f"`{present[key]}`") if key in present else F.lit(None)
            cols.append(src.cast(types[key]).alias(col))
        parts.append(df.select(*cols))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _like_to_regex(pattern: str) -> re.Pattern:
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE)


def relations_by_pattern(
    spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None
) -> list[str]:
    """Catalog tables and views whose names match a LIKE pattern, ignoring case."""
    match = _like_to_regex(table_pattern)
    skip = _like_to_regex(exclude) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database) if match.match(t.name)]
    return sorted(n for n in names if not (skip and skip.match(n)))


def relations_by_prefix(
    spark: SparkSession, prefix: str, exclude: str = "", database: str | None = None
) -> list[str]:
    """Catalog tables and views whose names start with ``prefix`` (taken literally), ignoring case."""
    skip = _like_to_regex(exclude) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database) if t.name.lower().startswith(prefix.lower())]
    return sorted(n for n in names if not (skip and skip.match(n)))


def union_by_pattern(
    spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None, **kwargs
) -> DataFrame:
    """Read every matching catalog table as one relation (see ``union_relations``)."""
    names = relations_by_pattern(spark, table_pattern, exclude, database)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    prefix = f"{database}." if database else ""
    relations = [(n.lower(), spark.table(f"{prefix}`{n}`")) for n in names]
    return union_relations(relations, **kwargs)


# Generated relations -------------------------------------------------------------


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Numbers 1..n as ``generated_number``; n <= 0 is an error."""
    if upper_bound <= 0:
        raise ValueError("generate_series needs upper_bound >= 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_FIXED_STEPS = {
    "second": dt.timedelta(seconds=1),
    "minute": dt.timedelta(minutes=1),
    "hour": dt.timedelta(hours=1),
    "day": dt.timedelta(days=1),
    "week": dt.timedelta(days=7),
}
_MONTH_STEPS = {"month": 1, "quarter": 3, "year": 12}


def _months_between(start: dt.date, end: dt.date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def _spine_length(datepart: str, start, end) -> int:
    if datepart in _FIXED_STEPS:
        step = _FIXED_STEPS[datepart]
        s = start if isinstance(start, dt.datetime) else dt.datetime.combine(start, dt.time())
        e = end if isinstance(end, dt.datetime) else dt.datetime.combine(end, dt.time())
        span = e - s
        return max(0, -(-span // step)) if span > dt.timedelta(0) else 0
    if datepart in _MONTH_STEPS:
        months = _MONTH_STEPS[datepart]
        n = max(0, _months_between(start, end) // months + 2)
        while n > 0 and _add_months(start, (n - 1) * months) >= end:
            n -= 1
        return n
    raise ValueError(f"unsupported datepart {datepart!r}")


def _add_months(value, months: int):
    month0 = value.month - 1 + months
    year, month = value.year + month0 // 12, month0 % 12 + 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """Values start + i units while strictly before the end, as ``date_<datepart>``.

    The column has the start's type: date for dates, ``timestamp_ntz`` for
    datetimes. The row count is worked out up front and the rows come from
    ``spark.range``, so the spine is generated in parallel with no shuffle.
    """
    n = _spine_length(datepart, start_date, end_date)
    if n <= 0:
        raise ValueError("date_spine needs a non-empty range")
    is_datetime = isinstance(start_date, dt.datetime)
    start = wall_clock(start_date) if is_datetime else F.lit(start_date).cast("date")
    i = F.col("id")
    if datepart in _MONTH_STEPS:
        value = F.add_months(start, (i * _MONTH_STEPS[datepart]).cast("int"))
        if is_datetime:
            value = F.timestamp_add("MONTH", i * _MONTH_STEPS[datepart], start)
    elif datepart in ("day", "week") and not is_datetime:
        value = F.date_add(start, (i * _FIXED_STEPS[datepart].days).cast("int"))
    else:
        micros = int(_FIXED_STEPS[datepart].total_seconds() * 1_000_000)
        value = F.timestamp_add("MICROSECOND", i * micros, start.cast("timestamp_ntz"))
    return spark.range(n).select(value.alias(f"date_{datepart}"))


def base_dates(
    spark: SparkSession,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    n_dateparts: int | None = None,
    datepart: str = "day",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Timestamp spine between two dates, or over the last ``n_dateparts`` units up to ``as_of``."""
    col = f"date_{datepart}"
    if start_date is not None and end_date is not None:
        spine = date_spine(spark, datepart, start_date, end_date)
        return spine.select(F.col(col).cast("timestamp_ntz").alias(col))
    if n_dateparts is None or as_of is None:
        raise ValueError("base_dates needs start_date and end_date, or n_dateparts and as_of")
    start = _truncate(_shift(as_of, datepart, -n_dateparts), datepart)
    end = dt.datetime.combine(as_of.date() + dt.timedelta(days=1), dt.time())
    spine = date_spine(spark, datepart, start, end)
    return spine.select(F.col(col).cast("timestamp_ntz").alias(col))


def _shift(value: dt.datetime, datepart: str, n: int) -> dt.datetime:
    if datepart in _MONTH_STEPS:
        return _add_months(value, n * _MONTH_STEPS[datepart])
    return value + n * _FIXED_STEPS[datepart]


def _truncate(value: dt.datetime, datepart: str) -> dt.datetime:
    if datepart == "second":
        return value.replace(microsecond=0)
    if datepart == "minute":
        return value.replace(second=0, microsecond=0)
    if datepart == "hour":
        return value.replace(minute=0, second=0, microsecond=0)
    day = dt.datetime.combine(value.date(), dt.time())
    if datepart == "day":
        return day
    if datepart == "week":
        return day - dt.timedelta(days=day.weekday())
    if datepart == "month":
        return day.replace(day=1)
    if datepart == "quarter":
        return day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
    return day.replace(month=1, day=1)
