"""Dimensions and the rate fact.

The currency and pair dimensions are bounded by the allow-list (at most ten
currencies, ninety ordered pairs), so they are broadcast. The date dimension
is a gap-free spine, so joining it is a range test plus key arithmetic. The
fact is therefore built without shuffling for any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions.dates import wall_clock
from fxforge.functions.keys import surrogate_key
from fxforge.plans.staging import ALLOWED_CURRENCIES, staged_daily_rates

# Regions of the tracked currencies; anything else is 'Other'.
CURRENCY_REGIONS = {
    "Europe": ["EUR", "GBP", "CHF"],
    "North America": ["USD", "CAD"],
    "Asia-Pacific": ["JPY", "CNY", "INR", "AUD", "NZD"],
}

# Validity start of every currency row (the dimension keeps no history).
CURRENCY_EFFECTIVE_FROM = dt.date(2020, 1, 1)

# Calendar of the date dimension: start included, end excluded.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

FACT_COLUMNS = [
    "rate_key",
    "date_key",
    "pair_key",
    "base_currency_key",
    "target_currency_key",
    "exchange_rate",
    "inverse_rate",
    "bid_rate",
    "ask_rate",
    "rate_timestamp",
    "source_system",
    "loaded_at",
]

FACT_SCHEMA = (
    "rate_key string, date_key int, pair_key string, base_currency_key string, target_currency_key string, "
    "exchange_rate double, inverse_rate double, bid_rate double, ask_rate double, rate_timestamp timestamp_ntz, "
    "source_system string, loaded_at timestamp_ntz"
)

# Partition column of the stored fact; kept out of the public schema.
FACT_PARTITION = "rate_month"


def region_of(code: Column) -> Column:
    expr = F.lit("Other")
    for region, codes in reversed(list(CURRENCY_REGIONS.items())):
        expr = F.when(code.isin(codes), F.lit(region)).otherwise(expr)
    return expr


def dim_currency(stg: DataFrame) -> DataFrame:
    """Currency dimension: hashed key, region and constant validity columns."""
    return stg.select(
        surrogate_key(["currency_code"]).alias("currency_key"),
        "currency_code",
        "currency_name",
        region_of(F.col("currency_code")).alias("region"),
        F.lit(True).alias("is_active"),
        F.lit(CURRENCY_EFFECTIVE_FROM).alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def pair_lookup(dim_cur: DataFrame) -> DataFrame:
    """Every ordered pair of distinct current currencies, with codes and keys.

    The pairing is a join on inequality, which Spark runs as a nested loop
    over broadcast sides. That is only acceptable because the currency
    dimension is bounded: it is grouped by code from currencies filtered to
    the allow-list, so it has at most ten rows and ninety pairs.
    """
    current = dim_cur.where(F.col("is_current")).select("currency_key", "currency_code").distinct()
    base = current.select(
        F.col("currency_code").alias("base_currency"), F.col("currency_key").alias("base_currency_key")
    )
    target = current.select(
        F.col("currency_code").alias("target_currency"),
        F.col("currency_key").alias("target_currency_key"),
    )
    pairs = base.hint("broadcast").join(
        F.broadcast(target), F.col("base_currency") != F.col("target_currency"), "inner"
    )
    return pairs.select(
        surrogate_key(["base_currency_key", "target_currency_key"]).alias("pair_key"),
        "base_currency_key",
        "target_currency_key",
        F.concat_ws("/", "base_currency", "target_currency").alias("pair_code"),
        "base_currency",
        "target_currency",
    )


def dim_currency_pair(dim_cur: DataFrame) -> DataFrame:
    """Pair dimension: n(n-1) ordered pairs of current currencies."""
    return pair_lookup(dim_cur).select("pair_key", "base_currency_key", "target_currency_key", "pair_code")


def date_key_of(day: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_of_date_key(key: Column) -> Column:
    """Inverse of ``date_key_of``."""
    return F.make_date(
        (key / 10000).cast("int"), ((key / 100).cast("int") % 100).cast("int"), (key % 100).cast("int")
    )


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``, with weekday 0 = Sunday."""
    n_days = (end - start).days
    if n_days <= 0:
        raise ValueError("dim_date needs start < end")
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(day.alias("full_date"))
    dow = (F.dayofweek("full_date") - 1).cast("int")
    return days.select(
        "full_date",
        date_key_of(F.col("full_date")).alias("date_key"),
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def uncovered_rate_days(rate_days: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Distinct landed rate days that the calendar does not cover, with their row counts."""
    outside = (F.col("rate_date") < F.lit(start)) | (F.col("rate_date") >= F.lit(end))
    return rate_days.where(outside).groupBy("rate_date").agg(F.count(F.lit(1)).alias("n_rates"))


def in_calendar(day: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True for days of the date dimension: the inner join to it, as a range test."""
    return (day >= F.lit(start)) & (day < F.lit(end))


def build_fact(
    daily: DataFrame,
    pairs: DataFrame,
    loaded_at: dt.datetime | Column,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Fact rows from daily winners: calendar days, known pairs, keys, inverse and load time.

    Joining the date dimension is a range test plus the same key arithmetic,
    since the dimension is a gap-free spine; the pair lookup is broadcast.
    """
    joined = daily.where(in_calendar(F.col("rate_date"), start, end)).join(
        F.broadcast(pairs.select("base_currency", "target_currency", "pair_key", "base_currency_key", "target_currency_key")),
        ["base_currency", "target_currency"],
        "inner",
    )
    rate = F.col("exchange_rate")
    inverse = F.when(rate != 0, F.round(F.try_divide(F.lit(1.0), rate), 6))
    return joined.select(
        surrogate_key(["pair_key", "rate_timestamp"]).alias("rate_key"),
        date_key_of(F.col("rate_date")).alias("date_key"),
        "pair_key",
        "base_currency_key",
        "target_currency_key",
        rate.alias("exchange_rate"),
        inverse.alias("inverse_rate"),
        F.lit(None).cast("double").alias("bid_rate"),
        F.lit(None).cast("double").alias("ask_rate"),
        "rate_timestamp",
        "source_system",
        (loaded_at if isinstance(loaded_at, Column) else wall_clock(loaded_at)).alias("loaded_at"),
    )


def fact_exchange_rates(
    latest_raw: DataFrame,
    historical_raw: DataFrame,
    timeseries_raw: DataFrame,
    pairs: DataFrame,
    loaded_at: dt.datetime | Column,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Full build of the fact from the raw feeds.

    Pair and calendar filters depend only on the grouping keys of the daily
    selection, so they run before its shuffle: rows of untracked bases or
    off-calendar days never leave their task. The pair lookup's codes feed an
    ``isin`` test, which is bounded by the allow-list.
    """
    codes = ALLOWED_CURRENCIES
    keep = (
        F.col("base_currency").isin(codes)
        & (F.col("base_currency") != F.col("target_currency"))
        & in_calendar(F.col("rate_date"), start, end)
    )
    daily = staged_daily_rates(latest_raw, historical_raw, timeseries_raw, codes, row_filter=keep)
    return build_fact(daily, pairs, loaded_at, start, end)
