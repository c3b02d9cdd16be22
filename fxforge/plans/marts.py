"""Reporting marts over the rate fact.

The daily and monthly marts read the fact; the other three read the daily
mart, which holds one row per pair and day, so their per-pair windows are
bounded by the calendar, not by the volume of quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxforge.plans.warehouse import day_of_date_key

# Quote currencies that make up the strength index.
STRENGTH_QUOTES = ["USD", "EUR", "GBP"]

# Digits to which a mean is rounded first. A floating-point sum may land just below a
# rounding boundary that the exact mean lies on; this step puts it back.
NOISE_DIGITS = 10


def rounded_mean(col, digits: int, window: Window | None = None):
    """Mean rounded half away from zero, by one rule for values of any size."""
    mean = F.avg(col)
    return F.round(F.round(mean.over(window) if window is not None else mean, NOISE_DIGITS), digits)


def fact_with_pair(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fact rows with their pair code and calendar day (pair table broadcast)."""
    return fact.join(F.broadcast(pairs.select("pair_key", "pair_code")), "pair_key", "inner").select(
        day_of_date_key(F.col("date_key")).alias("rate_date"),
        F.col("pair_code").alias("currency_pair"),
        "exchange_rate",
        "rate_timestamp",
    )


def mart_daily_rates(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per day and pair: mean, minimum, maximum and sample standard deviation, unrounded."""
    rate = F.col("exchange_rate")
    return (
        fact_with_pair(fact, pairs)
        .groupBy("rate_date", "currency_pair")
        .agg(
            F.avg(rate).alias("avg_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            F.stddev_samp(rate).alias("volatility"),
        )
    )


def _pair_order() -> Window:
    return Window.partitionBy("currency_pair").orderBy("rate_date")


def mart_rate_changes(daily: DataFrame) -> DataFrame:
    """Day-over-day change of each pair, against its previous observed day."""
    current = F.col("avg_rate")
    previous = F.lag("avg_rate").over(_pair_order())
    with_prev = daily.select("rate_date", "currency_pair", current.alias("current_rate"), previous.alias("previous_rate"))
    cur, prev = F.col("current_rate"), F.col("previous_rate")
    change = F.when(prev != 0, F.round(F.try_divide(cur - prev, prev) * 100, 2))
    trend = F.when(cur > prev, "UP").when(cur < prev, "DOWN").otherwise("FLAT")
    return with_prev.where(prev.isNotNull()).select(
        "rate_date", "currency_pair", "current_rate", "previous_rate",
        change.alias("rate_change_pct"), trend.alias("trend_direction"),
    )


def mart_rolling_averages(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Trailing means over the last ``short`` and ``long`` observations of each pair.

    Both frames share one window specification, so Spark sorts each pair once.
    """
    w = _pair_order()
    return daily.select(
        "rate_date",
        "currency_pair",
        F.round("avg_rate", 6).alias("current_rate"),
        rounded_mean("avg_rate", 6, w.rowsBetween(-(short - 1), 0)).alias("ma_7day"),
        rounded_mean("avg_rate", 6, w.rowsBetween(-(long - 1), 0)).alias("ma_30day"),
    )


def mart_rolling_volatility(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Sample standard deviation of each pair's relative changes over its last observations.

    A change without two rates, or from a rate of 0, is NULL and does not count; fewer
    than two changes give NULL.
    """
    w = _pair_order()
    previous = F.lag("avg_rate").over(w)
    changes = daily.select(
        "rate_date",
        "currency_pair",
        F.col("avg_rate").alias("current_rate"),
        (F.try_divide("avg_rate", previous) - 1).alias("_change"),
    )

    def spread(rows: int):
        return F.stddev_samp("_change").over(w.rowsBetween(-(rows - 1), 0))

    return changes.select(
        "rate_date", "currency_pair", "current_rate",
        spread(short).alias("volatility_7day"), spread(long).alias("volatility_30day"),
    )


def _month_bounds(fact_pairs: DataFrame) -> DataFrame:
    """Per (month, pair): open and close rates and the change, by aggregation."""
    month = F.trunc("rate_timestamp", "month").alias("month")
    opened = F.min_by("exchange_rate", "rate_timestamp")
    closed = F.max_by("exchange_rate", "rate_timestamp")
    return fact_pairs.groupBy(month, "currency_pair").agg(
        opened.alias("_open"), closed.alias("_close"), rounded_mean("exchange_rate", 6).alias("_mean")
    )


def _change_pct(open_col, close_col):
    return F.when(open_col != 0, F.round(F.try_divide(close_col - open_col, open_col) * 100, 2))


def mart_monthly_snapshots(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """Monthly open, close and change at the observation grain: one row per distinct rate of the month.

    One aggregation per (month, pair) yields open, close and the set of
    distinct rates (a NULL rate counts as a value, kept inside a struct);
    the set is bounded by the month's observations of one pair.
    """
    month = F.trunc("rate_timestamp", "month").alias("month")
    grouped = fact_with_pair(fact, pairs).groupBy(month, "currency_pair").agg(
        F.min_by("exchange_rate", "rate_timestamp").alias("_open"),
        F.max_by("exchange_rate", "rate_timestamp").alias("_close"),
        F.collect_set(F.struct("exchange_rate")).alias("_rates"),
    )
    rows = grouped.select("month", "currency_pair", "_open", "_close", F.explode("_rates").alias("_r"))
    return rows.select(
        F.col("month").cast("date").alias("month"),
        "currency_pair",
        F.round("_r.exchange_rate", 6).alias("month_avg_rate"),
        F.round("_open", 6).alias("month_open_rate"),
        F.round("_close", 6).alias("month_close_rate"),
        _change_pct(F.col("_open"), F.col("_close")).alias("month_change_pct"),
    )


def mart_monthly_snapshots_by_month(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """Monthly open, close, change and true mean: one row per month and pair."""
    bounds = _month_bounds(fact_with_pair(fact, pairs))
    return bounds.select(
        F.col("month").cast("date").alias("month"),
        "currency_pair",
        F.col("_mean").alias("month_avg_rate"),
        F.round("_open", 6).alias("month_open_rate"),
        F.round("_close", 6).alias("month_close_rate"),
        _change_pct(F.col("_open"), F.col("_close")).alias("month_change_pct"),
    )


def mart_currency_strength(daily: DataFrame, quotes: list[str] = STRENGTH_QUOTES) -> DataFrame:
    """Daily strength of each base: mean rate against each quote, overall mean, rank within the day.

    Ranks compare unrounded means. A base has one rate per quote and day, and these are added
    in the order of ``quotes``, so that equal rates give equal means on every run.
    """
    parts = F.split(F.col("currency_pair"), "/", 2)
    kept = daily.select(
        "rate_date",
        parts.getItem(0).alias("currency_code"),
        parts.getItem(1).alias("quote"),
        "avg_rate",
    ).where(F.col("quote").isin(quotes))
    rate_against = {q: F.when(F.col("quote") == q, F.col("avg_rate")) for q in quotes}
    found = kept.groupBy("rate_date", "currency_code").agg(
        F.count_distinct("quote").alias("num_pairs_calculated"),
        *[F.coalesce(F.sum(rate), F.lit(0.0)).alias(f"_sum_{q}") for q, rate in rate_against.items()],
        *[F.count(rate).alias(f"_n_{q}") for q, rate in rate_against.items()],
    )
    total, count = (reduce(Column.__add__, [F.col(f"{of}{q}") for q in quotes]) for of in ("_sum_", "_n_"))
    index = F.try_divide(total, count)
    rank = F.rank().over(Window.partitionBy("rate_date").orderBy(F.col("_index").desc_nulls_last()))

    def rounded(mean):
        return F.round(F.round(mean, NOISE_DIGITS), 6)

    return found.withColumn("_index", index).select(
        "rate_date",
        "currency_code",
        rounded(F.col("_index")).alias("strength_index"),
        *[rounded(F.try_divide(f"_sum_{q}", f"_n_{q}")).alias(f"avg_rate_vs_{q.lower()}") for q in quotes],
        F.col("num_pairs_calculated").cast("long").alias("num_pairs_calculated"),
        rank.cast("int").alias("strength_rank"),
    )
