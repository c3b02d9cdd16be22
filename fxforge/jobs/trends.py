"""Trends and inconsistencies of daily rates: ``(spark, tables_dir)``."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.jobs.analysis import _quotes
from fxforge.jobs.rates import _FACT_WITH, CURRENCY_DIMENSION_SQL, Feeds, daily_rates
from fxforge.operators import series
from fxforge.plans import staging, warehouse

SMOOTHING = 0.06
PERIOD_PRICE = 0.05


def _positive_daily_rates(spark: SparkSession, tables_dir: str, fact: DataFrame | None) -> DataFrame:
    return daily_rates(spark, tables_dir, fact).where(F.col("avg_rate") > 0)


def smoothed_rates(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Exponentially weighted rate and volatility of each pair, over all its observed days."""
    rows = series.smoothed(_positive_daily_rates(spark, tables_dir, fact), "currency_pair", "rate_date", "avg_rate", SMOOTHING)
    return rows.withColumnsRenamed({"smoothed": "smoothed_rate", "volatility": "smoothed_volatility"})


def rate_change_points(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Periods in which a pair's rate kept a level; the next one starts where it shifted for good."""
    rows = _positive_daily_rates(spark, tables_dir, fact)
    return series.steady_periods(rows, "currency_pair", "rate_date", "avg_rate", PERIOD_PRICE)


# Conversion loops ---------------------------------------------------------------------


def best_loops(rates: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Greatest product over all loops of each day, and the loop; 0 and [] without one.

    ``rates[day, i, j]`` converts i into j, 0 if there is no quote. Paths from a loop's first
    currency are extended by growing sets of visited ones, so that only the best path to each
    (set, last currency) is kept: loops of every length, without listing them.
    """
    days, n, _ = rates.shape
    best, loops = np.zeros(days), [[] for _ in range(days)]
    for first in range(n - 1):
        others = range(first + 1, n)
        product = {((last,), last): rates[:, first, last] for last in others}
        came_from: dict[tuple, np.ndarray] = {}
        for size in range(2, n - first):
            for visited in combinations(others, size):
                for last in visited:
                    rest = tuple(v for v in visited if v != last)
                    ways = np.stack([product[rest, v] * rates[:, v, last] for v in rest])
                    choice = ways.argmax(0)
                    product[visited, last] = ways.max(0)
                    came_from[visited, last] = np.array(rest)[choice]
        ends = list(product)
        closed = np.stack([product[end] * rates[:, end[1], first] for end in ends])
        for day in np.flatnonzero(closed.max(0) > best):
            winner = closed[:, day].argmax()
            best[day] = closed[winner, day]
            visited, last = ends[winner]
            back = [last]
            while len(visited) > 1:
                visited, last = tuple(v for v in visited if v != last), int(came_from[visited, last][day])
                back.append(last)
            loops[day] = [first, *reversed(back), first]
    return best, loops


def conversion_loops(quotes: DataFrame, codes: list[str]) -> DataFrame:
    """Per day of ``rate_date, base, target, exchange_rate``, the loop of conversions that returns most."""
    codes = sorted(codes)
    pairs = [(a, b) for a in codes for b in codes]
    rate = F.max(F.struct("exchange_rate"))["exchange_rate"]
    quoted = quotes.where(F.col("exchange_rate") > 0).groupBy("rate_date", "base", "target").agg(rate.alias("rate"))
    # One row per day, with a rate for each pair of codes.
    days = quoted.groupBy("rate_date").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("/", "base", "target"), "rate"))).alias("rates")
    )
    table = days.select(
        "rate_date", F.array(*[F.coalesce(F.try_element_at("rates", F.lit(f"{a}/{b}")), F.lit(0.0)) for a, b in pairs]).alias("rates")
    )

    def search(frames):
        for frame in frames:
            if len(frame):
                best, loops = best_loops(np.stack(frame["rates"].to_numpy()).reshape(-1, len(codes), len(codes)))
                names = ["/".join(codes[i] for i in loop) for loop in loops]
                steps = [max(0, len(loop) - 1) for loop in loops]
                found = pd.DataFrame({"rate_date": frame["rate_date"], "n_steps": steps, "loop": names, "final_amount": best})
                yield found[found["n_steps"] > 0]

    return table.mapInPandas(search, "rate_date date, n_steps int, loop string, final_amount double")


def arbitrage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the chain of quoted conversions that returns the most of the currency it started from."""
    return conversion_loops(_quotes(Feeds(spark, tables_dir)), staging.ALLOWED_CURRENCIES)


# Feeds against each other -----------------------------------------------------------------


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the feeds' rates of the same pair and day lie apart, per pair and two feeds."""
    f = Feeds(spark, tables_dir)
    quotes = staging.all_rate_rows(f.latest, f.historical, f.timeseries).where(
        (F.col("exchange_rate") > 0) & warehouse.in_calendar(F.col("rate_date"))
    )
    names = F.broadcast(f.pairs().select("base_currency", "target_currency", F.col("pair_code").alias("currency_pair")))
    newest = (
        quotes.groupBy("base_currency", "target_currency", "rate_date", "source_system")
        .agg(F.max(F.struct("rate_timestamp", "exchange_rate"))["exchange_rate"].alias("rate"))
        .join(names, ["base_currency", "target_currency"])
    )
    # At most three feeds quote a pair on a day.
    days = newest.groupBy("currency_pair", "rate_date").agg(F.sort_array(F.collect_list(F.struct("source_system", "rate"))).alias("feeds"))
    two = days.select("currency_pair", "rate_date", F.explode("feeds").alias("a"), "feeds")
    two = two.select("currency_pair", "rate_date", "a", F.explode("feeds").alias("b")).where("a.source_system < b.source_system")
    deviation = F.col("a.rate") / F.col("b.rate") - 1
    return (
        two.withColumn("deviation", deviation)
        .groupBy("currency_pair", F.col("a.source_system").alias("feed_a"), F.col("b.source_system").alias("feed_b"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("deviation").alias("mean_deviation"),
            F.max(F.abs("deviation")).alias("max_deviation"),
            F.min(F.struct(-F.abs("deviation"), "rate_date"))["rate_date"].alias("worst_day"),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names) -------------

FEEDS_COMPARED_SQL = _FACT_WITH + """,
q AS (SELECT base_currency || '/' || target_currency AS pair, CAST(rate_timestamp AS DATE) AS day, source_system AS feed,
             arg_max(exchange_rate, (rate_timestamp, exchange_rate)) AS rate
      FROM all_rows
      WHERE exchange_rate > 0 AND base_currency <> target_currency
        AND base_currency IN (SELECT currency_code FROM (""" + CURRENCY_DIMENSION_SQL + """))
        AND target_currency IN (SELECT currency_code FROM (""" + CURRENCY_DIMENSION_SQL + """))
        AND CAST(rate_timestamp AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
      GROUP BY ALL),
d AS (SELECT a.pair, a.feed AS feed_a, b.feed AS feed_b, a.day, a.rate / b.rate - 1 AS deviation
      FROM q a JOIN q b ON a.pair = b.pair AND a.day = b.day AND a.feed < b.feed)
SELECT pair, feed_a, feed_b, count(*) AS n_days, avg(deviation) AS mean_deviation, max(abs(deviation)) AS max_deviation,
       arg_max(day, (abs(deviation), DATE '2100-01-01' - day)) AS worst_day
FROM d GROUP BY ALL
"""
