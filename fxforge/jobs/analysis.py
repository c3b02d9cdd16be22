"""Analyses over the rate fact and the currency list: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxforge.jobs.rates import _FACT_WITH, Feeds
from fxforge.plans import marts, staging, warehouse
from fxforge.plans.publish import publish_table, stage
from fxforge.sources.tables import read_table

# Currencies of the transactions, by user number.
TRANSACTION_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF", "CNY", "INR", "NZD"]


def _quotes(f: Feeds) -> DataFrame:
    """``rate_date, base, target, exchange_rate``: at most 90 rows a day."""
    rows = marts.fact_with_pair(f.fact(), f.pairs())
    codes = F.split("currency_pair", "/")
    return rows.select("rate_date", codes[0].alias("base"), codes[1].alias("target"), "exchange_rate")


# Conversion ---------------------------------------------------------------------


def convert_to_usd(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add rate_date, exchange_rate and amount_usd to ``ts, amount, currency``.

    The rate is the newest usable one at or before the transaction's day. Rates are laid
    out by day first, at most ten a day of the calendar, so transactions of any number
    meet them in a broadcast join.
    """
    usable = quotes.where((F.col("base") == "USD") & (F.col("exchange_rate") > 0))
    last_day = usable.agg(F.max("rate_date")).scalar()
    following = F.lead("rate_date").over(Window.partitionBy("target").orderBy("rate_date"))
    days = usable.withColumn("_until", F.coalesce(F.date_sub(following, 1), last_day)).select(
        F.col("target").alias("_currency"),
        F.explode(F.sequence("rate_date", "_until")).alias("_day"),
        F.col("rate_date").alias("_rate_date"),
        F.col("exchange_rate").alias("_rate"),
    )
    day, in_usd = F.to_date("ts"), F.col("currency") == "USD"
    rated = transactions.join(
        F.broadcast(days), (F.col("currency") == F.col("_currency")) & (F.when(day > last_day, last_day).otherwise(day) == F.col("_day")), "left"
    )
    return rated.withColumns(
        {
            "rate_date": F.when(in_usd, day).otherwise(F.col("_rate_date")),
            "exchange_rate": F.when(in_usd & day.isNotNull(), 1.0).otherwise(F.col("_rate")),
        }
    ).select(
        *transactions.columns, "rate_date", "exchange_rate", (F.col("amount") / F.col("exchange_rate")).alias("amount_usd")
    )


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = F.array(*[F.lit(c) for c in TRANSACTION_CURRENCIES])
    return read_table(spark, tables_dir, "events").select(
        "event_id",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("value").alias("amount"),
        F.get(codes, F.pmod("user_id", F.lit(len(TRANSACTION_CURRENCIES))).cast("int")).alias("currency"),
    )


def convert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event as a transaction, with its value in US dollars at the rate of its day."""
    return convert_to_usd(_transactions(spark, tables_dir), _quotes(Feeds(spark, tables_dir)))


def revalue(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Open balance per currency and month end, its value in US dollars, and the gain by exchange rates.

    Takes ``ts, amount, currency``; those without a usable rate are left out. A balance is valued
    like a transaction on the last day of its month. Months without transactions are included,
    up to the last one with a transaction or a quote.
    """
    usd = convert_to_usd(transactions, quotes).where(F.col("amount_usd").isNotNull())
    booked = stage(
        usd.groupBy("currency", F.trunc("ts", "month").cast("date").alias("month")).agg(
            F.sum("amount").alias("amount"), F.sum("amount_usd").alias("booked_usd")
        ),
        "booked",
    )
    last = F.greatest(booked.agg(F.max("month")).scalar(), quotes.agg(F.trunc(F.max("rate_date"), "month")).scalar())
    # At most one row per currency and month from here on.
    months = booked.groupBy("currency").agg(F.explode(F.sequence(F.min("month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    by_month = Window.partitionBy("currency").orderBy("month")
    balances = months.join(booked, ["currency", "month"], "left").select(
        "currency",
        "month",
        F.last_day("month").cast("timestamp_ntz").alias("ts"),
        F.sum(F.coalesce("amount", F.lit(0.0))).over(by_month).alias("amount"),
        F.coalesce("booked_usd", F.lit(0.0)).alias("booked_usd"),
    )
    valued = convert_to_usd(balances, quotes)
    gain = F.col("amount_usd") - F.lag("amount_usd", 1, 0.0).over(by_month) - F.col("booked_usd")
    return valued.select(
        "month",
        "currency",
        F.col("amount").alias("balance"),
        "exchange_rate",
        F.col("amount_usd").alias("value_usd"),
        F.when(F.col("currency") == "USD", 0.0).otherwise(F.round(gain, 2)).alias("fx_gain_usd"),
    )


def monthly_revaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end value of each currency's open balance, and what exchange rates did to it."""
    return revalue(_transactions(spark, tables_dir), stage(_quotes(Feeds(spark, tables_dir)), "quotes"))


# Revisions ------------------------------------------------------------------------


def fact_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often daily runs at 01:00 changed the rate of each pair and day.

    A landed row counts from the first run after it landed. The rate at a run is the best
    row so far, by the fact's own order, so one running maximum replays all runs.
    """
    f = Feeds(spark, tables_dir)
    rows = staging.all_rate_rows(f.latest, f.historical, f.timeseries).where(warehouse.in_calendar(F.col("rate_date")))
    first_run = F.date_add(F.to_date(F.col("extracted_at") - F.expr("INTERVAL 1 HOUR")), 1)
    order = F.struct(
        "rate_timestamp", staging.source_priority(F.col("source_system")).alias("priority"), "exchange_rate"
    )
    best = rows.groupBy("base_currency", "target_currency", "rate_date", first_run.alias("run")).agg(F.max(order).alias("best"))
    best = best.join(F.broadcast(f.pairs().select("base_currency", "target_currency", "pair_code")), ["base_currency", "target_currency"])
    by_run = Window.partitionBy("pair_code", "rate_date").orderBy("run")
    so_far = F.max("best").over(by_run.rowsBetween(Window.unboundedPreceding, 0))
    runs = best.select("pair_code", "rate_date", "run", so_far.getField("exchange_rate").alias("rate"))
    revised = ~F.col("rate").eqNullSafe(F.lag("rate").over(by_run)) & (F.row_number().over(by_run) > 1)
    return (
        runs.withColumn("revised", revised)
        .groupBy(F.col("pair_code").alias("currency_pair"), "rate_date")
        .agg(
            F.min_by("rate", "run").alias("first_rate"),
            F.max_by("rate", "run").alias("final_rate"),
            F.count_if("revised").alias("n_revisions"),
            F.max(F.when(F.col("revised"), F.col("run"))).alias("last_revised_on"),
        )
    )


def known_rates(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every rate that a pair and day ever had, with when it was known, from flat rate rows.

    The rate at any moment is the best row landed by then, by the fact's own order.
    """
    order = F.struct(
        "rate_timestamp", staging.source_priority(F.col("source_system")).alias("priority"), "exchange_rate"
    )
    best = rows.groupBy("base_currency", "target_currency", "rate_date", "extracted_at").agg(F.max(order).alias("best"))
    names = F.broadcast(pairs.select("base_currency", "target_currency", F.col("pair_code").alias("currency_pair")))  # at most 90
    by_landing = Window.partitionBy("currency_pair", "rate_date").orderBy("extracted_at")
    so_far = F.max("best").over(by_landing.rowsBetween(Window.unboundedPreceding, 0))
    states = best.join(names, ["base_currency", "target_currency"]).select(
        "currency_pair", "rate_date", so_far.getField("exchange_rate").alias("exchange_rate"), "extracted_at"
    )
    new = ~F.col("exchange_rate").eqNullSafe(F.lag("exchange_rate").over(by_landing)) | (F.row_number().over(by_landing) == 1)
    versions = states.withColumn("new", new).where("new").withColumnRenamed("extracted_at", "known_from")
    following = F.lead("known_from").over(Window.partitionBy("currency_pair", "rate_date").orderBy("known_from"))
    return versions.select("currency_pair", "rate_date", "exchange_rate", "known_from", following.alias("known_to"))


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's audit history, stored as a table, by which past reports can be reproduced."""
    f = Feeds(spark, tables_dir)
    rows = staging.all_rate_rows(f.latest, f.historical, f.timeseries).where(warehouse.in_calendar(F.col("rate_date")))
    return publish_table(known_rates(rows, f.pairs()), "core", "rate_versions")


# Currency history -------------------------------------------------------------------


def currency_versions(currencies_raw: DataFrame, allowed: list[str] = staging.ALLOWED_CURRENCIES) -> DataFrame:
    """One row per version of a currency's name, without gaps or overlaps between versions."""
    states = (
        currencies_raw.where(F.col("short_code").isin(allowed))
        .groupBy(F.col("short_code").alias("currency_code"), F.to_date("extracted_at").alias("day"))
        .agg(F.max_by("name", F.struct("extracted_at", "raw_id")).alias("currency_name"))
    )
    by_day = Window.partitionBy("currency_code").orderBy("day")
    first = F.row_number().over(by_day) == 1
    changed = ~F.col("currency_name").eqNullSafe(F.lag("currency_name").over(by_day))
    start = F.when(first, F.least("day", F.lit(warehouse.CURRENCY_EFFECTIVE_FROM))).otherwise(F.col("day"))
    versions = states.withColumns({"_new": first | changed, "effective_from": start}).where("_new")
    following = F.lead("effective_from").over(Window.partitionBy("currency_code").orderBy("effective_from"))
    versions = versions.withColumn("effective_to", F.date_sub(following, 1))
    return versions.select(
        F.md5(F.concat_ws("-", "currency_code", F.date_format("effective_from", "yyyy-MM-dd"))).alias("currency_key"),
        "currency_code",
        "currency_name",
        warehouse.region_of(F.col("currency_code")).alias("region"),
        "effective_from",
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
    )


def dim_currency_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency dimension with its history, stored as a table."""
    versions = currency_versions(Feeds(spark, tables_dir).currencies)
    return publish_table(versions, "core", "dim_currency_history")


# Cross rates -----------------------------------------------------------------------


def cross_rates(quotes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Quoted rates, and for pairs not quoted on a day the rate through US dollars."""
    quoted = quotes.where(F.col("exchange_rate") > 0)
    pair = F.struct(F.col("base_currency").alias("base"), F.col("target_currency").alias("target"))
    every_pair = pairs.agg(F.collect_list(pair)).scalar()  # at most 90
    name = F.concat_ws("/", "base", "target")
    days = quoted.groupBy("rate_date").agg(F.map_from_entries(F.collect_list(F.struct(name, "exchange_rate"))).alias("rates"))
    rows = days.select("rate_date", "rates", F.inline(every_pair))

    def in_usd(code: str):
        return F.when(F.col(code) == "USD", 1.0).otherwise(F.try_element_at("rates", F.concat(F.lit("USD/"), F.col(code))))

    direct = F.try_element_at("rates", name)
    return rows.select(
        "rate_date",
        name.alias("currency_pair"),
        F.coalesce(direct, in_usd("target") / in_usd("base")).alias("exchange_rate"),
        direct.isNull().alias("is_derived"),
    ).where(F.col("exchange_rate").isNotNull())


def cross_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every pair and day that is quoted or follows from dollar rates of that day."""
    f = Feeds(spark, tables_dir)
    return cross_rates(_quotes(f), f.pairs())


def currency_performance_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change of each currency against the others per month, ranked within the month."""
    month = F.trunc("rate_date", "month").alias("month")
    changes = (
        cross_rates_daily(spark, tables_dir)
        .groupBy(month, "currency_pair")
        .agg(
            F.min_by("exchange_rate", "rate_date").alias("opened"),
            F.max_by("exchange_rate", "rate_date").alias("closed"),
            F.count("*").alias("days"),
        )
        .where("days > 1")
    )
    change = F.col("closed") / F.col("opened") - 1
    currencies = changes.groupBy("month", F.split("currency_pair", "/")[0].alias("currency_code")).agg(
        (F.avg(change) * 100).alias("performance_pct"), F.count("*").alias("n_pairs")
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("performance_pct")))
    return currencies.withColumn("performance_rank", rank)


def triangular_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how far two legs of a triangle of currencies stray from the third."""
    quotes = _quotes(Feeds(spark, tables_dir)).where(F.col("exchange_rate").isNotNull())
    # A day has at most 90 quotes, so at most 720 triangles.
    first, second, direct = (
        quotes.select("rate_date", F.col("base").alias(x), F.col("target").alias(y), F.col("exchange_rate").alias(x + y))
        for x, y in ("ab", "bc", "ac")
    )
    triangles = first.join(second, ["rate_date", "b"]).join(direct.where("ac != 0"), ["rate_date", "a", "c"])
    deviation = F.abs((F.col("ab") * F.col("bc")) / F.col("ac") - 1)
    rows = triangles.select("rate_date", deviation.alias("deviation"), F.concat_ws("/", "a", "b", "c").alias("name"))
    return rows.groupBy("rate_date").agg(
        F.count("*").alias("n_triangles"),
        F.avg("deviation").alias("mean_deviation"),
        F.max("deviation").alias("max_deviation"),
        F.min(F.struct(-F.col("deviation"), "name")).getField("name").alias("worst_triangle"),
    )


# Latency ------------------------------------------------------------------------------


def sync_latency_by_base(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Calls, share of errors and approximate latency percentiles per connection and requested base."""
    calls = read_table(spark, tables_dir, "api_calls").select(
        "call_id", "connection", "base_currency", "http_status", "latency_ms"
    )
    marks = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (
        calls.dropDuplicates(["call_id"])
        .groupBy("connection", "base_currency")
        .agg(
            F.count("*").alias("n_calls"),
            (F.count_if(F.col("http_status") >= 400) / F.count("*")).alias("error_share"),
            marks.alias("_p"),
        )
        .select("connection", "base_currency", "n_calls", "error_share", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))
    )


# Reference SQL (DuckDB, tables registered as views under their names) -------------

_QUOTES_SQL = _FACT_WITH + """,
q AS (SELECT rate_date, split_part(pair_code, '/', 1) AS a, split_part(pair_code, '/', 2) AS b, exchange_rate AS r FROM fact)
"""

TRANSACTIONS_IN_USD_SQL = _QUOTES_SQL + """,
t AS (SELECT event_id, ts, value AS amount,
             ['USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF', 'CNY', 'INR', 'NZD'][((user_id % 10) + 10) % 10 + 1] AS currency
      FROM events),
u AS (SELECT rate_date, b, r FROM q WHERE a = 'USD' AND r > 0)
SELECT t.event_id, t.ts, t.amount, t.currency,
       CASE WHEN t.currency = 'USD' THEN CAST(t.ts AS DATE) ELSE u.rate_date END AS rate_date,
       CASE WHEN t.currency = 'USD' AND t.ts IS NOT NULL THEN 1.0::DOUBLE ELSE u.r END AS exchange_rate,
       t.amount / CASE WHEN t.currency = 'USD' AND t.ts IS NOT NULL THEN 1.0::DOUBLE ELSE u.r END AS amount_usd
FROM t ASOF LEFT JOIN u ON t.currency = u.b AND CAST(t.ts AS DATE) >= u.rate_date
"""

_CROSS_SQL = _QUOTES_SQL + """,
p AS (SELECT * FROM q WHERE r > 0),
usd AS (SELECT rate_date, b AS code, r FROM p WHERE a = 'USD' UNION ALL SELECT DISTINCT rate_date, 'USD', 1.0 FROM p),
derived AS (SELECT x.rate_date, x.code AS a, y.code AS b, y.r / x.r AS r
            FROM usd x JOIN usd y ON x.rate_date = y.rate_date AND x.code <> y.code),
crossed AS (SELECT rate_date, a || '/' || b AS currency_pair, r AS exchange_rate, false AS is_derived FROM p
            UNION ALL SELECT rate_date, a || '/' || b, r, true FROM derived d
            WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.rate_date = d.rate_date AND p.a = d.a AND p.b = d.b))
"""

CROSS_RATES_SQL = _CROSS_SQL + "SELECT * FROM crossed"

TRIANGLE_DEVIATIONS_SQL = _QUOTES_SQL + """,
t AS (SELECT x.rate_date, abs((x.r * y.r) / z.r - 1) AS d, x.a || '/' || x.b || '/' || y.b AS name
      FROM q x JOIN q y ON x.rate_date = y.rate_date AND x.b = y.a AND x.a <> y.b
      JOIN q z ON z.rate_date = x.rate_date AND z.a = x.a AND z.b = y.b
      WHERE x.r IS NOT NULL AND y.r IS NOT NULL AND z.r <> 0)
SELECT rate_date, count(*) AS n_triangles, avg(d) AS mean_deviation, max(d) AS max_deviation,
       min(name) FILTER (WHERE d = m) AS worst_triangle
FROM (SELECT *, max(d) OVER (PARTITION BY rate_date) AS m FROM t) GROUP BY rate_date
"""

CURRENCY_VERSIONS_SQL = """
WITH s AS (SELECT short_code AS code, CAST(extracted_at AS DATE) AS day, arg_max_null(name, (extracted_at, raw_id)) AS name
           FROM currency_list_raw
           WHERE short_code IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF', 'CNY', 'INR', 'NZD') GROUP BY 1, 2),
v AS (SELECT *, lag(name) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY code ORDER BY day)),
k AS (SELECT code, name, CASE WHEN n = 1 THEN least(day, DATE '2020-01-01') ELSE day END AS lo
      FROM v WHERE n = 1 OR name IS DISTINCT FROM before),
e AS (SELECT *, CAST(lead(lo) OVER (PARTITION BY code ORDER BY lo) - 1 AS DATE) AS hi FROM k)
SELECT md5(code || '-' || strftime(lo, '%Y-%m-%d')) AS currency_key, code, name,
       CASE WHEN code IN ('EUR', 'GBP', 'CHF') THEN 'Europe' WHEN code IN ('USD', 'CAD') THEN 'North America'
            ELSE 'Asia-Pacific' END AS region, lo, hi, hi IS NULL AS is_current FROM e
"""
