"""Rate warehouse jobs over a folder of landed tables.

Each job takes the session and the folder that holds the landed Parquet
tables and returns a DataFrame. Jobs that publish a table store it in the warehouse under
its schema and name, where readers (``publish.read_published``) find the newest version, and
return the stored table.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions.keys import NULL_KEY_TOKEN
from fxforge.plans import marts, staging, warehouse
from fxforge.plans.publish import Release, assert_same_schema, publish_table, read_published
from fxforge.sources import payloads
from fxforge.sources.tables import read_table, spread_for_parsing

log = logging.getLogger(__name__)


class Feeds:
    """The landed raw tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def payloads(self, name: str) -> DataFrame:
        return spread_for_parsing(self.table(name))

    @property
    def latest(self) -> DataFrame:
        return self.payloads("fx_latest_raw")

    @property
    def historical(self) -> DataFrame:
        return self.payloads("fx_historical_raw")

    @property
    def timeseries(self) -> DataFrame:
        return self.payloads("fx_timeseries_raw")

    @property
    def currencies(self) -> DataFrame:
        return self.table("currency_list_raw")

    @cached_property
    def sorting_tasks(self) -> int:
        """Tasks that share the rates of all feeds when these are sorted; reads the payloads' lengths."""
        names = ("fx_latest_raw", "fx_historical_raw", "fx_timeseries_raw")
        return staging.sorting_tasks(*[self.table(name) for name in names])

    def dim_currency(self) -> DataFrame:
        return warehouse.dim_currency(staging.stg_currencies(self.currencies))

    def pairs(self) -> DataFrame:
        return warehouse.pair_lookup(self.dim_currency())

    def load_time(self) -> Column:
        """Logical load time of a batch: the newest landing across the three feeds.

        A scalar subquery, evaluated with the plan that uses it and pruned from
        plans that never read the load time.
        """
        stamps = [
            self.table(name).agg(F.max("extracted_at").alias("m"))
            for name in ("fx_latest_raw", "fx_historical_raw", "fx_timeseries_raw")
        ]
        return stamps[0].unionByName(stamps[1]).unionByName(stamps[2]).agg(F.max("m")).scalar()

    def fact(self, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
        return warehouse.fact_exchange_rates(
            self.latest, self.historical, self.timeseries, self.pairs(),
            loaded_at if loaded_at is not None else self.load_time(),
        )


# Landed payload readers -------------------------------------------------


def read_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-rate payloads as typed rows, one per distinct landing id."""
    return payloads.read_snapshot_rates(Feeds(spark, tables_dir).latest, "latest")


def read_historical_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical-rate payloads as typed rows, one per distinct landing id."""
    return payloads.read_snapshot_rates(Feeds(spark, tables_dir).historical, "historical")


def read_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-series payloads, one row per landing id and day key."""
    return payloads.read_timeseries_days(Feeds(spark, tables_dir).timeseries)


def read_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed currency list, one row per distinct landing id, values untouched."""
    raw = Feeds(spark, tables_dir).currencies
    return raw.select("raw_id", "sync_id", "extracted_at", "short_code", "name").dropDuplicates(["raw_id"])


# Staging ------------------------------------------------------------------


def stg_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_currencies(Feeds(spark, tables_dir).currencies)


def flatten_rate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return staging.flatten_rate_snapshots(f.latest, f.historical, tasks=f.sorting_tasks)


def dedup_by_source_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    rows = staging.flatten_rate_snapshots(f.latest, f.historical, tasks=f.sorting_tasks)
    return staging.dedup_by_source_priority(rows, f.sorting_tasks)


def flatten_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return staging.flatten_timeseries(f.timeseries, tasks=f.sorting_tasks)


def union_rate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.union_rate_sources(
        dedup_by_source_priority(spark, tables_dir), flatten_timeseries(spark, tables_dir)
    )


def latest_rate_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return staging.staged_daily_rates(f.latest, f.historical, f.timeseries)


# Dimensions and fact --------------------------------------------------------


def dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feeds(spark, tables_dir).dim_currency()


def dim_currency_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_currency_pair(Feeds(spark, tables_dir).dim_currency())


def uncovered_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rate days outside the date dimension, with how many rates they hold."""
    f = Feeds(spark, tables_dir)
    rows = staging.all_rate_rows(f.latest, f.historical, f.timeseries).where(F.col("rate_date").isNotNull())
    return warehouse.uncovered_rate_days(rows)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day dimension; landed rate days it does not cover are written as a report table."""
    report = uncovered_rate_days(spark, tables_dir)
    stored = publish_table(report, "quality", "dim_date_uncovered_days")
    outside = stored.agg(F.count(F.lit(1)).alias("days"), F.sum("n_rates").alias("rates")).first()
    if outside["days"]:
        log.warning(
            "dim_date: %s landed rate days (%s rates) fall outside the calendar",
            outside["days"], outside["rates"],
        )
    return warehouse.dim_date(spark)


def add_fact(release: Release, fact: DataFrame) -> DataFrame:
    """Add the fact, partitioned by month; fails before writing if the published one has another schema."""
    with_month = fact.withColumn(warehouse.FACT_PARTITION, (F.col("date_key") / 100).cast("int"))
    published = read_published(release.spark, "core", "fact_exchange_rates")
    assert_same_schema(published, with_month.schema, ignore=(warehouse.FACT_PARTITION,))
    stored = release.add(with_month, "core", "fact_exchange_rates", partition_by=[warehouse.FACT_PARTITION])
    return stored.select(*warehouse.FACT_COLUMNS)


def fact_exchange_rates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Full build of the fact, stored partitioned by month; ``as_of`` is its load time.

    Fails before writing if the fact that is already stored has another schema.
    """
    with Release(spark) as release:
        return add_fact(release, Feeds(spark, tables_dir).fact(as_of))


# Marts ----------------------------------------------------------------------
# Each takes a stored fact, or builds one from the landed feeds.


def daily_rates(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Rows of the daily mart, without writing it."""
    f = Feeds(spark, tables_dir)
    return marts.mart_daily_rates(f.fact() if fact is None else fact, f.pairs())


def _publish_mart(rows: DataFrame, name: str) -> DataFrame:
    return publish_table(rows, "marts", name)


def mart_daily_rates(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    return _publish_mart(daily_rates(spark, tables_dir, fact), "mart_daily_rates")


def mart_rate_changes(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    return _publish_mart(marts.mart_rate_changes(daily_rates(spark, tables_dir, fact)), "mart_rate_changes")


def mart_rolling_averages(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    return _publish_mart(marts.mart_rolling_averages(daily_rates(spark, tables_dir, fact)), "mart_rolling_averages")


def mart_rolling_volatility(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    return _publish_mart(marts.mart_rolling_volatility(daily_rates(spark, tables_dir, fact)), "mart_rolling_volatility")


def mart_currency_strength(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    strength = marts.mart_currency_strength(daily_rates(spark, tables_dir, fact))
    return _publish_mart(strength, "mart_currency_strength_index")


def mart_monthly_snapshots(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    f = Feeds(spark, tables_dir)
    rows = marts.mart_monthly_snapshots(f.fact() if fact is None else fact, f.pairs())
    return _publish_mart(rows, "mart_monthly_snapshots")


def mart_monthly_snapshots_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return marts.mart_monthly_snapshots_by_month(f.fact(), f.pairs())


def timeseries_rolling_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages of USD pairs from the time-series feed alone."""
    f = Feeds(spark, tables_dir)
    codes = staging.ALLOWED_CURRENCIES
    keep = (
        F.col("base_currency").isin(codes)
        & (F.col("base_currency") != F.col("target_currency"))
        & warehouse.in_calendar(F.col("rate_date"))
    )
    rows = staging.timeseries_rate_rows(f.timeseries, codes).select(*staging.RATE_COLUMNS).where(keep)
    daily_rates = staging.latest_rate_per_day(rows)
    pairs = f.pairs()
    fact = warehouse.build_fact(daily_rates, pairs, f.load_time())
    return marts.mart_rolling_averages(marts.mart_daily_rates(fact, pairs))


# Reference SQL (DuckDB, tables registered as views under their names) -------------

ALLOWED_CURRENCY_NAMES_SQL = """
SELECT short_code AS currency_code, arg_max(name, (extracted_at, raw_id)) AS currency_name
FROM currency_list_raw
WHERE short_code IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF', 'CNY', 'INR', 'NZD')
GROUP BY short_code
"""

CURRENCY_DIMENSION_SQL = """
SELECT md5(coalesce(currency_code, '""" + NULL_KEY_TOKEN + """')) AS currency_key, currency_code, currency_name,
       CASE WHEN currency_code IN ('EUR', 'GBP', 'CHF') THEN 'Europe'
            WHEN currency_code IN ('USD', 'CAD') THEN 'North America'
            WHEN currency_code IN ('JPY', 'CNY', 'INR', 'AUD', 'NZD') THEN 'Asia-Pacific'
            ELSE 'Other' END AS region,
       true AS is_active, DATE '2020-01-01' AS effective_from, CAST(NULL AS DATE) AS effective_to, true AS is_current
FROM (""" + ALLOWED_CURRENCY_NAMES_SQL + """)
"""

CURRENCY_PAIRS_SQL = """
WITH c AS (""" + CURRENCY_DIMENSION_SQL + """)
SELECT md5(b.currency_key || '-' || t.currency_key) AS pair_key, b.currency_key AS base_currency_key,
       t.currency_key AS target_currency_key, b.currency_code || '/' || t.currency_code AS pair_code
FROM c b JOIN c t ON b.currency_code <> t.currency_code
"""

# Rate pipeline in DuckDB SQL, written independently of the Spark plan. Building
# blocks are CTE bodies; the constants below compose them.

_ALLOWED_SQL_LIST = "('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF', 'CNY', 'INR', 'NZD')"

_JSON_DOUBLE_SQL = """CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} ->> '$' AS DOUBLE)
     WHEN json_type({v}) = 'VARCHAR' THEN try_cast({v} ->> '$' AS DOUBLE) END"""

_WALL_CLOCK_SQL = """CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z| [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
     THEN coalesce(try_strptime({d}, '%Y-%m-%dT%H:%M:%SZ'), try_strptime({d}, '%Y-%m-%d %H:%M:%S'), try_strptime({d}, '%Y-%m-%d')) END"""

_SNAPSHOT_ROWS_CTE = """
snap_raw AS (
  SELECT raw_id, extracted_at, 'latest' AS source_system, response FROM fx_latest_raw
  UNION ALL SELECT raw_id, extracted_at, 'historical', response FROM fx_historical_raw),
snap_obj AS (
  SELECT raw_id, extracted_at, source_system, CAST(response AS JSON) AS j FROM snap_raw
  WHERE json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'),
snap_hdr AS (
  SELECT raw_id, extracted_at, source_system, j ->> '$.base' AS base_currency, j ->> '$.date' AS d, j -> '$.rates' AS rates
  FROM snap_obj),
snap_rows AS (
  SELECT raw_id, extracted_at, base_currency, k AS target_currency,
         """ + _JSON_DOUBLE_SQL.format(v="(rates -> ('$.\"' || k || '\"'))") + """ AS exchange_rate,
         """ + _WALL_CLOCK_SQL.format(d="d") + """ AS rate_timestamp,
         source_system
  FROM snap_hdr, unnest(CASE WHEN json_type(rates) = 'OBJECT' THEN json_keys(rates) ELSE [] END) AS t(k)
  WHERE k IN """ + _ALLOWED_SQL_LIST + """)
"""

_TIMESERIES_ROWS_CTE = """
ts_obj AS (
  SELECT raw_id, extracted_at, CAST(response AS JSON) AS j FROM fx_timeseries_raw
  WHERE json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'),
ts_days AS (
  SELECT raw_id, extracted_at, dk, j -> ('$."' || dk || '"') AS day_body FROM ts_obj, unnest(json_keys(j)) AS t(dk)),
ts_rows AS (
  SELECT raw_id, extracted_at, dk AS day_key, 'USD' AS base_currency, k AS target_currency,
         """ + _JSON_DOUBLE_SQL.format(v="(day_body -> ('$.\"' || k || '\"'))") + """ AS exchange_rate,
         CAST(CASE WHEN regexp_full_match(dk, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dk, '%Y-%m-%d') END AS TIMESTAMP) AS rate_timestamp,
         'timeseries' AS source_system
  FROM ts_days, unnest(CASE WHEN json_type(day_body) = 'OBJECT' THEN json_keys(day_body) ELSE [] END) AS t(k)
  WHERE k IN """ + _ALLOWED_SQL_LIST + """)
"""

_PRIORITY_SQL = "CASE source_system WHEN 'latest' THEN 3 WHEN 'timeseries' THEN 2 WHEN 'historical' THEN 1 ELSE 0 END"

_DAILY_WINNERS_CTE = """
all_rows AS (
  SELECT base_currency, target_currency, exchange_rate, rate_timestamp, source_system FROM snap_rows
  UNION ALL SELECT base_currency, target_currency, exchange_rate, rate_timestamp, source_system FROM ts_rows),
ranked AS (
  SELECT *, CAST(rate_timestamp AS DATE) AS rate_date,
         row_number() OVER (PARTITION BY base_currency, target_currency, CAST(rate_timestamp AS DATE)
                            ORDER BY rate_timestamp DESC NULLS LAST, """ + _PRIORITY_SQL + """ DESC,
                                     exchange_rate DESC NULLS LAST) AS rn
  FROM all_rows),
daily AS (
  SELECT base_currency, target_currency, exchange_rate, rate_timestamp, rate_date, source_system FROM ranked WHERE rn = 1)
"""

_FACT_CTE = """
cur AS (""" + CURRENCY_DIMENSION_SQL + """),
pairs AS (
  SELECT b.currency_code AS base_code, t.currency_code AS target_code, md5(b.currency_key || '-' || t.currency_key) AS pair_key,
         b.currency_key AS base_currency_key, t.currency_key AS target_currency_key, b.currency_code || '/' || t.currency_code AS pair_code
  FROM cur b JOIN cur t ON b.currency_code <> t.currency_code),
load_time AS (
  SELECT max(m) AS loaded_at FROM (SELECT max(extracted_at) AS m FROM fx_latest_raw UNION ALL
    SELECT max(extracted_at) FROM fx_historical_raw UNION ALL SELECT max(extracted_at) FROM fx_timeseries_raw)),
fact AS (
  SELECT md5(p.pair_key || '-' || coalesce(CAST(d.rate_timestamp AS VARCHAR), '""" + NULL_KEY_TOKEN + """')) AS rate_key,
         CAST(strftime(d.rate_date, '%Y%m%d') AS INTEGER) AS date_key, p.pair_key, p.base_currency_key, p.target_currency_key,
         d.exchange_rate,
         CASE WHEN d.exchange_rate <> 0 THEN CAST(round(CAST(CAST(1 / d.exchange_rate AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) END AS inverse_rate,
         CAST(NULL AS DOUBLE) AS bid_rate, CAST(NULL AS DOUBLE) AS ask_rate, d.rate_timestamp, d.source_system,
         (SELECT loaded_at FROM load_time) AS loaded_at,
         d.rate_date, p.pair_code
  FROM daily d JOIN pairs p ON d.base_currency = p.base_code AND d.target_currency = p.target_code
  WHERE d.rate_date >= DATE '2020-01-01' AND d.rate_date < DATE '2030-12-31'),
mart_daily AS (
  SELECT rate_date, pair_code AS currency_pair, avg(exchange_rate) AS avg_rate, min(exchange_rate) AS min_rate,
         max(exchange_rate) AS max_rate, stddev_samp(exchange_rate) AS volatility
  FROM fact GROUP BY 1, 2)
"""

SNAPSHOT_RATE_ROWS_SQL = "WITH " + _SNAPSHOT_ROWS_CTE + """
SELECT base_currency, target_currency, exchange_rate, rate_timestamp, CAST(rate_timestamp AS DATE) AS rate_date, source_system
FROM (SELECT DISTINCT ON (raw_id, target_currency) * FROM snap_rows)
"""

TIMESERIES_RATE_ROWS_SQL = "WITH " + _TIMESERIES_ROWS_CTE + """
SELECT base_currency, target_currency, exchange_rate, rate_timestamp, CAST(rate_timestamp AS DATE) AS rate_date, source_system
FROM (SELECT DISTINCT ON (raw_id, day_key, target_currency) * FROM ts_rows)
"""

DAILY_RATE_WINNERS_SQL = "WITH " + _SNAPSHOT_ROWS_CTE + "," + _TIMESERIES_ROWS_CTE + "," + _DAILY_WINNERS_CTE + """
SELECT base_currency, target_currency, exchange_rate, rate_timestamp, rate_date, source_system FROM daily
"""

_FACT_WITH = "WITH " + _SNAPSHOT_ROWS_CTE + "," + _TIMESERIES_ROWS_CTE + "," + _DAILY_WINNERS_CTE + "," + _FACT_CTE

RATE_FACT_SQL = _FACT_WITH + """
SELECT rate_key, date_key, pair_key, base_currency_key, target_currency_key, exchange_rate, inverse_rate, bid_rate,
       ask_rate, rate_timestamp, source_system, loaded_at FROM fact
"""

DAILY_RATE_MART_SQL = _FACT_WITH + "SELECT * FROM mart_daily"

_ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {n}) AS DOUBLE)"

RATE_CHANGES_SQL = _FACT_WITH + """,
w AS (SELECT rate_date, currency_pair, avg_rate AS current_rate,
             lag(avg_rate) OVER (PARTITION BY currency_pair ORDER BY rate_date) AS previous_rate FROM mart_daily)
SELECT rate_date, currency_pair, current_rate, previous_rate,
       CASE WHEN previous_rate <> 0 THEN """ + _ROUND2.format(x="(current_rate - previous_rate) / previous_rate * 100", n=2) + """ END AS rate_change_pct,
       CASE WHEN current_rate > previous_rate THEN 'UP' WHEN current_rate < previous_rate THEN 'DOWN' ELSE 'FLAT' END AS trend_direction
FROM w WHERE previous_rate IS NOT NULL
"""

ROLLING_AVERAGES_SQL = _FACT_WITH + """
SELECT rate_date, currency_pair, """ + _ROUND2.format(x="avg_rate", n=6) + """ AS current_rate,
       """ + _ROUND2.format(x="avg(avg_rate) OVER (PARTITION BY currency_pair ORDER BY rate_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", n=6) + """ AS ma_7day,
       """ + _ROUND2.format(x="avg(avg_rate) OVER (PARTITION BY currency_pair ORDER BY rate_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", n=6) + """ AS ma_30day
FROM mart_daily
"""

MONTHLY_SNAPSHOTS_BY_MONTH_SQL = _FACT_WITH + """,
m AS (SELECT CAST(date_trunc('month', rate_timestamp) AS DATE) AS month, pair_code AS currency_pair,
             avg(exchange_rate) AS mean_rate, arg_min_null(exchange_rate, rate_timestamp) AS open_rate,
             arg_max_null(exchange_rate, rate_timestamp) AS close_rate
      FROM fact GROUP BY 1, 2)
SELECT month, currency_pair, """ + _ROUND2.format(x="mean_rate", n=6) + """ AS month_avg_rate,
       """ + _ROUND2.format(x="open_rate", n=6) + """ AS month_open_rate, """ + _ROUND2.format(x="close_rate", n=6) + """ AS month_close_rate,
       CASE WHEN open_rate <> 0 THEN """ + _ROUND2.format(x="(close_rate - open_rate) / open_rate * 100", n=2) + """ END AS month_change_pct
FROM m
"""

SNAPSHOTS_BY_SOURCE_PRIORITY_SQL = "WITH " + _SNAPSHOT_ROWS_CTE + """,
flat AS (SELECT DISTINCT ON (raw_id, target_currency) * FROM snap_rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency, target_currency, rate_timestamp
                               ORDER BY """ + _PRIORITY_SQL + """ DESC, exchange_rate DESC NULLS LAST) AS rn
  FROM flat)
SELECT base_currency, target_currency, exchange_rate, rate_timestamp, CAST(rate_timestamp AS DATE) AS rate_date, source_system
FROM ranked WHERE rn = 1
"""

UNION_RATE_SOURCES_SQL = (
    "SELECT * FROM (" + SNAPSHOTS_BY_SOURCE_PRIORITY_SQL + ") UNION ALL SELECT * FROM (" + TIMESERIES_RATE_ROWS_SQL + ")"
)

MONTHLY_SNAPSHOTS_SQL = _FACT_WITH + """,
m AS (SELECT CAST(date_trunc('month', rate_timestamp) AS DATE) AS month, pair_code AS currency_pair,
             arg_min_null(exchange_rate, rate_timestamp) AS open_rate, arg_max_null(exchange_rate, rate_timestamp) AS close_rate
      FROM fact GROUP BY 1, 2),
d AS (SELECT DISTINCT CAST(date_trunc('month', rate_timestamp) AS DATE) AS month, pair_code AS currency_pair, exchange_rate FROM fact)
SELECT d.month, d.currency_pair, """ + _ROUND2.format(x="d.exchange_rate", n=6) + """ AS month_avg_rate,
       """ + _ROUND2.format(x="open_rate", n=6) + """ AS month_open_rate, """ + _ROUND2.format(x="close_rate", n=6) + """ AS month_close_rate,
       CASE WHEN open_rate <> 0 THEN """ + _ROUND2.format(x="(close_rate - open_rate) / open_rate * 100", n=2) + """ END AS month_change_pct
FROM d JOIN m ON d.month = m.month AND d.currency_pair = m.currency_pair
"""

_PAYLOAD_OBJECTS_SQL = """
  SELECT raw_id, sync_id, extracted_at,
         CASE WHEN json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT' THEN CAST(response AS JSON) END AS j
  FROM {table}
"""

_RATES_MAP_SQL = """CASE WHEN json_type({obj}) = 'OBJECT' THEN map_from_entries(list_transform(json_keys({obj}),
       lambda k: struct_pack(k := k, v := """ + _JSON_DOUBLE_SQL.format(v="({obj} -> ('$.\"' || k || '\"'))") + """))) END"""

_SNAPSHOT_PAYLOADS_SQL = """
SELECT DISTINCT ON (raw_id) raw_id, sync_id, extracted_at, j ->> '$.base' AS base_currency,
       """ + _WALL_CLOCK_SQL.format(d="(j ->> '$.date')") + """ AS rate_timestamp,
       """ + _RATES_MAP_SQL.format(obj="(j -> '$.rates')") + """ AS rates, '{source}' AS source_system
FROM (""" + _PAYLOAD_OBJECTS_SQL + """) WHERE j IS NOT NULL
"""

LATEST_PAYLOADS_SQL = _SNAPSHOT_PAYLOADS_SQL.replace("{table}", "fx_latest_raw").replace("{source}", "latest")
HISTORICAL_PAYLOADS_SQL = _SNAPSHOT_PAYLOADS_SQL.replace("{table}", "fx_historical_raw").replace("{source}", "historical")

TIMESERIES_PAYLOAD_DAYS_SQL = """
WITH p AS (SELECT DISTINCT ON (raw_id) * FROM (""" + _PAYLOAD_OBJECTS_SQL.replace("{table}", "fx_timeseries_raw") + """) WHERE j IS NOT NULL),
d AS (SELECT raw_id, sync_id, extracted_at, dk, j -> ('$."' || dk || '"') AS day_body FROM p, unnest(json_keys(j)) AS t(dk))
SELECT raw_id, sync_id, extracted_at, dk AS day_key,
       CASE WHEN regexp_full_match(dk, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dk, '%Y-%m-%d') AS DATE) END AS rate_date,
       """ + _RATES_MAP_SQL.format(obj="day_body") + """ AS rates
FROM d
"""

LANDED_CURRENCY_RECORDS_SQL = """
SELECT DISTINCT ON (raw_id) raw_id, sync_id, extracted_at, short_code, name FROM currency_list_raw
"""

DAY_DIMENSION_SQL = """
SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, year(d) AS year, month(d) AS month,
       quarter(d) AS quarter, dayofweek(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY)) AS d)
"""

UNCOVERED_RATE_DAYS_SQL = "WITH " + _SNAPSHOT_ROWS_CTE + "," + _TIMESERIES_ROWS_CTE + """
SELECT CAST(rate_timestamp AS DATE) AS rate_date, count(*) AS n_rates
FROM (SELECT rate_timestamp FROM snap_rows UNION ALL SELECT rate_timestamp FROM ts_rows)
WHERE rate_timestamp IS NOT NULL
  AND (CAST(rate_timestamp AS DATE) < DATE '2020-01-01' OR CAST(rate_timestamp AS DATE) >= DATE '2030-12-31')
GROUP BY 1
"""

CURRENCY_STRENGTH_SQL = _FACT_WITH + """,
kept AS (SELECT rate_date, split_part(currency_pair, '/', 1) AS currency_code, split_part(currency_pair, '/', 2) AS quote, avg_rate
         FROM mart_daily WHERE split_part(currency_pair, '/', 2) IN ('USD', 'EUR', 'GBP')),
g AS (SELECT rate_date, currency_code, avg(avg_rate) AS idx,
             avg(CASE WHEN quote = 'USD' THEN avg_rate END) AS usd, avg(CASE WHEN quote = 'EUR' THEN avg_rate END) AS eur,
             avg(CASE WHEN quote = 'GBP' THEN avg_rate END) AS gbp, count(DISTINCT quote) AS n
      FROM kept GROUP BY 1, 2)
SELECT rate_date, currency_code, """ + _ROUND2.format(x="idx", n=6) + """ AS strength_index,
       """ + _ROUND2.format(x="usd", n=6) + """ AS avg_rate_vs_usd, """ + _ROUND2.format(x="eur", n=6) + """ AS avg_rate_vs_eur,
       """ + _ROUND2.format(x="gbp", n=6) + """ AS avg_rate_vs_gbp, n AS num_pairs_calculated,
       CAST(rank() OVER (PARTITION BY rate_date ORDER BY idx DESC NULLS LAST) AS INTEGER) AS strength_rank
FROM g
"""

_TS_ONLY_FACT_WITH = _FACT_WITH.replace(
    "SELECT base_currency, target_currency, exchange_rate, rate_timestamp, source_system FROM snap_rows\n  UNION ALL ", ""
)

TIMESERIES_ROLLING_AVERAGES_SQL = _TS_ONLY_FACT_WITH + """
SELECT rate_date, currency_pair, """ + _ROUND2.format(x="avg_rate", n=6) + """ AS current_rate,
       """ + _ROUND2.format(x="avg(avg_rate) OVER (PARTITION BY currency_pair ORDER BY rate_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", n=6) + """ AS ma_7day,
       """ + _ROUND2.format(x="avg(avg_rate) OVER (PARTITION BY currency_pair ORDER BY rate_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", n=6) + """ AS ma_30day
FROM mart_daily
"""
