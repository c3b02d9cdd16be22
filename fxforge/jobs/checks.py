"""Data checks applied to the ingestion logs and the rate warehouse, and the default check suite."""

from __future__ import annotations

import datetime as dt

import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.jobs import rates as _rates
from fxforge.jobs.rates import Feeds
from fxforge.operators import quality as Q
from fxforge.plans import marts, staging, warehouse
from fxforge.plans.publish import stage
from fxforge.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline runs that never recorded a finish time."""
    return Q.check_not_null(_t(spark, tables_dir, "pipeline_runs"), "finished_at")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API call ids logged more than once."""
    return Q.check_unique(_t(spark, tables_dir, "api_calls"), "call_id")


# Statuses a pipeline run may carry, compared exactly.
RUN_STATUSES = ["SUCCESS", "FAILURE", "CANCELED", "STARTED"]


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline run statuses outside the known set."""
    return Q.check_accepted_values(_t(spark, tables_dir, "pipeline_runs"), "status", RUN_STATUSES)


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API calls whose latency lies outside 0 to 30000 ms."""
    calls = _t(spark, tables_dir, "api_calls")
    return Q.check_accepted_range(calls, "latency_ms", 0, 30000).select("call_id", "requested_at", "latency_ms")


def check_not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP statuses that must never appear in call logs."""
    return Q.check_not_accepted_values(_t(spark, tables_dir, "api_calls"), "http_status", [401, 403])


def check_expression_is_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync attempts whose end precedes their start."""
    return Q.check_expression_is_true(_t(spark, tables_dir, "sync_runs"), "ended_at >= started_at")


def check_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency names that are blank after trimming."""
    rows = Q.check_not_empty_string(_t(spark, tables_dir, "currency_list_raw"), "name")
    return rows.select("raw_id", "name")


def check_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose call logs never carry a caller location."""
    return Q.check_at_least_one(_t(spark, tables_dir, "api_calls"), "client_lat", ["connection"])


def check_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose sync attempts are all first attempts."""
    return Q.check_not_constant(_t(spark, tables_dir, "sync_runs"), "attempt", ["connection"])


def check_not_null_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections where under 99% of calls record a latency."""
    return Q.check_not_null_proportion(
        _t(spark, tables_dir, "api_calls"), "latency_ms", at_least=0.99, group_by=["connection"]
    )


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pipeline started twice at the same instant."""
    return Q.check_unique_combination(_t(spark, tables_dir, "pipeline_runs"), ["pipeline_name", "started_at"])


def check_recency(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The latest-rate feed has landed nothing for a day before ``as_of`` (default: now)."""
    clock = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return Q.check_recency(_t(spark, tables_dir, "fx_latest_raw"), "extracted_at", "day", 1, clock)


def check_relationships_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful API calls whose sync is missing from the sync log."""
    return Q.check_relationships_where(
        _t(spark, tables_dir, "api_calls"), "sync_id", _t(spark, tables_dir, "sync_runs"), "sync_id",
        from_condition=F.col("http_status") == 200, to_condition=F.col("status") == "succeeded",
    )


def check_sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from each pair's daily rate series (gaps are bucketed by month)."""
    f = Feeds(spark, tables_dir)
    # the bucketed lookup reads its input twice (rows and bucket edges): stage it once
    daily = stage(marts.mart_daily_rates(f.fact(), f.pairs()), "mart_daily_rates")
    return Q.check_sequential_values(
        daily, "rate_date", 1, "day", ["currency_pair"], bucket=F.trunc("rate_date", "month")
    )


def check_mutually_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync attempts of one connection that overlap in time (split by month of start)."""
    runs = _t(spark, tables_dir, "sync_runs")
    return Q.check_mutually_exclusive_ranges(
        runs, "started_at", "ended_at", ["connection"], gaps="allowed",
        bucket=F.trunc(F.col("started_at"), "month"),
    )


def check_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed latest payloads per sync against successful latest calls per sync."""
    calls = _t(spark, tables_dir, "api_calls").where(
        (F.col("connection") == "rates_latest") & (F.col("http_status") == 200)
    )
    return Q.check_equal_rowcount(_t(spark, tables_dir, "fx_latest_raw"), calls, ["sync_id"])


def check_fewer_rows_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact must have fewer rows than the flattened staged rates."""
    layers = built_layers(spark, tables_dir)
    union = staging.union_rate_sources(layers["stg_rates_flattened"], layers["stg_timeseries_rates_flattened"])
    return Q.check_fewer_rows_than(layers["fact_exchange_rates"], union)


def check_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency codes and names that changed between the last two currency-list syncs."""
    raw = _t(spark, tables_dir, "currency_list_raw")
    syncs = raw.groupBy("sync_id").agg(F.max("extracted_at").alias("_landed"))
    last_two = syncs.orderBy(F.col("_landed").desc(), F.col("sync_id").desc()).limit(2).collect()
    if len(last_two) < 2:
        raise ValueError("check_equality needs two currency-list syncs")
    a = raw.where(F.col("sync_id") == last_two[0]["sync_id"])
    b = raw.where(F.col("sync_id") == last_two[1]["sync_id"])
    return Q.check_equality(a, b, ["short_code", "name"])


def check_cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syncs whose number of landed latest payloads differs from their number of latest calls."""
    calls = _t(spark, tables_dir, "api_calls").where(F.col("connection") == "rates_latest")
    return Q.check_cardinality_equality(_t(spark, tables_dir, "fx_latest_raw"), "sync_id", calls, "sync_id")


# The default suite: (table, check, column) --------------------------------------

DEFAULT_SUITE = [
    ("stg_rates_flattened", "not_null", ["base_currency", "target_currency", "exchange_rate", "rate_timestamp"]),
    ("stg_timeseries_rates_flattened", "not_null",
     ["base_currency", "target_currency", "exchange_rate", "rate_timestamp", "rate_date"]),
    ("stg_rates_all_sources", "not_null",
     ["base_currency", "target_currency", "exchange_rate", "rate_date", "source_system"]),
    ("stg_currencies", "not_null", ["currency_code"]),
    ("stg_currencies", "unique", ["currency_code"]),
    ("dim_currency", "not_null", ["currency_key", "currency_code"]),
    ("dim_currency", "unique", ["currency_key"]),
    ("dim_date", "not_null", ["date_key"]),
    ("dim_date", "unique", ["date_key"]),
    ("dim_currency_pair", "not_null", ["pair_key"]),
    ("dim_currency_pair", "unique", ["pair_key"]),
    ("fact_exchange_rates", "not_null", ["rate_key", "exchange_rate"]),
    ("fact_exchange_rates", "unique", ["rate_key"]),
    ("stg_rates_all_sources", "accepted_values", ["source_system"]),
]

ACCEPTED_SOURCES = ["latest", "historical", "timeseries"]


def suite_failures(tables: dict[str, DataFrame], suite=DEFAULT_SUITE) -> DataFrame:
    """One row per check with its failure count and status.

    All not-null checks of a table share one aggregation pass; each unique or
    accepted-values check is one grouped aggregation.
    """
    parts = []
    for table, kind, columns in suite:
        df = tables[table]
        if kind == "not_null":
            agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
            parts.append(
                agg.unpivot([], columns, "column_name", "failures").select(
                    F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
                    "column_name", F.col("failures").cast("long"),
                )
            )
        else:
            for c in columns:
                if kind == "unique":
                    bad = Q.check_unique(df, c)
                else:
                    bad = Q.check_accepted_values(df, c, ACCEPTED_SOURCES)
                parts.append(
                    bad.agg(F.count(F.lit(1)).alias("failures")).select(
                        F.lit(table).alias("table_name"), F.lit(kind).alias("check_name"),
                        F.lit(c).alias("column_name"), F.col("failures").cast("long"),
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") > 0, "fail").otherwise("pass")
    return report.withColumn("status", status)


@dataclass(frozen=True)
class Rule:
    """How a check's number of failures is judged.

    Conditions are an operator (=, !=, <, <=, >, >=) and a whole number. Severity 'warn'
    never fails, whatever ``error_if`` says.
    """

    severity: str = "error"
    warn_if: str = "!=0"
    error_if: str = "!=0"


COMPARISONS = {
    "=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
}


def condition_holds(condition: str, value: Column) -> Column:
    sign = condition.rstrip("0123456789 ").strip()
    if sign not in COMPARISONS:
        raise ValueError(f"not a condition: {condition!r}")
    return COMPARISONS[sign](value, F.lit(int(condition.strip()[len(sign):])))


def judge_checks(report: DataFrame, rules: dict[str, Rule], default: Rule = Rule()) -> DataFrame:
    """Add severity, warn_if, error_if and the status they give: 'fail', 'warn' or 'pass'.

    ``rules`` are keyed by 'table.check.column'; other checks follow ``default``.
    """

    def judged(rule: Rule) -> Column:
        failures = F.col("failures")
        status = F.when(condition_holds(rule.warn_if, failures), "warn").otherwise("pass")
        if rule.severity == "error":
            status = F.when(condition_holds(rule.error_if, failures), "fail").otherwise(status)
        return F.struct(
            F.lit(rule.severity).alias("severity"), F.lit(rule.warn_if).alias("warn_if"),
            F.lit(rule.error_if).alias("error_if"), status.alias("status"),
        )

    verdict = judged(default)
    name = F.concat_ws(".", "table_name", "check_name", "column_name")
    for check, rule in rules.items():
        verdict = F.when(name == check, judged(rule)).otherwise(verdict)
    return report.withColumn("_v", verdict).select(
        "table_name", "check_name", "column_name", "_v.severity", "_v.warn_if", "_v.error_if", "failures", "_v.status"
    )


STAGED_RATE_TABLES = ("stg_rates_flattened", "stg_timeseries_rates_flattened", "stg_rates_all_sources")


def staged_not_null_rules(rule: Rule) -> dict[str, Rule]:
    """``rule`` for every not-null check of the staged rate relations."""
    return {
        f"{table}.not_null.{column}": rule
        for table, check, columns in DEFAULT_SUITE
        if table in STAGED_RATE_TABLES and check == "not_null"
        for column in columns
    }


def built_layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The staged, dimension and fact relations the default suite checks, as stored.

    Each is written once and feeds those after it, so every payload is parsed a single time
    and the fact takes its rows from the daily winners that were staged.
    """
    f = Feeds(spark, tables_dir)
    tasks = f.sorting_tasks
    flat = staging.flatten_rate_snapshots(f.latest, f.historical, tasks=tasks)
    snapshots = stage(staging.dedup_by_source_priority(flat, tasks), "stg_rates_flattened")
    series = stage(staging.flatten_timeseries(f.timeseries, tasks=tasks), "stg_timeseries_rates_flattened")
    quotes = staging.union_rate_sources(snapshots, staging.highest_quotes(series))
    daily = stage(staging.latest_rate_per_day(quotes, tasks), "stg_rates_all_sources")
    stg_cur = stage(staging.stg_currencies(f.currencies), "stg_currencies")
    dim_cur = stage(warehouse.dim_currency(stg_cur), "dim_currency")
    fact = warehouse.build_fact(daily, warehouse.pair_lookup(dim_cur), f.load_time())
    return {
        "stg_rates_flattened": snapshots,
        "stg_timeseries_rates_flattened": series,
        "stg_rates_all_sources": daily,
        "stg_currencies": stg_cur,
        "dim_currency": dim_cur,
        "dim_date": stage(warehouse.dim_date(spark), "dim_date"),
        "dim_currency_pair": stage(warehouse.dim_currency_pair(dim_cur), "dim_currency_pair"),
        "fact_exchange_rates": stage(fact, "fact_exchange_rates"),
    }


def default_suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's 27 default checks over freshly built layers, without publishing anything."""
    return suite_failures(built_layers(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names) -------------

PIPELINE_RUNS_WITHOUT_FINISH_SQL = "SELECT * FROM pipeline_runs WHERE finished_at IS NULL"

CALL_IDS_LOGGED_TWICE_SQL = """
SELECT call_id AS unique_field, count(*) AS n_records FROM api_calls
WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
"""

UNKNOWN_RUN_STATUSES_SQL = """
SELECT status AS value_field, count(*) AS n_records FROM pipeline_runs
WHERE status IS NOT NULL AND status NOT IN ('SUCCESS', 'FAILURE', 'CANCELED', 'STARTED') GROUP BY status
"""

LATENCY_OUT_OF_RANGE_SQL = """
SELECT call_id, requested_at, latency_ms FROM api_calls WHERE latency_ms < 0 OR latency_ms > 30000
"""

DENIED_HTTP_STATUSES_SQL = "SELECT DISTINCT http_status AS value_field FROM api_calls WHERE http_status IN (401, 403)"

SYNCS_ENDING_BEFORE_START_SQL = "SELECT * FROM sync_runs WHERE NOT coalesce(ended_at >= started_at, true)"

BLANK_CURRENCY_NAMES_SQL = "SELECT raw_id, name FROM currency_list_raw WHERE trim(name, ' ') = ''"

CONNECTIONS_WITHOUT_CALLER_LOCATION_SQL = """
SELECT connection, count(client_lat) AS n_values FROM api_calls GROUP BY connection HAVING count(client_lat) = 0
"""

CONNECTIONS_WITH_ONLY_FIRST_ATTEMPTS_SQL = """
SELECT connection, 1::BIGINT AS filler_column_count FROM sync_runs
GROUP BY connection HAVING count(DISTINCT attempt) = 1
"""

CONNECTIONS_MISSING_LATENCY_SQL = """
SELECT connection, count(latency_ms)::DOUBLE / count(*) AS not_null_proportion FROM api_calls
GROUP BY connection HAVING count(latency_ms)::DOUBLE / count(*) < 0.99 OR count(latency_ms)::DOUBLE / count(*) > 1
"""

PIPELINES_STARTED_TWICE_SQL = """
SELECT pipeline_name, started_at, count(*) AS n_records FROM pipeline_runs
GROUP BY pipeline_name, started_at HAVING count(*) > 1
"""

CALLS_WITH_UNKNOWN_SYNC_SQL = """
SELECT c.sync_id AS from_field FROM api_calls c
WHERE c.http_status = 200 AND c.sync_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sync_runs s WHERE s.status = 'succeeded' AND s.sync_id = c.sync_id)
"""

LATEST_PAYLOADS_VS_CALLS_PER_SYNC_SQL = """
WITH a AS (SELECT sync_id, count(*) AS n FROM fx_latest_raw GROUP BY sync_id),
     b AS (SELECT sync_id, count(*) AS n FROM api_calls
           WHERE connection = 'rates_latest' AND http_status = 200 GROUP BY sync_id)
SELECT coalesce(a.sync_id, b.sync_id) AS sync_id, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b,
       abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS diff
FROM a FULL OUTER JOIN b ON a.sync_id IS NOT DISTINCT FROM b.sync_id
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

LATEST_PAYLOAD_CARDINALITY_MISMATCH_SQL = """
WITH a AS (SELECT sync_id AS value, count(*) AS num_rows FROM fx_latest_raw WHERE sync_id IS NOT NULL GROUP BY 1),
     b AS (SELECT sync_id AS value, count(*) AS num_rows FROM api_calls
           WHERE connection = 'rates_latest' AND sync_id IS NOT NULL GROUP BY 1)
SELECT *, 'a_only' AS which_side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'b_only' AS which_side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


MISSING_DAYS_IN_PAIR_SERIES_SQL = _rates._FACT_WITH + """,
w AS (SELECT currency_pair, rate_date, lag(rate_date) OVER (PARTITION BY currency_pair ORDER BY rate_date) AS previous_rate_date
      FROM mart_daily)
SELECT currency_pair, rate_date, previous_rate_date FROM w
WHERE previous_rate_date IS NOT NULL AND rate_date <> CAST(previous_rate_date + INTERVAL 1 DAY AS DATE)
"""

OVERLAPPING_SYNC_ATTEMPTS_SQL = """
WITH w AS (
  SELECT connection, started_at, ended_at,
         lead(started_at) OVER o AS next_started_at, lead(1) OVER o IS NULL AS is_last
  FROM sync_runs
  WINDOW o AS (PARTITION BY connection ORDER BY started_at ASC NULLS FIRST, ended_at ASC NULLS FIRST))
SELECT connection, started_at, ended_at, next_started_at,
       coalesce(started_at < ended_at, false) AS bounds_ok,
       CASE WHEN is_last THEN true ELSE coalesce(ended_at <= next_started_at, false) END AS gap_ok
FROM w
WHERE NOT coalesce(started_at < ended_at, false) OR NOT (CASE WHEN is_last THEN true ELSE coalesce(ended_at <= next_started_at, false) END)
"""

CURRENCY_LIST_CHANGES_SQL = """
WITH s AS (SELECT sync_id, max(extracted_at) AS landed FROM currency_list_raw GROUP BY sync_id),
r AS (SELECT sync_id, row_number() OVER (ORDER BY landed DESC, sync_id DESC) AS rn FROM s),
a AS (SELECT short_code, name FROM currency_list_raw WHERE sync_id = (SELECT sync_id FROM r WHERE rn = 1)),
b AS (SELECT short_code, name FROM currency_list_raw WHERE sync_id = (SELECT sync_id FROM r WHERE rn = 2))
SELECT *, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'b_minus_a' AS which_diff FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

FACT_NOT_SMALLER_THAN_STAGING_SQL = """
WITH a AS (SELECT count(*) AS count_a FROM (""" + _rates.RATE_FACT_SQL + """)),
     b AS (SELECT count(*) AS count_b FROM (""" + _rates.UNION_RATE_SOURCES_SQL + """))
SELECT count_a, count_b, CASE WHEN count_a = count_b THEN 1 ELSE count_a - count_b END AS failures
FROM a, b WHERE count_a >= count_b
"""

_LAYER_SQL = {
    "stg_rates_flattened": _rates.SNAPSHOTS_BY_SOURCE_PRIORITY_SQL,
    "stg_timeseries_rates_flattened": _rates.TIMESERIES_RATE_ROWS_SQL,
    "stg_rates_all_sources": _rates.DAILY_RATE_WINNERS_SQL,
    "stg_currencies": _rates.ALLOWED_CURRENCY_NAMES_SQL,
    "dim_currency": _rates.CURRENCY_DIMENSION_SQL,
    "dim_date": _rates.DAY_DIMENSION_SQL,
    "dim_currency_pair": _rates.CURRENCY_PAIRS_SQL,
    "fact_exchange_rates": _rates.RATE_FACT_SQL,
}


def _suite_check_sql(table: str, kind: str, column: str) -> str:
    if kind == "not_null":
        failures = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
    elif kind == "unique":
        failures = (
            f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1))"
        )
    else:
        accepted = ", ".join(f"'{v}'" for v in ACCEPTED_SOURCES)
        failures = f"(SELECT count(DISTINCT {column}) FROM {table} WHERE {column} NOT IN ({accepted}))"
    return (
        f"SELECT '{table}' AS table_name, '{kind}' AS check_name, '{column}' AS column_name, "
        f"{failures} AS failures, CASE WHEN {failures} > 0 THEN 'fail' ELSE 'pass' END AS status"
    )


DEFAULT_SUITE_FAILURES_SQL = (
    "WITH "
    + ",\n".join(f"{name} AS ({sql})" for name, sql in _LAYER_SQL.items())
    + "\n"
    + "\nUNION ALL\n".join(
        _suite_check_sql(table, kind, column) for table, kind, columns in DEFAULT_SUITE for column in columns
    )
)
