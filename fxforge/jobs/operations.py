"""Generic operator jobs applied to the ingestion logs and currency list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions import math as M
from fxforge.functions import urls as U
from fxforge.functions.keys import NULL_KEY_TOKEN, surrogate_key
from fxforge.operators import relational as R
from fxforge.sources.tables import PAYLOAD_TABLES, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def select_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call log without caller coordinates, columns prefixed with 'call_'."""
    return R.star(_t(spark, tables_dir, "api_calls"), except_=["CLIENT_LAT", "client_lon"], prefix="call_")


def nullcheck_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.nullcheck_table(_t(spark, tables_dir, "currency_list_raw"))


def unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync attempts in long form: status and volumes as (field_name, value) rows."""
    return R.unpivot(
        _t(spark, tables_dir, "sync_runs"),
        exclude=["sync_id", "connection", "attempt"],
        remove=["started_at", "ended_at", "error_message"],
    )


# HTTP statuses reported as columns by the daily call pivot.
PIVOT_STATUSES = [200, 401, 429, 500, 504]


def pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily call counts per connection, one column per HTTP status."""
    calls = _t(spark, tables_dir, "api_calls")
    out = R.pivot(
        calls,
        ["connection", F.to_date("requested_at").alias("day")],
        "http_status",
        PIVOT_STATUSES,
        prefix="status_",
    )
    return out.select("connection", "day", *[F.col(f"status_{s}").cast("long").alias(f"status_{s}") for s in PIVOT_STATUSES])


def group_by_leading(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _t(spark, tables_dir, "api_calls")
    return R.group_by_leading(
        calls, [F.col("connection"), F.col("base_currency"), F.count(F.lit(1)).alias("n_calls")], 2
    )


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed record of each currency code."""
    return R.deduplicate(
        _t(spark, tables_dir, "currency_list_raw"),
        ["short_code"],
        [F.col("extracted_at").desc_nulls_last(), F.col("raw_id").desc_nulls_last()],
    )


def column_values(spark: SparkSession, tables_dir: str, max_records: int = 10) -> DataFrame:
    """Most requested base currencies of the latest-rate feed."""
    return R.column_values(
        _t(spark, tables_dir, "api_calls"),
        "base_currency",
        where=F.col("connection") == "rates_latest",
        max_records=max_records,
    )


def union_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync attempts and pipeline runs as one job log."""
    return R.union_relations(
        [("sync_runs", _t(spark, tables_dir, "sync_runs")), ("pipeline_runs", _t(spark, tables_dir, "pipeline_runs"))],
        source_column_name="source_relation",
    )


def register_landed_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose landed Parquet tables to the session catalog as temporary views."""
    for name in names:
        _t(spark, tables_dir, name).createOrReplaceTempView(name)


def union_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "fx_%_raw") -> DataFrame:
    """Every catalog table matching the pattern (here the raw payload feeds), read as one."""
    register_landed_tables(spark, tables_dir, list(PAYLOAD_TABLES.values()))
    return R.union_by_pattern(spark, pattern, source_column_name="source_relation")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _t(spark, tables_dir, "sync_runs")
    return runs.select(
        "sync_id", "attempt", "connection", surrogate_key(["sync_id", "attempt", "connection"]).alias("attempt_key")
    )


def safe_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _t(spark, tables_dir, "sync_runs")
    return runs.select("sync_id", "attempt", M.safe_add(["records_emitted", "bytes_emitted"]).alias("total"))


def safe_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _t(spark, tables_dir, "sync_runs")
    return runs.select(
        "sync_id", "attempt", M.safe_subtract(["bytes_emitted", "records_emitted"]).alias("difference")
    )


def safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _t(spark, tables_dir, "sync_runs")
    return runs.select(
        "sync_id", "attempt", M.safe_divide("bytes_emitted", "records_emitted").alias("bytes_per_record")
    )


def width_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency histogram per connection: ten 200 ms bins from 0 to 2000 ms plus under- and overflow."""
    calls = _t(spark, tables_dir, "api_calls")
    bucket = M.width_bucket("latency_ms", 0.0, 2000.0, 10)
    return calls.groupBy("connection", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_calls"))


def haversine_distance(spark: SparkSession, tables_dir: str, unit: str = "km") -> DataFrame:
    calls = _t(spark, tables_dir, "api_calls")
    return calls.select(
        "call_id", M.haversine_distance("client_lat", "client_lon", "edge_lat", "edge_lon", unit).alias("distance")
    )


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "api_calls").select("call_id", U.url_host("url").alias("host"))


def url_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "api_calls").select("call_id", U.url_path("url").alias("path"))


def url_parameter(spark: SparkSession, tables_dir: str, name: str = "base") -> DataFrame:
    return _t(spark, tables_dir, "api_calls").select("call_id", U.url_parameter("url", name).alias("base_param"))


# Reference SQL (DuckDB, tables registered as views under their names) -------------

SYNC_ATTEMPT_KEYS_SQL = """
SELECT sync_id, attempt, connection,
       md5(concat_ws('-', coalesce(CAST(sync_id AS VARCHAR), '""" + NULL_KEY_TOKEN + """'),
                          coalesce(CAST(attempt AS VARCHAR), '""" + NULL_KEY_TOKEN + """'),
                          coalesce(connection, '""" + NULL_KEY_TOKEN + """'))) AS attempt_key
FROM sync_runs
"""

SYNC_RECORDS_PLUS_BYTES_SQL = """
SELECT sync_id, attempt, coalesce(records_emitted, 0) + coalesce(bytes_emitted, 0) AS total FROM sync_runs
"""

SYNC_BYTES_MINUS_RECORDS_SQL = """
SELECT sync_id, attempt, coalesce(bytes_emitted, 0) - coalesce(records_emitted, 0) AS difference FROM sync_runs
"""

SYNC_BYTES_PER_RECORD_SQL = """
SELECT sync_id, attempt, CAST(bytes_emitted AS DOUBLE) / nullif(CAST(records_emitted AS DOUBLE), 0) AS bytes_per_record
FROM sync_runs
"""

LATENCY_HISTOGRAM_SQL = """
SELECT connection,
       CASE WHEN latency_ms IS NULL THEN NULL
            WHEN latency_ms < 0 THEN 0
            WHEN latency_ms >= 2000 THEN 11
            ELSE 1 + CAST(floor((latency_ms - 0) * 10 / 2000.0) AS INTEGER) END AS bucket,
       count(*) AS n_calls
FROM api_calls GROUP BY 1, 2
"""

CALLS_BY_CONNECTION_AND_BASE_SQL = """
SELECT connection, base_currency, count(*) AS n_calls FROM api_calls GROUP BY 1, 2
"""

DAILY_CALLS_BY_STATUS_SQL = """
SELECT connection, CAST(requested_at AS DATE) AS day,
       sum(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS status_200,
       sum(CASE WHEN http_status = 401 THEN 1 ELSE 0 END) AS status_401,
       sum(CASE WHEN http_status = 429 THEN 1 ELSE 0 END) AS status_429,
       sum(CASE WHEN http_status = 500 THEN 1 ELSE 0 END) AS status_500,
       sum(CASE WHEN http_status = 504 THEN 1 ELSE 0 END) AS status_504
FROM api_calls GROUP BY 1, 2
"""

NEWEST_CURRENCY_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY short_code ORDER BY extracted_at DESC, raw_id DESC) AS rn
  FROM currency_list_raw) WHERE rn = 1
"""

CALL_HOSTS_SQL = """
SELECT call_id,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host
FROM api_calls
"""

CALL_BASE_PARAMETERS_SQL = """
SELECT call_id, nullif(split_part(split_part(url, 'base=', 2), '&', 1), '') AS base_param FROM api_calls
"""

CALLS_WITHOUT_CALLER_LOCATION_COLUMNS_SQL = """
SELECT call_id AS call_call_id, sync_id AS call_sync_id, requested_at AS call_requested_at, connection AS call_connection,
       base_currency AS call_base_currency, url AS call_url, http_status AS call_http_status, latency_ms AS call_latency_ms,
       response_bytes AS call_response_bytes, edge_lat AS call_edge_lat, edge_lon AS call_edge_lon
FROM api_calls
"""

CURRENCY_LIST_WITHOUT_EMPTY_TEXT_SQL = """
SELECT nullif(raw_id, '') AS raw_id, sync_id, extracted_at, id, nullif(code, '') AS code, nullif(short_code, '') AS short_code,
       nullif(name, '') AS name, nullif(symbol, '') AS symbol, precision, subunit, subunit_to_unit, symbol_first,
       nullif(decimal_mark, '') AS decimal_mark, nullif(thousands_separator, '') AS thousands_separator
FROM currency_list_raw
"""

SYNC_ATTEMPTS_LONG_SQL = """
SELECT sync_id, connection, attempt, 'status' AS field_name, status AS value FROM sync_runs
UNION ALL SELECT sync_id, connection, attempt, 'records_emitted', CAST(records_emitted AS VARCHAR) FROM sync_runs
UNION ALL SELECT sync_id, connection, attempt, 'bytes_emitted', CAST(bytes_emitted AS VARCHAR) FROM sync_runs
"""

JOB_LOG_SQL = """
SELECT 'sync_runs' AS source_relation, sync_id, connection, started_at, ended_at, status, records_emitted, bytes_emitted,
       attempt, error_message, CAST(NULL AS VARCHAR) AS run_id, CAST(NULL AS VARCHAR) AS pipeline_name,
       CAST(NULL AS VARCHAR) AS job_name, CAST(NULL AS VARCHAR) AS trigger_kind, CAST(NULL AS TIMESTAMP) AS finished_at,
       CAST(NULL AS VARCHAR) AS updated_by, CAST(NULL AS BIGINT) AS upstream_sync_id
FROM sync_runs
UNION ALL
SELECT 'pipeline_runs', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), started_at, CAST(NULL AS TIMESTAMP), status,
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), run_id, pipeline_name,
       job_name, trigger_kind, finished_at, updated_by, upstream_sync_id
FROM pipeline_runs
"""

TOP_REQUESTED_BASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, value ASC) AS INTEGER) AS position, value, n_records
FROM (SELECT base_currency AS value, count(*) AS n_records FROM api_calls
      WHERE connection = 'rates_latest' AND base_currency IS NOT NULL GROUP BY 1)
QUALIFY position <= 10
"""

CALL_PATHS_SQL = """
WITH s AS (SELECT call_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS rest FROM api_calls)
SELECT call_id,
       CASE WHEN url IS NULL THEN NULL
            WHEN strpos(rest, '/') = 0 THEN CASE WHEN strpos(rest, '?') = 0 THEN rest ELSE '' END
            ELSE split_part(substr(rest, strpos(rest, '/') + 1), '?', 1) END AS path
FROM s
"""

RAW_PAYLOAD_FEEDS_SQL = """
SELECT 'fx_historical_raw' AS source_relation, * FROM fx_historical_raw
UNION ALL SELECT 'fx_latest_raw', * FROM fx_latest_raw
UNION ALL SELECT 'fx_timeseries_raw', * FROM fx_timeseries_raw
"""
