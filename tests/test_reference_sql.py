"""Each job with reference SQL returns the same multiset of rows as DuckDB on the given tables."""

import datetime as dt
import math

import duckdb
import pytest

from fxforge.jobs import analysis
from fxforge.jobs import calendar as calendar_jobs
from fxforge.jobs import checks, incidents, loads, operations, rates, reports, trends

CASES = {
    "overlapping_runs": (incidents.overlapping_runs, incidents.RUNS_DURING_SYNCS_SQL),
    "retry_patterns": (incidents.retry_patterns, incidents.RETRY_PATTERNS_SQL),
    "outage_sessions": (incidents.outage_sessions, incidents.OUTAGES_SQL),
    "feed_reconciliation": (trends.feed_reconciliation, trends.FEEDS_COMPARED_SQL),
    "convert_transactions": (analysis.convert_transactions, analysis.TRANSACTIONS_IN_USD_SQL),
    "cross_rates_daily": (analysis.cross_rates_daily, analysis.CROSS_RATES_SQL),
    "triangular_consistency": (analysis.triangular_consistency, analysis.TRIANGLE_DEVIATIONS_SQL),
    "dim_currency_history": (analysis.dim_currency_history, analysis.CURRENCY_VERSIONS_SQL),
    "flatten_rate_snapshots": (rates.flatten_rate_snapshots, rates.SNAPSHOT_RATE_ROWS_SQL),
    "flatten_timeseries": (rates.flatten_timeseries, rates.TIMESERIES_RATE_ROWS_SQL),
    "dedup_by_source_priority": (rates.dedup_by_source_priority, rates.SNAPSHOTS_BY_SOURCE_PRIORITY_SQL),
    "union_rate_sources": (rates.union_rate_sources, rates.UNION_RATE_SOURCES_SQL),
    "latest_rate_per_day": (rates.latest_rate_per_day, rates.DAILY_RATE_WINNERS_SQL),
    "fact_exchange_rates": (rates.fact_exchange_rates, rates.RATE_FACT_SQL),
    "mart_daily_rates": (rates.mart_daily_rates, rates.DAILY_RATE_MART_SQL),
    "mart_rate_changes": (rates.mart_rate_changes, rates.RATE_CHANGES_SQL),
    "mart_monthly_snapshots": (rates.mart_monthly_snapshots, rates.MONTHLY_SNAPSHOTS_SQL),
    "stg_currencies": (rates.stg_currencies, rates.ALLOWED_CURRENCY_NAMES_SQL),
    "dim_currency": (rates.dim_currency, rates.CURRENCY_DIMENSION_SQL),
    "dim_currency_pair": (rates.dim_currency_pair, rates.CURRENCY_PAIRS_SQL),
    "date_parts": (calendar_jobs.date_parts, calendar_jobs.CALL_DAY_PARTS_SQL),
    "day_of_week": (calendar_jobs.day_of_week, calendar_jobs.CALL_DAY_WEEKDAYS_SQL),
    "week_bounds": (calendar_jobs.week_bounds, calendar_jobs.CALL_DAY_WEEK_BOUNDS_SQL),
    "iso_week_bounds": (calendar_jobs.iso_week_bounds, calendar_jobs.CALL_DAY_ISO_WEEK_BOUNDS_SQL),
    "day_offsets": (calendar_jobs.day_offsets, calendar_jobs.CALL_DAY_OFFSETS_SQL),
    "month_offsets": (calendar_jobs.month_offsets, calendar_jobs.CALL_DAY_MONTH_OFFSETS_SQL),
    "surrogate_keys": (operations.surrogate_keys, operations.SYNC_ATTEMPT_KEYS_SQL),
    "safe_add": (operations.safe_add, operations.SYNC_RECORDS_PLUS_BYTES_SQL),
    "safe_subtract": (operations.safe_subtract, operations.SYNC_BYTES_MINUS_RECORDS_SQL),
    "safe_divide": (operations.safe_divide, operations.SYNC_BYTES_PER_RECORD_SQL),
    "width_bucket": (operations.width_bucket, operations.LATENCY_HISTOGRAM_SQL),
    "group_by_leading": (operations.group_by_leading, operations.CALLS_BY_CONNECTION_AND_BASE_SQL),
    "pivot": (operations.pivot, operations.DAILY_CALLS_BY_STATUS_SQL),
    "deduplicate": (operations.deduplicate, operations.NEWEST_CURRENCY_RECORDS_SQL),
    "url_host": (operations.url_host, operations.CALL_HOSTS_SQL),
    "url_parameter": (operations.url_parameter, operations.CALL_BASE_PARAMETERS_SQL),
    "check_not_null": (checks.check_not_null, checks.PIPELINE_RUNS_WITHOUT_FINISH_SQL),
    "check_unique": (checks.check_unique, checks.CALL_IDS_LOGGED_TWICE_SQL),
    "check_accepted_values": (checks.check_accepted_values, checks.UNKNOWN_RUN_STATUSES_SQL),
    "check_accepted_range": (checks.check_accepted_range, checks.LATENCY_OUT_OF_RANGE_SQL),
    "check_not_accepted_values": (checks.check_not_accepted_values, checks.DENIED_HTTP_STATUSES_SQL),
    "check_expression_is_true": (checks.check_expression_is_true, checks.SYNCS_ENDING_BEFORE_START_SQL),
    "check_not_empty_string": (checks.check_not_empty_string, checks.BLANK_CURRENCY_NAMES_SQL),
    "check_at_least_one": (checks.check_at_least_one, checks.CONNECTIONS_WITHOUT_CALLER_LOCATION_SQL),
    "check_not_constant": (checks.check_not_constant, checks.CONNECTIONS_WITH_ONLY_FIRST_ATTEMPTS_SQL),
    "check_not_null_proportion": (checks.check_not_null_proportion, checks.CONNECTIONS_MISSING_LATENCY_SQL),
    "check_unique_combination": (checks.check_unique_combination, checks.PIPELINES_STARTED_TWICE_SQL),
    "check_relationships_where": (checks.check_relationships_where, checks.CALLS_WITH_UNKNOWN_SYNC_SQL),
    "check_equal_rowcount": (checks.check_equal_rowcount, checks.LATEST_PAYLOADS_VS_CALLS_PER_SYNC_SQL),
    "check_cardinality_equality": (checks.check_cardinality_equality, checks.LATEST_PAYLOAD_CARDINALITY_MISMATCH_SQL),
    "sync_health_daily": (reports.sync_health_daily, reports.DAILY_SYNC_HEALTH_SQL),
    "quality_report": (loads.quality_report, checks.DEFAULT_SUITE_FAILURES_SQL),
    "default_suite_report": (checks.default_suite_report, checks.DEFAULT_SUITE_FAILURES_SQL),
    "payload_quarantine": (reports.payload_quarantine, reports.QUARANTINED_PAYLOADS_SQL),
    "rate_value_anomalies": (reports.rate_value_anomalies, reports.RATE_VALUE_ANOMALIES_SQL),
    "pair_rate_matrix": (reports.pair_rate_matrix, reports.PAIR_RATE_MATRIX_SQL),
    "pair_coverage_daily": (reports.pair_coverage_daily, reports.PAIR_COVERAGE_SQL),
    "late_rate_report": (reports.late_rate_report, reports.LATE_RATES_SQL),
    "pair_staleness_daily": (reports.pair_staleness_daily, reports.PAIR_STALENESS_SQL),
    "check_sequential_values": (checks.check_sequential_values, checks.MISSING_DAYS_IN_PAIR_SERIES_SQL),
    "check_mutually_exclusive_ranges": (checks.check_mutually_exclusive_ranges, checks.OVERLAPPING_SYNC_ATTEMPTS_SQL),
    "check_equality": (checks.check_equality, checks.CURRENCY_LIST_CHANGES_SQL),
    "check_fewer_rows_than": (checks.check_fewer_rows_than, checks.FACT_NOT_SMALLER_THAN_STAGING_SQL),
    "select_star": (operations.select_star, operations.CALLS_WITHOUT_CALLER_LOCATION_COLUMNS_SQL),
    "nullcheck_table": (operations.nullcheck_table, operations.CURRENCY_LIST_WITHOUT_EMPTY_TEXT_SQL),
    "unpivot": (operations.unpivot, operations.SYNC_ATTEMPTS_LONG_SQL),
    "union_relations": (operations.union_relations, operations.JOB_LOG_SQL),
    "column_values": (operations.column_values, operations.TOP_REQUESTED_BASES_SQL),
    "url_path": (operations.url_path, operations.CALL_PATHS_SQL),
    "day_month_names": (calendar_jobs.day_month_names, calendar_jobs.CALL_DAY_NAMES_SQL),
    "week_offsets": (calendar_jobs.week_offsets, calendar_jobs.CALL_DAY_WEEK_OFFSETS_SQL),
    "adjacent_month_labels": (calendar_jobs.adjacent_month_labels, calendar_jobs.CALL_DAY_ADJACENT_MONTHS_SQL),
    "epoch_conversion": (calendar_jobs.epoch_conversion, calendar_jobs.CALL_EPOCHS_SQL),
    "round_timestamp": (calendar_jobs.round_timestamp, calendar_jobs.LANDINGS_ROUNDED_TO_MIDNIGHT_SQL),
    "periods_since": (calendar_jobs.periods_since, calendar_jobs.LANDING_AGE_IN_DAYS_SQL),
    "generate_series": (calendar_jobs.generate_series, calendar_jobs.LANDING_DAY_NUMBERS_SQL),
    "date_spine": (calendar_jobs.date_spine, calendar_jobs.LANDING_DAY_SPINE_SQL),
    "base_dates": (calendar_jobs.base_dates, calendar_jobs.LANDING_MIDNIGHTS_SQL),
    "freshness_upsert": (loads.freshness_upsert, loads.FRESHNESS_AFTER_RUNS_SQL),
    "incremental_fact_load": (loads.incremental_fact_load, loads.STRICT_TWO_RUN_FACT_SQL),
    "fact_load_with_lookback": (loads.fact_load_with_lookback, loads.LOOKBACK_TWO_RUN_FACT_SQL),
    "read_latest_rates": (rates.read_latest_rates, rates.LATEST_PAYLOADS_SQL),
    "read_historical_rates": (rates.read_historical_rates, rates.HISTORICAL_PAYLOADS_SQL),
    "read_timeseries": (rates.read_timeseries, rates.TIMESERIES_PAYLOAD_DAYS_SQL),
    "read_currencies": (rates.read_currencies, rates.LANDED_CURRENCY_RECORDS_SQL),
    "dim_date": (rates.dim_date, rates.DAY_DIMENSION_SQL),
    "uncovered_rate_days": (rates.uncovered_rate_days, rates.UNCOVERED_RATE_DAYS_SQL),
    "union_by_pattern": (operations.union_by_pattern, operations.RAW_PAYLOAD_FEEDS_SQL),
    "date_dimension": (calendar_jobs.date_dimension, calendar_jobs.CALENDAR_DIMENSION_SQL),
    "fiscal_year_dates": (calendar_jobs.fiscal_year_dates, calendar_jobs.FISCAL_YEAR_DATES_SQL),
    "fiscal_periods": (calendar_jobs.fiscal_periods, calendar_jobs.FISCAL_PERIODS_SQL),
    "calendar_with_fiscal": (calendar_jobs.calendar_with_fiscal, calendar_jobs.CALENDAR_WITH_FISCAL_SQL),
}

TABLES = ["fx_latest_raw", "fx_historical_raw", "fx_timeseries_raw", "currency_list_raw", "sync_runs",
          "api_calls", "pipeline_runs", "data_freshness", "events"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _canon(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is not None, str(type(v)), v) for v in t))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    job, sql = CASES[name]
    got = _canon(job(spark, f"{data_dir}/sf0.01").collect())
    want = _canon(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


# Rounded means: the jobs average exactly in decimal, the SQL in floating point,
# so a mean lying on a rounding boundary may differ by one unit in the last place.
ROUNDED_MEAN_CASES = {
    "mart_rolling_averages": (rates.mart_rolling_averages, rates.ROLLING_AVERAGES_SQL, 2),
    "mart_monthly_snapshots_by_month": (rates.mart_monthly_snapshots_by_month, rates.MONTHLY_SNAPSHOTS_BY_MONTH_SQL, 2),
    "mart_currency_strength": (rates.mart_currency_strength, rates.CURRENCY_STRENGTH_SQL, 2),
    "timeseries_rolling_averages": (rates.timeseries_rolling_averages, rates.TIMESERIES_ROLLING_AVERAGES_SQL, 2),
}


@pytest.mark.parametrize("name", sorted(ROUNDED_MEAN_CASES))
def test_rounded_means_match_within_one_unit(spark, data_dir, duck, name):
    job, sql, n_keys = ROUNDED_MEAN_CASES[name]
    got = {r[:n_keys]: r for r in _canon(job(spark, f"{data_dir}/sf0.01").collect())}
    want = {r[:n_keys]: r for r in _canon(duck.execute(sql).fetchall())}
    assert got.keys() == want.keys()
    for key, row in got.items():
        for a, b in zip(row[n_keys:], want[key][n_keys:]):
            assert (a is None and b is None) or abs(a - b) <= 1.0000001e-6, (key, row, want[key])


def test_fiscal_period_rates_match_within_float_noise(spark, data_dir, duck):
    """Unrounded means of many days: the two engines sum in different orders."""
    got = {tuple(r[:3]): r for r in reports.fiscal_period_rates(spark, f"{data_dir}/sf0.01").collect()}
    want = {tuple(r[:3]): r for r in duck.execute(reports.FISCAL_PERIOD_RATES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row[3] == want[key][3]
        for a, b in zip(row[4:], want[key][4:]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (key, row, want[key])


ODD_CASES = [
    "read_latest_rates", "read_timeseries", "stg_currencies", "flatten_rate_snapshots", "flatten_timeseries",
    "latest_rate_per_day", "fact_exchange_rates", "mart_daily_rates", "mart_rate_changes", "payload_quarantine",
    "late_rate_report", "rate_value_anomalies", "check_unique", "check_unique_combination", "check_at_least_one",
    "check_mutually_exclusive_ranges", "check_equal_rowcount", "check_cardinality_equality", "deduplicate",
    "freshness_upsert", "sync_health_daily", "union_relations", "unpivot", "url_parameter",
]


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/odd/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, duck_odd, name):
    """The same comparison on a small copy of the tables with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    got = _canon(job(spark, f"{data_dir}/odd").collect())
    want = _canon(duck_odd.execute(sql).fetchall())
    assert got == want
