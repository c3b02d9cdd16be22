"""Jobs without exact reference SQL (approximate, floating-point, clock-based, multi-table builds), checked against exact recomputations on the given tables."""

import datetime as dt
import math
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pytest

from fxforge.jobs import calendar as calendar_jobs
from fxforge.jobs import checks, loads, operations, rates, reports
from fxforge.plans.publish import read_published


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in ("api_calls", "fx_latest_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    yield con
    con.close()


def test_latency_percentiles_are_within_rank_tolerance(spark, sf, duck):
    got = reports.api_latency_percentiles(spark, sf).collect()
    groups = duck.execute(
        """
        WITH c AS (SELECT DISTINCT ON (call_id) * FROM api_calls WHERE latency_ms IS NOT NULL)
        SELECT connection,
               split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1),
               CAST(requested_at AS DATE), list(latency_ms)
        FROM c GROUP BY 1, 2, 3
        """
    ).fetchall()
    exact = {(a, b, c): sorted(v) for a, b, c, v in groups}
    assert len(got) == len(exact)
    for row in got:
        values = exact[(row.connection, row.host, row.day)]
        n = len(values)
        assert row.n == n
        for q, p in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            at_or_below = sum(1 for v in values if v <= p)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1 or p in values and _rank_brackets(values, p, q)


def _rank_brackets(values, p, q):
    """``p`` is a valid q-quantile if the target rank falls within its run of equal values."""
    n = len(values)
    below = sum(1 for v in values if v < p)
    at_or_below = sum(1 for v in values if v <= p)
    return below - (0.01 * n + 1) <= q * n <= at_or_below + 0.01 * n + 1


def test_distinct_codes_are_within_five_percent(spark, sf, duck):
    got = {r.day: r for r in reports.approx_distinct_codes_daily(spark, sf).collect()}
    exact = duck.execute(
        """
        WITH p AS (SELECT DISTINCT ON (raw_id) raw_id, extracted_at, CAST(response AS JSON) AS j FROM fx_latest_raw
                   WHERE json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'),
        r AS (SELECT raw_id, CAST(extracted_at AS DATE) AS day, j -> '$.rates' AS rates FROM p WHERE json_type(j -> '$.rates') = 'OBJECT')
        SELECT day, count(DISTINCT raw_id) AS n_payloads,
               (SELECT count(DISTINCT k) FROM r r2, unnest(json_keys(r2.rates)) AS t(k) WHERE r2.day = r.day) AS codes
        FROM r GROUP BY day HAVING codes > 0
        """
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    close = 0
    for day, n_payloads, codes in exact:
        assert got[day].n_payloads == n_payloads
        close += abs(got[day].approx_codes - codes) <= 0.05 * codes
    assert close >= 0.95 * len(exact)


def test_timezone_conversion_matches_zoneinfo(spark, sf):
    rows = calendar_jobs.convert_timezone(spark, sf).collect()
    calls = {r.call_id: r.requested_at for r in spark.read.parquet(f"{sf}/api_calls.parquet").collect()}
    zone = ZoneInfo("America/Los_Angeles")
    for r in rows:
        want = calls[r.call_id].replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
        assert r.local_time == want


def test_haversine_matches_numpy(spark, sf):
    got = {r.call_id: r.distance for r in operations.haversine_distance(spark, sf).collect()}
    calls = spark.read.parquet(f"{sf}/api_calls.parquet").toPandas()
    lat1, lon1, lat2, lon2 = (np.radians(calls[c].astype(float)) for c in ("client_lat", "client_lon", "edge_lat", "edge_lon"))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    want = 2 * 3961 * np.arcsin(np.sqrt(a)) * 1.60934
    for call_id, w in zip(calls.call_id, want):
        g = got[call_id]
        assert (g is None and math.isnan(w)) or abs(g - w) <= 1e-9 * max(1.0, abs(w))


def test_recency_check_against_the_newest_landing(spark, sf, duck):
    newest = duck.execute("SELECT max(extracted_at) FROM fx_latest_raw").fetchone()[0]
    fresh = checks.check_recency(spark, sf, as_of=newest + dt.timedelta(hours=23))
    stale = checks.check_recency(spark, sf, as_of=newest + dt.timedelta(days=2))
    assert fresh.count() == 0
    assert [tuple(r) for r in stale.collect()] == [(newest, newest + dt.timedelta(days=1))]


def test_full_build_publishes_what_the_single_jobs_compute(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    manifest = {r.table_name: r.n_rows for r in loads.full_refresh_build(spark, tables).collect()}
    assert manifest["fact_exchange_rates"] == rates.fact_exchange_rates(spark, tables).count()
    assert manifest["dim_currency_pair"] == rates.dim_currency_pair(spark, tables).count()
    assert manifest["dim_date"] == 4017
    assert manifest["mart_daily_rates"] == rates.mart_daily_rates(spark, tables).count()
    assert manifest["mart_rate_changes"] == rates.mart_rate_changes(spark, tables).count()
    assert manifest["mart_monthly_snapshots"] == rates.mart_monthly_snapshots(spark, tables).count()
    assert manifest["mart_currency_strength_index"] == rates.mart_currency_strength(spark, tables).count()
    assert len(manifest) == 13
    assert read_published(spark, "quality", "check_results").count() == 27
