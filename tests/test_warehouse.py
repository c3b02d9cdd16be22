import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxforge.jobs import checks, rates, reports
from fxforge.jobs.rates import Feeds
from fxforge.plans import marts, staging
from tests.conftest import rows_of
from tests.landed import scenario_tables

D = dt.date


@pytest.fixture()
def tables(spark, scratch):
    return scenario_tables(spark, scratch)


def test_readers_type_every_payload(spark, tables):
    latest = rates.read_latest_rates(spark, tables)
    got = {r.raw_id: r for r in latest.collect()}
    assert set(got) == {"l1", "l3", "l4"}  # verbatim copy once, error response set aside
    assert got["l1"].rate_timestamp == dt.datetime(2024, 3, 2, 12, 0)
    assert got["l3"].base_currency == " usd" and got["l3"].rate_timestamp is None and got["l3"].rates == {}
    assert got["l4"].rates == {"EUR": 1.17, "USD": None}
    days = rates.read_timeseries(spark, tables).where(F.col("raw_id") == "t2").collect()
    assert [(r.day_key, r.rate_date) for r in days] == [("2024-3-9", None)]


def test_stg_currencies_exact_allow_list(spark, tables):
    assert rows_of(rates.stg_currencies(spark, tables)) == [("EUR", "Euro"), ("USD", "Dollar")]


def test_latest_rate_per_day_newest_then_priority(spark, tables):
    daily = rates.latest_rate_per_day(spark, tables).where(
        (F.col("base_currency") == "USD") & (F.col("target_currency") == "EUR")
    )
    got = {r.rate_date: (r.exchange_rate, r.source_system) for r in daily.collect()}
    assert got == {
        None: (9.0, "timeseries"),  # an unreadable day key forms its own group
        D(2024, 3, 1): (0.5, "timeseries"),
        D(2024, 3, 2): (0.75, "latest"),
        D(2024, 3, 4): (0.75, "timeseries"),
    }


def test_two_step_dedup_equals_direct_selection(spark, tables):
    f = Feeds(spark, tables)
    chained = staging.latest_rate_per_day(
        staging.union_rate_sources(
            staging.dedup_by_source_priority(staging.flatten_rate_snapshots(f.latest, f.historical)),
            staging.flatten_timeseries(f.timeseries),
        )
    )
    direct = staging.staged_daily_rates(f.latest, f.historical, f.timeseries)
    assert rows_of(chained) == rows_of(direct)


def test_fact_keys_inverse_and_filters(spark, tables):
    fact = rates.fact_exchange_rates(spark, tables)
    rows = sorted(fact.collect(), key=lambda r: r.date_key)
    assert [(r.date_key, r.exchange_rate, r.inverse_rate, r.source_system) for r in rows] == [
        (20240301, 0.5, 2.0, "timeseries"),
        (20240302, 0.75, 1.333333, "latest"),
        (20240304, 0.75, 1.333333, "timeseries"),
    ]
    assert len({r.rate_key for r in rows}) == 3 and all(len(r.rate_key) == 32 for r in rows)
    assert all(r.bid_rate is None and r.ask_rate is None for r in rows)


def test_marts_on_the_scenario(spark, tables):
    f = Feeds(spark, tables)
    fact, pairs = f.fact(), f.pairs()
    daily = marts.mart_daily_rates(fact, pairs)
    assert [r.volatility for r in daily.collect()] == [None, None, None]
    changes = rows_of(marts.mart_rate_changes(daily))
    assert changes == [
        (D(2024, 3, 2), "USD/EUR", 0.75, 0.5, 50.0, "UP"),
        (D(2024, 3, 4), "USD/EUR", 0.75, 0.75, 0.0, "FLAT"),
    ]
    rolling = rows_of(marts.mart_rolling_averages(daily))
    assert [r[3] for r in rolling] == [0.5, 0.625, 0.666667]
    observation = rows_of(marts.mart_monthly_snapshots(fact, pairs))
    assert observation == [
        (D(2024, 3, 1), "USD/EUR", 0.5, 0.5, 0.75, 50.0),
        (D(2024, 3, 1), "USD/EUR", 0.75, 0.5, 0.75, 50.0),
    ]
    by_month = rows_of(marts.mart_monthly_snapshots_by_month(fact, pairs))
    assert by_month == [(D(2024, 3, 1), "USD/EUR", 0.666667, 0.5, 0.75, 50.0)]
    strength = rows_of(marts.mart_currency_strength(daily))
    assert [(r[1], r[4], r[6], r[7]) for r in strength] == [("USD", 0.5, 1, 1), ("USD", 0.75, 1, 1), ("USD", 0.75, 1, 1)]


def test_quarantine_reasons(spark, tables):
    got = {(r.source, r.raw_id, r.reason) for r in reports.payload_quarantine(spark, tables).collect()}
    assert got == {
        ("latest", "l2", "error_response"),
        ("latest", "l3", "bad_date"),
        ("latest", "l3", "bad_base"),
        ("latest", "l3", "no_rates"),
        ("timeseries", "t2", "bad_day_key"),
    }


def test_no_python_udfs_in_fact_plan(spark, tables):
    plan = Feeds(spark, tables).fact()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_joins_dimensions_by_broadcast(spark, tables):
    plan = Feeds(spark, tables).fact()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_staleness_expands_gaps_between_quote_days(spark):
    rows = [  # made-up quote days; a repeated day counts once
        ("USD/EUR", D(2024, 3, 1)), ("USD/EUR", D(2024, 3, 1)), ("USD/EUR", D(2024, 3, 4)), ("EUR/USD", D(2024, 3, 2)),
    ]
    got = rows_of(reports.staleness_by_day(spark.createDataFrame(rows, "currency_pair string, rate_date date")))
    assert got == [
        ("EUR/USD", D(2024, 3, 2), D(2024, 3, 2), 0),
        ("EUR/USD", D(2024, 3, 3), D(2024, 3, 2), 1),
        ("EUR/USD", D(2024, 3, 4), D(2024, 3, 2), 2),
        ("USD/EUR", D(2024, 3, 1), D(2024, 3, 1), 0),
        ("USD/EUR", D(2024, 3, 2), D(2024, 3, 1), 1),
        ("USD/EUR", D(2024, 3, 3), D(2024, 3, 1), 2),
        ("USD/EUR", D(2024, 3, 4), D(2024, 3, 4), 0),
    ]


def test_copies_are_looked_for_after_the_shuffle_only(spark, tables, capsys):
    for flat in (rates.flatten_rate_snapshots(spark, tables), rates.flatten_timeseries(spark, tables)):
        flat.explain()
        below = capsys.readouterr().out.rpartition("Exchange")[2]
        assert "Generate" in below and "Aggregate" not in below and "Sort" not in below


def test_large_feeds_are_sorted_by_more_tasks_than_a_shuffle_has(spark, tables, monkeypatch, capsys):
    usual = {name: rows_of(rows) for name, rows in checks.built_layers(spark, tables).items()}
    text = sum(len((r.response or "").encode()) for feed in ("latest", "historical", "timeseries") for r in getattr(Feeds(spark, tables), feed).collect())
    monkeypatch.setattr(staging, "TEXT_PER_TASK", text / 6.5)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        for job in (rates.flatten_rate_snapshots, rates.flatten_timeseries, rates.dedup_by_source_priority):
            job(spark, tables).explain()
            assert ", 7), REPARTITION_BY_NUM" in capsys.readouterr().out
        assert {name: rows_of(rows) for name, rows in checks.built_layers(spark, tables).items()} == usual
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_checked_layers_are_stored_and_match_their_jobs(spark, tables, capsys):
    layers = checks.built_layers(spark, tables)
    for layer in layers.values():
        layer.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan and "Exchange" not in plan and "Generate" not in plan
    assert rows_of(layers["stg_rates_all_sources"]) == rows_of(rates.latest_rate_per_day(spark, tables))
    facts = [f.drop("loaded_at") for f in (layers["fact_exchange_rates"], rates.Feeds(spark, tables).fact())]
    assert rows_of(facts[0]) == rows_of(facts[1])


def test_rates_are_not_copied_out_of_the_payload_for_each_code(spark, tables, capsys):
    rates.latest_rate_per_day(spark, tables).explain()
    assert "$['rates'], VariantType" not in capsys.readouterr().out
