"""Restatements, rate versions, revaluation and repeated lines. All rows are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fxforge.jobs import analysis, loads, reports
from fxforge.jobs.rates import Feeds
from fxforge.plans import marts
from fxforge.plans.publish import read_published
from fxforge.plans.warehouse import fact_exchange_rates
from tests.landed import T0, scenario_tables
from tests.test_loads import LATE, story


def facts_by_landing(f, *moments):
    """The fact as built from what had landed before each moment."""
    for moment in moments:
        seen = [t.where(F.col("extracted_at") <= F.lit(moment)) for t in (f.latest, f.historical, f.timeseries)]
        yield fact_exchange_rates(*seen, f.pairs(), moment)


def test_restated_months_equal_a_comparison_of_full_builds(spark, scratch, warehouse):
    folder = story(spark, f"{scratch}/t")
    f = Feeds(spark, folder)
    want = {}
    before, after = facts_by_landing(f, LATE - dt.timedelta(seconds=1), T0)
    built = []
    for fact in (before, after):
        daily = marts.mart_daily_rates(fact, f.pairs())
        built.append({
            "mart_daily_rates": daily, "mart_rate_changes": marts.mart_rate_changes(daily), "mart_rolling_averages": marts.mart_rolling_averages(daily),
            "mart_currency_strength_index": marts.mart_currency_strength(daily), "mart_monthly_snapshots": marts.mart_monthly_snapshots(fact, f.pairs()),
        })
    for name in built[0]:
        rows = [defaultdict(Counter), defaultdict(Counter)]
        for side, found in enumerate(b[name].collect() for b in built):
            for r in found:
                rows[side][(r.month if "month" in r else r.rate_date).replace(day=1)][tuple(r)] += 1
        for month in {*rows[0], *rows[1]}:
            old, new = rows[0][month], rows[1][month]
            want[name, month] = (new.total(), (new - old).total(), (old - new).total())
    got = loads.mart_restatements(spark, folder, cutoff=LATE).collect()
    assert {(r.mart_name, r.month): (r.n_rows, r.n_added, r.n_removed) for r in got} == want and len(got) == len(want)
    assert any(r.n_removed for r in got)
    published = read_published(spark, "marts", "mart_daily_rates").collect()
    assert Counter(map(tuple, published)) == Counter(map(tuple, built[1]["mart_daily_rates"].collect()))


@pytest.mark.parametrize("build", [story, scenario_tables])
def test_versions_reproduce_the_fact_of_any_moment(spark, scratch, warehouse, build):
    f = Feeds(spark, build(spark, f"{scratch}/t"))
    versions = [tuple(r) for r in analysis.rate_versions(spark, f.tables_dir).collect()]
    moments = [T0 - dt.timedelta(days=9), *sorted({v[3] for v in versions}), T0]
    for moment, fact in zip(moments, facts_by_landing(f, *moments)):
        held = sorted((v[:3] for v in versions if v[3] <= moment and (v[4] is None or v[4] > moment)), key=str)
        built = marts.fact_with_pair(fact, f.pairs()).select("currency_pair", "rate_date", "exchange_rate")
        assert held == sorted(map(tuple, built.collect()), key=str)
    assert all(a[2] != b[2] for a in versions for b in versions if a[:2] == b[:2] and a[4] == b[3])


def test_open_balances_gain_and_lose_by_the_rate(spark):
    def day(month, d=1):
        return dt.datetime(2024, month, d, 12)

    quotes = [(dt.date(2024, 1, 1), "EUR", 0.5), (dt.date(2024, 1, 20), "EUR", 0.4), (dt.date(2024, 3, 5), "EUR", 0.8)]
    quotes = spark.createDataFrame([(d, "USD", t, r) for d, t, r in quotes], "rate_date date, base string, target string, exchange_rate double")
    rows = [(day(1, 2), 10.0, "EUR"), (day(2, 3), -4.0, "EUR"), (day(2, 3), 7.0, "USD"), (None, 5.0, "EUR"), (day(1), 5.0, "JPY"), (day(1), None, "USD")]
    got = analysis.revalue(spark.createDataFrame(rows, "ts timestamp_ntz, amount double, currency string"), quotes).collect()
    assert {(r.currency, r.month.month): tuple(r)[2:] for r in got} == {
        ("EUR", 1): (10.0, 0.4, 25.0, 5.0), ("EUR", 2): (6.0, 0.4, pytest.approx(15.0), 0.0), ("EUR", 3): (6.0, 0.8, pytest.approx(7.5), -7.5),
        ("USD", 2): (7.0, 1.0, 7.0, 0.0), ("USD", 3): (7.0, 1.0, 7.0, 0.0),
    }


def test_lines_on_most_pages_of_a_host(spark):
    menu = "Home  About us"
    texts = {
        "a": [f"{menu}\nOne \r\n\n{menu}", f" {menu}\t\r\n{menu}\nhome  About us", "Two"],
        "b": ["only page", None, ""], "c": ["x", "x", "y", "z"], None: ["x", "x"],
    }
    rows = [(i, host, text) for i, (host, text) in enumerate((h, t) for h, ts in texts.items() for t in ts)]
    got = reports.repeated_lines(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()
    assert [tuple(r) for r in got] == [("a", menu, 3, 2, 12)]
