"""Incidents, trends and loops against direct recomputations. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxforge.jobs import incidents, trends
from fxforge.operators import series
from fxforge.plans.publish import read_partitions
from fxforge.streaming import loads as S

T = dt.datetime(2024, 3, 1, 1)


def at(minutes):
    return None if minutes is None else T + dt.timedelta(minutes=minutes)


def test_spans_meet_once_whatever_their_length(spark):
    rng = random.Random(1)

    def ends(a):
        return rng.choice([None, a - 3, a, a + 1, a + 12, a + 150, a + 4000])

    runs = [(f"r{i}", a, ends(a)) for i, a in enumerate([0, 10, 0, *(rng.randint(0, 600) for _ in range(60))])]
    syncs = [(i, a, ends(a)) for i, a in enumerate([8, 10, 0, *(rng.randint(0, 600) for _ in range(60))])]

    def table(rows, key):
        rows = spark.createDataFrame([(k, at(a), at(b)) for k, a, b in rows], f"{key}, s timestamp_ntz, e timestamp_ntz")
        return incidents._spans(rows, "s", "e").drop("s", "e")

    want = {}
    for run, a, b in runs:
        for sync, c, d in syncs:
            b_, d_ = max(b if b is not None else a, a), max(d if d is not None else c, c)
            moment = max(a, c)
            if (moment < b_ or moment == a) and (moment < d_ or moment == c):
                want[run, sync] = max(0, min(b_, d_) - moment) * 60.0
    got = incidents.overlapping(table(runs, "run string"), table(syncs, "sync long")).collect()
    assert len(got) == len(want) and {(r.run, r.sync): r._seconds for r in got} == want


def test_outages_cross_midnight_and_count_all_calls(spark):
    times = [(0, 1), (9, 1), (19, 1), (19, 0), (20, 0), (1370, 1), (1379, 0), (1379.5, 1), (1385, 1), (1385, 0), (1386, 0), (6000, 0), (9000, 1)]
    calls = spark.createDataFrame([(i, "latest", at(m), bool(f)) for i, (m, f) in enumerate(times)], "call_id long, connection string, at timestamp_ntz, failed boolean")
    got = sorted(tuple(r) for r in incidents.outages(calls.repartition(3)).collect())
    assert got == [
        ("latest", at(0), at(9), 2, 2), ("latest", at(19), at(19), 1, 2), ("latest", at(1370), at(1385), 3, 5), ("latest", at(9000), at(9000), 1, 1)
    ]
    assert incidents.outages(calls.where("not failed")).count() == 0


def test_latency_summaries_answer_any_period_within_one_percent(spark, data_dir):
    calls = spark.read.parquet(f"{data_dir}/sf0.01/api_calls.parquet").where("latency_ms IS NOT NULL").dropDuplicates(["call_id"])
    exact = {}
    for r in calls.select("connection", "requested_at", "latency_ms").collect():
        for period in (("month", r.requested_at.date().replace(day=1)), ("year", r.requested_at.date().replace(month=1, day=1)), ("all", None)):
            exact.setdefault((r.connection, *period), []).append(r.latency_ms)
    got = incidents.latency_quantiles_any_period(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(exact)
    for r in got:
        all_calls = np.sort(exact[r.connection, r.period, None if r.period == "all" else r.first_day])
        n = len(all_calls)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert np.searchsorted(all_calls, v) <= (q + 0.01) * n + 1
            assert np.searchsorted(all_calls, v, side="right") >= (q - 0.01) * n - 1


def test_a_new_day_leaves_other_summaries_alone(spark, scratch):
    def calls(day, *latencies):
        rows = [(100 * day + i, "latest", dt.datetime(2024, 3, day, 5), v) for i, v in enumerate(latencies)]
        return spark.createDataFrame([*rows, rows[0]], "call_id long, connection string, requested_at timestamp_ntz, latency_ms long")

    def stored():
        return {r.day.day: (r.n, bytes(r.latencies)) for r in read_partitions(spark, scratch, "month").collect()}

    incidents.update_latency_summaries(scratch, calls(1, 5, 6, None).unionByName(calls(2, 7)))
    before = stored()
    incidents.update_latency_summaries(scratch, calls(3, 9))
    incidents.update_latency_summaries(scratch, calls(2, 1, 2, 3))
    after = stored()
    assert after[1] == before[1] and [after[day][0] for day in (1, 2, 3)] == [2, 3, 1]
    merged = incidents.latency_quantiles(read_partitions(spark, scratch, "month"), "connection", marks=(0.5,)).first()
    assert (merged.n, merged.p50) == (6, 3)


def test_smoothed_series(spark):
    rates = [(dt.date(2024, 3, d), "A/B", v) for d, v in ((1, 2.0), (5, 2.2), (4, 1.9))] + [(dt.date(2024, 3, 1), "A/C", 7.0)]
    rows = series.smoothed(spark.createDataFrame(rates, "day date, pair string, rate double"), "pair", "day", "rate", 0.06).collect()
    got = {(r.pair, r.day.day): (r.smoothed, r.volatility) for r in rows}
    second, third = np.log(1.9 / 2) ** 2, np.log(2.2 / 1.9) ** 2
    assert got == {
        ("A/B", 1): (2.0, None), ("A/C", 1): (7.0, None),
        ("A/B", 4): (pytest.approx(0.94 * 2 + 0.06 * 1.9), pytest.approx(second**0.5)),
        ("A/B", 5): (pytest.approx(0.94 * (0.94 * 2 + 0.06 * 1.9) + 0.06 * 2.2), pytest.approx((0.94 * second + 0.06 * third) ** 0.5)),
    }


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.1, 0.5, 0.55, 2.0, -1.0]), min_size=1, max_size=10), st.sampled_from([0.01, 0.05, 1.0]))
def test_no_cut_is_cheaper(values, price):
    values = np.array(values)

    def cost(starts):
        return sum(((p := values[a:b]) - p.mean()).T @ (p - p.mean()) + price for a, b in zip(starts, [*starts[1:], len(values)]))

    every = ([0] + [i for i in range(1, len(values)) if mask >> (i - 1) & 1] for mask in range(1 << (len(values) - 1)))
    assert cost(series.cheapest_cut(values, price)) == pytest.approx(min(map(cost, every)), abs=1e-9)


def test_steady_periods_of_a_pair(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(2 * i) for i in range(60)]
    rates = [(d, "A/B", (1.0 if i < 25 else 3.0) * (1 + 0.001 * (-1) ** i)) for i, d in enumerate(days)]
    got = series.steady_periods(spark.createDataFrame(rates, "day date, pair string, rate double"), "pair", "day", "rate", 0.05)
    assert [(r.first_day, r.last_day, r.n_days, round(r.level, 2)) for r in got.orderBy("first_day").collect()] == [
        (days[0], days[24], 25, 1.0), (days[25], days[59], 35, 3.0)
    ]


def test_best_loops_of_every_length(spark):
    rng = np.random.default_rng(4)
    rates = rng.uniform(0.4, 1.5, (12, 5, 5)) * (rng.random((12, 5, 5)) < 0.6)
    best, loops = trends.best_loops(rates)
    for day in range(12):
        every = {p: np.prod([rates[day, a, b] for a, b in zip(p, (*p[1:], p[0]))]) for n in range(2, 6) for p in permutations(range(5), n)}
        assert best[day] == pytest.approx(max(every.values()))
        if loops[day]:
            assert loops[day][0] == min(loops[day]) == loops[day][-1] and every[tuple(loops[day][:-1])] == pytest.approx(best[day])
    quotes = [("USD", "EUR", 0.5), ("EUR", "JPY", 200.0), ("JPY", "USD", 0.011), ("JPY", "EUR", None), ("EUR", "USD", -3.0)]
    rows = [(T.date(), *q) for q in quotes] + [(dt.date(2024, 3, 2), "USD", "EUR", 2.0)]
    table = spark.createDataFrame(rows, "rate_date date, base string, target string, exchange_rate double")
    got = trends.conversion_loops(table, ["USD", "JPY", "EUR"]).collect()
    assert [tuple(r) for r in got] == [(T.date(), 3, "EUR/JPY/USD/EUR", pytest.approx(1.1))]


def test_silence_alerts_survive_a_restart(spark, scratch):
    """Landings in three waves; the stream is stopped and started again between them."""
    hour = 60
    waves = [
        {"latest": [0, 24 * hour, 49 * hour], "historical": [1 * hour], "timeseries": []},
        {"latest": [50 * hour], "historical": [], "timeseries": [60 * hour]},
        {"latest": [], "historical": [100 * hour, 100 * hour], "timeseries": []},
    ]
    landing = {feed: f"{scratch}/{feed}" for feed in S.FEEDS}
    alerts = []
    for wave in waves:
        for feed, minutes in wave.items():
            rows = [(f"{feed}{m}", 1, at(m), None, None) for m in minutes]
            spark.createDataFrame(rows, S.RAW_PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing[feed])
        for _ in range(2):
            S.stream_feed_silence_alerts(spark, landing, f"{scratch}/alerts", f"{scratch}/state").awaitTermination()
        found = spark.read.parquet(f"{scratch}/alerts")
        assert found.where(F.col("alert_at") != F.col("silent_since") + F.expr("INTERVAL 24 HOURS")).isEmpty()
        alerts.append(sorted((r.feed, r.silent_since) for r in found.collect()))
    first = [("historical", at(1 * hour)), ("latest", at(24 * hour))]
    assert alerts == [first, first, [*first, ("latest", at(50 * hour)), ("timeseries", at(60 * hour))]]


def test_steps_are_found_at_every_place(spark):
    rng = random.Random(4)
    groups = {g: "".join(rng.choices("fsc", k=n)) for g, n in enumerate([0, 1, 2, 3, 40, 300])}
    rows = [(g, i, state) for g, states in groups.items() for i, state in enumerate(states) if i != 7]
    rows += [(3, None, "f"), (None, 1, "f"), (None, 2, "s"), (9, 1, "f"), (9, 2, None)]
    orders = {"fs": ["state = 'f'", "state = 's'"], "ffc": ["state = 'f'", "state = 'f'", "state = 'c'"], "c": ["state = 'c'"]}
    table = spark.createDataFrame(rows, "g int, i int, state string").repartition(3)
    got = sorted((r.g, r.pattern, r.first) for r in incidents.consecutive_steps(table, ["g"], "i", orders).where("g IS NOT NULL").collect())
    want = []
    for g, states in groups.items():
        known = states[:7] + "-" + states[8:]
        want += [(g, order, i) for order in orders for i in range(len(known)) if known.startswith(order, i)]
    assert got == sorted(want)


@pytest.mark.parametrize("tracked", [60, 10_000])
def test_frequent_values_lie_within_their_bounds(spark, tracked):
    rng = random.Random(8)
    texts = [f"error {int(rng.paretovariate(0.7))}" for _ in range(20_000)]
    true = Counter(texts)
    rows = spark.createDataFrame([("a", t) for t in texts] + [("b", "once"), ("b", None), ("c", None)], "k string, error string").repartition(5)
    found = incidents.frequent_values(rows, ["k"], "error", 5, tracked).collect()
    assert [tuple(r) for r in found if r.k != "a"] == [("b", "once", 1, 1, 1)]
    found = [r for r in found if r.k == "a"]
    assert all(r.at_least <= true[r.error] <= r.at_most and r.n_rows == len(texts) for r in found)
    assert all(r.at_most - r.at_least <= 3.5 / tracked * len(texts) for r in found)
    sure = {t for t, n in true.most_common(5) if n > 2 * 3.5 / tracked * len(texts)}
    assert sure and sure <= {r.error for r in found}


def test_errors_of_the_given_logs(spark, data_dir):
    found = incidents.frequent_errors(spark, f"{data_dir}/sf0.01").collect()
    calls = spark.read.parquet(f"{data_dir}/sf0.01/api_calls.parquet").dropDuplicates(["call_id"]).where("http_status >= 400").collect()
    true = Counter((c.connection, f"HTTP {c.http_status} {c.url}") for c in calls)
    by_calls = [r for r in found if r.logged_by == "call"]
    assert by_calls and all(r.at_least <= true[r.connection, r.error] <= r.at_most for r in by_calls)
