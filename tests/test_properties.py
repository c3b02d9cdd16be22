"""Properties checked on generated rows against brute-force Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxforge.operators import calendar as C
from fxforge.operators import quality as Q
from fxforge.plans import staging

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

BASE = dt.datetime(2024, 3, 1)
PRIORITY = {"latest": 3, "timeseries": 2, "historical": 1}

rate_rows = st.lists(
    st.tuples(
        st.sampled_from(["USD", "EUR", None]),
        st.sampled_from(["EUR", "GBP"]),
        st.one_of(st.none(), st.sampled_from([0.0, -1.0, 0.5, 0.75, 1.25])),
        st.one_of(st.none(), st.integers(0, 60).map(lambda h: BASE + dt.timedelta(hours=h * 6))),
        st.sampled_from(["latest", "historical", "timeseries"]),
    ),
    min_size=1,
    max_size=40,
)


def brute_force_daily(rows):
    """Newest timestamp (NULL last), then source priority, then greatest rate (NULL last), per (base, target, day)."""
    best = {}
    for base, target, rate, ts, src in rows:
        day = ts.date() if ts else None
        key = (base, target, day)
        rank = (ts is not None, ts or BASE, PRIORITY[src], rate is not None, rate if rate is not None else 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (base, target, rate, ts, day, src))
    return sorted((v[1] for v in best.values()), key=repr)


@SETTINGS
@given(rows=rate_rows, parts=st.integers(1, 5))
def test_daily_winner_matches_brute_force_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(
        rows, "base_currency string, target_currency string, exchange_rate double, rate_timestamp timestamp_ntz, source_system string"
    ).withColumn("rate_date", F.to_date("rate_timestamp")).repartition(parts)
    got = sorted((tuple(r) for r in staging.latest_rate_per_day(df).collect()), key=repr)
    assert got == brute_force_daily(rows)


ranges = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 70))),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=ranges, gaps=st.sampled_from(["allowed", "not_allowed", "required"]), width=st.integers(3, 25))
def test_bucketed_range_check_equals_plain_window(spark, rows, gaps, width):
    df = spark.createDataFrame(rows, "k string, lo int, hi int")
    plain = Q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps)
    bucketed = Q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps, bucket=(F.col("lo") / width).cast("int"))
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, bucketed.collect()), key=repr)


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 40)), min_size=1, max_size=30),
       width=st.integers(2, 15))
def test_bucketed_sequence_check_equals_brute_force(spark, values, width):
    df = spark.createDataFrame(values, "g string, n int")
    got = Q.check_sequential_values(df, "n", 1, None, ["g"], bucket=(F.col("n") / width).cast("int"))
    want = []
    for g in {v[0] for v in values}:
        series = sorted(n for k, n in values if k == g)
        want += [(g, cur, prev) for prev, cur in zip(series, series[1:]) if cur != prev + 1]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(first_year=st.integers(2001, 2030), year_end_month=st.integers(1, 12), week_start_day=st.integers(1, 7))
def test_fiscal_years_are_contiguous_and_52_or_53_weeks(spark, first_year, year_end_month, week_start_day):
    days = C.date_dimension(spark, dt.date(first_year, 1, 1), dt.date(first_year + 6, 1, 1))
    years = C.fiscal_year_ends(days, year_end_month, week_start_day).orderBy("fiscal_year_end_date").collect()
    assert len(years) >= 4
    for prev, cur in zip(years, years[1:]):
        assert cur.fiscal_year_start_date == prev.fiscal_year_end_date + dt.timedelta(days=1)
    for y in years:
        assert (y.fiscal_year_end_date - y.fiscal_year_start_date).days + 1 in (364, 371)
    last_day = dt.date(first_year + 5, 12, 31)
    bounds = {y.fiscal_year_number: y for y in years}
    weeks = C.fiscal_year_dates(days, year_end_month, week_start_day).groupBy("fiscal_year_number").agg(
        F.count(F.lit(1)).alias("n"), F.max("fiscal_week_of_year").alias("w")
    ).collect()
    for r in weeks:
        y = bounds[r.fiscal_year_number]
        if y.fiscal_year_end_date <= last_day:
            assert (r.n, r.w) in ((364, 52), (371, 53))
        else:
            # a year closing after the calendar's last day keeps only the days the calendar has
            assert r.n == (last_day - y.fiscal_year_start_date).days + 1
