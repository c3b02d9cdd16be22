import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxforge.functions import dates as D
from fxforge.functions import math as M
from fxforge.functions import urls as U
from fxforge.functions.keys import surrogate_key


def one(df):
    return df.collect()[0]


def test_surrogate_key_golden(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    got = [r.k for r in df.select(surrogate_key(["c1", "c2", "c3"]).alias("k")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (None, None, 2)], "a int, b int, c int")
    rows = df.select(M.safe_add(["a", "b", "c"]).alias("s"), M.safe_subtract(["a", "b", "c"]).alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [(4, -2), (0, 0), (2, -2)]
    div = spark.createDataFrame([(6, 0), (10, 5), (0, 5), (None, 1)], "n int, d int")
    assert [r.q for r in div.select(M.safe_divide("n", "d").alias("q")).collect()] == [None, 2.0, 0.0, None]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,), (None,)], "v double")
    got = [r.b for r in df.select(M.width_bucket("v", 200000.0, 600000.0, 4).alias("b")).collect()]
    assert got == [0, 2, 3, 5, None]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = one(df.select(M.haversine_distance("a", "b", "c", "d", "km").alias("km"),
                      M.haversine_distance("a", "b", "c", "d").alias("mi")))
    assert round(r.km) == 430 and round(r.mi) == 267
    with pytest.raises(ValueError):
        M.haversine_distance("a", "b", "c", "d", "nm")


def test_url_cuts(spark):
    urls = [
        "https://eu.host.example:8443/v1/latest?base=USD&symbols=EUR",
        "android-app://com.example.app/path",
        "host.example?base=GBP#frag",
        "host.example",
        "http://h.example/v1/x/?utm_source=a&database=x&base=",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select(
        U.url_host("url").alias("h"), U.url_path("url").alias("p"), U.url_parameter("url", "base").alias("b")
    ).collect()
    assert [r.h for r in rows] == ["eu.host.example:8443", "com.example.app", "host.example", "host.example", "h.example", None]
    assert [r.p for r in rows] == ["v1/latest", "/com.example.app/path", "", "host.example", "v1/x/", None]
    assert [r.b for r in rows] == ["USD", None, "GBP#frag", None, "x", None]


def test_calendar_golden_rows(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 29),), (dt.date(2020, 12, 1),)], "d date")
    d = F.col("d")
    rows = df.select(
        D.day_name(d, False), D.day_name(d), D.day_of_week(d, False), D.day_of_week(d), D.day_of_year(d),
        D.week_start(d), D.week_end(d), D.week_of_year(d),
        D.iso_week_start(d), D.iso_week_end(d), D.iso_week_of_year(d),
        D.month_name(d, False), D.month_name(d),
    ).collect()
    assert tuple(rows[0]) == ("Sunday", "Sun", 1, 7, 334, dt.date(2020, 11, 29), dt.date(2020, 12, 5), 48,
                              dt.date(2020, 11, 23), dt.date(2020, 11, 29), 48, "November", "Nov")
    assert tuple(rows[1]) == ("Tuesday", "Tue", 3, 2, 336, dt.date(2020, 11, 29), dt.date(2020, 12, 5), 49,
                              dt.date(2020, 11, 30), dt.date(2020, 12, 6), 49, "December", "Dec")


def test_offsets(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),)], "d date")
    r = one(df.select(D.n_months_ago(3, "d"), D.n_months_away(3, "d"), D.last_month("d"), D.next_month("d"),
                      D.last_month_number("d"), D.next_month_name("d"), D.n_weeks_ago(1, "d")))
    assert tuple(r) == (dt.date(2023, 12, 1), dt.date(2024, 6, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1),
                        2, "Apr", dt.date(2024, 3, 18))
    jan = one(spark.createDataFrame([(dt.date(2024, 1, 15),)], "d date").select(D.last_month_number("d")))
    assert jan[0] == 12


def test_epochs_rounding_and_zones(spark):
    ts = dt.datetime(2021, 6, 7, 14, 35, 20)
    df = spark.createDataFrame([(ts, dt.datetime(2021, 6, 7, 7, 35, 20), dt.datetime(2021, 6, 7, 12, 0))],
                               "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    r = one(df.select(
        D.to_unixtimestamp("a"), D.from_unixtimestamp(F.lit(1623076520), "seconds"),
        D.from_unixtimestamp(F.lit(1623076520000), "milliseconds"),
        D.round_timestamp("a"), D.round_timestamp("b"), D.round_timestamp("c"),
        D.convert_timezone("a", "America/Los_Angeles"),
    ))
    assert tuple(r) == (1623076520, ts, ts, dt.datetime(2021, 6, 8), dt.datetime(2021, 6, 7), dt.datetime(2021, 6, 8),
                        dt.datetime(2021, 6, 7, 7, 35, 20))
    with pytest.raises(ValueError):
        D.from_unixtimestamp("a", "minutes")


def test_periods_since_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = one(df.select(D.periods_since("a", "day", "b"), D.periods_since("a", "month", "b"),
                      D.periods_since("b", "day", "a"), D.periods_since("a", "year", "b")))
    assert tuple(r) == (1, 1, -1, 0)


def test_now_and_today_follow_the_zone(spark):
    before = dt.datetime.now(dt.timezone.utc)
    r = one(spark.range(1).select(D.now("UTC").alias("u"), D.now("Asia/Tokyo").alias("t"), D.today("Asia/Tokyo").alias("d")))
    after = dt.datetime.now(dt.timezone.utc)
    assert before.replace(tzinfo=None) - dt.timedelta(seconds=1) <= r.u <= after.replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert r.t - r.u == dt.timedelta(hours=9)
    assert r.d == r.t.date()
