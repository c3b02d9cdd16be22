"""Publishing, stopped merges, check conditions and odd input. All payloads are made up for the tests."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxforge.jobs import analysis, checks, loads, rates, reports
from fxforge.jobs.checks import Rule
from fxforge.jobs.rates import Feeds
from fxforge.plans import load, marts, publish
from fxforge.plans.publish import Release, SchemaDriftError, publish_table, read_published
from fxforge.sources import payloads
from tests.conftest import rows_of
from tests.landed import T0, currency, payload, scenario_tables, write_tables
from tests.test_loads import LATE, story

DAY = dt.date(2024, 3, 1)


def test_second_run_replaces_the_first(spark, scratch, warehouse):
    one = story(spark, f"{scratch}/one")
    two = write_tables(
        spark, f"{scratch}/two", [payload("x", {"base": "USD", "date": "2024-05-01", "rates": {"EUR": 2}}, T0)],
        currencies=[currency("c1", "USD", "Dollar", T0), currency("c2", "EUR", "Euro", T0)],
    )
    assert rates.fact_exchange_rates(spark, one, as_of=dt.datetime(2024, 3, 9)).select("loaded_at").distinct().collect() == [(dt.datetime(2024, 3, 9),)]
    assert [r.exchange_rate for r in rates.fact_exchange_rates(spark, two).collect()] == [2.0]
    assert read_published(spark, "core", "fact_exchange_rates").count() == 1
    publish_table(spark.createDataFrame([(1,)], "rate_key int"), "core", "fact_exchange_rates")
    with pytest.raises(SchemaDriftError):
        rates.fact_exchange_rates(spark, two)


def test_failing_check_publishes_nothing(spark, scratch, warehouse):
    folder = scenario_tables(spark, f"{scratch}/tables")
    built = {(r.schema_name, r.table_name): r.n_rows for r in loads.full_refresh_build(spark, folder).collect()}
    assert len(built) == 13 and built["core", "fact_exchange_rates"] == 3
    publish_table(spark.createDataFrame([(1,)], "kept int"), "marts", "mart_daily_rates")
    report, published = loads.build_check_publish(spark, folder, {"dim_date.unique.date_key": Rule(error_if="<1")})
    assert published is None and report.where("status = 'fail'").count() >= 1
    assert read_published(spark, "marts", "mart_daily_rates").columns == ["kept"]


def numbers(spark, *values, stop=False):
    """A table of numbers; one that stops while its last partition is written."""
    rows = spark.createDataFrame([(v, v // 100) for v in values], "v int, part int")
    fail = F.when(F.col("v") == max(values), F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
    return rows.withColumn("v", fail.cast("int")) if stop else rows


def test_table_stays_readable_when_its_next_write_stops(spark, warehouse):
    assert read_published(spark, "marts", "t") is None
    for values in ([1, 2], [3]):
        publish_table(numbers(spark, *values), "marts", "t")
        with pytest.raises(Exception, match="stopped"):
            publish_table(numbers(spark, 8, 9, stop=True), "marts", "t")
        assert sorted(r.v for r in read_published(spark, "marts", "t").collect()) == values


def test_tables_of_a_release_appear_together(spark, warehouse):
    with Release(spark) as release:
        release.add(numbers(spark, 1), "core", "fact")
        release.add(numbers(spark, 1), "marts", "daily")
    with pytest.raises(InterruptedError):
        with Release(spark) as release:
            assert release.add(numbers(spark, 2), "core", "fact").collect()[0].v == 2
            raise InterruptedError
    assert [read_published(spark, *name).collect()[0].v for name in (("core", "fact"), ("marts", "daily"))] == [1, 1]
    publish_table(numbers(spark, 3), "marts", "daily")
    assert [read_published(spark, *name).collect()[0].v for name in (("core", "fact"), ("marts", "daily"))] == [1, 3]


def test_build_that_stops_between_two_tables_changes_none(spark, scratch, warehouse, monkeypatch):
    folder = scenario_tables(spark, f"{scratch}/tables")
    publish_table(numbers(spark, 1), "core", "dim_currency")
    publish_table(numbers(spark, 1), "marts", "mart_monthly_snapshots")
    add = Release.add

    def stop_at_marts(release, rows, schema, table, partition_by=None):
        if schema == "marts":
            raise InterruptedError
        return add(release, rows, schema, table, partition_by)

    monkeypatch.setattr(Release, "add", stop_at_marts)
    with pytest.raises(InterruptedError):
        loads.full_refresh_build(spark, folder)
    assert read_published(spark, "core", "dim_currency").columns == ["v", "part"]
    assert read_published(spark, "core", "fact_exchange_rates") is None


def test_partitions_are_replaced_all_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "MOST_PARTIAL", 3)
    path = f"{scratch}/t"
    assert publish.read_partitions(spark, path, "part") is None
    held = {}
    for step in range(9):
        values = [100 * (step % 4) + step, 700 + step]
        publish.save_partitions(numbers(spark, *values), path, "part")
        held |= {v // 100: v for v in values}
        with pytest.raises(Exception, match="stopped"):
            publish.save_partitions(numbers(spark, 5, 100, 799, stop=True), path, "part")
        assert {r.part: r.v for r in publish.read_partitions(spark, path, "part").collect()} == held
        assert publish._parts(spark, path, "part")[1] <= 3


def test_conditions(spark):
    report = spark.createDataFrame([("t", "c", "x", 0), ("t", "c", "y", 5), ("t", "c", "z", 5)], checks_schema())
    rules = {"t.c.x": Rule(error_if="<1"), "t.c.y": Rule("warn"), "t.c.z": Rule(warn_if=">5", error_if=">=6")}
    assert {r.column_name: r.status for r in checks.judge_checks(report, rules).collect()} == {"x": "fail", "y": "warn", "z": "pass"}
    with pytest.raises(ValueError):
        checks.condition_holds("about 5", F.lit(1))


def checks_schema():
    return "table_name string, check_name string, column_name string, failures long"


def test_load_repeats_the_work_of_a_stopped_one(spark, scratch, monkeypatch):
    folder = story(spark, f"{scratch}/tables")
    f, path = Feeds(spark, folder), f"{scratch}/fact"
    early = [t.where(F.col("extracted_at") < F.lit(LATE)) for t in (f.latest, f.historical, f.timeseries)]
    load.load_strict(spark, path, *early, f.pairs(), T0)
    before = rows_of(load.stored_fact(spark, path))
    write = publish.write_table

    def stop_before_it_is_finished(rows, folder, partition_by=None):
        if partition_by:
            rows.write.partitionBy(*partition_by).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
            raise InterruptedError
        return write(rows, folder)

    monkeypatch.setattr(publish, "write_table", stop_before_it_is_finished)
    with pytest.raises(InterruptedError):
        load.load_strict(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), T0)
    assert rows_of(load.stored_fact(spark, path)) == before
    monkeypatch.setattr(publish, "write_table", write)
    load.load_strict(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), T0)
    assert {(r.date_key, r.exchange_rate) for r in load.stored_fact(spark, path).collect()} == {
        (20240301, 0.5), (20240302, 0.6), (20240302, 1.6), (20240303, None)
    }


def test_transactions_without_a_time_have_no_rate(spark):
    """Made-up transactions; the newest rate must not stand in for a missing day."""
    quotes = spark.createDataFrame([(DAY, "USD", "EUR", 0.5)], "rate_date date, base string, target string, exchange_rate double")
    at = dt.datetime(2024, 3, 9, 12)
    rows = [(None, 10.0, "EUR"), (None, 10.0, "USD"), (None, 10.0, None), (at, 10.0, "EUR"), (at, 10.0, "USD"), (at, 10.0, None),
            (dt.datetime(2024, 2, 1), 10.0, "EUR")]
    got = analysis.convert_to_usd(spark.createDataFrame(rows, "ts timestamp_ntz, amount double, currency string"), quotes)
    assert [tuple(r)[3:] for r in got.collect()] == [
        (None, None, None)] * 3 + [(DAY, 0.5, 20.0), (at.date(), 1.0, 10.0), (None, None, None), (None, None, None)]


def test_ranks_compare_unrounded_indices(spark):
    daily = spark.createDataFrame(
        [(DAY, "INR/USD", 0.25), (DAY, "JPY/USD", 0.25 + 1e-12), (DAY, "CHF/EUR", 0.25), (DAY, "CAD/GBP", None)],
        "rate_date date, currency_pair string, avg_rate double",
    )
    ranks = {r.currency_code: (r.strength_rank, r.strength_index) for r in marts.mart_currency_strength(daily).collect()}
    assert ranks == {"JPY": (1, 0.25), "INR": (2, 0.25), "CHF": (2, 0.25), "CAD": (4, None)}


def test_feeds_with_only_errors_give_an_empty_fact(spark, scratch, warehouse):
    folder = write_tables(spark, f"{scratch}/t", [payload("e", None, T0)], currencies=[currency("c", "USD", "Dollar", T0)])
    assert rates.fact_exchange_rates(spark, folder).count() == 0
    assert loads.incremental_fact_load(spark, folder).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.text(max_size=22),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9:]{8}Z| [0-9:]{8})?[\n ]?", fullmatch=True),
), min_size=1, max_size=60))
def test_no_date_text_stops_a_job(spark, texts):
    table = spark.createDataFrame([(t,) for t in [*texts, "2024-03-01\n", "2024-03-01"]], "t string")
    text = F.col("t")
    got = table.select(
        "t", payloads.parse_wall_clock(text).alias("at"), payloads.parse_day(text).alias("day"),
        text.rlike(reports.BASE_CODE_PATTERN).alias("base"),
    ).collect()
    assert got[-1].day == DAY and got[-2].day is None and got[-2]["at"] is None


def test_rates_of_any_size_average_and_rank(spark):
    daily = spark.createDataFrame(
        [(DAY, "USD/EUR", 1e25), (DAY, "USD/GBP", 1.0), (DAY, "CAD/USD", 5.0), (DAY, "INR/USD", 0.477028), (DAY, "INR/EUR", 0.477029),
         (DAY, "JPY/USD", 2e17)],
        "rate_date date, currency_pair string, avg_rate double",
    )
    ranks = {r.currency_code: (r.strength_rank, r.strength_index) for r in marts.mart_currency_strength(daily).collect()}
    assert ranks == {"USD": (1, 5e24), "JPY": (2, 2e17), "CAD": (3, 5.0), "INR": (4, 0.477029)}
    assert marts.mart_rolling_averages(daily).count() == 6


def test_pair_that_stops_quoting_grows_stale(spark):
    days = spark.createDataFrame([("A/B", DAY), ("A/C", DAY), ("A/C", dt.date(2024, 3, 4))], "currency_pair string, rate_date date")
    stale = {(r.currency_pair, r.day.day): r.days_stale for r in reports.staleness_by_day(days).collect()}
    assert stale == {("A/B", 1): 0, ("A/B", 2): 1, ("A/B", 3): 2, ("A/B", 4): 3, ("A/C", 1): 0, ("A/C", 2): 1, ("A/C", 3): 2, ("A/C", 4): 0}


def test_cross_rates_through_dollars(spark):
    quotes = spark.createDataFrame([(DAY, "USD", "EUR", 0.5), (DAY, "USD", "JPY", 100.0)], "rate_date date, base string, target string, exchange_rate double")
    pairs = spark.createDataFrame([(a, b) for a in ("USD", "EUR", "JPY") for b in ("USD", "EUR", "JPY") if a != b], "base_currency string, target_currency string")
    got = {r.currency_pair: (r.exchange_rate, r.is_derived) for r in analysis.cross_rates(quotes, pairs).collect()}
    assert got == {"USD/EUR": (0.5, False), "USD/JPY": (100.0, False), "EUR/JPY": (200.0, True), "JPY/EUR": (0.005, True),
                   "EUR/USD": (2.0, True), "JPY/USD": (0.01, True)}


def test_revisions_count_changed_rates_only(spark, scratch):
    folder = story(spark, f"{scratch}/t")
    got = {(r.currency_pair, r.rate_date.day): (r.first_rate, r.final_rate, r.n_revisions, r.last_revised_on) for r in analysis.fact_revisions(spark, folder).collect()}
    assert got["USD/EUR", 1] == (0.5, 0.55, 1, dt.date(2024, 3, 4)) and got["USD/EUR", 2] == (0.6, 0.6, 0, None)


def test_times_do_not_follow_the_zone_of_the_machine():
    """An epoch, a recency threshold and a load time, computed where the host is not on UTC."""
    code = """
import datetime as dt
from fxforge.functions import dates
from fxforge.operators.quality import check_recency
from fxforge.session import build_session
spark = build_session(master="local[1]")
rows = spark.sql("SELECT timestamp_ntz'2021-06-07 13:28:40' AS t")
print(rows.select((dates.wall_clock(dt.datetime(2021, 6, 7, 13, 28, 40)) == rows.t), dates.to_unixtimestamp("t")).first()[:])
print(check_recency(rows, "t", "hour", 1, dt.datetime(2021, 6, 7, 14)).count())
"""
    env = {**os.environ, "TZ": "America/Los_Angeles", "PYTHONPATH": os.getcwd()}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "(True, 1623072520)" in out and out.strip().endswith("0")
