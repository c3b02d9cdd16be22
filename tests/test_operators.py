import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxforge.functions import dates as D
from fxforge.operators import calendar as C
from fxforge.operators import quality as Q
from fxforge.operators import relational as R
from tests.conftest import rows_of


def test_star_and_nullcheck(spark):
    df = spark.createDataFrame([("a", "", 1), ("", " ", None)], "field_1 string, FIELD_2 string, field_3 int")
    assert R.star(df, ["field_3"]).columns == ["field_1", "FIELD_2"]
    assert R.star(df, ["FIELD_1", "field_2", "field_3"]).columns == []
    assert R.star(df, prefix="p_", suffix="_s").columns == ["p_field_1_s", "p_FIELD_2_s", "p_field_3_s"]
    assert rows_of(R.nullcheck_table(df)) == [(None, " ", None), ("a", None, 1)]


def test_unpivot_keeps_nulls_and_ids(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "open", "a", True), (2, None, None, "b", False)],
        "customer_id int, created_at date, status string, segment string, is_updated boolean",
    )
    long = R.unpivot(df, exclude=["customer_id"], remove=["segment"], field_name="f", value_name="v")
    assert long.count() == 6
    assert ("2", "is_updated", "false") in {(str(r.customer_id), r.f, r.v) for r in long.collect()}
    assert (2, "status", None) in {(r.customer_id, r.f, r.v) for r in long.collect()}


def test_pivot_with_else_value_and_slugs(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")], "size string, color string")
    out = R.pivot(df, ["size"], "color", ["red", "blue", "blue's"])
    assert out.columns == ["size", "red", "blue", "blues"]
    assert rows_of(out) == [("M", 1, 0, 0), ("S", 1, 1, 1)]
    assert R.slugify("Status 2-xx") == "status_2_xx" and R.slugify("200") == "_200"


def test_deduplicate_keeps_null_key_and_all_columns(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (None, "c", 1), (2, None, 5)], "user_id int, event string, version int")
    out = R.deduplicate(df, ["user_id"], [F.col("version").desc()])
    assert rows_of(out) == [(None, "c", 1), (1, "b", 2), (2, None, 5)]


def test_column_values_top_k_and_positions(spark):
    df = spark.createDataFrame([(v, c) for v, c in zip("aabbbcdde", "LLLLRLLLL")], "field string, condition string")
    top = R.column_values(df, "field", where=F.col("condition") == "L", max_records=2)
    assert [tuple(r) for r in top.orderBy("position").collect()] == [(1, "a", 2), (2, "b", 2)]
    everything = R.column_values(df, "field")
    assert [r.value for r in everything.orderBy("position").collect()] == ["b", "a", "d", "c", "e"]
    assert [r.position for r in everything.orderBy("position").collect()] == [1, 2, 3, 4, 5]
    empty = R.column_values(df, "field", where=F.col("condition") == "X", max_records=3, default=["z"])
    assert [r.value for r in empty.collect()] == ["z"]


def test_union_relations_superset_first_seen_types(spark):
    a = spark.createDataFrame([(1, "x", "pi")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 7)], "id int, favorite_color string, favorite_number int")
    out = R.union_relations([("a", a), ("b", b)], source_column_name="src")
    assert out.columns == ["src", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert rows_of(out) == [("a", 1, "x", "pi", None), ("b", 2, None, "7", "blue")]
    with pytest.raises(ValueError):
        R.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_union_by_pattern(spark):
    for name in ("events_20240101", "EVENTS_20240102", "other_x"):
        spark.createDataFrame([(1, "e")], "user_id int, event string").createOrReplaceTempView(name)
    out = R.union_by_pattern(spark, "events_%", source_column_name="src")
    assert sorted(r.src for r in out.collect()) == ["events_20240101", "events_20240102"]


def test_series_and_spines(spark):
    assert [r[0] for r in R.generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        R.generate_series(spark, 0)
    days = R.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(days) == 9 and days[-1][0] == dt.date(2018, 1, 9)
    months = R.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 30)).collect()
    assert [r[0] for r in months] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    hours = R.date_spine(spark, "hour", dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 1)).collect()
    assert [r[0] for r in hours] == [dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 0)]
    with pytest.raises(ValueError):
        R.date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 2))
    base = R.base_dates(spark, n_dateparts=3, as_of=dt.datetime(2024, 3, 10, 15, 0)).collect()
    assert [r[0] for r in base] == [dt.datetime(2024, 3, d) for d in (7, 8, 9, 10)]


def test_row_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a", -1), (1, None, 11), (2, "", 5), (None, "  ", None)], "id int, s string, n int")
    assert Q.check_not_null(df, "s").count() == 1
    assert rows_of(Q.check_unique(df, "id")) == [(1, 2)]
    assert Q.check_accepted_range(df, "n", -1, 11).count() == 0
    assert Q.check_accepted_range(df, "n", -1, 11, inclusive=False).count() == 2
    assert Q.check_accepted_range(df, "n", max_value=5).count() == 1
    assert rows_of(Q.check_accepted_values(df, "s", ["a"])) == [("", 1), ("  ", 1)]
    assert rows_of(Q.check_not_accepted_values(df, "id", [2, 3])) == [(2,)]
    assert Q.check_expression_is_true(df, "n > 0").count() == 1
    assert Q.check_expression_is_true(df, "> 0", column="n").count() == 1
    assert Q.check_not_empty_string(df, "s").count() == 2
    assert Q.check_not_empty_string(df, "s", trim_whitespace=False).count() == 1
    assert rows_of(Q.check_unique_combination(df, ["id"])) == [(1, 2)]


def test_group_checks(spark):
    df = spark.createDataFrame([("x", None, 1), ("x", None, 1), ("y", 1.0, 1), ("y", None, 2), ("z", None, None)],
                               "g string, v double, a int")
    assert rows_of(Q.check_at_least_one(df, "v", ["g"])) == [("x", 0), ("z", 0)]
    assert Q.check_at_least_one(df, "v").count() == 0
    assert rows_of(Q.check_not_constant(df, "a", ["g"])) == [("x", 1)]
    assert rows_of(Q.check_not_null_proportion(df, "v", 0.5, group_by=["g"])) == [("x", 0.0), ("z", 0.0)]


def test_recency(spark):
    midnight = dt.datetime(2024, 3, 9)
    df = spark.createDataFrame([(midnight,)], "t timestamp_ntz")
    as_of = dt.datetime(2024, 3, 10, 6, 0)
    assert Q.check_recency(df, "t", "day", 1, as_of).count() == 1
    assert Q.check_recency(df, "t", "day", 1, as_of, ignore_time_component=True).count() == 0
    assert Q.check_recency(df.where("false"), "t", "day", 1, as_of).count() == 0


def test_relationships_where(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows_of(Q.check_relationships_where(child, "id", parent, "id")) == [(4,), (4,)]
    assert Q.check_relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0


@pytest.mark.parametrize("bucket", [None, "month"])
def test_sequential_values(spark, bucket):
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 3), dt.date(2024, 2, 3)]
    df = spark.createDataFrame([("p", d) for d in days] + [("q", dt.date(2024, 1, 1))], "g string, d date")
    b = F.trunc("d", "month") if bucket else None
    out = rows_of(Q.check_sequential_values(df, "d", 1, "day", ["g"], bucket=b))
    assert out == [("p", dt.date(2024, 2, 3), dt.date(2024, 2, 1)), ("p", dt.date(2024, 2, 3), dt.date(2024, 2, 3))]
    nums = spark.createDataFrame([(0,), (2,), (4,), (7,)], "n int")
    assert rows_of(Q.check_sequential_values(nums, "n", 2)) == [(7, 4)]


@pytest.mark.parametrize("bucket", [None, "tens"])
def test_mutually_exclusive_ranges(spark, bucket):
    rows = [("a", 0, 5), ("a", 5, 9), ("a", 8, 12), ("a", 12, 12), ("a", 15, 20), ("b", 1, None), ("b", 3, 4)]
    df = spark.createDataFrame(rows, "k string, lo int, hi int")
    b = (F.col("lo") / 10).cast("int") if bucket else None
    out = Q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"], bucket=b)
    got = {(r.k, r.lo, r.hi, r.bounds_ok, r.gap_ok) for r in out.collect()}
    assert got == {("a", 5, 9, True, False), ("a", 12, 12, False, True), ("b", 1, None, False, False)}
    gaps_required = Q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps="required", bucket=b)
    assert ("a", 0, 5) in {(r.k, r.lo, r.hi) for r in gaps_required.collect()}


def test_row_count_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "g int")
    b = spark.createDataFrame([(1,), (3,), (3,), (3,)], "g int")
    assert rows_of(Q.check_equal_rowcount(a, b, ["g"])) == [(1, 2, 1, 1), (2, 1, 0, 1), (3, 0, 3, 3)]
    assert rows_of(Q.check_equal_rowcount(a, a)) == []
    assert Q.check_fewer_rows_than(a, b).count() == 0
    assert rows_of(Q.check_fewer_rows_than(b, a)) == [(4, 3, 1)]
    assert rows_of(Q.check_fewer_rows_than(a, a)) == [(3, 3, 1)]


def test_equality_and_cardinality(spark):
    a = spark.createDataFrame([("USD", "Dollar"), ("EUR", None), ("EUR", None)], "c string, n string")
    b = spark.createDataFrame([("USD", "Dollar "), ("EUR", None)], "c string, n string")
    assert rows_of(Q.check_equality(a, b)) == [("USD", "Dollar", "a_minus_b"), ("USD", "Dollar ", "b_minus_a")]
    x = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    y = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    assert rows_of(Q.check_cardinality_equality(x, "v", y, "v")) == [
        (1, 1, "b_only"), (1, 2, "a_only"), (2, 1, "a_only"), (2, 2, "b_only")]


def test_fiscal_calendar_january_year_ends(spark):
    days = C.date_dimension(spark, dt.date(2015, 1, 1), dt.date(2023, 1, 1))
    years = C.fiscal_year_ends(days, year_end_month=1, week_start_day=1, shift_year=1)
    ends = [r.fiscal_year_end_date for r in years.orderBy("fiscal_year_end_date").collect()]
    assert ends == [dt.date(2016, 1, 30), dt.date(2017, 1, 28), dt.date(2018, 2, 3), dt.date(2019, 2, 2),
                    dt.date(2020, 2, 1), dt.date(2021, 1, 30), dt.date(2022, 1, 29)]
    fiscal = C.fiscal_year_dates(days, year_end_month=1, week_start_day=1)
    assert fiscal.count() == 2555
    lengths = {r[0]: r[1] for r in fiscal.groupBy("fiscal_year_number").agg(F.max("fiscal_week_of_year")).collect()}
    assert lengths == {2015: 52, 2016: 52, 2017: 53, 2018: 52, 2019: 52, 2020: 52, 2021: 52}
    periods = C.fiscal_periods(fiscal)
    week53 = periods.where("fiscal_week_of_year = 53").select(
        "fiscal_period_number", "fiscal_quarter_number", "fiscal_period_of_quarter", "fiscal_week_of_period"
    ).distinct().collect()
    assert [tuple(r) for r in week53] == [(12, 4, 3, 5)]
    shape = periods.where("fiscal_year_number = 2019").groupBy("fiscal_period_number").agg(
        F.max("fiscal_week_of_period").alias("w")).orderBy("fiscal_period_number").collect()
    assert [r.w for r in shape] == [4, 5, 4] * 4
    joined = C.calendar_with_fiscal(days, periods)
    assert joined.count() == days.count()
    assert joined.where(F.col("fiscal_year_number").isNull()).count() == days.count() - 2555


def test_nullcheck_columns_and_prefix_lookup(spark):
    df = spark.createDataFrame([("", " x", "")], "a string, b string, c string")
    assert tuple(df.select(*R.nullcheck(["a", "b"])).first()) == (None, " x")
    for name in ("ledger_2024", "LEDGER_2025", "other_ledger"):
        spark.createDataFrame([(1,)], "v int").createOrReplaceTempView(name)
    assert [n.lower() for n in R.relations_by_prefix(spark, "ledger_")] == ["ledger_2024", "ledger_2025"]


def test_pivot_comparisons_and_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 3)], "g string, v int")
    out = R.pivot(df, ["g"], "v", [2, 4], agg="max", cmp="<", prefix="under ", then_value=10, else_value=-1)
    assert out.columns == ["g", "under_2", "under_4"]
    assert rows_of(out) == [("a", 10, 10), ("b", -1, 10)]
    counted = R.pivot(df, ["g"], "v", [5], agg="sum", cmp=">=", distinct=True)
    assert rows_of(counted) == [("a", 1), ("b", 0)]
    with pytest.raises(ValueError):
        R.pivot(df, ["g"], "v", [1], cmp="~")


def test_unpivot_casts_and_group_by_leading(spark):
    df = spark.createDataFrame([(1, "3", "4")], "id int, a string, b string")
    long = R.unpivot(df, exclude=["id"], cast_to="int")
    assert dict(long.dtypes)["value"] == "int" and rows_of(long) == [(1, "a", 3), (1, "b", 4)]
    calls = spark.createDataFrame([("x", "USD"), ("x", None), ("x", None)], "c string, b string")
    grouped = R.group_by_leading(calls, [F.col("c"), F.col("b"), F.count(F.lit(1)).alias("n")], 2)
    assert rows_of(grouped) == [("x", None, 2), ("x", "USD", 1)]
    with pytest.raises(ValueError):
        R.group_by_leading(calls, [F.col("c")], 1)


def test_spines_by_week_quarter_and_hour_ages(spark):
    weeks = R.date_spine(spark, "week", dt.date(2024, 1, 1), dt.date(2024, 1, 22)).collect()
    assert [r[0] for r in weeks] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    quarters = R.date_spine(spark, "quarter", dt.date(2024, 1, 1), dt.date(2024, 10, 1)).collect()
    assert [r[0] for r in quarters] == [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    hours = R.base_dates(spark, n_dateparts=2, datepart="hour", as_of=dt.datetime(2024, 3, 10, 22, 30)).collect()
    assert hours[0][0] == dt.datetime(2024, 3, 10, 20) and hours[-1][0] == dt.datetime(2024, 3, 10, 23)
    ages = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 12, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert ages.select(D.periods_since("a", "hour", "b")).first()[0] == 2


def test_grouped_recency_and_ungrouped_proportion(spark):
    df = spark.createDataFrame(
        [("p", dt.datetime(2024, 3, 1)), ("q", dt.datetime(2024, 3, 9, 23)), ("q", None)], "g string, t timestamp_ntz"
    )
    stale = Q.check_recency(df, "t", "day", 2, dt.datetime(2024, 3, 10), group_by=["g"])
    assert [r.g for r in stale.collect()] == ["p"]
    assert rows_of(Q.check_not_null_proportion(df, "t", 0.9)) == [(2 / 3,)]
    assert Q.check_not_null_proportion(df, "t", 0.5).count() == 0
