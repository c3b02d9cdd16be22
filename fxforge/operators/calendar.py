"""Calendar tables: a date dimension and a 52/53-week retail (4-5-4) fiscal calendar.

Calendars hold one row per day, so they are bounded by their date range,
not by data volume. Fiscal years are found by aggregating the candidate
year-end weeks (one row per calendar year) and joining days to them on the
calendar year of the year's end, an equi-join instead of a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxforge.functions import dates as D
from fxforge.operators.relational import base_dates


def date_dimension(spark: SparkSession, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One row per day from ``start_date`` up to but excluding ``end_date``, 36 calendar columns."""
    days = base_dates(spark, start_date=start_date, end_date=end_date).select(
        F.to_date("date_day").alias("date_day")
    )
    d = F.col("date_day")
    prior_year = F.add_months(d, -12)
    prior_yoy = F.date_sub(d, 364)
    return days.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        prior_yoy.alias("prior_year_over_year_date_day"),
        D.day_of_week(d, isoweek=False).alias("day_of_week"),
        D.day_of_week(d, isoweek=True).alias("day_of_week_iso"),
        D.day_name(d, short=False).alias("day_of_week_name"),
        D.day_name(d, short=True).alias("day_of_week_name_short"),
        D.day_of_month(d).alias("day_of_month"),
        D.day_of_year(d).alias("day_of_year"),
        D.week_start(d).alias("week_start_date"),
        D.week_end(d).alias("week_end_date"),
        D.week_start(prior_yoy).alias("prior_year_week_start_date"),
        D.week_end(prior_yoy).alias("prior_year_week_end_date"),
        D.week_of_year(d).alias("week_of_year"),
        D.iso_week_start(d).alias("iso_week_start_date"),
        D.iso_week_end(d).alias("iso_week_end_date"),
        D.iso_week_start(prior_yoy).alias("prior_year_iso_week_start_date"),
        D.iso_week_end(prior_yoy).alias("prior_year_iso_week_end_date"),
        D.iso_week_of_year(d).alias("iso_week_of_year"),
        D.week_of_year(prior_yoy).alias("prior_year_week_of_year"),
        D.iso_week_of_year(prior_yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        D.month_name(d, short=False).alias("month_name"),
        D.month_name(d, short=True).alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    )


def _week_start_of(day, week_start_day: int):
    """Start of the week holding ``day`` for weeks starting on ``week_start_day`` (Sunday = 1)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) - F.lit(week_start_day), F.lit(7)).cast("int"))


def fiscal_year_ends(days: DataFrame, year_end_month: int = 12, week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """One row per fiscal year: its number, start and end.

    Per calendar year, among weeks starting in ``year_end_month``, the week
    ending nearest that month's last day closes the year. The first closing
    has no start and gives no year.
    """
    d = F.col("date_day")
    candidates = days.where((F.dayofweek(d) == week_start_day) & (F.month(d) == year_end_month)).select(
        F.year(d).alias("cal_year"),
        F.date_add(d, 6).alias("week_end"),
        F.abs(F.datediff(F.date_add(d, 6), F.last_day(d))).alias("distance"),
    )
    ends = candidates.groupBy("cal_year").agg(F.min_by("week_end", "distance").alias("fiscal_year_end_date"))
    # One row per calendar year: a window over the whole table is bounded by the calendar's span.
    w = Window.orderBy("fiscal_year_end_date")
    years = ends.select(
        (F.col("cal_year") - shift_year).cast("int").alias("fiscal_year_number"),
        F.date_add(F.lag("fiscal_year_end_date").over(w), 1).alias("fiscal_year_start_date"),
        "fiscal_year_end_date",
    )
    return years.where(F.col("fiscal_year_start_date").isNotNull())


def fiscal_year_dates(
    days: DataFrame, year_end_month: int = 12, week_start_day: int = 1, shift_year: int = 1
) -> DataFrame:
    """Each day of a complete fiscal year with its fiscal year and week.

    A fiscal year lasts at most 371 days, so a day belongs to a year whose end
    falls in the day's own calendar year or one of the next two (a 53-week
    year may run from late December to early January two years on). Each day
    is matched on those three keys (an equi-join against the small year
    table) and kept where it falls between start and end.
    """
    years = fiscal_year_ends(days, year_end_month, week_start_day, shift_year).withColumn(
        "_end_year", F.year("fiscal_year_end_date")
    )
    d = F.col("date_day")
    keyed = days.select("date_day").withColumn(
        "_end_year", F.explode(F.array(F.year(d), F.year(d) + 1, F.year(d) + 2))
    )
    joined = keyed.join(F.broadcast(years), "_end_year").where(
        (d >= F.col("fiscal_year_start_date")) & (d <= F.col("fiscal_year_end_date"))
    )
    week_start = _week_start_of(d, week_start_day)
    return joined.select(
        "date_day",
        "fiscal_year_number",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        (F.datediff(week_start, F.col("fiscal_year_start_date")) / 7 + 1).cast("int").alias("fiscal_week_of_year"),
    )


def fiscal_periods(fiscal_dates: DataFrame) -> DataFrame:
    """4-5-4 periods and quarters for each fiscal day; week 53 joins period 12.

    The week of period is the week's rank among the weeks of its period
    number. Every fiscal year maps week numbers to periods alike, so the rank
    is the distance from the period's first week, computed per row.
    """
    w = F.col("fiscal_week_of_year")
    q = F.least((w - 1) / 13, F.lit(3)).cast("int")
    in_quarter = F.pmod(w - 1, F.lit(13))
    period_of_quarter = (
        F.when(w == 53, F.lit(3))
        .when(in_quarter <= 3, F.lit(1))
        .when(in_quarter <= 8, F.lit(2))
        .otherwise(F.lit(3))
    )
    first_week = F.lit(13) * q + F.when(period_of_quarter == 1, 1).when(period_of_quarter == 2, 5).otherwise(10)
    return fiscal_dates.select(
        "date_day",
        "fiscal_year_number",
        "week_start_date",
        "week_end_date",
        "fiscal_week_of_year",
        (w - first_week + 1).cast("int").alias("fiscal_week_of_period"),
        (F.lit(3) * q + period_of_quarter).cast("int").alias("fiscal_period_number"),
        (q + 1).cast("int").alias("fiscal_quarter_number"),
        period_of_quarter.cast("int").alias("fiscal_period_of_quarter"),
    )


def calendar_with_fiscal(dimension: DataFrame, periods: DataFrame) -> DataFrame:
    """Calendar days with fiscal year, week, period and quarter; NULL outside complete fiscal years."""
    fiscal = periods.select(
        "date_day", "fiscal_year_number", "fiscal_week_of_year", "fiscal_period_number",
        "fiscal_quarter_number", "fiscal_period_of_quarter",
    )
    return dimension.select("date_day", "year_number", "month_of_year").join(fiscal, "date_day", "left")
