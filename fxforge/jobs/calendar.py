"""Calendar and time jobs over the landed call log and payloads.

The day helpers run on the distinct call days (a partial aggregation, so the
log's volume never reaches one task); per-row conversions run on every call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions import dates as D
from fxforge.operators import calendar as C
from fxforge.operators import relational as R
from fxforge.sources.tables import read_table

# Zone the call log is shown in by the time-zone job.
REPORTING_ZONE = "America/Los_Angeles"


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_calls")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_latest_raw")


def call_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct days on which API calls were made, as ``d``."""
    return _calls(spark, tables_dir).select(F.to_date("requested_at").alias("d")).distinct()


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d",
        D.date_part("year", d).alias("year"),
        D.date_part("month", d).alias("month"),
        D.date_part("quarter", d).alias("quarter"),
        D.day_of_month(d).alias("day_of_month"),
        D.day_of_year(d).alias("day_of_year"),
    )


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.day_of_week(d, True).alias("day_of_week_iso"), D.day_of_week(d, False).alias("day_of_week")
    )


def day_month_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d",
        D.day_name(d, short=False).alias("day_name"),
        D.day_name(d, short=True).alias("day_name_short"),
        D.month_name(d, short=False).alias("month_name"),
        D.month_name(d, short=True).alias("month_name_short"),
    )


def week_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.week_start(d).alias("week_start"), D.week_end(d).alias("week_end"),
        D.week_of_year(d).alias("week_of_year"),
    )


def iso_week_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.iso_week_start(d).alias("iso_week_start"), D.iso_week_end(d).alias("iso_week_end"),
        D.iso_week_of_year(d).alias("iso_week_of_year"),
    )


def day_offsets(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.n_days_ago(n, d).alias("n_days_ago"), D.n_days_away(n, d).alias("n_days_away"),
        D.yesterday(d).alias("yesterday"), D.tomorrow(d).alias("tomorrow"),
    )


def week_offsets(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.n_weeks_ago(n, d).alias("n_weeks_ago"), D.n_weeks_away(n, d).alias("n_weeks_away"),
        D.last_week(d).alias("last_week"), D.next_week(d).alias("next_week"),
    )


def month_offsets(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d", D.n_months_ago(n, d).alias("n_months_ago"), D.n_months_away(n, d).alias("n_months_away"),
        D.last_month(d).alias("last_month"), D.next_month(d).alias("next_month"),
    )


def adjacent_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("d")
    return call_days(spark, tables_dir).select(
        "d",
        D.last_month_name(d).alias("last_month_name"),
        D.next_month_name(d).alias("next_month_name"),
        D.last_month_number(d).alias("last_month_number"),
        D.next_month_number(d).alias("next_month_number"),
    )


def convert_timezone(spark: SparkSession, tables_dir: str, target_tz: str = REPORTING_ZONE) -> DataFrame:
    return _calls(spark, tables_dir).select(
        "call_id", D.convert_timezone("requested_at", target_tz, "UTC").alias("local_time")
    )


def epoch_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    seconds = D.to_unixtimestamp("requested_at")
    return _calls(spark, tables_dir).select(
        "call_id", seconds.alias("epoch_seconds"), D.from_unixtimestamp(seconds, "seconds").alias("from_epoch")
    )


def _distinct_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir).select("raw_id", "extracted_at").dropDuplicates(["raw_id"])


def round_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_landings(spark, tables_dir).select(
        "raw_id", D.round_timestamp("extracted_at").alias("rounded_day")
    )


def periods_since(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, period: str = "day"
) -> DataFrame:
    """Age of each landed latest payload in whole periods at ``as_of`` (default: the newest landing)."""
    landings = _distinct_landings(spark, tables_dir)
    clock = D.wall_clock(as_of or _landing_span(spark, tables_dir)[1])
    return landings.select("raw_id", D.periods_since("extracted_at", period, clock).alias("days_since"))


def _landing_span(spark: SparkSession, tables_dir: str) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest landing time of the latest-rate feed (one aggregated row)."""
    row = _latest(spark, tables_dir).agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if row[0] is None:
        raise ValueError("the latest-rate feed is empty")
    return row[0], row[1]


def generate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers 1..n, n being the number of calendar days the latest-rate landings span."""
    first, last = _landing_span(spark, tables_dir)
    return R.generate_series(spark, (last.date() - first.date()).days + 1)


def date_spine(spark: SparkSession, tables_dir: str, datepart: str = "day") -> DataFrame:
    """Day spine from the first landing day up to and including the last."""
    first, last = _landing_span(spark, tables_dir)
    return R.date_spine(spark, datepart, first.date(), last.date() + dt.timedelta(days=1))


def base_dates(spark: SparkSession, tables_dir: str, n_dateparts: int | None = None, datepart: str = "day") -> DataFrame:
    """Midnight spine over the landing days, or the last ``n_dateparts`` units up to the newest landing."""
    first, last = _landing_span(spark, tables_dir)
    if n_dateparts is not None:
        return R.base_dates(spark, n_dateparts=n_dateparts, datepart=datepart, as_of=last)
    return R.base_dates(spark, start_date=first.date(), end_date=last.date() + dt.timedelta(days=1))


def _rate_years(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    first, last = _landing_span(spark, tables_dir)
    return dt.date(first.year, 1, 1), dt.date(last.year + 1, 1, 1)


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar over the whole years of the latest-rate landings."""
    start, end = _rate_years(spark, tables_dir)
    return C.date_dimension(spark, start, end)


def fiscal_year_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fiscal_year_dates(date_dimension(spark, tables_dir), 12, 1, 1)


def fiscal_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fiscal_periods(fiscal_year_dates(spark, tables_dir))


def calendar_with_fiscal(spark: SparkSession, tables_dir: str) -> DataFrame:
    dimension = date_dimension(spark, tables_dir)
    periods = C.fiscal_periods(C.fiscal_year_dates(dimension, 12, 1, 1))
    return C.calendar_with_fiscal(dimension, periods)


# Reference SQL (DuckDB, tables registered as views under their names) -------------

CALL_DAY_PARTS_SQL = """
SELECT d, year(d) AS year, month(d) AS month, quarter(d) AS quarter, day(d) AS day_of_month, dayofyear(d) AS day_of_year
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

CALL_DAY_WEEKDAYS_SQL = """
SELECT d, isodow(d) AS day_of_week_iso, dayofweek(d) + 1 AS day_of_week
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

CALL_DAY_WEEK_BOUNDS_SQL = """
SELECT d, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start,
       CAST(d - CAST(dayofweek(d) AS INTEGER) + 6 AS DATE) AS week_end,
       weekofyear(d) AS week_of_year
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

CALL_DAY_ISO_WEEK_BOUNDS_SQL = """
SELECT d, CAST(date_trunc('week', d) AS DATE) AS iso_week_start, CAST(date_trunc('week', d) + INTERVAL 6 DAY AS DATE) AS iso_week_end,
       weekofyear(d) AS iso_week_of_year
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

CALL_DAY_OFFSETS_SQL = """
SELECT d, CAST(d - 7 AS DATE) AS n_days_ago, CAST(d + 7 AS DATE) AS n_days_away,
       CAST(d - 1 AS DATE) AS yesterday, CAST(d + 1 AS DATE) AS tomorrow
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

CALL_DAY_MONTH_OFFSETS_SQL = """
SELECT d, CAST(date_trunc('month', d - INTERVAL 3 MONTH) AS DATE) AS n_months_ago,
       CAST(date_trunc('month', d + INTERVAL 3 MONTH) AS DATE) AS n_months_away,
       CAST(date_trunc('month', d - INTERVAL 1 MONTH) AS DATE) AS last_month,
       CAST(date_trunc('month', d + INTERVAL 1 MONTH) AS DATE) AS next_month
FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)
"""

_CALL_DAYS = "(SELECT DISTINCT CAST(requested_at AS DATE) AS d FROM api_calls)"

CALL_DAY_NAMES_SQL = """
SELECT d, strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_name_short, strftime(d, '%B') AS month_name,
       strftime(d, '%b') AS month_name_short
FROM """ + _CALL_DAYS

CALL_DAY_WEEK_OFFSETS_SQL = """
SELECT d, CAST(date_trunc('week', d - 28) AS DATE) AS n_weeks_ago, CAST(date_trunc('week', d + 28) AS DATE) AS n_weeks_away,
       CAST(date_trunc('week', d - 7) AS DATE) AS last_week, CAST(date_trunc('week', d + 7) AS DATE) AS next_week
FROM """ + _CALL_DAYS

CALL_DAY_ADJACENT_MONTHS_SQL = """
SELECT d, strftime(d - INTERVAL 1 MONTH, '%b') AS last_month_name, strftime(d + INTERVAL 1 MONTH, '%b') AS next_month_name,
       month(d - INTERVAL 1 MONTH) AS last_month_number, month(d + INTERVAL 1 MONTH) AS next_month_number
FROM """ + _CALL_DAYS

CALL_EPOCHS_SQL = """
SELECT call_id, epoch_us(requested_at) // 1000000 AS epoch_seconds,
       make_timestamp((epoch_us(requested_at) // 1000000) * 1000000) AS from_epoch
FROM api_calls
"""

LANDINGS_ROUNDED_TO_MIDNIGHT_SQL = """
SELECT raw_id, CAST(CAST(extracted_at + INTERVAL 12 HOUR AS DATE) AS TIMESTAMP) AS rounded_day
FROM (SELECT DISTINCT ON (raw_id) raw_id, extracted_at FROM fx_latest_raw)
"""

LANDING_AGE_IN_DAYS_SQL = """
SELECT raw_id, date_diff('day', CAST(extracted_at AS DATE), (SELECT CAST(max(extracted_at) AS DATE) FROM fx_latest_raw)) AS days_since
FROM (SELECT DISTINCT ON (raw_id) raw_id, extracted_at FROM fx_latest_raw)
"""

LANDING_DAY_NUMBERS_SQL = """
SELECT unnest(generate_series(1, n)) AS generated_number
FROM (SELECT date_diff('day', CAST(min(extracted_at) AS DATE), CAST(max(extracted_at) AS DATE)) + 1 AS n FROM fx_latest_raw)
"""

LANDING_DAY_SPINE_SQL = """
SELECT CAST(unnest(generate_series(CAST(min(extracted_at) AS DATE), CAST(max(extracted_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date_day
FROM fx_latest_raw
"""

LANDING_MIDNIGHTS_SQL = """
SELECT CAST(unnest(generate_series(CAST(min(extracted_at) AS DATE), CAST(max(extracted_at) AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) AS date_day
FROM fx_latest_raw
"""

_LANDING_YEARS_DAYS = """
(SELECT CAST(unnest(generate_series(make_date(year(min(extracted_at)), 1, 1), make_date(year(max(extracted_at)), 12, 31),
                                    INTERVAL 1 DAY)) AS DATE) AS d FROM fx_latest_raw)"""

CALENDAR_DIMENSION_SQL = """
WITH days AS """ + _LANDING_YEARS_DAYS + """,
c AS (SELECT d, CAST(d - INTERVAL 1 YEAR AS DATE) AS py, CAST(d - 364 AS DATE) AS pyoy FROM days)
SELECT d AS date_day, CAST(d - 1 AS DATE) AS prior_date_day, CAST(d + 1 AS DATE) AS next_date_day,
       py AS prior_year_date_day, pyoy AS prior_year_over_year_date_day,
       dayofweek(d) + 1 AS day_of_week, isodow(d) AS day_of_week_iso, strftime(d, '%A') AS day_of_week_name,
       strftime(d, '%a') AS day_of_week_name_short, day(d) AS day_of_month, dayofyear(d) AS day_of_year,
       CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date,
       CAST(d - CAST(dayofweek(d) AS INTEGER) + 6 AS DATE) AS week_end_date,
       CAST(pyoy - CAST(dayofweek(pyoy) AS INTEGER) AS DATE) AS prior_year_week_start_date,
       CAST(pyoy - CAST(dayofweek(pyoy) AS INTEGER) + 6 AS DATE) AS prior_year_week_end_date,
       weekofyear(d) AS week_of_year,
       CAST(date_trunc('week', d) AS DATE) AS iso_week_start_date, CAST(date_trunc('week', d) + INTERVAL 6 DAY AS DATE) AS iso_week_end_date,
       CAST(date_trunc('week', pyoy) AS DATE) AS prior_year_iso_week_start_date,
       CAST(date_trunc('week', pyoy) + INTERVAL 6 DAY AS DATE) AS prior_year_iso_week_end_date,
       weekofyear(d) AS iso_week_of_year, weekofyear(pyoy) AS prior_year_week_of_year, weekofyear(pyoy) AS prior_year_iso_week_of_year,
       month(d) AS month_of_year, strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_name_short,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, last_day(d) AS month_end_date,
       CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date, last_day(py) AS prior_year_month_end_date,
       quarter(d) AS quarter_of_year, CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       year(d) AS year_number, CAST(date_trunc('year', d) AS DATE) AS year_start_date,
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end_date
FROM c
"""

_FISCAL_CTE = """
days AS """ + _LANDING_YEARS_DAYS + """,
cand AS (SELECT year(d) AS y, CAST(d + 6 AS DATE) AS week_end, abs(date_diff('day', CAST(d + 6 AS DATE), last_day(d))) AS dist
         FROM days WHERE dayofweek(d) = 0 AND month(d) = 12),
ends AS (SELECT y, arg_min(week_end, dist) AS e FROM cand GROUP BY y),
years AS (SELECT CAST(y - 1 AS INTEGER) AS fy, CAST(lag(e) OVER (ORDER BY e) + 1 AS DATE) AS s, e FROM ends),
fiscal AS (
  SELECT d AS date_day, fy AS fiscal_year_number, s AS fiscal_year_start_date, e AS fiscal_year_end_date,
         CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date,
         CAST(d - CAST(dayofweek(d) AS INTEGER) + 6 AS DATE) AS week_end_date,
         CAST(date_diff('day', s, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE)) // 7 + 1 AS INTEGER) AS fiscal_week_of_year
  FROM days JOIN years ON d BETWEEN s AND e WHERE s IS NOT NULL),
periods AS (
  SELECT *, least((fiscal_week_of_year - 1) // 13, 3) AS q,
         CASE WHEN fiscal_week_of_year = 53 THEN 3 WHEN (fiscal_week_of_year - 1) % 13 <= 3 THEN 1
              WHEN (fiscal_week_of_year - 1) % 13 <= 8 THEN 2 ELSE 3 END AS pq
  FROM fiscal),
numbered AS (
  SELECT date_day, fiscal_year_number, week_start_date, week_end_date, fiscal_week_of_year,
         CAST(dense_rank() OVER (PARTITION BY 3 * q + pq ORDER BY fiscal_week_of_year) AS INTEGER) AS fiscal_week_of_period,
         CAST(3 * q + pq AS INTEGER) AS fiscal_period_number, CAST(q + 1 AS INTEGER) AS fiscal_quarter_number,
         CAST(pq AS INTEGER) AS fiscal_period_of_quarter
  FROM periods)
"""

FISCAL_YEAR_DATES_SQL = "WITH " + _FISCAL_CTE + " SELECT * FROM fiscal"

FISCAL_PERIODS_SQL = "WITH " + _FISCAL_CTE + " SELECT * FROM numbered"

CALENDAR_WITH_FISCAL_SQL = "WITH " + _FISCAL_CTE + """
SELECT d AS date_day, year(d) AS year_number, month(d) AS month_of_year, n.fiscal_year_number, n.fiscal_week_of_year,
       n.fiscal_period_number, n.fiscal_quarter_number, n.fiscal_period_of_quarter
FROM days LEFT JOIN numbered n ON days.d = n.date_day
"""
