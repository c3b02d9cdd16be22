"""Calendar helpers as column expressions.

Dates and wall-clock timestamps (``timestamp_ntz``) are handled without
consulting the session time zone, except where a zone is an argument.
Relative helpers take the reference day as a column, so "today" is whatever
the caller passes (a fixed ``as_of`` in batch jobs, or each row's own day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)

# Scale of each accepted epoch unit to microseconds.
EPOCH_UNITS = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(moment: dt.datetime) -> Column:
    """A naive datetime as a ``timestamp_ntz`` literal.

    It goes through text: a datetime literal would first be read in the time zone of the
    machine that runs the driver.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return wall_clock(EPOCH)


# Parts and names ---------------------------------------------------------------


def date_part(part: str, day: str | Column) -> Column:
    return F.date_part(F.lit(part), _c(day)).cast("int")


def day_of_month(day: str | Column) -> Column:
    return F.dayofmonth(_c(day))


def day_of_year(day: str | Column) -> Column:
    return F.dayofyear(_c(day))


def day_of_week(day: str | Column, isoweek: bool = True) -> Column:
    """ISO: Monday 1 .. Sunday 7; otherwise Sunday 1 .. Saturday 7."""
    return (F.weekday(_c(day)) + 1).cast("int") if isoweek else F.dayofweek(_c(day))


def day_name(day: str | Column, short: bool = True) -> Column:
    return F.date_format(_c(day), "EEE" if short else "EEEE")


def month_name(day: str | Column, short: bool = True) -> Column:
    return F.date_format(_c(day), "MMM" if short else "MMMM")


# Weeks ---------------------------------------------------------------------------


def week_start(day: str | Column) -> Column:
    """Sunday on or before the day."""
    d = F.to_date(_c(day))
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(day: str | Column) -> Column:
    return F.date_add(week_start(day), 6)


def week_of_year(day: str | Column) -> Column:
    """ISO week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_c(day))


def iso_week_start(day: str | Column) -> Column:
    """Monday on or before the day."""
    return F.trunc(F.to_date(_c(day)), "week")


def iso_week_end(day: str | Column) -> Column:
    return F.date_add(iso_week_start(day), 6)


def iso_week_of_year(day: str | Column) -> Column:
    return F.weekofyear(_c(day))


# Offsets -------------------------------------------------------------------------


def n_days_ago(n: int, day: str | Column) -> Column:
    return F.date_sub(F.to_date(_c(day)), n)


def n_days_away(n: int, day: str | Column) -> Column:
    return F.date_add(F.to_date(_c(day)), n)


def yesterday(day: str | Column) -> Column:
    return n_days_ago(1, day)


def tomorrow(day: str | Column) -> Column:
    return n_days_away(1, day)


def n_weeks_ago(n: int, day: str | Column) -> Column:
    """Monday starting the week that holds the day minus 7n days."""
    return F.trunc(F.date_sub(F.to_date(_c(day)), 7 * n), "week")


def n_weeks_away(n: int, day: str | Column) -> Column:
    return F.trunc(F.date_add(F.to_date(_c(day)), 7 * n), "week")


def last_week(day: str | Column) -> Column:
    return n_weeks_ago(1, day)


def next_week(day: str | Column) -> Column:
    return n_weeks_away(1, day)


def n_months_ago(n: int, day: str | Column) -> Column:
    """First day of the month n calendar months before the day's month."""
    return F.trunc(F.add_months(F.to_date(_c(day)), -n), "month")


def n_months_away(n: int, day: str | Column) -> Column:
    return F.trunc(F.add_months(F.to_date(_c(day)), n), "month")


def last_month(day: str | Column) -> Column:
    return n_months_ago(1, day)


def next_month(day: str | Column) -> Column:
    return n_months_away(1, day)


def last_month_name(day: str | Column, short: bool = True) -> Column:
    return month_name(last_month(day), short)


def next_month_name(day: str | Column, short: bool = True) -> Column:
    return month_name(next_month(day), short)


def last_month_number(day: str | Column) -> Column:
    return F.month(last_month(day))


def next_month_number(day: str | Column) -> Column:
    return F.month(next_month(day))


# Zones, epochs, rounding, ages ---------------------------------------------------


def convert_timezone(ts: str | Column, target_tz: str, source_tz: str = "UTC") -> Column:
    """Wall clock in ``target_tz`` of the instant whose ``source_tz`` wall clock is ``ts``.

    The target zone comes first, as in the helper this mirrors.
    """
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _c(ts).cast("timestamp_ntz"))


def now(tz: str) -> Column:
    """The current wall-clock time in ``tz``, as ``timestamp_ntz``."""
    utc_wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock)


def today(tz: str) -> Column:
    """The current date in ``tz``."""
    return F.to_date(now(tz))


def round_timestamp(ts: str | Column) -> Column:
    """Nearest midnight as ``timestamp_ntz``; noon rounds up."""
    shifted = F.timestamp_add("HOUR", F.lit(12), _c(ts).cast("timestamp_ntz"))
    return F.to_date(shifted).cast("timestamp_ntz")


def to_unixtimestamp(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a UTC wall clock, fractions floored."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), _c(ts).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def from_unixtimestamp(epochs: str | Column, format: str = "seconds") -> Column:
    """UTC wall clock (``timestamp_ntz``) of an epoch count in seconds, milliseconds or microseconds."""
    if format not in EPOCH_UNITS:
        raise ValueError(f"format must be one of {sorted(EPOCH_UNITS)}, not {format!r}")
    micros = _c(epochs).cast("long") * F.lit(EPOCH_UNITS[format])
    return F.timestamp_add("MICROSECOND", micros, _epoch())


# Units whose age is counted on calendar fields, as boundaries crossed.
_MONTHS_PER = {"month": 1, "quarter": 3, "year": 12}


def periods_since(ts: str | Column, period: str, as_of: str | Column) -> Column:
    """Number of ``period`` boundaries crossed from ``ts`` to ``as_of`` (negative when ``ts`` is later)."""
    start, end = _c(ts), _c(as_of)
    if period == "day":
        return F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    if period == "week":
        return (F.datediff(iso_week_start(end), iso_week_start(start)) / 7).cast("long")
    if period in _MONTHS_PER:
        months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
        if period == "month":
            return months.cast("long")
        if period == "year":
            return (F.year(end) - F.year(start)).cast("long")
        return ((F.year(end) * 4 + F.quarter(end)) - (F.year(start) * 4 + F.quarter(start))).cast("long")
    units = {"hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}
    if period not in units:
        raise ValueError(f"unsupported period {period!r}")
    trunc_start = F.date_trunc(period, start.cast("timestamp_ntz")).cast("timestamp_ntz")
    trunc_end = F.date_trunc(period, end.cast("timestamp_ntz")).cast("timestamp_ntz")
    return F.timestamp_diff(units[period], trunc_start, trunc_end).cast("long")
