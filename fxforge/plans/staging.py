"""Staging: landed payloads to flat, typed and deduplicated rate rows.

Every function takes and returns DataFrames. The fact path uses
``staged_daily_rates``, which selects one winner per (base, target, day) with
a single partial-then-final aggregation instead of chaining two window dedups.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxforge.sources.payloads import (
    SOURCE_PRIORITY,
    allowed_entries,
    parse_day,
    parse_response,
    parse_wall_clock,
    variant_to_double,
)

# Currencies the warehouse tracks, in the order they are reported.
ALLOWED_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF", "CNY", "INR", "NZD"]

# The time-series feed quotes every rate against this base.
TIMESERIES_BASE = "USD"

RATE_COLUMNS = [
    "base_currency",
    "target_currency",
    "exchange_rate",
    "rate_timestamp",
    "rate_date",
    "source_system",
]


# Payload text whose rates one task sorts: about a quarter of a million.
TEXT_PER_TASK = 16_000_000


def source_priority(source: Column) -> Column:
    """Numeric priority of a source tag; greater wins."""
    expr = F.lit(0)
    for name, rank in SOURCE_PRIORITY.items():
        expr = F.when(source == name, F.lit(rank)).otherwise(expr)
    return expr


def stg_currencies(currencies_raw: DataFrame, allowed: list[str] = ALLOWED_CURRENCIES) -> DataFrame:
    """Allowed currency codes with the name from their newest landed record.

    Codes match exactly (case and spaces matter). The newest record is the one
    with the greatest extracted_at, ties to the greater raw_id; the choice is a
    partial aggregation, so a code repeated in every sync costs one row per task.
    """
    newest = F.max_by(F.col("name"), F.struct("extracted_at", "raw_id"))
    return (
        currencies_raw.where(F.col("short_code").isin(allowed))
        .groupBy(F.col("short_code").alias("currency_code"))
        .agg(newest.alias("currency_name"))
    )


def snapshot_rate_rows(
    latest_raw: DataFrame,
    historical_raw: DataFrame,
    allowed: list[str] = ALLOWED_CURRENCIES,
) -> DataFrame:
    """Flat rows of latest and historical payloads with their landing ids.

    One row per landed row and allowed target present in its rates; verbatim
    copies of a landed row are still present here.

    A payload's header and its rates leave the parsed text through one generated row, so
    every later filter (tracked base, calendar, join keys) applies to generator output and
    cannot be pushed below it: the JSON is parsed exactly once per row, and the quote time
    once per payload.
    """
    parts = []
    for raw, tag in ((historical_raw, "historical"), (latest_raw, "latest")):
        body = F.col("body")
        payload = F.struct(
            F.try_variant_get(body, "$['base']", "string").alias("base_currency"),
            F.try_variant_get(body, "$['date']", "string").alias("date_text"),
            allowed_entries(body, allowed, within=("rates",)).alias("entries"),
        )
        rows = parse_response(raw).select("raw_id", "extracted_at", F.inline(F.array(payload)))
        parts.append(rows.withColumn("source_system", F.lit(tag)))
    header = ["raw_id", "extracted_at", "base_currency", "source_system"]
    payloads = parts[0].unionByName(parts[1])
    dated = payloads.select(*header, parse_wall_clock(F.col("date_text")).alias("rate_timestamp"), "entries")
    return dated.select(*header, "rate_timestamp", F.inline("entries")).select(
        "raw_id",
        "extracted_at",
        "base_currency",
        "target_currency",
        variant_to_double(F.col("value")).alias("exchange_rate"),
        "rate_timestamp",
        F.to_date("rate_timestamp").alias("rate_date"),
        "source_system",
    )


def timeseries_rate_rows(
    timeseries_raw: DataFrame,
    allowed: list[str] = ALLOWED_CURRENCIES,
    base: str = TIMESERIES_BASE,
) -> DataFrame:
    """Flat rows of time-series payloads with their landing ids (copies still present)."""
    days = parse_response(timeseries_raw).select(
        "raw_id",
        "extracted_at",
        F.explode(F.try_variant_get(F.col("body"), "$", "map<string,variant>")).alias(
            "day_key", "day_body"
        ),
    )
    rows = days.select(
        "raw_id",
        "extracted_at",
        "day_key",
        parse_day(F.col("day_key")).alias("rate_date"),
        F.inline(allowed_entries(F.col("day_body"), allowed)),
    )
    return rows.select(
        "raw_id",
        "extracted_at",
        "day_key",
        F.lit(base).alias("base_currency"),
        "target_currency",
        variant_to_double(F.col("value")).alias("exchange_rate"),
        F.col("rate_date").cast("timestamp_ntz").alias("rate_timestamp"),
        "rate_date",
        F.lit("timeseries").alias("source_system"),
    )


def sorting_tasks(*payloads: DataFrame) -> int:
    """How many tasks should share the rates of these payloads when they are sorted by a key."""
    sizes = [rows.select(F.octet_length("response").cast("long").alias("size")) for rows in payloads]
    total = reduce(DataFrame.unionByName, sizes).agg(F.sum("size")).first()[0] or 0
    return math.ceil(total / TEXT_PER_TASK)


def _outgrows_shuffles(rows: DataFrame, tasks: int) -> bool:
    """Whether ``tasks`` are more than the session's shuffles have, whose share would grow with the input."""
    return tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _without_copies(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """One row of each key, where nearly all keys are different.

    Rows are dealt by key first. Looking for copies before the shuffle would find next to
    none, and sort all rows of a scan task in its memory for it.
    """
    dealt = rows.repartition(tasks, *keys) if _outgrows_shuffles(rows, tasks) else rows.repartition(*keys)
    return dealt.dropDuplicates(keys)


def flatten_rate_snapshots(
    latest_raw: DataFrame, historical_raw: DataFrame, allowed: list[str] = ALLOWED_CURRENCIES, tasks: int = 0
) -> DataFrame:
    """One rate row per allowed target of each distinct latest or historical payload.

    The base is not filtered and self quotes stay. Verbatim copies (same
    raw_id) count once; re-landed copies stay, so the result is a bag. ``tasks`` is what
    ``sorting_tasks`` says of large feeds.
    """
    rows = snapshot_rate_rows(latest_raw, historical_raw, allowed)
    return _without_copies(rows, ["raw_id", "target_currency"], tasks).select(*RATE_COLUMNS)


def flatten_timeseries(
    timeseries_raw: DataFrame, allowed: list[str] = ALLOWED_CURRENCIES, tasks: int = 0
) -> DataFrame:
    """One USD-based rate row per distinct payload, day key and allowed target. No dedup across payloads."""
    rows = timeseries_rate_rows(timeseries_raw, allowed)
    return _without_copies(rows, ["raw_id", "day_key", "target_currency"], tasks).select(*RATE_COLUMNS)


def highest_quotes(rates: DataFrame) -> DataFrame:
    """Of quotes that differ in their rate alone, the one with the greatest (NULL lowest).

    No other can win a day. Time-series payloads overlap, so few of their rows are left; the
    rows are hashed, not sorted.
    """
    same = [c for c in RATE_COLUMNS if c != "exchange_rate"]
    return rates.groupBy(*same).agg(F.max("exchange_rate").alias("exchange_rate")).select(*RATE_COLUMNS)


def _top_one(rows: DataFrame, keys: list[str], order: list[Column], tasks: int = 0) -> DataFrame:
    """Greatest row of each key under ``order`` (NULLs lowest), by one aggregation.

    ``max`` over a struct compares field by field, so the winner is found with
    map-side partial aggregation: each task ships at most one candidate per
    key, however hot the key is. That sorts all rows of a task, so rows that need more
    ``tasks`` than a shuffle has are dealt to these by key first.
    """
    if _outgrows_shuffles(rows, tasks):
        rows = rows.repartition(tasks, *keys)
    carried = [c for c in RATE_COLUMNS if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *carried)).alias("_w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried])


def dedup_by_source_priority(snapshot_rates: DataFrame, tasks: int = 0) -> DataFrame:
    """One row per (base, target, timestamp): best source, then greatest rate (NULL last)."""
    keys = ["base_currency", "target_currency", "rate_timestamp"]
    order = [source_priority(F.col("source_system")), F.col("exchange_rate")]
    return _top_one(snapshot_rates, keys, order, tasks).select(*RATE_COLUMNS)


def union_rate_sources(deduped_snapshots: DataFrame, timeseries_rates: DataFrame) -> DataFrame:
    """Bag union of the two staged rate sets."""
    return deduped_snapshots.select(*RATE_COLUMNS).unionByName(timeseries_rates.select(*RATE_COLUMNS))


def latest_rate_per_day(rates: DataFrame, tasks: int = 0) -> DataFrame:
    """One row per (base, target, day): newest timestamp, then source priority, then greatest rate."""
    keys = ["base_currency", "target_currency", "rate_date"]
    order = [F.col("rate_timestamp"), source_priority(F.col("source_system")), F.col("exchange_rate")]
    return _top_one(rates, keys, order, tasks).select(*RATE_COLUMNS)


def all_rate_rows(
    latest_raw: DataFrame,
    historical_raw: DataFrame,
    timeseries_raw: DataFrame,
    allowed: list[str] = ALLOWED_CURRENCIES,
) -> DataFrame:
    """Every flat rate row of the three feeds, copies included, with landing ids."""
    snap = snapshot_rate_rows(latest_raw, historical_raw, allowed).select(
        "raw_id", "extracted_at", *RATE_COLUMNS
    )
    series = timeseries_rate_rows(timeseries_raw, allowed).select("raw_id", "extracted_at", *RATE_COLUMNS)
    return snap.unionByName(series)


def staged_daily_rates(
    latest_raw: DataFrame,
    historical_raw: DataFrame,
    timeseries_raw: DataFrame,
    allowed: list[str] = ALLOWED_CURRENCIES,
    row_filter: Column | None = None,
) -> DataFrame:
    """The daily winners of ``latest_rate_per_day`` computed straight from the flat rows.

    Selecting the newest-then-best row per day is unaffected by first removing
    rows that lose within their timestamp, and by copies of rows, so the two
    dedup steps collapse into one aggregation. ``row_filter`` (on the rate
    columns) is applied before the shuffle; it must only test the group keys.
    """
    rows = all_rate_rows(latest_raw, historical_raw, timeseries_raw, allowed).select(*RATE_COLUMNS)
    if row_filter is not None:
        rows = rows.where(row_filter)
    return latest_rate_per_day(rows)
