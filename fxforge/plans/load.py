"""Incremental fact loads and keyed upserts on partitioned Parquet tables.

The fact is stored partitioned by month, and an upsert rewrites only the months it
touches, as a new version of them (``publish.save_partitions``). A load that is stopped
leaves the fact as it was, and the next load does its work again. One writer at a time.
Rows are grouped by month before each write, so a month is one file; a month of the
fact is bounded by pairs x days, whatever the volume of quotes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions.dates import wall_clock
from fxforge.plans import staging, warehouse
from fxforge.plans.publish import assert_same_schema, read_partitions, read_saved, save_partitions, save_table, stage

PARTITION = warehouse.FACT_PARTITION


def month_of(date_key: Column) -> Column:
    return (date_key / 100).cast("int")


def read_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact with its partition column; None if nothing has been loaded yet."""
    return read_partitions(spark, path, PARTITION)


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """Public columns of a stored fact; no rows if nothing has been loaded yet."""
    stored = read_fact(spark, path)
    if stored is None:
        return spark.createDataFrame([], warehouse.FACT_SCHEMA)
    return stored.select(*warehouse.FACT_COLUMNS)


def high_water_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    """Greatest stored rate_timestamp, or None for an absent or empty table."""
    return stored_fact(spark, path).agg(F.max("rate_timestamp")).first()[0]


def upsert_on_key(spark: SparkSession, path: str, incoming: DataFrame, key: str = "rate_key") -> None:
    """Insert or replace rows by ``key``, rewriting only the touched month partitions."""
    # Written once: the merge reads the rows several times, and they come from raw payloads.
    incoming = stage(incoming.withColumn(PARTITION, month_of(F.col("date_key"))), "incoming")
    stored = read_fact(spark, path)
    assert_same_schema(stored, incoming.schema, ignore=(PARTITION,))
    if incoming.isEmpty():
        return
    if stored is not None:
        touched = incoming.select(PARTITION).distinct()
        existing = stored.join(F.broadcast(touched), PARTITION, "left_semi")  # months of the calendar
        incoming = existing.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    save_partitions(incoming, path, PARTITION)


def replace_days_from(spark: SparkSession, path: str, incoming: DataFrame, first_day_key: int) -> None:
    """Replace every stored row with ``date_key >= first_day_key`` by ``incoming``.

    Earlier months are left untouched; in the month holding the first day,
    the stored rows before it are kept.
    """
    incoming = stage(incoming.withColumn(PARTITION, month_of(F.col("date_key"))), "incoming")
    stored = read_fact(spark, path)
    assert_same_schema(stored, incoming.schema, ignore=(PARTITION,))
    if incoming.isEmpty():
        return
    if stored is not None:
        in_first_month = F.col(PARTITION) == first_day_key // 100
        incoming = stored.where(in_first_month & (F.col("date_key") < first_day_key)).unionByName(incoming)
    save_partitions(incoming, path, PARTITION)


def staged_fact(
    latest: DataFrame,
    historical: DataFrame,
    timeseries: DataFrame,
    pairs: DataFrame,
    loaded_at: dt.datetime,
    from_day: dt.date | None = None,
) -> DataFrame:
    """Fact rows from the given payload rows; ``from_day`` keeps only days on or after it.

    The day filter tests a grouping key of the daily selection, so it runs
    before the shuffle.
    """
    codes = staging.ALLOWED_CURRENCIES
    keep = (
        F.col("base_currency").isin(codes)
        & (F.col("base_currency") != F.col("target_currency"))
        & warehouse.in_calendar(F.col("rate_date"))
    )
    if from_day is not None:
        keep = keep & (F.col("rate_date") >= F.lit(from_day))
    daily = staging.staged_daily_rates(latest, historical, timeseries, codes, row_filter=keep)
    return warehouse.build_fact(daily, pairs, loaded_at)


def _check_stored_schema(spark: SparkSession, path: str, fact: DataFrame) -> None:
    """Fail before reading anything else when the stored fact's schema has drifted."""
    expected = fact.withColumn(PARTITION, month_of(F.col("date_key"))).schema
    assert_same_schema(read_fact(spark, path), expected, ignore=(PARTITION,))


def load_strict(
    spark: SparkSession,
    path: str,
    latest: DataFrame,
    historical: DataFrame,
    timeseries: DataFrame,
    pairs: DataFrame,
    loaded_at: dt.datetime,
) -> None:
    """One incremental run with a strict global high-water mark.

    The first run (absent or empty table) loads everything. Later runs keep
    only rows newer than the stored maximum timestamp and upsert them on
    rate_key. Quotes at or before the mark that were never loaded stay out.
    """
    everything = staged_fact(latest, historical, timeseries, pairs, loaded_at)
    _check_stored_schema(spark, path, everything)
    mark = high_water_mark(spark, path)
    if mark is None:
        upsert_on_key(spark, path, everything)
        return
    fact = staged_fact(latest, historical, timeseries, pairs, loaded_at, from_day=mark.date())
    upsert_on_key(spark, path, fact.where(F.col("rate_timestamp") > wall_clock(mark)))


def load_with_lookback(
    spark: SparkSession,
    path: str,
    latest: DataFrame,
    historical: DataFrame,
    timeseries: DataFrame,
    pairs: DataFrame,
    loaded_at: dt.datetime,
    lookback_days: int,
) -> None:
    """One incremental run that rebuilds the trailing ``lookback_days`` before the mark.

    Days from (date of the mark - lookback) on are recomputed from all
    payload rows and replace what is stored; earlier days stay untouched.
    """
    everything = staged_fact(latest, historical, timeseries, pairs, loaded_at)
    _check_stored_schema(spark, path, everything)
    mark = high_water_mark(spark, path)
    if mark is None:
        upsert_on_key(spark, path, everything)
        return
    first_day = mark.date() - dt.timedelta(days=lookback_days)
    fact = staged_fact(latest, historical, timeseries, pairs, loaded_at, from_day=first_day)
    replace_days_from(spark, path, fact, int(first_day.strftime("%Y%m%d")))


# Audit table -----------------------------------------------------------------------

FRESHNESS_COLUMNS = ["pipeline_name", "last_updated_at", "status", "updated_by", "run_id"]


def fold_freshness(existing: DataFrame, runs: DataFrame) -> DataFrame:
    """Fold completed runs into the audit rows: update matching pipelines, insert new ones.

    The winning run of a pipeline has status exactly 'SUCCESS', a finish
    time, the greatest finish time and then the greatest run_id.
    """
    done = runs.where((F.col("status") == "SUCCESS") & F.col("finished_at").isNotNull())
    best = F.max_by(
        F.struct("finished_at", "updated_by", "run_id"), F.struct("finished_at", "run_id")
    )
    winners = done.groupBy("pipeline_name").agg(best.alias("_w")).select(
        "pipeline_name",
        F.col("_w.finished_at").alias("_at"),
        F.col("_w.updated_by").alias("_by"),
        F.col("_w.run_id").alias("_run"),
    )
    updated = existing.join(winners, "pipeline_name", "left").select(
        "pipeline_name",
        F.when(F.col("_run").isNotNull(), F.col("_at")).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.when(F.col("_run").isNotNull(), F.lit("SUCCESS")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_run").isNotNull(), F.col("_by")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(F.col("_run").isNotNull(), F.col("_run")).otherwise(F.col("run_id")).alias("run_id"),
    )
    inserted = winners.join(existing.select("pipeline_name").distinct(), "pipeline_name", "left_anti").select(
        "pipeline_name",
        F.col("_at").alias("last_updated_at"),
        F.lit("SUCCESS").alias("status"),
        F.col("_by").alias("updated_by"),
        F.col("_run").alias("run_id"),
    )
    return updated.unionByName(inserted)


FRESHNESS_SCHEMA = "pipeline_name string, last_updated_at timestamp_ntz, status string, updated_by string, run_id string"


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Current audit rows; none if the table was never written."""
    stored = read_saved(spark, path)
    return spark.createDataFrame([], FRESHNESS_SCHEMA) if stored is None else stored


def write_audit(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the new content of the audit table."""
    return save_table(rows.select(*FRESHNESS_COLUMNS), path)


def freshness_upsert(spark: SparkSession, path: str, runs: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Create the audit table if absent (from ``seed`` rows when given), then fold ``runs`` into it."""
    if seed is not None and read_saved(spark, path) is None:
        write_audit(seed, path)
    return write_audit(fold_freshness(read_audit(spark, path), runs), path)
