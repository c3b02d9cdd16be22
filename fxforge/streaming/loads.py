"""Structured Streaming jobs over landed files.

Each job reads landing folders as file streams with a fixed schema and hands
every micro-batch to ``foreachBatch``, which merges it into a stored table
with an idempotent keyed merge. The stream checkpoint records which files
were processed; a batch replayed after a failure merges to the same result,
so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxforge.jobs.reports import quarantine_rows
from fxforge.plans import staging, warehouse
from fxforge.plans.load import PARTITION, month_of, read_fact
from fxforge.plans.publish import save_partitions, stage, table_exists
from fxforge.sources.payloads import RAW_PAYLOAD_SCHEMA

SYNC_RUNS_SCHEMA = (
    "sync_id bigint, connection string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
    "records_emitted bigint, bytes_emitted bigint, attempt int, error_message string"
)

FEEDS = ("latest", "historical", "timeseries")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_landing(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _payload_stream(spark: SparkSession, landing: dict[str, str], max_files: int | None) -> DataFrame:
    """The three payload feeds as one stream, tagged with their feed name."""
    streams = [
        read_landing(spark, landing[feed], RAW_PAYLOAD_SCHEMA, max_files).withColumn("_feed", F.lit(feed))
        for feed in FEEDS
    ]
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


def _run(query_builder, trigger: dict, checkpoint: str, batch_fn) -> StreamingQuery:
    writer = query_builder.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    return writer.trigger(**trigger).start()


# Fact ------------------------------------------------------------------------------


def merge_fact_batch(
    spark: SparkSession, fact_path: str, batch: DataFrame, pairs: DataFrame, loaded_at: dt.datetime
) -> None:
    """Merge one batch of landed payload rows into the stored fact.

    Per (pair, day) the stored row and the batch's candidates compete under
    the daily order (newest timestamp, then source priority, then greatest
    rate); on a full tie the stored row stays. Only touched months are rewritten.
    """
    feeds = {feed: batch.where(F.col("_feed") == feed).drop("_feed") for feed in FEEDS}
    codes = staging.ALLOWED_CURRENCIES
    keep = (
        F.col("base_currency").isin(codes)
        & (F.col("base_currency") != F.col("target_currency"))
        & warehouse.in_calendar(F.col("rate_date"))
    )
    daily = staging.staged_daily_rates(feeds["latest"], feeds["historical"], feeds["timeseries"], codes, keep)
    incoming = warehouse.build_fact(daily, pairs, loaded_at).withColumn("_stored", F.lit(0))
    # Written once: the merge reads the winners several times.
    incoming = stage(incoming.withColumn(PARTITION, month_of(F.col("date_key"))), "incoming")
    if incoming.isEmpty():
        return
    candidates = incoming
    stored = read_fact(spark, fact_path)
    if stored is not None:
        touched = F.broadcast(incoming.select(PARTITION).distinct())  # months of the calendar
        candidates = stored.join(touched, PARTITION, "left_semi").withColumn("_stored", F.lit(1)).unionByName(incoming)
    priority = staging.source_priority(F.col("source_system"))
    order = F.struct(F.col("rate_timestamp"), priority, F.col("exchange_rate"), F.col("_stored"))
    columns = warehouse.FACT_COLUMNS + [PARTITION]
    best = candidates.groupBy("pair_key", "date_key").agg(
        F.max_by(F.struct(*columns), order).alias("_w")
    )
    save_partitions(best.select(*[F.col(f"_w.{c}").alias(c) for c in columns]), fact_path, PARTITION)


def stream_fact_load(
    spark: SparkSession,
    landing: dict[str, str],
    fact_path: str,
    checkpoint: str,
    pairs: DataFrame,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], dt.datetime] = _utc_now,
) -> StreamingQuery:
    """Keep the fact up to date as payload files land in ``landing`` (feed -> folder).

    ``trigger`` defaults to ``availableNow``: process everything landed, then
    stop. For a standing job pass ``{"processingTime": "1 minute"}``.
    """
    stored_pairs = pairs.select("base_currency", "target_currency", "pair_key", "base_currency_key", "target_currency_key")

    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        if not batch.isEmpty():
            merge_fact_batch(spark, fact_path, batch, stored_pairs, clock())

    stream = _payload_stream(spark, landing, max_files_per_trigger)
    return _run(stream, trigger or {"availableNow": True}, checkpoint, batch_fn)


# Quarantine ------------------------------------------------------------------------


QUARANTINE_KEY = ["source", "raw_id", "reason"]
QUARANTINE_SCHEMA = "source string, raw_id string, reason string, sync_id bigint, extracted_at timestamp_ntz"


def append_quarantine_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append the batch's quarantined rows that the table does not hold yet.

    Rows are compared with those of the same landing days only, so a batch costs the same
    however long the table's history is.
    """
    feeds = {feed: batch.where(F.col("_feed") == feed).drop("_feed") for feed in FEEDS}
    rows = quarantine_rows(feeds["latest"], feeds["historical"], feeds["timeseries"])
    rows = stage(rows.withColumn("landed_on", F.to_date("extracted_at")), "quarantined")
    new = rows
    if table_exists(spark, path):
        days = F.broadcast(rows.select("landed_on").distinct())
        held = spark.read.parquet(path).join(days, "landed_on", "left_semi")
        new = rows.join(held.select(*QUARANTINE_KEY), QUARANTINE_KEY, "left_anti")
    new.write.mode("append").partitionBy("landed_on").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows, each once: a copy that landed on another day is dropped here."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(path).drop("landed_on").dropDuplicates(QUARANTINE_KEY)


def stream_payload_quarantine(
    spark: SparkSession,
    landing: dict[str, str],
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Set aside landed payloads that cannot yield rates, as their files arrive."""

    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        append_quarantine_batch(spark, quarantine_path, batch)

    stream = _payload_stream(spark, landing, max_files_per_trigger)
    return _run(stream, trigger or {"availableNow": True}, checkpoint, batch_fn)


# Silent feeds ----------------------------------------------------------------------

SILENCE = "24 hours"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def feed_silences(landings: DataFrame, silence: str = SILENCE, max_delay: str = "0 seconds") -> DataFrame:
    """Ends of activity of each feed: ``feed, silent_since, alert_at``, from a stream of ``feed, extracted_at``.

    Landings of a feed at most ``silence`` apart form a session. A session ends, and its row
    appears, once any feed has landed something later than that after it; the feed itself need
    not resume. Landings that come more than ``max_delay`` behind the newest one are left out.
    """
    at = F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, extracted_at)"))
    # A session's gap is exclusive, the silence is not.
    session = F.session_window("at", f"{silence} 1 microsecond")
    last = F.max("extracted_at")
    return (
        landings.select("feed", "extracted_at", at.alias("at"))
        .withWatermark("at", max_delay)
        .groupBy("feed", session)
        .agg(last.alias("silent_since"), (last + F.expr(f"INTERVAL {silence}")).alias("alert_at"))
        .select("feed", "silent_since", "alert_at")
    )


def stream_feed_silence_alerts(
    spark: SparkSession,
    landing: dict[str, str],
    alerts_path: str,
    checkpoint: str,
    max_delay: str = "0 seconds",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one alert per silence of a payload feed while files land in ``landing`` (feed -> folder).

    Sessions are kept in the stream's state, and the file sink records which alerts each batch
    wrote: a restart neither loses nor repeats any. Set ``max_delay`` to how far the feeds' files
    may be apart when a backlog is read.
    """
    landings = _payload_stream(spark, landing, max_files_per_trigger).select(F.col("_feed").alias("feed"), "extracted_at")
    alerts = feed_silences(landings, max_delay=max_delay).writeStream.format("parquet").outputMode("append")
    return alerts.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(alerts_path)


# Sync completions ------------------------------------------------------------------

TRIGGER_SCHEMA = "sync_id bigint, completed_at timestamp_ntz, run_key string"


def completed_syncs(runs: DataFrame, connection: str) -> DataFrame:
    """One run request per sync of ``connection`` with a succeeded attempt."""
    done = runs.where((F.col("connection") == connection) & (F.col("status") == "succeeded"))
    return done.groupBy("sync_id").agg(F.max("ended_at").alias("completed_at")).select(
        "sync_id", "completed_at", F.concat(F.lit("sync-"), F.col("sync_id").cast("string")).alias("run_key")
    )


def append_trigger_batch(spark: SparkSession, path: str, batch: DataFrame, connection: str) -> None:
    """Append requests for the batch's newly completed syncs.

    A sync that is already requested gets another row only if the batch brings a later
    completion time for it. Requests are stored by day of completion, so a batch reads those
    of its own days and later ones, however long the table's history is.
    """
    fresh = completed_syncs(batch, connection).withColumn("completed_on", F.to_date("completed_at"))
    fresh = stage(fresh, "completed")
    new = fresh
    if table_exists(spark, path):
        since = fresh.agg(F.min("completed_on")).first()[0]
        held = spark.read.parquet(path).where(F.col("completed_on").isNull() | (F.col("completed_on") >= F.lit(since)))
        known = held.select("sync_id", F.col("completed_at").alias("_known"))
        as_late = F.coalesce(F.col("_known") >= F.col("completed_at"), F.col("completed_at").isNull())
        new = fresh.join(known, (fresh["sync_id"] == known["sync_id"]) & as_late, "left_anti")
    new.write.mode("append").partitionBy("completed_on").parquet(path)


def sync_completion_triggers(
    spark: SparkSession,
    landing: str,
    requests_path: str,
    checkpoint: str,
    connection: str = "rates_latest",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Request one downstream run per newly completed sync of ``connection``.

    The default ``availableNow`` trigger handles everything landed and stops;
    a standing job polls with ``{"processingTime": "1 minute"}``.
    """

    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        append_trigger_batch(spark, requests_path, batch, connection)

    stream = read_landing(spark, landing, SYNC_RUNS_SCHEMA, max_files_per_trigger)
    return _run(stream, trigger or {"availableNow": True}, checkpoint, batch_fn)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """One request per completed sync, with its latest completion time."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], TRIGGER_SCHEMA)
    return spark.read.parquet(path).groupBy("sync_id").agg(
        F.max("completed_at").alias("completed_at"), F.first("run_key").alias("run_key")
    )


# Reference SQL (DuckDB) for the final state of the run-request table.
SYNC_RUN_REQUESTS_SQL = """
SELECT sync_id, max(ended_at) AS completed_at, 'sync-' || CAST(sync_id AS VARCHAR) AS run_key
FROM sync_runs WHERE connection = 'rates_latest' AND status = 'succeeded' GROUP BY sync_id
"""
