import datetime as dt

from pyspark.sql import functions as F

from fxforge.jobs.rates import Feeds
from fxforge.plans import load, staging
from fxforge.plans.publish import save_partitions
from fxforge.sources.payloads import RAW_PAYLOAD_SCHEMA
from fxforge.streaming import loads as S
from tests.conftest import rows_of
from tests.landed import T0, currency, payload, write_tables

FACT_VALUES = ["pair_key", "date_key", "exchange_rate", "rate_timestamp", "source_system"]

EARLY = dt.datetime(2024, 3, 1, 6, 0)
LATE = dt.datetime(2024, 3, 3, 6, 0)


def story(spark, folder):
    """Made-up feeds: a late quote for 03-01 lands after a newer one for 03-02."""
    currencies = [currency("c1", "USD", "Dollar", T0), currency("c2", "EUR", "Euro", T0)]
    latest = [
        payload("l1", {"base": "USD", "date": "2024-03-01T05:00:00Z", "rates": {"EUR": 0.5}}, EARLY),
        payload("l2", {"base": "USD", "date": "2024-03-02T05:00:00Z", "rates": {"EUR": 0.6}}, EARLY),
        payload("l3", {"base": "USD", "date": "2024-03-01T09:00:00Z", "rates": {"EUR": 0.55}}, LATE),
        payload("l4", {"base": "EUR", "date": "2024-03-02T10:00:00Z", "rates": {"USD": 1.6}}, LATE),
        payload("l4", {"base": "EUR", "date": "2024-03-02T10:00:00Z", "rates": {"USD": 1.6}}, LATE),
    ]
    historical = [payload("h1", {"base": "USD", "date": "2024-03-02", "rates": {"EUR": 0.7}}, LATE)]
    timeseries = [payload("t1", {"2024-03-02": {"EUR": 0.65}, "2024-03-03": {"EUR": None}}, LATE)]
    return write_tables(spark, folder, latest, historical, timeseries, currencies)


def full_fact(spark, folder):
    return Feeds(spark, folder).fact(dt.datetime(2024, 3, 4)).select(*FACT_VALUES)


def test_strict_high_water_mark_skips_late_quotes(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    f = Feeds(spark, folder)
    path = f"{scratch}/fact"
    early = [t.where(F.col("extracted_at") < F.lit(LATE)) for t in (f.latest, f.historical, f.timeseries)]
    load.load_strict(spark, path, *early, f.pairs(), dt.datetime(2024, 3, 1, 7))
    load.load_strict(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), dt.datetime(2024, 3, 3, 7))
    stored = load.stored_fact(spark, path)
    got = {(r.date_key, r.exchange_rate) for r in stored.collect()}
    # 03-01 09:00 (0.55) is at or before the mark 03-02 05:00 and is skipped; EUR/USD 03-02 10:00 is newer.
    assert got == {(20240301, 0.5), (20240302, 0.6), (20240302, 1.6), (20240303, None)}
    before = rows_of(stored.drop("loaded_at"))
    load.load_strict(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), dt.datetime(2024, 3, 5))
    assert rows_of(load.stored_fact(spark, path).drop("loaded_at")) == before


def test_lookback_load_matches_full_build_for_recent_days(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    f = Feeds(spark, folder)
    path = f"{scratch}/fact"
    early = [t.where(F.col("extracted_at") < F.lit(LATE)) for t in (f.latest, f.historical, f.timeseries)]
    load.load_strict(spark, path, *early, f.pairs(), dt.datetime(2024, 3, 1, 7))
    load.load_with_lookback(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), dt.datetime(2024, 3, 3, 7), 1)
    stored = load.stored_fact(spark, path).select(*FACT_VALUES)
    assert rows_of(stored) == rows_of(full_fact(spark, folder))


def test_stream_fact_load_equals_batch_build_across_restarts(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    landing = {}
    for feed, table in (("latest", "fx_latest_raw"), ("historical", "fx_historical_raw"), ("timeseries", "fx_timeseries_raw")):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        landing[feed] = f"{scratch}/landing/{table}"
        # one file per landed row, so micro-batches split the feed
        rows.repartition(rows.count() or 1, "raw_id").write.parquet(landing[feed])
    pairs = Feeds(spark, folder).pairs()
    fact_path = f"{scratch}/stream_fact"
    for _ in range(2):
        q = S.stream_fact_load(spark, landing, fact_path, f"{scratch}/ckpt", pairs, max_files_per_trigger=1)
        q.awaitTermination()
    streamed = load.stored_fact(spark, fact_path).select(*FACT_VALUES)
    assert rows_of(streamed) == rows_of(full_fact(spark, folder))


def test_replayed_batch_changes_nothing(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    pairs = Feeds(spark, folder).pairs()
    batch = spark.read.parquet(f"{folder}/fx_latest_raw.parquet").withColumn("_feed", F.lit("latest"))
    empty = spark.createDataFrame([], RAW_PAYLOAD_SCHEMA)
    batch = batch.unionByName(empty.withColumn("_feed", F.lit("historical")))
    path = f"{scratch}/fact"
    S.merge_fact_batch(spark, path, batch, pairs, dt.datetime(2024, 3, 4))
    first = rows_of(load.stored_fact(spark, path))
    S.merge_fact_batch(spark, path, batch, pairs, dt.datetime(2024, 3, 5))
    assert rows_of(load.stored_fact(spark, path)) == first


def test_quarantine_and_trigger_streams_are_idempotent(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    landing = {}
    for feed, table in (("latest", "fx_latest_raw"), ("historical", "fx_historical_raw"), ("timeseries", "fx_timeseries_raw")):
        landing[feed] = f"{scratch}/landing/{table}"
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(landing[feed])
    bad = spark.createDataFrame([payload("x1", None, LATE), payload("x1", None, LATE)], RAW_PAYLOAD_SCHEMA)
    bad.write.mode("append").parquet(landing["latest"])
    qpath = f"{scratch}/quarantine"
    for _ in range(2):
        S.stream_payload_quarantine(spark, landing, qpath, f"{scratch}/qckpt", max_files_per_trigger=1).awaitTermination()
    assert rows_of(spark.read.parquet(qpath).select("source", "raw_id", "reason")) == [("latest", "x1", "error_response")]

    runs = spark.createDataFrame(
        [
            (7, "rates_latest", LATE, None, "failed", 0, 0, 1, "boom"),
            (7, "rates_latest", LATE, LATE + dt.timedelta(minutes=5), "succeeded", 10, 99, 2, None),
            (7, "rates_latest", LATE, LATE + dt.timedelta(minutes=5), "succeeded", 10, 99, 2, None),
            (8, "rates_latest", LATE, None, "running", None, None, 1, None),
            (9, "currencies", LATE, LATE, "succeeded", 1, 1, 1, None),
        ],
        S.SYNC_RUNS_SCHEMA,
    )
    runs.repartition(3).write.parquet(f"{scratch}/landing/sync_runs")
    rpath = f"{scratch}/requests"
    for _ in range(2):
        S.sync_completion_triggers(spark, f"{scratch}/landing/sync_runs", rpath, f"{scratch}/sckpt",
                                   max_files_per_trigger=1).awaitTermination()
    assert rows_of(S.read_requests(spark, rpath)) == [(7, LATE + dt.timedelta(minutes=5), "sync-7")]


def test_freshness_fold(spark, scratch):
    existing = spark.createDataFrame(
        [("daily", T0, "SUCCESS", "old", "r0"), ("daily", None, None, None, None), ("hourly ", T0, "FAILURE", "x", "r1")],
        load.FRESHNESS_SCHEMA,
    )
    runs = spark.createDataFrame(
        [
            ("r5", "daily", "job", "schedule", T0, LATE, "SUCCESS", "bot", None),
            ("r6", "daily", "job", "schedule", T0, LATE, "SUCCESS", "bot2", None),
            ("r7", "daily", "job", "schedule", T0, None, "SUCCESS", "bot3", None),
            ("r8", "weekly", "job", "manual", T0, EARLY, "success", "me", None),
            ("r9", "monthly", "job", "manual", T0, EARLY, "SUCCESS", "me", None),
        ],
        "run_id string, pipeline_name string, job_name string, trigger_kind string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, status string, updated_by string, upstream_sync_id bigint",
    )
    path = f"{scratch}/audit"
    out = load.freshness_upsert(spark, path, runs, seed=existing)
    assert rows_of(out) == [
        ("daily", LATE, "SUCCESS", "bot2", "r6"),
        ("daily", LATE, "SUCCESS", "bot2", "r6"),
        ("hourly ", T0, "FAILURE", "x", "r1"),
        ("monthly", EARLY, "SUCCESS", "me", "r9"),
    ]
    again = load.freshness_upsert(spark, path, runs)
    assert rows_of(again) == rows_of(out)


def test_direct_daily_selection_matches_chained_dedup_on_given_tables(spark, data_dir):
    f = Feeds(spark, f"{data_dir}/sf0.001")
    chained = staging.latest_rate_per_day(
        staging.union_rate_sources(
            staging.dedup_by_source_priority(staging.flatten_rate_snapshots(f.latest, f.historical)),
            staging.flatten_timeseries(f.timeseries),
        )
    )
    direct = staging.staged_daily_rates(f.latest, f.historical, f.timeseries)
    assert rows_of(chained) == rows_of(direct)


def test_load_fails_on_schema_drift(spark, scratch):
    import pytest
    from fxforge.plans.publish import SchemaDriftError

    folder = story(spark, f"{scratch}/tables")
    f = Feeds(spark, folder)
    path = f"{scratch}/fact"
    drifted = spark.createDataFrame([(1, 20240301)], "rate_key int, date_key int")
    save_partitions(drifted.withColumn(load.PARTITION, F.lit(202403)), path, load.PARTITION)
    with pytest.raises(SchemaDriftError):
        load.load_strict(spark, path, f.latest, f.historical, f.timeseries, f.pairs(), dt.datetime(2024, 3, 4))


def test_stream_fact_load_with_files_arriving_in_two_waves(spark, scratch):
    folder = story(spark, f"{scratch}/tables")
    landing = {}
    for feed, table in (("latest", "fx_latest_raw"), ("historical", "fx_historical_raw"), ("timeseries", "fx_timeseries_raw")):
        landing[feed] = f"{scratch}/landing/{table}"
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows.where(F.col("extracted_at") < F.lit(LATE)).write.mode("append").parquet(landing[feed])
    pairs = Feeds(spark, folder).pairs()
    fact_path = f"{scratch}/stream_fact"
    S.stream_fact_load(spark, landing, fact_path, f"{scratch}/ckpt", pairs).awaitTermination()
    first = {(r.date_key, r.exchange_rate) for r in load.stored_fact(spark, fact_path).collect()}
    assert first == {(20240301, 0.5), (20240302, 0.6)}
    for feed, table in (("latest", "fx_latest_raw"), ("historical", "fx_historical_raw"), ("timeseries", "fx_timeseries_raw")):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows.where(F.col("extracted_at") >= F.lit(LATE)).write.mode("append").parquet(landing[feed])
    S.stream_fact_load(spark, landing, fact_path, f"{scratch}/ckpt", pairs).awaitTermination()
    streamed = load.stored_fact(spark, fact_path).select(*FACT_VALUES)
    assert rows_of(streamed) == rows_of(full_fact(spark, folder))
