"""Operational reports over the landed feeds, the ingestion logs and the rate warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxforge.functions.urls import url_host
from fxforge.jobs import calendar as cal_jobs
from fxforge.jobs import rates as _rates
from fxforge.jobs.rates import Feeds
from fxforge.operators import calendar as C
from fxforge.plans import marts, staging, warehouse
from fxforge.plans.publish import publish_table, stage
from fxforge.sources import payloads
from fxforge.sources.tables import read_table

# A base currency code: three upper-case letters.
BASE_CODE_PATTERN = r"^[A-Z]{3}\z"


# Payload quarantine -----------------------------------------------------------


def quarantine_reasons(raw: DataFrame, source: str) -> DataFrame:
    """(source, raw_id, reason, sync_id, extracted_at) for each reason a landed row cannot yield rates.

    Copies of a landed row give the same reasons; callers drop repeats.
    """
    parsed = payloads.parse_response(raw)
    body = F.col("body")
    error = F.when(body.isNull(), F.lit("error_response"))
    if source == "timeseries":
        days = F.try_variant_get(body, "$", "map<string,variant>")
        bad_key = F.exists(F.map_keys(days), lambda k: payloads.parse_day(k).isNull())
        reasons = [
            error,
            F.when(body.isNotNull() & bad_key, F.lit("bad_day_key")),
            F.when(body.isNotNull() & (F.size(days) == 0), F.lit("no_rates")),
        ]
    else:
        stamp = payloads.parse_wall_clock(F.try_variant_get(body, "$['date']", "string"))
        base = F.try_variant_get(body, "$['base']", "string")
        rates = F.try_variant_get(body, "$['rates']", "map<string,variant>")
        reasons = [
            error,
            F.when(body.isNotNull() & stamp.isNull(), F.lit("bad_date")),
            F.when(body.isNotNull() & ~F.coalesce(base.rlike(BASE_CODE_PATTERN), F.lit(False)), F.lit("bad_base")),
            F.when(body.isNotNull() & (rates.isNull() | (F.size(rates) == 0)), F.lit("no_rates")),
        ]
    flagged = parsed.select(
        F.lit(source).alias("source"),
        "raw_id",
        F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"),
        "sync_id",
        "extracted_at",
    )
    return flagged


def quarantine_rows(latest: DataFrame, historical: DataFrame, timeseries: DataFrame) -> DataFrame:
    """Quarantined rows of the three feeds, each (source, raw_id, reason) once."""
    rows = (
        quarantine_reasons(latest, "latest")
        .unionByName(quarantine_reasons(historical, "historical"))
        .unionByName(quarantine_reasons(timeseries, "timeseries"))
    )
    return rows.dropDuplicates(["source", "raw_id", "reason"])


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads that cannot yield rates, written to their own table."""
    f = Feeds(spark, tables_dir)
    rows = quarantine_rows(f.latest, f.historical, f.timeseries)
    return publish_table(rows, "quality", "payload_quarantine")


# Site texts -----------------------------------------------------------------------


def repeated_lines(pages: DataFrame) -> DataFrame:
    """Lines that stand on more than half of a host's pages, and on two or more, with their words.

    Takes ``doc_id, host, text``. White space, as Unicode defines it, is cut from both ends of a
    line; pages without a host or without a line do not count.
    """
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.regexp_replace(line, r"(?U)^\s+|\s+$", ""))
    lines = (
        pages.where(F.col("host").isNotNull())
        .select("doc_id", "host", F.explode(F.filter(trimmed, lambda line: line != "")).alias("line"))
        .groupBy("host", "doc_id", "line")
        .agg(F.count("*").alias("times"))
    )
    lines = stage(lines, "lines")
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("n_docs_with_line"), F.sum("times").alias("times")).where("n_docs_with_line > 1")
    sizes = lines.groupBy("host").agg(F.count_distinct("doc_id").alias("n_docs"))
    words = F.regexp_count("line", F.lit(r"(?U)\S+")) * F.col("times")
    return (
        counted.join(sizes, "host")
        .where("2 * n_docs_with_line > n_docs")
        .select("host", "line", "n_docs", "n_docs_with_line", words.cast("long").alias("n_words"))
    )


def source_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the menus and notices that stand on most of its pages, and the words they cost."""
    return repeated_lines(read_table(spark, tables_dir, "site_texts"))


# Late rates ---------------------------------------------------------------------


def prefix_max_before(per_key: DataFrame, order_col: str, value_col: str, bucket: Column) -> DataFrame:
    """For each ``order_col`` value, the greatest ``value_col`` over rows with a strictly smaller order.

    ``per_key`` holds one row per distinct ``order_col``. The running maximum
    runs per bucket (such as a day); bucket maxima, one row per bucket, carry
    the maximum over earlier buckets.
    """
    keyed = per_key.withColumn("_bucket", bucket)
    inside = keyed.withColumn(
        "_before_in_bucket",
        F.max(value_col).over(
            Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    # One row per bucket: the running window over buckets is bounded by the calendar span.
    earlier = per_bucket.select(
        "_bucket",
        F.max("_bucket_max").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_bucket"),
    )
    return inside.join(earlier, "_bucket").select(
        order_col, F.greatest("_before_in_bucket", "_before_bucket").alias("high_water")
    )


def late_rates(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidate rates at or before the high-water mark of everything landed earlier."""
    codes = staging.ALLOWED_CURRENCIES
    keep = (
        F.col("base_currency").isin(codes)
        & (F.col("base_currency") != F.col("target_currency"))
        & warehouse.in_calendar(F.col("rate_date"))
    )
    lookup = pairs.select("base_currency", "target_currency", F.col("pair_code").alias("currency_pair"))
    candidates = rows.where(keep).join(F.broadcast(lookup), ["base_currency", "target_currency"], "inner")
    # feeds both the per-landing maxima and the final join: written once, parsed once
    candidates = stage(
        candidates.select("raw_id", "source_system", "currency_pair", "rate_timestamp", "extracted_at"),
        "late_rate_candidates",
    )
    per_landing = candidates.groupBy("extracted_at").agg(F.max("rate_timestamp").alias("_landed_max"))
    marks = prefix_max_before(per_landing, "extracted_at", "_landed_max", F.to_date("extracted_at"))
    late = candidates.join(marks, "extracted_at").where(F.col("rate_timestamp") <= F.col("high_water"))
    return late.select(
        "raw_id",
        "source_system",
        "currency_pair",
        "rate_timestamp",
        "extracted_at",
        "high_water",
        F.timestamp_diff("HOUR", F.col("rate_timestamp"), F.col("high_water")).cast("long").alias("lag_hours"),
    ).distinct()


def late_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates a strict high-water-mark load would skip because newer quotes landed first."""
    f = Feeds(spark, tables_dir)
    return late_rates(staging.all_rate_rows(f.latest, f.historical, f.timeseries), f.pairs())


# Ingestion health -----------------------------------------------------------------


def sync_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, outcomes and volume landed per connection and day."""
    runs = read_table(spark, tables_dir, "sync_runs").dropDuplicates(["sync_id", "attempt"])
    status = F.col("status")
    ok = status == "succeeded"
    agg = runs.groupBy("connection", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "running").alias("open_attempts"),
        F.coalesce(F.sum(F.when(ok, F.col("records_emitted"))), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes_emitted"))), F.lit(0)).cast("long").alias("bytes"),
    )
    return agg.withColumn("success_ratio", F.col("succeeded") / F.col("attempts"))


def api_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per connection, serving host and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a busy host never needs its calls in one task.
    """
    # host and day are cut before the dedup, so the shuffle carries short keys, not URLs
    calls = (
        read_table(spark, tables_dir, "api_calls")
        .where(F.col("latency_ms").isNotNull())
        .select(
            "call_id", "connection", url_host("url").alias("host"),
            F.to_date("requested_at").alias("day"), "latency_ms",
        )
        .dropDuplicates(["call_id"])
    )
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = calls.groupBy("connection", "host", "day").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return agg.select(
        "connection", "host", "day", "n",
        F.col("_p")[0].cast("long").alias("p50"),
        F.col("_p")[1].cast("long").alias("p95"),
        F.col("_p")[2].cast("long").alias("p99"),
    )


# Warehouse completeness and quote quality ------------------------------------------


def pair_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the possible pairs with a rate, for every calendar day in the fact's span."""
    f = Feeds(spark, tables_dir)
    fact = f.fact()
    # one row per day; it feeds both the span and the join, so it is written once
    per_day = stage(fact.groupBy("date_key").agg(F.count_distinct("pair_key").alias("pairs_present")), "pairs_per_day")
    span = per_day.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    expected = warehouse.dim_currency_pair(f.dim_currency()).agg(F.count(F.lit(1)).alias("pairs_expected"))
    days = warehouse.dim_date(spark).select("full_date", "date_key")
    in_span = days.join(F.broadcast(span), (F.col("date_key") >= F.col("lo")) & (F.col("date_key") <= F.col("hi")))
    # the expected count is a single row, attached on a constant key
    joined = (
        in_span.join(per_day, "date_key", "left")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(expected.withColumn("_k", F.lit(1))), "_k")
    )
    return joined.select(
        F.col("full_date").alias("rate_date"),
        F.col("pairs_expected").cast("long").alias("pairs_expected"),
        F.coalesce("pairs_present", F.lit(0)).cast("long").alias("pairs_present"),
        F.try_divide(F.coalesce("pairs_present", F.lit(0)).cast("double"), F.col("pairs_expected").cast("double")).alias("coverage"),
    )


def approx_distinct_codes_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct quoted codes per landing day of the latest feed (HyperLogLog++)."""
    codes = F.map_keys(F.try_variant_get("body", "$['rates']", "map<string,variant>"))
    # Only the codes travel to where copies are dropped, not the rates.
    rows = payloads.parse_response(Feeds(spark, tables_dir).latest).select(
        "raw_id", F.to_date("extracted_at").alias("day"), codes.alias("codes")
    )
    keys = rows.dropDuplicates(["raw_id"]).select(
        "day", "codes", F.posexplode_outer("codes").alias("pos", "code")
    )
    first_of_payload = F.col("codes").isNotNull() & (F.col("pos").isNull() | (F.col("pos") == 0))
    agg = keys.groupBy("day").agg(
        F.count_if(first_of_payload).alias("n_payloads"),
        F.approx_count_distinct("code", rsd).alias("approx_codes"),
        F.count("code").alias("_n_keys"),
    )
    return agg.where(F.col("_n_keys") > 0).select(
        "day", F.col("n_payloads").cast("long"), F.col("approx_codes").cast("long")
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    kind = _kind(v)
    return ~kind.isin("STRING", "VOID", "BOOLEAN") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")


def _value_counts(values: Column) -> list[Column]:
    """Counts of (all, null, text, zero, negative) over an array of variant values."""
    as_double = lambda v: F.try_variant_get(v, "$", "double")
    return [
        F.size(values),
        F.size(F.filter(values, lambda v: _kind(v) == "VOID")),
        F.size(F.filter(values, lambda v: _kind(v) == "STRING")),
        F.size(F.filter(values, lambda v: _is_number(v) & (as_double(v) == 0))),
        F.size(F.filter(values, lambda v: _is_number(v) & (as_double(v) < 0))),
    ]


def rate_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landing day: rate entries, and those that are null, text, zero or negative.

    Each landed row is counted where it sits (no explode); copies are then
    dropped on tiny per-payload rows before the daily sums.
    """
    f = Feeds(spark, tables_dir)
    names = ["n_values", "n_null", "n_text", "n_zero", "n_negative"]
    parts = []
    for source, raw in (("latest", f.latest), ("historical", f.historical), ("timeseries", f.timeseries)):
        parsed = payloads.parse_response(raw)
        if source == "timeseries":
            days = F.map_values(F.try_variant_get(F.col("body"), "$", "map<string,variant>"))
            values = F.flatten(
                F.transform(days, lambda d: F.coalesce(
                    F.map_values(F.try_variant_get(d, "$", "map<string,variant>")),
                    F.array().cast("array<variant>"),
                ))
            )
        else:
            values = F.map_values(F.try_variant_get(F.col("body"), "$['rates']", "map<string,variant>"))
        counts = _value_counts(F.coalesce(values, F.array().cast("array<variant>")))
        parts.append(parsed.select(
            F.lit(source).alias("source"), "raw_id", F.to_date("extracted_at").alias("day"),
            *[c.alias(n) for c, n in zip(counts, names)],
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).dropDuplicates(["source", "raw_id"])
    agg = rows.groupBy("source", "day").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    return agg.where(F.col("n_values") > 0)


def pair_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cross-rate matrix: one row per day and base, one column per tracked target."""
    f = Feeds(spark, tables_dir)
    daily = marts.mart_daily_rates(f.fact(), f.pairs())
    parts = F.split(F.col("currency_pair"), "/", 2)
    split = daily.select("rate_date", parts[0].alias("base"), parts[1].alias("target"), "avg_rate")
    cells = [F.max(F.when(F.col("target") == c, F.col("avg_rate"))).alias(c.lower()) for c in staging.ALLOWED_CURRENCIES]
    return split.groupBy("rate_date", "base").agg(*cells)


def fiscal_period_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum daily rate of each pair per 4-5-4 fiscal period."""
    f = Feeds(spark, tables_dir)
    daily = marts.mart_daily_rates(f.fact(), f.pairs())
    dimension = cal_jobs.date_dimension(spark, tables_dir)
    calendar = C.calendar_with_fiscal(dimension, C.fiscal_periods(C.fiscal_year_dates(dimension)))
    fiscal = calendar.where(F.col("fiscal_year_number").isNotNull()).select(
        F.col("date_day").alias("rate_date"), "fiscal_year_number", "fiscal_period_number"
    )
    # The calendar has one row per day of its span, so it is broadcast.
    joined = daily.join(F.broadcast(fiscal), "rate_date", "inner")
    return joined.groupBy("currency_pair", "fiscal_year_number", "fiscal_period_number").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("avg_rate").alias("avg_rate"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )



# Reference SQL (DuckDB, tables registered as views under their names) -------------

DAILY_SYNC_HEALTH_SQL = """
WITH runs AS (SELECT DISTINCT * FROM sync_runs)
SELECT connection, CAST(started_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS open_attempts,
       coalesce(sum(records_emitted) FILTER (WHERE status = 'succeeded'), 0)::BIGINT AS records,
       coalesce(sum(bytes_emitted) FILTER (WHERE status = 'succeeded'), 0)::BIGINT AS bytes,
       (count(*) FILTER (WHERE status = 'succeeded'))::DOUBLE / count(*) AS success_ratio
FROM runs GROUP BY 1, 2
"""

_FEEDS_SQL = """
feeds AS (
  SELECT 'latest' AS source, raw_id, sync_id, extracted_at, response FROM fx_latest_raw
  UNION ALL SELECT 'historical', raw_id, sync_id, extracted_at, response FROM fx_historical_raw
  UNION ALL SELECT 'timeseries', raw_id, sync_id, extracted_at, response FROM fx_timeseries_raw),
parsed AS (
  SELECT *, CASE WHEN json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'
                 THEN CAST(response AS JSON) END AS j
  FROM feeds)
"""

QUARANTINED_PAYLOADS_SQL = "WITH " + _FEEDS_SQL + """,
reasons AS (
  SELECT source, raw_id, 'error_response' AS reason, sync_id, extracted_at FROM parsed WHERE j IS NULL
  UNION ALL
  SELECT source, raw_id, 'bad_date', sync_id, extracted_at FROM parsed
  WHERE source <> 'timeseries' AND j IS NOT NULL
    AND (CASE WHEN regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN coalesce(try_strptime(j ->> '$.date', '%Y-%m-%dT%H:%M:%SZ'), try_strptime(j ->> '$.date', '%Y-%m-%d %H:%M:%S'),
                            try_strptime(j ->> '$.date', '%Y-%m-%d')) END) IS NULL
  UNION ALL
  SELECT source, raw_id, 'bad_base', sync_id, extracted_at FROM parsed
  WHERE source <> 'timeseries' AND j IS NOT NULL AND NOT coalesce(regexp_full_match(j ->> '$.base', '[A-Z]{3}'), false)
  UNION ALL
  SELECT source, raw_id, 'no_rates', sync_id, extracted_at FROM parsed
  WHERE source <> 'timeseries' AND j IS NOT NULL
    AND (json_type(j -> '$.rates') IS DISTINCT FROM 'OBJECT' OR len(json_keys(j -> '$.rates')) = 0)
  UNION ALL
  SELECT source, raw_id, 'bad_day_key', sync_id, extracted_at FROM parsed
  WHERE source = 'timeseries' AND j IS NOT NULL
    AND len(list_filter(json_keys(j), lambda k: NOT regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        OR try_strptime(k, '%Y-%m-%d') IS NULL)) > 0
  UNION ALL
  SELECT source, raw_id, 'no_rates', sync_id, extracted_at FROM parsed
  WHERE source = 'timeseries' AND j IS NOT NULL AND len(json_keys(j)) = 0)
SELECT DISTINCT ON (source, raw_id, reason) source, raw_id, reason, sync_id, extracted_at FROM reasons
"""

RATE_VALUE_ANOMALIES_SQL = "WITH " + _FEEDS_SQL + """,
payloads AS (
  SELECT DISTINCT ON (source, raw_id) source, raw_id, CAST(extracted_at AS DATE) AS day, j FROM parsed WHERE j IS NOT NULL),
snap AS (SELECT source, day, j -> '$.rates' AS obj FROM payloads WHERE source <> 'timeseries'),
days AS (SELECT source, day, j -> ('$."' || dk || '"') AS obj FROM payloads, unnest(json_keys(j)) AS t(dk) WHERE source = 'timeseries'),
objs AS (SELECT * FROM snap UNION ALL SELECT * FROM days),
vals AS (
  SELECT source, day, obj -> ('$."' || k || '"') AS v
  FROM objs, unnest(CASE WHEN json_type(obj) = 'OBJECT' THEN json_keys(obj) ELSE [] END) AS t(k))
SELECT source, day, count(*) AS n_values,
       count(*) FILTER (WHERE json_type(v) = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(v) = 'VARCHAR') AS n_text,
       count(*) FILTER (WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(v ->> '$' AS DOUBLE) = 0) AS n_zero,
       count(*) FILTER (WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(v ->> '$' AS DOUBLE) < 0) AS n_negative
FROM vals GROUP BY 1, 2
"""

PAIR_RATE_MATRIX_SQL = _rates._FACT_WITH + """,
split AS (SELECT rate_date, split_part(currency_pair, '/', 1) AS base, split_part(currency_pair, '/', 2) AS target, avg_rate
          FROM mart_daily)
SELECT rate_date, base, """ + ",\n       ".join(
    f"max(CASE WHEN target = '{c}' THEN avg_rate END) AS {c.lower()}" for c in staging.ALLOWED_CURRENCIES
) + """
FROM split GROUP BY 1, 2
"""

PAIR_COVERAGE_SQL = _rates._FACT_WITH + """,
span AS (SELECT min(rate_date) AS lo, max(rate_date) AS hi FROM fact),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS rate_date FROM span),
present AS (SELECT rate_date, count(DISTINCT pair_key) AS n FROM fact GROUP BY 1),
expected AS (SELECT count(*) AS n FROM pairs)
SELECT d.rate_date, e.n AS pairs_expected, coalesce(p.n, 0) AS pairs_present,
       CASE WHEN e.n > 0 THEN coalesce(p.n, 0) / e.n END AS coverage
FROM days d LEFT JOIN present p USING (rate_date), expected e
"""

LATE_RATES_SQL = "WITH " + _rates._SNAPSHOT_ROWS_CTE + "," + _rates._TIMESERIES_ROWS_CTE + """,
cur AS (""" + _rates.CURRENCY_DIMENSION_SQL + """),
cand AS (
  SELECT r.raw_id, r.extracted_at, r.source_system, r.rate_timestamp, b.currency_code || '/' || t.currency_code AS currency_pair
  FROM (SELECT raw_id, extracted_at, base_currency, target_currency, rate_timestamp, source_system FROM snap_rows
        UNION ALL SELECT raw_id, extracted_at, base_currency, target_currency, rate_timestamp, source_system FROM ts_rows) r
  JOIN cur b ON r.base_currency = b.currency_code JOIN cur t ON r.target_currency = t.currency_code
  WHERE r.base_currency <> r.target_currency
    AND CAST(r.rate_timestamp AS DATE) >= DATE '2020-01-01' AND CAST(r.rate_timestamp AS DATE) < DATE '2030-12-31'),
per_landing AS (SELECT extracted_at, max(rate_timestamp) AS m FROM cand GROUP BY 1),
marks AS (SELECT extracted_at, max(m) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
          FROM per_landing)
SELECT DISTINCT c.raw_id, c.source_system, c.currency_pair, c.rate_timestamp, c.extracted_at, m.high_water,
       CAST((epoch_us(m.high_water) - epoch_us(c.rate_timestamp)) // 3600000000 AS BIGINT) AS lag_hours
FROM cand c JOIN marks m USING (extracted_at)
WHERE c.rate_timestamp <= m.high_water
"""

FISCAL_PERIOD_RATES_SQL = _rates._FACT_WITH + "," + cal_jobs._FISCAL_CTE + """
SELECT m.currency_pair, n.fiscal_year_number, n.fiscal_period_number, count(*) AS n_days, avg(m.avg_rate) AS avg_rate,
       min(m.min_rate) AS min_rate, max(m.max_rate) AS max_rate
FROM mart_daily m JOIN numbered n ON m.rate_date = n.date_day
GROUP BY 1, 2, 3
"""


# Pair staleness ---------------------------------------------------------------------


def staleness_by_day(quote_days: DataFrame) -> DataFrame:
    """Per pair and day from its first quote day on: the latest quote day so far and the days since.

    ``quote_days`` holds (currency_pair, rate_date) rows. Every pair goes on to the last
    quote day of all pairs, so one that stopped early grows stale. Each quote day is
    expanded to the days up to the pair's next quote day with ``sequence``, so the output
    grows with pairs x calendar days, never with quote volume.
    """
    days = quote_days.select("currency_pair", "rate_date").distinct()
    nxt = F.lead("rate_date").over(Window.partitionBy("currency_pair").orderBy("rate_date"))
    spans = days.withColumn("_next", nxt)
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), days.agg(F.max("rate_date")).scalar())
    expanded = spans.select(
        "currency_pair",
        F.col("rate_date").alias("last_quote_date"),
        F.explode(F.sequence(F.col("rate_date"), last_day)).alias("day"),
    )
    return expanded.select(
        "currency_pair", "day", "last_quote_date",
        F.datediff("day", "last_quote_date").cast("int").alias("days_stale"),
    )


def pair_staleness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each tracked pair's latest quote, up to the newest quote of any pair."""
    f = Feeds(spark, tables_dir)
    quote_days = marts.fact_with_pair(f.fact(), f.pairs()).where(F.col("exchange_rate").isNotNull())
    return staleness_by_day(quote_days)


PAIR_STALENESS_SQL = _rates._FACT_WITH + """,
q AS (SELECT DISTINCT pair_code AS currency_pair, rate_date FROM fact WHERE exchange_rate IS NOT NULL),
span AS (SELECT currency_pair, min(rate_date) AS lo, (SELECT max(rate_date) FROM q) AS hi FROM q GROUP BY 1),
grid AS (SELECT currency_pair, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT g.currency_pair, g.day, max(q.rate_date) AS last_quote_date,
       CAST(date_diff('day', max(q.rate_date), g.day) AS INTEGER) AS days_stale
FROM grid g JOIN q ON q.currency_pair = g.currency_pair AND q.rate_date <= g.day
GROUP BY 1, 2
"""
