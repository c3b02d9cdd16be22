"""Operational incidents from the ingestion logs: outages, overlaps and slow periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxforge.operators.sequence import neighbour_in_order
from fxforge.plans.publish import read_partitions, save_partitions, stage
from fxforge.session import new_run_dir
from fxforge.sources.tables import read_table

SECOND = 1_000_000  # microseconds
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {time})")


# Runs that overlap syncs ----------------------------------------------------------------

OVERLAP_BIN = 3600 * SECOND


def _spans(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``_lo`` and ``_hi``; equal if the end is missing or not after the start."""
    rows = rows.withColumn("_lo", _micros(start))
    return rows.withColumn("_hi", F.greatest(F.coalesce(_micros(end), F.col("_lo")), F.col("_lo")))


def overlapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows whose time spans ``[_lo, _hi)`` share a moment, with the shared ``_seconds``.

    A span without length is the moment of its start. Spans are laid out over hourly bins and
    meet there; a pair counts in the bin in which the later one starts, and so once.
    """
    binned = [
        rows.withColumnsRenamed({"_lo": f"_lo{side}", "_hi": f"_hi{side}"}).withColumn(
            "_bin", F.explode(F.sequence(F.floor(F.col(f"_lo{side}") / OVERLAP_BIN), F.floor(F.col(f"_hi{side}") / OVERLAP_BIN)))
        )
        for side, rows in enumerate((left, right))
    ]
    start, end = F.greatest("_lo0", "_lo1"), F.least("_hi0", "_hi1")
    holds = [(start < F.col(f"_hi{side}")) | (start == F.col(f"_lo{side}")) for side in (0, 1)]
    pairs = binned[0].join(binned[1], "_bin").where((F.col("_bin") == F.floor(start / OVERLAP_BIN)) & holds[0] & holds[1])
    return pairs.withColumn("_seconds", F.greatest(end - start, F.lit(0)) / SECOND).drop("_bin", "_lo0", "_hi0", "_lo1", "_hi1")


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline runs that worked while a sync attempt was writing, with the seconds they shared."""
    runs = read_table(spark, tables_dir, "pipeline_runs").dropDuplicates(["run_id"])
    syncs = read_table(spark, tables_dir, "sync_runs").dropDuplicates(["sync_id", "attempt"])
    pairs = overlapping(
        _spans(runs, "started_at", "finished_at").select("run_id", "pipeline_name", "_lo", "_hi"),
        _spans(syncs, "started_at", "ended_at").select("sync_id", "attempt", "connection", "_lo", "_hi"),
    )
    return pairs.select("run_id", "pipeline_name", "sync_id", "attempt", "connection", F.col("_seconds").alias("overlap_seconds"))


# Outages ----------------------------------------------------------------------------------

OUTAGE_GAP = "INTERVAL 10 MINUTES"


def outages(calls: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Failed calls (``call_id, connection, at, failed``) less than ``gap`` apart, as one row.

    Connections are few and huge, so their calls are ordered day by day; the start of the
    outage that is open at the end of a day is handed on to the next ones.
    """
    day = F.to_date("at")
    failures = neighbour_in_order(calls.where("failed"), ["connection"], "at", "call_id", bucket=day)
    opens = F.col("_is_first") | (F.col("at") >= F.col("_prev") + F.expr(gap))
    started = failures.select("connection", "at", "failed", F.when(opens, F.col("at")).alias("opened"))
    quiet = calls.where(~F.col("failed")).select("connection", "at", "failed", F.lit(None).cast("timestamp_ntz").alias("opened"))
    marked = started.unionByName(quiet).withColumn("day", day)
    earlier = Window.partitionBy("connection").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = marked.groupBy("connection", "day").agg(F.max("opened").alias("last"))
    handed_on = handed_on.select("connection", "day", F.max("last").over(earlier).alias("before"))
    # Calls of one moment count alike, whatever their order in the log.
    so_far = Window.partitionBy("connection", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    placed = (
        marked.withColumn("opened", F.max("opened").over(so_far))
        .join(handed_on, ["connection", "day"])
        .select("connection", "at", "failed", F.coalesce("opened", "before").alias("started_at"))
        .where(F.col("started_at").isNotNull())
    )
    placed = stage(placed, "calls_since_outage")
    found = placed.where("failed").groupBy("connection", "started_at").agg(F.max("at").alias("ended_at"), F.count("*").alias("n_failed"))
    inside = placed.join(found, ["connection", "started_at"]).where(F.col("at") <= F.col("ended_at"))
    return inside.groupBy("connection", "started_at", "ended_at", "n_failed").agg(F.count("*").alias("n_calls"))


def outage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of each connection with start, end and size."""
    calls = read_table(spark, tables_dir, "api_calls").select("call_id", "connection", "requested_at", "http_status")
    calls = calls.dropDuplicates(["call_id"]).select(
        "call_id", "connection", F.col("requested_at").alias("at"), (F.col("http_status") >= 400).alias("failed")
    )
    return outages(stage(calls, "calls"))


# Latency summaries ---------------------------------------------------------------------------

# Size of a sketch, for which ranks are off by about 0.3 %.
SKETCH_SIZE = 1000
SUMMARY_MONTH = "month"


def update_latency_summaries(path: str, calls: DataFrame) -> None:
    """Summarise ``call_id, connection, requested_at, latency_ms`` per connection and day.

    A day's summary is replaced if calls of that day are given, so give whole days. Summaries
    of other days stay as they are.
    """
    day = F.to_date("requested_at")
    fresh = (
        calls.where(F.col("latency_ms").isNotNull())
        .dropDuplicates(["call_id"])
        .groupBy("connection", day.alias("day"))
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("latencies"))
        .withColumn(SUMMARY_MONTH, (F.year("day") * 100 + F.month("day")).cast("int"))
    )
    fresh = stage(fresh, "latency_summaries")
    stored = read_partitions(fresh.sparkSession, path, SUMMARY_MONTH)
    if stored is not None:
        same_months = stored.join(fresh.select(SUMMARY_MONTH).distinct(), SUMMARY_MONTH, "left_semi")
        fresh = fresh.unionByName(same_months.join(fresh.select("day").distinct(), "day", "left_anti"))
    save_partitions(fresh, path, SUMMARY_MONTH)


def latency_quantiles(summaries: DataFrame, *period: Column | str, marks: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """``n`` and approximate latency percentiles of any groups of daily summaries.

    Sketches of a day merge into one of any period without a loss of accuracy.
    """
    merged = summaries.groupBy(*period).agg(
        F.sum("n").alias("n"), F.min("day").alias("_first"), F.kll_merge_agg_bigint("latencies").alias("_all")
    )
    found = [F.kll_sketch_get_quantile_bigint("_all", F.lit(q)).alias(f"p{round(100 * q)}") for q in marks]
    return merged.select("*", *found).drop("_all")


def latency_quantiles_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles per connection for each month, each year and all days, from daily summaries."""
    path = f"{new_run_dir(spark, 'latency')}/latency_summaries"
    update_latency_summaries(path, read_table(spark, tables_dir, "api_calls"))
    summaries = read_partitions(spark, path, SUMMARY_MONTH)
    if summaries is None:
        return spark.createDataFrame([], "connection string, period string, first_day date, n long, p50 long, p95 long, p99 long")
    starts = F.array(
        *[
            F.struct(F.lit(period).alias("period"), start.cast("date").alias("start"))
            for period, start in (("month", F.trunc("day", "month")), ("year", F.trunc("day", "year")), ("all", F.lit(None)))
        ]
    )
    rows = summaries.withColumn("of", F.explode(starts)).select("*", "of.*")
    found = latency_quantiles(rows, "connection", "period", "start")
    return found.select("connection", "period", F.coalesce("start", "_first").alias("first_day"), "n", "p50", "p95", "p99")


# Attempts in a given order ------------------------------------------------------------------

_BROKE_OFF = "status = 'failed' AND (error_message ILIKE '%terminated%' OR error_message ILIKE '%time%out%')"
# Conditions that attempts of a sync meet in turn.
RETRIES = {
    "recovered at once": ["status = 'failed'", "status = 'succeeded'"],
    "recovered after two failures": ["status = 'failed'", "status = 'failed'", "status = 'succeeded'"],
    "broke off twice": [_BROKE_OFF, _BROKE_OFF],
    "cancelled after a failure": ["status = 'failed'", "status = 'cancelled'"],
    "ran again after success": ["status = 'succeeded'", "TRUE"],
}


def consecutive_steps(rows: DataFrame, keys: list[str], place: str, patterns: dict[str, list[str]]) -> DataFrame:
    """``keys, pattern, first`` wherever rows at consecutive places meet a pattern's conditions in turn.

    A row that could be step ``i`` votes for a match that began ``i`` places earlier, and a
    match needs the votes of all its steps. So no group is sorted or held in one task. Matches
    may overlap. Places are whole numbers, each at most once per key; rows without a place
    take no part, and a condition that is NULL isn't met.
    """
    votes = [
        F.when(F.expr(step), F.struct(F.lit(name).alias("pattern"), (F.col(place) - i).alias("first"), F.lit(len(steps)).alias("steps")))
        for name, steps in patterns.items()
        for i, step in enumerate(steps)
    ]
    cast = rows.where(F.col(place).isNotNull()).select(*keys, F.explode(F.array_compact(F.array(*votes))).alias("_vote"))
    complete = cast.groupBy(*keys, "_vote").agg(F.count("*").alias("_votes")).where("_votes = _vote.steps")
    return complete.select(*keys, "_vote.pattern", "_vote.first")


def retry_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syncs whose attempts follow one of the orders in ``RETRIES``, with the attempt that begins it."""
    attempts = read_table(spark, tables_dir, "sync_runs").dropDuplicates(["sync_id", "attempt"])
    found = consecutive_steps(attempts, ["sync_id"], "attempt", RETRIES).withColumnRenamed("first", "attempt")
    return found.join(attempts, ["sync_id", "attempt"]).select(
        "pattern", "connection", "sync_id", F.col("attempt").alias("first_attempt"), "started_at"
    )


# Frequent errors ----------------------------------------------------------------------------

# Different errors that a summary can follow, and errors reported per connection.
ERRORS_TRACKED = 10_000
ERRORS_REPORTED = 20


def frequent_values(rows: DataFrame, keys: list[str], value: str, most: int, tracked: int = ERRORS_TRACKED) -> DataFrame:
    """Up to ``most`` of the most frequent texts in ``value`` per ``keys``, with bounds of their number.

    Columns: ``keys``, ``value``, ``at_least``, ``at_most``, and ``n_rows`` (all rows of the key
    with a value). Each task keeps a summary of bounded size per key, however many different
    texts there are, and the summaries are merged. The bounds are at most 3.5 / ``tracked`` of
    ``n_rows`` apart; below that, texts can't be told from rare ones and may be missing. Of
    equally frequent texts any may be reported.
    """
    top = F.expr(f"approx_top_k(`{value}`, {most}, {tracked})")
    found = rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n_rows"), top.alias("_top"))
    found = found.select(*keys, "n_rows", F.explode("_top").alias("_top"))
    slack = F.floor(F.col("n_rows") * 3.5 / tracked)
    count = F.col("_top.count")
    return found.select(*keys, F.col("_top.item").alias(value), F.greatest(count - slack, F.lit(1)).alias("at_least"), count.alias("at_most"), "n_rows")


def frequent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent errors of each connection: messages of sync attempts, and status and URL of failed calls."""
    attempts = read_table(spark, tables_dir, "sync_runs").dropDuplicates(["sync_id", "attempt"])
    calls = read_table(spark, tables_dir, "api_calls").where("http_status >= 400").dropDuplicates(["call_id"])
    request = F.concat(F.lit("HTTP "), F.col("http_status").cast("string"), F.lit(" "), F.col("url"))
    errors = attempts.select("connection", F.lit("sync").alias("logged_by"), F.col("error_message").alias("error")).unionByName(
        calls.select("connection", F.lit("call").alias("logged_by"), request.alias("error"))
    )
    return frequent_values(errors, ["connection", "logged_by"], "error", ERRORS_REPORTED)


# Reference SQL (DuckDB, tables registered as views under their names) -------------

RUNS_DURING_SYNCS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) run_id, pipeline_name, started_at AS s,
                  greatest(coalesce(finished_at, started_at), started_at) AS e FROM pipeline_runs),
y AS (SELECT DISTINCT ON (sync_id, attempt) sync_id, attempt, connection, started_at AS s,
             greatest(coalesce(ended_at, started_at), started_at) AS e FROM sync_runs)
SELECT run_id, pipeline_name, sync_id, attempt, connection,
       greatest(epoch_us(least(r.e, y.e)) - epoch_us(greatest(r.s, y.s)), 0) / 1e6 AS overlap_seconds
FROM r JOIN y ON (r.s < y.e AND y.s < r.e) OR (r.s = r.e AND r.s >= y.s AND r.s < y.e)
              OR (y.s = y.e AND y.s >= r.s AND y.s < r.e) OR (r.s = y.s)
"""

OUTAGES_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, connection, requested_at AS t, http_status >= 400 AS failed FROM api_calls),
f AS (SELECT *, CASE WHEN t < lag(t) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
      FROM c WHERE failed WINDOW w AS (PARTITION BY connection ORDER BY t, call_id)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY connection ORDER BY t, call_id) AS k FROM f),
o AS (SELECT connection, min(t) AS a, max(t) AS b, count(*) AS n FROM g GROUP BY connection, k)
SELECT o.connection, a, b, n, count(*) AS n_calls FROM o JOIN c ON c.connection = o.connection AND c.t BETWEEN a AND b
GROUP BY o.connection, a, b, n
"""

RETRY_PATTERNS_SQL = """
WITH a AS (SELECT DISTINCT ON (sync_id, attempt) *, status = 'failed' AS bad,
                  status = 'failed' AND (lower(error_message) LIKE '%terminated%' OR lower(error_message) LIKE '%time%out%') AS cut
           FROM sync_runs),
p AS (SELECT x.connection, x.sync_id, x.attempt, x.started_at, x.status AS s1, x.bad AS b1, x.cut AS c1,
             y.status AS s2, y.bad AS b2, y.cut AS c2, z.status AS s3
      FROM a x JOIN a y ON y.sync_id = x.sync_id AND y.attempt = x.attempt + 1
      LEFT JOIN a z ON z.sync_id = x.sync_id AND z.attempt = x.attempt + 2)
SELECT 'recovered at once' AS pattern, connection, sync_id, attempt AS first_attempt, started_at FROM p WHERE b1 AND s2 = 'succeeded'
UNION ALL SELECT 'recovered after two failures', connection, sync_id, attempt, started_at FROM p WHERE b1 AND b2 AND s3 = 'succeeded'
UNION ALL SELECT 'broke off twice', connection, sync_id, attempt, started_at FROM p WHERE c1 AND c2
UNION ALL SELECT 'cancelled after a failure', connection, sync_id, attempt, started_at FROM p WHERE b1 AND s2 = 'cancelled'
UNION ALL SELECT 'ran again after success', connection, sync_id, attempt, started_at FROM p WHERE s1 = 'succeeded'
"""
