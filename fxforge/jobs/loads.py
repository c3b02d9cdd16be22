"""Load jobs: incremental fact loads, the freshness audit upsert and the full refresh build."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.functions.dates import wall_clock
from fxforge.jobs import checks
from fxforge.jobs import rates as _rates
from fxforge.jobs.checks import Rule
from fxforge.jobs.rates import Feeds
from fxforge.plans import load, marts
from fxforge.plans.publish import Release, publish_table, stage
from fxforge.session import new_run_dir
from fxforge.sources.tables import read_table
from fxforge.streaming.loads import merge_fact_batch


log = logging.getLogger(__name__)


def landing_window(f: Feeds) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest landing time across the three payload feeds (one aggregated row)."""
    spans = [t.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")) for t in (f.latest, f.historical, f.timeseries)]
    row = spans[0].unionByName(spans[1]).unionByName(spans[2]).agg(F.min("lo"), F.max("hi")).first()
    return row[0], row[1]


def _two_runs(f: Feeds, cutoff: dt.datetime | None):
    lo, hi = landing_window(f)
    half = ((hi - lo) // dt.timedelta(microseconds=1)) // 2
    cutoff = cutoff or lo + dt.timedelta(microseconds=half)
    before = F.col("extracted_at") < wall_clock(cutoff)
    return cutoff, hi, [t.where(before) for t in (f.latest, f.historical, f.timeseries)]


def incremental_fact_load(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime | None = None,
    first_load_at: dt.datetime | None = None,
    second_load_at: dt.datetime | None = None,
) -> DataFrame:
    """Two runs of the strict high-water-mark load: payloads landed before ``cutoff``, then all.

    The cutoff defaults to the middle of the landing window; the load times
    default to the cutoff and the last landing.
    """
    f = Feeds(spark, tables_dir)
    cutoff, last, early = _two_runs(f, cutoff)
    path = f"{new_run_dir(spark, 'incremental')}/fact_exchange_rates"
    pairs = f.pairs()
    load.load_strict(spark, path, *early, pairs, first_load_at or cutoff)
    load.load_strict(spark, path, f.latest, f.historical, f.timeseries, pairs, second_load_at or last)
    return load.stored_fact(spark, path)


def fact_load_with_lookback(
    spark: SparkSession,
    tables_dir: str,
    lookback_days: int = 7,
    cutoff: dt.datetime | None = None,
    first_load_at: dt.datetime | None = None,
    second_load_at: dt.datetime | None = None,
) -> DataFrame:
    """A strict first run, then a run that rebuilds the last ``lookback_days`` before the mark."""
    f = Feeds(spark, tables_dir)
    cutoff, last, early = _two_runs(f, cutoff)
    path = f"{new_run_dir(spark, 'lookback')}/fact_exchange_rates"
    pairs = f.pairs()
    load.load_strict(spark, path, *early, pairs, first_load_at or cutoff)
    load.load_with_lookback(
        spark, path, f.latest, f.historical, f.timeseries, pairs, second_load_at or last, lookback_days
    )
    return load.stored_fact(spark, path)


def freshness_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the completed pipeline runs into a copy of the landed freshness audit table."""
    path = f"{new_run_dir(spark, 'audit')}/data_freshness"
    seed = read_table(spark, tables_dir, "data_freshness")
    runs = read_table(spark, tables_dir, "pipeline_runs")
    return load.freshness_upsert(spark, path, runs, seed=seed)


# Published tables by schema.
SCHEMAS = {
    "staging": ["stg_currencies", "stg_rates_flattened", "stg_timeseries_rates_flattened", "stg_rates_all_sources"],
    "core": ["dim_currency", "dim_date", "dim_currency_pair", "fact_exchange_rates"],
}
# Landed feeds always hold rates without a value, so missing values are warnings there
# and in the fact. Any other failing check stops publication.
BUILD_RULES = checks.staged_not_null_rules(Rule("warn")) | {
    "fact_exchange_rates.not_null.exchange_rate": Rule("warn")
}
# The gate tolerates some missing values in staging and stops when they become many.
GATE_RULES = checks.staged_not_null_rules(Rule(error_if=">100")) | {
    "fact_exchange_rates.not_null.exchange_rate": Rule("warn")
}


def add_marts(release: Release, fact: DataFrame, pairs: DataFrame) -> None:
    """Build the five marts from a stored fact and add them to a release."""
    daily = release.add(marts.mart_daily_rates(fact, pairs), "marts", "mart_daily_rates")
    for name, rows in {
        "mart_rate_changes": marts.mart_rate_changes(daily),
        "mart_rolling_averages": marts.mart_rolling_averages(daily),
        "mart_monthly_snapshots": marts.mart_monthly_snapshots(fact, pairs),
        "mart_currency_strength_index": marts.mart_currency_strength(daily),
    }.items():
        release.add(rows, "marts", name)


def build_check_publish(
    spark: SparkSession, tables_dir: str, rules: dict[str, Rule] = BUILD_RULES
) -> tuple[DataFrame, dict[str, DataFrame] | None]:
    """Build every layer aside, run the default checks, and publish if none of them fails.

    All tables appear in one release: whatever stops a build, readers keep those of the last
    good run. Returns the stored check report and the published tables by 'schema.table', or
    None if a check failed.
    """
    layers = checks.built_layers(spark, tables_dir)
    report = publish_table(checks.judge_checks(checks.suite_failures(layers), rules), "quality", "check_results")
    for row in report.where("status != 'pass'").collect():  # of 27
        log.warning("%s: %s.%s.%s has %s failures", row.status, row.table_name, row.check_name, row.column_name, row.failures)
    if not report.where("status = 'fail'").isEmpty():
        return report, None

    with Release(spark) as release:
        for schema, names in SCHEMAS.items():
            for name in names:
                if name == "fact_exchange_rates":
                    fact = _rates.add_fact(release, layers[name])
                else:
                    release.add(layers[name], schema, name)
        add_marts(release, fact, Feeds(spark, tables_dir).pairs())
    return report, release.tables


def full_refresh_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job; one row per published table with its schema and number of rows.

    No rows if a check failed and nothing was published; ``quality.check_results`` in the
    warehouse says which.
    """
    _, published = build_check_publish(spark, tables_dir)
    counts = [
        rows.agg(F.count("*").alias("n_rows")).select(
            F.lit(name.split(".")[0]).alias("schema_name"), F.lit(name.split(".")[1]).alias("table_name"), "n_rows"
        )
        for name, rows in (published or {}).items()
    ]
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "schema_name string, table_name string, n_rows long"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27 default checks over freshly built layers; the layers are published only if none
    of error severity fails. Returns one row per check."""
    report, _ = build_check_publish(spark, tables_dir)
    found = F.when(F.col("failures") > 0, "fail").otherwise("pass")
    return report.select("table_name", "check_name", "column_name", "failures", found.alias("status"))


def quality_gate(spark: SparkSession, tables_dir: str, rules: dict[str, Rule] = GATE_RULES) -> DataFrame:
    """The default checks judged by ``rules``; the layers are released only if none fails."""
    return build_check_publish(spark, tables_dir, rules)[0]


# Scheduled runs ---------------------------------------------------------------------


def scheduled_run(
    spark: SparkSession, fact_path: str, audit_path: str, landed: DataFrame, pairs: DataFrame, loaded_at: dt.datetime, name: str = "rates"
) -> dict[str, DataFrame]:
    """Merge newly landed payloads into the stored fact and publish the five marts built from it.

    ``landed`` holds the payload rows with their feed in ``_feed``. The marts appear together, and
    readers keep the old ones until then. A finished run is recorded in the audit table.
    Returns the marts by 'schema.table'.
    """
    merge_fact_batch(spark, fact_path, landed, pairs, loaded_at)
    with Release(spark) as release:
        add_marts(release, load.stored_fact(spark, fact_path), pairs)
    run = (name, uuid.uuid4().hex, "SUCCESS", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "schedule")
    done = spark.createDataFrame([run], "pipeline_name string, run_id string, status string, finished_at timestamp_ntz, updated_by string")
    load.freshness_upsert(spark, audit_path, done)
    return release.tables


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month, rows of a mart after a run and how many of them are new or gone; repeated rows match one to one."""
    month = F.col("month") if "month" in after.columns else F.trunc("rate_date", "month")
    signed = after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))
    rows = signed.groupBy(*after.columns).agg(F.sum("_sign").alias("_more"), F.count_if(F.col("_sign") == 1).alias("_now"))
    return rows.groupBy(month.alias("month")).agg(
        F.sum("_now").alias("n_rows"),
        F.sum(F.greatest("_more", F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("n_removed"),
    )


def mart_restatements(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Published months that gained or changed rows when the payloads landed from ``cutoff`` on were loaded.

    Two scheduled runs share one stored fact; the second reads only what landed since the first.
    """
    f, root = Feeds(spark, tables_dir), new_run_dir(spark, "restatements")
    feeds = {"latest": f.latest, "historical": f.historical, "timeseries": f.timeseries}
    landed = reduce(DataFrame.unionByName, [rows.withColumn("_feed", F.lit(feed)) for feed, rows in feeds.items()])
    pairs = stage(f.pairs(), "pairs")
    early = F.col("extracted_at") < wall_clock(cutoff)
    before, after = (
        scheduled_run(spark, f"{root}/fact_exchange_rates", f"{root}/data_freshness", landed.where(part), pairs, cutoff) for part in (early, ~early)
    )
    changed = [restated_months(before[name], rows).select(F.lit(name.split(".")[1]).alias("mart_name"), "*") for name, rows in after.items()]
    return reduce(DataFrame.unionByName, changed)


# Reference SQL (DuckDB, tables registered as views under their names) -------------

FRESHNESS_AFTER_RUNS_SQL = """
WITH done AS (SELECT * FROM pipeline_runs WHERE status = 'SUCCESS' AND finished_at IS NOT NULL),
w AS (SELECT pipeline_name, arg_max_null(finished_at, (finished_at, run_id)) AS at_,
             arg_max_null(updated_by, (finished_at, run_id)) AS by_, arg_max_null(run_id, (finished_at, run_id)) AS run_
      FROM done GROUP BY pipeline_name)
SELECT e.pipeline_name,
       CASE WHEN w.run_ IS NOT NULL THEN w.at_ ELSE e.last_updated_at END AS last_updated_at,
       CASE WHEN w.run_ IS NOT NULL THEN 'SUCCESS' ELSE e.status END AS status,
       CASE WHEN w.run_ IS NOT NULL THEN w.by_ ELSE e.updated_by END AS updated_by,
       CASE WHEN w.run_ IS NOT NULL THEN w.run_ ELSE e.run_id END AS run_id
FROM data_freshness e LEFT JOIN w ON e.pipeline_name = w.pipeline_name
UNION ALL
SELECT pipeline_name, at_, 'SUCCESS', by_, run_ FROM w
WHERE pipeline_name NOT IN (SELECT pipeline_name FROM data_freshness)
"""


def _fact_sql_over(condition: str, loaded_at: str) -> str:
    """The fact's reference SQL over payload rows meeting ``condition``, with a given load time."""
    sql = _rates.RATE_FACT_SQL
    for table in ("fx_latest_raw", "fx_historical_raw", "fx_timeseries_raw"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {condition}) AS {table}")
    return f"SELECT * REPLACE ({loaded_at} AS loaded_at) FROM ({sql})"


_TWO_RUNS_CTE = """
bounds AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(extracted_at) AS lo, max(extracted_at) AS hi FROM fx_latest_raw
    UNION ALL SELECT min(extracted_at), max(extracted_at) FROM fx_historical_raw
    UNION ALL SELECT min(extracted_at), max(extracted_at) FROM fx_timeseries_raw)),
cut AS (SELECT make_timestamp(epoch_us(lo) + (epoch_us(hi) - epoch_us(lo)) // 2) AS t, hi FROM bounds),
run1 AS (""" + _fact_sql_over("extracted_at < (SELECT t FROM cut)", "(SELECT t FROM cut)") + """),
mark AS (SELECT max(rate_timestamp) AS m FROM run1),
full_fact AS (""" + _fact_sql_over("true", "(SELECT hi FROM cut)") + """)
"""

STRICT_TWO_RUN_FACT_SQL = "WITH " + _TWO_RUNS_CTE + """,
run2 AS (SELECT * FROM full_fact WHERE (SELECT m FROM mark) IS NULL OR rate_timestamp > (SELECT m FROM mark))
SELECT * FROM run1 WHERE rate_key NOT IN (SELECT rate_key FROM run2)
UNION ALL SELECT * FROM run2
"""

LOOKBACK_TWO_RUN_FACT_SQL = "WITH " + _TWO_RUNS_CTE + """,
first_day AS (SELECT CAST(strftime(CAST(m AS DATE) - 7, '%Y%m%d') AS INTEGER) AS k FROM mark)
SELECT * FROM run1 WHERE date_key < (SELECT k FROM first_day)
UNION ALL SELECT * FROM full_fact WHERE (SELECT k FROM first_day) IS NULL OR date_key >= (SELECT k FROM first_day)
"""
