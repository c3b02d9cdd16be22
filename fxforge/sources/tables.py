"""Access to the landed tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Deal rows to ``spark.fxforge.parsePartitions`` tasks before they are parsed, if it is set.

    JSON parsing is CPU-bound, and a table that landed as a few large row groups is read
    by as few tasks. Unset, as for feeds that land as many files, the scan is left alone.
    """
    partitions = df.sparkSession.conf.get("spark.fxforge.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df


PAYLOAD_TABLES = {
    "latest": "fx_latest_raw",
    "historical": "fx_historical_raw",
    "timeseries": "fx_timeseries_raw",
}
