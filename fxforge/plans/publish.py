"""Writing layers as Parquet tables, and publishing them in versions that appear whole.

Writes go through Spark's commit protocol, so a lost executor only reruns its tasks.
Reading a written table back cuts the lineage: later steps scan files instead of
recomputing the plan that produced them.

A published table is never written over. Each run adds a folder ``version=...`` beside
the ones before, and it counts from the moment Spark marks it as finished. Readers take
the newest finished version, so a stop at any point leaves them the last good one.
Superseded versions stay until storage retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fxforge.session import new_run_dir, warehouse_root
from fxforge.sources import files

VERSION = "version"
FINISHED = "_SUCCESS"


class SchemaDriftError(RuntimeError):
    """The stored table's schema differs from the rows being loaded."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _comparable(schema: StructType, drop: tuple[str, ...]) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields if f.name not in drop]


def assert_same_schema(stored: DataFrame | None, incoming: StructType, ignore: tuple[str, ...] = ()) -> None:
    """Fail if there is a stored table and it has other column names or types."""
    if stored is not None and _comparable(stored.schema, ignore) != _comparable(incoming, ignore):
        raise SchemaDriftError(
            f"the stored table has {stored.schema.simpleString()}, incoming rows have {incoming.simpleString()}"
        )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and return the stored table.

    With ``partition_by``, rows are first grouped by the partition columns so
    each partition is written by one task as one file, instead of every task
    writing a small file into every partition. Only use it for partitions of
    bounded size (a month of the fact is at most pairs x days rows).
    """
    writer = (df.repartition(*partition_by) if partition_by else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Without rows there may be no file to take the schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once under the shared folder and read it back.

    Used where one result feeds several branches of a plan: without it Spark
    would recompute it (re-parsing payload JSON) for each branch. Unlike an
    RDD checkpoint, the result is computed once and read back as Parquet.
    """
    return write_table(df, f"{new_run_dir(df.sparkSession, 'stage')}/{name}")


# Versions of one table -------------------------------------------------------------


def _all_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted((n for n in files.names_in(spark, path) if n.startswith(f"{VERSION}=")), reverse=True)


def finished_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Folders of the finished versions, newest first."""
    folders = (f"{path}/{name}" for name in _all_versions(spark, path))
    return (folder for folder in folders if files.exists(spark, f"{folder}/{FINISHED}"))


def new_version(spark: SparkSession, path: str, suffix: str = "") -> str:
    """A folder for the next version. Its name is its own, even if another run takes one too."""
    newest = next(iter(_all_versions(spark, path)), f"{VERSION}=0")
    number = int(newest.removeprefix(f"{VERSION}=").split("-")[0]) + 1
    return f"{path}/{VERSION}={number:09d}-{uuid.uuid4().hex[:8]}{suffix}"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the new content of the table at ``path``."""
    return write_table(rows, new_version(rows.sparkSession, path))


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table at ``path``; None if there is none."""
    newest = next(finished_versions(spark, path), None)
    return newest and spark.read.parquet(newest)


# Versions of single partitions -------------------------------------------------------

WHOLE = "-whole"
# Versions that a reader may have to look through before the next one is written whole.
MOST_PARTIAL = 20


def _parts(spark: SparkSession, path: str, column: str) -> tuple[dict[str, str], int]:
    """Folder of the newest finished version of each partition, and how many versions were read."""
    newest: dict[str, str] = {}
    read = 0
    for folder in finished_versions(spark, path):
        read += 1
        for name in files.names_in(spark, folder):
            if name.startswith(f"{column}="):
                newest.setdefault(name, f"{folder}/{name}")
        if folder.endswith(WHOLE):
            break
    return newest, read


def read_partitions(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """A table whose partitions are versioned one by one; None if it holds no row yet."""
    folders = sorted(_parts(spark, path, column)[0].values())
    return spark.read.option("basePath", path).parquet(*folders).drop(VERSION) if folders else None


def save_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Replace exactly the partitions of the table that occur in ``rows``, all at once.

    Every now and then the other partitions are written again too, so that readers never
    have to look through more than ``MOST_PARTIAL`` versions. One writer at a time.
    """
    spark = rows.sparkSession
    held, read = _parts(spark, path, column)
    whole = not held
    if held and read >= MOST_PARTIAL:
        rows = stage(rows, "partitions")
        others = read_partitions(spark, path, column).join(rows.select(column).distinct(), column, "left_anti")
        rows, whole = rows.unionByName(others), True
    write_table(rows, new_version(spark, path, WHOLE if whole else ""), partition_by=[column])


# Tables published together -------------------------------------------------------------


class Release:
    """New versions of one or more warehouse tables, which readers see all at once.

    Used in a ``with`` statement. Tables added can be read back before the release is
    finished at its end; if an error ends it, readers keep all earlier tables.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_version(spark, warehouse_root(spark))
        self.tables: dict[str, DataFrame] = {}

    def add(self, rows: DataFrame, schema: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        stored = write_table(rows, f"{self.folder}/{schema}/{table}", partition_by)
        self.tables[f"{schema}.{table}"] = stored
        return stored

    def __enter__(self) -> Release:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None:
            # The list of tables is written last; Spark then marks the version as finished.
            names = self.spark.createDataFrame([(name,) for name in self.tables], "table_name string")
            names.coalesce(1).write.mode("append").parquet(self.folder)


def publish_table(rows: DataFrame, schema: str, table: str) -> DataFrame:
    """Publish one table and return it as stored."""
    with Release(rows.sparkSession) as release:
        return release.add(rows, schema, table)


def read_published(spark: SparkSession, schema: str, table: str) -> DataFrame | None:
    """A warehouse table as last published; None if it never was."""
    for folder in finished_versions(spark, warehouse_root(spark)):
        if files.exists(spark, f"{folder}/{schema}/{table}/{FINISHED}"):
            return spark.read.parquet(f"{folder}/{schema}/{table}")
    return None
