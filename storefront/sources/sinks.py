"""Writing warehouse tables: partition replacement, report history and
keyed upserts.

Tables are Parquet folders partitioned by a string day column.  Every write
replaces whole partitions, so rerunning a load for a day gives the same
files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partition(df: DataFrame, root: str, table: str, day: str, column: str = "dt") -> None:
    """Replace exactly partition ``column = day`` with ``df``, also when ``df`` is empty.

    Other partitions are untouched.
    """
    path = os.path.join(table_path(root, table), f"{column}={day}")
    df.drop(column).write.mode("overwrite").parquet(path)


# Each day is dealt over this many parts, so that no task holds a whole day and a day gets few files.
PARTS_PER_DAY = 16
# The column that holds a row's part of its day.
DAY_PART = "_day_part"


def laid_by_day(df: DataFrame, day: str, keys: list[str]) -> DataFrame:
    """Bring rows that are equal in ``day`` and ``keys`` together, and days into few tasks each.

    Adds :data:`DAY_PART`.  Grouping or numbering rows by ``day``, that column
    and any others moves no row again, nor does writing them by day.
    """
    part = F.pmod(F.hash(*keys), F.lit(PARTS_PER_DAY))
    return df.withColumn(DAY_PART, part).repartition(day, DAY_PART)


# Largest number of rows written to one file.
MAX_RECORDS_PER_FILE = 5_000_000


def overwrite_dynamic(df: DataFrame, root: str, table: str, column: str = "dt",
                      by: list[str] | None = None, laid: bool = False) -> None:
    """Write rows to the partitions named by their own ``column`` value.

    Partitions present in ``df`` are replaced; all others survive.  Rows are
    rebalanced by partition value so each partition gets few files, while
    adaptive execution splits a partition value that holds too many rows
    over several tasks (a plain repartition by day would send a whole day to
    one task).  With ``laid`` rows are written where they are, because they
    lie by day already (see :func:`laid_by_day`).
    """
    cols = by or [column]
    ((df if laid else df.hint("rebalance", *cols))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*cols).parquet(table_path(root, table)))


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned warehouse table; partition columns stay strings."""
    # Day keys such as '2026-06-04' must not be re-typed as dates on read.
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    reader = spark.read.option("basePath", table_path(root, table))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table))


def read_partition(spark: SparkSession, root: str, table: str, day: str, column: str = "dt") -> DataFrame:
    """One partition of a table, with the partition value as a column."""
    path = os.path.join(table_path(root, table), f"{column}={day}")
    return spark.read.parquet(path).withColumn(column, F.lit(day))


def replace_report_day(df: DataFrame, root: str, report: str, day: str) -> None:
    """Store day ``day`` of a report, replacing that day and keeping every other.

    Report history is partitioned by its ``dt`` column, so a rerun of a day
    with corrected input leaves no stale rows.
    """
    overwrite_partition(df, root, report, day)


def upsert_by_key(spark: SparkSession, df: DataFrame, root: str, table: str, keys: list[str],
                  staging: str, partition: str = "dt") -> None:
    """Insert rows of ``df``, replacing stored rows that share the primary ``keys``.

    ``keys`` must include the partition column.  The new rows are computed
    once into ``staging``; a key repeated among them is an error.  Only
    partitions touched by them are rewritten: their stored rows minus the
    replaced keys, plus the new rows, are staged and then written over those
    partitions (a table cannot be read and overwritten in one job).  The
    partition values touched are few (one per business day), so they are
    listed on the driver to prune the stored table.
    """
    if partition not in keys:
        raise ValueError("the primary key must include the partition column")
    new_path = os.path.join(staging, "new")
    df.write.mode("overwrite").parquet(new_path)
    new = df.sparkSession.read.parquet(new_path)
    if new.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"rows of {table} repeat a primary key {keys}")
    path = table_path(root, table)
    merged = new
    if exists(spark, path):
        stored = read_table(spark, root, table).select(*new.columns)
        days = [r[0] for r in new.select(partition).distinct().collect()]
        stored = stored.where(F.col(partition).isin(*days))
        replaced = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        kept = stored.join(replaced, [stored[k].eqNullSafe(replaced[f"_k_{k}"]) for k in keys],
                           "left_anti")
        merged = kept.unionByName(new)
    merged_path = os.path.join(staging, "merged")
    merged.write.mode("overwrite").parquet(merged_path)
    overwrite_dynamic(spark.read.parquet(merged_path), root, table, partition)
