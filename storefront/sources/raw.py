"""The raw feeds of the warehouse, read from one folder of Parquet tables.

``app_log``        parsed clickstream records
``log_lines``      the raw log topic as delivered (JSON text per record)
``db_changes``     change envelopes of the shop database
``cart_lines``     daily cart snapshot lines (tab-separated)
``catalog_lines``  daily snapshot lines of the fourteen catalog tables
``holidays``       public holidays of the shop's calendar
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("app_log", "log_lines", "db_changes", "cart_lines", "catalog_lines", "holidays")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def snapshot_days(catalog_lines: DataFrame) -> tuple[str, str]:
    """First and last day for which catalog snapshots were landed.

    The first is the day change capture was bootstrapped; the last is the
    default business date.  This is one small aggregate over the snapshot
    feed's day column.
    """
    row = catalog_lines.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
    if row is None or row["last"] is None:
        raise ValueError("the catalog snapshot feed is empty")
    return row["first"], row["last"]
