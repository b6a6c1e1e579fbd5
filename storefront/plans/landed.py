"""A warehouse day that reads the landed partitions of the raw feeds instead of the whole feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.time import shift_day
from storefront.plans.warehouse import Warehouse
from storefront.sources import sinks
from storefront.sources.changes import table_changes
from storefront.sources.logs import UNKNOWN_DAY
from storefront.sources.snapshots import parse_lines

LANDED_SCHEMA = "type string, ts bigint, data string, old map<string,string>, dt string"


def landed_changes(spark: SparkSession, root: str, table: str, days: list[str]) -> DataFrame:
    """Landed change envelopes of ``table`` on ``days``, and those without a commit time.

    Only these partitions are read.  A table without any landed day has no rows.
    """
    if sinks.exists(spark, sinks.table_path(root, f"ods_{table}_inc")):
        rows = sinks.read_table(spark, root, f"ods_{table}_inc", LANDED_SCHEMA)
    else:
        rows = spark.createDataFrame([], LANDED_SCHEMA)
    return rows.where(F.col("dt").isin(*days, UNKNOWN_DAY)).select(
        F.lit(None).cast("string").alias("database"), F.lit(table).alias("tbl"), "type", "ts", "data", "old")


class LandedWarehouse(Warehouse):
    """Models of ``day`` whose change envelopes and snapshots come from partitions landed under ``landed_root``.

    Facts need the envelopes of the day and of the ``lookback_days`` before it.
    Only rows of event day ``day`` are whole; earlier ones belong to earlier loads.
    """

    def __init__(self, spark: SparkSession, root: str, landed_root: str, day: str, bootstrap_day: str, **options):
        super().__init__(spark, root, day=day, bootstrap_day=bootstrap_day, **options)
        self.landed_root = landed_root
        self.landed_days = [shift_day(day, -n) for n in range(self.lookback_days, -1, -1)]

    def changes(self, table: str) -> DataFrame:
        if table not in self._changes:
            self._changes[table] = table_changes(landed_changes(self.spark, self.landed_root, table, self.landed_days), table, self.zone)
        return self._changes[table]

    def captured(self, table: str) -> DataFrame:
        return table_changes(landed_changes(self.spark, self.landed_root, table, self.landed_days), table, self.zone, copies=True)

    def snapshot(self, table: str, day: str | None = None) -> DataFrame:
        day = day or self.day
        if (table, day) not in self._snapshots:
            lines = sinks.read_partition(self.spark, self.landed_root, f"ods_{table}_full", day)
            self._snapshots[(table, day)] = parse_lines(lines, table, keep=())
        return self._snapshots[(table, day)]

    def cart_snapshot(self, day: str | None = None) -> DataFrame:
        return self.snapshot("cart_info", day)
