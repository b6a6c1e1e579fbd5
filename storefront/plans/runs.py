"""Job runs as functions of ``(spark, root)`` that return a result DataFrame.

Each run works in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), so runs never collide, and returns what it
landed or computed, read back from its outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.time import shift_day
from storefront.plans import jobs
from storefront.plans import warehouse as wh
from storefront.session import fresh_dir, tune
from storefront.sources import sinks
from storefront.sources.raw import read_raw, snapshot_days
from storefront.streaming import landing


def _days(spark: SparkSession, root: str) -> tuple[str, str]:
    return snapshot_days(read_raw(spark, root, "catalog_lines"))


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshot tables for every day; returns the cart table."""
    tune(spark)
    out = fresh_dir(spark, "snapshots")
    jobs.parse_snapshots(read_raw(spark, root, "catalog_lines"), read_raw(spark, root, "cart_lines"), out)
    cart = sinks.read_table(spark, out, "ods_cart_info_full")
    cols = [c for c in cart.columns if c != "dt"]
    return cart.select("dt", *cols)


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed clickstream records of the raw log topic, read back from their day partitions."""
    tune(spark)
    out = fresh_dir(spark, "log-records")
    records = sinks.read_table(spark, out, jobs.parse_log_lines(read_raw(spark, root, "log_lines"), out))
    return records.select("dt", *[c for c in records.columns if c != "dt"])


def cdc_bootstrap_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap envelopes of the cart snapshot taken when change capture was seeded."""
    tune(spark)
    first, _ = _days(spark, root)
    return jobs.bootstrap_cart_envelopes(read_raw(spark, root, "cart_lines"), first)


def cdc_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """SKU envelopes between the last two catalog snapshots."""
    tune(spark)
    _, last = _days(spark, root)
    return jobs.sku_envelopes_between(read_raw(spark, root, "catalog_lines"), last)


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Order amount range check of the business date, upserted into the quality table."""
    tune(spark)
    _, last = _days(spark, root)
    out = fresh_dir(spark, "quality")
    result = jobs.order_amount_check(read_raw(spark, root, "db_changes"), last)
    jobs.record_check(spark, result, out)
    stored = sinks.read_table(spark, out, "data_quality")
    return stored.select("dt", "tbl", "col", "value_min", "value_max", "bad_count", "limit_min",
                         "limit_max", "alert_level")


def load_raw_day(spark: SparkSession, root: str) -> DataFrame:
    """Land the business date of every raw feed; returns row counts per raw table."""
    tune(spark)
    _, last = _days(spark, root)
    return jobs.land_raw_day(spark, root, fresh_dir(spark, "raw"), last)


def import_db_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot every table of the shop database as of the business date into escaped lines."""
    tune(spark)
    _, last = _days(spark, root)
    return jobs.import_db_snapshots(spark, read_raw(spark, root, "db_changes"), read_raw(spark, root, "catalog_lines"),
                                    last, fresh_dir(spark, "import"))


def land_app_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the log topic with a checkpointed stream; returns the landed rows."""
    tune(spark)
    work = fresh_dir(spark, "log-stream")
    out, ckpt = os.path.join(work, "landed"), os.path.join(work, "checkpoint")
    q = landing.land_log_topic(spark, os.path.join(root, "log_lines.parquet"), out, ckpt)
    q.awaitTermination()
    return landing.read_landed(spark, out, landing.LANDED_LOG_SCHEMA)


def land_db_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Route change envelopes with a checkpointed stream; returns the landed rows."""
    tune(spark)
    work = fresh_dir(spark, "change-stream")
    out, ckpt = os.path.join(work, "landed"), os.path.join(work, "checkpoint")
    q = landing.land_change_stream(spark, os.path.join(root, "db_changes.parquet"), out, ckpt)
    q.awaitTermination()
    return landing.read_landed(spark, out, landing.LANDED_CHANGE_SCHEMA)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """First-day load of every layer; returns rows written per table."""
    tune(spark)
    return jobs.load_history(spark, root, fresh_dir(spark, "warehouse"))


def load_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily load of the business date on top of a warehouse loaded up to the day before.

    The state of the day before (user history, to-date totals, daily
    partitions) is built by a first-day load as of that day; the daily load
    then advances every layer by one day and exports the reports.  Returns
    rows written per table for the business date.
    """
    tune(spark)
    first, last = _days(spark, root)
    out = fresh_dir(spark, "warehouse")
    jobs.load_history(spark, root, out, shift_day(last, -1))
    return jobs.load_day(spark, root, out, last, export_root=os.path.join(out, "_serving"))


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the business date's reports by primary key; returns rows per report."""
    tune(spark)
    w = wh.Warehouse(spark, root)
    w.materialize("order_lines", "dwd_traffic_page_view_inc", "dwd_user_login_inc", "dwd_user_register_inc",
                  "dwd_trade_order_refund_inc", "dwd_trade_pay_detail_suc_inc",
                  "dwd_trade_cart_add_inc", "dim_sku_full", "dim_province_full")
    work = fresh_dir(spark, "serving")
    return jobs.export_reports(spark, w, os.path.join(work, "store"), os.path.join(work, "staging"))
