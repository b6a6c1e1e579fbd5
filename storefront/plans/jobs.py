"""Jobs that land raw data, derive change envelopes, check quality, and load
or publish the warehouse.

Every job writes whole partitions, so rerunning it for a day leaves the same
contents.  Output folders are passed in; the ``*_run`` helpers used by the
query catalogue place them under the session's shared folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.time import DEFAULT_ZONE, OPEN_END, day_of_epoch, epoch_day_start, shift_day
from storefront.operators.cdc import bootstrap_envelopes, envelopes_between
from storefront.operators.history import accumulate_to_date, scd2_merge
from storefront.operators.quality import check_value_range
from storefront.plans import facts
from storefront.plans import warehouse as wh
from storefront.plans.landed import LandedWarehouse
from storefront.plans.summaries import SKU_NAME_COLUMNS, named_skus
from storefront.schemas import (
    BOOTSTRAP_INSERT,
    CATALOG_TABLES,
    CHANGE_FIELDS,
    DELETE,
    INSERT,
    LANDED_CHANGE_TABLES,
    SNAPSHOT_FIELDS,
    UPDATE,
)
from storefront.session import tune
from storefront.sources import sinks
from storefront.sources.changes import distinct_envelopes, table_changes
from storefront.sources.logs import UNKNOWN_DAY, stamped_records, typed_records
from storefront.sources.raw import read_raw, snapshot_days
from storefront.sources.snapshots import catalog_snapshot, escaped_lines, parse_lines, raw_fields
from storefront.plans.dimensions import USER_COLUMNS, user_changes_per_day

# Primary keys of the published reports.
REPORT_KEYS = {
    "ads_activity_stats": ["dt", "activity_id"],
    "ads_coupon_stats": ["dt", "coupon_id"],
    "ads_new_buyer_stats": ["dt", "recent_days"],
    "ads_order_by_province": ["dt", "recent_days", "province_id"],
    "ads_page_path": ["dt", "recent_days", "source", "target"],
    "ads_sku_bought_together": ["dt", "sku_id", "other_sku_id"],
    "ads_sku_conversion_stats": ["dt", "recent_days", "sku_id"],
    "ads_repeat_purchase_by_tm": ["dt", "recent_days", "tm_id"],
    "ads_sku_cart_num_top3_by_cate": ["dt", "sku_id", "category1_id", "category2_id", "category3_id"],
    "ads_trade_stats": ["dt", "recent_days"],
    "ads_trade_stats_by_cate": ["dt", "recent_days", "category1_id", "category2_id", "category3_id"],
    "ads_trade_stats_by_tm": ["dt", "recent_days", "tm_id"],
    "ads_traffic_stats_by_channel": ["dt", "recent_days", "channel"],
    "ads_user_action": ["dt", "recent_days"],
    "ads_user_change": ["dt"],
    "ads_user_retention": ["dt", "create_date", "retention_day"],
    "ads_user_stats": ["dt", "recent_days"],
}

# Concurrent write jobs (per layer of a load, or per table of a landing).
# Each job is planned and scheduled by Spark as usual; running several at
# once keeps executors busy while one job's small final stages run.
WRITERS = 4


def _in_parallel(fn, items, workers: int = WRITERS) -> None:
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(fn, item) for item in items]:
            f.result()


# ----------------------------------------------------------- snapshots


def snapshot_lines(catalog_lines: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """All snapshot lines of the fifteen snapshot tables as ``(tbl, dt, line)``."""
    return catalog_lines.select("tbl", "dt", "line").unionByName(
        cart_lines.select(F.lit("cart_info").alias("tbl"), "dt", "line"))


def parse_snapshots(catalog_lines: DataFrame, cart_lines: DataFrame, out_root: str,
                    day: str | None = None) -> list[str]:
    """Write one typed table per snapshot table, partitioned by ``dt``.

    With ``day`` only that day is parsed and only its partitions are
    replaced; otherwise every landed day is.  Returns the tables written.
    """
    lines = snapshot_lines(catalog_lines, cart_lines)
    if day is not None:
        lines = lines.where(F.col("dt") == day)
    def write(table: str) -> None:
        typed = parse_lines(lines.where(F.col("tbl") == table), table)
        if day is None:
            sinks.overwrite_dynamic(typed, out_root, f"ods_{table}_full")
        else:
            sinks.overwrite_partition(typed.drop("dt"), out_root, f"ods_{table}_full", day)

    _in_parallel(write, list(SNAPSHOT_FIELDS))
    return [f"ods_{table}_full" for table in SNAPSHOT_FIELDS]


def bootstrap_cart_envelopes(cart_lines: DataFrame, day: str, zone_hours: int = 8) -> DataFrame:
    """Every cart row of ``day``'s snapshot as a bootstrap-insert envelope.

    Stamped with local midnight of ``day``; the row image holds all fourteen
    fields by name, empty fields as JSON null.
    """
    snap = parse_lines(cart_lines.where(F.col("dt") == day), "cart_info", keep=())
    cols = [name for name, _ in SNAPSHOT_FIELDS["cart_info"]]
    return bootstrap_envelopes(snap, epoch_day_start(day, zone_hours), cols)


def sku_envelopes_between(catalog_lines: DataFrame, day: str, zone_hours: int = 8) -> DataFrame:
    """Insert, update and delete envelopes of SKUs between ``day - 1`` and ``day``.

    Compares the two catalog snapshots field by field on their exact text.
    """
    cols = [name for name, _ in SNAPSHOT_FIELDS["sku_info"]]

    def side(d: str) -> DataFrame:
        lines = catalog_lines.where((F.col("tbl") == "sku_info") & (F.col("dt") == d))
        typed = parse_lines(lines, "sku_info", keep=("line",))
        texts = raw_fields(F.col("line"), "sku_info")
        return typed.select(*cols, *[t.alias(f"cmp_{name}") for t, (name, _) in
                                     zip(texts, SNAPSHOT_FIELDS["sku_info"])])

    return envelopes_between(side(shift_day(day, -1)), side(day), "id", cols,
                             epoch_day_start(day, zone_hours))


def parse_log_lines(log_lines: DataFrame, out_root: str, zone: str = DEFAULT_ZONE) -> str:
    """Write the log topic's valid lines as typed clickstream records, partitioned by their own day.

    Days in ``log_lines`` are replaced, others stay.  Returns the table written.
    """
    sinks.overwrite_dynamic(typed_records(log_lines, zone), out_root, "ods_log_records")
    return "ods_log_records"


# -------------------------------------------------------------- quality


def order_amount_check(db_changes: DataFrame, day: str, lo=0, hi=50000, limit_min: int = 0,
                       limit_max: int = 10, alert_level: int = 1,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Range check of ``order_info.total_amount`` on one day's captured rows."""
    env = (distinct_envelopes(db_changes.where(F.col("tbl") == "order_info")
                              .select("database", "tbl", "type", "ts", "data", "old"))
           .where(F.col("type").isin(BOOTSTRAP_INSERT, INSERT, UPDATE)
                  & (day_of_epoch(F.col("ts"), "s", zone) == day)))
    value = F.get_json_object(F.col("data"), "$.total_amount")
    return check_value_range(env, value, lo, hi, day, "order_info", "total_amount",
                             limit_min, limit_max, alert_level)


def record_check(spark: SparkSession, result: DataFrame, out_root: str) -> None:
    """Upsert check results into the quality table by (dt, tbl, col)."""
    sinks.upsert_by_key(spark, result, out_root, "data_quality", ["dt", "tbl", "col"],
                        staging=os.path.join(out_root, "_staging", "data_quality"))


# ------------------------------------------------------------ raw land


def land_changes(spark: SparkSession, raw_root: str, out_root: str, days: list[str],
                 zone: str = DEFAULT_ZONE) -> dict[str, list[str]]:
    """Land the change envelopes of ``days`` into ``ods_<tbl>_inc/dt=<day>``; returns each day's tables.

    Those without a commit time belong to no day: all of them go to
    ``dt=unknown``, which every landing replaces.
    """
    changes = read_raw(spark, raw_root, "db_changes").where(F.col("tbl").isin(*LANDED_CHANGE_TABLES))
    changes = (changes.withColumn("dt", F.coalesce(day_of_epoch(F.col("ts"), "s", zone), F.lit(UNKNOWN_DAY)))
               .where(F.col("dt").isin(*days, UNKNOWN_DAY)).select("tbl", "type", "ts", "data", "old", "dt"))
    staged = os.path.join(out_root, "_staging", f"changes-{max(days)}")
    changes.write.mode("overwrite").partitionBy("tbl").parquet(staged)
    landed = spark.read.schema(changes.schema).option("basePath", staged).parquet(staged)
    present = [(r["tbl"], r["dt"]) for r in landed.select("tbl", "dt").distinct().collect()]

    def land(part: tuple[str, str]) -> None:
        table, day = part
        rows = landed.where((F.col("tbl") == table) & (F.col("dt") == day)).drop("tbl")
        sinks.overwrite_partition(rows, out_root, f"ods_{table}_inc", day)

    _in_parallel(land, present)
    return {day: sorted(t for t, d in present if d == day) for day in days}


def land_snapshots(spark: SparkSession, raw_root: str, out_root: str, day: str) -> None:
    """Land the snapshot lines of ``day`` into ``ods_<tbl>_full/dt=<day>``, empty where a table has none."""
    lines = snapshot_lines(read_raw(spark, raw_root, "catalog_lines"),
                           read_raw(spark, raw_root, "cart_lines")).where(F.col("dt") == day)
    staged = os.path.join(out_root, "_staging", f"snapshots-{day}")
    lines.write.mode("overwrite").partitionBy("tbl").parquet(staged)

    def land(table: str) -> None:
        part = os.path.join(staged, f"tbl={table}")
        rows = spark.read.parquet(part) if sinks.exists(spark, part) else spark.createDataFrame([], "dt string, line string")
        sinks.overwrite_partition(rows, out_root, f"ods_{table}_full", day)

    _in_parallel(land, list(SNAPSHOT_FIELDS))


def land_raw_day(spark: SparkSession, raw_root: str, out_root: str, day: str,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """Land business day ``day`` of every raw feed and report row counts.

    - log: valid JSON lines of the log topic whose own local day is ``day``,
      written to ``ods_log_inc/dt=day`` (the day's files are replaced, so a
      rerun does not duplicate them; other days are untouched);
    - changes: envelopes of the thirteen landed tables whose commit day is
      ``day``, into ``ods_<tbl>_inc/dt=day``; a table without envelopes that
      day gets no folder and no count;
    - snapshots: the fifteen snapshot tables' lines of ``day``, into
      ``ods_<tbl>_full/dt=day`` (replaced, empty when there are none).
    """
    tune(spark)
    log = read_raw(spark, raw_root, "log_lines")
    log_day = stamped_records(log, zone).where(F.col("dt") == day).select("value", "kafka_partition", "kafka_offset", "dt")
    sinks.overwrite_partition(log_day, out_root, "ods_log_inc", day)

    present = land_changes(spark, raw_root, out_root, [day], zone)[day]
    land_snapshots(spark, raw_root, out_root, day)

    counts = [sinks.read_partition(spark, out_root, "ods_log_inc", day)
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("app_log").alias("raw_table"), "row_count")]
    for table in present:
        counts.append(sinks.read_partition(spark, out_root, f"ods_{table}_inc", day)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(f"{table}_inc").alias("raw_table"), "row_count"))
    for table in SNAPSHOT_FIELDS:
        counts.append(sinks.read_partition(spark, out_root, f"ods_{table}_full", day)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(f"{table}_full").alias("raw_table"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("raw_table", F.lit(day).alias("dt"), F.col("row_count").cast("bigint"))


# ---------------------------------------------------------- db import


def _widen(df: DataFrame) -> DataFrame:
    """Integers become bigint; decimals, dates and times become text."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType)):
            cols.append(F.col(f.name).cast("bigint"))
        elif isinstance(t, (T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(f.name).cast("string"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def import_jdbc_table(spark: SparkSession, url: str, table: str, day: str, out_root: str,
                      properties: dict | None = None, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None,
                      partitions: int = 8) -> None:
    """Copy a source database table into ``ods_<table>_full/dt=day`` as TSV lines.

    Reads in ``partitions`` parallel ranges of ``partition_column`` when one
    is given, widens types and replaces the day's partition.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = _widen(reader.load())
    lines = escaped_lines(df, df.columns)
    sinks.overwrite_partition(lines, out_root, f"ods_{table}_full", day)


def table_state(db_changes: DataFrame, table: str, day: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """A change-captured table as it stood at the end of ``day``.

    The latest row image per id with commit day on or before ``day``; ids
    whose latest change is a delete are gone.
    """
    from storefront.operators.cdc import latest_per_key, type_rank

    ch = table_changes(db_changes, table, zone).where(F.col("ts").isNotNull() & (F.col("ts_day") <= day))
    cols = [name for name, _ in CHANGE_FIELDS[table]]
    latest = latest_per_key(ch.withColumn("_rank", type_rank()).select(*cols, "type", "ts", "_rank", "data_text"),
                            ["id"], ["ts", "_rank", "data_text"])
    return latest.where(F.col("type") != DELETE).select(*cols)


def import_db_snapshots(spark: SparkSession, db_changes: DataFrame, catalog_lines: DataFrame, day: str,
                        out_root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Snapshot every table of the shop database as of ``day`` into ``ods_<table>_full/dt=<day>``.

    Change-captured tables are rebuilt from their change log and catalog
    tables from their snapshot of that day, which stand in for a database
    connection (see :func:`import_jdbc_table`).  Lines are escaped, so
    :func:`~storefront.sources.snapshots.unescaped_fields` gives back every
    value.  Returns the landed lines as ``(tbl, dt, line)``.
    """
    states = {table: table_state(db_changes, table, day, zone) for table in LANDED_CHANGE_TABLES}
    states |= {table: catalog_snapshot(catalog_lines, table, day) for table in CATALOG_TABLES}

    def snapshot(table: str) -> None:
        state = _widen(states[table])
        sinks.overwrite_partition(escaped_lines(state, state.columns), out_root, f"ods_{table}_full", day)

    _in_parallel(snapshot, list(states))
    out = None
    for table in states:
        part = sinks.read_partition(spark, out_root, f"ods_{table}_full", day).select(F.lit(table).alias("tbl"), "dt", "line")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------- full loads


DAILY_SUMMARIES = ("dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_refund_1d",
                   "dws_trade_user_order_1d", "dws_trade_user_cart_add_1d",
                   "dws_trade_user_payment_1d", "dws_trade_user_order_refund_1d",
                   "dws_trade_province_order_1d", "dws_traffic_session_page_view_1d",
                   "dws_traffic_page_visitor_page_view_1d")


# Facts and daily summaries whose rows lie by day when they are built.
LAID_BY_DAY = ("dwd_traffic_page_view_inc", "dwd_traffic_start_inc", "dwd_traffic_action_inc",
               "dwd_traffic_display_inc", "dwd_traffic_error_inc", "dws_traffic_page_visitor_page_view_1d")


def _write_model(spark: SparkSession, w: wh.Warehouse, name: str, out_root: str, mode: str) -> None:
    """Write one model for ``w.day`` and make ``w`` read it back from storage.

    ``mode`` 'history' back-fills event-day partitions of facts and daily
    summaries; 'day' writes only the partition of ``w.day``.  Later layers of
    the same load then read the stored table (whose day partitions prune
    their day filters) instead of recomputing it from the raw feeds.
    """
    df = getattr(w, name)
    if name in ("dwd_trade_cart_full", "dwd_trade_order_flow_acc"):
        sinks.overwrite_partition(df, out_root, name, w.day)
        back = sinks.read_partition(spark, out_root, name, w.day).drop("dt")
    elif name.startswith("dwd_"):
        if mode == "history":
            sinks.overwrite_dynamic(df.where(F.col("date_id") <= w.day).withColumn("dt", F.col("date_id")), out_root, name,
                                    laid=name in LAID_BY_DAY)
        else:
            sinks.overwrite_partition(df.where(F.col("date_id") == w.day).withColumn("dt", F.col("date_id")),
                                      out_root, name, w.day)
        stored = sinks.read_table(spark, out_root, name)
        back = stored.drop("date_id").withColumnRenamed("dt", "date_id").select(*df.columns)
    elif name in DAILY_SUMMARIES:
        if mode == "history":
            sinks.overwrite_dynamic(df.where(F.col("dt") <= w.day), out_root, name, laid=name in LAID_BY_DAY)
        else:
            sinks.overwrite_partition(df.where(F.col("dt") == w.day), out_root, name, w.day)
        back = sinks.read_table(spark, out_root, name).select(*df.columns).where(F.col("dt") <= w.day)
        if "sku_name" in df.columns:
            # Stored days keep the names of their own time; one load reports under one name.
            back = named_skus(back.drop(*SKU_NAME_COLUMNS), w.dim_sku_full).select(*df.columns)
    elif name.startswith("ads_"):
        sinks.replace_report_day(df, out_root, name, w.day)
        back = sinks.read_partition(spark, out_root, name, w.day).select(*df.columns)
    elif "dt" in df.columns:
        sinks.overwrite_partition(df, out_root, name, w.day)
        back = sinks.read_partition(spark, out_root, name, w.day).select(*df.columns)
    else:
        sinks.overwrite_partition(df.withColumn("dt", F.lit(w.day)), out_root, name, w.day)
        back = sinks.read_partition(spark, out_root, name, w.day).select(*df.columns)
    w.read_back(name, back)


# Models of one load grouped into layers: a model only reads models of
# earlier layers, so the models of a layer are written concurrently.
LAYERS = [
    ["dim_sku_full", "dim_coupon_full", "dim_activity_full", "dim_province_full", "dim_date"],
    ["dwd_trade_cart_add_inc", "dwd_trade_order_detail_inc", "dwd_trade_cancel_detail_inc",
     "dwd_trade_pay_detail_suc_inc", "dwd_trade_order_refund_inc", "dwd_trade_refund_pay_suc_inc",
     "dwd_trade_cart_full", "dwd_tool_coupon_get_inc", "dwd_tool_coupon_order_inc",
     "dwd_tool_coupon_pay_inc", "dwd_interaction_favor_add_inc", "dwd_interaction_comment_inc",
     "dwd_traffic_page_view_inc", "dwd_traffic_start_inc", "dwd_traffic_action_inc",
     "dwd_traffic_display_inc", "dwd_traffic_error_inc", "dwd_trade_order_status_log_inc"],
    ["dwd_user_register_inc", "dwd_user_login_inc", "dwd_trade_order_flow_acc"],
    list(DAILY_SUMMARIES),
    ["dws_trade_user_sku_order_nd", "dws_trade_user_sku_order_refund_nd", "dws_trade_user_order_nd",
     "dws_trade_user_cart_add_nd", "dws_trade_user_payment_nd", "dws_trade_user_order_refund_nd",
     "dws_trade_province_order_nd", "dws_trade_coupon_order_nd", "dws_trade_activity_order_nd",
     "dws_traffic_page_visitor_page_view_nd"],
    ["dws_trade_user_order_td", "dws_trade_user_payment_td", "dws_user_user_login_td"],
    ["ads_traffic_stats_by_channel", "ads_page_path", "ads_user_change", "ads_user_retention",
     "ads_user_stats", "ads_user_action", "ads_new_buyer_stats", "ads_repeat_purchase_by_tm",
     "ads_trade_stats_by_tm", "ads_trade_stats_by_cate", "ads_sku_cart_num_top3_by_cate",
     "ads_trade_stats", "ads_order_by_province", "ads_coupon_stats", "ads_activity_stats",
     "ads_sku_bought_together", "ads_sku_conversion_stats"],
]

def _write_user_zip_history(spark: SparkSession, w: wh.Warehouse, out_root: str) -> None:
    zip_df = w.dim_user_zip
    sinks.overwrite_dynamic(zip_df.withColumn("dt", F.col("end_date")), out_root, "dim_user_zip")
    w.__dict__["dim_user_zip"] = sinks.read_table(spark, out_root, "dim_user_zip").select(*zip_df.columns)


def load_history(spark: SparkSession, raw_root: str, out_root: str, day: str | None = None) -> DataFrame:
    """First-day load: build every layer as of ``day`` (default: the bootstrap day).

    Facts and daily summaries are back-filled into the partitions of their
    own event days; dimensions, trailing and to-date summaries and reports
    are written for ``day``.  Returns ``(table, rows)`` of what was written.
    """
    catalog = read_raw(spark, raw_root, "catalog_lines")
    first, _ = snapshot_days(catalog)
    day = day or first
    w = wh.Warehouse(spark, raw_root, day=day, bootstrap_day=first)
    _write_user_zip_history(spark, w, out_root)
    # Three facts read them.
    w.materialize("order_lines", folder=os.path.join(out_root, "_staging", f"history-{day}"))
    for layer in LAYERS:
        _in_parallel(lambda name: _write_model(spark, w, name, out_root, "history"), layer)
    return written_counts(spark, out_root, wh.DIMENSIONS + wh.FACTS + wh.SUMMARIES + wh.REPORTS)


def written_counts(spark: SparkSession, out_root: str, tables: list[str]) -> DataFrame:
    parts = [sinks.read_table(spark, out_root, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advance_user_zip(spark: SparkSession, w: wh.Warehouse, out_root: str, staging: str) -> None:
    """Merge day ``w.day``'s user changes into the stored history of the day before.

    Only the partitions of versions still open on the day before are read and
    replaced; versions closed earlier stay as they are.
    """
    before = shift_day(w.day, -1)
    stored = sinks.read_table(spark, out_root, "dim_user_zip").where(F.col("dt") >= before)
    days = [r["dt"] for r in stored.select("dt").distinct().collect()]
    # An earlier run of this day closed versions on the day before it; one that broke off may have left them open too.
    reopened = (stored.drop("dt").where(F.col("start_date") < w.day).withColumn("end_date", F.lit(OPEN_END))
                .dropDuplicates(["id", "start_date"]))
    today = (user_changes_per_day(w.changes("user_info"), w.bootstrap_day, w.day)
             .where(F.col("version_day") == w.day).select(*USER_COLUMNS))
    merged = scd2_merge(reopened, today, "id", w.day)
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    for end in dict.fromkeys([before, OPEN_END, *days]):
        sinks.overwrite_partition(staged.where(F.col("end_date") == end), out_root, "dim_user_zip", end)
    w.__dict__["dim_user_zip"] = sinks.read_table(spark, out_root, "dim_user_zip").drop("dt")


def advance_order_flow(spark: SparkSession, w: wh.Warehouse, out_root: str) -> None:
    """Write the orders' way as of ``w.day``: only orders with a status change that day are computed anew.

    They read their stored status changes of all days; who placed them is
    taken from the day before where that is known.
    """
    before = sinks.read_partition(spark, out_root, "dwd_trade_order_flow_acc", shift_day(w.day, -1)).drop("dt")
    log = w.dwd_trade_order_status_log_inc
    moved = log.where(F.col("date_id") == w.day).select("order_id").distinct()
    now = facts.order_flow(log.where(F.col("date_id") <= w.day).join(moved, "order_id", "left_semi"),
                           w.changes("order_info"), w.dictionary)
    known = before.select(F.col("order_id").alias("_order"), *[F.col(c).alias(f"_{c}") for c in ("user_id", "province_id", "total_amount")])
    now = now.join(known, F.col("order_id") == F.col("_order"), "left").withColumns(
        {c: F.coalesce(f"_{c}", c) for c in ("user_id", "province_id", "total_amount")}).select(*before.columns)
    flow = before.join(moved, "order_id", "left_anti").select(*before.columns).unionByName(now)
    sinks.overwrite_partition(flow, out_root, "dwd_trade_order_flow_acc", w.day)
    w.__dict__["dwd_trade_order_flow_acc"] = sinks.read_partition(spark, out_root, "dwd_trade_order_flow_acc", w.day).drop("dt")


def advance_to_date(spark: SparkSession, w: wh.Warehouse, out_root: str) -> None:
    """Write the to-date summaries of ``w.day`` from those of the day before plus the day."""
    before = shift_day(w.day, -1)
    order_prev = sinks.read_partition(spark, out_root, "dws_trade_user_order_td", before)
    order_today = w.dws_trade_user_order_1d.where(F.col("dt") == w.day)
    today = order_today.withColumn("_last", F.col("dt"))
    order_td = accumulate_to_date(
        order_prev, today, ["user_id"], {"dt": "order_date_first"}, {"_last": "order_date_last"},
        {"order_count_1d": "order_count_td", "order_num_1d": "order_num_td",
         "order_original_amount_1d": "original_amount_td",
         "activity_reduce_amount_1d": "activity_reduce_amount_td",
         "coupon_reduce_amount_1d": "coupon_reduce_amount_td",
         "order_total_amount_1d": "total_amount_td"}, w.day)
    sinks.overwrite_partition(order_td, out_root, "dws_trade_user_order_td", w.day)
    pay_prev = sinks.read_partition(spark, out_root, "dws_trade_user_payment_td", before)
    pay_today = w.dws_trade_user_payment_1d.where(F.col("dt") == w.day).withColumn("_last", F.col("dt"))
    pay_td = accumulate_to_date(
        pay_prev, pay_today, ["user_id"], {"dt": "payment_date_first"}, {"_last": "payment_date_last"},
        {"payment_count_1d": "payment_count_td", "payment_num_1d": "payment_num_td",
         "payment_amount_1d": "payment_amount_td"}, w.day)
    sinks.overwrite_partition(pay_td, out_root, "dws_trade_user_payment_td", w.day)
    login_prev = sinks.read_partition(spark, out_root, "dws_user_user_login_td", before)
    logins = (w.dwd_user_login_inc.where(F.col("date_id") == w.day)
              .groupBy("user_id").agg(F.max("date_id").alias("login_date_last"),
                                      F.count(F.lit(1)).alias("login_count_td")))
    login_td = accumulate_to_date(login_prev, logins, ["user_id"], {}, {"login_date_last": "login_date_last"},
                                  {"login_count_td": "login_count_td"}, w.day)
    sinks.overwrite_partition(login_td, out_root, "dws_user_user_login_td", w.day)
    for name in ("dws_trade_user_order_td", "dws_trade_user_payment_td", "dws_user_user_login_td"):
        w.__dict__[name] = sinks.read_partition(spark, out_root, name, w.day)
    w.stored_login_td[before] = login_prev


def load_day(spark: SparkSession, raw_root: str, out_root: str, day: str,
             export_root: str | None = None) -> DataFrame:
    """Daily load: advance every layer by ``day`` in dependency order, then export.

    The day's change envelopes and snapshots are landed first; all models that
    read them take only the landed partitions of the day and the day before.
    Dimensions and facts of the day are written next; the user history and
    to-date summaries are advanced from the stored state of the day before;
    daily and trailing summaries and reports follow.  Reports are replaced
    for ``day`` and, with ``export_root``, upserted into the serving store by
    primary key.  Returns ``(table, rows)`` for the partitions of ``day``.
    """
    catalog = read_raw(spark, raw_root, "catalog_lines")
    first, _ = snapshot_days(catalog)
    before = shift_day(day, -1)
    landed = sinks.exists(spark, os.path.join(sinks.table_path(out_root, "ods_order_info_inc"), f"dt={before}"))
    land_changes(spark, raw_root, out_root, [day] if landed else [before, day])
    land_snapshots(spark, raw_root, out_root, day)
    w = LandedWarehouse(spark, raw_root, out_root, day, first)
    # The day's traffic facts need only its own part of the clickstream.
    w.__dict__["records"] = w.records_between(day, day)
    w.__dict__["acting_records"] = w.acting_records_between(day, day)
    staging = os.path.join(out_root, "_staging", f"load-{day}")
    advance_user_zip(spark, w, out_root, os.path.join(staging, "dim_user_zip"))
    w.materialize("order_lines", folder=staging)
    for layer in LAYERS:
        if layer[0] == "dws_trade_user_order_td":
            advance_to_date(spark, w, out_root)
            continue
        _in_parallel(lambda name: advance_order_flow(spark, w, out_root) if name == "dwd_trade_order_flow_acc"
                     else _write_model(spark, w, name, out_root, "day"), layer)
    if export_root is not None:
        export_reports(spark, w, export_root, os.path.join(staging, "export"))
    parts = []
    for name in wh.FACTS + wh.SUMMARIES + wh.REPORTS:
        part = os.path.join(sinks.table_path(out_root, name), f"dt={day}")
        if sinks.exists(spark, part):
            parts.append(spark.read.parquet(part).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_reports(spark: SparkSession, w: wh.Warehouse, export_root: str, staging: str) -> DataFrame:
    """Publish day ``w.day`` of every report, replacing rows that share its primary key.

    The serving store here is a keyed Parquet table per report; a JDBC store
    uses :func:`export_jdbc_upsert` with the same keys.  Returns
    ``(report, dt, row_count)`` read back from the store.
    """
    def publish(name: str) -> None:
        sinks.upsert_by_key(spark, getattr(w, name), export_root, name, REPORT_KEYS[name],
                            os.path.join(staging, name))

    _in_parallel(publish, wh.REPORTS)
    out = []
    for name in wh.REPORTS:
        out.append(sinks.read_partition(spark, export_root, name, w.day)
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("report"), F.lit(w.day).alias("dt"), "row_count"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def export_jdbc_upsert(df: DataFrame, url: str, table: str, keys: list[str],
                       properties: dict | None = None, merge_sql: str | None = None) -> None:
    """Publish a report to a database table keyed by ``keys``.

    Rows are written in parallel to ``<table>_staging``; one statement then
    merges them into ``table`` (by default MySQL's ``REPLACE INTO``), run by
    the database, not by Spark.
    """
    opts = dict(properties or {})
    staging = f"{table}_staging"
    df.write.format("jdbc").option("url", url).option("dbtable", staging).options(**opts) \
        .mode("overwrite").save()
    cols = ", ".join(df.columns)
    statement = merge_sql or f"REPLACE INTO {table} ({cols}) SELECT {cols} FROM {staging}"
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, opts.get("user"), opts.get("password"))
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()
