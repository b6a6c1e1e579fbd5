"""One business date of the warehouse, built lazily from the raw feeds.

``Warehouse(spark, root)`` reads the raw tables stored under ``root`` and
exposes every model as a DataFrame attribute.  Nothing is computed until an
action runs; models are built once per object, so a report that reads a
summary twice plans it from the same DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.time import DEFAULT_ZONE, epoch_day_start, shift_day
from storefront.operators.sessions import SLICE_MS
from storefront.plans import dimensions as dims
from storefront.plans import facts
from storefront.plans import reports as rep
from storefront.plans import summaries as sums
from storefront.session import fresh_dir, tune
from storefront.sources.changes import table_changes
from storefront.sources.logs import identified_records
from storefront.sources.raw import read_raw, snapshot_days
from storefront.sources.snapshots import cart_snapshot, catalog_snapshot


class Warehouse:
    """Models of one business date ``day`` over the raw feeds under ``root``.

    ``day`` defaults to the last landed snapshot day and ``bootstrap_day``
    (the day change capture was seeded) to the first.  ``lookback_days`` is
    how far back a payment or cancellation may reach for the order lines it
    applies to.
    """

    def __init__(self, spark: SparkSession, root: str, day: str | None = None,
                 bootstrap_day: str | None = None, zone: str = DEFAULT_ZONE,
                 lookback_days: int = 1, slice_ms: int = SLICE_MS):
        self.spark = tune(spark)
        self.root = root
        self.zone = zone
        self.lookback_days = lookback_days
        # Models that were written and are read back from storage.
        self.stored: set[str] = set()
        # To-date login tables of earlier days already stored by a load.
        self.stored_login_td: dict[str, DataFrame] = {}
        # Inputs read once per warehouse: every model reading the same raw
        # table, change table or snapshot shares one DataFrame (and Spark can
        # reuse the exchange built on it).
        self._raw: dict[str, DataFrame] = {}
        self._changes: dict[str, DataFrame] = {}
        self._snapshots: dict[tuple[str, str], DataFrame] = {}
        self.slice_ms = slice_ms
        if day is None or bootstrap_day is None:
            first, last = snapshot_days(self.raw("catalog_lines"))
        self.day = day or last
        self.bootstrap_day = bootstrap_day or first

    def materialize(self, *names: str, folder: str | None = None) -> None:
        """Compute the named models once into Parquet tables and read them back.

        The tables go to ``folder`` (default: a fresh folder under the shared
        ``spark.checkpoint.dir``).  Later models read the stored rows instead
        of recomputing them, and their lineage starts there, so a lost
        executor costs a re-read rather than a recomputation.
        """
        import os

        folder = folder or fresh_dir(self.spark, "materialized")
        for name in names:
            df = getattr(self, name)
            path = os.path.join(folder, name)
            df.write.mode("overwrite").parquet(path)
            self.read_back(name, self.spark.read.parquet(path))

    def read_back(self, name: str, rows: DataFrame) -> None:
        """Let later models read ``rows``, the stored table of model ``name``."""
        self.__dict__[name] = rows
        self.stored.add(name)

    def stored_days(self, name: str, column: str) -> DataFrame | None:
        """The 30 days ending on the business date of a stored model; None if it isn't stored."""
        if name in self.stored:
            return getattr(self, name).where(F.col(column).between(shift_day(self.day, -29), self.day))
        return None

    # ------------------------------------------------------------- inputs

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.root, name)
        return self._raw[name]

    def snapshot(self, table: str, day: str | None = None) -> DataFrame:
        """Typed catalog snapshot of ``table`` on ``day`` (default: the business date)."""
        day = day or self.day
        if (table, day) not in self._snapshots:
            self._snapshots[(table, day)] = catalog_snapshot(self.raw("catalog_lines"), table, day)
        return self._snapshots[(table, day)]

    def cart_snapshot(self, day: str | None = None) -> DataFrame:
        return cart_snapshot(self.raw("cart_lines"), day or self.day)

    def changes(self, table: str) -> DataFrame:
        """Distinct change envelopes of ``table`` with typed row images."""
        if table not in self._changes:
            self._changes[table] = table_changes(self.raw("db_changes"), table, self.zone)
        return self._changes[table]

    def captured(self, table: str) -> DataFrame:
        """Change envelopes of ``table`` as delivered, for models that keep one row per id anyway."""
        return table_changes(self.raw("db_changes"), table, self.zone, copies=True)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.snapshot("base_dic")

    @cached_property
    def records(self) -> DataFrame:
        """Clickstream records as delivered; redelivered copies share their ``record_id``."""
        return identified_records(self.raw("app_log"))

    def records_between(self, first: str, last: str) -> DataFrame:
        """Records whose local day may fall in ``[first, last]``.

        The bound is on the raw ``ts`` column (widened by a day each side to
        cover any zone), so it reaches the Parquet scan; exact day filters
        follow in the models.
        """
        lo = epoch_day_start(shift_day(first, -1), 0) * 1000
        hi = epoch_day_start(shift_day(last, 2), 0) * 1000
        log = self.raw("app_log").where((F.col("ts") >= lo) & (F.col("ts") < hi))
        return identified_records(log)

    @cached_property
    def acting_records(self) -> DataFrame:
        """Clickstream records that the action fact reads."""
        return self.records

    def acting_records_between(self, first: str, last: str) -> DataFrame:
        """Records with an action whose local day may fall in ``[first, last]``.

        Actions have times of their own; that of their record may be missing or
        lie on another day.
        """
        lo = epoch_day_start(shift_day(first, -1), 0) * 1000
        hi = epoch_day_start(shift_day(last, 2), 0) * 1000
        return identified_records(self.raw("app_log").where(
            F.exists("actions", lambda a: (a["ts"] >= lo) & (a["ts"] < hi))))

    # --------------------------------------------------------- dimensions

    @cached_property
    def dim_sku_full(self) -> DataFrame:
        s = self.snapshot
        return dims.sku_full(s("sku_info"), s("spu_info"), s("base_category3"), s("base_category2"),
                           s("base_category1"), s("base_trademark"), s("sku_attr_value"),
                           s("sku_sale_attr_value"))

    @cached_property
    def dim_coupon_full(self) -> DataFrame:
        return dims.coupon_full(self.snapshot("coupon_info"), self.dictionary)

    @cached_property
    def dim_activity_full(self) -> DataFrame:
        return dims.activity_full(self.snapshot("activity_rule"), self.snapshot("activity_info"),
                                  self.dictionary)

    @cached_property
    def dim_province_full(self) -> DataFrame:
        return dims.province_full(self.snapshot("base_province"), self.snapshot("base_region"))

    def dim_user_zip_as_of(self, day: str) -> DataFrame:
        return dims.user_zip(self.changes("user_info"), self.bootstrap_day, day)

    @cached_property
    def dim_user_zip(self) -> DataFrame:
        return self.dim_user_zip_as_of(self.day)

    @cached_property
    def dim_date(self) -> DataFrame:
        """Every day of the business date's year."""
        year = self.day[:4]
        return dims.calendar(self.raw("holidays"), f"{year}-01-01", f"{year}-12-31")

    @cached_property
    def bootstrap_users(self) -> DataFrame:
        """Users known when change capture was seeded (their first version)."""
        per_day = dims.user_changes_per_day(self.changes("user_info"), self.bootstrap_day,
                                            self.bootstrap_day)
        return per_day.select("id", "create_time")

    # ----------------------------------------------------- traffic facts

    @cached_property
    def dwd_traffic_page_view_inc(self) -> DataFrame:
        return facts.page_views(self.records, self.dim_province_full, self.zone, self.slice_ms)

    def page_views_between(self, first: str, last: str) -> DataFrame:
        views = facts.page_views(self.records_between(first, last), self.dim_province_full,
                                 self.zone, self.slice_ms)
        return views.where((F.col("date_id") >= first) & (F.col("date_id") <= last))

    @cached_property
    def recent_page_views(self) -> DataFrame:
        """Page views of the 30 days ending on the business date."""
        return (self.stored_days("dwd_traffic_page_view_inc", "date_id")
                or self.page_views_between(shift_day(self.day, -29), self.day))

    @cached_property
    def dwd_traffic_start_inc(self) -> DataFrame:
        return facts.app_starts(self.records, self.dim_province_full, self.zone)

    @cached_property
    def dwd_traffic_action_inc(self) -> DataFrame:
        return facts.actions(self.acting_records, self.dim_province_full, self.zone)

    @cached_property
    def dwd_traffic_display_inc(self) -> DataFrame:
        return facts.displays(self.records, self.dim_province_full, self.zone)

    @cached_property
    def dwd_traffic_error_inc(self) -> DataFrame:
        return facts.errors(self.records, self.dim_province_full, self.zone)

    @cached_property
    def dwd_user_login_inc(self) -> DataFrame:
        return facts.logins(self.dwd_traffic_page_view_inc)

    @cached_property
    def dwd_user_register_inc(self) -> DataFrame:
        return facts.registrations(self.captured("user_info"), self.dwd_traffic_page_view_inc)

    # ------------------------------------------------------- trade facts

    @cached_property
    def order_lines(self) -> DataFrame:
        """Order line fact with the capture day of each line kept."""
        c = self.captured
        return facts.order_lines(c("order_detail"), c("order_info"), c("order_detail_activity"),
                                 c("order_detail_coupon"), self.dictionary)

    @cached_property
    def dwd_trade_order_detail_inc(self) -> DataFrame:
        return self.order_lines.drop("line_ts_day")

    @cached_property
    def dwd_trade_cancel_detail_inc(self) -> DataFrame:
        return facts.cancelled_lines(self.changes("order_info"), self.order_lines,
                                     self.bootstrap_day, self.day, self.lookback_days)

    @cached_property
    def dwd_trade_pay_detail_suc_inc(self) -> DataFrame:
        return facts.paid_lines(self.changes("payment_info"), self.order_lines, self.dictionary,
                                self.day, self.lookback_days)

    @cached_property
    def dwd_trade_order_refund_inc(self) -> DataFrame:
        return facts.refund_requests(self.captured("order_refund_info"), self.captured("order_info"),
                                     self.dictionary)

    @cached_property
    def dwd_trade_refund_pay_suc_inc(self) -> DataFrame:
        return facts.refund_payouts(self.captured("refund_payment"), self.captured("order_info"),
                                    self.captured("order_refund_info"), self.dictionary)

    @cached_property
    def dwd_trade_order_status_log_inc(self) -> DataFrame:
        return facts.order_status_changes(self.captured("order_status_log"), self.dictionary)

    @cached_property
    def dwd_trade_order_flow_acc(self) -> DataFrame:
        return facts.order_flow(self.dwd_trade_order_status_log_inc, self.captured("order_info"), self.dictionary)

    @cached_property
    def dwd_trade_cart_add_inc(self) -> DataFrame:
        return facts.cart_additions(self.changes("cart_info"), self.dictionary, self.day)

    @cached_property
    def dwd_trade_cart_full(self) -> DataFrame:
        return facts.open_cart(self.cart_snapshot())

    @cached_property
    def dwd_tool_coupon_get_inc(self) -> DataFrame:
        return facts.coupon_claims(self.captured("coupon_use"))

    @cached_property
    def dwd_tool_coupon_order_inc(self) -> DataFrame:
        return facts.coupon_uses(self.changes("coupon_use"), "using_time", "order_time")

    @cached_property
    def dwd_tool_coupon_pay_inc(self) -> DataFrame:
        return facts.coupon_uses(self.changes("coupon_use"), "used_time", "payment_time")

    @cached_property
    def dwd_interaction_favor_add_inc(self) -> DataFrame:
        return facts.favourites(self.captured("favor_info"))

    @cached_property
    def dwd_interaction_comment_inc(self) -> DataFrame:
        return facts.reviews(self.captured("comment_info"), self.dictionary)

    # --------------------------------------------------------- summaries

    @cached_property
    def dws_trade_user_sku_order_1d(self) -> DataFrame:
        return sums.user_sku_order_1d(self.dwd_trade_order_detail_inc, self.dim_sku_full, self.day)

    @cached_property
    def dws_trade_user_sku_order_refund_1d(self) -> DataFrame:
        return sums.user_sku_refund_1d(self.dwd_trade_order_refund_inc, self.dim_sku_full, self.day)

    @cached_property
    def dws_trade_user_order_1d(self) -> DataFrame:
        return sums.user_order_1d(self.dwd_trade_order_detail_inc, self.day)

    @cached_property
    def dws_trade_user_cart_add_1d(self) -> DataFrame:
        return sums.user_cart_add_1d(self.dwd_trade_cart_add_inc, self.day)

    @cached_property
    def dws_trade_user_payment_1d(self) -> DataFrame:
        return sums.user_payment_1d(self.dwd_trade_pay_detail_suc_inc, self.day)

    @cached_property
    def dws_trade_user_order_refund_1d(self) -> DataFrame:
        return sums.user_refund_1d(self.dwd_trade_order_refund_inc, self.day)

    @cached_property
    def dws_trade_province_order_1d(self) -> DataFrame:
        return sums.province_order_1d(self.dwd_trade_order_detail_inc, self.dim_province_full, self.day)

    @cached_property
    def dws_traffic_session_page_view_1d(self) -> DataFrame:
        return sums.session_page_view_1d(self.dwd_traffic_page_view_inc)

    @cached_property
    def dws_traffic_page_visitor_page_view_1d(self) -> DataFrame:
        stored = self.__dict__.get("dwd_traffic_page_view_inc")
        return sums.page_visitor_1d(stored or facts.delivered_views(self.records, self.zone))

    @cached_property
    def recent_session_page_view_1d(self) -> DataFrame:
        return (self.stored_days("dws_traffic_session_page_view_1d", "dt")
                or sums.session_page_view_1d(self.recent_page_views))

    @cached_property
    def recent_page_visitor_page_view_1d(self) -> DataFrame:
        if "dws_traffic_page_visitor_page_view_1d" in self.stored:
            return self.stored_days("dws_traffic_page_visitor_page_view_1d", "dt")
        first = shift_day(self.day, -29)
        views = (self.stored_days("dwd_traffic_page_view_inc", "date_id")
                 or facts.delivered_views(self.records_between(first, self.day), self.zone))
        return sums.page_visitor_1d(views.where(F.col("date_id").between(first, self.day)))

    @cached_property
    def dws_trade_user_sku_order_nd(self) -> DataFrame:
        return sums.user_sku_order_nd(self.dws_trade_user_sku_order_1d, self.day)

    @cached_property
    def dws_trade_user_sku_order_refund_nd(self) -> DataFrame:
        return sums.user_sku_refund_nd(self.dws_trade_user_sku_order_refund_1d, self.day)

    @cached_property
    def dws_trade_user_order_nd(self) -> DataFrame:
        return sums.user_order_nd(self.dws_trade_user_order_1d, self.day)

    @cached_property
    def dws_trade_user_cart_add_nd(self) -> DataFrame:
        return sums.user_cart_add_nd(self.dws_trade_user_cart_add_1d, self.day)

    @cached_property
    def dws_trade_user_payment_nd(self) -> DataFrame:
        return sums.user_payment_nd(self.dws_trade_user_payment_1d, self.day)

    @cached_property
    def dws_trade_user_order_refund_nd(self) -> DataFrame:
        return sums.user_refund_nd(self.dws_trade_user_order_refund_1d, self.day)

    @cached_property
    def dws_trade_province_order_nd(self) -> DataFrame:
        return sums.province_order_nd(self.dws_trade_province_order_1d, self.day)

    @cached_property
    def dws_trade_coupon_order_nd(self) -> DataFrame:
        return sums.coupon_order_nd(self.dim_coupon_full, self.dwd_trade_order_detail_inc, self.day)

    @cached_property
    def dws_trade_activity_order_nd(self) -> DataFrame:
        return sums.activity_order_nd(self.dim_activity_full, self.dwd_trade_order_detail_inc, self.day)

    @cached_property
    def dws_traffic_page_visitor_page_view_nd(self) -> DataFrame:
        return sums.page_visitor_nd(self.recent_page_visitor_page_view_1d, self.day)

    @cached_property
    def dws_trade_user_order_td(self) -> DataFrame:
        return sums.user_order_td(self.dws_trade_user_order_1d, self.day)

    @cached_property
    def dws_trade_user_payment_td(self) -> DataFrame:
        return sums.user_payment_td(self.dws_trade_user_payment_1d, self.day)

    def login_td_as_of(self, day: str) -> DataFrame:
        if day in self.stored_login_td:
            return self.stored_login_td[day]
        return sums.user_login_td(self.dwd_user_login_inc, self.bootstrap_users,
                                  self.bootstrap_day, day)

    @cached_property
    def dws_user_user_login_td(self) -> DataFrame:
        return self.login_td_as_of(self.day)

    # ----------------------------------------------------------- reports

    @cached_property
    def ads_traffic_stats_by_channel(self) -> DataFrame:
        return rep.traffic_stats_by_channel(self.recent_session_page_view_1d, self.day)

    @cached_property
    def ads_page_path(self) -> DataFrame:
        return rep.page_path(self.recent_page_views, self.day, self.slice_ms)

    @cached_property
    def ads_user_change(self) -> DataFrame:
        return rep.user_change(self.dws_user_user_login_td,
                               self.login_td_as_of(shift_day(self.day, -1)), self.day)

    @cached_property
    def ads_user_retention(self) -> DataFrame:
        return rep.user_retention(self.dwd_user_register_inc, self.dws_user_user_login_td, self.day)

    @cached_property
    def ads_user_stats(self) -> DataFrame:
        return rep.user_stats(self.dwd_user_register_inc, self.dws_user_user_login_td, self.day)

    @cached_property
    def ads_user_action(self) -> DataFrame:
        return rep.user_action(self.recent_page_visitor_page_view_1d,
                               self.dws_traffic_page_visitor_page_view_nd,
                               self.dws_trade_user_cart_add_1d, self.dws_trade_user_cart_add_nd,
                               self.dws_trade_user_order_1d, self.dws_trade_user_order_nd,
                               self.dws_trade_user_payment_1d, self.dws_trade_user_payment_nd,
                               self.day)

    @cached_property
    def ads_new_buyer_stats(self) -> DataFrame:
        return rep.new_buyer_stats(self.dws_trade_user_order_td, self.dws_trade_user_payment_td,
                                   self.day)

    @cached_property
    def ads_repeat_purchase_by_tm(self) -> DataFrame:
        return rep.repeat_purchase_by_tm(self.dws_trade_user_sku_order_nd, self.day)

    @cached_property
    def ads_trade_stats_by_tm(self) -> DataFrame:
        return rep.trade_stats_by(["tm_id", "tm_name"], self.dws_trade_user_sku_order_1d,
                                  self.dws_trade_user_sku_order_nd,
                                  self.dws_trade_user_sku_order_refund_1d,
                                  self.dws_trade_user_sku_order_refund_nd, self.day)

    @cached_property
    def ads_trade_stats_by_cate(self) -> DataFrame:
        return rep.trade_stats_by(rep.CATEGORY_PATH, self.dws_trade_user_sku_order_1d,
                                  self.dws_trade_user_sku_order_nd,
                                  self.dws_trade_user_sku_order_refund_1d,
                                  self.dws_trade_user_sku_order_refund_nd, self.day)

    @cached_property
    def ads_sku_cart_num_top3_by_cate(self) -> DataFrame:
        return rep.sku_cart_num_top3_by_cate(self.dwd_trade_cart_full, self.dim_sku_full, self.day)

    @cached_property
    def ads_trade_stats(self) -> DataFrame:
        return rep.trade_stats(self.dws_trade_user_order_1d, self.dws_trade_user_order_nd,
                               self.dws_trade_user_order_refund_1d,
                               self.dws_trade_user_order_refund_nd, self.day)

    @cached_property
    def ads_order_by_province(self) -> DataFrame:
        return rep.order_by_province(self.dws_trade_province_order_1d,
                                     self.dws_trade_province_order_nd, self.day)

    @cached_property
    def ads_coupon_stats(self) -> DataFrame:
        return rep.coupon_stats(self.dws_trade_coupon_order_nd, self.day)

    @cached_property
    def ads_activity_stats(self) -> DataFrame:
        return rep.activity_stats(self.dws_trade_activity_order_nd, self.day)

    @cached_property
    def ads_sku_bought_together(self) -> DataFrame:
        return rep.sku_bought_together(self.dwd_trade_order_detail_inc, self.day)

    @cached_property
    def ads_sku_conversion_stats(self) -> DataFrame:
        # Stored facts where a load has written them; else only the 30 days are read.
        recent = self.records_between(shift_day(self.day, -29), self.day)
        views = self.__dict__.get("dwd_traffic_page_view_inc") or facts.viewed_pages(recent, self.zone)
        displays = self.__dict__.get("dwd_traffic_display_inc") or facts.displays(recent, self.dim_province_full, self.zone)
        return rep.sku_conversion_stats({
            "display_count": displays.where("display_item_type = 'sku_id'").withColumnRenamed("display_item", "sku_id"),
            "detail_view_count": views.where("page_id = 'good_detail' and page_item_type = 'sku_id'")
                                      .withColumnRenamed("page_item", "sku_id"),
            "favor_count": self.dwd_interaction_favor_add_inc,
            "cart_add_count": self.dwd_trade_cart_add_inc,
            "order_count": self.dwd_trade_order_detail_inc,
            "payment_count": self.dwd_trade_pay_detail_suc_inc,
            "refund_count": self.dwd_trade_order_refund_inc,
        }, self.dim_sku_full, self.day)


# Model attributes by layer, in the order a full load builds them.
DIMENSIONS = ["dim_sku_full", "dim_coupon_full", "dim_activity_full", "dim_province_full",
              "dim_user_zip", "dim_date"]
FACTS = ["dwd_trade_cart_add_inc", "dwd_trade_order_detail_inc", "dwd_trade_cancel_detail_inc",
         "dwd_trade_pay_detail_suc_inc", "dwd_trade_order_refund_inc",
         "dwd_trade_refund_pay_suc_inc", "dwd_trade_cart_full", "dwd_tool_coupon_get_inc",
         "dwd_tool_coupon_order_inc", "dwd_tool_coupon_pay_inc", "dwd_interaction_favor_add_inc",
         "dwd_interaction_comment_inc", "dwd_traffic_page_view_inc", "dwd_traffic_start_inc",
         "dwd_traffic_action_inc", "dwd_traffic_display_inc", "dwd_traffic_error_inc",
         "dwd_user_register_inc", "dwd_user_login_inc", "dwd_trade_order_status_log_inc",
         "dwd_trade_order_flow_acc"]
SUMMARIES = ["dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_refund_1d",
             "dws_trade_user_order_1d", "dws_trade_user_cart_add_1d", "dws_trade_user_payment_1d",
             "dws_trade_user_order_refund_1d", "dws_trade_province_order_1d",
             "dws_traffic_session_page_view_1d", "dws_traffic_page_visitor_page_view_1d",
             "dws_trade_user_sku_order_nd", "dws_trade_user_sku_order_refund_nd",
             "dws_trade_user_order_nd", "dws_trade_user_cart_add_nd", "dws_trade_user_payment_nd",
             "dws_trade_user_order_refund_nd", "dws_trade_province_order_nd",
             "dws_trade_coupon_order_nd", "dws_trade_activity_order_nd",
             "dws_traffic_page_visitor_page_view_nd", "dws_trade_user_order_td",
             "dws_trade_user_payment_td", "dws_user_user_login_td"]
REPORTS = ["ads_traffic_stats_by_channel", "ads_page_path", "ads_user_change",
           "ads_user_retention", "ads_user_stats", "ads_user_action", "ads_new_buyer_stats",
           "ads_repeat_purchase_by_tm", "ads_trade_stats_by_tm", "ads_trade_stats_by_cate",
           "ads_sku_cart_num_top3_by_cate", "ads_trade_stats", "ads_order_by_province",
           "ads_coupon_stats", "ads_activity_stats", "ads_sku_bought_together",
           "ads_sku_conversion_stats"]
