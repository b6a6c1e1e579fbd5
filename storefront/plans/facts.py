"""Facts: one row per business event, from clickstream records and change
envelopes.

Change-fed facts are computed over every envelope up to the business date in
one pass; partitioning the result by its event day gives the same partitions
a day-by-day load would write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import DEFAULT_ZONE, date_of, day_of_epoch, local_time_of_epoch
from storefront.operators.cdc import (
    INSERT_TYPES,
    earliest_per_key,
    increment,
    inserted_rows,
    state_events,
    transitions,
)
from storefront.operators.enrich import decode, lookup
from storefront.operators.sessions import SLICE_MS, sessionize
from storefront.plans.dimensions import (
    ORDER_STATUS,
    PAYMENT_TYPE,
    RATING,
    REFUND_REASON,
    REFUND_TYPE,
    TRAFFIC_SOURCE,
)
from storefront.schemas import BOOTSTRAP_INSERT, UPDATE
from storefront.sources.logs import distinct_records

# Order, payment and refund states that facts react to.
ORDER_PLACED = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_COMPLETED = "1004"
ORDER_REFUNDING = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_DONE = "0705"

# ---------------------------------------------------------------- traffic
#
# Records come as delivered, with the ``record_id`` that copies share.


def _device(prefix: str = "common") -> list[Column]:
    c = F.col(prefix)
    return [c["mid"].alias("mid_id"), c["ba"].alias("brand"), c["md"].alias("model"),
            c["os"].alias("operate_system"), c["vc"].alias("version_code"),
            c["ch"].alias("channel"), c["is_new"].alias("is_new"), c["uid"].alias("user_id")]


def with_province(df: DataFrame, provinces: DataFrame, area: str = "_area") -> DataFrame:
    """Map an area code to the province holding it (NULL when none does)."""
    return lookup(df, provinces, area, "area_code", {"id": "province_id"}).drop(area)


def delivered_views(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Page views as delivered: copies of a view share its ``record_id``."""
    return records.where(F.col("page").isNotNull() & F.col("ts").isNotNull()).select(
        *_device(),
        F.col("common")["ar"].alias("_area"),
        F.col("page")["page_id"].alias("page_id"),
        F.col("page")["last_page_id"].alias("last_page_id"),
        F.col("page")["item"].alias("page_item"),
        F.col("page")["item_type"].alias("page_item_type"),
        F.col("page")["source_type"].alias("source_type"),
        day_of_epoch(F.col("ts"), "ms", zone).alias("date_id"),
        F.col("ts"),
        F.col("page")["during_time"].try_cast("bigint").alias("during_time"),
        "record_id",
    )


def viewed_pages(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per page view with device, area code, local time and dwell time."""
    views = distinct_records(delivered_views(records, zone), "date_id")
    return views.withColumn("view_time", local_time_of_epoch(F.col("ts"), "ms", zone))


def page_views(records: DataFrame, provinces: DataFrame, zone: str = DEFAULT_ZONE,
               slice_ms: int = SLICE_MS) -> DataFrame:
    """One row per page view with device, province, local time, dwell time and session.

    Sessions are built per device and local day: a view without a previous
    page opens one, keyed ``<device>-<ts>``, and later views of that device
    and day carry the latest opening's key; views before any opening get NULL.
    """
    views = with_province(delivered_views(records, zone), provinces)
    views = sessionize(views, ["mid_id", "date_id"], "ts", "page_id",
                       opens=F.col("last_page_id").isNull(),
                       session_key=F.concat(F.col("mid_id"), F.lit("-"), F.col("ts").cast("string")),
                       slice_ms=slice_ms, copy_id="record_id", day="date_id")
    views = views.withColumn("view_time", local_time_of_epoch(F.col("ts"), "ms", zone))
    return views.select("mid_id", "brand", "model", "operate_system", "version_code", "channel",
                        "is_new", "user_id", "province_id", "page_id", "last_page_id", "page_item",
                        "page_item_type", "source_type", "date_id", "view_time", "ts",
                        "session_id", "during_time")


def app_starts(records: DataFrame, provinces: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per app start with device, province, entry point and splash-ad timings."""
    s = F.col("start")
    df = records.where(s.isNotNull() & F.col("ts").isNotNull()).select(
        *_device(), F.col("common")["ar"].alias("_area"),
        s["entry"].alias("entry"), s["open_ad_id"].alias("open_ad_id"),
        day_of_epoch(F.col("ts"), "ms", zone).alias("date_id"), "ts",
        s["loading_time"].alias("loading_time_ms"), s["open_ad_ms"].alias("open_ad_ms"),
        s["open_ad_skip_ms"].alias("open_ad_skip_ms"), "record_id",
    )
    df = distinct_records(with_province(df, provinces), "date_id")
    df = df.withColumn("start_time", local_time_of_epoch(F.col("ts"), "ms", zone))
    return df.select("mid_id", "brand", "model", "operate_system", "version_code", "channel",
                     "is_new", "user_id", "province_id", "entry", "open_ad_id", "date_id",
                     "start_time", "loading_time_ms", "open_ad_ms", "open_ad_skip_ms")


def _page_context() -> list[Column]:
    p = F.col("page")
    return [p["page_id"].alias("page_id"), p["last_page_id"].alias("last_page_id"),
            p["during_time"].try_cast("bigint").alias("during_time"),
            p["item"].alias("page_item"), p["item_type"].alias("page_item_type")]


def actions(records: DataFrame, provinces: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per user action on a page, timed by the action's own timestamp."""
    df = records.where(F.size(F.col("actions")) > 0).select(
        F.col("common")["mid"].alias("mid_id"), F.col("common")["uid"].alias("user_id"),
        F.col("common")["ch"].alias("channel"), F.col("common")["ar"].alias("_area"),
        *_page_context(), "actions", "record_id",
        day_of_epoch(F.get("actions", F.lit(0))["ts"], "ms", zone).alias("_day"),
    )
    # Nearly all actions of a record fall on the day of its first.
    df = distinct_records(with_province(df, provinces), "_day").withColumn("a", F.explode("actions"))
    a = F.col("a")
    return df.select(
        "mid_id", "user_id", "province_id", "channel", "page_id", "last_page_id", "during_time",
        "page_item", "page_item_type", a["action_id"].alias("action_id"),
        a["item"].alias("action_item"), a["item_type"].alias("action_item_type"),
        day_of_epoch(a["ts"], "ms", zone).alias("date_id"),
        local_time_of_epoch(a["ts"], "ms", zone).alias("action_time"), a["ts"].alias("ts"),
    )


def displays(records: DataFrame, provinces: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per item impression, timed by the record's timestamp."""
    df = records.where((F.size(F.col("displays")) > 0) & F.col("ts").isNotNull()).select(
        F.col("common")["mid"].alias("mid_id"), F.col("common")["uid"].alias("user_id"),
        F.col("common")["ch"].alias("channel"), F.col("common")["ar"].alias("_area"),
        *_page_context(), F.col("ts"), "displays", "record_id",
        day_of_epoch(F.col("ts"), "ms", zone).alias("date_id"),
    )
    df = distinct_records(with_province(df, provinces), "date_id").withColumn("d", F.explode("displays"))
    d = F.col("d")
    return df.select(
        "mid_id", "user_id", "province_id", "channel", "page_id", "last_page_id", "page_item",
        "page_item_type", d["display_type"].alias("display_type"), d["item"].alias("display_item"),
        d["item_type"].alias("display_item_type"),
        d["order"].try_cast("bigint").alias("display_order"),
        d["pos_id"].try_cast("bigint").alias("display_pos_id"), "date_id",
        local_time_of_epoch(F.col("ts"), "ms", zone).alias("display_time"), "ts",
    )


def errors(records: DataFrame, provinces: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per logged error with its page or start context; arrays stay nested."""
    p, s, e = F.col("page"), F.col("start"), F.col("err")
    df = records.where(e.isNotNull() & F.col("ts").isNotNull()).select(
        F.col("common")["mid"].alias("mid_id"), F.col("common")["uid"].alias("user_id"),
        F.col("common")["ch"].alias("channel"), F.col("common")["ar"].alias("_area"),
        p["page_id"].alias("page_id"), p["item"].alias("page_item"),
        p["item_type"].alias("page_item_type"),
        p["during_time"].try_cast("bigint").alias("during_time"),
        s["entry"].alias("entry"), s["loading_time"].alias("loading_time"),
        s["open_ad_id"].alias("open_ad_id"), s["open_ad_ms"].alias("open_ad_ms"),
        s["open_ad_skip_ms"].alias("open_ad_skip_ms"), "actions", "displays",
        day_of_epoch(F.col("ts"), "ms", zone).alias("date_id"), "ts",
        e["error_code"].alias("error_code"), e["msg"].alias("error_msg"), "record_id",
    )
    df = distinct_records(with_province(df, provinces), "date_id")
    df = df.withColumn("error_time", local_time_of_epoch(F.col("ts"), "ms", zone))
    return df.select("mid_id", "user_id", "province_id", "channel", "page_id", "page_item",
                     "page_item_type", "during_time", "entry", "loading_time", "open_ad_id",
                     "open_ad_ms", "open_ad_skip_ms", "actions", "displays", "date_id",
                     "error_time", "error_code", "error_msg")


LOGIN_COLUMNS = ["user_id", "date_id", "login_time", "channel", "province_id", "version_code",
                 "mid_id", "brand", "model", "operate_system"]


def logins(views: DataFrame) -> DataFrame:
    """One row per signed-in session: its first view that carries a user id.

    Views are grouped by (day, device, session); views without a session
    group per day and device.  An aggregate (not a window) keeps a huge
    session from landing whole in one task.
    """
    signed_in = views.where(F.col("user_id").isNotNull())
    first = F.min(F.struct("ts", "page_id", "user_id", "view_time", "channel", "province_id",
                           "version_code", "brand", "model", "operate_system"))
    return (signed_in.groupBy("date_id", "mid_id", "session_id").agg(first.alias("f"))
            .select(F.col("f")["user_id"].alias("user_id"), "date_id",
                    F.col("f")["view_time"].alias("login_time"),
                    *[F.col("f")[c].alias(c) for c in ["channel", "province_id", "version_code"]],
                    "mid_id", *[F.col("f")[c].alias(c) for c in ["brand", "model", "operate_system"]]))


def registrations(user_changes: DataFrame, views: DataFrame, register_page: str = "register") -> DataFrame:
    """One row per new user, with device and channel from that day's registration view.

    The earliest (ts, device) ``register`` view of the user on the local day
    of ``create_time`` supplies the device fields; without one they are NULL.
    """
    users = earliest_per_key(
        inserted_rows(user_changes).select("id", "create_time", "ts", "data_text"),
        ["id"], ["ts", "data_text"])
    users = users.select(F.col("id").alias("user_id"), date_of(F.col("create_time")).alias("date_id"),
                         "create_time")
    visits = views.where((F.col("page_id") == register_page) & F.col("user_id").isNotNull())
    first = F.min(F.struct("ts", "mid_id", "channel", "province_id", "version_code", "brand",
                           "model", "operate_system"))
    visits = (visits.groupBy(F.col("user_id").alias("_uid"), F.col("date_id").alias("_day"))
              .agg(first.alias("v")))
    df = users.join(visits, (users["user_id"] == visits["_uid"]) & (users["date_id"] == visits["_day"]),
                    "left")
    v = F.col("v")
    return df.select("user_id", "date_id", "create_time", v["channel"].alias("channel"),
                     v["province_id"].alias("province_id"), v["version_code"].alias("version_code"),
                     v["mid_id"].alias("mid_id"), v["brand"].alias("brand"), v["model"].alias("model"),
                     v["operate_system"].alias("operate_system"))


# ------------------------------------------------------------------ trade

LINE_COLUMNS = ["id", "order_id", "user_id", "sku_id", "province_id", "activity_id",
                "activity_rule_id", "coupon_id", "date_id", "create_time", "source_id",
                "source_type_code", "source_type_name", "sku_num", "split_original_amount",
                "split_activity_amount", "split_coupon_amount", "split_total_amount"]


def order_lines(details: DataFrame, orders: DataFrame, line_activities: DataFrame,
                line_coupons: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per order line placed, with user, province, promotion, coupon and amounts.

    Keeps ``line_ts_day`` (the local day the line was captured) for facts
    that match later events to recently captured lines.
    """
    lines = earliest_per_key(
        inserted_rows(details).select(
            "id", "order_id", "sku_id", "create_time", "source_id", "source_type", "sku_num",
            "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
            F.col("ts_day").alias("line_ts_day"), "ts", "data_text"),
        ["id"], ["ts", "data_text"]).drop("ts", "data_text")
    acts = (inserted_rows(line_activities)
            .groupBy(F.col("order_detail_id").alias("_act_line"))
            .agg(F.min_by(F.struct("activity_id", "activity_rule_id"), F.col("id")).alias("_act")))
    cps = (inserted_rows(line_coupons)
           .groupBy(F.col("order_detail_id").alias("_cp_line"))
           .agg(F.min_by(F.col("coupon_id"), F.col("id")).alias("coupon_id")))
    heads = earliest_per_key(
        inserted_rows(orders).select(F.col("id").alias("_order"), "user_id", "province_id", "ts",
                                     "data_text"),
        ["_order"], ["ts", "data_text"]).drop("ts", "data_text")
    df = (lines.join(acts, lines["id"] == acts["_act_line"], "left")
          .join(cps, lines["id"] == cps["_cp_line"], "left")
          .join(heads, lines["order_id"] == heads["_order"], "left"))
    df = decode(df, dictionary, "source_type", TRAFFIC_SOURCE, "source_type_name")
    return df.select(
        "id", "order_id", "user_id", "sku_id", "province_id",
        F.col("_act")["activity_id"].alias("activity_id"),
        F.col("_act")["activity_rule_id"].alias("activity_rule_id"), "coupon_id",
        date_of(F.col("create_time")).alias("date_id"), "create_time", "source_id",
        F.col("source_type").alias("source_type_code"), "source_type_name", "sku_num",
        (F.col("sku_num").cast("decimal(20,0)") * F.col("order_price"))
        .try_cast("decimal(16,2)").alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "line_ts_day",
    )


def _recent(line_day: Column, event_day: Column, lookback_days: int) -> Column:
    first = F.date_sub(event_day.cast("date"), lookback_days).cast("string")
    return (line_day >= first) & (line_day <= event_day)


def cancelled_lines(orders: DataFrame, lines: DataFrame, bootstrap_day: str, day: str,
                    lookback_days: int = 1) -> DataFrame:
    """One row per (order line, cancellation), timed by the cancellation.

    Cancellations are orders already cancelled at bootstrap and updates that
    move an order to cancelled.  An update only reaches lines captured on its
    own day or ``lookback_days`` before; older lines are not matched.
    """
    events = (state_events(orders, "order_status", ORDER_CANCELLED)
              .where(F.col("is_bootstrap") | F.col("ts_day").between(bootstrap_day, day))
              .select(F.col("id").alias("_order"), F.col("user_id").alias("_user"),
                      F.col("province_id").alias("_province"),
                      F.col("operate_time").alias("cancel_time"), "is_bootstrap",
                      F.col("ts_day").alias("_event_day")))
    df = lines.join(events, lines["order_id"] == events["_order"], "inner")
    df = df.where(F.col("is_bootstrap") | _recent(F.col("line_ts_day"), F.col("_event_day"), lookback_days))
    return df.select(
        "id", "order_id", F.col("_user").alias("user_id"), "sku_id",
        F.col("_province").alias("province_id"), "activity_id", "activity_rule_id", "coupon_id",
        date_of(F.col("cancel_time")).alias("date_id"), "cancel_time", "source_id",
        "source_type_code", "source_type_name", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount", "split_total_amount",
    )


def paid_lines(payments: DataFrame, lines: DataFrame, dictionary: DataFrame, day: str,
               lookback_days: int = 1) -> DataFrame:
    """One row per (order line, successful payment), timed by the payment callback."""
    events = (state_events(payments, "payment_status", PAYMENT_SUCCEEDED)
              .where(F.col("is_bootstrap") | (F.col("ts_day") <= day))
              .select(F.col("order_id").alias("_order"), F.col("user_id").alias("_user"),
                      "payment_type", "callback_time", "is_bootstrap",
                      F.col("ts_day").alias("_event_day")))
    events = decode(events, dictionary, "payment_type", PAYMENT_TYPE, "payment_type_name")
    df = lines.join(events, lines["order_id"] == events["_order"], "inner")
    df = df.where(F.col("is_bootstrap") | _recent(F.col("line_ts_day"), F.col("_event_day"), lookback_days))
    return df.select(
        "id", "order_id", F.col("_user").alias("user_id"), "sku_id", "province_id",
        "activity_id", "activity_rule_id", "coupon_id",
        F.col("payment_type").alias("payment_type_code"), "payment_type_name",
        date_of(F.col("callback_time")).alias("date_id"), "callback_time", "source_id",
        "source_type_code", "source_type_name", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"),
    )


def _order_bootstrap_image(orders: DataFrame) -> DataFrame:
    return earliest_per_key(
        orders.where(F.col("type") == BOOTSTRAP_INSERT)
        .select(F.col("id").alias("_bo_order"), F.col("user_id").alias("_bo_user"),
                F.col("province_id").alias("_bo_province"), "ts", "data_text"),
        ["_bo_order"], ["ts", "data_text"]).drop("ts", "data_text")


def _order_moves(orders: DataFrame, status: str, prefix: str) -> DataFrame:
    """The first same-day move of each order into ``status``, per local day."""
    moves = transitions(orders, "order_status", status).select(
        F.col("id").alias(f"{prefix}_order"), F.col("ts_day").alias(f"{prefix}_day"),
        F.col("user_id").alias(f"{prefix}_user"), F.col("province_id").alias(f"{prefix}_province"),
        "ts", "data_text")
    return earliest_per_key(moves, [f"{prefix}_order", f"{prefix}_day"], ["ts", "data_text"]) \
        .drop("ts", "data_text")


def refund_requests(refunds: DataFrame, orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per refund request with province and decoded type and reason.

    Bootstrap requests take the province of the order's bootstrap image; live
    requests take it only from a same-day move of the order to refunding.
    """
    req = earliest_per_key(
        inserted_rows(refunds).select(
            "id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
            "refund_reason_type", "refund_reason_txt", "create_time", "type", "ts", "ts_day",
            "data_text"),
        ["id"], ["ts", "data_text"])
    boot = _order_bootstrap_image(orders)
    moves = _order_moves(orders, ORDER_REFUNDING, "_mv")
    df = (req.join(boot, req["order_id"] == boot["_bo_order"], "left")
          .join(moves, (req["order_id"] == moves["_mv_order"]) & (req["ts_day"] == moves["_mv_day"]),
                "left"))
    df = decode(df, dictionary, "refund_type", REFUND_TYPE, "refund_type_name")
    df = decode(df, dictionary, "refund_reason_type", REFUND_REASON, "refund_reason_type_name")
    province = F.when(F.col("type") == BOOTSTRAP_INSERT, F.col("_bo_province")).otherwise(F.col("_mv_province"))
    return df.select(
        "id", "user_id", "order_id", "sku_id", province.alias("province_id"),
        date_of(F.col("create_time")).alias("date_id"), "create_time",
        F.col("refund_type").alias("refund_type_code"), "refund_type_name",
        F.col("refund_reason_type").alias("refund_reason_type_code"), "refund_reason_type_name",
        "refund_reason_txt", "refund_num", "refund_amount",
    )


def refund_payouts(payouts: DataFrame, orders: DataFrame, refunds: DataFrame,
                   dictionary: DataFrame) -> DataFrame:
    """One row per successful refund payout with user, province and refunded quantity.

    Bootstrap payouts take user and province from the order's bootstrap image
    and the quantity from the refund request on (order, SKU).  Live payouts
    take user and province only from a same-day move of the order to
    refunded, and the quantity only from a same-day completion of the refund
    request; otherwise they are NULL.
    """
    events = (state_events(payouts, "refund_status", PAYMENT_SUCCEEDED)
              .select("id", "order_id", "sku_id", "payment_type", "callback_time", "total_amount",
                      "is_bootstrap", "ts", "ts_day", "data_text"))
    events = earliest_per_key(events, ["id"], ["ts", "data_text"])
    boot = _order_bootstrap_image(orders)
    moves = _order_moves(orders, ORDER_REFUNDED, "_mv")
    requested = (inserted_rows(refunds)
                 .groupBy(F.col("order_id").alias("_rq_order"), F.col("sku_id").alias("_rq_sku"))
                 .agg(F.min_by(F.col("refund_num"), F.struct("ts", "id")).alias("_rq_num")))
    done = (transitions(refunds, "refund_status", REFUND_DONE)
            .groupBy(F.col("order_id").alias("_dn_order"), F.col("sku_id").alias("_dn_sku"),
                     F.col("ts_day").alias("_dn_day"))
            .agg(F.min_by(F.col("refund_num"), F.struct("ts", "id")).alias("_dn_num")))
    df = (events.join(boot, events["order_id"] == boot["_bo_order"], "left")
          .join(moves, (events["order_id"] == moves["_mv_order"]) & (events["ts_day"] == moves["_mv_day"]),
                "left")
          .join(requested, (events["order_id"] == requested["_rq_order"])
                & (events["sku_id"] == requested["_rq_sku"]), "left")
          .join(done, (events["order_id"] == done["_dn_order"]) & (events["sku_id"] == done["_dn_sku"])
                & (events["ts_day"] == done["_dn_day"]), "left"))
    df = decode(df, dictionary, "payment_type", PAYMENT_TYPE, "payment_type_name")
    boot_ = F.col("is_bootstrap")
    return df.select(
        "id",
        F.when(boot_, F.col("_bo_user")).otherwise(F.col("_mv_user")).alias("user_id"),
        "order_id", "sku_id",
        F.when(boot_, F.col("_bo_province")).otherwise(F.col("_mv_province")).alias("province_id"),
        F.col("payment_type").alias("payment_type_code"), "payment_type_name",
        date_of(F.col("callback_time")).alias("date_id"), "callback_time",
        F.when(boot_, F.col("_rq_num")).otherwise(F.col("_dn_num")).alias("refund_num"),
        F.col("total_amount").alias("refund_amount"),
    )


def order_status_changes(status_log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per order status change, with the status decoded.

    Envelopes that repeat a change in all four fields count once; a status
    reached twice under two ids gives two rows.
    """
    rows = inserted_rows(status_log).select("id", "order_id", "order_status", "operate_time").distinct()
    df = decode(rows, dictionary, "order_status", ORDER_STATUS, "order_status_name")
    return df.select("id", "order_id", F.col("order_status").alias("order_status_code"), "order_status_name",
                     date_of(F.col("operate_time")).alias("date_id"), "operate_time")


# Times of an order's way, by the status that they are the first time of.
ORDER_TIMES = {"placed_time": ORDER_PLACED, "paid_time": ORDER_PAID, "cancelled_time": ORDER_CANCELLED,
               "completed_time": ORDER_COMPLETED, "refund_requested_time": ORDER_REFUNDING,
               "refunded_time": ORDER_REFUNDED}


def order_flow(status_changes: DataFrame, orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per order: when it reached each status, its latest status, and the seconds between.

    User, province and amount come from the order's first row image; an order
    without one keeps its row.  Changes without an order or a time are left out.
    """
    code = F.col("order_status_code")
    flow = (status_changes.where(F.col("order_id").isNotNull() & F.col("operate_time").isNotNull()).groupBy("order_id")
            .agg(*[F.min(F.when(code == status, F.col("operate_time"))).alias(name) for name, status in ORDER_TIMES.items()],
                 F.max(F.struct("operate_time", "order_status_code")).alias("_last"))
            .withColumn("last_status_code", F.col("_last.order_status_code")))
    heads = earliest_per_key(
        inserted_rows(orders).select(F.col("id").alias("_order"), "user_id", "province_id", "total_amount", "ts", "data_text"),
        ["_order"], ["ts", "data_text"])
    df = decode(flow.join(heads, flow["order_id"] == heads["_order"], "left"), dictionary, "last_status_code",
                ORDER_STATUS, "last_status_name")

    def seconds(first: str, then: str) -> Column:
        return F.col(then).try_cast("timestamp").cast("bigint") - F.col(first).try_cast("timestamp").cast("bigint")

    return df.select("order_id", "user_id", "province_id", "total_amount", *ORDER_TIMES, "last_status_code",
                     "last_status_name", seconds("placed_time", "paid_time").alias("pay_seconds"),
                     seconds("paid_time", "completed_time").alias("complete_seconds"),
                     seconds("refund_requested_time", "refunded_time").alias("refund_seconds"))


def cart_additions(carts: DataFrame, dictionary: DataFrame, day: str) -> DataFrame:
    """One row per cart addition: new cart rows and increases of a row's quantity.

    Bootstrap rows count their full quantity at ``create_time``; live inserts
    their full quantity, and quantity increases their difference, at the
    change time.
    """
    env = carts.where(F.col("ts").isNotNull() & (F.col("ts_day") <= day))
    amount = increment("sku_num")
    is_boot = F.col("type") == BOOTSTRAP_INSERT
    when = F.when(is_boot, F.col("create_time")).otherwise(F.col("ts_time"))
    df = (env.withColumn("_num", amount).where(F.col("_num").isNotNull())
          .withColumn("_time", when))
    df = decode(df, dictionary, "source_type", TRAFFIC_SOURCE, "source_type_name")
    return df.select("id", "user_id", "sku_id", date_of(F.col("_time")).alias("date_id"),
                     F.col("_time").alias("create_time"), "source_id",
                     F.col("source_type").alias("source_type_code"), "source_type_name",
                     F.col("_num").alias("sku_num"))


def open_cart(cart: DataFrame) -> DataFrame:
    """Cart rows not yet ordered, from one day's cart snapshot."""
    return cart.where(F.col("is_ordered") == "0").select("id", "user_id", "sku_id", "sku_name", "sku_num")


def _first_insert(changes: DataFrame, columns: list[str]) -> DataFrame:
    rows = inserted_rows(changes, INSERT_TYPES).select(*columns, "ts", "data_text")
    return earliest_per_key(rows, ["id"], ["ts", "data_text"]).drop("ts", "data_text")


def coupon_claims(coupon_use: DataFrame) -> DataFrame:
    """One row per coupon claimed by a user."""
    df = _first_insert(coupon_use, ["id", "coupon_id", "user_id", "get_time"])
    return df.select("id", "coupon_id", "user_id", date_of(F.col("get_time")).alias("date_id"),
                     "get_time")


def coupon_uses(coupon_use: DataFrame, column: str, alias: str) -> DataFrame:
    """One row per coupon use stamped by ``column`` (``using_time`` or ``used_time``).

    Bootstrap rows with the time set, and updates whose ``old`` names the
    column (even with a NULL previous value).
    """
    boot = (F.col("type") == BOOTSTRAP_INSERT) & F.col(column).isNotNull()
    upd = (F.col("type") == UPDATE) & F.map_contains_key(F.col("old"), F.lit(column))
    df = coupon_use.where(boot | upd)
    return df.select("id", "coupon_id", "user_id", "order_id",
                     date_of(F.col(column)).alias("date_id"), F.col(column).alias(alias))


def favourites(favor: DataFrame) -> DataFrame:
    """One row per product added to favourites; cancellations are ignored."""
    df = _first_insert(favor, ["id", "user_id", "sku_id", "create_time"])
    return df.select("id", "user_id", "sku_id", date_of(F.col("create_time")).alias("date_id"),
                     "create_time")


def reviews(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per product review with the rating decoded."""
    df = _first_insert(comments, ["id", "user_id", "sku_id", "order_id", "create_time", "appraise"])
    df = decode(df, dictionary, "appraise", RATING, "appraise_name")
    return df.select("id", "user_id", "sku_id", "order_id",
                     date_of(F.col("create_time")).alias("date_id"), "create_time",
                     F.col("appraise").alias("appraise_code"), "appraise_name")
