"""Summaries: per-day (``_1d``), trailing 7/30-day (``_nd``) and to-date
(``_td``) aggregates of the facts.

Daily summaries aggregate before they join a dimension, so the join sees one
row per group instead of one per event.  Trailing summaries read only the
last 30 daily partitions and compute every horizon in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.time import date_of, shift_day
from storefront.operators.enrich import lookup
from storefront.operators.horizons import rollup_trailing
from storefront.sources.sinks import DAY_PART, laid_by_day

MONEY = "decimal(16,2)"

SKU_NAMES = {"sku_name": "sku_name", "category1_id": "category1_id",
             "category1_name": "category1_name", "category2_id": "category2_id",
             "category2_name": "category2_name", "category3_id": "category3_id",
             "category3_name": "category3_name", "tm_id": "tm_id", "tm_name": "tm_name"}
SKU_NAME_COLUMNS = list(SKU_NAMES.values())
PROVINCE_COLUMNS = ["province_name", "area_code", "iso_code", "iso_3166_2"]


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY)


def _four_amounts(suffix: str) -> list[Column]:
    """Original, promotion, coupon and final amounts; NULL discounts count as 0."""
    return [
        _money_sum(F.col("split_original_amount")).alias(f"order_original_amount_{suffix}"),
        _money_sum(F.coalesce(F.col("split_activity_amount"), F.lit(0))).alias(f"activity_reduce_amount_{suffix}"),
        _money_sum(F.coalesce(F.col("split_coupon_amount"), F.lit(0))).alias(f"coupon_reduce_amount_{suffix}"),
        _money_sum(F.col("split_total_amount")).alias(f"order_total_amount_{suffix}"),
    ]


def named_skus(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the product, category and brand names of each row's SKU."""
    return lookup(df, skus, "sku_id", "id", SKU_NAMES)


def _upto(df: DataFrame, day: str, col: str = "date_id") -> DataFrame:
    return df.where(F.col(col) <= day)


def user_sku_order_1d(lines: DataFrame, skus: DataFrame, day: str) -> DataFrame:
    """Per user, SKU and day: order lines, units and four amounts, with SKU names."""
    agg = (_upto(lines, day).groupBy("user_id", "sku_id", F.col("date_id").alias("dt"))
           .agg(F.count(F.lit(1)).alias("order_count_1d"), F.sum("sku_num").alias("order_num_1d"),
                *_four_amounts("1d")))
    df = lookup(agg, skus, "sku_id", "id", SKU_NAMES)
    return df.select("user_id", "sku_id", "dt", *SKU_NAME_COLUMNS, "order_count_1d", "order_num_1d",
                     "order_original_amount_1d", "activity_reduce_amount_1d",
                     "coupon_reduce_amount_1d", "order_total_amount_1d")


def user_sku_refund_1d(requests: DataFrame, skus: DataFrame, day: str) -> DataFrame:
    """Per user, SKU and day: refund requests, units and amount, with SKU names."""
    agg = (_upto(requests, day).groupBy("user_id", "sku_id", F.col("date_id").alias("dt"))
           .agg(F.count(F.lit(1)).alias("order_refund_count_1d"),
                F.sum("refund_num").alias("order_refund_num_1d"),
                _money_sum(F.col("refund_amount")).alias("order_refund_amount_1d")))
    df = lookup(agg, skus, "sku_id", "id", SKU_NAMES)
    return df.select("user_id", "sku_id", "dt", *SKU_NAME_COLUMNS, "order_refund_count_1d",
                     "order_refund_num_1d", "order_refund_amount_1d")


def user_order_1d(lines: DataFrame, day: str) -> DataFrame:
    """Per user and day: distinct orders, units and four amounts."""
    return (_upto(lines, day).groupBy("user_id", F.col("date_id").alias("dt"))
            .agg(F.count_distinct("order_id").alias("order_count_1d"),
                 F.sum("sku_num").alias("order_num_1d"), *_four_amounts("1d")))


def user_cart_add_1d(additions: DataFrame, day: str) -> DataFrame:
    """Per user and day: cart additions and units added."""
    return (_upto(additions, day).groupBy("user_id", F.col("date_id").alias("dt"))
            .agg(F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").alias("cart_add_num_1d")))


def user_payment_1d(paid: DataFrame, day: str) -> DataFrame:
    """Per user and day: distinct paid orders, paid units and amount."""
    return (_upto(paid, day).groupBy("user_id", F.col("date_id").alias("dt"))
            .agg(F.count_distinct("order_id").alias("payment_count_1d"),
                 F.sum("sku_num").alias("payment_num_1d"),
                 _money_sum(F.col("split_payment_amount")).alias("payment_amount_1d")))


def user_refund_1d(requests: DataFrame, day: str) -> DataFrame:
    """Per user and day: refund requests, units and amount."""
    return (_upto(requests, day).groupBy("user_id", F.col("date_id").alias("dt"))
            .agg(F.count(F.lit(1)).alias("order_refund_count_1d"),
                 F.sum("refund_num").alias("order_refund_num_1d"),
                 _money_sum(F.col("refund_amount")).alias("order_refund_amount_1d")))


def province_order_1d(lines: DataFrame, provinces: DataFrame, day: str) -> DataFrame:
    """Per province and day: distinct orders and four amounts, with province names."""
    agg = (_upto(lines, day).groupBy("province_id", F.col("date_id").alias("dt"))
           .agg(F.count_distinct("order_id").alias("order_count_1d"), *_four_amounts("1d")))
    df = lookup(agg, provinces, "province_id", "id", {c: c for c in PROVINCE_COLUMNS})
    return df.select("province_id", "dt", *PROVINCE_COLUMNS, "order_count_1d",
                     "order_original_amount_1d", "activity_reduce_amount_1d",
                     "coupon_reduce_amount_1d", "order_total_amount_1d")


SESSION_KEYS = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"]


def session_page_view_1d(views: DataFrame) -> DataFrame:
    """Per session and day: dwell time and pages, with the session's device attributes."""
    return (views.groupBy(*SESSION_KEYS, F.col("date_id").alias("dt"))
            .agg(F.sum("during_time").alias("during_time_1d"),
                 F.count(F.lit(1)).alias("page_count_1d")))


VISITOR_KEYS = ["mid_id", "brand", "model", "operate_system", "page_id"]


def page_visitor_1d(views: DataFrame) -> DataFrame:
    """Per device, page and day: dwell time and views.

    Views that share a ``record_id``, where they have one, are copies and count once.
    The result lies by day (see :func:`~storefront.sources.sinks.laid_by_day`).

    Most devices see a page once a day, so hashing the groups would hold nearly all views of a task, twice.
    Views are sorted once instead; dropping copies and summing both follow that order.
    """
    copies = "record_id" in views.columns
    order = "record_id" if copies else "during_time"
    views = laid_by_day(views.select(*VISITOR_KEYS, "date_id", "during_time", *(["record_id"] if copies else [])),
                        "date_id", ["mid_id", "page_id"])
    group = Window.partitionBy("date_id", DAY_PART, *VISITOR_KEYS).orderBy(order)
    if copies:
        views = (views.withColumn("_before", F.lag("record_id").over(group))
                 .where(F.col("_before").isNull() | (F.col("_before") != F.col("record_id"))))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (views.select(*VISITOR_KEYS, F.col("date_id").alias("dt"),
                         F.sum("during_time").over(whole).alias("during_time_1d"),
                         F.count(F.lit(1)).over(whole).alias("view_count_1d"),
                         F.row_number().over(group).alias("_place"))
            .where(F.col("_place") == 1).drop("_place"))


def _trailing(daily: DataFrame, keys: list[str], measures: dict[str, str], day: str) -> DataFrame:
    out = rollup_trailing(daily, keys, measures, day)
    casts = []
    for c in out.columns:
        if c in keys or c == "dt":
            casts.append(F.col(c))
        else:
            src = next(s for s, stem in measures.items() if c.startswith(stem + "_"))
            casts.append(F.col(c).cast(daily.schema[src].dataType).alias(c))
    return out.select(*casts)


ORDER_MEASURES = {"order_count_1d": "order_count", "order_num_1d": "order_num",
                  "order_original_amount_1d": "order_original_amount",
                  "activity_reduce_amount_1d": "activity_reduce_amount",
                  "coupon_reduce_amount_1d": "coupon_reduce_amount",
                  "order_total_amount_1d": "order_total_amount"}
REFUND_MEASURES = {"order_refund_count_1d": "order_refund_count",
                   "order_refund_num_1d": "order_refund_num",
                   "order_refund_amount_1d": "order_refund_amount"}


def user_sku_order_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id", "sku_id", *SKU_NAME_COLUMNS], ORDER_MEASURES, day)


def user_sku_refund_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id", "sku_id", *SKU_NAME_COLUMNS], REFUND_MEASURES, day)


def user_order_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id"], ORDER_MEASURES, day)


def user_cart_add_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id"], {"cart_add_count_1d": "cart_add_count",
                                          "cart_add_num_1d": "cart_add_num"}, day)


def user_payment_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id"], {"payment_count_1d": "payment_count",
                                          "payment_num_1d": "payment_num",
                                          "payment_amount_1d": "payment_amount"}, day)


def user_refund_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, ["user_id"], REFUND_MEASURES, day)


def province_order_nd(daily: DataFrame, day: str) -> DataFrame:
    measures = {k: v for k, v in ORDER_MEASURES.items() if k != "order_num_1d"}
    return _trailing(daily, ["province_id", *PROVINCE_COLUMNS], measures, day)


def page_visitor_nd(daily: DataFrame, day: str) -> DataFrame:
    return _trailing(daily, VISITOR_KEYS, {"during_time_1d": "during_time",
                                           "view_count_1d": "view_count"}, day)


def coupon_order_nd(coupons: DataFrame, lines: DataFrame, day: str) -> DataFrame:
    """Per coupon starting in the last 30 days: 30-day original amount and coupon discount.

    A coupon with no order lines in the window gets NULL amounts.
    """
    first = shift_day(day, -29)
    recent = (coupons.withColumn("start_date", date_of(F.col("start_time")))
              .where(F.col("start_date") >= first))
    used = (lines.where((F.col("date_id") >= first) & (F.col("date_id") <= day)
                        & F.col("coupon_id").isNotNull())
            .groupBy(F.col("coupon_id").alias("_cid"))
            .agg(_money_sum(F.col("split_original_amount")).alias("original_amount_30d"),
                 _money_sum(F.col("split_coupon_amount")).alias("coupon_reduce_amount_30d")))
    df = recent.join(used, recent["id"] == used["_cid"], "left")
    return df.select(F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code",
                     "coupon_type_name", "benefit_rule", "start_date", "original_amount_30d",
                     "coupon_reduce_amount_30d", F.lit(day).alias("dt"))


def activity_order_nd(activity_rules: DataFrame, lines: DataFrame, day: str) -> DataFrame:
    """Per promotion starting in the last 30 days: 30-day original amount and promotion discount."""
    first = shift_day(day, -29)
    per_activity = (activity_rules
                    .groupBy("activity_id")
                    .agg(F.min(F.struct("activity_name", "activity_type_code", "activity_type_name",
                                        "start_time")).alias("a"))
                    .select("activity_id", *[F.col("a")[c].alias(c) for c in
                                             ["activity_name", "activity_type_code",
                                              "activity_type_name", "start_time"]])
                    .withColumn("start_date", date_of(F.col("start_time")))
                    .where(F.col("start_date") >= first))
    used = (lines.where((F.col("date_id") >= first) & (F.col("date_id") <= day)
                        & F.col("activity_id").isNotNull())
            .groupBy(F.col("activity_id").alias("_aid"))
            .agg(_money_sum(F.col("split_original_amount")).alias("original_amount_30d"),
                 _money_sum(F.col("split_activity_amount")).alias("activity_reduce_amount_30d")))
    df = per_activity.join(used, per_activity["activity_id"] == used["_aid"], "left")
    return df.select("activity_id", "activity_name", "activity_type_code", "activity_type_name",
                     "start_date", "original_amount_30d", "activity_reduce_amount_30d",
                     F.lit(day).alias("dt"))


def user_order_td(daily: DataFrame, day: str) -> DataFrame:
    """Per user to date: first and last order day and lifetime totals."""
    return (daily.where(F.col("dt") <= day).groupBy("user_id")
            .agg(F.min("dt").alias("order_date_first"), F.max("dt").alias("order_date_last"),
                 F.sum("order_count_1d").alias("order_count_td"),
                 F.sum("order_num_1d").alias("order_num_td"),
                 _money_sum(F.col("order_original_amount_1d")).alias("original_amount_td"),
                 _money_sum(F.col("activity_reduce_amount_1d")).alias("activity_reduce_amount_td"),
                 _money_sum(F.col("coupon_reduce_amount_1d")).alias("coupon_reduce_amount_td"),
                 _money_sum(F.col("order_total_amount_1d")).alias("total_amount_td"))
            .withColumn("dt", F.lit(day)))


def user_payment_td(daily: DataFrame, day: str) -> DataFrame:
    """Per user to date: first and last payment day and lifetime totals."""
    return (daily.where(F.col("dt") <= day).groupBy("user_id")
            .agg(F.min("dt").alias("payment_date_first"), F.max("dt").alias("payment_date_last"),
                 F.sum("payment_count_1d").alias("payment_count_td"),
                 F.sum("payment_num_1d").alias("payment_num_td"),
                 _money_sum(F.col("payment_amount_1d")).alias("payment_amount_td"))
            .withColumn("dt", F.lit(day)))


def user_login_td(logins: DataFrame, bootstrap_users: DataFrame, bootstrap_day: str,
                  day: str) -> DataFrame:
    """Per user to date: last login day and number of logins.

    At bootstrap every user then known (``bootstrap_users``: ``id``,
    ``create_time``) is seeded with their logins up to that day, or with the
    registration day and a count of 1 if they never logged in.  Later days add
    their logins; users first seen logging in after bootstrap appear then.
    """
    seed_logins = (logins.where(F.col("date_id") <= bootstrap_day)
                   .groupBy(F.col("user_id").alias("_su"))
                   .agg(F.max("date_id").alias("_seed_last"), F.count(F.lit(1)).alias("_seed_count")))
    seed = bootstrap_users.join(seed_logins, bootstrap_users["id"] == seed_logins["_su"], "left").select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("_seed_last"), date_of(F.col("create_time"))).alias("_boot_last"),
        F.coalesce(F.col("_seed_count"), F.lit(1)).cast("bigint").alias("_boot_count"),
    )
    later = (logins.where((F.col("date_id") > bootstrap_day) & (F.col("date_id") <= day))
             .groupBy(F.col("user_id").alias("_lu"))
             .agg(F.max("date_id").alias("_last"), F.count(F.lit(1)).alias("_count")))
    df = seed.join(later, seed["user_id"] == later["_lu"], "full")
    return df.select(
        F.coalesce(F.col("user_id"), F.col("_lu")).alias("user_id"),
        F.coalesce(F.col("_last"), F.col("_boot_last")).alias("login_date_last"),
        (F.coalesce(F.col("_boot_count"), F.lit(0)) + F.coalesce(F.col("_count"), F.lit(0)))
        .cast("bigint").alias("login_count_td"),
        F.lit(day).alias("dt"),
    )
