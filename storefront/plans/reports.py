"""Reports: day-``D`` figures over 1-, 7- and 30-day horizons.

Each report has ``dt = D``.  One-day figures read the daily summaries of
``D``; 7- and 30-day figures read the trailing summaries, so no report scans
more than 30 daily partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.numeric import rate, truncated_mean
from storefront.functions.text import step_label
from storefront.functions.time import shift_day
from storefront.operators.enrich import lookup
from storefront.operators.horizons import explode_horizons, first_day, unpivot_horizons
from storefront.operators.metrics import align_metrics, repeat_rate, top_k_per_group
from storefront.operators.sessions import SLICE_MS, path_steps

MONEY = "decimal(16,2)"
LAST_PAGE = "null"


def _dt(day: str) -> Column:
    return F.lit(day).alias("dt")


def traffic_stats_by_channel(sessions_1d: DataFrame, day: str) -> DataFrame:
    """Per horizon and channel: visitors, mean session seconds and pages, sessions, bounce share."""
    rows = explode_horizons(sessions_1d, "dt", day)
    agg = rows.groupBy("recent_days", "channel").agg(
        F.count_distinct("mid_id").alias("uv_count"),
        truncated_mean(F.sum("during_time_1d"), F.count("during_time_1d"), 1000).alias("avg_duration_sec"),
        truncated_mean(F.sum("page_count_1d"), F.count("page_count_1d")).alias("avg_page_count"),
        F.count(F.lit(1)).alias("sv_count"),
        rate(F.count_if(F.col("page_count_1d") == 1), F.count(F.lit(1))).alias("bounce_rate"),
    )
    return agg.select(_dt(day), "recent_days", "channel", "uv_count", "avg_duration_sec",
                      "avg_page_count", "sv_count", "bounce_rate")


def page_path(views: DataFrame, day: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per horizon: counts of page-to-page hops labelled by step position.

    Steps are numbered within (day, device, session) by (ts, page_id); the
    last view of a session hops to the text ``'null'``.  Sessions never span
    days, so views are cut to the 30-day window before numbering.
    """
    recent = views.where((F.col("date_id") >= first_day(day, 30)) & (F.col("date_id") <= day))
    steps = path_steps(recent, ["date_id", "mid_id", "session_id"], "ts", "page_id", "page_id",
                       slice_ms=slice_ms)
    hops = steps.select(
        "date_id",
        step_label(F.col("step"), F.col("page_id")).alias("source"),
        F.when(F.col("has_next"), step_label(F.col("step") + 1, F.col("next_value")))
        .otherwise(F.lit(LAST_PAGE)).alias("target"),
    )
    rows = explode_horizons(hops, "date_id", day)
    return (rows.groupBy("recent_days", "source", "target")
            .agg(F.count(F.lit(1)).alias("path_count"))
            .select(_dt(day), "recent_days", "source", "target", "path_count"))


def user_change(login_td: DataFrame, login_td_before: DataFrame, day: str,
                churn_days: int = 7, back_days: int = 8) -> DataFrame:
    """Churned users (last login exactly ``churn_days`` ago) and returning users
    (logged in today after at least ``back_days`` away)."""
    churn_day = shift_day(day, -churn_days)
    back_limit = shift_day(day, -back_days)
    today = login_td.select("user_id", F.col("login_date_last").alias("_now"))
    before = login_td_before.select(F.col("user_id").alias("_u"), F.col("login_date_last").alias("_prev"))
    joined = today.join(before, today["user_id"] == before["_u"], "left")
    return joined.agg(
        F.count_if(F.col("_now") == churn_day).alias("user_churn_count"),
        F.count_if((F.col("_now") == day) & (F.col("_prev") <= back_limit)).alias("user_back_count"),
    ).select(_dt(day), "user_churn_count", "user_back_count")


def user_retention(registrations: DataFrame, login_td: DataFrame, day: str,
                   cohort_days: int = 7) -> DataFrame:
    """For each registration day of the past week: cohort size, users active today, rate x 100."""
    cohorts = registrations.where((F.col("date_id") >= shift_day(day, -cohort_days))
                                  & (F.col("date_id") <= shift_day(day, -1)))
    joined = cohorts.join(login_td.select(F.col("user_id").alias("_u"), "login_date_last"),
                          cohorts["user_id"] == F.col("_u"), "inner")
    agg = joined.groupBy(F.col("date_id").alias("create_date")).agg(
        F.count_if(F.col("login_date_last") == day).alias("retention_count"),
        F.count(F.lit(1)).alias("new_user_count"))
    return agg.select(
        _dt(day), "create_date",
        F.datediff(F.lit(day).cast("date"), F.col("create_date").cast("date")).cast("int").alias("retention_day"),
        "retention_count", "new_user_count",
        rate(F.col("retention_count"), F.col("new_user_count"), 100).alias("retention_rate"))


def user_stats(registrations: DataFrame, login_td: DataFrame, day: str) -> DataFrame:
    """Per horizon: new registrations and active users; a horizon empty on either side has no row."""
    new = (explode_horizons(registrations, "date_id", day).groupBy("recent_days")
           .agg(F.count(F.lit(1)).alias("new_user_count")))
    active = (explode_horizons(login_td, "login_date_last", day).groupBy("recent_days")
              .agg(F.count(F.lit(1)).alias("active_user_count")))
    return new.join(active, "recent_days").select(_dt(day), "recent_days", "new_user_count",
                                                  "active_user_count")


def _one_day_count(df: DataFrame, day: str, name: str, where: Column | None = None) -> DataFrame:
    rows = df.where(F.col("dt") == day)
    if where is not None:
        rows = rows.where(where)
    return rows.agg(F.count(F.lit(1)).alias(name)).select(F.lit(1).cast("bigint").alias("recent_days"), name)


def _trailing_count(nd: DataFrame, measure: str, name: str) -> DataFrame:
    long = unpivot_horizons(nd, [], [measure])
    return (long.groupBy("recent_days")
            .agg(F.count_if(F.col(measure) > 0).alias(name)))


def user_action(visitor_1d: DataFrame, visitor_nd: DataFrame, cart_1d: DataFrame,
                cart_nd: DataFrame, order_1d: DataFrame, order_nd: DataFrame,
                payment_1d: DataFrame, payment_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon: home and detail visitors, and users who added to cart, ordered and paid.

    The five counts are independent: a later step need not follow an earlier
    one.  One-day figures always give a row; a 7- or 30-day horizon needs rows
    on every side.
    """
    pages = F.col("page_id").isin("home", "good_detail")
    v1 = (visitor_1d.where((F.col("dt") == day) & pages)
          .agg(F.sum(F.when(F.col("page_id") == "home", 1).otherwise(0)).cast("bigint").alias("home_count"),
               F.sum(F.when(F.col("page_id") == "good_detail", 1).otherwise(0)).cast("bigint")
               .alias("good_detail_count"))
          .select(F.lit(1).cast("bigint").alias("recent_days"), "home_count", "good_detail_count"))
    vn = (unpivot_horizons(visitor_nd.where(pages), ["page_id"], ["view_count"])
          .groupBy("recent_days")
          .agg(F.count_if((F.col("page_id") == "home") & (F.col("view_count") > 0)).alias("home_count"),
               F.count_if((F.col("page_id") == "good_detail") & (F.col("view_count") > 0))
               .alias("good_detail_count")))
    visitors = v1.unionByName(vn)
    cart = _one_day_count(cart_1d, day, "cart_count").unionByName(
        _trailing_count(cart_nd, "cart_add_count", "cart_count"))
    orders = _one_day_count(order_1d, day, "order_count").unionByName(
        _trailing_count(order_nd, "order_count", "order_count"))
    pays = _one_day_count(payment_1d, day, "payment_count").unionByName(
        _trailing_count(payment_nd, "payment_count", "payment_count"))
    df = visitors.join(cart, "recent_days").join(orders, "recent_days").join(pays, "recent_days")
    return df.select(_dt(day), "recent_days", "home_count", "good_detail_count", "cart_count",
                     "order_count", "payment_count")


def new_buyer_stats(order_td: DataFrame, payment_td: DataFrame, day: str,
                    horizons=(1, 7, 30)) -> DataFrame:
    """Per horizon: users whose first order, and first payment, fall inside it."""
    firsts = (order_td.select(F.col("order_date_first").alias("first"), F.lit("order").alias("kind"))
              .unionByName(payment_td.select(F.col("payment_date_first").alias("first"),
                                             F.lit("payment").alias("kind"))))
    def inside(n):
        return (F.col("first") >= first_day(day, n)) & (F.col("first") <= day)

    aggs = []
    for n in horizons:
        aggs.append(F.count_if((F.col("kind") == "order") & inside(n)).alias(f"o{n}"))
        aggs.append(F.count_if((F.col("kind") == "payment") & inside(n)).alias(f"p{n}"))
    one = firsts.agg(*aggs)
    items = F.array(*[F.struct(F.lit(n).cast("bigint").alias("recent_days"),
                               F.col(f"o{n}").alias("new_order_user_count"),
                               F.col(f"p{n}").alias("new_payment_user_count")) for n in horizons])
    return one.select(F.inline(items)).select(_dt(day), "recent_days", "new_order_user_count",
                                              "new_payment_user_count")


def repeat_purchase_by_tm(user_sku_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and brand: share of the brand's buyers who bought it at least twice."""
    long = unpivot_horizons(user_sku_nd, ["user_id", "tm_id", "tm_name"], ["order_count"])
    out = repeat_rate(long, ["recent_days", "tm_id", "tm_name"], "user_id", "order_count",
                      "order_repeat_rate")
    return out.select(_dt(day), "recent_days", "tm_id", "tm_name", "order_repeat_rate")


def _trade_side(one_day: DataFrame, trailing: DataFrame, day: str, keys: list[str], measure: str,
                count_name: str, user_name: str) -> DataFrame:
    d1 = (one_day.where(F.col("dt") == day)
          .select(F.lit(1).cast("bigint").alias("recent_days"), "user_id", *keys,
                  F.col(f"{measure}_1d").alias("_m")))
    dn = unpivot_horizons(trailing, ["user_id", *keys], [measure]).withColumnRenamed(measure, "_m")
    rows = d1.unionByName(dn.select("recent_days", "user_id", *keys, "_m"))
    return (rows.groupBy("recent_days", *keys)
            .agg(F.sum("_m").cast("bigint").alias(count_name),
                 F.count_distinct(F.when(F.col("_m") > 0, F.col("user_id"))).alias(user_name)))


def trade_stats_by(keys: list[str], orders_1d: DataFrame, orders_nd: DataFrame,
                   refunds_1d: DataFrame, refunds_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and ``keys``: order lines, buyers, refund requests and refunding users.

    Order and refund sides are aligned by a full outer join; a missing side
    counts 0 and NULL keys never match.
    """
    orders = _trade_side(orders_1d, orders_nd, day, keys, "order_count", "order_count",
                         "order_user_count")
    refunds = _trade_side(refunds_1d, refunds_nd, day, keys, "order_refund_count",
                          "order_refund_count", "order_refund_user_count")
    df = align_metrics(orders, refunds, ["recent_days", *keys],
                       ["order_count", "order_user_count", "order_refund_count",
                        "order_refund_user_count"])
    return df.select(_dt(day), "recent_days", *keys, "order_count", "order_user_count",
                     "order_refund_count", "order_refund_user_count")


CATEGORY_PATH = ["category1_id", "category1_name", "category2_id", "category2_name",
                 "category3_id", "category3_name"]


def sku_cart_num_top3_by_cate(open_cart: DataFrame, skus: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Per category path: SKUs ranked 1..k by units in open carts, ties included."""
    units = open_cart.groupBy("sku_id").agg(F.sum("sku_num").alias("cart_num"))
    names = skus.select(F.col("id").alias("_sku"), "sku_name", *CATEGORY_PATH)
    df = units.join(names, units["sku_id"] == names["_sku"], "left")
    ranked = top_k_per_group(df, ["category1_id", "category2_id", "category3_id"], "cart_num", k)
    return ranked.select(_dt(day), *CATEGORY_PATH, "sku_id", "sku_name",
                         F.col("cart_num").cast("bigint").alias("cart_num"), "rk")


def _side_totals(one_day: DataFrame, trailing: DataFrame, day: str, measure_total: str | None,
                 measure_count: str, total_name: str | None, count_name: str,
                 user_name: str) -> DataFrame:
    aggs1 = []
    aggsn = []
    if measure_total is not None:
        aggs1.append(F.sum(f"{measure_total}_1d").cast(MONEY).alias(total_name))
        aggsn.append(F.sum(measure_total).cast(MONEY).alias(total_name))
    aggs1 += [F.sum(f"{measure_count}_1d").cast("bigint").alias(count_name),
              F.count_if(F.col(f"{measure_count}_1d") > 0).alias(user_name)]
    aggsn += [F.sum(measure_count).cast("bigint").alias(count_name),
              F.count_if(F.col(measure_count) > 0).alias(user_name)]
    d1 = (one_day.where(F.col("dt") == day).agg(*aggs1)
          .select(F.lit(1).cast("bigint").alias("recent_days"), "*"))
    measures = [m for m in (measure_total, measure_count) if m is not None]
    dn = unpivot_horizons(trailing, [], measures).groupBy("recent_days").agg(*aggsn)
    return d1.unionByName(dn)


def trade_stats(order_1d: DataFrame, order_nd: DataFrame, refund_1d: DataFrame,
                refund_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon: final order amount, orders, buyers, refund requests and refunding users."""
    orders = _side_totals(order_1d, order_nd, day, "order_total_amount", "order_count",
                          "order_total_amount", "order_count", "order_user_count")
    refunds = _side_totals(refund_1d, refund_nd, day, None, "order_refund_count", None,
                           "order_refund_count", "order_refund_user_count")
    return orders.join(refunds, "recent_days").select(
        _dt(day), "recent_days", "order_total_amount", "order_count", "order_user_count",
        "order_refund_count", "order_refund_user_count")


PROVINCE_KEYS = ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"]


def order_by_province(province_1d: DataFrame, province_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and province: orders and final order amount."""
    d1 = province_1d.where(F.col("dt") == day).select(
        F.lit(1).cast("bigint").alias("recent_days"), *PROVINCE_KEYS,
        F.col("order_count_1d").alias("order_count"),
        F.col("order_total_amount_1d").alias("order_total_amount"))
    dn = unpivot_horizons(province_nd, PROVINCE_KEYS, ["order_count", "order_total_amount"])
    return d1.unionByName(dn.select(*d1.columns)).select(
        _dt(day), "recent_days", *PROVINCE_KEYS, F.col("order_count").cast("bigint").alias("order_count"),
        F.col("order_total_amount").cast(MONEY).alias("order_total_amount"))


def coupon_stats(coupon_nd: DataFrame, day: str) -> DataFrame:
    """Per recent coupon: coupon discount as a share of the original amount."""
    return coupon_nd.select(_dt(day), "coupon_id", "coupon_name", "start_date",
                            F.col("benefit_rule").alias("coupon_rule"),
                            rate(F.col("coupon_reduce_amount_30d"), F.col("original_amount_30d"))
                            .alias("reduce_rate"))


def activity_stats(activity_nd: DataFrame, day: str) -> DataFrame:
    """Per recent promotion: promotion discount as a share of the original amount."""
    return activity_nd.select(_dt(day), "activity_id", "activity_name", "start_date",
                              rate(F.col("activity_reduce_amount_30d"), F.col("original_amount_30d"))
                              .alias("reduce_rate"))


def sku_conversion_stats(facts: dict[str, DataFrame], skus: DataFrame, day: str) -> DataFrame:
    """Per horizon and SKU: how many rows each fact has, to see where shoppers drop out.

    ``facts`` maps each count's name to the fact's ``sku_id`` and ``date_id``.
    All facts are stacked and counted per SKU and day first, so the horizons
    repeat only these counts.
    """
    stacked = None
    for name, rows in facts.items():
        rows = rows.where(F.col("sku_id").isNotNull() & F.col("date_id").between(first_day(day, 30), day))
        rows = rows.select("sku_id", "date_id", F.lit(name).alias("fact"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    daily = stacked.groupBy("sku_id", "date_id").agg(*[F.count_if(F.col("fact") == name).alias(name) for name in facts])
    counts = explode_horizons(daily, "date_id", day).groupBy("recent_days", "sku_id").agg(*[F.sum(name).alias(name) for name in facts])
    named = lookup(counts, skus, "sku_id", "id", {"sku_name": "sku_name"})
    return named.select(_dt(day), "recent_days", "sku_id", "sku_name", *facts)


def sku_bought_together(lines: DataFrame, day: str, k: int = 10, days: int = 30) -> DataFrame:
    """For each SKU, the ``k`` others most often bought in the same order, ties included.

    ``lift`` compares the pair's orders with those to expect if both SKUs were
    bought independently.  Pairs are counted once and turned around afterwards;
    they combine within each task, so a popular SKU doesn't gather in one.
    """
    bought = (lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()
                          & F.col("date_id").between(first_day(day, days), day)).select("order_id", "sku_id").distinct())
    orders = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    one, two = bought.alias("one"), bought.alias("two")
    pairs = (one.join(two, (F.col("one.order_id") == F.col("two.order_id")) & (F.col("one.sku_id") < F.col("two.sku_id")))
             .groupBy(F.col("one.sku_id").alias("a"), F.col("two.sku_id").alias("b")).agg(F.count(F.lit(1)).alias("pair_order_count")))
    both = F.array(F.struct(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id")),
                   F.struct(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id")))
    top = top_k_per_group(pairs.select("pair_order_count", F.inline(both)), ["sku_id"], "pair_order_count", k)
    own = orders.select(F.col("sku_id").alias("_own"), F.col("n").alias("order_count"))
    other = orders.select(F.col("sku_id").alias("_other"), F.col("n").alias("_other_count"))
    df = top.join(own, F.col("sku_id") == F.col("_own")).join(other, F.col("other_sku_id") == F.col("_other"))
    pair, expected = F.col("pair_order_count").cast("double"), F.col("order_count").cast("double") * F.col("_other_count")
    return df.select(_dt(day), "sku_id", "other_sku_id", "pair_order_count", "order_count",
                     (pair / F.col("order_count")).alias("pair_share"), (pair * total / expected).alias("lift"), "rk")
