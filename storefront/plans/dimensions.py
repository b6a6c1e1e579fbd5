"""Dimensions: the product, promotion, coupon, province, calendar and user
tables that facts and reports are described by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.text import ACTIVITY_RULE_TEMPLATES, COUPON_RULE_TEMPLATES, benefit_rule, mask
from storefront.functions.time import OPEN_END
from storefront.operators.cdc import latest_per_key, type_rank
from storefront.operators.enrich import collect_structs, decode, lookup, one_per_key
from storefront.operators.history import versions_from_changes

# Dictionary groups (parent codes) that decode each kind of code.
ORDER_STATUS = "10"
PAYMENT_TYPE = "11"
RATING = "12"
REFUND_REASON = "13"
REFUND_TYPE = "15"
TRAFFIC_SOURCE = "24"
ACTIVITY_TYPE = "31"
COUPON_TYPE = "32"
COUPON_SCOPE = "33"


def sku_full(sku: DataFrame, spu: DataFrame, category3: DataFrame, category2: DataFrame,
             category1: DataFrame, trademark: DataFrame, attrs: DataFrame,
             sale_attrs: DataFrame) -> DataFrame:
    """One row per SKU with product, category path, brand and nested attributes.

    A missing parent gives NULLs from there up, never drops the SKU; a SKU
    without attributes gets NULL rather than an empty array.
    """
    base = one_per_key(sku, "id").select(
        "id", "price", "sku_name", "sku_desc", "weight",
        F.when(F.col("is_sale") == "1", F.lit(True)).when(F.col("is_sale") == "0", F.lit(False))
        .alias("is_sale"),
        "spu_id", "category3_id", "tm_id", "create_time",
    )
    df = lookup(base, spu, "spu_id", "id", {"spu_name": "spu_name"})
    df = lookup(df, category3, "category3_id", "id",
                {"name": "category3_name", "category2_id": "category2_id"})
    df = lookup(df, category2, "category2_id", "id",
                {"name": "category2_name", "category1_id": "category1_id"})
    df = lookup(df, category1, "category1_id", "id", {"name": "category1_name"})
    df = lookup(df, trademark, "tm_id", "id", {"tm_name": "tm_name"})
    attr_sets = collect_structs(attrs, "sku_id", ["attr_id", "value_id", "attr_name", "value_name"],
                                "sku_attr_values").withColumnRenamed("sku_id", "_a_sku")
    sale_sets = collect_structs(sale_attrs, "sku_id",
                                ["sale_attr_id", "sale_attr_value_id", "sale_attr_name",
                                 "sale_attr_value_name"],
                                "sku_sale_attr_values").withColumnRenamed("sku_id", "_s_sku")
    df = (df.join(attr_sets, df["id"] == attr_sets["_a_sku"], "left")
          .join(sale_sets, df["id"] == sale_sets["_s_sku"], "left"))
    return df.select(
        "id", "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id", "spu_name",
        "category3_id", "category3_name", "category2_id", "category2_name", "category1_id",
        "category1_name", "tm_id", "tm_name", "sku_attr_values", "sku_sale_attr_values",
        "create_time",
    )


def coupon_full(coupon: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per coupon with decoded type and scope and its benefit text."""
    df = decode(one_per_key(coupon, "id"), dictionary, "coupon_type", COUPON_TYPE, "coupon_type_name")
    df = decode(df, dictionary, "range_type", COUPON_SCOPE, "range_type_name")
    rule = benefit_rule(F.col("coupon_type"), F.col("condition_amount"), F.col("condition_num"),
                        F.col("benefit_amount"), F.col("benefit_discount"), COUPON_RULE_TEMPLATES)
    return df.select(
        "id", "coupon_name", F.col("coupon_type").alias("coupon_type_code"), "coupon_type_name",
        "condition_amount", "condition_num", "activity_id", "benefit_amount", "benefit_discount",
        rule.alias("benefit_rule"), "create_time", F.col("range_type").alias("range_type_code"),
        "range_type_name", "limit_num", "taken_count", "start_time", "end_time", "operate_time",
        "expire_time",
    )


def activity_full(rule: DataFrame, activity: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per promotion rule with its promotion, decoded type and benefit text."""
    df = lookup(one_per_key(rule, "id"), activity, "activity_id", "id",
                {"activity_name": "activity_name", "activity_desc": "activity_desc",
                 "start_time": "start_time", "end_time": "end_time", "create_time": "create_time"})
    df = decode(df, dictionary, "activity_type", ACTIVITY_TYPE, "activity_type_name")
    text = benefit_rule(F.col("activity_type"), F.col("condition_amount"), F.col("condition_num"),
                        F.col("benefit_amount"), F.col("benefit_discount"), ACTIVITY_RULE_TEMPLATES)
    return df.select(
        F.col("id").alias("activity_rule_id"), "activity_id", "activity_name",
        F.col("activity_type").alias("activity_type_code"), "activity_type_name", "activity_desc",
        "start_time", "end_time", "create_time", "condition_amount", "condition_num",
        "benefit_amount", "benefit_discount", text.alias("benefit_rule"), "benefit_level",
    )


def province_full(province: DataFrame, region: DataFrame) -> DataFrame:
    """One row per province with its region name."""
    df = lookup(one_per_key(province, "id"), region, "region_id", "id", {"region_name": "region_name"})
    return df.select("id", F.col("name").alias("province_name"), "area_code", "iso_code",
                     "iso_3166_2", "region_id", "region_name")


def calendar(holidays: DataFrame, first: str, last: str) -> DataFrame:
    """One row per day from ``first`` to ``last``, with its ISO week, weekday and other parts as text.

    ``holidays`` (``date_id``, ``holiday_id``) marks holidays; these and
    weekend days are no workdays ('0').  The year is the day's own, also
    where its ISO week belongs to another one.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("d"))
    df = days.select(
        F.col("d").cast("string").alias("date_id"),
        F.weekofyear("d").cast("string").alias("week_id"),
        (F.weekday("d") + 1).cast("string").alias("week_day"),
        F.dayofmonth("d").cast("string").alias("day"),
        F.month("d").cast("string").alias("month"),
        F.quarter("d").cast("string").alias("quarter"),
        F.year("d").cast("string").alias("year"),
    )
    df = lookup(df, holidays, "date_id", "date_id", {"holiday_id": "holiday_id"})
    free = F.col("week_day").isin("6", "7") | F.col("holiday_id").isNotNull()
    return df.select("date_id", "week_id", "week_day", "day", "month", "quarter", "year",
                     F.when(free, "0").otherwise("1").alias("is_workday"), "holiday_id")


USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
                "birthday", "gender", "create_time", "operate_time"]


def masked_user(changes: DataFrame) -> DataFrame:
    """User row images with name, phone and e-mail masked."""
    return changes.select(
        "id", "login_name", "nick_name", mask(F.col("name")).alias("name"),
        mask(F.col("phone_num")).alias("phone_num"), mask(F.col("email")).alias("email"),
        "user_level", "birthday", "gender", "create_time", "operate_time",
        "ts", "ts_day", "type", "data_text",
    )


def user_changes_per_day(user_changes: DataFrame, bootstrap_day: str, day: str) -> DataFrame:
    """The latest user row image per (user, change day).

    Changes on or before ``bootstrap_day`` all count for that day; later
    changes up to ``day`` count for their own day.  Same-second changes are
    ordered delete > update > insert, then by row text.
    """
    rows = (masked_user(user_changes)
            .where(F.col("ts").isNotNull() & (F.col("ts_day") <= F.lit(day)))
            .withColumn("version_day", F.greatest(F.col("ts_day"), F.lit(bootstrap_day)))
            .withColumn("_rank", type_rank()))
    latest = latest_per_key(rows.select(*USER_COLUMNS, "version_day", "ts", "_rank", "data_text"),
                            ["id", "version_day"], ["ts", "_rank", "data_text"])
    return latest.select(*USER_COLUMNS, "version_day")


def user_zip(user_changes: DataFrame, bootstrap_day: str, day: str) -> DataFrame:
    """Type-2 user history as of ``day``: one row per user version.

    Every change day opens a version, even when attributes are unchanged.
    """
    return versions_from_changes(user_changes_per_day(user_changes, bootstrap_day, day), "id")


def open_users(zip_df: DataFrame) -> DataFrame:
    return zip_df.where(F.col("end_date") == OPEN_END)

