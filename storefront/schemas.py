"""Field layouts of the raw inputs.

Snapshots are tab-separated lines that bind to these fields by position;
change envelopes carry a JSON row image whose fields bind by name.  A type of
``None`` means string.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = "decimal(16,2)"
LONG = "bigint"
INT = "int"

# Snapshot tables: field order of each tab-separated line, with the type a
# field is parsed to.  Fields not listed with a type stay strings.
SNAPSHOT_FIELDS: dict[str, list[tuple[str, str | None]]] = {
    "activity_info": [("id", None), ("activity_name", None), ("activity_type", None),
                      ("activity_desc", None), ("start_time", None), ("end_time", None),
                      ("create_time", None)],
    "activity_rule": [("id", None), ("activity_id", None), ("activity_type", None),
                      ("condition_amount", DEC), ("condition_num", LONG), ("benefit_amount", DEC),
                      ("benefit_discount", DEC), ("benefit_level", None)],
    "base_category1": [("id", None), ("name", None)],
    "base_category2": [("id", None), ("name", None), ("category1_id", None)],
    "base_category3": [("id", None), ("name", None), ("category2_id", None)],
    "base_dic": [("id", INT), ("dic_code", None), ("dic_name", None), ("parent_code", None),
                 ("create_time", None), ("operate_time", None)],
    "base_province": [("id", None), ("name", None), ("region_id", None), ("area_code", None),
                      ("iso_code", None), ("iso_3166_2", None)],
    "base_region": [("id", None), ("region_name", None)],
    "base_trademark": [("id", None), ("tm_name", None), ("logo_url", None)],
    "cart_info": [("id", None), ("user_id", None), ("sku_id", None), ("cart_price", DEC),
                  ("sku_num", LONG), ("img_url", None), ("sku_name", None), ("is_checked", None),
                  ("create_time", None), ("operate_time", None), ("is_ordered", None),
                  ("order_time", None), ("source_type", None), ("source_id", None)],
    "coupon_info": [("id", None), ("coupon_name", None), ("coupon_type", None),
                    ("condition_amount", DEC), ("condition_num", LONG), ("activity_id", None),
                    ("benefit_amount", DEC), ("benefit_discount", DEC), ("create_time", None),
                    ("range_type", None), ("limit_num", LONG), ("taken_count", LONG),
                    ("start_time", None), ("end_time", None), ("operate_time", None),
                    ("expire_time", None)],
    "sku_attr_value": [("id", None), ("attr_id", None), ("value_id", None), ("sku_id", None),
                       ("attr_name", None), ("value_name", None)],
    "sku_info": [("id", None), ("spu_id", None), ("price", DEC), ("sku_name", None),
                 ("sku_desc", None), ("weight", DEC), ("tm_id", None), ("category3_id", None),
                 ("sku_default_img", None), ("is_sale", None), ("create_time", None)],
    "sku_sale_attr_value": [("id", None), ("sku_id", None), ("spu_id", None),
                            ("sale_attr_value_id", None), ("sale_attr_id", None),
                            ("sale_attr_name", None), ("sale_attr_value_name", None)],
    "spu_info": [("id", None), ("spu_name", None), ("description", None),
                 ("category3_id", None), ("tm_id", None)],
}

# The fourteen catalog tables delivered through the catalog snapshot feed;
# cart_info arrives through its own daily snapshot feed.
CATALOG_TABLES = [t for t in SNAPSHOT_FIELDS if t != "cart_info"]

# Change-captured tables: fields of the row image, with parsed types.
CHANGE_FIELDS: dict[str, list[tuple[str, str | None]]] = {
    "cart_info": SNAPSHOT_FIELDS["cart_info"],
    "comment_info": [("id", None), ("user_id", None), ("nick_name", None), ("head_img", None),
                     ("sku_id", None), ("spu_id", None), ("order_id", None), ("appraise", None),
                     ("comment_txt", None), ("create_time", None), ("operate_time", None)],
    "coupon_use": [("id", None), ("coupon_id", None), ("user_id", None), ("order_id", None),
                   ("coupon_status", None), ("get_time", None), ("using_time", None),
                   ("used_time", None), ("expire_time", None)],
    "favor_info": [("id", None), ("user_id", None), ("sku_id", None), ("spu_id", None),
                   ("is_cancel", None), ("create_time", None), ("cancel_time", None)],
    "order_detail": [("id", None), ("order_id", None), ("sku_id", None), ("sku_name", None),
                     ("img_url", None), ("order_price", DEC), ("sku_num", LONG),
                     ("create_time", None), ("source_type", None), ("source_id", None),
                     ("split_total_amount", DEC), ("split_activity_amount", DEC),
                     ("split_coupon_amount", DEC)],
    "order_detail_activity": [("id", None), ("order_id", None), ("order_detail_id", None),
                              ("activity_id", None), ("activity_rule_id", None), ("sku_id", None),
                              ("create_time", None)],
    "order_detail_coupon": [("id", None), ("order_id", None), ("order_detail_id", None),
                            ("coupon_id", None), ("coupon_use_id", None), ("sku_id", None),
                            ("create_time", None)],
    "order_info": [("id", None), ("consignee", None), ("consignee_tel", None),
                   ("total_amount", DEC), ("order_status", None), ("user_id", None),
                   ("payment_way", None), ("delivery_address", None), ("order_comment", None),
                   ("out_trade_no", None), ("trade_body", None), ("create_time", None),
                   ("operate_time", None), ("expire_time", None), ("process_status", None),
                   ("tracking_no", None), ("parent_order_id", None), ("img_url", None),
                   ("province_id", None), ("activity_reduce_amount", DEC),
                   ("coupon_reduce_amount", DEC), ("original_total_amount", DEC),
                   ("freight_fee", DEC), ("freight_fee_reduce", DEC), ("refundable_time", None)],
    "order_refund_info": [("id", None), ("user_id", None), ("order_id", None), ("sku_id", None),
                          ("refund_type", None), ("refund_num", LONG), ("refund_amount", DEC),
                          ("refund_reason_type", None), ("refund_reason_txt", None),
                          ("refund_status", None), ("create_time", None)],
    "order_status_log": [("id", None), ("order_id", None), ("order_status", None),
                         ("operate_time", None)],
    "payment_info": [("id", None), ("out_trade_no", None), ("order_id", None), ("user_id", None),
                     ("payment_type", None), ("trade_no", None), ("total_amount", DEC),
                     ("subject", None), ("payment_status", None), ("create_time", None),
                     ("callback_time", None), ("callback_content", None)],
    "refund_payment": [("id", None), ("out_trade_no", None), ("order_id", None), ("sku_id", None),
                       ("payment_type", None), ("trade_no", None), ("total_amount", DEC),
                       ("subject", None), ("refund_status", None), ("create_time", None),
                       ("callback_time", None), ("callback_content", None)],
    "user_info": [("id", None), ("login_name", None), ("nick_name", None), ("passwd", None),
                  ("name", None), ("phone_num", None), ("email", None), ("head_img", None),
                  ("user_level", None), ("birthday", None), ("gender", None),
                  ("create_time", None), ("operate_time", None), ("status", None)],
}

# The thirteen change-captured tables that the warehouse lands.
LANDED_CHANGE_TABLES = sorted(CHANGE_FIELDS)

# Change envelope types.
BOOTSTRAP_INSERT = "bootstrap-insert"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_S = T.StringType()
_L = T.LongType()

COMMON_TYPE = T.StructType([T.StructField(f, _S) for f in
                            ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"]])
PAGE_TYPE = T.StructType([T.StructField(f, _S) for f in
                          ["during_time", "item", "item_type", "last_page_id", "page_id",
                           "source_type"]])
ACTION_TYPE = T.StructType([T.StructField("action_id", _S), T.StructField("item", _S),
                            T.StructField("item_type", _S), T.StructField("ts", _L)])
DISPLAY_TYPE = T.StructType([T.StructField(f, _S) for f in
                             ["display_type", "item", "item_type", "order", "pos_id"]])
START_TYPE = T.StructType([T.StructField("entry", _S), T.StructField("loading_time", _L),
                           T.StructField("open_ad_id", _L), T.StructField("open_ad_ms", _L),
                           T.StructField("open_ad_skip_ms", _L)])
ERR_TYPE = T.StructType([T.StructField("error_code", _L), T.StructField("msg", _S)])

# One parsed clickstream record.
APP_LOG_SCHEMA = T.StructType([
    T.StructField("common", COMMON_TYPE),
    T.StructField("page", PAGE_TYPE),
    T.StructField("actions", T.ArrayType(ACTION_TYPE)),
    T.StructField("displays", T.ArrayType(DISPLAY_TYPE)),
    T.StructField("start", START_TYPE),
    T.StructField("err", ERR_TYPE),
    T.StructField("ts", _L),
])

# A change envelope as delivered, with the row image still JSON text.
CHANGE_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("database", _S),
    T.StructField("tbl", _S),
    T.StructField("type", _S),
    T.StructField("ts", _L),
    T.StructField("data", _S),
    T.StructField("old", T.MapType(_S, _S, True)),
])

# A raw log topic record.
LOG_LINE_SCHEMA = T.StructType([
    T.StructField("topic", _S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", _L),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("value", _S),
])


def row_image_schema(table: str) -> T.StructType:
    """All fields of a change-captured table's row image, read as text."""
    return T.StructType([T.StructField(name, _S) for name, _ in CHANGE_FIELDS[table]])
