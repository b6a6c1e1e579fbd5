"""Every warehouse model as a function of ``(spark, root)``.

Each function builds the model for the default business date (the last
landed snapshot day) over the raw tables stored under ``root`` and returns
the DataFrame without running it.  Use :class:`Warehouse` directly to pick
another date or to build several models from one object.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.plans.warehouse import Warehouse


def _model(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def build(spark: SparkSession, root: str) -> DataFrame:
        return getattr(Warehouse(spark, root), name)

    build.__name__ = build.__qualname__ = name
    return build


dim_sku_full = _model("dim_sku_full")
dim_coupon_full = _model("dim_coupon_full")
dim_activity_full = _model("dim_activity_full")
dim_province_full = _model("dim_province_full")
dim_user_zip = _model("dim_user_zip")
dwd_trade_cart_add_inc = _model("dwd_trade_cart_add_inc")
dwd_trade_order_detail_inc = _model("dwd_trade_order_detail_inc")
dwd_trade_cancel_detail_inc = _model("dwd_trade_cancel_detail_inc")
dwd_trade_pay_detail_suc_inc = _model("dwd_trade_pay_detail_suc_inc")
dwd_trade_order_refund_inc = _model("dwd_trade_order_refund_inc")
dwd_trade_refund_pay_suc_inc = _model("dwd_trade_refund_pay_suc_inc")
dwd_trade_cart_full = _model("dwd_trade_cart_full")
dwd_tool_coupon_get_inc = _model("dwd_tool_coupon_get_inc")
dwd_tool_coupon_order_inc = _model("dwd_tool_coupon_order_inc")
dwd_tool_coupon_pay_inc = _model("dwd_tool_coupon_pay_inc")
dwd_interaction_favor_add_inc = _model("dwd_interaction_favor_add_inc")
dwd_interaction_comment_inc = _model("dwd_interaction_comment_inc")
dwd_traffic_page_view_inc = _model("dwd_traffic_page_view_inc")
dwd_traffic_start_inc = _model("dwd_traffic_start_inc")
dwd_traffic_action_inc = _model("dwd_traffic_action_inc")
dwd_traffic_display_inc = _model("dwd_traffic_display_inc")
dwd_traffic_error_inc = _model("dwd_traffic_error_inc")
dwd_user_register_inc = _model("dwd_user_register_inc")
dwd_user_login_inc = _model("dwd_user_login_inc")
dws_trade_user_sku_order_1d = _model("dws_trade_user_sku_order_1d")
dws_trade_user_sku_order_refund_1d = _model("dws_trade_user_sku_order_refund_1d")
dws_trade_user_order_1d = _model("dws_trade_user_order_1d")
dws_trade_user_cart_add_1d = _model("dws_trade_user_cart_add_1d")
dws_trade_user_payment_1d = _model("dws_trade_user_payment_1d")
dws_trade_user_order_refund_1d = _model("dws_trade_user_order_refund_1d")
dws_trade_province_order_1d = _model("dws_trade_province_order_1d")
dws_traffic_session_page_view_1d = _model("dws_traffic_session_page_view_1d")
dws_traffic_page_visitor_page_view_1d = _model("dws_traffic_page_visitor_page_view_1d")
dws_trade_user_sku_order_nd = _model("dws_trade_user_sku_order_nd")
dws_trade_user_sku_order_refund_nd = _model("dws_trade_user_sku_order_refund_nd")
dws_trade_user_order_nd = _model("dws_trade_user_order_nd")
dws_trade_user_cart_add_nd = _model("dws_trade_user_cart_add_nd")
dws_trade_user_payment_nd = _model("dws_trade_user_payment_nd")
dws_trade_user_order_refund_nd = _model("dws_trade_user_order_refund_nd")
dws_trade_province_order_nd = _model("dws_trade_province_order_nd")
dws_trade_coupon_order_nd = _model("dws_trade_coupon_order_nd")
dws_trade_activity_order_nd = _model("dws_trade_activity_order_nd")
dws_traffic_page_visitor_page_view_nd = _model("dws_traffic_page_visitor_page_view_nd")
dws_trade_user_order_td = _model("dws_trade_user_order_td")
dws_trade_user_payment_td = _model("dws_trade_user_payment_td")
dws_user_user_login_td = _model("dws_user_user_login_td")
ads_traffic_stats_by_channel = _model("ads_traffic_stats_by_channel")
ads_page_path = _model("ads_page_path")
ads_user_change = _model("ads_user_change")
ads_user_retention = _model("ads_user_retention")
ads_user_stats = _model("ads_user_stats")
ads_user_action = _model("ads_user_action")
ads_new_buyer_stats = _model("ads_new_buyer_stats")
ads_repeat_purchase_by_tm = _model("ads_repeat_purchase_by_tm")
ads_trade_stats_by_tm = _model("ads_trade_stats_by_tm")
ads_trade_stats_by_cate = _model("ads_trade_stats_by_cate")
ads_sku_cart_num_top3_by_cate = _model("ads_sku_cart_num_top3_by_cate")
ads_trade_stats = _model("ads_trade_stats")
ads_order_by_province = _model("ads_order_by_province")
ads_coupon_stats = _model("ads_coupon_stats")
ads_activity_stats = _model("ads_activity_stats")
ads_sku_bought_together = _model("ads_sku_bought_together")
ads_sku_conversion_stats = _model("ads_sku_conversion_stats")
dim_date = _model("dim_date")
dwd_trade_order_status_log_inc = _model("dwd_trade_order_status_log_inc")
dwd_trade_order_flow_acc = _model("dwd_trade_order_flow_acc")
