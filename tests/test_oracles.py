"""Each model with a DuckDB statement returns exactly the statement's rows."""

import pytest

from storefront.plans import models
from storefront.plans.oracles import oracle_statements
from tests.compare import diff, duckdb_views, rows_of_duckdb, rows_of_spark

STATEMENTS = oracle_statements()


@pytest.fixture(scope="module")
def duck(sf_small):
    return duckdb_views(sf_small)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_model_matches_statement(spark, sf_small, duck, name):
    got = rows_of_spark(getattr(models, name)(spark, sf_small))
    want = rows_of_duckdb(duck, STATEMENTS[name])
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert len(got) > 0


def test_sessions_and_paths_do_not_depend_on_slice_width(spark, sf_small, duck):
    from storefront.plans.warehouse import Warehouse

    w = Warehouse(spark, sf_small, slice_ms=1000)
    got = rows_of_spark(w.ads_page_path)
    assert got == rows_of_duckdb(duck, STATEMENTS["ads_page_path"])


ODD_CHECKED = ["dim_province_full", "dim_sku_full", "dim_coupon_full", "dim_activity_full",
               "dim_user_zip", "dwd_traffic_page_view_inc", "dwd_trade_order_detail_inc",
               "dwd_trade_refund_pay_suc_inc", "dws_user_user_login_td", "ads_order_by_province",
               "ads_trade_stats_by_cate", "dim_date", "dwd_trade_order_status_log_inc",
               "dwd_trade_order_flow_acc", "ads_sku_bought_together"]
