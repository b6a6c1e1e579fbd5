"""Every model runs on the small tables with nulls, repeats and repeated keys."""

import os

import pytest

from storefront.plans import models
from storefront.plans.warehouse import DIMENSIONS, FACTS, REPORTS, SUMMARIES, Warehouse


@pytest.fixture(scope="module")
def odd_warehouse(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("name", DIMENSIONS + FACTS + SUMMARIES + REPORTS)
def test_model_runs_on_odd_rows(odd_warehouse, name):
    df = getattr(odd_warehouse, name)
    df.count()


def test_one_row_per_key_on_odd_rows(odd_warehouse):
    from pyspark.sql import functions as F

    for name, keys in [("dwd_trade_order_detail_inc", ["id"]), ("dim_sku_full", ["id"]),
                       ("dwd_user_register_inc", ["user_id"]), ("dws_user_user_login_td", ["user_id"]),
                       ("dim_user_zip", ["id", "start_date"])]:
        df = getattr(odd_warehouse, name)
        assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0, name
    zip_df = odd_warehouse.dim_user_zip
    opened = zip_df.where(F.col("end_date") == "9999-12-31").groupBy("id").count()
    assert opened.where(F.col("count") != 1).count() == 0


def test_models_module_names_every_model():
    for name in DIMENSIONS + FACTS + SUMMARIES + REPORTS:
        assert callable(getattr(models, name))
