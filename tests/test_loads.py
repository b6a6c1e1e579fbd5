"""Loads of whole warehouse days, from a first day to one on which a brand is renamed."""

import os

import pytest
from pyspark.sql import functions as F

from storefront import Warehouse
from storefront.plans import facts, jobs
from storefront.plans import warehouse as wh
from storefront.plans.landed import LandedWarehouse
from storefront.sources import sinks

FIRST, RENAMED, NEXT = "2026-06-01", "2026-06-02", "2026-06-03"


@pytest.fixture(scope="module")
def store(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    jobs.load_history(spark, sf_small, root, FIRST)
    latest = {}
    for name in wh.FACTS + wh.SUMMARIES:
        path = os.path.join(root, name)
        latest[name] = max((d[3:] for d in os.listdir(path) if d.startswith("dt=2")), default="")
    jobs.load_day(spark, sf_small, root, RENAMED, export_root=os.path.join(root, "served"))
    return root, latest


def test_a_first_load_writes_no_later_day(store):
    assert {n: d for n, d in store[1].items() if d > FIRST} == {}


@pytest.mark.parametrize("report", ["ads_trade_stats_by_tm", "ads_repeat_purchase_by_tm", "ads_trade_stats_by_cate"])
def test_a_renamed_brand_is_reported_once_under_its_new_name(spark, sf_small, store, report):
    loaded = sinks.read_partition(spark, store[0], report, RENAMED)
    direct = getattr(Warehouse(spark, sf_small, day=RENAMED), report)
    columns = [c for c in direct.columns if c != "dt"]
    assert sorted(map(tuple, loaded.select(columns).collect()), key=repr) == sorted(map(tuple, direct.select(columns).collect()), key=repr)


@pytest.mark.parametrize("fact", [f for f in wh.FACTS if f not in ("dwd_trade_cart_full", "dwd_trade_order_flow_acc")])
def test_facts_of_a_loaded_day_equal_the_direct_ones(spark, sf_small, store, fact):
    loaded = sinks.read_partition(spark, store[0], fact, RENAMED)
    direct = getattr(Warehouse(spark, sf_small, day=RENAMED), fact).where(F.col("date_id") == RENAMED)
    loaded = loaded.select(direct.columns)
    assert loaded.count() == direct.count()
    assert loaded.exceptAll(direct).count() == 0


def test_change_envelopes_are_read_from_the_day_and_the_day_before_only(spark, sf_small, store):
    w = LandedWarehouse(spark, sf_small, store[0], RENAMED, "2026-05-28")
    plan = w.dwd_trade_pay_detail_suc_inc._jdf.queryExecution().executedPlan().toString()
    assert "db_changes.parquet" not in plan and "catalog_lines.parquet" not in plan
    read = [x for x in plan.split("PartitionFilters: ")[1:] if x.startswith("[dt")]
    assert len(read) >= 5 and all(x.startswith(("[dt#",)) and f"IN ({FIRST},{RENAMED},unknown)" in x.split("]")[0] for x in read)


def test_rerunning_a_day_leaves_one_open_version_per_user(spark, sf_small, store):
    w = Warehouse(spark, sf_small, day=RENAMED)
    # The corrected feed of this test has lost the day's changes.
    changes = w.changes("user_info")
    w._changes["user_info"] = changes.where((F.col("ts_day") != RENAMED) | F.col("ts_day").isNull())
    jobs.advance_user_zip(spark, w, store[0], os.path.join(store[0], "_staging", "again"))
    users = sinks.read_table(spark, store[0], "dim_user_zip").groupBy("id").agg(F.count_if(F.col("end_date") == "9999-12-31").alias("open"))
    assert users.where("open != 1").count() == 0
    history = sinks.read_table(spark, store[0], "dim_user_zip")
    assert history.where(F.col("dt") == FIRST).count() == 0
    assert history.groupBy("id", "start_date").count().where("count > 1").count() == 0


def test_totals_to_date_keep_their_types_over_several_loads(spark, sf_small, store):
    # Runs last: it moves the store on by a day.
    jobs.load_day(spark, sf_small, store[0], NEXT)
    w = Warehouse(spark, sf_small, day=NEXT)
    for name in ("dws_trade_user_order_td", "dws_trade_user_payment_td", "dws_user_user_login_td", "dwd_trade_order_flow_acc"):
        stored = sinks.read_table(spark, store[0], name)
        assert len({r["dt"] for r in stored.collect()}) == 3
        direct = getattr(w, name)
        if name == "dwd_trade_order_flow_acc":
            # The direct table also knows later days.
            seen = w.dwd_trade_order_status_log_inc.where(F.col("date_id") <= NEXT)
            direct = facts.order_flow(seen, w.changes("order_info"), w.dictionary)
        loaded = stored.where(F.col("dt") == NEXT).select(direct.columns)
        assert [f.dataType for f in loaded.schema] == [f.dataType for f in direct.schema]
        assert loaded.count() == direct.count() and loaded.exceptAll(direct).count() == 0
