"""How models read the clickstream: copies of records, and facts that are stored already."""

import re

import pytest
from pyspark.sql import functions as F

from storefront import Warehouse
from storefront.plans.jobs import LAID_BY_DAY
from storefront.plans.summaries import page_visitor_1d
from storefront.sources.logs import distinct_records, identified_records
from storefront.sources.sinks import DAY_PART, overwrite_dynamic, read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_records_equal_in_every_field_are_copies(spark):
    rows = [(1, ("a", None), []), (1, ("a", None), []), (1, (None, "a"), []), (1, ("a", None), None), (None, ("a", None), [])]
    df = spark.createDataFrame(rows, "ts long, page struct<item: string, item_type: string>, actions array<string>")
    kept = distinct_records(identified_records(df))
    assert kept.columns == df.columns
    assert sorted(map(repr, kept.collect())) == sorted({repr(r) for r in df.collect()})


# Comparing whole records within an input file would keep all of them in one task's memory.
@pytest.mark.parametrize("model", [
    "ads_page_path",
    "ads_user_change",
    "ads_user_retention",
    "ads_user_stats",
    "dwd_traffic_page_view_inc",
    "dwd_user_login_inc",
    "dws_traffic_page_visitor_page_view_1d",
    "dws_traffic_page_visitor_page_view_nd",
    "dws_traffic_session_page_view_1d",
    "dws_user_user_login_td",
    "ads_traffic_stats_by_channel",
])
def test_copies_are_found_without_holding_whole_records(spark, sf_small, model):
    plan = plan_of(getattr(Warehouse(spark, sf_small), model))
    assert "app_log.parquet" in plan
    assert not re.search(r"Aggregate\(keys=\[[^\]]*displays#", plan)


# A sort would keep all views of an input file in one task's memory before any is shuffled.
@pytest.mark.parametrize("model", [
    "dws_traffic_session_page_view_1d",
    "dws_user_user_login_td",
    "ads_traffic_stats_by_channel",
    "dwd_user_login_inc",
    "ads_user_change",
    "ads_user_retention",
    "ads_user_stats",
    "dwd_traffic_page_view_inc",
])
def test_openings_are_found_without_sorting_input_files(spark, sf_small, model):
    plan = plan_of(getattr(Warehouse(spark, sf_small), model))
    assert re.search(r"HashAggregate\(keys=\[[^\]]*_slice#", plan)
    assert not re.search(r"SortAggregate\(key=\[[^\]]*_slice#", plan)


# Nearly every view is a group of its own, so a hash table would hold all views of a task.
@pytest.mark.parametrize("model", ["dws_traffic_page_visitor_page_view_1d", "dws_traffic_page_visitor_page_view_nd"])
def test_views_per_visitor_are_summed_without_a_hash_table(spark, sf_small, model):
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*_day_part#", plan_of(getattr(Warehouse(spark, sf_small), model)))


def test_views_per_visitor_count_copies_once(spark):
    rows = [("m", None, "home", "d1", 5, "r1"), ("m", None, "home", "d1", 5, "r1"), ("m", None, "home", "d1", 5, "r2"),
            ("m", None, "home", "d1", None, "r3"), ("m", "b", "home", "d1", None, "r4"), (None, None, None, "d2", 1, "r5")]
    views = spark.createDataFrame(rows, "mid_id string, brand string, page_id string, date_id string, during_time long, record_id string")
    views = views.withColumns({"model": F.lit("x"), "operate_system": F.lit("y")})

    def sums(df):
        return {(r["mid_id"], r["brand"], r["dt"]): (r["during_time_1d"], r["view_count_1d"]) for r in page_visitor_1d(df).collect()}

    assert sums(views) == {("m", None, "d1"): (10, 3), ("m", "b", "d1"): (None, 1), (None, None, "d2"): (1, 1)}
    assert sums(views.drop("record_id")) == {("m", None, "d1"): (15, 4), ("m", "b", "d1"): (None, 1), (None, None, "d2"): (1, 1)}


# Moving them again to write them by day would double what a load shuffles.
@pytest.mark.parametrize("fact", LAID_BY_DAY)
def test_clickstream_facts_are_moved_once_and_lie_by_day(spark, sf_small, fact):
    last = re.search(r"Exchange (\w+)\((\w+)#\d+, (\w+)#\d+", plan_of(getattr(Warehouse(spark, sf_small), fact)))
    assert last.groups() in {("hashpartitioning", day, DAY_PART) for day in ("date_id", "_day")}


def test_rows_that_lie_by_day_are_written_where_they_are(spark, tmp_path):
    rows = [(f"2026-06-0{n % 3 + 1}", n % 50) for n in range(300)]
    df = distinct_records(spark.createDataFrame(rows, "dt string, record_id int").withColumn("n", F.col("record_id")), "dt")
    overwrite_dynamic(df, str(tmp_path), "t", laid=True)
    stored = read_table(spark, str(tmp_path), "t")
    assert sorted((r["dt"], r["n"]) for r in stored.collect()) == sorted(set(rows))


# These models keep one row per id, so comparing whole row images first would only shuffle them once more.
@pytest.mark.parametrize("fact", ["dwd_trade_order_detail_inc", "dwd_trade_order_refund_inc", "dwd_trade_refund_pay_suc_inc",
                                  "dwd_trade_order_flow_acc"])
def test_row_images_are_not_compared_where_one_row_per_id_stays(spark, sf_small, fact):
    assert "_old_key" not in plan_of(getattr(Warehouse(spark, sf_small), fact))


@pytest.mark.parametrize("report", ["ads_page_path", "ads_traffic_stats_by_channel", "dws_traffic_page_visitor_page_view_nd"])
def test_reports_read_stored_page_views(spark, sf_small, tmp_path, report):
    w = Warehouse(spark, sf_small)
    direct = getattr(Warehouse(spark, sf_small), report)
    w.materialize("dwd_traffic_page_view_inc", folder=str(tmp_path))
    stored = getattr(w, report)
    assert "app_log.parquet" not in plan_of(stored)
    assert stored.count() == direct.count() and stored.exceptAll(direct).count() == 0
