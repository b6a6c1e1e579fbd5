"""Order status, order flow and SKU reports on rows made up for the tests, with results written by hand."""

import json

import pytest

from storefront.plans import facts, reports
from storefront.plans.dimensions import calendar
from storefront.session import tune
from storefront.sources.changes import table_changes

DAY = "2026-06-04"
DICTIONARY = [("1001", "placed", "10"), ("1002", "paid", "10"), ("1003", "cancelled", "10"), ("1006", "refunded", "99")]


@pytest.fixture(scope="module")
def dictionary(spark):
    tune(spark)
    return spark.createDataFrame(DICTIONARY, "dic_code string, dic_name string, parent_code string")


def changes(spark, table, rows, **options):
    envelopes = [("shopdb", table, kind, ts, json.dumps(data), None) for kind, ts, data in rows]
    df = spark.createDataFrame(envelopes, "database string, tbl string, type string, ts long, data string, old map<string,string>")
    return table_changes(df, table, **options)


def status(id_, order, code, time):
    return {"id": id_, "order_id": order, "order_status": code, "operate_time": time}


@pytest.fixture(scope="module")
def status_log(spark, dictionary):
    rows = [("bootstrap-insert", 5, status(1, 7, "1001", "2026-06-01 10:00:00")),
            ("insert", 5, status(1, 7, "1001", "2026-06-01 10:00:00")),      # delivered again
            ("insert", 9, status(2, 7, "1002", "2026-06-01 10:01:30")),
            ("insert", None, status(3, 7, "1002", "2026-06-02 00:00:00")),   # paid again under another id
            ("insert", 9, status(4, 8, "1006", "2026-06-02 08:00:00")),
            ("insert", 9, status(5, 8, "1005", "2026-06-02 07:59:00")),
            ("insert", 9, status(6, 9, "1001", None)),
            ("insert", 9, status(7, None, "1001", "2026-06-02 08:00:00")),
            ("insert", 9, status(8, 10, "1003", "2026-06-03 08:00:00")),
            ("insert", 9, status(9, 10, "1001", "2026-06-03 08:00:00")),
            ("update", 9, status(9, 10, "1004", "2026-06-03 08:00:00"))]
    return facts.order_status_changes(changes(spark, "order_status_log", rows, copies=True), dictionary)


def test_each_status_change_counts_once(status_log):
    got = {r["id"]: tuple(r)[1:] for r in status_log.collect()}
    assert status_log.count() == len(got) == 9
    assert got["1"] == ("7", "1001", "placed", "2026-06-01", "2026-06-01 10:00:00")
    assert got["3"] == ("7", "1002", "paid", "2026-06-02", "2026-06-02 00:00:00")
    assert got["4"][2] is None and got["5"][2] is None
    assert got["6"] == ("9", "1001", "placed", None, None)


def test_order_flow_gathers_first_times_and_the_latest_status(spark, status_log, dictionary):
    orders = changes(spark, "order_info", [
        ("insert", 20, {"id": 7, "user_id": 1, "province_id": 3, "total_amount": 10.5}),
        ("insert", 30, {"id": 7, "user_id": 2, "province_id": 3, "total_amount": 99}),
        ("update", 10, {"id": 8, "user_id": 5, "province_id": 3, "total_amount": 1})])
    flow = facts.order_flow(status_log, orders, dictionary)
    got = {r["order_id"]: r.asDict() for r in flow.collect()}
    assert set(got) == {"7", "8", "10"}
    seven = got["7"]
    assert (seven["user_id"], str(seven["total_amount"]), seven["paid_time"]) == ("1", "10.50", "2026-06-01 10:01:30")
    assert (seven["last_status_code"], seven["last_status_name"], seven["pay_seconds"], seven["complete_seconds"]) == ("1002", "paid", 90, None)
    assert (got["8"]["user_id"], got["8"]["refund_seconds"], got["8"]["last_status_code"], got["8"]["last_status_name"]) == (None, 60, "1006", None)
    # Of two statuses at the same time the greatest code is the last one.
    assert (got["10"]["last_status_code"], got["10"]["last_status_name"]) == ("1003", "cancelled")


def test_skus_bought_together(spark):
    baskets = {"o1": "ABC", "o2": "ABBA", "o3": "A", "o4": "BC", "old": "AC"}
    rows = [(o, s, "2026-05-05" if o == "old" else DAY) for o, skus in baskets.items() for s in skus]
    rows += [(None, "A", DAY), (None, "B", DAY), ("o3", None, DAY)]
    lines = spark.createDataFrame(rows, "order_id string, sku_id string, date_id string")
    got = {(r["sku_id"], r["other_sku_id"]): tuple(r)[3:] for r in reports.sku_bought_together(lines, DAY, k=1).collect()}
    # Four orders; A is in three of them, B in three, C in two.
    assert got == {("A", "B"): (2, 3, 2 / 3, 2 * 4 / 9, 1), ("B", "A"): (2, 3, 2 / 3, 2 * 4 / 9, 1),
                   ("B", "C"): (2, 3, 2 / 3, 2 * 4 / 6, 1), ("C", "B"): (2, 2, 1.0, 2 * 4 / 6, 1)}
    many = reports.sku_bought_together(spark.createDataFrame([("o", str(i), DAY) for i in range(15)], lines.schema), DAY)
    assert many.count() == 15 * 14 and many.where("rk != 1").count() == 0
    assert reports.sku_bought_together(lines.where("false"), DAY).count() == 0


def test_sku_conversion_counts_each_fact_by_itself(spark):
    schema = "sku_id string, date_id string"
    facts_ = {"views": spark.createDataFrame([("1", DAY), ("1", DAY), ("1", "2026-05-30"), (None, DAY), ("01", "2026-05-05")], schema),
              "orders": spark.createDataFrame([("9", "2026-05-06"), ("1", "2026-06-05"), ("9", None)], schema)}
    skus = spark.createDataFrame([("1", "pen")], "id string, sku_name string")
    got = sorted(tuple(r)[1:] for r in reports.sku_conversion_stats(facts_, skus, DAY).collect())
    assert got == [(1, "1", "pen", 2, 0), (7, "1", "pen", 3, 0), (30, "1", "pen", 3, 0), (30, "9", None, 0, 1)]


def test_calendar_around_new_year(spark):
    holidays = spark.createDataFrame([("2027-01-02", "H1"), ("2027-01-01", "H1"), ("2027-01-1", "H2"), ("2028-01-01", "H3")], "date_id string, holiday_id string")
    got = {r["date_id"]: tuple(r)[1:] for r in calendar(holidays, "2026-12-27", "2027-01-04").collect()}
    assert len(got) == 9
    assert got["2026-12-27"] == ("52", "7", "27", "12", "4", "2026", "0", None)
    assert got["2026-12-31"] == ("53", "4", "31", "12", "4", "2026", "1", None)
    assert got["2027-01-01"] == ("53", "5", "1", "1", "1", "2027", "0", "H1")
    assert got["2027-01-02"] == ("53", "6", "2", "1", "1", "2027", "0", "H1")
    assert got["2027-01-03"] == ("53", "7", "3", "1", "1", "2027", "0", None)
    assert got["2027-01-04"] == ("1", "1", "4", "1", "1", "2027", "1", None)
