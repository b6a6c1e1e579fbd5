import json

from pyspark.sql import functions as F

from storefront.operators.cdc import (
    bootstrap_envelopes,
    envelopes_between,
    increment,
    latest_per_key,
    state_events,
    transitions,
)
from storefront.plans.facts import cart_additions, coupon_uses
from storefront.session import tune
from storefront.sources.changes import distinct_envelopes, table_changes

ENVELOPE = "database string, tbl string, type string, ts long, data string, old map<string,string>"


def _env(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def test_cart_increments_count_only_positive_quantity_changes(spark):
    tune(spark)
    def row(n, t="2026-05-29 10:00:00"):
        return json.dumps({"id": 1, "user_id": 7, "sku_id": 3, "sku_num": n, "create_time": t,
                           "source_type": "2401"})

    env = _env(spark, [
        ("shopdb", "cart_info", "insert", 1780020000, row(2), None),
        ("shopdb", "cart_info", "update", 1780020100, row(5), {"sku_num": "2"}),
        ("shopdb", "cart_info", "update", 1780020200, row(3), {"sku_num": "5"}),
        ("shopdb", "cart_info", "update", 1780020300, row(3), {"is_checked": "0"}),
        ("shopdb", "cart_info", "update", 1780020400, row(3), {"sku_num": None}),
    ])
    dic = spark.createDataFrame([(1, "2401", "search", "24")], "id int, dic_code string, dic_name string, parent_code string")
    out = cart_additions(table_changes(env, "cart_info"), dic, "2026-06-04")
    got = sorted((r["sku_num"], r["source_type_name"]) for r in out.collect())
    assert got == [(2, "search"), (3, "search")]


def test_increment_expression(spark):
    df = spark.createDataFrame([("insert", "4", None), ("update", "6", {"n": "4"}),
                                ("update", "3", {"n": "4"}), ("update", "3", {"x": "1"})],
                               "type string, n string, old map<string,string>")
    assert [r[0] for r in df.select(increment("n")).collect()] == [4, 2, None, None]


def test_transition_needs_the_column_in_old_even_with_null_value(spark):
    rows = [("update", "1602", {"payment_status": None}),
            ("update", "1602", {"callback_time": "x"}),
            ("update", "1601", {"payment_status": "1600"}),
            ("bootstrap-insert", "1602", None)]
    df = spark.createDataFrame(rows, "type string, payment_status string, old map<string,string>")
    assert transitions(df, "payment_status", "1602").count() == 1
    events = state_events(df, "payment_status", "1602").collect()
    assert sorted(r["is_bootstrap"] for r in events) == [False, True]


def test_coupon_use_update_with_null_old_value_is_selected(spark):
    tune(spark)
    data = json.dumps({"id": 5, "coupon_id": 2, "user_id": 42, "order_id": 9,
                       "using_time": "2024-01-30 10:00:00"})
    env = _env(spark, [("shopdb", "coupon_use", "update", 1706580000, data,
                        {"using_time": None, "order_id": None}),
                       ("shopdb", "coupon_use", "update", 1706580000, data,
                        {"using_time": None, "order_id": None})])
    out = coupon_uses(table_changes(env, "coupon_use"), "using_time", "order_time").collect()
    assert [(r["id"], r["date_id"], r["order_time"]) for r in out] == [("5", "2024-01-30", "2024-01-30 10:00:00")]


def test_redelivered_envelopes_count_once(spark):
    env = _env(spark, [("db", "t", "update", 1, "{}", {"a": None, "b": "1"}),
                       ("db", "t", "update", 1, "{}", {"b": "1", "a": None}),
                       ("db", "t", "update", 1, "{}", {"b": "2"})])
    assert distinct_envelopes(env).count() == 2


def test_latest_per_key_breaks_ties_in_order(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 0, 9, "z"), ("b", 5, 0, "w")],
                               "k string, ts long, r int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts", "r"]).collect())
    assert got == [("a", 1, 2, "y"), ("b", 5, 0, "w")]


def test_bootstrap_envelopes_round_trip(spark):
    snap = spark.createDataFrame([("1", None, 2), ("2", "x", None)], "id string, name string, n long")
    env = bootstrap_envelopes(snap, 1779897600, ["id", "name", "n"]).collect()
    assert {r["type"] for r in env} == {"bootstrap-insert"}
    assert {r["ts"] for r in env} == {1779897600}
    assert sorted(json.loads(r["data"])["id"] for r in env) == ["1", "2"]
    assert {json.dumps(json.loads(r["data"]), sort_keys=True) for r in env} == {
        json.dumps({"id": "1", "name": None, "n": 2}, sort_keys=True),
        json.dumps({"id": "2", "name": "x", "n": None}, sort_keys=True)}
    assert all(r["old"] is None for r in env)


def test_envelopes_between_snapshots(spark):
    cols = ["id", "name", "price"]
    before = spark.createDataFrame([("1", "a", "1.00"), ("2", "b", "2.00"), ("3", None, "3.00")],
                                   "id string, name string, price string")
    after = spark.createDataFrame([("1", "a", "1.00"), ("2", "B", "2.00"), ("3", "c", "3.00"),
                                   ("4", "d", "4.00")], "id string, name string, price string")

    def prep(df):
        return df.select(*cols, *[F.col(c).alias(f"cmp_{c}") for c in cols])

    out = {r["id"]: r for r in envelopes_between(prep(before), prep(after), "id", cols, 100).collect()}
    assert set(out) == {"2", "3", "4"}
    assert out["2"]["type"] == "update" and out["2"]["old"] == {"name": "b"}
    assert out["3"]["type"] == "update" and out["3"]["old"] == {"name": None}
    assert out["4"]["type"] == "insert" and out["4"]["old"] is None
    assert json.loads(out["2"]["data"]) == {"id": "2", "name": "B", "price": "2.00"}
    gone = envelopes_between(prep(after), prep(before), "id", cols, 100).where(F.col("type") == "delete").collect()
    assert [(r["id"], json.loads(r["data"])["name"]) for r in gone] == [("4", "d")]
