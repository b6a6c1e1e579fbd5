from decimal import Decimal

from pyspark.sql import functions as F

from storefront.functions.time import shift_day
from storefront.operators.horizons import explode_horizons, rollup_trailing, unpivot_horizons
from storefront.operators.metrics import align_metrics, repeat_rate, top_k_per_group
from storefront.operators.quality import check_value_range

D = "2026-06-04"


def test_horizon_edges(spark):
    days = {-6: 1, -7: 10, -29: 100, -30: 1000, 1: 10000, 0: 100000}
    rows = [("u", shift_day(D, k), v) for k, v in days.items()]
    df = spark.createDataFrame(rows, "user_id string, dt string, n long")
    r = rollup_trailing(df, ["user_id"], {"n": "n"}, D).first()
    assert r["n_7d"] == 100001
    assert r["n_30d"] == 100111
    exploded = explode_horizons(df, "dt", D).groupBy("recent_days").agg(F.sum("n").alias("s"))
    assert {x["recent_days"]: x["s"] for x in exploded.collect()} == {1: 100000, 7: 100001, 30: 100111}


def test_trailing_sum_is_zero_for_keys_only_seen_long_ago(spark):
    df = spark.createDataFrame([("u", shift_day(D, -20), 5)], "user_id string, dt string, n long")
    r = rollup_trailing(df, ["user_id"], {"n": "n"}, D).first()
    assert (r["n_7d"], r["n_30d"]) == (0, 5)


def test_unpivot(spark):
    wide = spark.createDataFrame([("a", 1, 2)], "k string, m_7d long, m_30d long")
    got = sorted(tuple(r) for r in unpivot_horizons(wide, ["k"], ["m"]).collect())
    assert got == [("a", 7, 1), ("a", 30, 2)]


def test_top_three_keeps_ties(spark):
    df = spark.createDataFrame([("c", s, n) for s, n in zip("abcde", [9, 7, 5, 5, 1])],
                               "cat string, sku string, n long")
    got = sorted((r["sku"], r["rk"]) for r in top_k_per_group(df, ["cat"], "n", 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_repeat_rate(spark):
    rows = [("t", "u1", 1), ("t", "u1", 1), ("t", "u2", 1), ("t", "u3", 0), ("s", "u1", 0)]
    df = spark.createDataFrame(rows, "tm string, user string, n long")
    got = {r["tm"]: r["repeat_rate"] for r in repeat_rate(df, ["tm"], "user", "n").collect()}
    assert got == {"t": Decimal("0.50")}


def test_align_keeps_null_keys_apart(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, a long")
    b = spark.createDataFrame([("x", 3), (None, 4), ("y", 5)], "k string, b long")
    got = sorted((tuple(r) for r in align_metrics(a, b, ["k"], ["a", "b"]).collect()), key=repr)
    assert got == sorted([("x", 1, 3), (None, 2, 0), (None, 0, 4), ("y", 0, 5)], key=repr)


def test_range_check_counts_outside_values_only(spark):
    df = spark.createDataFrame([("0",), ("1",), ("10",), ("11",), (None,), ("n/a",)], "v string")
    r = check_value_range(df, F.col("v"), 1, 10, D, "t", "v").first()
    assert r["bad_count"] == 2
    assert (r["value_min"], r["value_max"], r["limit_min"], r["limit_max"], r["alert_level"]) == (
        Decimal("1.00"), Decimal("10.00"), 0, 10, 1)
