import random

from pyspark.sql import functions as F

from storefront.functions.time import OPEN_END, day_range
from storefront.operators.history import accumulate_to_date, scd2_merge, versions_from_changes

DAYS = day_range("2026-05-28", "2026-06-04")


def _random_changes(seed):
    rnd = random.Random(seed)
    rows = []
    for uid in range(12):
        for day in rnd.sample(DAYS, rnd.randrange(1, 5)):
            rows.append((str(uid), f"v{rnd.randrange(100)}", day))
    return rows


def test_two_changes_in_a_day_make_one_version_and_new_keys_close_nothing(spark):
    hist = spark.createDataFrame([("1", "a", "2026-05-28", OPEN_END)],
                                 "id string, v string, start_date string, end_date string")
    changes = spark.createDataFrame([("1", "b"), ("2", "c")], "id string, v string")
    out = sorted(tuple(r) for r in scd2_merge(hist, changes, "id", "2026-05-29").collect())
    assert out == [("1", "a", "2026-05-28", "2026-05-28"), ("1", "b", "2026-05-29", OPEN_END),
                   ("2", "c", "2026-05-29", OPEN_END)]


def test_daily_merges_equal_one_pass_build(spark):
    rows = _random_changes(3)
    daily = spark.createDataFrame(rows, "id string, v string, version_day string")
    one_pass = sorted(tuple(r) for r in versions_from_changes(daily, "id").select(
        "id", "v", "start_date", "end_date").collect())
    hist = spark.createDataFrame([], "id string, v string, start_date string, end_date string")
    for day in DAYS:
        today = daily.where(F.col("version_day") == day).select("id", "v")
        hist = spark.createDataFrame(scd2_merge(hist, today, "id", day).collect(), hist.schema)
    merged = sorted(tuple(r) for r in hist.collect())
    assert merged == one_pass
    per_id = {}
    for r in merged:
        per_id.setdefault(r[0], []).append(r)
    for versions in per_id.values():
        assert sum(1 for v in versions if v[3] == OPEN_END) == 1
        versions.sort(key=lambda v: v[2])
        for a, b in zip(versions, versions[1:]):
            assert a[3] < b[2]


def test_rerunning_a_day_from_the_prior_state_is_stable(spark):
    hist = spark.createDataFrame([("1", "a", "2026-05-28", OPEN_END)],
                                 "id string, v string, start_date string, end_date string")
    changes = spark.createDataFrame([("1", "b")], "id string, v string")
    once = sorted(tuple(r) for r in scd2_merge(hist, changes, "id", "2026-05-29").collect())
    twice = sorted(tuple(r) for r in scd2_merge(hist, changes, "id", "2026-05-29").collect())
    assert once == twice


def test_accumulating_days_equals_full_recompute(spark):
    rnd = random.Random(5)
    rows = [(str(rnd.randrange(6)), d, rnd.randrange(1, 9)) for d in DAYS for _ in range(5)]
    daily = spark.createDataFrame(rows, "user_id string, dt string, n long").groupBy("user_id", "dt") \
        .agg(F.sum("n").alias("n"))
    full = daily.groupBy("user_id").agg(F.min("dt").alias("first"), F.max("dt").alias("last"),
                                        F.sum("n").alias("total"))
    state = spark.createDataFrame([], "user_id string, first string, last string, total long")
    for day in DAYS:
        today = daily.where(F.col("dt") == day).withColumn("_last", F.col("dt"))
        step = accumulate_to_date(state, today, ["user_id"], {"dt": "first"}, {"_last": "last"},
                                  {"n": "total"}, day)
        state = spark.createDataFrame(step.drop("dt").collect(), state.schema)
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in full.collect())
