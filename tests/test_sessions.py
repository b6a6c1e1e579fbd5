import random

from pyspark.sql import functions as F

from storefront.operators.sessions import path_steps, sessionize


def _sessions(spark, rows, slice_ms):
    df = spark.createDataFrame(rows, "mid string, day string, ts long, page string, last string")
    return sessionize(df, ["mid", "day"], "ts", "page", F.col("last").isNull(),
                      F.concat(F.col("mid"), F.lit("-"), F.col("ts").cast("string")), slice_ms=slice_ms)


def test_pages_carry_the_latest_opening(spark):
    rows = [("m", "d", 50, "a", "x"), ("m", "d", 100, "home", None), ("m", "d", 200, "b", "home"),
            ("m", "d", 300, "home", None), ("m", "d", 400, "c", "home")]
    for slice_ms in (1000, 60, 1):
        got = sorted((r["ts"], r["session_id"]) for r in _sessions(spark, rows, slice_ms).collect())
        assert got == [(50, None), (100, "m-100"), (200, "m-100"), (300, "m-300"), (400, "m-300")]


def _brute_sessions(rows):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for key, items in groups.items():
        items.sort(key=lambda r: (r[2], r[3]))
        for r in items:
            opens = [o for o in items if o[4] is None and (o[2], o[3]) <= (r[2], r[3])]
            best = max(opens, key=lambda o: (o[2], o[3])) if opens else None
            out[(r[0], r[1], r[2], r[3], r[4])] = f"{r[0]}-{best[2]}" if best else None
    return out


def _random_views(seed, n=400):
    rnd = random.Random(seed)
    rows = set()
    while len(rows) < n:
        mid = rnd.choice(["m0", "m0", "m0", "m1", "m2"])
        rows.add((mid, rnd.choice(["d1", "d2"]), rnd.randrange(0, 5000), rnd.choice("abcde"),
                  None if rnd.random() < 0.2 else "p"))
    return sorted(rows, key=repr)


def test_sessions_match_brute_force_across_slices(spark):
    rows = _random_views(7)
    want = _brute_sessions(rows)
    for slice_ms in (97, 1000, 100000):
        got = {(r["mid"], r["day"], r["ts"], r["page"], r["last"]): r["session_id"]
               for r in _sessions(spark, rows, slice_ms).collect()}
        assert got == want


def test_path_steps_match_brute_force(spark):
    rows = [(m, d, ts, p) for (m, d, ts, p, _) in _random_views(11)]
    df = spark.createDataFrame(rows, "mid string, day string, ts long, page string")
    want = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for items in groups.values():
        items.sort(key=lambda r: (r[2], r[3]))
        for i, r in enumerate(items):
            nxt = items[i + 1][3] if i + 1 < len(items) else None
            want[r] = (i + 1, nxt, i + 1 < len(items))
    for slice_ms in (53, 700, 100000):
        out = path_steps(df, ["mid", "day"], "ts", "page", "page", slice_ms=slice_ms).collect()
        got = {(r["mid"], r["day"], r["ts"], r["page"]): (r["step"], r["next_value"], r["has_next"])
               for r in out}
        assert got == want


def test_one_page_session_has_no_next(spark):
    df = spark.createDataFrame([("m", "d", 1, "home")], "mid string, day string, ts long, page string")
    r = path_steps(df, ["mid", "day"], "ts", "page", "page").first()
    assert (r["step"], r["next_value"], r["has_next"]) == (1, None, False)


def test_groups_with_null_keys_are_numbered_as_one_group(spark):
    rows = [("m", None, 10, "a"), ("m", None, 20, "b"), ("m", None, 30, "c")]
    df = spark.createDataFrame(rows, "mid string, session string, ts long, page string")
    for slice_ms in (15, 1000):
        out = path_steps(df, ["mid", "session"], "ts", "page", "page", slice_ms=slice_ms).collect()
        got = sorted((r["ts"], r["step"], r["next_value"]) for r in out)
        assert got == [(10, 1, "b"), (20, 2, "c"), (30, 3, None)]


def test_sessions_carry_across_slices_for_null_group_keys(spark):
    rows = [(None, "d", 10, "home", None), (None, "d", 5000, "b", "home")]
    df = spark.createDataFrame(rows, "mid string, day string, ts long, page string, last string")
    out = sessionize(df, ["mid", "day"], "ts", "page", F.col("last").isNull(),
                     F.concat(F.lit("x-"), F.col("ts").cast("string")), slice_ms=100).collect()
    assert sorted((r["ts"], r["session_id"]) for r in out) == [(10, "x-10"), (5000, "x-10")]


def test_copies_of_a_view_count_once(spark):
    rows = [("m", "d", 10, "home", None, "r1"), ("m", "d", 10, "home", None, "r1"), ("m", "d", 10, "home", None, "r2"),
            ("m", "d", 900, "b", "home", "r3"), ("m", "d", 900, "b", "home", "r3")]
    df = spark.createDataFrame(rows, "mid string, day string, ts long, page string, last string, record string")
    out = sessionize(df, ["mid", "day"], "ts", "page", F.col("last").isNull(),
                     F.lit("s"), slice_ms=100, copy_id="record").collect()
    assert sorted((r["ts"], r["session_id"]) for r in out) == [(10, "s"), (10, "s"), (900, "s")]
