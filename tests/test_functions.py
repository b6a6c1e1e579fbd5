from decimal import Decimal

from pyspark.sql import functions as F

from storefront.functions.numeric import rate, truncated_mean
from storefront.functions.text import ACTIVITY_RULE_TEMPLATES, COUPON_RULE_TEMPLATES, benefit_rule, mask
from storefront.functions.time import date_of, day_of_epoch, epoch_day_start, local_time_of_epoch
from storefront.session import tune


def test_rate_rounds_half_up_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(29, 200), (1, 0), (None, 5), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(rate(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.15"), None, None, Decimal("0.67")]
    assert df.select(rate(F.col("a"), F.col("b"), 100)).first()[0] == Decimal("14.50")


def test_truncated_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(2999, 1), (7, 2), (-7, 2)], "s long, c long")
    got = [r[0] for r in df.select(truncated_mean(F.col("s"), F.col("c"), 1000),
                                   truncated_mean(F.col("s"), F.col("c"))).collect()]
    assert got == [2, 0, 0]
    assert [r[1] for r in df.select(truncated_mean(F.col("s"), F.col("c"), 1000),
                                    truncated_mean(F.col("s"), F.col("c"))).collect()] == [2999, 3, -3]


def test_local_day_and_time_at_midnight(spark):
    tune(spark)
    df = spark.createDataFrame([(1706543999999,), (1706544000000,), (None,)], "ts long")
    rows = df.select(day_of_epoch(F.col("ts")), local_time_of_epoch(F.col("ts"))).collect()
    assert [tuple(r) for r in rows] == [("2024-01-29", "2024-01-29 23:59:59"),
                                        ("2024-01-30", "2024-01-30 00:00:00"), (None, None)]
    assert epoch_day_start("2024-01-30") * 1000 == 1706544000000


def test_date_of_text(spark):
    df = spark.createDataFrame([("2026-05-28 10:00:00",), ("garbage",), (None,)], "t string")
    assert [r[0] for r in df.select(date_of(F.col("t"))).collect()] == ["2026-05-28", None, None]


def test_mask_is_md5_hex_and_keeps_null(spark):
    df = spark.createDataFrame([("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(mask(F.col("t"))).collect()] == [
        "900150983cd24fb0d6963f7d28e17f72", None]


def test_benefit_rule_texts(spark):
    schema = "k string, ca decimal(16,2), cn long, ba decimal(16,2), bd decimal(16,2)"
    rows = [("3101", Decimal("200"), None, Decimal("20"), None),
            ("3102", None, 2, None, Decimal("0.90")),
            ("3103", None, None, None, Decimal("0.85")),
            ("3101", None, None, Decimal("20"), None),
            ("3201", Decimal("100"), None, Decimal("10"), None),
            ("3203", None, None, Decimal("15"), None),
            ("9999", Decimal("1"), 1, Decimal("1"), Decimal("0.5"))]
    df = spark.createDataFrame(rows, schema)
    args = [F.col(c) for c in ["k", "ca", "cn", "ba", "bd"]]
    got = [tuple(r) for r in df.select(benefit_rule(*args, ACTIVITY_RULE_TEMPLATES),
                                       benefit_rule(*args, COUPON_RULE_TEMPLATES)).collect()]
    assert got == [
        ("spend 200.00 save 20.00", None),
        ("buy 2 pay 1.00 tenths", None),
        ("pay 1.50 tenths", None),
        (None, None),
        (None, "spend 100.00 save 10.00"),
        (None, "save 15.00"),
        (None, None),
    ]


def test_rates_and_means_lose_no_digit_before_rounding(spark):
    row = spark.createDataFrame([(1449997, 10000000, 2999999999, 1000000000)], "a long, b long, c long, d long").select(
        rate(F.col("a"), F.col("b")), rate(-F.col("a"), F.col("b")), rate(F.lit(29), F.lit(200)), rate(F.col("a"), F.lit(0)),
        truncated_mean(F.col("c"), F.col("d"))).first()
    assert [None if x is None else float(x) for x in row] == [0.14, -0.14, 0.15, None, 2.0]


def test_epochs_out_of_range_have_no_day(spark):
    row = spark.range(1).select(day_of_epoch(F.lit(1780000000000000000)), day_of_epoch(F.lit(0))).first()
    assert tuple(row) == (None, "1970-01-01")
