import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from storefront.session import tune
from storefront.sources import sinks
from storefront.streaming import landing


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="storefront-test-")


def test_overwrite_with_empty_result_empties_the_partition(spark, work):
    df = spark.createDataFrame([("a", "2026-06-04"), ("b", "2026-06-03")], "v string, dt string")
    sinks.overwrite_dynamic(df, work, "t")
    sinks.overwrite_partition(spark.createDataFrame([], "v string, dt string"), work, "t", "2026-06-04")
    rows = sorted(tuple(r) for r in sinks.read_table(spark, work, "t").collect())
    assert rows == [("b", "2026-06-03")]


def test_upsert_twice_keeps_one_row_per_key(spark, work):
    df = spark.createDataFrame([("2026-06-04", 1, 10), ("2026-06-04", 7, 70)], "dt string, n long, v long")
    sinks.upsert_by_key(spark, df, work, "r", ["dt", "n"], os.path.join(work, "s1"))
    again = spark.createDataFrame([("2026-06-04", 1, 11)], "dt string, n long, v long")
    sinks.upsert_by_key(spark, again, work, "r", ["dt", "n"], os.path.join(work, "s2"))
    rows = sorted(tuple(r) for r in sinks.read_table(spark, work, "r").select("dt", "n", "v").collect())
    assert rows == [("2026-06-04", 1, 11), ("2026-06-04", 7, 70)]


def test_upsert_rejects_repeated_keys(spark, work):
    df = spark.createDataFrame([("2026-06-04", 1), ("2026-06-04", 1)], "dt string, n long")
    with pytest.raises(ValueError):
        sinks.upsert_by_key(spark, df, work, "r", ["dt", "n"], os.path.join(work, "s"))


def _log_batch(spark, rows, path):
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                "arrival timestamp, value string").write.mode("overwrite").parquet(path)


def test_log_landing_resumes_without_loss_or_duplicates(spark, work):
    tune(spark)
    src = os.path.join(work, "topic")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # Records made up for the test; one is stamped just before local midnight.
    first = [("app_log", 0, 1, None, '{"ts":1706543999999}'),
             ("app_log", 0, 2, None, '{"ts":'),
             ("app_log", 1, 1, None, '{"page":{}}')]
    second = [("app_log", 0, 3, None, '{"ts":1706544000000}'),
              ("app_log", 1, 2, None, '{"ts":1706543999999}')]
    _log_batch(spark, first, os.path.join(src, "b1"))
    landing.land_log_topic(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    _log_batch(spark, second, os.path.join(src, "b2"))
    landing.land_log_topic(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    landing.land_log_topic(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    rows = sorted((r["kafka_partition"], r["kafka_offset"], r["dt"]) for r in
                  landing.read_landed(spark, out, landing.LANDED_LOG_SCHEMA).collect())
    assert rows == [(0, 1, "2024-01-29"), (0, 3, "2024-01-30"), (1, 1, "unknown"), (1, 2, "2024-01-29")]


def test_change_routing_keeps_landed_tables_and_null_map_values(spark, work):
    tune(spark)
    src = os.path.join(work, "changes")
    rows = [("shopdb", "order_info", "update", 1706544000, "{}", {"order_status": None}),
            ("shopdb", "user_address", "insert", 1706544000, "{}", None),
            ("shopdb", "Order_Info", "insert", 1706544000, "{}", None),
            ("shopdb", "user_info", "insert", None, "{}", None)]
    spark.createDataFrame(rows, "database string, tbl string, type string, ts long, data string, "
                                "old map<string,string>").write.parquet(os.path.join(src, "b1"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    landing.land_change_stream(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    got = sorted((r["tbl"], r["dt"], r["old"]) for r in
                 landing.read_landed(spark, out, landing.LANDED_CHANGE_SCHEMA).collect())
    assert got == [("order_info", "2024-01-30", {"order_status": None}), ("user_info", "unknown", None)]


def test_raw_day_counts_match_the_feeds(spark, sf_small, work):
    from storefront.plans import jobs
    from storefront.sources.logs import event_day, is_json_object

    out = jobs.land_raw_day(spark, sf_small, work, "2026-06-04")
    counts = {r["raw_table"]: r["row_count"] for r in out.collect()}
    log = spark.read.parquet(os.path.join(sf_small, "log_lines.parquet"))
    want_log = log.where(is_json_object(F.col("value")) & (event_day(F.col("value")) == "2026-06-04")).count()
    assert counts["app_log"] == want_log
    assert len([k for k in counts if k.endswith("_full")]) == 15
    again = {r["raw_table"]: r["row_count"] for r in jobs.land_raw_day(spark, sf_small, work, "2026-06-04").collect()}
    assert again == counts


def test_change_stream_stopped_after_one_batch_resumes_to_the_same_rows(spark, work):
    tune(spark)
    src = os.path.join(work, "changes")
    schema = ("database string, tbl string, type string, ts long, data string, "
              "old map<string,string>")
    # Envelopes made up for the test, spread over three input files.
    for i in range(3):
        rows = [("shopdb", "order_info", "insert", 1706544000 + 10 * i + k, f'{{"id":{i}{k}}}', None)
                for k in range(3)]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, f"b{i}"))
    stopped, ckpt = os.path.join(work, "stopped"), os.path.join(work, "ckpt1")
    envelopes = landing.file_topic(spark, os.path.join(src, "*"), landing.CHANGE_ENVELOPE_SCHEMA, max_files=1)
    first = (landing.routed_changes(envelopes).writeStream.format("parquet")
             .option("path", stopped).option("checkpointLocation", ckpt)
             .partitionBy("tbl", "dt").trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while not [p for p in first.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = landing.read_landed(spark, stopped, landing.LANDED_CHANGE_SCHEMA).count()
    landing.land_change_stream(spark, os.path.join(src, "*"), stopped, ckpt).awaitTermination()
    whole, ckpt2 = os.path.join(work, "whole"), os.path.join(work, "ckpt2")
    landing.land_change_stream(spark, os.path.join(src, "*"), whole, ckpt2).awaitTermination()

    def rows(path):
        return sorted((r["ts"], r["data"]) for r in
                      landing.read_landed(spark, path, landing.LANDED_CHANGE_SCHEMA).collect())

    assert 0 < partial
    assert rows(stopped) == rows(whole)
    assert len(rows(whole)) == 9
