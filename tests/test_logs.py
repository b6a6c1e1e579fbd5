import json
import os

from pyspark.sql import functions as F

from storefront.session import tune
from storefront.sources.logs import event_day, is_json_object, stamped_records, typed_records

# Lines made up for the test: valid records, and broken ones of each kind.
LINES = [
    '{"common":{"mid":"m1"},"ts":1706543999999}',
    '{"common":{"mid":"m1"},"ts":1706544000000}',
    '{"common":{"mid":"m1"}}',
    '{"common":{"mid":"m1"},"ts":"1706544000000"}',
    '{"common":{"mid":"m1"},"ts":1.5}',
    '{"common":{"mid":"m1"},"ts":null}',
    '{"common":{"mid":"m1"},"ts":1,"ts":2}',
    '{"common":{"mid":"m1"},"ts":17065',
    '',
    'not json at all',
    '42',
    '[1, 2]',
    '{"a":1} trailing',
]


def test_validity_and_event_day(spark):
    tune(spark)
    df = spark.createDataFrame([(x,) for x in LINES], "value string")
    out = df.select("value", is_json_object(F.col("value")).alias("ok"),
                    event_day(F.col("value")).alias("dt")).collect()
    got = [(r["ok"], r["dt"] if r["ok"] else None) for r in out]
    assert got == [(True, "2024-01-29"), (True, "2024-01-30"), (True, "unknown"), (True, "unknown"),
                   (True, "unknown"), (True, "unknown"), (False, None), (False, None), (False, None),
                   (False, None), (False, None), (False, None), (False, None)]


def _python_valid(text):
    if text is None:
        return False

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_dupes)
    except ValueError:
        return False
    return isinstance(value, dict)


def test_validity_matches_python_on_the_log_topic(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "log_lines.parquet"))
    got = {(r["kafka_partition"], r["kafka_offset"]) for r in
           lines.where(is_json_object(F.col("value"))).select("kafka_partition", "kafka_offset").collect()}
    want = {(r["kafka_partition"], r["kafka_offset"]) for r in
            lines.select("kafka_partition", "kafka_offset", "value").collect() if _python_valid(r["value"])}
    assert got == want


def test_one_object_per_line_with_any_white_space_around(spark):
    # Lines made up for the test.
    lines = ['{"ts":1706543999999}{"ts":2}', '{"ts":1},{"ts":2}', '{"ts":1}] {"ts":2}', '\t{"ts":1706543999999}\n', '{"ts":1780000000000000000}']
    rows = stamped_records(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert {(r["value"], r["dt"]) for r in rows} == {(lines[3], "2024-01-29"), (lines[4], "unknown")}


def test_records_bind_by_name_and_lose_only_bad_fields(spark):
    tune(spark)
    # Lines made up for the test.
    lines = [
        '{"ts":1706543999999,"extra":{"a":1},"common":{"uid":7,"mid":" m\\u00e91\\n","ar":null},"page":{},"actions":[],"displays":null}',
        '{"ts":"1706543999999","common":{"mid":"m2"},"start":{"entry":"icon","loading_time":"12","open_ad_id":9223372036854775807,"open_ad_ms":1.5,"open_ad_skip_ms":99999999999999999999}}',
        '{"actions":[{"action_id":"a","ts":"5"},{"ts":6,"item":12345678901234567890},null],"displays":[{"order":3}],"err":{"error_code":4,"msg":"x"},"ts":1706544000000}',
        '{"common":"none","page":{"page_id":"home","during_time":1200},"err":[],"ts":1706544000000}',
        '{"common":{"mid":"cut off"',
    ]
    rows = typed_records(spark.createDataFrame([(x, 1, i) for i, x in enumerate(lines)], "value string, kafka_partition int, kafka_offset long"))
    assert rows.columns == ["dt", "kafka_partition", "kafka_offset", "common", "page", "actions", "displays", "start", "err", "ts"]
    a, b, c, d = (r.asDict(recursive=True) for r in rows.orderBy("kafka_offset").collect())
    assert a["common"]["uid"] == "7" and a["common"]["mid"] == " mé1\n" and a["common"]["ar"] is None
    assert a["page"] == dict.fromkeys(["during_time", "item", "item_type", "last_page_id", "page_id", "source_type"])
    assert (a["actions"], a["displays"], a["start"], a["ts"], a["dt"]) == ([], None, None, 1706543999999, "2024-01-29")
    assert b["ts"] is None and b["dt"] == "unknown" and b["common"]["mid"] == "m2"
    assert b["start"] == {"entry": "icon", "loading_time": None, "open_ad_id": 2**63 - 1, "open_ad_ms": None, "open_ad_skip_ms": None}
    assert [x and (x["action_id"], x["item"], x["ts"]) for x in c["actions"]] == [("a", None, None), (None, "12345678901234567890", 6), None]
    assert c["displays"][0]["order"] == "3" and c["err"] == {"error_code": 4, "msg": "x"} and c["ts"] == 1706544000000
    assert d["common"] is None and d["page"]["during_time"] == "1200" and d["err"] is None and d["ts"] == 1706544000000
