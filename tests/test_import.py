"""Copying the shop database into lines and reading every value back."""

import os

from pyspark.sql import functions as F

from storefront.plans import jobs
from storefront.schemas import CATALOG_TABLES, LANDED_CHANGE_TABLES
from storefront.session import tune
from storefront.sources.snapshots import catalog_snapshot, escaped_lines, unescaped_fields


def test_escaped_lines_give_back_every_value(spark):
    # Values made up for the test.
    values = ["", None, "\\N", "\\", "\\\\", "a\tb", "\\t", "\\\t", "\\\\t\n", "\r\n\\", "\\n\\\\n", "é \U0001f600", "\\N\t"]
    rows = spark.createDataFrame([(i, a, b) for i, a in enumerate(values) for b in values], "i int, a string, b string")
    lines = escaped_lines(rows, rows.columns)
    assert lines.where(F.col("line").rlike("[\n\r]")).count() == 0
    back = lines.select(*unescaped_fields(F.col("line"), rows.columns))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(((str(i), a, b) for i, a, b in rows.collect()), key=repr)


def test_every_table_is_copied_and_read_back(spark, sf_small, tmp_path):
    tune(spark)
    changes, catalog = (spark.read.parquet(os.path.join(sf_small, f"{n}.parquet")) for n in ("db_changes", "catalog_lines"))
    landed = jobs.import_db_snapshots(spark, changes, catalog, "2026-06-04", str(tmp_path)).cache()
    assert {r[0] for r in landed.select("tbl").distinct().collect()} == {*CATALOG_TABLES, *LANDED_CHANGE_TABLES}
    for table, state in (("user_info", jobs.table_state(changes, "user_info", "2026-06-04")),
                         ("comment_info", jobs.table_state(changes, "comment_info", "2026-06-04")),
                         ("sku_info", catalog_snapshot(catalog, "sku_info", "2026-06-04"))):
        want = state.select(*[F.col(c).cast("string").alias(c) for c in state.columns])
        got = landed.where(F.col("tbl") == table).select(*unescaped_fields(F.col("line"), state.columns))
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
