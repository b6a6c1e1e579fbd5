"""State carried across days: type-2 history and to-date accumulation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.time import OPEN_END


def versions_from_changes(daily_latest: DataFrame, key: str, day: str = "version_day") -> DataFrame:
    """Type-2 versions from each key's latest row image per change day.

    ``daily_latest`` holds one row per (key, change day).  Each row opens a
    version on its day that ends the day before the key's next change day;
    the last one stays open until 9999-12-31.  A key has few change days, so
    the per-key window is small.
    """
    w = Window.partitionBy(key).orderBy(F.col(day))
    next_start = F.lead(F.col(day)).over(w)
    return (daily_latest
            .withColumn("start_date", F.col(day))
            .withColumn("end_date", F.coalesce(F.date_sub(next_start.cast("date"), 1).cast("string"),
                                               F.lit(OPEN_END)))
            .drop(day))


def scd2_merge(history: DataFrame, changes: DataFrame, key: str, day: str) -> DataFrame:
    """Advance a type-2 history by one day.

    ``history`` is the table as of the previous day, ``changes`` holds at
    most one new row image per key for ``day`` (same columns as ``history``
    without the validity dates).  A changed key gets a new open version from
    ``day``; its open version closes on ``day - 1``.  Closed versions and
    unchanged keys are carried over.  Run it on the state as of the previous
    day, so that rerunning a day gives the same table.
    """
    prev = F.date_sub(F.lit(day).cast("date"), 1).cast("string")
    changed_keys = changes.select(F.col(key).alias("_ck")).distinct()
    open_rows = history.where(F.col("end_date") == OPEN_END)
    closed_rows = history.where(F.col("end_date") != OPEN_END)
    reopened = (open_rows.join(changed_keys, open_rows[key] == changed_keys["_ck"], "left")
                .withColumn("end_date", F.when(F.col("_ck").isNotNull(), prev)
                            .otherwise(F.col("end_date")))
                .drop("_ck"))
    new_rows = (changes.withColumn("start_date", F.lit(day))
                .withColumn("end_date", F.lit(OPEN_END)))
    return closed_rows.unionByName(reopened).unionByName(new_rows.select(*history.columns))


def accumulate_to_date(previous: DataFrame, today: DataFrame, keys: Sequence[str],
                       first: dict[str, str], last: dict[str, str], sums: dict[str, str],
                       day: str) -> DataFrame:
    """To-date totals from yesterday's totals plus today's rows.

    ``first`` / ``last`` map today's date column to the to-date column that
    keeps the earliest / latest value; ``sums`` maps today's measures to the
    running totals, which keep the types they have in ``previous``.  Keys idle
    today are carried unchanged.
    """
    cols = list(keys) + list(first.values()) + list(last.values()) + list(sums.values())
    today_rows = today.select(*keys,
                              *[F.col(src).alias(dst) for src, dst in first.items()],
                              *[F.col(src).alias(dst) for src, dst in last.items()],
                              *[F.col(src).alias(dst) for src, dst in sums.items()])
    both = previous.select(*cols).unionByName(today_rows)
    return (both.groupBy(*keys)
            .agg(*[F.min(c).alias(c) for c in first.values()],
                 *[F.max(c).alias(c) for c in last.values()],
                 *[F.sum(c).cast(previous.schema[c].dataType).alias(c) for c in sums.values()])
            .withColumn("dt", F.lit(day)))
