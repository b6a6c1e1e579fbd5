"""Trailing-window roll-ups over daily partitions.

A horizon ``n`` ending on day ``D`` is the inclusive day range
``[D-n+1, D]``; days after ``D`` never count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import shift_day

HORIZONS = (1, 7, 30)
TRAILING = (7, 30)


def first_day(day: str, n: int) -> str:
    """First day of the ``n``-day horizon ending on ``day``."""
    return shift_day(day, 1 - n)


def in_horizon(dt: Column, day: str, n: int) -> Column:
    return (dt >= F.lit(first_day(day, n))) & (dt <= F.lit(day))


def rollup_trailing(daily: DataFrame, keys: Sequence[str], measures: dict[str, str], day: str,
                    horizons: Sequence[int] = TRAILING, dt: str = "dt") -> DataFrame:
    """All trailing sums in one pass over the longest horizon.

    ``measures`` maps an input column to an output stem; the output has
    ``<stem>_<n>d`` for each horizon, 0 for a key with no rows in a shorter
    horizon.  The day filter uses literals, so partitions outside the longest
    horizon are pruned.
    """
    longest = max(horizons)
    rows = daily.where(in_horizon(F.col(dt), day, longest))
    aggs = []
    for n in horizons:
        inside = in_horizon(F.col(dt), day, n)
        for src, stem in measures.items():
            if n == longest:
                aggs.append(F.sum(F.col(src)).alias(f"{stem}_{n}d"))
            else:
                zero = F.lit(0).cast(daily.schema[src].dataType)
                aggs.append(F.sum(F.when(inside, F.col(src)).otherwise(zero)).alias(f"{stem}_{n}d"))
    return rows.groupBy(*keys).agg(*aggs).withColumn("dt", F.lit(day))


def explode_horizons(df: DataFrame, dt: str, day: str,
                     horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Repeat each row once per horizon containing its day, as ``recent_days``.

    Rows outside the longest horizon are dropped before the fan-out so the
    day filter still reaches the scan.
    """
    longest = max(horizons)
    rows = df.where(in_horizon(F.col(dt), day, longest))
    which = F.array(*[F.when(in_horizon(F.col(dt), day, n), F.lit(n).cast("bigint"))
                      for n in horizons])
    return (rows.withColumn("recent_days", F.explode(F.filter(which, lambda x: x.isNotNull()))))


def unpivot_horizons(wide: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     horizons: Sequence[int] = TRAILING) -> DataFrame:
    """Turn ``<m>_<n>d`` columns into rows with ``recent_days`` = n and column ``m``."""
    items = F.array(*[F.struct(F.lit(n).cast("bigint").alias("recent_days"),
                               *[F.col(f"{m}_{n}d").alias(m) for m in measures])
                      for n in horizons])
    return wide.select(*[F.col(k) for k in keys], F.inline(items))
