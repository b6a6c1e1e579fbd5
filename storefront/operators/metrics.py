"""Report metrics: aligning metric sets, repeat rates and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.numeric import rate


def align_metrics(a: DataFrame, b: DataFrame, keys: Sequence[str],
                  zero_fill: Sequence[str]) -> DataFrame:
    """Full outer join of two metric sets on ``keys``.

    Keys are coalesced from either side, and a metric missing on one side is
    0.  NULL keys never match, so a NULL-keyed row of each side stays
    separate.
    """
    keys = list(keys)
    left = a.select(*[F.col(k).alias(f"_a_{k}") for k in keys],
                    *[c for c in a.columns if c not in keys])
    right = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                     *[c for c in b.columns if c not in keys])
    cond = [left[f"_a_{k}"] == right[f"_b_{k}"] for k in keys]
    joined = left.join(right, cond, "full")
    metric_cols = [c for c in a.columns if c not in keys] + [c for c in b.columns if c not in keys]
    return joined.select(
        *[F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero_fill else F.col(c)
          for c in metric_cols],
    )


def repeat_rate(df: DataFrame, group: Sequence[str], entity: str, count: str,
                name: str = "repeat_rate") -> DataFrame:
    """Share of entities with ``count`` >= 2 among those with ``count`` >= 1, per group.

    ``df`` holds per-(group, entity) rows; counts are summed per entity
    first.  Groups with no entity at >= 1 give no row.
    """
    per_entity = df.groupBy(*group, entity).agg(F.sum(count).alias("_c"))
    return (per_entity.groupBy(*group)
            .agg(F.count_if(F.col("_c") >= 1).alias("_one"),
                 F.count_if(F.col("_c") >= 2).alias("_two"))
            .where(F.col("_one") > 0)
            .select(*group, rate(F.col("_two"), F.col("_one")).alias(name)))


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int,
                    name: str = "rk") -> DataFrame:
    """Rows ranked 1..k by ``measure`` descending within each group.

    Equal values share a rank and leave gaps, so ties can return more than
    ``k`` rows.  Spark evaluates the rank filter per partition before the
    final window (group limit), so large groups are cut early.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w).cast("bigint")).where(F.col(name) <= k)
