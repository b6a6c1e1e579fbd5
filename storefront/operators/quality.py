"""Data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_value_range(df: DataFrame, value: Column, lo, hi, day: str, table: str, column: str,
                      limit_min: int = 0, limit_max: int = 10, alert_level: int = 1) -> DataFrame:
    """One row counting values outside the inclusive range ``[lo, hi]``.

    NULL values are not counted.  The alert limits and level are recorded
    with the result for the alerting side; they are not evaluated here.
    """
    v = value.try_cast("decimal(38,6)")
    outside = v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))
    return df.agg(F.count_if(outside).alias("bad_count")).select(
        F.lit(day).alias("dt"),
        F.lit(table).alias("tbl"),
        F.lit(column).alias("col"),
        F.lit(lo).cast("decimal(16,2)").alias("value_min"),
        F.lit(hi).cast("decimal(16,2)").alias("value_max"),
        F.col("bad_count").cast("bigint").alias("bad_count"),
        F.lit(limit_min).cast("bigint").alias("limit_min"),
        F.lit(limit_max).cast("bigint").alias("limit_max"),
        F.lit(alert_level).cast("int").alias("alert_level"),
    )
