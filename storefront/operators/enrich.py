"""Enrichment joins: dimension lookups, dictionary decoding and nesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def completeness(cols: Sequence[Column]) -> Column:
    """Number of non-NULL values among ``cols`` (higher means a more complete row)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(c.isNotNull(), 1).otherwise(0)
    return total


def decode(df: DataFrame, dictionary: DataFrame, code: str, parent: str, name: str) -> DataFrame:
    """Add ``name``, the dictionary name of ``code`` within group ``parent``.

    A code whose dictionary entry has another parent decodes to NULL.
    """
    group = (dictionary.where(F.col("parent_code") == parent)
             .groupBy(F.col("dic_code").alias(f"_{name}_code"))
             .agg(F.min("dic_name").alias(name)))
    return (df.join(group, df[code] == group[f"_{name}_code"], "left")
            .drop(f"_{name}_code"))


def lookup(df: DataFrame, table: DataFrame, left_key: str, right_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left join adding ``columns`` ({source: alias}) of ``table`` matched on a key.

    The lookup table is reduced to one row per key first (when a key
    repeats, the row with the most non-NULL values, then the least), so the
    join can never multiply fact rows.
    """
    values = [F.col(src) for src in columns]
    picked = F.min(F.struct((-completeness(values)).alias("_q"),
                            *[F.col(src).alias(dst) for src, dst in columns.items()]))
    right = (table.where(F.col(right_key).isNotNull())
             .groupBy(F.col(right_key).alias("_lk")).agg(picked.alias("_v"))
             .select("_lk", *[F.col("_v")[dst].alias(dst) for dst in columns.values()]))
    return df.join(right, df[left_key] == right["_lk"], "left").drop("_lk")


def collect_structs(df: DataFrame, key: str, fields: Sequence[str], name: str) -> DataFrame:
    """Distinct child rows of each key as a sorted array of structs.

    Keys without children are absent (a left join then yields NULL, not
    an empty array).
    """
    item = F.struct(*[F.col(f) for f in fields])
    return df.groupBy(key).agg(F.sort_array(F.collect_set(item)).alias(name))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``.

    When a key repeats, the row with the most non-NULL fields wins (a
    truncated copy of a line loses), then the least row: a deterministic
    choice, so reruns agree.
    """
    others = [c for c in df.columns if c != key]
    cols = [F.col(c) for c in others]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct((-completeness(cols)).alias("_q"), *cols)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in others]))
