"""Ordering page views within devices and sessions.

Both operators partition work by time slice as well as by group, so a device
that produces a large share of all records (a crawler) is spread over many
tasks instead of one.  Results that cross slice boundaries (the session still
open at a slice's start, the step offset of a slice, the first page of the
next slice) are computed on a per-slice summary, which holds one row per
group and slice, and brought back to the rows of their slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.sources.sinks import DAY_PART, laid_by_day

# Width of the time slices, in milliseconds.
SLICE_MS = 10 * 60 * 1000


def _slice_key(group: Sequence[str], ts: str, slice_ms: int) -> Column:
    """Group and time slice as one value.

    It is never NULL, even where a group column is (views before any opening
    have no session id), so rows can be partitioned once by it, numbered and
    joined with plain equality.
    """
    return F.struct(F.struct(*group).alias("group"), F.floor(F.col(ts) / F.lit(slice_ms)).cast("bigint").alias("slice"))


def sessionize(views: DataFrame, group: Sequence[str], ts: str, tiebreak: str,
               opens: Column, session_key: Column, name: str = "session_id",
               slice_ms: int = SLICE_MS, copy_id: str | None = None, day: str | None = None) -> DataFrame:
    """Add ``name``: the key of the latest session-opening view at or before each view.

    Views of a group are ordered by ``(ts, tiebreak)``; a view for which
    ``opens`` holds starts a session whose key is ``session_key`` evaluated on
    it (for example device + '-' + ts); it may use ``ts`` and columns of
    ``group``.  Views before any opening get NULL.  There is no inactivity gap.
    ``ts`` must not be NULL.

    Views that share a value of column ``copy_id`` are copies: one stays, and
    the column goes.  In the order of a slice they follow each other.

    With ``day``, a column of ``group``, the result lies by day (see
    :func:`~storefront.sources.sinks.laid_by_day`).

    Views are moved once: the session still open at a slice's start comes to
    them as a row of its own, which has the time of its opening and so stands
    before the slice's views.
    """
    keys = [*group, "_slice"]
    df = views.withColumn("_slice", F.floor(F.col(ts) / F.lit(slice_ms)).cast("bigint"))
    # Latest opening of each slice, then the latest one in earlier slices; copies don't matter to it.
    # Only its time is kept: Spark finds the maximum of a number by hashing, but would sort all views of an
    # input file in memory for that of a text or struct.
    per_slice = df.groupBy(*keys).agg(F.max(F.when(opens, F.col(ts))).alias("_slice_open"))
    w_slices = (Window.partitionBy(*group).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = (per_slice.select(*keys, F.max("_slice_open").over(w_slices).alias(ts))
               .where(F.col(ts).isNotNull()).withColumn("_carried", F.lit(True)))
    df = df.unionByName(carried, allowMissingColumns=True)
    if day is not None:
        df = laid_by_day(df, day, keys)
        keys = [day, DAY_PART, *[k for k in keys if k != day]]
    if copy_id is not None:
        w_copies = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak), F.col(copy_id))
        df = (df.withColumn("_before", F.lag(copy_id).over(w_copies))
              .where(F.col("_before").isNull() | (F.col("_before") != F.col(copy_id))).drop("_before", copy_id))
    # Latest opening up to and including the view.
    w_rows = (Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    opening = F.struct(F.col(ts), F.col(tiebreak), session_key.alias("k"))
    df = df.withColumn("_open", F.when(F.col("_carried").isNotNull() | opens, opening))
    return (df.withColumn(name, F.max("_open").over(w_rows)["k"]).where(F.col("_carried").isNull())
            .drop("_slice", "_carried", "_open", DAY_PART))


def path_steps(views: DataFrame, group: Sequence[str], ts: str, tiebreak: str, value: str,
               step: str = "step", next_value: str = "next_value", has_next: str = "has_next",
               slice_ms: int = SLICE_MS) -> DataFrame:
    """Add the 1-based position of each view in its group and the following value.

    Views are ordered by ``(ts, tiebreak)``.  ``has_next`` is false for the
    last view of a group, where ``next_value`` is NULL.
    """
    df = views.withColumn("_slice", _slice_key(group, ts, slice_ms))
    w_local = Window.partitionBy("_slice").orderBy(F.col(ts), F.col(tiebreak))
    df = (df.withColumn("_rn", F.row_number().over(w_local))
          .withColumn("_lead", F.lead(F.struct(F.col(value).alias("v")), 1).over(w_local)))
    per_slice = df.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(value), F.struct(F.col(ts), F.col(tiebreak))).alias("_first"),
    )
    w_slices = Window.partitionBy("_slice.group").orderBy("_slice.slice")
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_n").over(w_slices.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead(F.struct(F.col("_first").alias("v")), 1).over(w_slices).alias("_next_slice"),
    )
    out = df.join(offsets, "_slice", "left")
    following = F.coalesce(F.col("_lead"), F.col("_next_slice"))
    return (out.withColumn(step, F.col("_offset") + F.col("_rn"))
            .withColumn(has_next, following.isNotNull())
            .withColumn(next_value, following["v"])
            .drop("_slice", "_rn", "_lead", "_offset", "_next_slice"))
