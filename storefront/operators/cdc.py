"""Interpreting change envelopes: row states, transitions and increments,
and deriving envelopes from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.schemas import BOOTSTRAP_INSERT, DELETE, INSERT, UPDATE

INSERT_TYPES = (BOOTSTRAP_INSERT, INSERT)


def inserted_rows(changes: DataFrame, types: Sequence[str] = INSERT_TYPES) -> DataFrame:
    """Row images of bootstrap inserts, live inserts or both."""
    return changes.where(F.col("type").isin(*types))


def changed(column: str) -> Column:
    """True for an update whose ``old`` map names ``column`` (even with a NULL value)."""
    return (F.col("type") == UPDATE) & F.map_contains_key(F.col("old"), F.lit(column))


def transitions(changes: DataFrame, column: str, to: str | None = None) -> DataFrame:
    """Updates that changed ``column``, optionally only those that set it to ``to``."""
    cond = changed(column)
    if to is not None:
        cond = cond & (F.col(column) == to)
    return changes.where(cond)


def state_events(changes: DataFrame, column: str, value: str) -> DataFrame:
    """Rows that are in a state at bootstrap, or that move into it later.

    Bootstrap images already holding ``value`` and updates that set
    ``column`` to ``value``.  Adds ``is_bootstrap``.
    """
    boot = (F.col("type") == BOOTSTRAP_INSERT) & (F.col(column) == value)
    moved = changed(column) & (F.col(column) == value)
    return changes.where(boot | moved).withColumn("is_bootstrap", F.col("type") == BOOTSTRAP_INSERT)


def increment(column: str) -> Column:
    """Amount an envelope adds to ``column``.

    An insert adds its full value; an update adds new minus old when the
    column changed and the difference is positive; anything else adds NULL.
    """
    new = F.col(column).cast("bigint")
    old = F.col("old")[column].try_cast("bigint")
    delta = new - old
    return (F.when(F.col("type").isin(*INSERT_TYPES), new)
            .when(changed(column) & (delta > 0), delta))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    Written as an aggregate (``max_by`` over a struct) so that it combines
    map-side: a key holding a large share of the rows never lands whole in
    one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(*order_cols)
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, rank).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in payload]))


def type_rank() -> Column:
    """Tie-break of same-second changes: delete > update > insert > bootstrap-insert."""
    return (F.when(F.col("type") == DELETE, 3).when(F.col("type") == UPDATE, 2)
            .when(F.col("type") == INSERT, 1).otherwise(0))


def json_row(columns: Sequence[str]) -> Column:
    """JSON object of the given columns, NULLs written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def bootstrap_envelopes(snapshot: DataFrame, ts: int, columns: Sequence[str]) -> DataFrame:
    """Every snapshot row as a ``bootstrap-insert`` envelope stamped ``ts``."""
    return snapshot.select(
        F.lit(BOOTSTRAP_INSERT).alias("type"),
        F.lit(ts).cast("bigint").alias("ts"),
        json_row(columns).alias("data"),
        F.lit(None).cast("map<string,string>").alias("old"),
    )


def envelopes_between(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str],
                      ts: int, compare: Sequence[str] | None = None) -> DataFrame:
    """Net changes between two snapshots as insert, update and delete envelopes.

    ``before`` and ``after`` carry ``columns`` (the row written to ``data``)
    and, for comparison, text columns ``compare`` (default: ``columns``)
    prefixed ``cmp_``.  A key only in ``after`` is an insert, only in
    ``before`` a delete; a key in both with any compared field different
    (NULL-safe) is an update whose ``old`` holds exactly the changed fields'
    previous text.  Unchanged keys give nothing.
    """
    compare = list(compare or columns)
    b = before.select(F.col(key).alias("_key"), *[F.col(c).alias(f"b_{c}") for c in columns],
                      *[F.col(f"cmp_{c}").alias(f"bc_{c}") for c in compare])
    a = after.select(F.col(key).alias("_key"), *[F.col(c).alias(f"a_{c}") for c in columns],
                     *[F.col(f"cmp_{c}").alias(f"ac_{c}") for c in compare])
    joined = b.join(a, "_key", "full")
    in_b = F.col("b_present")
    in_a = F.col("a_present")
    joined = (joined.withColumn("b_present", F.col(f"b_{key}").isNotNull())
              .withColumn("a_present", F.col(f"a_{key}").isNotNull()))
    diffs = [F.when(~F.col(f"bc_{c}").eqNullSafe(F.col(f"ac_{c}")),
                    F.struct(F.lit(c).alias("k"), F.col(f"bc_{c}").alias("v")))
             for c in compare]
    changed_fields = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    kind = (F.when(in_a & ~in_b, F.lit(INSERT))
            .when(in_b & ~in_a, F.lit(DELETE))
            .when(F.size(changed_fields) > 0, F.lit(UPDATE)))
    image_after = F.to_json(F.struct(*[F.col(f"a_{c}").alias(c) for c in columns]),
                            {"ignoreNullFields": "false"})
    image_before = F.to_json(F.struct(*[F.col(f"b_{c}").alias(c) for c in columns]),
                             {"ignoreNullFields": "false"})
    out = joined.select(
        F.col("_key").alias(key),
        kind.alias("type"),
        F.lit(ts).cast("bigint").alias("ts"),
        F.when(kind == DELETE, image_before).otherwise(image_after).alias("data"),
        F.when(kind == UPDATE, F.map_from_entries(changed_fields)).alias("old"),
    )
    return out.where(F.col("type").isNotNull())


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the least ``order`` tuple for each key (see :func:`latest_per_key`)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in payload])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.struct(*order_cols)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in payload]))
