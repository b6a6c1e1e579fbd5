"""Change envelopes of the shop database.

An envelope is ``(database, tbl, type, ts, data, old)``: ``type`` is
bootstrap-insert, insert, update or delete; ``ts`` is the commit time in epoch
seconds; ``data`` is the JSON row image after the change and ``old`` maps each
changed column to its previous value (a NULL value still means "changed").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import DEFAULT_ZONE, day_of_epoch, local_time_of_epoch
from storefront.schemas import CHANGE_FIELDS, row_image_schema


def old_key(old: str = "old"):
    """A comparable form of the ``old`` map (maps cannot be grouped on)."""
    return F.array_sort(F.map_entries(F.col(old)))


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """Drop redelivered copies: envelopes equal in every field count once."""
    return (envelopes.withColumn("_old_key", old_key())
            .dropDuplicates(["database", "tbl", "type", "ts", "data", "_old_key"])
            .drop("_old_key"))


def row_image(data: str, table: str) -> list:
    """Typed columns of a table's JSON row image held in struct column ``data``.

    ``data`` must already hold the parsed struct (see :func:`table_changes`):
    taking fields straight from a ``from_json`` call lets the optimizer prune
    its schema per field, which parses the text once per field.
    """
    parsed = F.col(data)
    cols = []
    for name, kind in CHANGE_FIELDS[table]:
        value = parsed[name]
        if kind is not None:
            value = value.try_cast(kind)
        cols.append(value.alias(name))
    return cols


def table_changes(db_changes: DataFrame, table: str, zone: str = DEFAULT_ZONE,
                  types: tuple[str, ...] | None = None, copies: bool = False) -> DataFrame:
    """Distinct envelopes of one table with the row image parsed into columns.

    Adds ``ts_day`` and ``ts_time``, the local day and time of the commit.
    Envelopes without ``ts`` are kept with NULL day; callers that order or
    date changes drop them.  With ``copies`` redelivered envelopes stay, which
    saves comparing whole row images where a later step drops them anyway.
    """
    env = db_changes.where(F.col("tbl") == table)
    if types is not None:
        env = env.where(F.col("type").isin(*types))
    env = env.select("database", "tbl", "type", "ts", "data", "old")
    if not copies:
        env = distinct_envelopes(env)
    env = env.withColumn("_row", F.from_json(F.col("data"), row_image_schema(table)))
    return env.select(
        F.col("type"),
        F.col("ts"),
        day_of_epoch(F.col("ts"), "s", zone).alias("ts_day"),
        local_time_of_epoch(F.col("ts"), "s", zone).alias("ts_time"),
        F.col("old"),
        F.col("data").alias("data_text"),
        *row_image("_row", table),
    )
