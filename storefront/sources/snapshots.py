"""Typed positional reading of tab-separated snapshot lines.

Each line splits on tabs and binds by position to the table's field order.
Missing trailing fields and empty fields are NULL, surplus fields are
ignored, and a field that does not parse as its type is NULL.  Text fields
are kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.schemas import SNAPSHOT_FIELDS


def parse_fields(line: Column, table: str) -> list[Column]:
    """Typed columns of one snapshot line of ``table``."""
    parts = F.split(line, "\t", -1)
    cols = []
    for pos, (name, kind) in enumerate(SNAPSHOT_FIELDS[table]):
        raw = F.get(parts, pos)
        value = F.when(raw != "", raw)
        if kind is not None:
            value = value.try_cast(kind)
        cols.append(value.alias(name))
    return cols


def raw_fields(line: Column, table: str) -> list[Column]:
    """Untyped text of each field of a snapshot line (empty field is NULL)."""
    parts = F.split(line, "\t", -1)
    return [F.when(F.get(parts, pos) != "", F.get(parts, pos)).alias(name)
            for pos, (name, _) in enumerate(SNAPSHOT_FIELDS[table])]


def parse_lines(lines: DataFrame, table: str, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Parse a DataFrame of ``line`` text into the typed columns of ``table``."""
    return lines.select(*[F.col(c) for c in keep], *parse_fields(F.col("line"), table))


def catalog_snapshot(catalog_lines: DataFrame, table: str, day: str) -> DataFrame:
    """Typed snapshot of one catalog table on one day."""
    lines = catalog_lines.where((F.col("tbl") == table) & (F.col("dt") == day))
    return lines.select(*parse_fields(F.col("line"), table))


def catalog_history(catalog_lines: DataFrame, table: str) -> DataFrame:
    """Typed snapshots of one catalog table for every landed day, with ``dt``."""
    return parse_lines(catalog_lines.where(F.col("tbl") == table), table)


def cart_snapshot(cart_lines: DataFrame, day: str | None = None) -> DataFrame:
    """Typed cart snapshot of one day, or of every day (with ``dt``) when ``day`` is None."""
    if day is None:
        return parse_lines(cart_lines, "cart_info")
    return cart_lines.where(F.col("dt") == day).select(*parse_fields(F.col("line"), "cart_info"))


# What stands for a missing value, and for characters that would end a field or a line.
NULL_FIELD = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escaped_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` as one tab-separated ``line`` per row, from which every value can be read back.

    Backslashes, tabs and line ends within a value are escaped with a
    backslash; NULL is ``\\N``, which differs from an empty text.
    """
    def field(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for plain, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(text, F.lit(NULL_FIELD))

    return df.select(F.concat_ws("\t", *[field(c) for c in columns]).alias("line"))


def unescaped_fields(line: Column, names: list[str]) -> list[Column]:
    """The values of a line written by :func:`escaped_lines`, as text."""
    def plain(part: Column) -> Column:
        for char, escaped in ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    fields = F.split(line, "\t", -1)
    out = []
    for at, name in enumerate(names):
        raw = F.get(fields, at)
        # Escaped backslashes separate parts in which a backslash always starts another escape.
        text = F.array_join(F.transform(F.split(raw, r"\\\\", -1), plain), "\\")
        out.append(F.when(raw != NULL_FIELD, text).alias(name))
    return out
