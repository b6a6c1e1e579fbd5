"""Clickstream records: the parsed log table and the raw log topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import DEFAULT_ZONE, day_of_epoch
from storefront.schemas import APP_LOG_SCHEMA
from storefront.sources.sinks import DAY_PART, laid_by_day

UNKNOWN_DAY = "unknown"


def identified_records(app_log: DataFrame) -> DataFrame:
    """Add ``record_id``, a 128-bit digest of all fields: redelivered copies share it, other records don't."""
    fields = F.to_json(F.struct(*app_log.columns), {"ignoreNullFields": "false"})
    return app_log.withColumn("record_id", F.unhex(F.md5(fields)))


def distinct_records(records: DataFrame, day: str | None = None) -> DataFrame:
    """Drop redelivered copies: of records with the same ``record_id`` one stays, without that column.

    Copies are brought together before they are compared.  Comparing within
    each input file first would keep all its records in one task's memory to
    find few copies.  Only columns that are used later are moved, so select
    them first or leave it to Spark.

    With ``day``, a column that copies share, the result lies by day (see
    :func:`~storefront.sources.sinks.laid_by_day`).
    """
    if day is None:
        return records.repartition("record_id").dropDuplicates(["record_id"]).drop("record_id")
    return (laid_by_day(records, day, ["record_id"])
            .dropDuplicates([day, DAY_PART, "record_id"]).drop(DAY_PART, "record_id"))


# Closes the array that a text is wrapped in; what follows the first value would shift it.
END_MARK = "end of the record"


def parsed_json(text: Column) -> Column:
    """The text parsed as a variant array of its value and an end mark; NULL if it doesn't parse.

    Text after the value, such as a second object, leaves the mark out of place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{END_MARK}"]')))


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the whole text is one JSON object without duplicated keys.

    Empty, truncated and non-JSON text, bare scalars, arrays and objects
    followed by other text are all rejected; white space around the object is
    allowed.  Pass ``parsed`` (from :func:`parsed_json`, computed once in an
    earlier projection) to avoid parsing the text again.
    """
    parsed = parsed_json(text) if parsed is None else parsed
    value = F.try_variant_get(parsed, "$[0]", "variant")
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT")
                      & (F.try_variant_get(parsed, "$[1]", "string") == END_MARK), F.lit(False))


def event_day(text: Column, zone: str = DEFAULT_ZONE, unit: str = "ms",
              field: str = "ts", parsed: Column | None = None) -> Column:
    """Local day of a record's own top-level epoch field, read from its JSON text.

    Missing, NULL or non-integer values give ``'unknown'``.
    """
    parsed = parsed_json(text) if parsed is None else parsed
    value = F.try_variant_get(parsed, f"$[0].{field}", "variant")
    integral = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    epoch = F.when(integral, F.try_variant_get(value, "$", "bigint"))
    return F.coalesce(day_of_epoch(epoch, unit, zone), F.lit(UNKNOWN_DAY))


def stamped_records(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid log lines with ``dt``, their own local event day; the text is parsed once."""
    parsed = lines.withColumn("_json", parsed_json(F.col("value")))
    return (parsed.where(is_json_object(F.col("value"), F.col("_json")))
            .withColumn("dt", event_day(F.col("value"), zone, parsed=F.col("_json")))
            .drop("_json"))


def typed_records(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid log lines as clickstream records, with ``dt`` and the line's place in the topic.

    Fields bind by name.  A value that doesn't fit its field's type, such as a quoted number for a time,
    leaves that field NULL and the rest of the record as it is.
    """
    record = F.from_json(F.col("value"), APP_LOG_SCHEMA)
    return (stamped_records(lines, zone).withColumn("_record", record)
            .select("dt", "kafka_partition", "kafka_offset", "_record.*"))
