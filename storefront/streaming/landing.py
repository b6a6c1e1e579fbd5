"""Landing the raw log topic and the change-envelope stream.

Both jobs are stateless: each record is validated or filtered on its own,
stamped with the local day of its own timestamp and written to files
partitioned by that day.  A record stamped just before local midnight that
arrives after it still lands on the earlier day.  The file sink and the
checkpoint together make a restart resume exactly where the last committed
batch ended, with no loss and no duplicates.

The sources here are folders of Parquet files shaped like the topics; with a
Kafka connector on the classpath :func:`kafka_topic` reads the same columns
from a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.time import DEFAULT_ZONE, day_of_epoch
from storefront.schemas import CHANGE_ENVELOPE_SCHEMA, LANDED_CHANGE_TABLES, LOG_LINE_SCHEMA
from storefront.sources.logs import UNKNOWN_DAY, stamped_records

# Roll a landed file after this many records (the size cap), and commit a
# batch at this interval (the time cap).
MAX_RECORDS_PER_FILE = 500_000
ROLL_INTERVAL = "360 seconds"

LANDED_LOG_SCHEMA = "dt string, value string, kafka_partition int, kafka_offset bigint"
LANDED_CHANGE_SCHEMA = "tbl string, dt string, type string, ts bigint, data string, old map<string,string>"


def as_glob(path: str) -> str:
    """A one-file glob for a single file path (the file source takes folders or globs)."""
    if any(ch in path for ch in "*?[") or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def file_topic(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of new Parquet files under ``path`` (a folder or glob) with the topic's columns."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(as_glob(path))


def kafka_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The log topic read from Kafka, as ``(topic, kafka_partition, kafka_offset, arrival, value)``."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("arrival"),
                      F.col("value").cast("string").alias("value"))


def valid_log_records(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep lines that are one JSON object and stamp each with its own local day.

    The day comes from the record's top-level ``ts`` in epoch milliseconds;
    a record without an integral ``ts`` is filed under ``'unknown'``.
    Redelivered copies are kept: every offset is one landed row.
    """
    return stamped_records(lines, zone).select("dt", "value", "kafka_partition", "kafka_offset")


def routed_changes(envelopes: DataFrame, tables=LANDED_CHANGE_TABLES,
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep envelopes of the landed tables and stamp each with its commit day.

    Table names compare exactly; an envelope without ``ts`` is filed under
    ``'unknown'``.
    """
    day = F.coalesce(day_of_epoch(F.col("ts"), "s", zone), F.lit(UNKNOWN_DAY))
    return (envelopes.where(F.col("tbl").isin(*tables))
            .select("tbl", day.alias("dt"), "type", "ts", "data", "old"))


def land(stream: DataFrame, out_path: str, checkpoint: str, partition_by: list[str],
         available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Write a stream to Parquet files partitioned by ``partition_by``, restartably.

    ``available_now`` processes what is present and stops (a catch-up run);
    otherwise a batch is committed every :data:`ROLL_INTERVAL`.
    """
    writer = (stream.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .partitionBy(*partition_by).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=ROLL_INTERVAL)
    return writer.start()


def land_log_topic(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                   zone: str = DEFAULT_ZONE, available_now: bool = True,
                   max_files: int | None = None) -> StreamingQuery:
    """Land the raw log topic under ``out_path/dt=<day>``."""
    lines = file_topic(spark, source, LOG_LINE_SCHEMA, max_files)
    return land(valid_log_records(lines, zone), out_path, checkpoint, ["dt"], available_now)


def land_change_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       zone: str = DEFAULT_ZONE, available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Land change envelopes under ``out_path/tbl=<table>/dt=<day>``."""
    envelopes = file_topic(spark, source, CHANGE_ENVELOPE_SCHEMA, max_files)
    return land(routed_changes(envelopes, zone=zone), out_path, checkpoint, ["tbl", "dt"],
                available_now)


def read_landed(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The landed files as a batch DataFrame (partition columns stay text)."""
    return spark.read.schema(schema).option("basePath", out_path).parquet(out_path)
