"""Following text log files that applications keep appending to.

:class:`LogFiles` is a streaming source of complete lines.  Its offset, kept in the stream's checkpoint, is the
number of bytes read of each file.  A batch covers the bytes added since, cut into blocks that tasks read at the
same time.  A line belongs to the block in which it ends, so blocks need not be cut at lines, a half-written line
waits for its end, and stopping and restarting neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from storefront.sources.logs import is_json_object, parsed_json
from storefront.streaming.landing import MAX_RECORDS_PER_FILE, ROLL_INTERVAL

# Bytes that one task reads, and that it holds at once (unless a line is longer).
BLOCK_BYTES = 128 * 1024 * 1024
CHUNK_BYTES = 4 * 1024 * 1024


@dataclass
class Block(InputPartition):
    """The lines of ``path`` that end within bytes ``low`` to ``high``."""

    path: str
    low: int
    high: int


def line_start(file: pa.NativeFile, place: int, chunk: int) -> int:
    """Where the line that holds byte ``place`` starts."""
    while place > 0:
        low = max(0, place - chunk)
        file.seek(low)
        found = file.read(place - low).rfind(b"\n")
        if found >= 0:
            return low + found + 1
        place = low
    return 0


def lines_between(file: pa.NativeFile, low: int, high: int, chunk: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of lines that end within bytes ``low`` to ``high``, each with the place where its first line starts.

    A newline ends a line, together with one carriage return right before it.
    """
    at = line_start(file, low, chunk)
    file.seek(at)
    left, rest = high - at, []
    while left:
        read = file.read(min(chunk, left))
        if not read:
            raise OSError("a log file became shorter while it was read")
        left -= len(read)
        whole, newline, tail = read.rpartition(b"\n")
        if newline:
            lines = b"".join([*rest, whole]).split(b"\n")
            yield at, lines
            at += sum(map(len, lines)) + len(lines)
            rest = []
        rest.append(tail)


class LogFileReader(DataSourceStreamReader):
    def __init__(self, folder: str, block_bytes: int):
        self.folder, self.block_bytes = folder, block_bytes

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = self._folder()
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        return {f.path: f.size for f in sorted(found, key=lambda f: f.path) if f.is_file and f.size}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        blocks = []
        for path, size in end.items():
            read = start.get(path, 0)
            # A file that became shorter was replaced by a new one.
            low = read if read <= size else 0
            blocks += [Block(path, at, min(at + self.block_bytes, size)) for at in range(low, size, self.block_bytes)]
        return blocks

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        files, _ = self._folder()
        with files.open_input_file(partition.path) as file:
            for at, lines in lines_between(file, partition.low, partition.high):
                places = [at]
                for line in lines[:-1]:
                    places.append(places[-1] + len(line) + 1)
                values = [line.removesuffix(b"\r") for line in lines]
                yield pa.record_batch({"file": pa.array([partition.path] * len(lines)), "position": pa.array(places, pa.int64()),
                                       "line": pa.array(values, pa.binary())})


class LogFiles(DataSource):
    """Streaming source ``log_files``: the complete lines of all files under ``path``, also in its subfolders.

    ``path`` is a folder or URI that every machine reaches.  Files may be added and may grow; a file that becomes
    shorter is read again from its start.  Lines come with their file and the byte where they start.  Option
    ``blockBytes`` is the part of a file that one task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "log_files"

    def schema(self) -> str:
        return "file string, position long, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogFileReader(self.options["path"], int(self.options.get("blockBytes", BLOCK_BYTES)))


def log_file_lines(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A stream of the lines of all log files under ``folder``, from their first bytes on."""
    spark.dataSource.register(LogFiles)
    return spark.readStream.format("log_files").option("blockBytes", block_bytes).load(folder)


def json_lines(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object each, as text ``value``, unchanged; all others go, also those that aren't UTF-8."""
    text = lines.where(F.is_valid_utf8(F.col("line").cast("string"))).select(F.col("line").cast("string").alias("value"))
    parsed = text.withColumn("_json", parsed_json(F.col("value")))
    return parsed.where(is_json_object(F.col("value"), F.col("_json"))).select("value")


def collect_log_files(spark: SparkSession, folder: str, out_path: str, checkpoint: str, available_now: bool = True,
                      block_bytes: int = BLOCK_BYTES) -> StreamingQuery:
    """Pass the JSON lines of all log files under ``folder`` on to files in ``out_path``, each exactly once.

    With ``available_now`` the stream ends when it has read what is there; run it again with the same
    ``checkpoint`` for what was added since.  Otherwise it goes on following the files.
    """
    writer = (json_lines(log_file_lines(spark, folder, block_bytes)).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=ROLL_INTERVAL)).start()
