"""Following growing log files: every complete line once, whatever the blocks and restarts."""

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storefront.session import tune
from storefront.streaming.log_files import LogFileReader, collect_log_files, lines_between, log_file_lines


def write(path, data, mode="wb"):
    with open(path, mode) as f:
        f.write(data)


def collected(spark, out):
    return sorted(r["value"] for r in spark.read.schema("value string").parquet(out).collect())


def test_every_line_belongs_to_the_block_it_ends_in():
    # Text made up for the test, with empty lines, a carriage return and an unfinished last line.
    text = b"one\n\ntwo\r\n\r\n" + b"long" * 30 + b"\nlast\nopen"
    want = text.split(b"\n")[:-1]
    for block in (1, 3, 7, 50, 1000):
        for chunk in (1, 5, 1000):
            file = pa.BufferReader(text)
            found = []
            for low in range(0, len(text), block):
                for at, lines in lines_between(file, low, min(low + block, len(text)), chunk):
                    assert text[at:].startswith(lines[0])
                    found += lines
            assert found == want


def test_appended_lines_are_read_once_across_restarts(spark, tmp_path):
    tune(spark)
    logs, out, state = (str(tmp_path / n) for n in ("logs", "out", "state"))
    os.makedirs(logs)
    # Lines made up for the test; the third is still being written.
    write(f"{logs}/a.log", ' {"n": 1, "t": "é"}\t\r\n{"n": 1}\n{"n":'.encode())
    write(f"{logs}/b.log", b'plain text\n\n42\n{"n": 3}{"n": 4}\n{"n": 5, "n": 6}\n{"n": "\xff"}\n')

    def run():
        collect_log_files(spark, logs, out, state, block_bytes=11).awaitTermination()
        return collected(spark, out)

    first = [' {"n": 1, "t": "é"}\t', '{"n": 1}']
    assert run() == first
    assert run() == first
    write(f"{logs}/a.log", b' 2}\n{"n": 1}\n', "ab")
    os.makedirs(f"{logs}/new")
    write(f"{logs}/new/c.log", b'{"n": 7}\n')
    assert run() == sorted([*first, '{"n": 2}', '{"n": 1}', '{"n": 7}'])
    assert run() == sorted([*first, '{"n": 2}', '{"n": 1}', '{"n": 7}'])


def test_a_running_stream_picks_up_new_lines(spark, tmp_path):
    logs = str(tmp_path)
    write(f"{logs}/a.log", b"first\n")
    query = (log_file_lines(spark, logs).select(F.col("line").cast("string").alias("line")).writeStream
             .format("memory").queryName("followed").trigger(processingTime="1 second").start())
    try:
        for added in ("second", "third"):
            write(f"{logs}/a.log", f"{added}\n".encode(), "ab")
            deadline = time.time() + 60
            while added not in {r[0] for r in spark.table("followed").collect()} and time.time() < deadline:
                time.sleep(0.3)
        assert [r[0] for r in spark.table("followed").collect()] == ["first", "second", "third"]
    finally:
        query.stop()


@pytest.mark.parametrize("read,size,want", [(0, 25, [(0, 10), (10, 20), (20, 25)]), (20, 25, [(20, 25)]), (25, 25, []), (30, 5, [(0, 5)])])
def test_blocks_of_new_bytes(read, size, want):
    blocks = LogFileReader("/logs", 10).partitions({"f": read} if read else {}, {"f": size})
    assert [(b.low, b.high) for b in blocks] == want
