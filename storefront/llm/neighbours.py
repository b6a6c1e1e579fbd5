"""Approximate nearest neighbours by largest inner product, over shifted space-filling curves.

Vectors are projected to a few dimensions, shifted at random and ordered along a Hilbert curve, several
times over with different projections.  Spark range-partitions every ordering; windows of neighbouring
keys are searched together, the finds of all curves merge, and exact scores rank them.  A vector
that one curve tears away from its neighbours is likely next to them on another.  Vectors of another length
or of a much larger or smaller norm have curves of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.staging import staged
from storefront.llm.vectors import answers, distinct_vectors, first_hits, search_cells, usable

# Queries that one task compares with a window; more are dealt over several copies of the window.
QUERIES = 8192


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of integer ``points`` (rows) with ``bits`` bits a dimension."""
    x = points.T.astype(np.int64)
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(n):
            on = (x[i] & high) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _numbered(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Give each run of ``window`` candidates of a curve a cell of its own; queries take the cell they fall in."""
    seen: dict[int, int] = {}
    part = TaskContext.get().partitionId()
    for batch in batches:
        cell = np.zeros(len(batch), np.int64)
        for curve, rows in batch.groupby("curve").indices.items():
            at = seen.get(curve, 0) + np.cumsum(~batch["asks"].to_numpy()[rows])
            seen[curve] = int(at[-1])
            cell[rows] = int(curve) << 36 | part << 20 | np.maximum(at - 1, 0) // window
        yield batch.assign(cell=cell)[["curve", "cell", "item", "vector", "asks"]]


def nearest_neighbours(rows: DataFrame, k: int = 20, curves: int = 12, dimensions: int = 4, window: int = 3072,
                       reach: float = 0.04, seed: int = 42) -> DataFrame:
    """The ``k`` nearest found rows of each query: query_id, rank (from 1), vec_id, score.

    ``rows`` has vec_id, vector and is_query; a query doesn't find itself.  Score is the inner product in
    double precision, equal ones go to the smaller vec_id.  On every curve a query is compared with its own window
    and those on both sides that hold a share of ``reach`` of the rows, one at the least: a fixed number of rows would
    find ever fewer neighbours as the table grows.  Vectors that are null, zero, or have null or
    non-finite components take no part; the others meet those of their own length.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = rows.where(usable(F.col("vector"))).select("vec_id", "vector", "is_query").where(norm > 0)
    items, queries = distinct_vectors(rows, k)
    # Bands of norms that differ by less than a factor of two; unit vectors lie in the middle of one.
    items = items.withColumn("band", F.floor(F.log2(norm) + 0.5))
    bands = defaultdict(list)
    for at, b in enumerate(items.groupBy(F.size("vector").alias("length"), "band").agg(F.max(norm).alias("longest"), F.count("*").alias("n")).collect()):
        # All of a band that fits in one window is searched anyway.
        bands[b["length"]].append((b["band"], b["longest"], at * curves, curves if b["n"] > window else 1))

    @F.arrow_udf("array<struct<curve:int,key:bigint>>")
    def keys(vectors: pa.Array, asks: pa.Array, band: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        asks, band = asks.to_numpy(zero_copy_only=False), band.to_numpy(zero_copy_only=False)
        found = []
        for length in np.unique(lengths):
            few = min(dimensions, length)
            bits = min(60 // few, 30)
            rng = np.random.default_rng(seed)
            # With one more coordinate that evens out the norms, the largest inner product is the nearest point.
            axes = [np.linalg.qr(rng.normal(size=(length + 1, few)))[0] for _ in range(curves)]
            shifts = rng.uniform(0, 0.5, (curves, few))
            for name, longest, first, count in bands[length]:
                # Queries look for neighbours in every band.
                at = np.nonzero((lengths == length) & (asks | (band == name)))[0]
                x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float)
                size = np.sqrt((x * x).sum(axis=1))
                last = np.where(asks[at], 0, np.sqrt(np.maximum(longest ** 2 - size ** 2, 0)))
                unit = np.column_stack([x / np.where(asks[at], size, longest)[:, None], last / longest])
                found += [(at, np.full(len(at), first + c), hilbert_keys((((unit @ axes[c]) / 4 + 0.25 + shifts[c]) * (1 << bits)).astype(np.int64), bits))
                          for c in range(count)]
        row, curve, key = np.concatenate([np.array(f, np.int64) for f in found], axis=1) if found else np.zeros((3, 0), np.int64)
        order = np.argsort(row, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(vectors)))])
        pairs = pa.StructArray.from_arrays([pa.array(curve[order].astype(np.int32)), pa.array(key[order])], ["curve", "key"])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)

    both = items.select("item", "vector", "band", F.lit(False).alias("asks")).unionByName(
        items.where("is_query").select("item", "vector", "band", F.lit(True).alias("asks")))
    ordered = both.select("item", "vector", "asks", F.inline(keys("vector", "asks", "band")))
    parts = max(1, int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kind = items.schema["vector"].dataType.simpleString()
    cells = staged(ordered.repartitionByRange(parts, "curve", "key", "item").sortWithinPartitions("curve", "key", "item")
                   .mapInPandas(lambda b: _numbered(b, window), f"curve int, cell bigint, item bigint, vector {kind}, asks boolean"),
                   "curves")
    # Cells that end a partition are short: neighbours are all that start within a window, not just the next.
    along = Window.partitionBy("curve").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = cells.groupBy("curve", "cell").agg(F.count_if(~F.col("asks")).alias("n"), F.count_if("asks").alias("asking")).withColumn("start", F.sum("n").over(along) - F.col("n"))
    aside = F.greatest(F.lit(1), F.ceil(F.sum("n").over(Window.partitionBy("curve")) * reach / window)) * window
    close = "over (partition by curve order by at range between 1.000001D preceding and 1.000001D following)"
    starts = starts.withColumn("at", F.col("start") / aside).withColumn("copies", F.greatest(F.lit(1), F.ceil(F.expr(f"sum(asking) {close}") / QUERIES)))
    near = starts.select("cell", F.expr(f"collect_list(struct(cell, copies)) {close}").alias("near"))
    asked = cells.where("asks").join(near, "cell").select("item", "vector", F.explode("near").alias("near")).select(
        F.xxhash64("near.cell", F.pmod(F.xxhash64("item"), "near.copies")).alias("cell"), "item", "vector")
    busy = F.broadcast(starts.where("copies > 1").select("cell", "copies"))
    candidates = cells.where("not asks").join(busy, "cell", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1))).select(
        F.xxhash64("cell", "copy").alias("cell"), "item", "vector")

    def best(query: np.ndarray, vectors: np.ndarray, names: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rough = query @ vectors.T
        least = np.partition(rough, -count, axis=1)[:, -count] if rough.shape[1] > count else rough.min(axis=1)
        slack = 1e-9 * np.sqrt((vectors * vectors).sum(axis=1).max() * (query * query).sum(axis=1))
        for q, row, bound, off in zip(query, rough, least, slack):
            # Matrix products round differently by place; hits are scored again in one fixed order.
            near = np.nonzero(row >= bound - off)[0]
            exact = (vectors[near] * q).sum(axis=1)
            first = first_hits(exact, names[near], count)
            yield near[first], exact[first]

    return answers(staged(search_cells(candidates, asked, k, best), "found"), items, queries, k)
