"""Exact top-k search by integer inner product, with bounds from segment statistics.

Vectors are cut into segments.  From the means and deviations of the segments alone follows the least
possible distance of two vectors, and so their largest possible inner product.  A search looks at a few long
segments first, then at more and shorter ones, and computes products only for vectors that
could still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import staged
from storefront.llm.vectors import answers, distinct_vectors, first_hits, search_cells, usable

CANDIDATES, QUERIES = 8192, 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of two rows bound inner products."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    size = np.diff(cuts)
    total = np.add.reduceat(vectors, cuts[:-1], axis=1)
    square = np.add.reduceat(vectors * vectors, cuts[:-1], axis=1)
    mean = total / np.sqrt(size)
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])


def best_products(query: np.ndarray, vectors: np.ndarray, names: np.ndarray, count: int,
                  levels: tuple[int, ...] = (4, 16)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` highest inner products of each query with whole-number ``vectors``, coarse to fine."""
    own = [segment_statistics(vectors, s) for s in levels]
    asked = [segment_statistics(query, s) for s in levels]
    coarse = asked[0] @ own[0].T
    for i, (q, bound) in enumerate(zip(query, coarse)):
        # Exact products of the most promising vectors set the score to beat.
        sure = np.argpartition(-bound, count)[:count] if len(bound) > count else np.arange(len(bound))
        least = (vectors[sure] @ q).min() if len(bound) > count else -np.inf
        left = np.nonzero(bound >= least - 1e-6 * (1 + abs(least)))[0]
        for level in range(1, len(levels)):
            finer = own[level][left] @ asked[level][i]
            left = left[finer >= least - 1e-6 * (1 + abs(least))]
        exact = vectors[left] @ q
        first = first_hits(exact, names[left], count)
        yield left[first], exact[first]


def quantised(vector, scale: int):
    """Whole-number components: floor of ``scale`` times each one, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_products(rows: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest scores of each query over all rows but its own: query_id, rank (from 1), vec_id, score.

    ``rows`` has vec_id, vector and is_query.  The score is the integer inner product of the quantised vectors,
    equal ones go to the smaller vec_id.  Every query meets every distinct vector of its length, in
    blocks.  Vectors that are null, empty, or have null or non-finite components take no part.
    Inner products must stay under 2^53.
    """
    rows = rows.where(usable(F.col("vector"))).select("vec_id", quantised(F.col("vector"), scale).alias("vector"), "is_query")
    items, queries = distinct_vectors(rows, k)
    items = items.withColumn("length", F.size("vector").cast("long"))
    blocks = items.groupBy("length").agg(F.ceil(F.count("*") / CANDIDATES).alias("across"),
                                         F.greatest(F.lit(1), F.ceil(F.count_if("is_query") / QUERIES)).alias("down"))
    placed = items.join(F.broadcast(blocks), "length")
    # A cell is one block of candidates with one block of queries, all of one length.
    place = F.xxhash64("item")
    cell = (F.col("length") * (1 << 20) + F.col("column")) * (1 << 20) + F.col("row")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    candidates = placed.withColumn("column", F.pmod(place, "across")).withColumn("row", every("down")).withColumn("cell", cell)
    asked = placed.where("is_query").withColumn("row", F.pmod(place, "down")).withColumn("column", every("across")).withColumn("cell", cell)
    found = staged(search_cells(candidates, asked, k, best_products), "found")
    return answers(found, items, queries, k).withColumn("score", F.col("score").cast("long"))
