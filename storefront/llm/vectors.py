"""What vector searches share: one row for each distinct vector, and answers back to single rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.staging import staged


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not empty and have only finite components."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def distinct_vectors(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Fold equal vectors of ``rows`` (vec_id, vector, is_query) into one, however many copies there are.

    Returns the distinct vectors as (item, vector, is_query, ids) and the queries as (query_id, item).
    ``item`` is the smallest id of a vector and ``ids`` its ``k + 1`` smallest: equal scores are won by
    smaller ids, so no answer ever needs more.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.select("vector", "vec_id").withColumn("rank", rank).where(F.col("rank") <= k + 1)
    ids = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("is_query").select("vector").distinct().withColumn("is_query", F.lit(True))
    items = staged(ids.join(asked, "vector", "left").select(
        F.col("ids")[0].alias("item"), "vector", F.coalesce("is_query", F.lit(False)).alias("is_query"), "ids"), "vectors")
    queries = rows.where("is_query").join(items.where("is_query").select("vector", "item"), "vector")
    return items, queries.select(F.col("vec_id").alias("query_id"), "item")


def answers(found: DataFrame, items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Turn ``found`` (item, other, score: the best ``k + 1`` others of each item) into each query's ``k`` best rows."""
    few = found.join(items.select(F.col("item").alias("other"), "ids"), "other").select(
        "item", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "vec_id")
    few = few.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = few.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list"))
    own = F.filter("list", lambda x: x["vec_id"] != F.col("query_id"))
    return (queries.join(lists, "item").select("query_id", F.posexplode(F.slice(own, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))


def search_cells(candidates: DataFrame, queries: DataFrame, k: int,
                 best: Callable[[np.ndarray, np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Search the queries of each cell among its candidates; both have (cell, item, vector).

    ``best(query vectors, candidate vectors, candidate items, k)`` yields each query's hits as candidate
    places and scores.  Cells must be of bounded size.  Returns (item, other, score), the best ``k + 1``
    of each item over all its cells; equal scores are won by the smaller ``other``.
    """
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"item": [], "other": [], "score": []}).astype({"item": "int64", "other": "int64"})
        items, asked = left["item"].to_numpy(np.int64), right["asked"].to_numpy(np.int64)
        hits = list(best(np.stack(right["query"]).astype(float), np.stack(left["vector"]).astype(float), items, k + 1))
        return pd.DataFrame({"item": np.repeat(asked, [len(h[0]) for h in hits]),
                             "other": items[np.concatenate([h[0] for h in hits])],
                             "score": np.concatenate([h[1] for h in hits])})

    # New names for the queries' columns: both sides may come from one table.
    asked = queries.select(F.col("cell").alias("of"), F.col("item").alias("asked"), F.col("vector").alias("query"))
    found = (candidates.select("cell", "item", "vector").groupBy("cell").cogroup(asked.groupBy("of"))
             .applyInPandas(search, "item bigint, other bigint, score double").distinct())
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "other")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k + 1).drop("place")


def first_hits(scores: np.ndarray, items: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; equal scores are won by smaller items."""
    return np.lexsort((items, -scores))[:k]
