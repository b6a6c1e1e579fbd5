"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, again and again if its target is above its
size.  A document's virtual finish time is the source's tokens up to and with it, divided by the
source's target.  Ordering all documents by that time interleaves the sources in proportion to
their weights at every point; the mix is the start of this order, up to the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.staging import row_key, staged

WORD = r"[^\x20\x09-\x0D]+"
# Documents that are put in order together; their number, not that of the buckets, is fixed.
BUCKET_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: tuple[float, ...], passes: int) -> dict:
    """Share the total of ``sizes`` over its keys by weight, none above ``passes`` times its size.

    Weights repeat over the keys in code-point order, null last.  What a capped source
    cannot take is shared again over the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, budget = dict.fromkeys(order, 0.0), [s for s in order if sizes[s]], float(sum(sizes.values()))
    while open_:
        unit = budget / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > passes * sizes[s]]
        for s in full or open_:
            targets[s] = float(passes * sizes[s]) if full else unit * weight[s]
            budget -= targets[s]
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def _running(df: DataFrame, part: list[str], bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Running sum of ``value`` over ``part`` in the order of (``bucket``, ``order``), without one task per part.

    Sums of buckets give each bucket its start; rows are only ordered within their bucket.
    """
    sums = df.groupBy(*part, bucket).agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate([*part, bucket])],
                         F.coalesce(before, F.lit(0)).alias("_start"))
    own = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate([*part, bucket])]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return (df.withColumn(out, F.sum(value).over(own)).join(starts, condition)
            .withColumn(out, F.col(out) + F.col("_start")).drop(*[f"_{i}" for i in range(len(same))], "_start"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 42) -> DataFrame:
    """Plan the mix of ``documents`` (``doc_id``, ``source``, ``text``): how often each one is taken.

    The budget is the words of all documents.  Returns one row per document: doc_id, size,
    source, source_size, target (its source's), ``copies`` (0 to ``passes``) and ``taken`` words.
    A rerun gives the same mix.  Rows that repeat a doc_id are documents of their own; documents
    without words are never taken.  The number of sources must fit the driver.
    """
    docs = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    sizes = {r[0]: int(r[1]) for r in sources}
    buckets = 1 + sum(r[2] for r in sources) // BUCKET_ROWS
    targets = share_targets(sizes, weights, passes)
    budget = sum(sizes.values())
    of_source = documents.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size bigint, target double")
    shuffled = docs.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "_slot", F.pmod(F.shiftright("_order", 20), F.lit(buckets)))
    sent = (_running(shuffled, ["source"], "_slot", ["_order", "doc_id", "size"], "size", "_sent")
            .join(of_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_slot", "_order"))
    sent = staged(sent, "sent")
    # One entry for each pass of a source.  The budget is the sum of the targets, so the mix ends near time 1.
    entries = (sent.where("size > 0 and target > 0")
               .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
               .withColumn("_time", (F.col("_sent") + F.col("_pass") * F.col("source_size")) / F.col("target"))
               .where("_time <= 2").withColumns({"_span": F.floor(F.col("_time") * buckets), "_all": F.lit(0)}))
    row = ["doc_id", "source", "size", "source_size", "target", "_sent"]
    queue = _running(staged(entries.select(*row, "_pass", "_time", "_span", "_all"), "queue"),
                     ["_all"], "_span", ["_time", "source", "doc_id", "_pass"], "size", "_total")
    # Passes past the budget or after time 2 don't count; the rest of the row is the document's own.
    taken = queue.where(F.col("_total") <= budget).select(*row, F.lit(1).alias("copies"))
    plan = (taken.unionByName(sent.where("size > 0").select(*row, F.lit(0).alias("copies")))
            .groupBy(*row).agg(F.sum("copies").cast("int").alias("copies"))
            .unionByName(sent.where("size = 0").select(*row, F.lit(0).cast("int").alias("copies"))))
    return plan.withColumn("taken", F.col("copies") * F.col("size")).drop("_sent")


def take(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 42) -> DataFrame:
    """The rows of ``documents``, each as often as their mix (see :func:`mix`) takes it.

    Rows with a null or repeated doc_id are documents of their own; equal rows are taken equally often.
    """
    key = row_key(documents)
    plan = mix(documents.select(key.alias("doc_id"), "source", "text"), weights, passes, seed)
    copies = plan.where("copies > 0").groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return documents.join(copies, key.eqNullSafe(F.col("_key"))).select(*documents.columns, times).drop("_copy")
