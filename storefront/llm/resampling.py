"""Draw documents that resemble a target collection, by importance resampling.

Documents and target texts become counts of hashed features: words and pairs of neighbouring words.  Each
of the fixed number of buckets has a gain, the log-ratio of its shares in the target and in the corpus; a
document weighs the mean gain of its features.  Adding Gumbel noise to the weights and taking the highest
sums draws documents at random in proportion to their weights, without replacement.

The cutoff among all scores is found without sorting them: a quantile sketch brackets it, exact counts
outside the bracket confirm it or widen it, and only rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storefront.llm.byte_runs import crcs, cut_runs, joined_crcs
from storefront.llm.staging import in_batches, staged
from storefront.llm.words import parts

# Digits, letters and every character beyond ASCII.
WORD_BYTES = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b > 127 for b in range(256)])
# Accuracy of the quantile sketch; the first bracket reaches as far on both sides of the cutoff.
SKETCH = 1000


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every word and pair of words, and each text's number of words."""
    text, runs, _ = cut_runs(texts, WORD_BYTES.__getitem__)
    coded = runs.dictionary_encode()
    code, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    alone, second = crcs(distinct), crcs([b" " + w for w in distinct])
    width = np.array([len(w) + 1 for w in distinct], np.int64)
    pair = np.nonzero(text[1:] == text[:-1])[0]
    left, right = code[pair], code[pair + 1]
    pairs = joined_crcs(alone[left], second[right], width[right]) if len(pair) else np.zeros(0, np.uint32)
    return (np.concatenate([text, text[pair]]), np.concatenate([alone[code], pairs]).astype(np.int64) % buckets,
            np.bincount(text, minlength=len(texts)))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all rows of ``text``; the driver gets one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, some in parts(batch.column(0)):
                total += np.bincount(features(some, buckets)[1], minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    rows = in_batches(texts).select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of target share to corpus share, each count raised by one, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel number fixed by ``seed`` and ``key``, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number ``rows`` from 1 in ``order``: ranges of rows are sorted apart, then shifted by the sizes before them."""
    place = F.monotonically_increasing_id()
    held = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "numbered")
    part = F.shiftright("_place", 33)
    starts, before = [], 0
    for of, n in sorted(held.groupBy(part).count().collect()):
        starts.append((of, before))
        before += n
    starts = held.sparkSession.createDataFrame(starts, "_part long, _before long")
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (held.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, F.col("_before") + within + 1).drop("_place", "_part", "_before"))


def find_cutoff(rows: DataFrame, score: str, order: list[Column], k: int) -> Row:
    """Row number ``k`` (from 1) of ``rows`` in ``order``, which starts with ``score`` descending."""
    share, reach = 1 - k / rows.count(), 1 / SKETCH
    while True:
        ends = [max(0.0, share - reach), min(1.0, share + reach)]
        low, high = rows.agg(F.percentile_approx(score, ends, 10 * SKETCH)).first()[0]
        if reach >= 1:
            low, high = rows.agg(F.min(score), F.max(score)).first()
        above, inside = rows.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score).between(low, high))).first()
        if above < k <= above + inside:
            return numbered(rows.where(F.col(score).between(low, high)), order, "_number").where(
                F.col("_number") == k - above).drop("_number").first()
        reach *= 8


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (``doc_id``, ``text``) towards the texts of ``target``.

    Only documents of ``least_words`` words or more are drawn.  Returns every document's doc_id, n_features,
    weight, score and ``rank``: 1, 2, 3... by falling score, ties to the smaller doc_id, null if not drawn.
    A null text has no features and weight 0; a null doc_id comes last among ties; rows that repeat a doc_id
    are documents of their own.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, n, total = (np.zeros(len(texts), np.int64) for _ in range(3))
        for at, some in parts(texts):
            text, bucket, words[at:at + len(some)] = features(some, buckets)
            n[at:at + len(some)] = np.bincount(text, minlength=len(some))
            total[at:at + len(some)] = np.bincount(text, gains[bucket], len(some))
        return pa.StructArray.from_arrays([pa.array(x) for x in (words, n, total // np.maximum(n, 1))],
                                          ["n_words", "n_features", "weight"])

    scored = staged(in_batches(documents).select("doc_id", weigh.asNondeterministic()("text").alias("_w"))
                    .select("doc_id", "_w.*", (F.col("_w.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
                            F.monotonically_increasing_id().alias("_row")), "scores")
    fit = scored.where(F.col("n_words") >= least_words)
    k = fit.count() * percent // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    # Null ids go last: they count as greater than any id.
    last = F.col("doc_id").isNull()
    order = [F.col("score").desc(), last, F.col("doc_id"), F.col("_row")]
    cut = find_cutoff(fit, "score", order, k)
    place = F.struct(last, F.coalesce("doc_id", F.lit(0)).cast("long"), "_row")
    limit = F.struct(F.lit(cut["doc_id"] is None), F.lit(cut["doc_id"] or 0).cast("long"), F.lit(cut["_row"]).cast("long"))
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > cut["score"]) | (F.col("score") == cut["score"]) & (place <= limit))
    return numbered(scored.where(drawn), order, "rank").select(*out, "rank").unionByName(
        scored.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))
