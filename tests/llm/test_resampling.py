"""Importance resampling against a plain version that looks at every feature by itself."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm.byte_runs import crcs, joined_crcs
from storefront.llm.resampling import find_cutoff, numbered, resample

WORDS = "red Green BLUE déjà über 42 x1 Ünder naïve 東京".split()


def plain_features(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs, target, percent, least, buckets, seed):
    def counts(texts):
        out = [0] * buckets
        for t in texts:
            for f in plain_features(t)[1]:
                out[zlib.crc32(f.encode()) % buckets] += 1
        return out

    s, t = counts(x for _, x in docs), counts(target)
    all_s, all_t = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (all_s + buckets) / ((s[b] + 1.0) * (all_t + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        n, found = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(fit[:len(fit) * percent // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent", [25, 100])
def test_draws_equal_the_plain_version(spark, percent):
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(rng.choice(WORDS, rng.integers(0, 60))) + "!? " * (i % 3)) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "...,\t"), (1003, "word" * 5000), (1004, docs[3][1])]
    target = ["déjà vu über alles", "naïve x1 x1", None]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, least_words=5, buckets=97)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_resample(docs, target, percent, 5, 97, 7)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string, score string, rank int"
    rows = [(None, "a b c", "x", 1), (None, "a b c", "x", 1), (4, "a b c", "x", 1), (4, "a b c", "x", 1)]
    docs, none = spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)
    assert resample(none, docs).count() == 0
    found = resample(docs, none, percent=50, least_words=1).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]


def test_a_cutoff_inside_many_ties_is_found(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("score"), "id")
    order = [F.col("score").desc(), F.col("id")]
    for k in (1, 1666, 1667, 2500, 5000):
        want = rows.orderBy(*order).limit(k).collect()[-1]
        assert find_cutoff(rows, "score", order, k) == want
    places = numbered(rows, order, "place").orderBy("place").collect()
    assert [r["place"] for r in places] == list(range(1, 5001))
    assert [(-r["score"], r["id"]) for r in places] == sorted((-r["score"], r["id"]) for r in places)


def test_checksums_of_joined_words():
    first, second = [b"", b"abc", b"x" * 70], [b" y", b" " + b"z" * 5000, b""]
    got = joined_crcs(crcs(first), crcs(second), np.array([len(x) for x in second]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]
