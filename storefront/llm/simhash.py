"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints with at most ``k`` differing bits share at least ``8 - k`` of their 8 bytes
in place.  An inverted index lists fingerprints under the bytes they have at chosen
positions; for every pair that meets in a list the shared bytes are counted, pairs below
that minimum go, and the rest are verified bit by bit.  Lists are kept under several
positions at once, chosen so that every pair that shares enough bytes meets: single bytes
would list a 256th of the corpus each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.components import connected_components
from storefront.llm.staging import in_batches, row_key, staged

SEED = 42
# The largest number of fingerprints that one task compares; longer lists go by blocks.
LIST_BLOCK = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes set it."""
    import xxhash

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    h = xxhash.xxh64_intdigest
    hashes = np.fromiter((h(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 65536):
        bits = np.unpackbits(hashes[lo:lo + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.nonzero(2 * ones > n)[0].tolist())


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint bit pattern) of every document's whole text."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return in_batches(documents).select("doc_id", of("text").alias("fingerprint"))


def list_positions(bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index together, so that fingerprints within ``bits`` differing bits meet in a list.

    Such a pair has ``8 - bits`` bytes in common at least.  For four, every set of four positions contains
    one of 20 triples: positions form three groups, and a triple lies in one group or has two positions
    in a group and one in the next.
    """
    shared = 8 - bits
    if shared == 4:
        group = [0, 0, 0, 1, 1, 1, 2, 2]
        return [t for t in itertools.combinations(range(8), 3)
                if len(g := {group[p] for p in t}) == 1
                or len(g) == 2 and (max(g, key=[group[p] for p in t].count) + 1) % 3 in g]
    if not 1 <= shared <= 8:
        raise ValueError("bits must lie between 0 and 7")
    return list(itertools.combinations(range(8), min(shared, 4)))


def _links(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all ``prints`` within ``bits`` of each other, at most one less than there are.

    A search from each print takes what it reaches out of the remaining ones, so a large group of
    near copies costs few comparisons.
    """
    left = np.unique(prints)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differ = at ^ left
            # Count shared bytes first, then verify the bits of the pairs that have enough.
            enough = np.nonzero((differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - bits)[0]
            near = enough[np.bitwise_count(differ[enough]) <= bits]
            yield from ((int(at.view(np.int64)), int(x)) for x in left[near].view(np.int64))
            queue.extend(left[near])
            left = np.delete(left, near)


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Pairs (src, dst) of different ``fingerprint`` values that join everything within ``bits`` differing bits.

    Not every such pair is returned, but each one's two ends are connected through returned pairs.
    """
    positions = list_positions(bits)
    fingerprint_ = F.col("fingerprint")
    keys = [F.struct(F.lit(i).cast("short").alias("list"),
                     fingerprint_.bitwiseAND(sum(255 << 8 * p for p in at) - (1 << 64 if 7 in at else 0)).alias("bytes"))
            for i, at in enumerate(positions)]
    listed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    blocks = (listed.groupBy("list", "bytes").agg(F.count("*").alias("n")).where("n > 1")
              .select("list", "bytes", F.ceil(F.col("n") / LIST_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    # A print meets every block of its list: block pairs are tasks, a short list is one.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda b: F.struct(F.least(own, b.cast("long")).alias("a"), F.greatest(own, b.cast("long")).alias("b")))
    dealt = (listed.join(blocks, ["list", "bytes"]).select("list", "bytes", "fingerprint", F.explode(meets).alias("pair"))
             .select("fingerprint", F.xxhash64("list", "bytes", "pair.a", "pair.b").alias("task")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by task; a task can go on in the next batch.
        held = np.zeros((2, 0), np.int64)
        for batch in itertools.chain(batches, [None]):
            new = [c.to_numpy() for c in batch.select(["task", "fingerprint"]).columns] if batch else np.zeros((2, 0), np.int64)
            task, value = rows = np.concatenate([held, new], axis=1)
            cuts = [0, *(np.nonzero(np.diff(task))[0] + 1), len(task)]
            if batch is not None:
                held = rows[:, cuts[-2]:]
                cuts.pop()
            value = np.ascontiguousarray(value).view(np.uint64)
            found = [x for lo, hi in zip(cuts[:-1], cuts[1:]) if hi - lo > 1 for x in _links(value[lo:hi], bits)]
            if found:
                src, dst = np.array(found, np.int64).T
                yield pa.record_batch({"src": pa.array(src), "dst": pa.array(dst)})

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "src bigint, dst bigint").distinct()


def one_of_each_group(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row of each group of near copies (see :func:`near_duplicates`): that with the smallest doc_id.

    Rows with a null or repeated doc_id are told apart by all their columns.
    """
    key = row_key(documents)
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle, bits)
    first = staged(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("_n")), "first-copies")
    kept = documents.join(first, key.eqNullSafe(F.col("_key")))
    # Only rows that repeat in every column are still there more than once.
    once = kept.where("_n = 1").select(documents.columns)
    repeated = first.where("_n > 1")
    return once if repeated.isEmpty() else once.unionByName(kept.where("_n > 1").select(documents.columns).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose fingerprints link at ``bits`` or fewer differing bits.

    Words are whatever ASCII white space separates, with A-Z lower-cased; a text with fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint 0.  Returns doc_id, fingerprint
    and ``component_id``, the smallest doc_id reachable over links.  Rows with one fingerprint are linked.
    A repeated doc_id gives a row each time; a null one is only a component when nothing else is in it.
    """
    prints = staged(fingerprints(documents, shingle), "fingerprints")
    each = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(each, bits))
    owner = each.join(groups, each.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = owner.groupBy("component").agg(F.min("first").alias("component_id"))
    named = owner.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
