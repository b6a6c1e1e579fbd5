"""Best-fit packing of documents into fixed-length training sequences.

Documents and gaps are ordered by size, longest documents first.  One sweep takes
all documents of one length: they go to the smallest gaps that hold them, documents
that want the same gap are told apart by rank, what finds no gap opens new sequences,
and the gaps are updated before the next sweep.  Sizes are whole numbers up to the
sequence length, so documents (and gaps) of one size are interchangeable: a sweep
only needs their counts, at most ``capacity`` of them whatever the corpus holds, and
yields ranges of ranks.  Every document then finds its own place from its rank, in
parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.staging import in_batches, staged
from storefront.llm.tokens import cut_pieces, documents_ids

# Rows that share a bucket, if all had one length.
BUCKET_ROWS = 20_000


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.  One row per
    piece: document id, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  A null or empty text is a single piece holding ``end_id``.
    """
    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids, offsets = documents_ids(texts, tokenizer_path, end_id)
        doc, start, size = cut_pieces(np.diff(offsets), capacity)
        ends = np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(size), data], ["start", "length", "ids"])
        first = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), rows)

    pieces = in_batches(documents).select(F.col(id_column), cut(F.col(text_column)).alias("cut"))
    return pieces.select(id_column, F.posexplode("cut").alias("piece", "cut")).select(id_column, "piece", "cut.*")


def fill_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts`` documents of each length, longest first, each into the smallest gap that holds it.

    Each row of the result places a range of documents of one length: length, first rank,
    first sequence, documents a sequence takes, offset of the first one in its sequence.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]

        def put(gap: int, first: int, sequences: int) -> int:
            """Fill a run of equal gaps; return how many documents it took."""
            each = gap // length
            taken = min(total - rank, sequences * each)
            full, rest = divmod(taken, each)
            placed.append((length, rank, first, each, capacity - gap))
            for start, n, left in ((first, full, gap - each * length), (first + full, int(rest > 0), gap - rest * length),
                                   (first + full + (rest > 0), sequences - full - (rest > 0), gap)):
                if n:
                    gaps[left].append((start, n))
            return taken

        for gap in range(length, capacity):
            while gaps[gap] and rank < total:
                rank += put(gap, *gaps[gap].pop())
        if rank < total:
            new = -(-(total - rank) // (capacity // length))
            rank += put(capacity, opened, new)
            opened += new
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(items: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items so that sequences of ``capacity`` are filled without gaps.

    Equal rows each get a place of their own.  Items whose length is null, under 1 or over
    ``capacity`` get null places.  ``items`` must read the same on each use (a written table).
    """
    length, own = F.col(length_column), "_bucket"
    # Ranks within a length: buckets keep a length that many documents share out of one task.
    items = items.withColumn(own, F.pmod(F.xxhash64(*items.columns), F.lit(1 + items.count() // BUCKET_ROWS)))
    sizes = items.groupBy(length.alias("_length"), own).agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("_n")).collect() if r[0] and 0 < r[0] <= capacity}
    placed = fill_sequences(counts, capacity)
    keys = placed[:, 0] << 44 | placed[:, 1]
    order = np.argsort(keys)
    keys, placed = keys[order], placed[order]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size = lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        rank = ranks.to_numpy(zero_copy_only=False).astype(np.int64)
        fits = (size > 0) & (size <= capacity)
        if not fits.any():
            return pa.nulls(len(size), pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
        row = placed[np.searchsorted(keys, size << 44 | rank, side="right") - 1]
        into, at = np.divmod(rank - row[:, 1], np.maximum(row[:, 3], 1))
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + into, mask=~fits), pa.array(row[:, 4] + at * size, mask=~fits)],
                                          ["sequence_id", "offset"])

    before = F.sum("_n").over(Window.partitionBy("_length").orderBy(own).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("_length"), F.col(own).alias("_of"), F.coalesce(before, F.lit(0)).alias("_before"))
    within = Window.partitionBy(length_column, own).orderBy(*[c for c in items.columns if c != own])
    ranked = (items.withColumn("_rank", F.row_number().over(within) - 1)
              .join(offsets, (length.eqNullSafe(F.col("_length"))) & (F.col(own) == F.col("_of")), "left"))
    return (ranked.withColumn("_place", place(length.cast("long"), F.col("_rank") + F.col("_before")))
            .select(*[c for c in items.columns if c not in (own, "sequence_id", "offset")], "_place.*"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's pieces (without their ids) in as few sequences as best fit finds.

    ``ids_crc32`` is the checksum of a piece's ids, to match it with :func:`token_pieces`.
    """
    pieces = token_pieces(documents, tokenizer_path, capacity, end_id)
    return pack(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)
