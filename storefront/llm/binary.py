"""Packed token-id matrices for training, as binary rows.

Documents longer than a row are cut without loss.  The pieces are packed longest first,
each into the row with the smallest gap that holds it; a segment tree over gap sizes finds
that row.  Each task packs its own documents as they stream by, a bounded number of tokens
at a time, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storefront.llm.staging import in_batches
from storefront.llm.tokens import cut_pieces, documents_ids

SCHEMA = ("rows int, length int, ids binary, segments array<int>, positions binary, "
          "doc_ids array<bigint>, starts array<bigint>")
ARROW_SCHEMA = pa.schema([("rows", pa.int32()), ("length", pa.int32()), ("ids", pa.binary()), ("segments", pa.list_(pa.int32())),
                          ("positions", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])


class GapTree:
    """Row numbers by gap size, with a segment tree that finds the smallest gap of at least a size."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(self.width)]

    def add(self, gap: int, row: int) -> None:
        self.rows[gap].append(row)
        self._count(gap, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (gap, row) of the smallest gap that holds ``size``, or None."""
        node = size + self.width
        while not self.filled[node]:
            while node & 1:  # a right child: what is larger lies to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.filled[2 * node])
        self._count(node - self.width, -1)
        return node - self.width, self.rows[node - self.width].pop()

    def _count(self, gap: int, by: int) -> None:
        node = gap + self.width
        while node:
            self.filled[node] += by
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each piece."""
    row, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, opened = GapTree(capacity), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if not found:
            found, opened = (capacity, opened), opened + 1
        gap, row[i] = found
        offset[i] = capacity - gap
        if gap > size:
            tree.add(gap - size, int(row[i]))
    return row, offset


def _matrices(ids: np.ndarray, offsets: np.ndarray, names: np.ndarray, length: int, pad: int, kind: str,
              rows_each: int) -> pa.RecordBatch:
    doc, start, size = cut_pieces(np.diff(offsets), length)
    row, at = best_fit_decreasing(size, length)
    total = int(row.max()) + 1
    matrix, positions = np.full(total * length, pad, kind), np.zeros(total * length, "<u2")
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    cell = np.repeat(row * length + at, size) + step
    matrix[cell] = ids[np.repeat(offsets[doc] + start, size) + step]
    positions[cell] = step
    # Padding closes a row as a segment without a document.
    used = np.bincount(row, weights=size, minlength=total).astype(np.int64)
    short = np.nonzero(used < length)[0]
    begin = np.concatenate([row * length + at, short * length + used[short]])
    order = np.argsort(begin)
    begin = begin[order]
    names = np.concatenate([names[doc], np.full(len(short), None)])[order]
    start = np.concatenate([start, np.full(len(short), -1)])[order]
    out = []
    for first in range(0, total * length, rows_each * length):
        last = min(first + rows_each * length, total * length)
        mine = slice(*np.searchsorted(begin, [first, last]))
        out.append({"rows": (last - first) // length, "length": length, "ids": matrix[first:last].tobytes(),
                    "segments": [*(begin[mine] - first).tolist(), last - first], "positions": positions[first:last].tobytes(),
                    "doc_ids": names[mine].tolist(), "starts": start[mine].tolist()})
    return pa.RecordBatch.from_pylist(out, ARROW_SCHEMA)


def packed_matrices(documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, pad_id: int = 0,
                    id_type: str = "<u2", rows_each: int = 256, buffer_tokens: int = 2_000_000) -> DataFrame:
    """Token-id matrices of all ``documents`` (``doc_id``, ``text``); a null text counts as empty.

    One row holds up to ``rows_each`` sequences: ``ids`` (row-major, of ``id_type``), ``segments``
    (cumulative segment lengths over the whole matrix, from 0), ``positions`` (unsigned 16-bit, back
    to 0 where a segment starts), and for each segment its ``doc_ids`` and ``starts`` (place of its first
    id in the document; -1 for padding).  ``length`` is at most 65536 and ``id_type`` must hold the vocabulary.  No documents: no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            ids, sizes, names = (np.concatenate(x) for x in zip(*held))
            held.clear()
            return _matrices(ids, np.concatenate([[0], np.cumsum(sizes)]), names, length, pad_id, id_type, rows_each)

        for batch in batches:
            ids, offsets = documents_ids(batch.column(1), tokenizer_path, end_id)
            held.append((ids, np.diff(offsets), np.array(batch.column(0).to_pylist(), object)))
            if sum(len(x[0]) for x in held) >= buffer_tokens:
                yield flush()
        if held:
            yield flush()

    return in_batches(documents).select("doc_id", "text").mapInArrow(run, SCHEMA)


def unpack(row, id_type: str = "<u2") -> Iterator[tuple[int, int, np.ndarray]]:
    """The segments of one matrix row as (doc_id, start, ids), in matrix order."""
    ids, bounds = np.frombuffer(row["ids"], id_type), row["segments"]
    for lo, hi, doc_id, start in zip(bounds[:-1], bounds[1:], row["doc_ids"], row["starts"]):
        if start >= 0:
            yield doc_id, start, ids[lo:hi]
