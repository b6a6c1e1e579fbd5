"""Words of whole batches of texts, cut out of their UTF-8 bytes, and checksums of joined words."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def cut_runs(texts: pa.Array, inside) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Maximal runs of bytes that ``inside`` (from bytes to booleans) accepts, with A-Z lower-cased.

    Returns each run's text number, the runs, and where each starts in all texts' bytes; a null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0]:places[-1]]
    places = places - places[0]
    kept = inside(raw)
    # Text number i starts before byte places[i]: runs end there.
    edge = np.zeros(len(raw) + 1, bool)
    edge[places] = True
    before, after = np.concatenate([[False], kept[:-1]]), np.concatenate([kept[1:], [False]])
    starts = np.nonzero(kept & (~before | edge[:-1]))[0]
    ends = np.nonzero(kept & (~after | edge[1:]))[0] + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[kept]])])
    return np.searchsorted(places, starts, side="right") - 1, runs, starts


def _shift_tables() -> np.ndarray:
    """For each power of two: what that many more bytes make of a CRC-32, looked up by its four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [step[value & 255] ^ value >> 8]
    for _ in range(31):
        tables.append(_shift(tables[-1], tables[-1]))
    return np.array(tables)


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_TABLES = _shift_tables()


def crcs(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def joined_crcs(first: np.ndarray, second: np.ndarray, width: np.ndarray) -> np.ndarray:
    """CRC-32 of joined pairs from the checksums of both parts and the second part's number of bytes."""
    first, width = first.copy(), np.asarray(width)
    for bit in range(int(width.max(initial=0)).bit_length()):
        longer = np.nonzero(width >> bit & 1)[0]
        first[longer] = _shift(first[longer], _TABLES[bit])
    return first ^ second
