"""Byte-level BPE token ids of texts, and texts from ids, with a sentencepiece model.

The model is written straight from a vocabulary of byte sequences and ranks; nothing is trained.  Every
byte stands as a character of its own in the pieces, a piece scores its negative rank, and no text is
normalised, so the model merges the same pairs in the same order as the vocabulary's ranks ask for.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import in_batches
from storefront.llm.words import parts

# How texts of the 50,000-piece English vocabularies split before merging.
ENGLISH_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes stand as the characters from here on: letters that sentencepiece treats like any other.
FIRST_CHARACTER = 0x4E00
# A character of no piece keeps words apart that are encoded together, this many at once.
SEPARATOR, TOGETHER = chr(FIRST_CHARACTER + 256), 2000
# Distinct pieces of text whose ids a task remembers; it then starts anew, which changes its speed only.
HELD = 500_000
# Protocol buffer wire types, and the numbers of the model file's fields, types and model kinds.
VARINT, BYTES, FLOAT = 0, 2, 5
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE, SCORE, TYPE, UNKNOWN_TYPE = 1, 2, 3, 2
MODEL_KIND, BPE_KIND, UNKNOWN_ID = 3, 2, 40
NAME, DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES = 1, 3, 4, 5


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _varint(number << 3 | BYTES) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | FLOAT) + struct.pack("<f", value)
    return _varint(number << 3 | VARINT) + _varint(value)


def shown(words: list[bytes]) -> list[str]:
    """The characters that stand for the bytes of each word."""
    ends = np.cumsum([0, *map(len, words)]).tolist()
    text = (np.frombuffer(b"".join(words), np.uint8) + np.uint16(FIRST_CHARACTER)).astype("<u2").tobytes().decode("utf-16-le")
    return [text[a:b] for a, b in zip(ends, ends[1:])]


# ASCII letters, digits and signs by byte; 0 for white space and bytes of other characters.
KIND = np.array([0 if b < 33 or b > 126 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.int8)
# Last bytes of characters that aren't white space (some white space beyond ASCII ends like the bytes left out).
SOLID = np.array([32 < b < 127 or b > 138 and b not in (0x9F, 0xA0, 0xA8, 0xA9, 0xAF) for b in range(256)])
ONE_WORD = r"^ ?(?:[A-Za-z]+|[0-9]+|[!-/:-@\[-`{-~]+)$"


def sure_cuts(raw: np.ndarray) -> np.ndarray:
    """Places where :data:`ENGLISH_SPLIT` always cuts, whatever stands around: not all of its cuts.

    A blank starts a word unless white space comes before it.  So does a change between letters, digits and
    signs, except after an apostrophe, which may start a contraction.
    """
    left, right = raw[:-1], raw[1:]
    kind = KIND[raw]
    change = (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0) & (left != ord("'"))
    return np.nonzero(change | (right == 32) & SOLID[left])[0] + 1


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file, by rank: a line holds a piece in base 64 and its rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


def model_file(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the places in ``pieces``; one more id is unknown."""
    rows = [_field(PIECE, p.encode()) + _field(SCORE, -float(rank)) for rank, p in enumerate(shown(pieces))]
    rows.append(_field(PIECE, b"<unk>") + _field(TYPE, UNKNOWN_TYPE))
    trainer = _field(MODEL_KIND, BPE_KIND) + _field(UNKNOWN_ID, len(pieces))
    as_is = _field(NAME, b"identity") + b"".join(_field(n, 0) for n in (DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES))
    return b"".join(_field(PIECES, r) for r in rows) + _field(TRAINER, trainer) + _field(NORMALIZER, as_is)


class Coder:
    """Encodes and decodes Arrow arrays with the rank file at ``path``, splitting texts by :data:`ENGLISH_SPLIT`."""

    def __init__(self, path: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        pieces = read_ranks(path)
        self.model = SentencePieceProcessor(model_proto=model_file(pieces))
        self.split = regex.compile(ENGLISH_SPLIT)
        self.whole = {p: i for i, p in enumerate(pieces)}
        # Inverse mapping, from the model's own pieces back to bytes.
        names = "".join(self.model.id_to_piece(i) for i in range(len(pieces))).encode("utf-16-le")
        data = (np.frombuffer(names, "<u2") - FIRST_CHARACTER).astype(np.uint8)
        ends = np.cumsum([0, *map(len, pieces)]).astype(np.int64)
        self.bytes = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        self._forget()

    def _forget(self) -> None:
        self.held: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` end to end, and each word's number of ids."""
        names, ids, sizes = shown(words), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for lo in range(0, len(names), TOGETHER):
            got = np.array(self.model.encode(SEPARATOR.join(names[lo:lo + TOGETHER])), np.int32)
            between = np.nonzero(got == len(self.bytes))[0]
            sizes.append(np.diff(np.concatenate([[-1], between, [len(got)]])) - 1)
            ids.append(np.delete(got, between))
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of more parts of texts, each one or several words."""
        one = pc.match_substring_regex(pa.array(new, pa.large_binary()).cast(pa.large_string()), ONE_WORD).to_pylist()
        cut = [[part] if single else [w.encode() for w in self.split.findall(part.decode())] for part, single in zip(new, one)]
        words = [w for some in cut for w in some]
        # A word that is a piece itself needs no merging.
        ids = np.array([self.whole.get(w, -1) for w in words], np.int32)
        merged, sizes = self._merge([words[i] for i in np.nonzero(ids < 0)[0]])
        count = np.ones(len(words), np.int64)
        count[ids < 0] = sizes
        found = np.repeat(ids, count)
        found[found < 0] = merged
        ends = np.concatenate([[0], np.cumsum(count)])
        self.held.update(zip(new, range(len(self.held), len(self.held) + len(new))))
        self.ids = np.concatenate([self.ids, found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends[np.cumsum(list(map(len, cut)))]])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as a list; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2] or pa.py_buffer(b"")
        edge = np.zeros(places[-1] + 1, bool)
        edge[places] = True
        edge[sure_cuts(np.frombuffer(data, np.uint8)[places[0]:places[-1]]) + places[0]] = True
        edges = np.nonzero(edge)[0]
        # Equal parts are encoded once.
        coded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), data]).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.held]
        if len(self.held) + len(new) > HELD:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        code = np.fromiter((self.held[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        low, n = self.starts[code], self.starts[code + 1] - self.starts[code]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(low - ends[:-1], n) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(edges, places)], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; none for null."""
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        found = self.bytes.take(pc.list_flatten(ids))
        ends = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[offsets.astype(np.int64)]),
                                                                   found.buffers()[2]]).cast(pa.binary())


@functools.lru_cache(maxsize=2)
def coder(path: str) -> Coder:
    """The coder of ``path``, made once in each Python process."""
    return Coder(path)


def encode(texts: DataFrame, ranks_path: str, column: str = "text", into: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of ``column`` as array ``into``, which replaces a column of that name.

    The whole text is encoded, without special tokens; null and empty texts have no ids.  With ``decoded``,
    a binary column of that name gets what the ids decode to, to check them while they are at hand.
    """
    kind = f"ids:array<int>{',decoded:binary' if decoded else ''}"

    @F.arrow_udf(f"struct<{kind}>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(coder(ranks_path).encode(some) for _, some in parts(batch))])
            back = [coder(ranks_path).decode(ids)] if decoded else []
            yield pa.StructArray.from_arrays([ids, *back], ["ids", "decoded"][:1 + len(back)])

    added = {into: F.col("_coded.ids")} | ({decoded: F.col("_coded.decoded")} if decoded else {})
    return in_batches(texts).withColumn("_coded", code.asNondeterministic()(column)).withColumns(added).drop("_coded")


def decode(coded: DataFrame, ranks_path: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of array ``column`` stand for as binary ``into``, which replaces a column of that name."""
    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield coder(ranks_path).decode(batch)

    return in_batches(coded).withColumn(into, joined.asNondeterministic()(column))
