"""Byte-level BPE token ids for whole columns of texts.

A text splits in front of every blank that a non-blank follows without changing
its token ids, because the tokenizer never merges across that place.  Each batch
therefore encodes every distinct word once and looks the other ones up, which is
several times faster than encoding text by text and gives the same ids.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Texts are encoded in parts of about this size, which bounds a task's memory.
PART_BYTES = 5_000_000


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BatchTokenizer:
    """Encodes Arrow string arrays with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = self.whole.get_vocab_size()
        self.width = np.zeros(self.size, np.int32)
        self.width[list(ranks.values())] = [len(b) for b in ranks]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that start with a blank, end to end, and where each word's ids start."""
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset + 1: words.offset + 1 + len(words)]
        ids = np.asarray(self.words.encode_ordinary(words.buffers()[2].to_pybytes()[:ends[-1]].decode()), np.int32)
        place = np.full(ends[-1] + 1, 0, np.int32)
        place[np.cumsum(self.width[ids])] = np.arange(1, len(ids) + 1)
        return ids, np.concatenate([[0], place[ends]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset at which each text's ids start (one more than texts).

        A null text counts as empty.  Texts with runs of blanks or with the
        written form of a special token take the tokenizer's own path.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring(texts, "  ")
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        odd = odd.to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(counts)])
        words = pc.list_flatten(parts).cast(pa.large_binary())
        # The first part of a text has no blank before it: its ids are found one by one.
        coded = words.dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = coded.dictionary
        blank, nothing = pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary())
        ids, offsets = self._encode_words(pc.binary_join_element_wise(blank, distinct, nothing)) \
            if len(distinct) else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        firsts = distinct.take(pa.array(code[starts[:-1]])).to_pylist() if len(texts) else []
        whole = {i: self.whole.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in np.nonzero(odd)[0]}
        own = [whole.get(i) or self.words.encode_ordinary(w.decode()) for i, w in enumerate(firsts)]
        own_offsets = np.concatenate([[0], np.cumsum([len(x) for x in own], dtype=np.int64)]).astype(np.int64)
        pool = np.concatenate([ids, np.fromiter((t for x in own for t in x), np.int32, own_offsets[-1])])
        lo, n = offsets[code], offsets[code + 1] - offsets[code]
        lo[starts[:-1]], n[starts[:-1]] = len(ids) + own_offsets[:-1], np.diff(own_offsets)
        ends = np.cumsum(n)
        out = pool[np.repeat(lo - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.concatenate([[0], ends])[starts]


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of ``path``, loaded once in each Python process."""
    return BatchTokenizer(path)


def documents_ids(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As :meth:`BatchTokenizer.encode`, with ``end_id`` after each text's ids; long batches go by parts."""
    width = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(width) // PART_BYTES
    cuts = [0, *(np.nonzero(np.diff(part))[0] + 1), len(texts)]
    ids, sizes = [], []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        got, offsets = tokenizer(path).encode(texts[lo:hi])
        n = np.diff(offsets)
        out = np.full(len(got) + hi - lo, end_id, np.int32)
        out[np.arange(len(got)) + np.repeat(np.arange(hi - lo), n)] = got
        ids.append(out)
        sizes.append(n + 1)
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)


def cut_pieces(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of ``sizes`` ids into pieces of at most ``length``; the first piece takes the remainder.

    Returns each piece's document index, its start within the document and its length.
    """
    n = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(doc))
    start = np.maximum(sizes[doc] - left * length, 0)
    return doc, start, sizes[doc] - (left - 1) * length - start
