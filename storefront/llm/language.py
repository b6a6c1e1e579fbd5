"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word can be cut into
pieces in many ways; a forward algorithm adds up the probabilities of all of them, so a score doesn't
hang on one tokenisation.  A text's score is the product over its words.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import in_batches
from storefront.llm.words import parts, words

UNKNOWN = "und"
# The least probability of a piece.  Sums start a new scale every so many letters, so that they stay normal doubles.
FLOOR, RESCALE = 1e-7, 16
# Distinct words that a task holds at once; it then starts anew, which changes its speed only.
HELD_WORDS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For lengths 1, 2, ... ``longest``: hashes of all substrings of that length, by first character."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    found = codes * _BASE
    for length in range(1, min(longest, codes.shape[1]) + 1):
        yield found
        found = (found[:, :-1] ^ found[:, :-1] >> np.uint64(29)) * _BASE + codes[:, length:]


class Pieces:
    """Lower-case letter pieces of the vocabulary file at ``path``; a leading mark stands for a word's start."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        pieces = sorted(p for p in pieces if p == p.lower() and (p.removeprefix("▁").isalpha() or p == "▁"))
        keys = np.array([int(list(_hashes(_codes([p]), len(p)))[-1][0, 0]) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.size, self.longest = keys[order], len(pieces), max(map(len, pieces))

    def charts(self, names: list[str], columns: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Runs of words of like length: their places, lengths, and the pieces found by length and start.

        The number after the last piece stands for an unknown character, the next one for no piece.
        """
        size = np.array([len(w) + 1 for w in names], np.int64)
        order = np.argsort(size, kind="stable")
        lo, most = 0, max(1, 40_000 // columns)
        while lo < len(order):
            # Fewer words at once the longer they are.
            cells = size[order[lo:lo + most]] * np.arange(1, len(order[lo:lo + most]) + 1)
            mine = order[lo:lo + max(1, int(np.searchsorted(cells, 20 * most, side="right")))]
            lo += len(mine)
            found = []
            for hashed in _hashes(_codes(["▁" + names[i] for i in mine]), self.longest):
                at = np.minimum(np.searchsorted(self.keys, hashed), self.size - 1)
                found.append(np.where(self.keys[at] == hashed, at, self.size + bool(found)).astype(np.int32))
            yield mine, size[mine], found


def _codes(names: list[str]) -> np.ndarray:
    return np.array(names).view(np.uint32).reshape(len(names), -1)


def _steps(found: list[np.ndarray], none: int) -> list[list[int]]:
    """For each place in the words, the lengths of the pieces that any word has there."""
    steps: list[list[int]] = [[] for _ in range(found[0].shape[1] + 1)]
    for length, piece in enumerate(found, 1):
        for start in np.nonzero((piece != none).any(axis=0))[0].tolist():
            steps[start].append(length)
    return steps


def _forward(found: list[np.ndarray], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed probability of every beginning of each word; ``table`` has pieces by language.

    Beginnings share a scale in runs of RESCALE; the second array has its logarithm for each run.
    """
    n, width = found[0].shape
    total = np.zeros((width + 1, n, table.shape[1]))
    total[0] = 1
    scale = np.zeros((width // RESCALE + 1, n, table.shape[1]))
    for start, lengths in enumerate(_steps(found, len(table) - 1)):
        run = start // RESCALE
        if start and start % RESCALE == 0:
            # All ways to this beginning are summed: it becomes 1, and what already lies ahead moves along.
            scale[run] = scale[run - 1] + np.log(total[start])
            total[start + 1:start + len(found)] /= total[start]
            total[start] = 1
        for length in lengths:
            total[start + length] += total[start] * table[found[length - 1][:, start]]
    return total, scale


@functools.lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def piece_counts(names: list[str], weights: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Expected number of each piece over all segmentations of the weighted words, all pieces being equally likely."""
    table = np.full((pieces.size + 2, 1), 1 / pieces.size)
    table[pieces.size:, 0] = FLOOR, 0
    counts = np.zeros(pieces.size + 2)
    for mine, size, found in pieces.charts(names):
        ahead, scale = (x[:, :, 0] for x in _forward(found, table))
        behind = np.zeros(ahead.shape)
        behind[size, np.arange(len(mine))] = weights[mine] / ahead[size, np.arange(len(mine))]
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        for start, lengths in reversed(list(enumerate(_steps(found, pieces.size + 1)))):
            run = start // RESCALE
            for length in lengths:
                piece, later = found[length - 1][:, start], (start + length) // RESCALE
                through = table[piece, 0] * behind[start + length]
                if later != run:
                    through *= np.exp(scale[run] - scale[later])
                behind[start] += through
                seen.append((piece, ahead[start] * through))
            if seen and (len(seen) > 1000 or not start):
                counts += np.bincount(np.concatenate([p for p, _ in seen]), np.concatenate([n for _, n in seen]), len(counts))
                seen = []
    return counts[:-1]


@dataclass
class LanguageModel:
    """Piece probabilities of ``languages`` (columns) over the vocabulary at ``path``."""

    path: str
    languages: list[str]
    table: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scored: list[np.ndarray] = field(default_factory=list)

    def _words(self, names: list[str]) -> np.ndarray:
        """Log-probability of each word by language; words seen before are looked up."""
        new = [w for w in names if w not in self.known]
        if len(self.known) + len(new) > HELD_WORDS:
            self.known, self.scored, new = {}, [], names
        scores = np.zeros((len(new), len(self.languages)))
        for mine, size, found in pieces_of(self.path).charts(new, 4 + len(self.languages)):
            total, scale = _forward(found, self.table)
            scores[mine] = np.log(total[size, np.arange(len(mine))]) + scale[size // RESCALE, np.arange(len(mine))]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scored = [np.concatenate([*self.scored, scores])]
        return self.scored[0][[self.known[w] for w in names]]

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text by language, and each text's number of words."""
        text, code, distinct = words(texts)
        scores = self._words(distinct.to_pylist())
        by = [np.bincount(text, column[code], len(texts)) for column in scores.T]
        return np.column_stack(by) if by else np.zeros((len(texts), 0)), np.bincount(text, minlength=len(texts))


def learn_languages(labelled: DataFrame, vocabulary_path: str) -> LanguageModel:
    """Fit piece probabilities on all of ``labelled`` (``text``, ``lang``); rows without a language are skipped.

    The driver gets one count for each language and piece, whatever the corpus holds.
    """
    def counted(lang: str, seen: Counter) -> pa.RecordBatch:
        got = piece_counts(list(seen), np.array(list(seen.values()), float), pieces_of(vocabulary_path))
        piece = np.nonzero(got)[0]
        return pa.record_batch({"lang": pa.array([lang] * len(piece), pa.string()), "piece": pa.array(piece, pa.int32()),
                                "n": pa.array(got[piece])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            number = langs.indices.to_numpy(zero_copy_only=False)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for _, some in parts(batch.column(0).filter(pa.array(number == i))):
                    _, code, distinct = words(some)
                    seen = held[lang]
                    for word, n in zip(distinct.to_pylist(), np.bincount(code, minlength=len(distinct)).tolist()):
                        if n:
                            seen[word] += n
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from (counted(lang, seen) for lang, seen in held.items() if seen)
                held.clear()
        yield from (counted(lang, seen) for lang, seen in held.items() if seen)

    rows = (in_batches(labelled).where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, piece int, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((pieces_of(vocabulary_path).size + 2, len(languages)))
    counts[rows["piece"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    share = (counts + 0.01) / (counts + 0.01).sum(axis=0)
    share = np.maximum(share, FLOOR)
    share[-1] = 0
    return LanguageModel(vocabulary_path, [str(x) for x in languages], share)


def identify(documents: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability, 0 to 1) to ``documents``; columns of these names are replaced.

    The whole text counts.  ``und`` with score 0 if it is null or has no letter, or if no language was learned.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at, some in parts(texts):
            logs, n = model.log_likelihoods(some)
            if model.languages:
                share = np.exp(logs - logs.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                known = n > 0
                best[at:at + len(some)][known] = np.array(model.languages, object)[share.argmax(axis=1)][known]
                score[at:at + len(some)][known] = share.max(axis=1)[known]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])

    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    # Not deterministic: otherwise a filter on the result would run the model a second time.
    return in_batches(documents).withColumn("_found", predict.asNondeterministic()(column)).select(*kept, "_found.*")
