"""Segmentation sums against an enumeration of all segmentations."""

import functools
import math
import os
import time

import numpy as np
import pytest

from storefront.llm.language import FLOOR, LanguageModel, Pieces, piece_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# The last ones have few segmentations, but are long enough for several scales.
WORDS = ["a", "the", "informat", "straße", "qx", "été", "qzxqzxwqzxjqqzxvqzkq", "ъыъыъыъыъыъыъыъыъыъыъыъыъыъыъыъыъыъыъы"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(PATH)


@pytest.fixture(scope="module")
def names():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PATH)
    return {model.id_to_piece(i) for i in range(model.get_piece_size())}


@functools.cache
def number(pieces, piece):
    """The piece's number, as a word's chart shows it."""
    word = piece.removeprefix("▁")
    found = next(pieces.charts([word]))[2]
    return int(found[len(piece) - 1][0, 0 if piece[0] == "▁" else 1])


def segmentations(word, names):
    """All ways to cut the marked word into pieces; a character that is no piece stands alone."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in names or end == 1:
            for rest in segmentations(word[end:], names):
                yield [word[:end], *rest]


def test_sums_equal_all_segmentations(pieces, names):
    rng = np.random.default_rng(1)
    table = np.maximum(rng.dirichlet(np.full(pieces.size + 2, 0.3), 2).T, FLOOR)
    table[-1] = 0
    model = LanguageModel(PATH, ["x", "y"], table)
    got = model._words(WORDS)
    for word, logs in zip(WORDS, got):
        total = sum(np.prod([table[number(pieces, p)] for p in cut], axis=0) for cut in segmentations("▁" + word, names))
        assert np.allclose(logs, np.log(total), rtol=1e-9)


def test_expected_counts_equal_all_segmentations(pieces, names):
    for word in WORDS:
        want, total = np.zeros(pieces.size + 1), 0.0
        for cut in segmentations("▁" + word, names):
            at = [number(pieces, p) for p in cut]
            chance = math.prod(1 / pieces.size if i < pieces.size else FLOOR for i in at)
            total += chance
            np.add.at(want, at, chance)
        assert np.allclose(piece_counts([word], np.array([3.0]), pieces), 3 * want / total, atol=1e-9)


def test_very_long_words_are_summed_whole(pieces):
    """A word's letters are all accounted for, and the sum of a long word is finite."""
    word = "information" * 1000
    start = time.time()
    counts = piece_counts([word, "the"], np.array([1.0, 1.0]), pieces)
    table = np.full((pieces.size + 2, 1), 1 / pieces.size)
    table[-1] = 0
    one, two = LanguageModel(PATH, ["x"], table)._words([word, word * 2])[:, 0]
    assert np.isfinite(counts).all() and 1000 <= counts.sum() <= len(word) + 5
    assert np.isclose(two, 2 * one, rtol=1e-3) and time.time() - start < 60
