"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from storefront.llm import spelling
from storefront.llm.spelling import last_forms, letter_counts, letters, spelling_variants, visits


def neighbours(word, others):
    found = set()
    for other in others:
        a, b = sorted((word, other), key=len)
        if len(a) == len(b):
            near = sum(x != y for x, y in zip(a, b)) == 1
        else:
            near = len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
        if near:
            found.add(other)
    return found


def plain_variants(counts):
    out, form = {}, {}
    for word, n in counts.items():
        near = neighbours(word, counts)
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        out[word] = [form[word], word, n, len(near), counts[best] if form[word] else None]
    for word, row in out.items():
        while form[row[1]]:
            row[1] = form[row[1]]
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("cell", [spelling.CELL, 40])
def test_variants_equal_the_plain_comparison(spark, monkeypatch, cell):
    # Small cells make many of them, as large vocabularies do.
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(8)
    words = ["".join(rng.choices("abñe", k=rng.randrange(4, 9))) for _ in range(700)]
    texts = [" ".join(rng.choices(words, weights=range(1, 701), k=300)) + "-" for _ in range(40)]
    texts += [None, "", "12 ..", "Aabbe AABBE aabbe", "ÀÀÀÀÀ ÀÀÀÀÀ,ÀÀÀÀÀ", ("x" * 3000 + " ") * 3, ("x" * 2999 + "y ") * 3]
    counts = Counter(w for t in texts for w in "".join(c.lower() if c.isascii() else c for c in t or "").replace(",", " ").replace("-", " ").split())
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    found = spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    assert len(found) == len(counts)
    assert {r[0]: tuple(r)[1:] for r in found} == plain_variants(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_long_chains_of_forms_end_at_their_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)], "word string, form string")
    assert {tuple(r) for r in last_forms(chain).collect()} == {(f"w{i}", "w37") for i in range(37)}


def test_tree_search_leaves_out_nothing_near():
    rng = np.random.default_rng(2)
    points = letter_counts(letters(["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(500)]))
    tree = spelling.grow(points, np.arange(len(points)), 8)
    found = {(int(i), int(j)) for leaf, rows in visits(tree, points, 2) for i in rows for j in leaf if abs(points[i] - points[j]).sum() <= 2}
    want = {(i, j) for i in range(500) for j in range(500) if abs(points[i] - points[j]).sum() <= 2}
    assert found == want
