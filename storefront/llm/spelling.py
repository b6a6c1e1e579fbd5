"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Every word is a point whose coordinates count its letters.  One edit changes at most two of these counts by
one, so near words lie within distance two of each other (the sum of all differences), and a word and one
that is a letter longer within distance one.  K-d trees over the points of each word length find them:
branches whose box is farther away are left out.  The upper part of each tree deals the words to cells, which
Spark spreads over the cluster; each cell then has a tree of its own.  What is found is verified letter by letter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.byte_runs import cut_runs
from storefront.llm.staging import in_batches, staged
from storefront.llm.words import parts

LETTERS = np.array([65 <= b < 91 or 97 <= b < 123 for b in range(256)])
# First byte of the characters from À to ÿ; all of them have two.
ACCENTED = 0xC3
# Letters share this many counts.  That can only bring words closer, so nothing near is missed.
COUNTS = 32
# Words in a cell, about, and in a leaf of its tree.
CELL, LEAF = 20_000, 32
# Words that the upper parts of all trees are fitted on, about.  They decide on balance, not on results.
SAMPLE = 200_000

# A tree is a leaf's content, or (coordinate, largest value on the left, left tree, right tree).
Tree = tuple | int | np.ndarray


def is_letter(raw: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to the letters A-Z, a-z and the characters from À to ÿ."""
    lead = raw == ACCENTED
    out = LETTERS[raw] | lead
    out[1:] |= lead[:-1]
    return out


def word_counts(texts: DataFrame, least_letters: int = 1) -> DataFrame:
    """``word`` and ``n``, how often it stands in the whole texts of ``text``; only A-Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in parts(batch.column(0)):
                seen = pc.value_counts(cut_runs(some, is_letter)[1])
                word = seen.field("values").cast(pa.string())
                long = pc.greater_equal(pc.utf8_length(word), least_letters)
                yield pa.record_batch({"word": word.filter(long), "n": seen.field("counts").filter(long)})

    return in_batches(texts).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character codes."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(codes), COUNTS), np.int32)
    for column in codes.T:
        out[np.arange(len(codes)), column % COUNTS] += 1
    return out


def grow(points: np.ndarray, rows: np.ndarray, most: int) -> Tree:
    """A tree over ``points[rows]`` with at most ``most`` rows in a leaf, but for equal points."""
    if len(rows) <= most:
        return rows
    here = points[rows]
    low, high = here.min(axis=0), here.max(axis=0)
    if (low == high).all():
        return rows
    axis = int(here.var(axis=0).argmax())
    cut = int(min(np.median(here[:, axis]), high[axis] - 1))
    left = here[:, axis] <= cut
    return axis, cut, grow(points, rows[left], most), grow(points, rows[~left], most)


def visits(tree: Tree, points: np.ndarray, reach: int) -> Iterator[tuple[int | np.ndarray, np.ndarray]]:
    """Leaves of ``tree`` and the rows of ``points`` whose distance to the leaf's box is at most ``reach``."""
    all_rows = np.arange(len(points))
    # Each entry: tree, rows, their distance to its box, and the box's bounds where it has any.
    left_over = [(tree, all_rows, np.zeros(len(points), np.int32), {})]
    while left_over:
        node, rows, gap, box = left_over.pop()
        if not isinstance(node, tuple):
            yield node, rows
            continue
        axis, cut, left, right = node
        x = points[rows, axis]
        low, high = box.get(axis, (0, np.iinfo(np.int32).max))
        gap = gap - np.maximum(0, np.maximum(low - x, x - high))
        for child, bounds in ((left, (low, cut)), (right, (cut + 1, high))):
            now = gap + np.maximum(0, np.maximum(bounds[0] - x, x - bounds[1]))
            near = now <= reach
            if near.any():
                left_over.append((child, rows[near], now[near], box | {axis: bounds}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters ``a`` become those of ``b``, as long or one longer, by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def near_pairs(asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of letters ``asked`` and ``held`` (as long, or one longer) that are one edit apart."""
    reach = 2 if asked.shape[1] == held.shape[1] else 1
    points, targets = letter_counts(asked), letter_counts(held)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in visits(grow(targets, np.arange(len(held)), LEAF), points, reach):
        for lo in range(0, len(leaf), LEAF):
            some = leaf[lo:lo + LEAF]
            for start in range(0, len(rows), 4096):
                few = rows[start:start + 4096]
                far = np.zeros((len(few), len(some)), np.int32)
                for axis in range(COUNTS):
                    far += np.abs(points[few, axis, None] - targets[None, some, axis])
                i, j = np.nonzero(far <= reach)
                right = one_edit(asked[few[i]], held[some[j]])
                found.append((few[i[right]], some[j[right]]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def plant_trees(words: DataFrame) -> dict[int, tuple[Tree, int]]:
    """For each word length, the upper part of its tree, with numbered cells as leaves, and its number of cells."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    every = max(1, sum(sizes.values()) // SAMPLE)
    sample = defaultdict(list)
    for (word,) in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect():
        sample[len(word)].append(word)
    trees, next_cell = {}, 0

    def number(tree: Tree) -> Tree:
        nonlocal next_cell
        if isinstance(tree, tuple):
            return *tree[:2], number(tree[2]), number(tree[3])
        next_cell += 1
        return next_cell

    for length, size in sorted(sizes.items()):
        points = letter_counts(letters(sample[length])) if sample[length] else np.zeros((0, COUNTS), np.int32)
        trees[length] = number(grow(points, np.arange(len(points)), max(1, CELL * len(points) // size)))
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with near words: their number ``n_near``, and the most frequent one.

    That is ``near`` with its ``near_n``; of equally frequent ones, the first in code-point order.  The words
    must be distinct.  Words without near words have no row.
    """
    trees = plant_trees(words)

    @F.arrow_udf("array<struct<cell:int,guest:boolean>>")
    def deal(batch: pa.Array) -> pa.Array:
        """A word lives in one cell and is a guest of those that may hold near words."""
        texts = np.array(batch.to_pylist(), object)
        size = np.array([len(w) for w in texts], np.int64)
        row, cell, guest = [], [], []
        for length in np.unique(size):
            mine = np.nonzero(size == length)[0]
            points = letter_counts(letters(texts[mine].tolist()))
            home = np.zeros(len(mine), np.int64)
            for leaf, rows in visits(trees[length], points, 0):
                home[rows] = leaf
            row.append(mine), cell.append(home), guest.append(np.zeros(len(mine), bool))
            for target, reach in ((length, 2), (length + 1, 1)):
                for leaf, rows in visits(trees[target], points, reach) if target in trees else ():
                    # Cells number upwards, and of two cells of one length only the later one compares.
                    rows = rows[home[rows] < leaf]
                    row.append(mine[rows]), cell.append(np.full(len(rows), leaf)), guest.append(np.ones(len(rows), bool))
        row, cell, guest = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (row, cell, guest))
        order = np.argsort(row, kind="stable")
        pairs = pa.StructArray.from_arrays([pa.array(cell[order], pa.int32()), pa.array(guest[order].astype(bool))], ["cell", "guest"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(batch) + 1)), pa.int32()), pairs)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        names, n, guest = cell["word"].to_numpy(object), cell["n"].to_numpy(), cell["guest"].to_numpy(bool)
        size = np.array([len(w) for w in names])
        own = np.nonzero(~guest)[0]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(own):
            held = letters(names[own].tolist())
            for asking in (own, np.nonzero(guest & (size == size[own[0]]))[0], np.nonzero(guest & (size < size[own[0]]))[0]):
                if len(asking):
                    i, j = near_pairs(letters(names[asking].tolist()), held)
                    # The cell's own words find each other from both sides.
                    both = asking is not own
                    left += [asking[i], own[j]] if both else [asking[i]]
                    right += [own[j], asking[i]] if both else [own[j]]
        left, right = np.concatenate(left), np.concatenate(right)
        place = np.empty(len(names), np.int64)
        place[np.argsort(names.astype(str), kind="stable")] = np.arange(len(names))
        order = np.lexsort((place[right], -n[right], left))
        left, right = left[order], right[order]
        word, first, count = np.unique(left, return_index=True, return_counts=True)
        return pd.DataFrame({"word": names[word], "n_near": count, "near": names[right[first]], "near_n": n[right[first]]})

    dealt = words.select("word", "n", F.explode(deal("word")).alias("_at")).select("word", "n", "_at.*")
    found = dealt.groupBy("cell").applyInPandas(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("_best.near").alias("near"), (-F.col("_best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``forms`` (``word``, ``form``) from each word ends.

    Each pass doubles the steps that a row has taken, so long chains need few passes.
    """
    step = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = step.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        step = staged(step.join(further, F.col("root") == F.col("_from"), "left").select(
            "word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")), "forms")
        if step.where("moved").isEmpty():
            return step.select("word", "root")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Words of the ``documents`` (``text``) and the more frequent words that they are variants of.

    A word is a run of the letters A-Z, a-z and À to ÿ with ``least_letters`` or more, found ``least_n`` times
    or more.  Its ``form`` is its most frequent near word, if that is found ``ratio`` (above 1) times as often at
    least, else null; ``root`` is where following the forms ends, the word itself without one.  Returns these
    with n, n_near (number of near words) and form_n.  Null and empty texts have no words.
    """
    words = staged(word_counts(documents, least_letters).where(F.col("n") >= least_n), "words")
    close = near_words(words).withColumnRenamed("word", "_word")
    is_form = F.col("near_n") >= ratio * F.col("n")
    named = staged(words.join(close, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(named.where("form is not null")).withColumnRenamed("word", "_word")
    return named.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
