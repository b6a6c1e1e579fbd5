"""Vector searches against brute force, with copies, ties and unusable vectors."""

import numpy as np
import pytest

from storefront.llm.exact_search import top_products
from storefront.llm.neighbours import hilbert_keys, nearest_neighbours

K = 5


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    data = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    data += [(i, data[3][1]) for i in range(300, 340)]  # many copies of one vector
    return data


def table(spark, rows):
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] + [1.0] * 7), (903, [float("inf")] * 8), (904, []), (905, [1.0])]
    return spark.createDataFrame([(i, v, i % 20 == 0) for i, v in rows + odd], "vec_id long, vector array<double>, is_query boolean")


def brute(rows, change=lambda x: x):
    out = set()
    vectors = {i: change(np.array(v)) for i, v in rows}
    for q, x in vectors.items():
        if q % 20 == 0:
            scored = sorted((-round(float((x * y).sum()), 9), i) for i, y in vectors.items() if i != q)[:K]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


def test_exact_search_equals_brute_force(spark, rows):
    found = top_products(table(spark, rows), K).collect()
    assert {tuple(r) for r in found} == brute(rows, lambda x: np.floor(64 * x))


def test_neighbours_in_one_window_equal_brute_force(spark, rows):
    found = nearest_neighbours(table(spark, rows), K).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in found} == brute(rows)


def test_small_windows_still_find_most_neighbours(spark, rows):
    found = {(r[0], r[2]) for r in nearest_neighbours(table(spark, rows), K, curves=12, window=30).collect()}
    want = {(q, i) for q, _, i, _ in brute(rows)}
    assert len(found & want) >= 0.8 * len(want)


def test_large_tables_keep_their_recall(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(4000)]
    found = {(r[0], r[2]) for r in nearest_neighbours(table(spark, rows), K, window=40).collect()}
    want = {(q, i) for q, _, i, _ in brute(rows)}
    assert len(found & want) >= 0.9 * len(want)


def test_a_much_longer_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (x / np.linalg.norm(x)).tolist()) for i, x in enumerate(rng.normal(size=(2000, 16)))]
    rows.append((2001, [50.0] + [0.0] * 15))
    found = {(r[0], r[2]) for r in nearest_neighbours(table(spark, rows), K, window=100).collect()}
    want = {(q, i) for q, _, i, _ in brute(rows)}
    assert len(found & want) >= 0.9 * len(want)


@pytest.mark.parametrize("search, change", [(top_products, lambda x: np.floor(64 * x)), (nearest_neighbours, lambda x: x)])
def test_vectors_of_another_length_affect_only_themselves(spark, rows, search, change):
    longer = [(i, [float(i % 7), 1.0] + [0.5] * 7) for i in range(1000, 1030)]
    found = search(table(spark, rows + longer), K).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in found} == brute(rows, change) | brute(longer, change)


@pytest.mark.parametrize("search", [top_products, nearest_neighbours])
def test_no_usable_vectors_give_no_rows(spark, search):
    assert search(table(spark, [])).where("query_id < 900").count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    walk = points[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
