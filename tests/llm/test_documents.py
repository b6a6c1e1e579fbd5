"""Near copies, mixtures, languages and toxicity on small made-up documents."""

import itertools
import os

import numpy as np
import pytest

from storefront.llm.components import connected_components
from storefront.llm.language import identify, learn_languages
from storefront.llm.mixture import mix, share_targets, take
from storefront.llm.simhash import fingerprint, list_positions, near_duplicates
from storefront.llm.toxicity import learn_toxicity, score_toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def text(seed, n=200):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def brute_groups(prints, bits):
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies_equal_brute_force(spark):
    texts = {i: text(i) for i in range(30)}
    texts |= {100 + i: texts[i % 5].replace("alpha", "ALPHA", i).replace("zeta", "beta", i % 4) for i in range(40)}
    texts |= {200: "", 201: None, 202: " \t\n", 203: "two words", 204: "Two  WORDS"}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = brute_groups({i: fingerprint(t, 4) for i, t in texts.items()}, 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert want[201] == want[202] == 200 and want[204] == 203


def test_every_pair_with_enough_common_bytes_meets_in_a_list():
    for bits in range(8):
        lists = [set(at) for at in list_positions(bits)]
        assert all(any(at <= set(same) for at in lists) for same in itertools.combinations(range(8), 8 - bits))


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_targets_share_the_total_under_their_caps():
    got = share_targets({"a": 10, "b": 100, None: 200, "c": 0}, (5, 2, 1), 3)
    assert got["a"] == 30 and got["c"] == 0 and got["b"] / got[None] == 2 / 5 and abs(sum(got.values()) - 310) < 1e-6


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "abc"[i % 3], "w " * (i % 7)) for i in range(900)] + [(900, None, None), (901, None, "w"), (5, "c", "w " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mix(docs)
    got = plan.toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all() and (got["taken"] == got["copies"] * got["size"]).all()
    for _, source in got.groupby(got["source"].fillna("-")):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 12
    assert sorted(map(tuple, plan.collect()), key=repr) == sorted(map(tuple, mix(docs).collect()), key=repr)
    assert take(docs).columns == docs.columns
    rows = [(1, "a", "x y"), (1, "a", "other words"), (None, "a", "no id"), (None, "a", "nor this one"), (2, None, "z"), (3, "a", None)]
    taken = take(spark.createDataFrame(rows, docs.schema), weights=(1,), passes=1)
    assert sorted(map(tuple, taken.collect()), key=repr) == sorted(rows[:5], key=repr)
    assert mix(docs.where("false")).count() == 0


def test_languages_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    model = learn_languages(docs.where("doc_id % 4 != 2"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = identify(docs.where("doc_id % 4 = 2"), model).select("lang", "lang_pred").collect()
    assert np.mean([r[0] == r[1] for r in found]) > 0.97
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("x" * 5000, 4)], "text string, score int")
    assert [r["lang_pred"] for r in identify(odd, model).orderBy("text").collect()][:3] == ["und"] * 3
    nothing = learn_languages(docs.where("false"), model.path)
    assert {r["lang_pred"] for r in identify(odd, nothing).collect()} == {"und"}


def test_toxic_words_are_learned_and_clean_documents_left_alone(spark):
    # The insults "blork" and "frumpkin" are made up for the test.
    rows = [(i, text(i) + (" you blork" if i % 10 == 0 else " frumpkin!" if i % 10 == 5 else ""), int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 120], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert found == {i: y for i, _, y in rows} | {999: 0}
    general = learn_toxicity(docs, labels.where("false"))
    odd = spark.createDataFrame([("what an idiot",), ("a kind word",)], "text string")
    assert [r["predicted"] for r in score_toxicity(odd, general).orderBy("text").collect()] == [0, 1]
