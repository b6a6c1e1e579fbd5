"""Toxicity of documents by weak supervision.

Many voters each look for one sign: a word of a lexicon, or a pattern, the beginning of a word.  A generative
label model estimates from their votes how often each one speaks up on toxic and on clean documents,
discounts voters that repeat each other, and gives every document a probability.  A linear classifier
learns from these probabilities and scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import in_batches, staged
from storefront.llm.words import parts, words

# Common insults; further voters are found in labelled documents.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "bastard",
           "imbecile", "dumbass", "asshole", "retard", "arschloch", "wichser", "connard", "salaud", "gilipollas", "cabrón")
STEMS = (4, 5, 7)
STEM_MARK = "*"


@dataclass
class ToxicityModel:
    """Signs (words, or beginnings of words that end in ``*``) with their weights."""

    signs: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic; a null text is empty."""
        out = np.full(len(texts), self.bias)
        for at, some in parts(texts):
            text, code, distinct = words(some)
            pairs = []
            for sign in _signs(distinct):
                found = pc.fill_null(pc.index_in(sign, pa.array(self.signs, sign.type)), -1).to_numpy(zero_copy_only=False)[code]
                pairs.append(text[found >= 0] * len(self.signs) + found[found >= 0])
            text, sign = np.divmod(np.unique(np.concatenate(pairs)), max(len(self.signs), 1))
            out[at:at + len(some)] += np.bincount(text, self.weights[sign], len(some))
        return 1 / (1 + np.exp(-out))


def _signs(distinct: pa.Array) -> list[pa.Array]:
    """The words themselves, then their beginnings as patterns."""
    return [distinct, *(pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct, 0, n), pa.scalar(STEM_MARK, distinct.type),
                                                    pa.scalar("", distinct.type)) for n in STEMS)]


def _signs_of(text):
    @F.arrow_udf("array<string>")
    def signs(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.string()))]
        for _, some in parts(texts):
            at, code, distinct = words(some)
            names, pairs, known = [], [], 0
            for sign in map(pc.dictionary_encode, _signs(distinct)):
                number = sign.indices.to_numpy(zero_copy_only=False)[code] + known if len(distinct) else code
                pairs.append(at << 32 | number)
                names.append(sign.dictionary)
                known += len(sign.dictionary)
            mine, number = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
            cuts = np.searchsorted(mine, np.arange(len(some) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(cuts), pa.concat_arrays(names).take(pa.array(number)).cast(pa.string())))
        return pa.concat_arrays(out)
    return signs(text)


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability of each document being toxic, and each voter's evidence, from ``votes`` (documents by voters, 0 or 1).

    ``given`` labels (0 or 1) start the estimate and take part as one more voter, whose own errors are estimated
    too.  Voters that fire together more than their classes explain share their evidence.
    """
    votes = np.column_stack([votes, given]).astype(float)
    chance = given.astype(float)
    for _ in range(rounds):
        toxic, clean = chance.sum(), (1 - chance).sum()
        fires = (chance @ votes + 0.5) / (toxic + 10)
        errs = ((1 - chance) @ votes + 0.01) / (clean + 20)
        rest = votes - np.outer(chance, fires) - np.outer(1 - chance, errs)
        spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        alike = np.maximum(rest.T @ rest / np.outer(spread, spread) - 0.5, 0)
        np.fill_diagonal(alike, 0)
        alike[-1] = 0
        alike[:, ~votes.any(axis=0)] = 0
        yes, no = np.log(fires / errs) / (1 + 2 * alike.sum(axis=1)), np.log((1 - fires) / (1 - errs))
        base = np.log((toxic + 1) / (clean + 10))
        chance = 1 / (1 + np.exp(-(base + votes @ yes + (1 - votes) @ no)))
    return chance, yes[:-1], float(base)


def linear_classifier(votes: np.ndarray, chance: np.ndarray, start: np.ndarray, bias: float, pull: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; ``pull`` holds weights that the votes say little about near ``start``."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    w = w0 = np.append(start, bias)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - chance) + pull * (w - w0)
        w = w - np.clip(np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull * np.eye(len(w)), slope), -2, 2)
    return w[:-1], float(w[-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, lexicon: tuple[str, ...] = INSULTS, sample: int = 20_000,
                   support: int = 2, candidates: int = 2_000) -> ToxicityModel:
    """Fit on at most ``sample`` of the rows of ``labels`` (doc_id, toxic), drawn by hash, and their ``documents``.

    Besides the ``lexicon``, signs become voters that at least ``support`` toxic and few clean documents show,
    taken one after the other for toxic documents that no voter has found yet; up to ``candidates`` are considered.
    Without labels only the lexicon votes.
    """
    drawn = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    shown = staged(in_batches(documents).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                   .select("doc_id", "toxic", _signs_of(F.col("text")).alias("signs")), "signs")
    each = shown.select("doc_id", "toxic", F.explode("signs").alias("sign"))
    rows = (each.groupBy("sign").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
            .where((F.col("bad") >= support) & (F.col("bad") >= 0.8 * F.col("n")) | F.col("sign").isin(*lexicon))
            .orderBy(F.desc("bad"), F.length("sign"), "sign").limit(candidates)).collect()
    names = [r["sign"] for r in rows]
    number = {s: i for i, s in enumerate(names)}
    people = shown.select("toxic", F.array_intersect("signs", F.lit(names) if names else F.array().cast("array<string>"))).collect()
    toxic = np.array([r[0] for r in people], np.int64)
    votes = np.zeros((len(people), len(names)), bool)
    for i, r in enumerate(people):
        votes[i, [number[s] for s in r[1]]] = True
    chosen = [i for i, s in enumerate(names) if s in lexicon]
    open_ = (toxic == 1) & ~votes[:, chosen].any(axis=1)
    clean = votes[toxic == 0].sum(axis=0)
    while len(names):
        gain = votes[open_].sum(axis=0) - 2 * clean
        best = int(gain.argmax())
        if gain[best] < support:
            break
        chosen.append(best)
        open_ &= ~votes[:, best]
    signs = [names[i] for i in chosen] + [s for s in lexicon if s not in number]
    votes = np.column_stack([votes[:, chosen], np.zeros((len(people), len(signs) - len(chosen)), bool)])
    chance, evidence, bias = label_model(votes, toxic)
    return ToxicityModel(signs, *linear_classifier(votes, chance, evidence, bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) to ``documents``; such columns are replaced.

    The whole ``text`` counts; a null or empty one has no sign of toxicity.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return (in_batches(documents).withColumn("score", score.asNondeterministic()("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
