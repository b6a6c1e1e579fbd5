"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept.  Between stages they are written to the
cluster's shared folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import language, mixture, packing, simhash, toxicity
from storefront.llm.queries import table, tokenizer_file
from storefront.llm.staging import staged


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """Rows of ``docs`` for which condition ``keep`` holds on what ``judge`` adds to their text.

    The other columns are set aside meanwhile, so their names can't clash with what is added.
    """
    others = [c for c in docs.columns if c != "text"]
    found = judge(docs.select(F.struct(*others).alias("_others"), "text")).where(keep)
    return found.select(*[c if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; those without text or letters go.

    Each row is judged by itself, whatever its doc_id; without any known language in ``docs`` none is recognised.
    """
    model = language.learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    return judged(docs, lambda rows: language.identify(rows, model), f"lang_pred != '{language.UNKNOWN}' and score >= 0.5")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects.

    Each row is judged by itself; a null or empty text isn't toxic.  Labels count for every row with their doc_id.
    """
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"))
    return judged(docs, lambda rows: toxicity.score_toxicity(rows, model), "predicted = 0")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id, and different ones that share one, stay unless they are near copies themselves.
    """
    return simhash.one_of_each_group(docs, shingle=4, bits=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents in proportion to its weight, some more than once.

    A null source is a source too; documents without words are never taken.
    """
    return mixture.take(docs, weights=(5, 2, 1))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
