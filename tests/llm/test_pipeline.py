"""Every stage of the corpus pipeline on small made-up documents with null and repeated ids."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = {"en": "the cat sat on a mat with them while rain fell over green hills".split(),
         "de": "der hund lief durch den wald und fand einen alten schuh am fluss".split()}


def text(seed, lang="en", n=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def row(doc_id, body, lang="en", source="web"):
    return doc_id, body, lang, source, len(body or ""), "own"


@pytest.fixture(scope="module")
def documents():
    rows = [row(i, text(i, lang), lang) for i in range(40) for lang in ("en", "de")]
    return rows + [row(None, text(100)), row(None, text(101)), row(None, None), row(7, ""), row(8, "12 345 !")]


@pytest.fixture()
def labels(spark, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_language_keeps_every_row_with_letters(spark, documents, labels):
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(documents, SCHEMA), labels)
    assert result(kept) == sorted(documents[:-3], key=repr)


def test_toxicity_keeps_every_clean_row(spark, documents, labels):
    # The insult is one of the model's own words.
    docs = spark.createDataFrame([*documents, row(None, "you are an idiot, idiot")], SCHEMA)
    assert result(corpus_pipeline.not_toxic(spark, docs, labels)) == sorted(documents, key=repr)


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents, labels):
    clean = documents[:-3]
    copies = [row(None, text(3)), row(500, text(3).upper()), row(None, text(100)), clean[0], clean[0]]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame([*clean, *copies], SCHEMA), labels)
    assert result(kept) == sorted(clean, key=repr)


def test_empty_documents_pass_all_stages(spark, labels):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, labels)
        assert docs.count() == 0


def test_packing_places_every_taken_document(spark, documents, labels):
    docs = spark.createDataFrame(documents[:-3], SCHEMA)
    mixed = corpus_pipeline.mixed(spark, docs, labels)
    assert mixed.columns == docs.columns and result(mixed) == result(docs)
    places = corpus_pipeline.packed(spark, mixed, labels)
    assert places.where("piece = 0").count() == mixed.count() and places.where("offset is null").count() == 0
