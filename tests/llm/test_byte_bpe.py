"""Byte-level BPE ids against the reference encoder of the same rank file, and exact round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from storefront.llm.byte_bpe import ENGLISH_SPLIT, decode, encode, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Made up for the test: white space of all kinds, apostrophes, accents, signs and control characters.
CHARACTERS = " \t\n\r\x0b\x1c\x85\xa0  　  aBs'sré12àßö東.!-​\x00\x7f😀"


@pytest.fixture(scope="module")
def reference():
    ranks = {piece: i for i, piece in enumerate(read_ranks(PATH))}
    return tiktoken.Encoding("test", pat_str=ENGLISH_SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, reference):
    rng = random.Random(3)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", "don't  we'll\n\n go", "<|endoftext|>", "a" * 20000, " " * 3000, "word " * 50000, texts[0]]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, ids string")
    found = decode(encode(rows, PATH), PATH).collect()
    assert len(found) == len(texts)
    at_once = encode(rows, PATH, decoded="text").select("id", "ids", F.col("text").alias("decoded")).collect()
    assert {tuple(r) for r in ((r["id"], tuple(r["ids"]), r["decoded"]) for r in at_once)} == {(r["id"], tuple(r["ids"]), r["decoded"]) for r in found}
    for r in found:
        assert r["ids"] == reference.encode_ordinary(r["text"] or "")
        assert r["decoded"] == (r["text"] or "").encode()


def test_documents_of_many_languages(spark, sf_small, reference):
    rows = encode(spark.read.parquet(os.path.join(sf_small, "documents.parquet")), PATH).select("text", "ids").collect()
    assert all(r["ids"] == reference.encode_ordinary(r["text"] or "") for r in rows) and rows


def test_an_empty_table_and_null_ids(spark):
    none = spark.createDataFrame([], "text string")
    assert decode(encode(none, PATH), PATH).count() == 0
    assert decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), PATH).select("decoded").collect() == [(b"",), (b"",)]
