"""The operators applied to the tables of one data folder, ``<table>.parquet`` each.

Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import (
    binary, byte_bpe, exact_search, extraction, language, mixture, neighbours, packing, resampling, simhash, toxicity, urls,
)

URL_RULES = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "example.org/en/1"),
             urls.Rule("allow", "com/fr/"), urls.Rule("block", "com/de/")]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "embeddings").where("vec_id is not null").select(
        "vec_id", F.col("embedding").alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest found vectors of every 20th one."""
    return neighbours.nearest_neighbours(_vectors(spark, sf_dir))


def exact_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest quantised inner products of every 20th vector."""
    return exact_search.top_products(_vectors(spark, sf_dir))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and group of near copies of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    documents = table(spark, sf_dir, "documents")
    model = toxicity.learn_toxicity(documents, table(spark, sf_dir, "labels").where(fold(3) != 1))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def packed_token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids, 1024 to a row."""
    return binary.packed_matrices(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mixture.mix(table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(table(spark, sf_dir, "pages"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents is held out."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(documents.where(fold(4) != 2), tokenizer_file("piece_bpe_32k.model"))
    return language.identify(documents.drop("lang"), model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level token ids, and checksum of the text decoded from them."""
    coded = byte_bpe.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
