"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.session import fresh_dir


# Rows that go to Python at once: texts can be long, and each task holds a batch in both processes.
BATCH_ROWS = 500


def in_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to hand rows to Python in batches of :data:`BATCH_ROWS`."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return texts


def row_key(documents: DataFrame) -> Column:
    """Tells rows apart whose ``doc_id`` is null or repeated; only equal rows share a key.

    Keys order by doc_id, null last.
    """
    return F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*documents.columns))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared work folder and read it back.

    Later steps start from the files, so they neither repeat the work before
    them nor depend on blocks that a single executor holds.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
