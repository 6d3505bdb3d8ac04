"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last return
the columns they were given.  ``run`` writes each result as Parquet and reads it back for the next
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_duplicates, packing, quality, secrets
from tillroll.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that break a quality rule."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts; no document is dropped."""
    masked = secrets.redact_secrets(docs, secrets.train_on_documents(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of fixed length."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences made from the ``documents`` table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
