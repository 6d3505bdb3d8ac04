"""The operators of this package applied to tables, one function per result.

Most take a folder of Parquet tables; those whose input needs preparing take a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, mixing, near_duplicates, neighbours, packing, passages, ppm, quality, repetition, secrets, url_filter, wrappers


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is fit for training."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes, with sources weighted 1, 2, 3 in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), packing.default_tokenizer())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, and the one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible secrets in all documents, each with the forest's verdict."""
    docs = _table(spark, tables_dir, "documents")
    return secrets.scan_secrets(docs, secrets.train_on_documents(docs))


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents, as a digest."""
    kept = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable a model trained on six sevenths of the documents finds each of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return ppm.score_documents(_table(spark, tables_dir, "documents"), fold == 2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch or keep each page, judged by its URL alone."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without the parts that its site repeats."""
    return wrappers.extract_main_text(_table(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark too, and a digest of the items it holds."""
    found = contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def document_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return repetition.find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
