"""Micro-batch writers for ``foreachBatch`` that a replay leaves unharmed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_groups(path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds the values of the groups a batch touched to ``path``.

    They are only ever added, under ``batch_id=<id>``; :func:`latest_groups` shows the newest of
    each group, or those of each batch once.  A replayed batch adds the same values again, which
    changes nothing, and a stop at any point loses nothing.
    """
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("append").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_groups(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The newest values of every group written by :func:`append_groups`; NULL keys are groups too.

    With ``batch_id`` among the keys, the values of every batch are kept, each group once.
    """
    rows = spark.read.schema(schema + ", batch_id BIGINT").parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    if "batch_id" in keys:  # a batch only repeats its own values, so any copy will do
        return rows.dropDuplicates(list(keys)).select(*keys, *values)
    newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def write_batch_part(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as folder ``batch_id=<id>``, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def read_batch_parts(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All micro-batch folders of a table (the batch_id column dropped)."""
    return spark.read.schema(schema + ", batch_id BIGINT").parquet(table_path).drop("batch_id")
