"""Splitting classified sales lines into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLASSIFIED_SCHEMA = ("feed_file STRING, line_no INT, status STRING, reason STRING, value STRING, sale_id INT, "
                     "customer_id INT, product_id INT, amount DECIMAL(10,2), sale_date DATE")
CLASSIFIED_COLUMNS = [field.split()[0] for field in CLASSIFIED_SCHEMA.split(", ")]


def write_split(classified: DataFrame, path: str) -> None:
    """Write lines below ``path`` as two Parquet tables: ``status=ok`` and ``status=quarantined``.

    One pass over the feed fills both.
    """
    classified.write.partitionBy("status").parquet(path)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """Both tables together."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(path).select(*CLASSIFIED_COLUMNS)
