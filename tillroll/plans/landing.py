"""Landing sales files into a typed, date-partitioned Parquet table.

Arriving feed files (one file of lines per delivered sales file, with
feed_file, line_no, received_at and value) are picked up by Structured
Streaming's file source and written by its file sink:

* the source's checkpoint records which files were landed, so a rerun
  lands only files it has not seen and never lands one twice;
* the sink's commit log lists the files of every committed batch, so a run
  stopped partway leaves nothing visible that a restart would double.

Run it on a schedule with ``available_now=True``: each run lands what is
new and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fixed_width import SALES_COLUMNS
from tillroll.sources.feed import decode_sales

FEED_LINE_SCHEMA = "feed_file STRING, line_no INT, received_at TIMESTAMP, value STRING"
LANDED_COLUMNS = ["feed_file", "line_no", "received_at", *SALES_COLUMNS]


def feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving feed files as a stream, oldest first by arrival time."""
    reader = (spark.readStream.schema(FEED_LINE_SCHEMA)
              .option("maxFileAge", "36500d")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def typed_sales(lines: DataFrame) -> DataFrame:
    """Decoded lines with their lineage (file, line number, arrival time)."""
    return decode_sales(lines, keep=("feed_file", "line_no", "received_at")).select(*LANDED_COLUMNS)


def land(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
         max_files_per_trigger: int | None = None, available_now: bool = True,
         files_per_date: int = 1):
    """Start landing new files; returns the streaming query.

    Each micro-batch writes ``files_per_date`` files per sale date it holds;
    raise it when single dates of one batch outgrow one writer task.
    """
    sales = typed_sales(feed_stream(spark, landing_path, max_files_per_trigger))
    spread = F.pmod(F.xxhash64("feed_file", "line_no"), F.lit(files_per_date))
    writer = (sales.repartition(F.col("sale_date"), spread).writeStream
              .format("parquet")
              .option("checkpointLocation", checkpoint_path)
              .partitionBy("sale_date")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table: only files of committed batches are read."""
    return spark.read.parquet(table_path).select(*LANDED_COLUMNS)
