"""Per-batch streaming jobs: quarantine routing, lateness-limited totals, arrival monitor.

These keep per-micro-batch partial results in folders ``batch_id=<id>``;
a replayed batch overwrites its own folder, so each file counts once.
Reading the folders merges the partials into the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date, utc_hour
from tillroll.functions.money import WIDE_TOTAL_TYPE, final_metrics, merge_partials
from tillroll.plans.landing import feed_stream
from tillroll.sinks.quarantine import CLASSIFIED_SCHEMA
from tillroll.sinks.reports import read_if_written
from tillroll.sources.feed import classify_lines, decode_sales
from tillroll.streaming.sinks import read_batch_parts, write_batch_part

LATENESS_SCHEMA = ("sale_date DATE, sum_amount DECIMAL(38,2), n_amounts BIGINT, n_sale_ids BIGINT, "
                   "late_lines BIGINT")
PROGRESS_SCHEMA = "max_received_us BIGINT"
ARRIVAL_SCHEMA = "arrival_hour TIMESTAMP, files BIGINT, lines BIGINT, quarantined BIGINT, total_amount DECIMAL(38,2)"


def _start(stream: DataFrame, fn, checkpoint_path: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ quarantine routing

def quarantine_stream(spark: SparkSession, landing_path: str, clean_path: str, quarantine_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = 100, available_now: bool = True):
    """Route each arriving line to the clean sales table or the quarantine table."""

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_batch_part(classified.where(F.col("status") == "ok"), clean_path, batch_id)
            write_batch_part(classified.where(F.col("status") == "quarantined"), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    return _start(feed_stream(spark, landing_path, max_files_per_trigger), route, checkpoint_path, available_now)


def read_routed(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    return read_batch_parts(spark, clean_path, CLASSIFIED_SCHEMA).unionByName(
        read_batch_parts(spark, quarantine_path, CLASSIFIED_SCHEMA))


# ------------------------------------------------------------------ totals with a lateness limit

def lateness_stream(spark: SparkSession, landing_path: str, state_path: str, progress_path: str,
                    checkpoint_path: str, lateness_days: int = 7, max_files_per_trigger: int = 100,
                    available_now: bool = True):
    """Daily totals that refuse, and count, lines arriving too late for their sale date.

    The watermark in force for a file is the latest arrival time among the
    files before it, minus ``lateness_days``; a line is too late when its
    sale date is before the UTC date of that watermark.  Arrival order
    across batches is carried in a small progress table (one row per batch);
    within a batch, files are ordered by (received_at, feed_file).  A batch
    holds at most ``max_files_per_trigger`` files, so ordering its file list
    is a bounded, single-task step.
    """
    progress_schema = PROGRESS_SCHEMA + ", batch_id BIGINT"

    def apply(batch: DataFrame, batch_id: int) -> None:
        progress = read_if_written(spark, progress_path, progress_schema)  # None before the first batch
        earlier = None if progress is None else (
            progress.where(F.col("batch_id") < batch_id).agg(F.max("max_received_us")).first()[0])
        files = batch.groupBy("feed_file").agg(F.min("received_at").alias("received_at"))
        w = Window.orderBy("received_at", "feed_file").rowsBetween(Window.unboundedPreceding, -1)
        before = F.max("received_at").over(w)
        if earlier is not None:
            before = F.greatest(before, F.timestamp_micros(F.lit(earlier)))
        files = files.select("feed_file", utc_date(before - F.expr(f"INTERVAL {lateness_days} DAYS")).alias("wm_date"))
        lines = decode_sales(batch, keep=("feed_file",)).join(F.broadcast(files), "feed_file")
        lines = lines.where(F.col("sale_date").isNotNull())
        late = F.col("wm_date").isNotNull() & (F.col("sale_date") < F.col("wm_date"))
        accepted_amount = F.when(~late, F.col("amount"))
        accepted_id = F.when(~late, F.col("sale_id"))
        part = lines.groupBy("sale_date").agg(
            F.sum(accepted_amount).cast(WIDE_TOTAL_TYPE).alias("sum_amount"),
            F.count(accepted_amount).alias("n_amounts"),
            F.count(accepted_id).alias("n_sale_ids"),
            F.count(F.when(late, 1)).alias("late_lines"))
        write_batch_part(part, state_path, batch_id)
        newest = batch.agg(F.max(F.unix_micros("received_at")).alias("m")).collect()[0][0]
        top = max([x for x in (earlier, newest) if x is not None], default=None)
        write_batch_part(spark.createDataFrame([(top,)], PROGRESS_SCHEMA), progress_path, batch_id)

    return _start(feed_stream(spark, landing_path, max_files_per_trigger), apply, checkpoint_path, available_now)


def read_lateness_totals(spark: SparkSession, state_path: str) -> DataFrame:
    parts = read_batch_parts(spark, state_path, LATENESS_SCHEMA)
    return (parts.groupBy("sale_date").agg(*merge_partials(), F.sum("late_lines").alias("late_lines"))
            .select("sale_date", *final_metrics(), F.col("late_lines").cast("bigint")))


# ------------------------------------------------------------------ arrival monitor

def arrival_monitor_stream(spark: SparkSession, landing_path: str, state_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = 100, available_now: bool = True):
    """Files, lines, malformed lines and money received per UTC arrival hour.

    A file arrives whole in one batch, so counting distinct files inside a
    batch and adding batches counts every file once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, keep=("feed_file", "line_no", "received_at"))
        part = classified.groupBy(utc_hour(F.col("received_at")).alias("arrival_hour")).agg(
            F.countDistinct("feed_file").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == "quarantined", 1)).alias("quarantined"),
            F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("total_amount"))
        write_batch_part(part, state_path, batch_id)

    return _start(feed_stream(spark, landing_path, max_files_per_trigger), apply, checkpoint_path, available_now)


def read_arrival_monitor(spark: SparkSession, state_path: str) -> DataFrame:
    parts = read_batch_parts(spark, state_path, ARRIVAL_SCHEMA)
    return parts.groupBy("arrival_hour").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quarantined").cast("bigint").alias("quarantined"),
        F.sum("total_amount").cast(WIDE_TOTAL_TYPE).alias("total_amount"))
