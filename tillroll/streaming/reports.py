"""Daily reports kept current as sales files arrive.

Each batch adds the mergeable partials of the groups it touches, and readers merge them, so a file
carrying sale dates a year old still updates the right rows.  No batch needs the groups of earlier
ones, so its work and memory depend on its own lines only.  Lines are summed per id and date before
anything else, so a busy customer is one row per date, and names are attached when the report is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import final_metrics, merge_partials
from tillroll.operators.reports import customer_summary_from_partials, partials
from tillroll.plans.landing import feed_stream
from tillroll.sources.feed import decode_sales
from tillroll.streaming.sinks import append_groups, latest_groups

PARTIALS_SCHEMA = "sale_date DATE, sum_amount DECIMAL(38,2), n_amounts BIGINT, n_sale_ids BIGINT"


def _daily_stream(spark: SparkSession, id_column: str, landing_path: str, state_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None, available_now: bool):
    sales = decode_sales(feed_stream(spark, landing_path, max_files_per_trigger))
    append = append_groups(state_path)
    writer = (sales.writeStream
              .foreachBatch(lambda batch, batch_id: append(partials(batch, [id_column, "sale_date"]), batch_id))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _daily_partials(spark: SparkSession, state_path: str, id_column: str) -> DataFrame:
    """The partials of all batches merged; those that a replayed batch added twice count once."""
    keys = [id_column, "sale_date"]
    added = latest_groups(spark, state_path, f"{id_column} INT, {PARTIALS_SCHEMA}", [*keys, "batch_id"])
    return added.groupBy(*keys).agg(*merge_partials())


def product_balance_stream(spark: SparkSession, landing_path: str, state_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = 100, available_now: bool = True):
    """Start the streaming product balance; returns the query."""
    return _daily_stream(spark, "product_id", landing_path, state_path, checkpoint_path,
                         max_files_per_trigger, available_now)


def read_product_balance(spark: SparkSession, state_path: str) -> DataFrame:
    """The product balance over every batch finished so far."""
    daily = _daily_partials(spark, state_path, "product_id")
    return daily.select("product_id", "sale_date", *final_metrics())


def customer_summary_stream(spark: SparkSession, landing_path: str, state_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = 100, available_now: bool = True):
    """Start the streaming customer summary; returns the query."""
    return _daily_stream(spark, "customer_id", landing_path, state_path, checkpoint_path,
                         max_files_per_trigger, available_now)


def read_customer_summary(spark: SparkSession, state_path: str, register: DataFrame) -> DataFrame:
    """The customer summary over every batch finished so far, named from ``register``."""
    return customer_summary_from_partials(_daily_partials(spark, state_path, "customer_id"), register)
