"""Delivering only what changed in both daily reports since the last delivery.

The deliveries themselves are the record of what a receiver holds: applied in order to empty
reports, they give the reports as last delivered.  So nothing else is stored.  A delivery is
written in one step and counts from then on; one that stops partway left nothing and is made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root
from tillroll.sinks.reports import LOG_SCHEMA, read_if_written, read_table, write_table

KEY = ("report", "customer_id", "name", "product_id", "sale_date")
METRICS = ("total_amount", "sale_count", "avg_ticket")
DELIVERY_SCHEMA = ("delivery INT, change STRING, report STRING, customer_id INT, name STRING, product_id INT, sale_date DATE, "
                   "total_amount DECIMAL(21,2), sale_count BIGINT, avg_ticket DECIMAL(11,2)")
ROWS_PER_FILE = 1_000_000


def both_reports(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer summary and product balance as one table; columns that a report lacks are NULL."""
    customers = customers.select(F.lit("customer_summary").alias("report"), "*")
    products = products.select(F.lit("product_balance").alias("report"), "*")
    return customers.unionByName(products, allowMissingColumns=True).select(*KEY, *METRICS)


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_written(spark, f"{path.rstrip('/')}/log", LOG_SCHEMA)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Every change delivered so far, with the number of its delivery; empty before the first."""
    if _written(spark, path) is None:
        return spark.createDataFrame([], DELIVERY_SCHEMA)
    return read_table(spark, path, DELIVERY_SCHEMA).select(*spark.createDataFrame([], DELIVERY_SCHEMA).columns)


def deliver_changes(reports: DataFrame, path: str, delivery: int) -> int:
    """Write what differs between ``reports`` and the earlier deliveries; returns the number of changed rows.

    ``delivery`` numbers rise.  A number that was written, or one below it, is not delivered again,
    and without changes nothing is written.
    """
    spark = reports.sparkSession
    log = _written(spark, path)
    if log is not None and log.select(F.max(F.array_max(F.transform("partitions", lambda p: p.cast("int"))))).first()[0] >= delivery:
        return 0
    metrics = F.struct(*METRICS).alias("metrics")
    earlier = read_deliveries(spark, path).select(*KEY, "delivery", "change", metrics)
    current = reports.select(*KEY, F.lit(delivery).alias("delivery"), F.lit("current").alias("change"), metrics)
    # A row's latest earlier change and its current state meet in one grouping, in which NULL equals NULL.
    is_current = F.col("change") == "current"
    state = earlier.unionByName(current).groupBy(*KEY).agg(
        F.max_by(F.when(~is_current, F.struct("change", "metrics")), F.when(~is_current, F.col("delivery"))).alias("old"),
        F.max_by("metrics", F.when(is_current, 1)).alias("new"))
    had = F.coalesce(F.col("old.change") != "delete", F.lit(False))
    change = (F.when(F.col("new").isNull(), F.when(had, "delete")).when(~had, "insert")
              .when(~F.col("old.metrics").eqNullSafe(F.col("new")), "update"))
    checkpoint_root(spark)
    changes = (state.select(F.lit(delivery).alias("delivery"), change.alias("change"), *KEY, "new.*")
               .where("change is not null").checkpoint())
    rows = changes.count()
    if rows:
        write_table(changes, path, "parquet", "delivery", "partitions", files_per_partition=1 + rows // ROWS_PER_FILE)
    return rows
