"""A ledger of monthly product sales in which closed months never change.

Each run adds the months that have closed since the last one, all in one step.  Sales that arrive
after a month's close are posted to the month still open, so a closed month is never written again:
running twice changes nothing, and a run that stops partway leaves the ledger as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import month_postings
from tillroll.sinks.reports import LOG_SCHEMA, read_if_written, read_table, write_table

LEDGER_SCHEMA = "sale_month DATE, product_id INT, total_amount DECIMAL(38,2), sale_count BIGINT, posting_month DATE"
LEDGER_COLUMNS = ("posting_month", "sale_month", "product_id", "total_amount", "sale_count")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All postings of closed months."""
    return read_table(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def close_months(sales: DataFrame, path: str, until: str | None = None) -> bool:
    """Add the months that close at ``until`` or before and are not in the ledger yet; returns whether there were any.

    Without ``until``, every month with postings is closed, also those that sales dated in the future
    wait for.  ``sales`` carries ``received_at``.
    """
    spark = sales.sparkSession
    due = month_postings(sales)
    if until is not None:
        due = due.where(F.add_months("posting_month", 1) + F.expr("interval 1 day") <= F.lit(until).cast("timestamp"))
    log = read_if_written(spark, f"{path.rstrip('/')}/log", LOG_SCHEMA)
    if log is not None:
        closed = log.select(F.max(F.array_max("partitions"))).first()[0]
        due = due.where(F.col("posting_month") > F.lit(closed or "0001-01-01").cast("date"))
        if due.isEmpty():
            return False
    write_table(due, path, "parquet", "posting_month", "partitions")
    return True
