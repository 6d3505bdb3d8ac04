"""The daily sales job: register CSV and fixed-width sales files in, two
date-partitioned reports out.

The files are read and decoded once; the typed sales stay on the executors' disks
until both reports are written.  Each report sums them straight to its own
(id, date) groups, with partial sums before the shuffle.  Session, paths, format and overwrite policy are arguments; errors
(a missing input, an unknown format) propagate to the caller, and the
format is checked before any output is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import customer_daily_summary, product_daily_balance, reconcile
from tillroll.session import checkpoint_root, computed_once
from tillroll.sinks.reports import check_format, read_table, write_table
from tillroll.sources.feed import decode_sales, read_feed_files
from tillroll.sources.register import read_register_csv

CUSTOMER_SUMMARY_SCHEMA = ("customer_id INT, name STRING, total_amount DECIMAL(21,2), sale_count BIGINT, "
                           "avg_ticket DECIMAL(11,2), sale_date DATE")
PRODUCT_BALANCE_SCHEMA = ("product_id INT, total_amount DECIMAL(21,2), sale_count BIGINT, "
                          "avg_ticket DECIMAL(11,2), sale_date DATE")
CUSTOMER_COLUMNS = ["customer_id", "name", "sale_date", "total_amount", "sale_count", "avg_ticket"]
PRODUCT_COLUMNS = ["product_id", "sale_date", "total_amount", "sale_count", "avg_ticket"]
STACKED_COLUMNS = ["report", "customer_id", "name", "product_id", "sale_date",
                   "total_amount", "sale_count", "avg_ticket"]


def write_reports(sales: DataFrame, register: DataFrame, customer_out: str, product_out: str, fmt: str = "csv",
                  partition_by: str | None = "sale_date", overwrite: str = "all",
                  label_unmatched: bool = True) -> None:
    """Build both daily reports from decoded sales and write them."""
    check_format(fmt)
    write_table(customer_daily_summary(sales, register, label_unmatched), customer_out, fmt, partition_by, overwrite)
    write_table(product_daily_balance(sales), product_out, fmt, partition_by, overwrite)


def reconcile_written(spark: SparkSession, sales: DataFrame, customer_out: str, product_out: str, out: str,
                      fmt: str = "csv") -> DataFrame:
    """Compare the reports as they stand on disk with the sales; writes the result to ``out`` and returns it."""
    checked = reconcile(sales, read_table(spark, customer_out, CUSTOMER_SUMMARY_SCHEMA, fmt),
                        read_table(spark, product_out, PRODUCT_BALANCE_SCHEMA, fmt))
    write_table(checked, out, "parquet", partition_by=None)
    return read_table(spark, out, checked.schema)


def run(spark: SparkSession, register_path: str, sales_path: str, customer_out: str, product_out: str,
        fmt: str = "csv", partition_by: str = "sale_date", overwrite: str = "all",
        label_unmatched: bool = True, reconciliation_out: str | None = None) -> None:
    """Read both inputs, build both reports and write them.

    With ``reconciliation_out``, the written reports are read back, and the
    per-date check against the decoded feed total is written there as well.
    """
    check_format(fmt)
    register = read_register_csv(spark, register_path)
    with computed_once(decode_sales(read_feed_files(spark, sales_path))) as sales:
        write_reports(sales, register, customer_out, product_out, fmt, partition_by, overwrite, label_unmatched)
        if reconciliation_out:
            reconcile_written(spark, sales, customer_out, product_out, reconciliation_out, fmt)


def read_reports(spark: SparkSession, customer_out: str, product_out: str, fmt: str = "csv") -> DataFrame:
    """Both written reports read back and stacked with a ``report`` tag."""
    return stack_reports(read_table(spark, customer_out, CUSTOMER_SUMMARY_SCHEMA, fmt),
                         read_table(spark, product_out, PRODUCT_BALANCE_SCHEMA, fmt))


def stack_reports(customer: DataFrame, product: DataFrame) -> DataFrame:
    """The two reports in one frame, as :func:`read_reports` returns them."""
    cust = customer.select(F.lit("customer_summary").alias("report"), "customer_id", "name",
                           F.lit(None).cast("int").alias("product_id"), "sale_date",
                           "total_amount", "sale_count", "avg_ticket")
    prod = product.select(F.lit("product_balance").alias("report"), F.lit(None).cast("int").alias("customer_id"),
                          F.lit(None).cast("string").alias("name"), "product_id", "sale_date",
                          "total_amount", "sale_count", "avg_ticket")
    return cust.unionByName(prod)


def sales_of_dates(all_sales: DataFrame, batch_sales: DataFrame) -> DataFrame:
    """The sales whose date, or missing date, occurs in ``batch_sales``.

    Dated sales are matched by plain equality, so a sales table partitioned by date is read only
    for those dates.  The dates are distinct days, few enough to broadcast at any feed size, and are
    found in one pass over the batch.
    """
    checkpoint_root(batch_sales.sparkSession)
    found = batch_sales.select("sale_date").distinct().checkpoint()
    # A comparison leaves out missing dates as a NULL test would, and only a comparison makes Spark
    # expect few dates and prune the partitions of the other table by them.
    dates = found.where("sale_date >= date'0001-01-01'")
    touched = all_sales.join(F.broadcast(dates), "sale_date", "left_semi").select(all_sales.columns)
    if found.where("sale_date is null").isEmpty():
        return touched
    return touched.unionByName(all_sales.where("sale_date is null"))


def rerun_dates(all_sales: DataFrame, batch_sales: DataFrame, register: DataFrame, customer_out: str,
                product_out: str, fmt: str = "parquet", label_unmatched: bool = True) -> None:
    """Recompute both reports for the sale dates a late batch touches; other dates stay as they are."""
    write_reports(sales_of_dates(all_sales, batch_sales), register, customer_out, product_out, fmt,
                  "sale_date", "partitions", label_unmatched)
