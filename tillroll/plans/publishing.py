"""Both daily reports published together, and names erased from what is stored.

The reports of one version are always computed from the same sales and register, and readers get
both from the same version (see :mod:`tillroll.sinks.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import customer_daily_summary, product_daily_balance
from tillroll.plans.daily_job import stack_reports
from tillroll.session import checkpoint_root
from tillroll.sinks.versions import VersionedTables

CUSTOMER, PRODUCT, REGISTER = "customer_summary", "product_balance", "register"


def publish_reports(store: VersionedTables, sales: DataFrame, register: DataFrame) -> int:
    """Publish the customer summary and the product balance as the next version."""
    return store.publish({CUSTOMER: customer_daily_summary(sales, register), PRODUCT: product_daily_balance(sales)}, "sale_date")


def read_version(store: VersionedTables, version: int | None = None) -> DataFrame:
    """Both reports of one version stacked, by default the newest."""
    version = max(number for number, there in store.published().items() if there) if version is None else version
    return stack_reports(store.read(CUSTOMER, version), store.read(PRODUCT, version))


def version_overview(store: VersionedTables) -> DataFrame:
    """Each published version's reports with status, rows and total; removed ones have no rows."""
    spark, rows = store.spark, None
    for version, there in store.published().items():
        stacked = read_version(store, version) if there else None
        for report in (CUSTOMER, PRODUCT):
            found = (stacked.where(F.col("report") == report) if there
                     else spark.createDataFrame([], "total_amount DECIMAL(21,2)"))
            part = found.agg(F.lit(version).alias("version"), F.lit(report).alias("report"),
                             F.lit("kept" if there else "removed").alias("status"), F.count("*").alias("row_count"),
                             F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
            rows = part if rows is None else rows.unionByName(part)
    return rows


def inactive_customers(sales: DataFrame, register: DataFrame, since: str) -> DataFrame:
    """Registered ids without a sale dated ``since`` or later and not listed by a register file of that time.

    ``register`` carries the date of each row's file as ``listed_on``.
    """
    day = F.lit(since).cast("date")
    listed = (register.where("customer_id is not null").groupBy("customer_id")
              .agg(F.max("listed_on").alias("listed_on")).where(F.col("listed_on").isNull() | (F.col("listed_on") < day)))
    active = sales.where(F.col("sale_date") >= day).select("customer_id").distinct()
    return listed.join(active, "customer_id", "left_anti").select("customer_id")


def store_customer_data(store: VersionedTables, sales: DataFrame, register: DataFrame) -> int:
    """Publish the register and the customer summary, sorted so that a customer's rows lie in few files."""
    return store.publish({REGISTER: register, CUSTOMER: customer_daily_summary(sales, register)}, "customer_id")


def purge_customers(store: VersionedTables, sales: DataFrame, purged: DataFrame) -> int | None:
    """Remove the register rows of ``purged`` ids and their names in the summary; returns the new version.

    Only files that hold a purged customer are rewritten.  Their sales are summed again from ``sales``
    without a name, once however often the customer was registered.  Then all earlier versions are
    deleted, so no file written through ``store`` holds the names any more.  Nothing happens if no
    purged customer is registered.
    """
    checkpoint_root(store.spark)
    purged = purged.select("customer_id").distinct().checkpoint()
    registered = store.read(REGISTER)
    if registered.join(purged, "customer_id", "left_semi").isEmpty():
        return None
    sound, rows = store.split(REGISTER, purged)
    sound_summary, summary = store.split(CUSTOMER, purged)
    nameless = customer_daily_summary(sales.join(purged, "customer_id", "left_semi"), registered.where("false"))
    left = {REGISTER: rows.join(purged, "customer_id", "left_anti").select(registered.columns),
            CUSTOMER: summary.join(purged, "customer_id", "left_anti").select(summary.columns).unionByName(nameless)}
    version = store.publish(left, "customer_id", {REGISTER: sound, CUSTOMER: sound_summary})
    store.clean(keep=1)
    return version
