"""The daily reports and their roll-ups.

All reports share the metrics of :mod:`tillroll.functions.money`.  Sales are
first reduced to mergeable partials per (key, date); joins and roll-ups then
work on those partials.  This keeps a hot key (the walk-in counter account
holds a tenth of all lines) from reaching a join or a window as raw rows:
after the map-side partial aggregation it is one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import UNIDENTIFIED
from tillroll.functions.money import WIDE_TOTAL_TYPE, final_metrics, partial_metrics, scaled_partials
from tillroll.operators.enrich import name_multiplicity

CUSTOMER_SUMMARY_COLUMNS = ("customer_id", "name", "sale_date", "total_amount", "sale_count", "avg_ticket")
PRODUCT_BALANCE_COLUMNS = ("product_id", "sale_date", "total_amount", "sale_count", "avg_ticket")


def summarize(df: DataFrame, keys, amount: str = "amount", sale_id: str = "sale_id",
              total_type: str = "decimal(21,2)") -> DataFrame:
    """Total, count and average ticket per group; NULL keys form their own groups."""
    keys = list(keys)
    return (df.groupBy(*keys).agg(*partial_metrics(amount, sale_id))
            .select(*keys, *final_metrics(total_type)))


def partials(df: DataFrame, keys) -> DataFrame:
    """Mergeable partials (sum_amount, n_amounts, n_sale_ids) per group."""
    return df.groupBy(*keys).agg(*partial_metrics())


def finish(df: DataFrame, keys, total_type: str = "decimal(21,2)") -> DataFrame:
    return df.select(*keys, *final_metrics(total_type))


def customer_summary_from_partials(daily: DataFrame, register: DataFrame,
                                   label_unmatched: bool = True) -> DataFrame:
    """Customer daily summary from (customer_id, sale_date) partials and the register.

    Each (customer_id, name) of the register carries its number of register
    rows, which multiplies that customer's metrics exactly as a row-level
    join would.  Unregistered ids keep their own id and get the label (or
    NULL under the narrow rule).
    """
    names = name_multiplicity(register).withColumnRenamed("customer_id", "_rid")
    joined = daily.join(names, daily["customer_id"] == names["_rid"], "left")
    fallback = F.lit(UNIDENTIFIED) if label_unmatched else F.lit(None).cast("string")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    return joined.select(
        daily["customer_id"],
        F.when(F.col("_rid").isNull(), fallback).otherwise(F.col("name")).alias("name"),
        daily["sale_date"],
        *scaled_partials(copies),
    ).select("customer_id", "name", "sale_date", *final_metrics())


def customer_daily_summary(sales: DataFrame, register: DataFrame, label_unmatched: bool = True) -> DataFrame:
    """Total, count and average ticket per customer, name and sale date."""
    daily = partials(sales, ["customer_id", "sale_date"])
    return customer_summary_from_partials(daily, register, label_unmatched)


def product_daily_balance(sales: DataFrame) -> DataFrame:
    """Total, count and average ticket per product and sale date; no join."""
    return summarize(sales, ["product_id", "sale_date"])


def daily_totals(sales: DataFrame) -> DataFrame:
    """All sales per sale date, with the number of distinct customers."""
    return (sales.groupBy("sale_date")
            .agg(*partial_metrics(), F.countDistinct("customer_id").alias("customers"))
            .select("sale_date", *final_metrics(), "customers"))


def month_of(date_col) -> F.Column:
    return F.trunc(date_col, "month")


def customer_month_summary(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Customer summary per calendar month (metrics from sale rows, not daily values)."""
    monthly = sales.withColumn("sale_date", month_of(F.col("sale_date")))
    return (customer_daily_summary(monthly, register)
            .withColumnRenamed("sale_date", "month"))


def product_month_balance(sales: DataFrame) -> DataFrame:
    return summarize(sales.withColumn("month", month_of(F.col("sale_date"))), ["product_id", "month"])


def customer_lifetime_totals(sales: DataFrame) -> DataFrame:
    """All-time metrics and activity span per customer id, names ignored."""
    return (sales.groupBy("customer_id")
            .agg(*partial_metrics(),
                 F.min("sale_date").alias("first_sale_date"),
                 F.max("sale_date").alias("last_sale_date"),
                 F.countDistinct("sale_date").alias("active_days"))
            .select("customer_id", *final_metrics(WIDE_TOTAL_TYPE),
                    "first_sale_date", "last_sale_date", "active_days"))


def product_lifetime_totals(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("product_id")
            .agg(*partial_metrics(),
                 F.min("sale_date").alias("first_sale_date"),
                 F.max("sale_date").alias("last_sale_date"),
                 F.countDistinct("customer_id").alias("customers"))
            .select("product_id", *final_metrics(WIDE_TOTAL_TYPE),
                    "first_sale_date", "last_sale_date", "customers"))


def product_cumulative_balance(balance: DataFrame) -> DataFrame:
    """Each product day with its running total and count since the product's first sale.

    The window runs over daily rows, so a product's partition holds at most
    one row per date, whatever its sales volume.
    """
    w = (Window.partitionBy("product_id").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = balance.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
    return days.select(
        "product_id", "sale_date",
        F.col("total_amount").alias("daily_total"),
        F.col("sale_count").alias("daily_count"),
        F.sum("total_amount").over(w).cast(WIDE_TOTAL_TYPE).alias("cumulative_total"),
        F.sum("sale_count").over(w).cast("bigint").alias("cumulative_count"),
    )


def top_customers_per_day(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total per sale date (ties by lower id)."""
    totals = (sales.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("sale_date", "customer_id")
              .agg(F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("total"))
              .where(F.col("total").isNotNull()))
    w = Window.partitionBy("sale_date").orderBy(F.desc("total"), F.asc("customer_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sale_date", F.col("rank").cast("int"), "customer_id", "total"))


def top_products_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    totals = (sales.withColumn("month", month_of(F.col("sale_date")))
              .where(F.col("month").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("month", "product_id")
              .agg(F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("total"),
                   F.count("sale_id").alias("sale_count"))
              .where(F.col("total").isNotNull()))
    w = Window.partitionBy("month").orderBy(F.desc("total"), F.asc("product_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "product_id", "total", "sale_count"))


def date_totals(report: DataFrame, name: str) -> DataFrame:
    return report.groupBy("sale_date").agg(F.sum("total_amount").cast(WIDE_TOTAL_TYPE).alias(name))


def reconcile(sales: DataFrame, customer_summary: DataFrame, product_balance: DataFrame) -> DataFrame:
    """Per sale date: feed total against the totals of both reports."""
    feed = sales.groupBy("sale_date").agg(F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("feed_total"))
    cust = date_totals(customer_summary, "customer_total").withColumnRenamed("sale_date", "_cd")
    prod = date_totals(product_balance, "product_total").withColumnRenamed("sale_date", "_pd")
    out = (feed.join(cust, feed["sale_date"].eqNullSafe(cust["_cd"]), "left")
           .join(prod, feed["sale_date"].eqNullSafe(prod["_pd"]), "left"))
    return out.select(
        "sale_date", "feed_total", "customer_total", "product_total",
        F.col("customer_total").eqNullSafe(F.col("feed_total")).alias("customer_matches"),
        F.col("product_total").eqNullSafe(F.col("feed_total")).alias("product_matches"),
    )


def store_daily_totals(sales_with_file: DataFrame) -> DataFrame:
    """Metrics per store (from the feed file name) and sale date, with files and lines counted.

    Stores are read from the file names, so every line, dated or not, counts
    under the store that delivered it.
    """
    from tillroll.sources.feed import FEED_NAME_RE
    store = F.regexp_extract(F.col("feed_file"), FEED_NAME_RE, 1)
    return (sales_with_file.withColumn("store_code", F.when(store != "", store))
            .groupBy("store_code", "sale_date")
            .agg(*partial_metrics(), F.count(F.lit(1)).alias("lines"), F.countDistinct("feed_file").alias("files"))
            .select("store_code", "sale_date", *final_metrics(), "lines", "files"))


def product_weekday_profile(sales: DataFrame) -> DataFrame:
    """Per product and weekday (1 = Sunday): dates sold, lines, total and mean daily total.

    A planning view: what a typical Monday looks like for each product.
    The mean daily total is over dates with sales of that product.
    """
    daily = (sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product_id", "sale_date")
             .agg(F.sum("amount").alias("day_total"), F.count(F.lit(1)).alias("lines")))
    return (daily.groupBy("product_id", F.dayofweek("sale_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("dates"), F.sum("lines").alias("lines"),
                 F.sum("day_total").cast(WIDE_TOTAL_TYPE).alias("total_amount"),
                 F.round(F.sum("day_total") / F.count("day_total"), 2).cast("decimal(21,2)")
                 .alias("mean_daily_total")))


def customer_first_purchase_cohorts(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated sale, followed month by month.

    Sales are first reduced to one row per (customer, month); the cohort is
    the minimum month over a customer's rows (a window holding at most one
    row per month), then cohorts are summed per month.
    """
    monthly = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
               .groupBy("customer_id", month_of(F.col("sale_date")).alias("month"))
               .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("lines")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_month", cohort)
    return (tagged.groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("spend").cast(WIDE_TOTAL_TYPE).alias("total_amount"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .select("cohort_month", "month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customers", "total_amount", "lines"))


def month_postings(sales: DataFrame) -> DataFrame:
    """Product sales by the month they are posted to, which never changes once that month is closed.

    ``sales`` carries ``received_at``.  A month closes at 00:00 UTC on the 2nd of the next one.  Sales
    received in time are posted to their own month, all others, undated ones included, to the earliest
    month that was open when they came.  So a month's postings depend only on files received before
    its close.
    """
    open_month = F.trunc(F.col("received_at") - F.expr("interval 1 day"), "month")
    own = month_of(F.col("sale_date"))
    return (sales.groupBy(F.greatest(own, open_month).alias("posting_month"), own.alias("sale_month"), "product_id")
            .agg(F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("total_amount"), F.count("sale_id").alias("sale_count")))


def day_completeness(sales: DataFrame) -> DataFrame:
    """For each calendar day, when every store expected that day had delivered, and its total then and in the end.

    ``sales`` carries ``feed_file`` and ``received_at``.  A store is expected on every day from its
    first to its last business day; a day is complete when the last expected store's first file has
    come.  Totals go by sale date, whatever file brought the sale.
    """
    from tillroll.sources.feed import FEED_NAME_RE, business_day
    sales = sales.withColumn("business_day", business_day(F.col("feed_file")))
    files = (sales.where("business_day is not null")
             .groupBy(F.regexp_extract("feed_file", FEED_NAME_RE, 1).alias("store"), "business_day")
             .agg(F.min("received_at").alias("delivered_at")))
    span = files.agg(F.min("business_day").alias("first"), F.max("business_day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("business_day"))
    expected = (files.groupBy("store").agg(F.min("business_day").alias("first"), F.max("business_day").alias("last"))
                .select("store", F.explode(F.sequence("first", "last")).alias("business_day")))
    days = (calendar.join(expected.join(files, ["store", "business_day"], "left"), "business_day", "left").groupBy("business_day")
            .agg(F.count("store").alias("expected_stores"), F.count("delivered_at").alias("delivered_stores"),
                 F.max("delivered_at").alias("last_delivery")))
    complete = (F.col("expected_stores") > 0) & (F.col("expected_stores") == F.col("delivered_stores"))
    days = days.select("business_day", "expected_stores", "delivered_stores", F.when(complete, F.col("last_delivery")).alias("complete_at"))
    # Sales of a day that came at one moment are one row, so the moment of completeness meets few rows.
    moments = (sales.where("sale_date is not null").groupBy("sale_date", "received_at")
               .agg(F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("amount")))
    then = F.when(F.col("received_at") <= F.col("complete_at"), F.col("amount"))
    return (days.join(moments, F.col("business_day") == F.col("sale_date"), "left")
            .groupBy("business_day", "expected_stores", "delivered_stores", "complete_at")
            .agg(F.sum(then).cast(WIDE_TOTAL_TYPE).alias("total_at_completion"), F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("final_total")))
