"""As-of naming: each sale takes the customer's name valid on its sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import UNIDENTIFIED
from tillroll.functions.money import final_metrics
from tillroll.operators.reports import partials


def summary_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Customer daily summary named from versioned register history.

    Sales are reduced to (customer_id, sale_date) partials first; each
    partial row then meets only its own id's versions through an equi-join
    on customer_id, and the version is picked by the validity interval.  A
    date before the first version takes the first one; a NULL date the last.
    """
    daily = partials(sales, ["customer_id", "sale_date"])
    first_from = F.min("valid_from").over(Window.partitionBy("customer_id"))
    versions = history.select(F.col("customer_id").alias("_hid"), "valid_from", "valid_to",
                              F.col("name").alias("_hname"),
                              (F.col("valid_from") == first_from).alias("_is_first"))
    d = F.col("sale_date")
    in_interval = F.when(
        d.isNull(), F.col("valid_to").isNull()
    ).otherwise(((d >= F.col("valid_from")) | F.col("_is_first"))
                & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    joined = daily.join(versions, (daily["customer_id"] == versions["_hid"]) & in_interval, "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("_hname"), F.lit(UNIDENTIFIED)).alias("name"),
        "sale_date", "sum_amount", "n_amounts", "n_sale_ids",
    ).groupBy("customer_id", "name", "sale_date").agg(
        F.sum("sum_amount").alias("sum_amount"), F.sum("n_amounts").alias("n_amounts"),
        F.sum("n_sale_ids").alias("n_sale_ids")
    ).select("customer_id", "name", "sale_date", *final_metrics())
