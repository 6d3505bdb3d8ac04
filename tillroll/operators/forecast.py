"""Daily revenue forecasts per product from same-weekday history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leading_products(sales: DataFrame, n: int) -> DataFrame:
    """The n products with the largest total amount, ties by lower id (a top-n report)."""
    totals = (sales.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("amount").alias("total"))
              .where(F.col("total").isNotNull()))
    return totals.orderBy(F.desc("total"), F.asc("product_id")).limit(n).select("product_id")


def same_weekday_forecast(daily: DataFrame, products: DataFrame, first_day: str, last_day: str,
                          cutoff: str, weeks: int = 12) -> DataFrame:
    """Predict each product's total on each day from first_day to last_day.

    The prediction for day d is the median of the product's totals on the
    same weekday over the ``weeks`` most recent weeks before ``cutoff``
    (days without sales count as 0).  Daily totals are dominated by rare,
    very large sales; under absolute error the median of several weeks
    resists them, where copying one week or averaging does not.

    ``daily`` holds (product_id, sale_date, total) from training data only.
    """
    grid = products.select("product_id", F.explode(F.sequence(F.lit(first_day).cast("date"),
                                                              F.lit(last_day).cast("date"))).alias("sale_date"))
    cut = F.lit(cutoff).cast("date")
    # the latest same-weekday date before the cutoff: d - 7 * ceil((d - cutoff + 1) / 7)
    weeks_back = F.ceil((F.datediff(F.col("sale_date"), cut) + F.lit(1)) / F.lit(7))
    last_seen = F.date_sub(F.col("sale_date"), (weeks_back * 7).cast("int"))
    history = grid.select("product_id", "sale_date",
                          F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("k"),
                          last_seen.alias("_last"))
    history = history.withColumn("hist_date", F.date_sub(F.col("_last"), (F.col("k") * 7).cast("int")))
    d = daily.select("product_id", F.col("sale_date").alias("hist_date"), "total")
    joined = history.join(d, ["product_id", "hist_date"], "left")
    return (joined.groupBy("product_id", "sale_date")
            .agg(F.median(F.coalesce(F.col("total").cast("double"), F.lit(0.0))).alias("predicted_total")))
