"""Sales amounts that are abnormal for their product and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import BROADCAST_BYTES, bounded_broadcast
from tillroll.session import checkpoint_root


def amount_anomalies(sales: DataFrame, fence: float = 3.0, min_history: int = 30,
                     accuracy: int = 10_000) -> DataFrame:
    """Flag sales outside ``[q1 - fence*IQR, q3 + fence*IQR]`` of their (product, weekday).

    A weekday with fewer than ``min_history`` amounts is judged by the quartiles of all the
    product's days, so no sale goes unjudged.

    Quartiles come from ``percentile_approx``, a mergeable sketch, so a busy
    product never sends its raw amounts to one task.
    """
    dated = sales.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull()
                        & F.col("sale_date").isNotNull()).withColumn("weekday", F.dayofweek("sale_date"))
    quartiles = F.percentile_approx("amount", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    checkpoint_root(sales.sparkSession)
    # One pass over the sales gives both kinds of groups; those of all days have no weekday.
    groups = (dated.groupingSets([["product_id", "weekday"], ["product_id"]], "product_id", "weekday")
              .agg(F.count(F.lit(1)).alias("history"), quartiles.alias("q")).checkpoint())
    whole = groups.where("weekday is null").select("product_id", F.col("history").alias("all_history"), F.col("q").alias("all_q"))
    enough = F.col("history") >= min_history
    stats = (groups.where("weekday is not null").join(whole, "product_id")
             .select("product_id", "weekday", F.when(enough, F.col("history")).otherwise(F.col("all_history")).alias("history"),
                     F.when(enough, F.col("q")).otherwise(F.col("all_q")).alias("q"))
             .select("product_id", "weekday", "history",
                     F.col("q")[0].alias("q1"), F.col("q")[1].alias("median_amount"), F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.select("*", (F.col("q1") - F.lit(fence) * iqr).alias("lower_fence"),
                         (F.col("q3") + F.lit(fence) * iqr).alias("upper_fence"))
    # A row per product and weekday: broadcast unless there are very many products, so that raw sales stay where they are.
    flagged = dated.join(bounded_broadcast(stats.checkpoint(), BROADCAST_BYTES), ["product_id", "weekday"])
    return (flagged.where((F.col("amount") < F.col("lower_fence")) | (F.col("amount") > F.col("upper_fence")))
            .select(*[c for c in ("feed_file", "line_no") if c in sales.columns],
                    "product_id", "sale_date", "weekday", "amount", "median_amount",
                    F.col("lower_fence").cast("decimal(12,2)").alias("lower_fence"),
                    F.col("upper_fence").cast("decimal(12,2)").alias("upper_fence"), "history"))
