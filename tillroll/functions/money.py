"""Report metrics with exact decimal money.

Every report carries the same three metrics over a group of sales:

* ``total_amount``: exact sum of non-NULL amounts (NULL if none);
* ``sale_count``: rows with a non-NULL sale id (not rows, not distinct ids);
* ``avg_ticket``: mean of non-NULL amounts rounded half-up to 6 places, then
  that rounded half-up to 2 (so it need not equal total / count).

They are kept as mergeable partials (sum, count of amounts, count of sale
ids) so that a report can be pre-aggregated below a join, merged across
stream batches, or rolled up from days to months without re-reading sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(21,2)"
AVG_TYPE = "decimal(11,2)"
WIDE_TOTAL_TYPE = "decimal(38,2)"

PARTIAL_COLUMNS = ("sum_amount", "n_amounts", "n_sale_ids")


def partial_metrics(amount: str = "amount", sale_id: str = "sale_id") -> list[Column]:
    """Aggregate expressions producing the mergeable partials from sale rows."""
    return [
        F.sum(amount).cast(WIDE_TOTAL_TYPE).alias("sum_amount"),
        F.count(amount).alias("n_amounts"),
        F.count(sale_id).alias("n_sale_ids"),
    ]


def merge_partials() -> list[Column]:
    """Aggregate expressions merging partial rows into one."""
    return [
        F.sum("sum_amount").cast(WIDE_TOTAL_TYPE).alias("sum_amount"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("n_sale_ids").alias("n_sale_ids"),
    ]


def scaled_partials(factor: Column) -> list[Column]:
    """Partials multiplied by a row multiplicity (a repeated register id)."""
    return [
        (F.col("sum_amount") * factor).cast(WIDE_TOTAL_TYPE).alias("sum_amount"),
        (F.col("n_amounts") * factor).alias("n_amounts"),
        (F.col("n_sale_ids") * factor).alias("n_sale_ids"),
    ]


def mean_ticket(sum_amount: Column, n_amounts: Column) -> Column:
    """Mean rounded half-up to 6 decimals, then half-up to 2; NULL without amounts."""
    mean6 = F.round(sum_amount.cast(WIDE_TOTAL_TYPE) / n_amounts.cast("decimal(20,0)"), 6)
    return F.when(n_amounts > 0, F.round(mean6, 2)).cast(AVG_TYPE)


def final_metrics(total_type: str = TOTAL_TYPE) -> list[Column]:
    """Report columns from the partial columns of the current row."""
    return [
        F.col("sum_amount").cast(total_type).alias("total_amount"),
        F.col("n_sale_ids").cast("bigint").alias("sale_count"),
        mean_ticket(F.col("sum_amount"), F.col("n_amounts")).alias("avg_ticket"),
    ]
