"""Attaching customer names to sales.

The register is joined on customer id with a left outer join, so no sale is
lost.  Two labelling rules exist:

* ``label_unmatched=True`` (the documented rule): a sale whose customer has
  no register row, a NULL id, or a NULL registered name is labelled
  ``UNIDENTIFIED``;
* ``label_unmatched=False`` (the narrow rule): only registered
  NULL names get the label, unmatched sales keep a NULL name.

A customer id registered k times yields k rows per sale, one per register row.

The join strategy is left to adaptive execution: when the register side
turns out small at runtime it is broadcast, otherwise a shuffle join with
skew splitting runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import UNIDENTIFIED


#: Largest table that is broadcast on purpose.
BROADCAST_BYTES = 32 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int) -> DataFrame:
    """``df`` with a broadcast hint if its rows, written as JSON, take at most ``max_bytes``.

    The rows are read once to measure them, so pass a table that is cheap to read.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def name_lookup(register: DataFrame, label_unmatched: bool = True) -> DataFrame:
    """Register rows usable for matching: non-NULL id, name labelled if NULL."""
    reg = register.where(F.col("customer_id").isNotNull())
    return reg.select("customer_id", F.coalesce(F.col("name"), F.lit(UNIDENTIFIED)).alias("name"))


def enrich_sales(sales: DataFrame, register: DataFrame, label_unmatched: bool = True) -> DataFrame:
    """Every sale with the registered name(s) of its customer."""
    lookup = name_lookup(register).withColumnRenamed("customer_id", "_rid")
    joined = sales.join(lookup, sales["customer_id"] == lookup["_rid"], "left")
    name = F.col("name")
    if label_unmatched:
        name = F.coalesce(name, F.lit(UNIDENTIFIED))
    return joined.select(*[sales[c] for c in sales.columns if c != "name"], name.alias("name"))


def name_multiplicity(register: DataFrame) -> DataFrame:
    """(customer_id, name, copies): how many register rows give an id each name."""
    return name_lookup(register).groupBy("customer_id", "name").agg(F.count(F.lit(1)).alias("copies"))
