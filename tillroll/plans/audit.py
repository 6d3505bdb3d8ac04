"""Checking written reports against the feed, date by date, and repairing what is wrong.

Stored and expected rows are compared as multisets: each row is reduced to a fingerprint, and the
fingerprints of a date are added up.  So a date costs one row on each side, whatever it holds, and a
changed value, a lost row or a repeated one all show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, computed_once
from tillroll.sinks.reports import read_table, write_table

AUDIT_COLUMNS = ("report", "sale_date", "status", "stored_rows", "expected_rows", "repaired_rows", "stored_total", "expected_total")


def date_fingerprints(report: DataFrame) -> DataFrame:
    """Rows, exact total and two sums of row fingerprints per date; equal rows count as often as they occur."""
    columns = [F.col(c) for c in sorted(report.columns)]
    # The hash passes over NULLs, so which columns are NULL is hashed as well.
    marks = [F.sum(F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")) for seed in (1, 2)]
    return report.groupBy("sale_date").agg(
        F.count("*").alias("rows"), F.sum("total_amount").cast("decimal(38,2)").alias("total"), F.array(*marks).alias("marks"))


def audit(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per date that is stored or expected, NULL included, with its status.

    ``missing`` dates are not stored, ``unexpected`` ones should not be, ``different`` ones differ in
    a value or in how often a row occurs; the rest is ``ok``.
    """
    s, e = date_fingerprints(stored).alias("s"), date_fingerprints(expected.select(stored.columns)).alias("e")
    joined = s.join(e, F.col("s.sale_date").eqNullSafe(F.col("e.sale_date")), "full")
    status = (F.when(F.col("s.rows").isNull(), "missing").when(F.col("e.rows").isNull(), "unexpected")
              .when((F.col("s.rows") != F.col("e.rows")) | (F.col("s.marks") != F.col("e.marks")), "different").otherwise("ok"))
    count = lambda side: F.coalesce(F.col(f"{side}.rows"), F.lit(0)).alias(f"{'stored' if side == 's' else 'expected'}_rows")
    return joined.select(F.coalesce("s.sale_date", "e.sale_date").alias("sale_date"), status.alias("status"), count("s"), count("e"),
                         F.col("s.total").alias("stored_total"), F.col("e.total").alias("expected_total"))


def repair(spark: SparkSession, path: str, expected: DataFrame, report: str, audit_path: str, fmt: str = "parquet") -> DataFrame:
    """Audit the report written at ``path``, rewrite the dates that fail, and store the audit.

    Dates that should not exist are emptied; files of sound dates are not touched.  ``expected`` is
    computed once, however many dates fail.  Returns the audit
    with ``repaired_rows``, the rows of each date read back afterwards.
    """
    checkpoint_root(spark)
    with computed_once(expected):
        found = audit(read_table(spark, path, expected.schema, fmt), expected).checkpoint()
        wrong = found.where("status <> 'ok'").select("sale_date", "status")
        # A report has one row per day here, so these lists stay short at any feed size.
        emptied = [r.sale_date and str(r.sale_date) for r in wrong.where("status = 'unexpected'").collect()]
        if not wrong.isEmpty():
            dates = F.broadcast(wrong.select(F.col("sale_date").alias("wrong_date")))
            rows = expected.join(dates, F.col("sale_date").eqNullSafe(F.col("wrong_date")), "left_semi")
            write_table(rows, path, fmt, overwrite="partitions", emptied=emptied)
    repaired = (read_table(spark, path, expected.schema, fmt).groupBy(F.col("sale_date").alias("own_date"))
                .agg(F.count("*").alias("repaired_rows")))
    result = (found.join(repaired, F.col("sale_date").eqNullSafe(F.col("own_date")), "left")
              .withColumn("report", F.lit(report)).withColumn("repaired_rows", F.coalesce("repaired_rows", F.lit(0))).select(*AUDIT_COLUMNS))
    write_table(result, audit_path, "parquet", partition_by=None)
    return read_table(spark, audit_path, result.schema)
