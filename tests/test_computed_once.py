"""Costly rows that serve several outputs are computed once. Sales and names are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.reports import product_daily_balance
from tillroll.plans import audit, daily_job
from tillroll.session import computed_once
from tillroll.sinks.reports import write_table
from tillroll.sources.feed import decode_sales

LINES = ["0000100004000070000150020250301", "0000200004000070000250020250302", "0000300005000080000350020250302"]


@pytest.fixture()
def counted(spark):
    """A function that lets rows pass and counts them, and its counter."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count(_):
        seen.add(1)
        return True
    return lambda rows: rows.where(count(rows[rows.columns[0]])), seen


def test_rows_are_kept_for_the_block_only(spark, counted):
    count, seen = counted
    rows = count(spark.range(5))
    with computed_once(rows):
        with computed_once(rows):
            assert rows.count() == 5
        assert rows.count() == 5 and seen.value == 5
    assert not rows.storageLevel.useDisk


def test_daily_job_decodes_each_line_once(spark, tmp_path, counted, monkeypatch):
    count, seen = counted
    (tmp_path / "register").mkdir()
    (tmp_path / "register/a.csv").write_text("id,name,birth\n4,Ana,1990-01-01\n")
    (tmp_path / "sales.txt").write_text("\n".join(LINES) + "\n")
    monkeypatch.setattr(daily_job, "decode_sales", lambda lines: count(decode_sales(lines)))
    paths = [str(tmp_path / name) for name in ("register", "sales.txt", "customer", "product")]
    daily_job.run(spark, *paths, fmt="parquet", reconciliation_out=str(tmp_path / "checked"))
    assert seen.value == 3 and daily_job.read_reports(spark, *paths[2:], "parquet").count() == 6


def test_late_batch_is_read_once_for_its_dates(spark, counted):
    count, seen = counted
    sales = decode_sales(spark.createDataFrame([(line,) for line in LINES], "value string"))
    touched = daily_job.sales_of_dates(sales, count(sales.where("sale_id > 1")))
    assert touched.count() == 2 and touched.count() == 2 and seen.value == 2


def test_repair_computes_the_expected_report_once(spark, tmp_path, counted):
    count, seen = counted
    report = product_daily_balance(decode_sales(spark.createDataFrame([(line,) for line in LINES], "value string")))
    write_table(report.where("sale_date = date'2025-03-01'"), str(tmp_path / "report"), "parquet")
    found = audit.repair(spark, str(tmp_path / "report"), count(report), "balance", str(tmp_path / "audit"))
    assert {(r.sale_date.day, r.status, r.repaired_rows) for r in found.collect()} == {(1, "ok", 1), (2, "missing", 2)}
    assert seen.value == 3
