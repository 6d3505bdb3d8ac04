"""Partitioned writes, overwrite modes, compaction and the end-to-end daily job."""

import datetime as dt
import os
import warnings
from decimal import Decimal

import pytest

from tillroll import UNIDENTIFIED
from tillroll.plans import daily_job
from tillroll.sinks.reports import compact, read_date_range, read_table, write_table
from tillroll.sources.feed import decode_sales, read_feed_files

SCHEMA = "customer_id int, name string, sale_date date, total_amount decimal(21,2), sale_count bigint, avg_ticket decimal(11,2)"
D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
# Report rows made up for the test, with names that stress CSV quoting.
ROWS = [(4, "Inês Prado", D1, Decimal("201.00"), 2, Decimal("100.50")),
        (2, ' "Quoted", name ', D1, Decimal("1.00"), 1, Decimal("1.00")),
        (812, UNIDENTIFIED, D2, Decimal("88.00"), 1, Decimal("88.00")),
        (3, "é decomposed" + "x" * 300, None, Decimal("5.00"), 1, Decimal("5.00"))]


def folders(path):
    return sorted(d for d in os.listdir(path)
                  if not d.startswith(("_", ".")) and os.path.isdir(os.path.join(path, d)))


def newest(path):
    """Folder of the last version written to a report."""
    return os.path.join(path, "data", max(folders(os.path.join(path, "data"))))


def data_files(path):
    return [f for f in os.listdir(path) if not f.startswith(("_", "."))]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_partitioned_write_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = str(tmp_path / "out")
    write_table(df, out, fmt)
    write_table(df, out, fmt)
    last = newest(out)
    assert folders(last) == ["sale_date=2025-03-01", "sale_date=2025-03-02", "sale_date=__HIVE_DEFAULT_PARTITION__"]
    for d in folders(last):
        assert len(data_files(os.path.join(last, d))) == 1
    back = read_table(spark, out, SCHEMA, fmt).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    if fmt == "csv":
        day = os.path.join(last, "sale_date=2025-03-02")
        first = os.path.join(day, data_files(day)[0])
        assert open(first, encoding="utf-8").readline().startswith("customer_id,name")


def test_overwrite_modes(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    only_d1 = spark.createDataFrame([(5, "New", D1, Decimal("9.00"), 1, Decimal("9.00"))], SCHEMA)
    for mode, kept in (("all", []), ("partitions", [(812, D2), (3, None)])):
        out = str(tmp_path / mode)
        write_table(df, out, "parquet")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if mode == "all" else "static")
        try:
            write_table(only_d1, out, "parquet", overwrite=mode)
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        rows = read_table(spark, out, SCHEMA).select("customer_id", "sale_date").collect()
        assert sorted(map(tuple, rows), key=str) == sorted([(5, D1), *kept], key=str)
        # The dates without a value can be replaced on their own, and by nothing at all.
        write_table(df.where("customer_id = 3"), out, "parquet", overwrite="partitions")
        assert read_table(spark, out, SCHEMA).where("sale_date is null").count() == 1
        write_table(df.where("false"), out, "parquet", overwrite="all")
        assert read_table(spark, out, SCHEMA).count() == 0


def test_stopped_write_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "report")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_table(df, out, "parquet")
    reader = read_table(spark, out, SCHEMA)
    # Stops the next write after its files are complete, just before it is logged.
    with monkeypatch.context() as patched:
        patched.setattr("tillroll.sinks.reports._read_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_table(df.limit(1), out, "parquet")
    assert read_table(spark, out, SCHEMA).count() == len(ROWS)
    compact(spark, out, SCHEMA)
    write_table(df.limit(1), out, "parquet")
    assert read_table(spark, out, SCHEMA).count() == 1
    assert reader.count() == len(ROWS)  # a reader that started earlier still finishes


def test_bad_format_and_partition(spark, tmp_path):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    out = str(tmp_path / "keep")
    write_table(df, out, "parquet")
    for fmt in ("CSV", "json", "parquett"):
        with pytest.raises(ValueError):
            write_table(df, out, fmt)
    assert len(folders(os.path.join(out, "data"))) == 1
    flat = str(tmp_path / "flat")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        write_table(df, flat, "parquet", partition_by="no_such_column")
    assert any("not in the data" in str(w.message) for w in caught)
    assert folders(newest(flat)) == [] and data_files(newest(flat))


def test_date_range_read_prunes(spark, tmp_path):
    out = str(tmp_path / "rng")
    write_table(spark.createDataFrame(ROWS, SCHEMA), out, "parquet")
    df = read_date_range(spark, out, SCHEMA, "2025-03-02", "2025-03-31")
    assert [r.customer_id for r in df.collect()] == [812]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-03-02" in plan


def test_compaction_leaves_one_file_per_date(spark, tmp_path):
    rows = [(i, f"n{i}", D1 if i % 2 else D2, Decimal("1.00"), 1, Decimal("1.00")) for i in range(200)]
    out = str(tmp_path / "frag")
    write_table(spark.createDataFrame(rows, SCHEMA), out, "parquet", files_per_partition=8)
    assert len(data_files(os.path.join(newest(out), "sale_date=2025-03-01"))) > 1
    compact(spark, out, SCHEMA)
    for d in folders(newest(out)):
        assert len(data_files(os.path.join(newest(out), d))) == 1
    assert sorted(map(tuple, read_table(spark, out, SCHEMA).select("customer_id", "name", "sale_date",
                  "total_amount", "sale_count", "avg_ticket").collect())) == sorted(rows)


RECONCILIATION = ("sale_date date, feed_total decimal(38,2), customer_total decimal(38,2), "
                  "product_total decimal(38,2), customer_matches boolean, product_matches boolean")


def write_inputs(tmp_path):
    reg = tmp_path / "register"
    reg.mkdir()
    # invented register and sales files
    (reg / "register_20221231_000.csv").write_text("a,b,c\r\n4,Inês Prado,1990-01-01\r\n", encoding="utf-8")
    sales = tmp_path / "sales"
    sales.mkdir()
    (sales / "pos0001_20250301_1.txt").write_text(
        "0000100004204170001735020250301\r\n0000200004204180000275020250301\r\n", encoding="utf-8")
    (sales / "pos0001_20250302_1.txt").write_text("0000300812204170000880020250302\n", encoding="utf-8")
    return str(reg), str(sales)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_daily_job_end_to_end(spark, tmp_path, fmt):
    reg, sales = write_inputs(tmp_path)
    cust, prod = str(tmp_path / "cust"), str(tmp_path / "prod")
    daily_job.run(spark, reg, sales, cust, prod, fmt=fmt, reconciliation_out=str(tmp_path / "recon"))
    got = {tuple(r) for r in daily_job.read_reports(spark, cust, prod, fmt).collect()}
    assert got == {
        ("customer_summary", 4, "Inês Prado", None, D1, Decimal("201.00"), 2, Decimal("100.50")),
        ("customer_summary", 812, UNIDENTIFIED, None, D2, Decimal("88.00"), 1, Decimal("88.00")),
        ("product_balance", None, None, 20417, D1, Decimal("173.50"), 1, Decimal("173.50")),
        ("product_balance", None, None, 20418, D1, Decimal("27.50"), 1, Decimal("27.50")),
        ("product_balance", None, None, 20417, D2, Decimal("88.00"), 1, Decimal("88.00")),
    }
    recon = read_table(spark, str(tmp_path / "recon"), RECONCILIATION).collect()
    assert all(r.customer_matches and r.product_matches for r in recon) and len(recon) == 2


def test_daily_job_missing_input_raises_and_keeps_output(spark, tmp_path):
    reg, sales = write_inputs(tmp_path)
    cust, prod = str(tmp_path / "cust"), str(tmp_path / "prod")
    daily_job.run(spark, reg, sales, cust, prod, fmt="parquet")
    with pytest.raises(Exception):
        daily_job.run(spark, reg, str(tmp_path / "missing"), cust, prod, fmt="parquet")
    with pytest.raises(ValueError):
        daily_job.run(spark, reg, sales, cust, prod, fmt="CSV")
    assert daily_job.read_reports(spark, cust, prod, "parquet").count() == 5


def test_reconciliation_flags_a_damaged_date(spark, tmp_path):
    reg, sales_path = write_inputs(tmp_path)
    cust, prod = str(tmp_path / "cust"), str(tmp_path / "prod")
    daily_job.run(spark, reg, sales_path, cust, prod, fmt="parquet")
    damaged = (read_table(spark, prod, daily_job.PRODUCT_BALANCE_SCHEMA)
               .where("sale_date = date'2025-03-01' and product_id = 20417"))
    write_table(damaged, prod, "parquet", overwrite="partitions")
    sales = decode_sales(read_feed_files(spark, sales_path))
    checked = daily_job.reconcile_written(spark, sales, cust, prod, str(tmp_path / "recon"), "parquet")
    assert {(r.sale_date, r.customer_matches, r.product_matches) for r in checked.collect()} == {
        (D1, True, False), (D2, True, True)}


def test_late_rerun_reads_only_touched_dates(spark, tmp_path):
    schema = "sale_id int, customer_id int, product_id int, amount decimal(10,2), sale_date date"
    rows = [(1, 1, 1, Decimal("1.00"), D1), (2, 1, 1, Decimal("2.00"), D2), (3, 1, 1, Decimal("3.00"), None)]
    spark.createDataFrame(rows, schema).write.partitionBy("sale_date").parquet(str(tmp_path / "typed"))
    typed = spark.read.schema(schema).parquet(str(tmp_path / "typed"))
    for batch, expected in ((rows[1:], {2, 3}), (rows[:1], {1})):
        batch_path = str(tmp_path / f"batch{len(batch)}")
        spark.createDataFrame(batch, schema).write.parquet(batch_path)
        touched = daily_job.sales_of_dates(typed, spark.read.parquet(batch_path))
        assert "dynamicpruning" in touched._jdf.queryExecution().executedPlan().toString().lower()
        assert {r.sale_id for r in touched.collect()} == expected


def test_command_line_daily(spark, tmp_path):
    from tillroll.__main__ import main
    reg, sales = write_inputs(tmp_path)
    cust, prod = str(tmp_path / "c"), str(tmp_path / "p")
    main(["daily", "--register", reg, "--sales", sales, "--customer-out", cust, "--product-out", prod,
          "--format", "parquet", "--narrow-labels"])
    rows = {tuple(r) for r in daily_job.read_reports(spark, cust, prod, "parquet")
            .where("report = 'customer_summary'").select("customer_id", "name").collect()}
    assert rows == {(4, "Inês Prado"), (812, None)}
