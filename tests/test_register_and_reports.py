"""Register parsing, enrichment labels and report metrics on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import UNIDENTIFIED
from tillroll.operators import reports
from tillroll.operators.enrich import enrich_sales
from tillroll.sources.register import parse_register_lines, read_register_csv

# Register lines made up for the test (names and dates are invented).
REGISTER = [
    "id,nome,nascimento\r",
    "1,Ana,1990-01-01\r",
    "x,Bia,nope\r",
    "3,,1990-01-01\r",
    '4,"",1990-01-01\r',
    "5,Eva\r",
    "6,Gil,1990-01-01,extra\r",
    "\r",
    '7,"Silva, Rui",1980-02-02\r',
    " 8,Spacey,1980-02-02\r",
    "9,  two  spaces ,1980-02-02\r",
    "   \r",
]


def reg_lines(spark, lines=REGISTER, name="register_20221231_000.csv"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_register_scan(spark):
    got = [tuple(r) for r in parse_register_lines(reg_lines(spark)).select("customer_id", "name", "birth_date").collect()]
    assert got == [(1, "Ana", "1990-01-01"), (None, "Bia", "nope"), (3, None, "1990-01-01"),
                   (4, None, "1990-01-01"), (5, "Eva", None), (6, "Gil", "1990-01-01"),
                   (7, "Silva, Rui", "1980-02-02"), (None, "Spacey", "1980-02-02"),
                   (9, "  two  spaces ", "1980-02-02"), (None, None, None)]


def test_csv_reader_matches_line_parser(spark, tmp_path):
    path = tmp_path / "register_20221231_000.csv"
    path.write_text("\n".join(REGISTER[:7] + REGISTER[8:11]) + "\n", encoding="utf-8")
    got = [tuple(r) for r in read_register_csv(spark, str(path)).collect()]
    expected = [tuple(r) for r in parse_register_lines(reg_lines(spark, REGISTER[:7] + REGISTER[8:11]))
                .select("customer_id", "name", "birth_date").collect()]
    assert got == expected


SALES_SCHEMA = "sale_id int, customer_id int, product_id int, amount decimal(10,2), sale_date date"
D = dt.date(2023, 3, 1)


def sales_df(spark, rows):
    return spark.createDataFrame([(s, c, 10001, None if a is None else Decimal(a), D) for s, c, a in rows], SALES_SCHEMA)


# Customers and sales made up for the test, one case per rule.
CASE_REGISTER = [(1, "Ana"), (2, "Ana"), (3, None), (4, "Bia"), (4, "Bia"), (5, "Caio"), (5, "Davi"),
                 (6, "Eva"), (7, "Gil"), (8, "Ivo"), (9, "Lia"), (None, "Noa")]
CASE_SALES = [(1, 1, "0.02"), (2, 1, "0.03"), (3, 2, "-0.02"), (4, 2, "-0.03"), (5, 3, "10.00"), (6, 4, "10.00"),
              (7, 5, "10.00"), (None, 6, "10.00"), (8, 6, "20.00"), (9, 7, None), (10, 8, "1.00"), (10, 8, "3.00"),
              (11, 998, "5.00"), (12, 999, "6.00"), (13, None, "7.00")]


def case_register(spark):
    return spark.createDataFrame(CASE_REGISTER, "customer_id int, name string")


def summary_rows(df):
    return {(r.customer_id, r.name): (r.total_amount, r.sale_count, r.avg_ticket) for r in df.collect()}


def dec(x):
    return None if x is None else Decimal(x)


def test_customer_summary_documented_labels(spark):
    got = summary_rows(reports.customer_daily_summary(sales_df(spark, CASE_SALES), case_register(spark)))
    assert got == {
        (1, "Ana"): (dec("0.05"), 2, dec("0.03")), (2, "Ana"): (dec("-0.05"), 2, dec("-0.03")),
        (3, UNIDENTIFIED): (dec("10.00"), 1, dec("10.00")), (4, "Bia"): (dec("20.00"), 2, dec("10.00")),
        (5, "Caio"): (dec("10.00"), 1, dec("10.00")), (5, "Davi"): (dec("10.00"), 1, dec("10.00")),
        (6, "Eva"): (dec("30.00"), 1, dec("15.00")), (7, "Gil"): (None, 1, None),
        (8, "Ivo"): (dec("4.00"), 2, dec("2.00")), (998, UNIDENTIFIED): (dec("5.00"), 1, dec("5.00")),
        (999, UNIDENTIFIED): (dec("6.00"), 1, dec("6.00")), (None, UNIDENTIFIED): (dec("7.00"), 1, dec("7.00")),
    }


def test_customer_summary_code_labels(spark):
    got = summary_rows(reports.customer_daily_summary(sales_df(spark, CASE_SALES), case_register(spark),
                                                      label_unmatched=False))
    assert (3, UNIDENTIFIED) in got and (998, None) in got and (999, None) in got and (None, None) in got


def test_row_level_enrichment_agrees_with_summary(spark):
    sales, reg = sales_df(spark, CASE_SALES), case_register(spark)
    for label in (True, False):
        direct = reports.summarize(enrich_sales(sales, reg, label), ["customer_id", "name", "sale_date"])
        assert summary_rows(direct) == summary_rows(reports.customer_daily_summary(sales, reg, label))


def test_average_rounds_half_up_twice(spark):
    # 50.00 over 10,001 sales of 0.00 and one of 50.00: the mean 0.004999... rounds to 0.005000, then to 0.01
    rows = [(i, 1, "0.00") for i in range(10000)] + [(10000, 1, "50.00")]
    got = reports.product_daily_balance(sales_df(spark, rows)).collect()[0]
    assert got.avg_ticket == Decimal("0.01") and got.total_amount == Decimal("50.00")


def test_small_reports(spark):
    # names and sales made up for the test
    reg = spark.createDataFrame([(4, "Inês Prado")], "customer_id int, name string")
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    sales = spark.createDataFrame([(1, 4, 20417, Decimal("173.50"), d1), (2, 4, 20418, Decimal("27.25"), d1),
                                   (3, 812, 20417, Decimal("88.00"), d2), (4, 812, 20417, Decimal("12.01"), d2)],
                                  SALES_SCHEMA)
    assert {tuple(r) for r in reports.customer_daily_summary(sales, reg).collect()} == {
        (4, "Inês Prado", d1, Decimal("200.75"), 2, Decimal("100.38")),
        (812, UNIDENTIFIED, d2, Decimal("100.01"), 2, Decimal("50.01"))}
    assert {tuple(r) for r in reports.product_daily_balance(sales).collect()} == {
        (20417, d1, Decimal("173.50"), 1, Decimal("173.50")), (20418, d1, Decimal("27.25"), 1, Decimal("27.25")),
        (20417, d2, Decimal("100.01"), 2, Decimal("50.01"))}


def test_broadcast_only_under_a_measured_size(spark):
    from tillroll.operators.enrich import bounded_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(bounded_broadcast(small, 1000), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        refused = big.join(bounded_broadcast(small, 5), "k")
        assert "BroadcastHashJoin" not in refused._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == refused.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
