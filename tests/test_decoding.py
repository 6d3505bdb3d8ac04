"""Fixed-width decoding and encoding on hand-built lines."""

from decimal import Decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.fixed_width import SALES_LAYOUT, Field
from tillroll.sinks.fixed_width import encode_rows
from tillroll.sources.feed import classify_lines, decode_sales, strict_guard

# Sales lines made up for the test, covering each kind of defect.
LINES = [
    ("0000100042100010001505020230115", (1, 42, 10001, Decimal("150.50"), dt.date(2023, 1, 15)), None),
    ("9999999999999999999999920240229", (99999, 99999, 99999, Decimal("999999.99"), dt.date(2024, 2, 29)), None),
    ("0000000001100010000199920231231\r", (0, 1, 10001, Decimal("19.99"), dt.date(2023, 12, 31)), None),
    ("000040004210001-000105020230115", (4, 42, 10001, Decimal("-10.50"), dt.date(2023, 1, 15)), None),
    ("00005   42100010001505020230115TAIL", (5, 42, 10001, Decimal("150.50"), dt.date(2023, 1, 15)), None),
    ("00A0600042100010001505020230115", (None, 42, 10001, Decimal("150.50"), dt.date(2023, 1, 15)), "bad_sale_id"),
    ("00007000421000100150.5020230115", (7, 42, 10001, None, dt.date(2023, 1, 15)), "bad_amount"),
    ("0000800042100010001505020230230", (8, 42, 10001, Decimal("150.50"), None), "bad_date"),
    ("0000900042", (9, 42, None, None, None), "short"),
    ("", (None, None, None, None, None), "blank"),
    ("    ", (None, None, None, None, None), "blank"),
    ("00010     100010001505020230115", (10, None, 10001, Decimal("150.50"), dt.date(2023, 1, 15)), "bad_customer_id"),
    ("00011" "99999" "99999" "01000000" "00000000", (11, 99999, 99999, Decimal("10000.00"), None), "bad_date"),
]


@pytest.fixture
def lines(spark):
    rows = [("f.txt", i + 1, text) for i, (text, _, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "feed_file string, line_no int, value string")


def test_decode_null_policy(lines):
    got = {r.line_no: tuple(r)[1:] for r in decode_sales(lines, keep=("line_no",)).collect()}
    assert got == {i + 1: expected for i, (_, expected, _) in enumerate(LINES)}


def test_quarantine_reasons(lines):
    got = {r.line_no: (r.status, r.reason) for r in classify_lines(lines).collect()}
    for i, (_, _, reason) in enumerate(LINES):
        assert got[i + 1] == ("ok" if reason is None else "quarantined", reason)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_fails_whatever_ansi(spark, lines, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="malformed sales line"):
            strict_guard(lines).select("sale_id").collect()
        with pytest.raises(Exception, match="malformed sales line"):
            strict_guard(lines).count()
        clean = lines.where(F.col("line_no") <= 5)
        assert strict_guard(clean).count() == 5
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_encode_round_trip(spark, lines):
    decoded = decode_sales(lines)
    encoded = encode_rows(decoded)
    assert all(len(r.value) == 31 for r in encoded.collect())
    back = decode_sales(encoded)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, decoded.collect()), key=str)
    first = [r.value for r in encode_rows(decode_sales(lines.where("line_no <= 4"))).collect()]
    assert sorted(first) == sorted(t.rstrip("\r") for t, _, _ in LINES[:4])


@pytest.mark.parametrize("row", [(100000, 1, 1, Decimal("1.00"), None), (1, 1, 1, Decimal("1000000.00"), None),
                                 (-1, 1, 1, Decimal("1.00"), None), (1, 1, 1, Decimal("-100000.00"), None)])
def test_encode_overflow_raises(spark, row):
    df = spark.createDataFrame([row], "sale_id int, customer_id int, product_id int, amount decimal(10,2), sale_date date")
    with pytest.raises(Exception, match="does not fit"):
        encode_rows(df).collect()


def test_layout_as_data_changes_one_field(spark, lines):
    layout = [f if f.name != "product_id" else Field("product_id", 11, 3, "int") for f in SALES_LAYOUT]
    base = {r.line_no: r for r in decode_sales(lines, keep=("line_no",)).collect()}
    changed = {r.line_no: r for r in decode_sales(lines, layout, keep=("line_no",)).collect()}
    assert changed[1].product_id == 100 and changed[1].amount == base[1].amount


def test_long_quoted_names_and_trailing_carriage_returns(spark):
    from tillroll.functions.csv_fields import csv_fields
    from tillroll.functions.fixed_width import parse_int
    name = 'x, ""y"" ' * 6000
    row = spark.createDataFrame([(f'17,"{name}",2000-01-01', "1234\r")], "line string, number string").select(
        csv_fields(F.col("line")).alias("fields"), parse_int(F.col("number")).alias("number")).first()
    assert row.fields == ["17", name.replace('""', '"'), "2000-01-01"] and row.number is None


def test_feed_is_read_without_a_shuffle(spark, tmp_path):
    from tillroll.sources.feed import read_feed_table
    spark.range(3).write.parquet(str(tmp_path / "feed"))
    plan = read_feed_table(spark, str(tmp_path / "feed"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_dates_in_any_order_are_real_calendar_days(spark):
    from tillroll.functions.fixed_width import parse_date
    texts = {"yyyyMMdd": ["20240229", "20230229", "00000101", "2024022", "2024-1-1", "99991231"],
             "dd/MM/yyyy": ["29/02/2024", "29022024", "31/04/2024", "01/01/0000"], "yyMMdd": ["240229", "240230"]}
    got = {fmt: [r[0] for r in spark.createDataFrame([(t,) for t in found], "t string").select(parse_date(F.col("t"), fmt)).collect()]
           for fmt, found in texts.items()}
    leap = dt.date(2024, 2, 29)
    assert got == {"yyyyMMdd": [leap, None, None, None, None, dt.date(9999, 12, 31)], "dd/MM/yyyy": [leap, None, None, None], "yyMMdd": [leap, None]}


def test_a_line_is_looked_at_once_for_all_its_fields(lines):
    plan = decode_sales(lines)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("^[0-9]{31}") == 1 and plan.count("endswith") == 1
