"""Sketches and analytics checked against brute force or their quality laws."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import sketches
from tillroll.operators.anomalies import amount_anomalies
from tillroll.plans import jobs


def test_exact_quantiles_brute_force(spark):
    # amounts made up for the test: many ties, refunds, several buckets per product
    rows = [(1 + i % 3, Decimal(((i * 7919) % 500 - 120)) / 4) for i in range(2000)] + [(4, Decimal("5.00"))]
    df = spark.createDataFrame(rows, "product_id int, amount decimal(10,2)")
    got = {r.product_id: tuple(r)[1:] for r in sketches.exact_quantiles(
        df, {"median_amount": 0.5, "p90_amount": 0.9}, bucket_cents=700).collect()}
    by = {}
    for p, a in rows:
        by.setdefault(p, []).append(a)
    for p, xs in by.items():
        xs.sort()
        n = len(xs)
        assert got[p] == (n, xs[math.ceil(0.5 * n) - 1], xs[math.ceil(0.9 * n) - 1])


def test_approx_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    exact = {r.product_id: r for r in jobs.product_amount_quantiles(spark, tables).collect()}
    approx = jobs.product_amount_quantiles_approx(spark, tables).collect()
    amounts = {}
    for r in jobs.sales_decode(spark, tables).where("product_id is not null and amount is not null").collect():
        amounts.setdefault(r.product_id, []).append(r.amount)
    assert {r.product_id for r in approx} == set(exact)
    for r in approx:
        xs = sorted(amounts[r.product_id])
        n = len(xs)
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_distinct_estimate_and_heavy_hitters(spark):
    tables = data_dir("sf0.01")
    sales = jobs.sales_decode(spark, tables)
    exact = {r.sale_date: r.c for r in sales.groupBy("sale_date").agg(F.countDistinct("customer_id").alias("c")).collect()}
    approx = {r.sale_date: r.approx_customers for r in jobs.daily_distinct_customers_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    within5 = sum(1 for d in exact if abs(approx[d] - exact[d]) <= 0.05 * exact[d])
    assert within5 >= 0.95 * len(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.15 * exact[d] for d in exact)
    counts = Counter(r.customer_id for r in sales.select("customer_id").collect() if r.customer_id is not None)
    n = sum(counts.values())
    got = {r.customer_id: r.est_count for r in jobs.customer_heavy_hitters_approx(spark, tables).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(e - counts[c]) <= 0.001 * n for c, e in got.items())


def test_sample_is_repeatable_and_sized(spark):
    tables = data_dir("sf0.01")
    a = {(r.feed_file, r.line_no) for r in jobs.sales_sample_by_date(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/sale_feed.parquet").repartition(7)
    from tillroll.sources.feed import decode_sales
    pop = decode_sales(lines, keep=("feed_file", "line_no")).where("sale_date is not null")
    b = {(r.feed_file, r.line_no) for r in sketches.sample_rows(pop, 0.01, 42, ["feed_file", "line_no"]).collect()}
    assert a == b
    n = pop.count()
    assert abs(len(a) - 0.01 * n) <= 0.01 * 0.01 * n + 100
    per_date = {r.sale_date: r.n for r in pop.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = Counter(r.sale_date for r in jobs.sales_sample_by_date(spark, tables).collect())
    for d, m in per_date.items():
        assert abs(kept.get(d, 0) - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99) + 2


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_forecast_beats_same_weekday_baseline(spark, sf):
    tables = data_dir(sf)
    pred = {(r.product_id, r.sale_date): r.predicted_total for r in jobs.product_daily_forecast(spark, tables).collect()}
    products = {p for p, _ in pred}
    sold = jobs.sales_decode(spark, tables).where("product_id is not null and amount is not null") \
        .select("product_id").distinct().count()
    assert len(products) == min(20, sold) and len(pred) == 28 * len(products)
    assert all(math.isfinite(v) for v in pred.values())
    actual = {(r.product_id, r.sale_date): float(r.total_amount or 0)
              for r in jobs.product_daily_balance(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/sale_feed.parquet").where(
        F.col("received_at") < F.lit("2024-12-04T00:00:00Z").cast("timestamp"))
    from tillroll.sources.feed import decode_sales
    train = {(r.product_id, r.sale_date): float(r.t or 0) for r in decode_sales(lines)
             .where("sale_date between date'2024-11-27' and date'2024-12-03'")
             .groupBy("product_id", "sale_date").agg(F.sum("amount").alias("t")).collect()}
    import datetime as dt
    err = base = 0.0
    for (p, d), v in pred.items():
        a = actual.get((p, d), 0.0)
        back = d - dt.timedelta(days=7 * ((d - dt.date(2024, 11, 27)).days // 7))
        err += abs(v - a)
        base += abs(train.get((p, back), 0.0) - a)
    assert err <= base


SALES_SCHEMA = "customer_id int, product_id int, sale_date date, amount decimal(10,2)"


def test_anomalies_of_known_sales(spark):
    # Made-up sales: Mondays cost 10 to 13, so a Monday sale of 100 stands out; the one Tuesday sale
    # is judged by the whole product.
    monday = dt.date(2024, 1, 1)
    rows = [(1, 5, monday, Decimal(10 + n % 4)) for n in range(40)]
    rows += [(1, 5, monday, Decimal(100)), (1, 5, monday + dt.timedelta(1), Decimal(500)),
             (1, 5, monday + dt.timedelta(1), Decimal(12)), (1, 5, monday, None)]
    found = amount_anomalies(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert {(r.sale_date, r.amount) for r in found} == {
        (monday, Decimal("100.00")), (monday + dt.timedelta(1), Decimal("500.00"))}


def test_anomalies_read_the_sales_twice(spark):
    # One sale a day, made up for the test; each reading of an amount is counted.
    read = spark.sparkContext.accumulator(0)

    def counted(amount):
        read.add(1)
        return amount
    rows = [(1, 5, dt.date(2024, 1, 1) + dt.timedelta(n), Decimal(10)) for n in range(20)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    sales = sales.withColumn("amount", F.udf(counted, "decimal(10,2)").asNondeterministic()("amount"))
    assert amount_anomalies(sales).collect() == []
    assert read.value == 2 * len(rows)


def test_closed_months_stay_as_they_are(spark, tmp_path):
    from tillroll.plans.ledger import close_months, read_ledger
    rows = [(1, 7, "5.00", "2024-01-10", "2024-01-11"), (2, 7, "2.00", "2024-01-10", "2024-02-02"), (3, 7, "1.00", None, "2024-02-01"),
            (4, 8, "9.00", "2024-05-01", "2024-01-20"), (5, 7, "3.00", "2024-02-28", "2024-03-01")]  # sales made up for the test
    sales = spark.createDataFrame(rows, "sale_id int, product_id int, amount string, sale_date string, received_at string").selectExpr(
        "sale_id", "product_id", "cast(amount as decimal(10,2)) amount", "cast(sale_date as date) sale_date", "cast(received_at as timestamp) received_at")
    path = str(tmp_path / "ledger")
    postings = lambda: sorted((str(r.posting_month), str(r.sale_month), float(r.total_amount)) for r in read_ledger(spark, path).collect())
    assert close_months(sales.where("received_at < '2024-02-02'"), path, "2024-02-02")
    first = [("2024-01-01", "2024-01-01", 5.0), ("2024-01-01", "None", 1.0)]
    assert postings() == first
    assert not close_months(sales, path, "2024-02-20") and postings() == first
    assert close_months(sales, path, "2024-03-02") and not close_months(sales, path, "2024-03-02")
    assert postings() == first + [("2024-02-01", "2024-01-01", 2.0), ("2024-02-01", "2024-02-01", 3.0)]
    assert close_months(sales, path) and postings()[-1] == ("2024-05-01", "2024-05-01", 9.0)


def test_missing_sale_numbers(spark):
    """Made-up lines: a day over the turn of the counter, a day without gaps, one number twice, other stores."""
    from tillroll.operators.feed_quality import missing_sale_numbers
    days = {"pos1_20240101_1.txt": [99997, 99999, 0, 3], "pos1_20240102_1.txt": [4, 5], "pos1_20240102_2.txt": [5, 5, 4],
            "pos1_20240104_1.txt": [5], "pos1_20240105_1.txt": [9], "pos2_20240101_1.txt": [7], "other.txt": [50]}
    lines = [(name, f"{n:05d} rest") for name, numbers in days.items() for n in numbers] + [("pos1_20240105_1.txt", "12a45"), ("pos2_20240101_1.txt", "")]
    found = missing_sale_numbers(spark.createDataFrame(lines, "feed_file string, value string"))
    assert sorted((r[0], r[1].day, r[2].day, *r[3:]) for r in found.collect()) == [
        ("1", 1, 1, 1, 2, 2), ("1", 1, 1, 99998, 99998, 1), ("1", 4, 5, 6, 8, 3)]


def test_a_day_with_every_sale_number_begins_at_zero(spark):
    from tillroll.operators.feed_quality import missing_sale_numbers
    whole = spark.range(100_000).selectExpr("'pos1_20240102_1.txt' feed_file", "lpad(id, 5, '0') value")
    rest = spark.createDataFrame([("pos1_20240101_1.txt", "99990"), ("pos1_20240103_1.txt", "00002")], whole.schema)
    found = missing_sale_numbers(whole.union(rest)).collect()
    assert sorted((r[1].day, r[2].day, *r[3:]) for r in found) == [(1, 2, 99991, 99999, 9), (2, 3, 0, 1, 2)]
