"""Generated tables: bounds, and independence from the partition count."""

import datetime as dt
from decimal import Decimal

from tillroll.sinks.fixed_width import encode_rows
from tillroll.sources.feed import decode_sales
from tillroll.sources.synthetic import generate_customers, generate_sales


def test_customers_bounds_and_partitioning(spark):
    a = generate_customers(spark, 300, 42)
    rows = a.collect()
    assert [r.customer_id for r in rows] == list(range(1, 301))
    assert all(len(r.name.split(" ")) == 2 for r in rows)
    assert all("1960-01-01" <= r.birth_date <= "2005-12-31" for r in rows)
    assert sorted(map(tuple, a.repartition(7).collect())) == sorted(map(tuple, rows))


def test_sales_bounds_partitioning_and_encoding(spark):
    s = generate_sales(spark, 10_000, seed=7)
    rows = s.collect()
    assert len(rows) == 10_000
    assert all(1 <= r.customer_id <= 300 and 10001 <= r.product_id <= 10010 for r in rows)
    assert all(Decimal("5.00") <= r.amount <= Decimal("1500.00") for r in rows)
    assert all(dt.date(2023, 1, 1) <= r.sale_date <= dt.date(2023, 12, 31) for r in rows)
    assert sorted(map(tuple, s.repartition(3).collect())) == sorted(map(tuple, rows))
    back = decode_sales(encode_rows(s))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))
