"""Encoding then decoding any in-range sale rows gives them back exactly."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.sinks.fixed_width import encode_rows
from tillroll.sources.feed import decode_sales

SCHEMA = "sale_id int, customer_id int, product_id int, amount decimal(10,2), sale_date date"

ids = st.one_of(st.none(), st.integers(0, 99999))
amounts = st.one_of(st.none(), st.integers(-9_999_999, 99_999_999).map(lambda c: Decimal(c).scaleb(-2)))
dates = st.one_of(st.none(), st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)))
rows = st.lists(st.tuples(ids, ids, ids, amounts, dates), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_encode_then_decode_is_identity(spark, batch):
    df = spark.createDataFrame(batch, SCHEMA)
    lines = encode_rows(df)
    assert all(len(r.value) == 31 for r in lines.collect())
    back = decode_sales(lines)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)


def csv_field(text):
    if any(ch in text for ch in ',"') or text != text.strip():
        return '"' + text.replace('"', '""') + '"'
    return text


names = st.text(alphabet=st.sampled_from(list('ab ,"éÉ́z')), min_size=1, max_size=12)
register_rows = st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), names,
                                   st.sampled_from(["1990-01-01", "01/02/1990"])), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=register_rows)
def test_register_lines_parse_back(spark, batch):
    from tillroll.sources.register import parse_register_lines
    # register lines made up for the test, quoted as a CSV writer would
    lines = [("register_20221231_000.csv", 1, "client_code,full_name,born_on")] + [
        ("register_20221231_000.csv", i + 2, f"{cid},{csv_field(name)},{born}") for i, (cid, name, born) in enumerate(batch)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = [tuple(r) for r in parse_register_lines(df).orderBy("line_no").select("customer_id", "name", "birth_date").collect()]
    assert got == [(cid, name, born) for cid, name, born in batch]
