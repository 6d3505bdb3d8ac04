"""Streams over small arriving files: stops, restarts and replays leave the same output."""

import datetime as dt
import time
from decimal import Decimal

import pytest

from tillroll.plans import landing
from tillroll.sources.register import parse_register_lines
from tillroll.streaming import monitors, reports
from tillroll.streaming.sinks import append_groups, latest_groups, read_batch_parts, write_batch_part

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
# Sales lines made up for the test: id, customer, product, cents and date.
SALES = [[(1, 7, 10, 150, "20240101"), (2, 8, 10, 250, "20240101")],
         [(3, 7, 11, 100, "20240102")],
         [(4, 7, 10, 50, "20240101"), (5, 7, 10, 75, "20240102")]]


@pytest.fixture
def arrivals(spark, tmp_path):
    """One Parquet file for each delivered file, plus a malformed line in the last."""
    path = str(tmp_path / "arrivals")
    for day, sales in enumerate(SALES, 1):
        lines = [f"{s:05d}{c:05d}{p:05d}{cents:08d}{date}" for s, c, p, cents, date in sales]
        lines += ["broken"] * (day == len(SALES))
        rows = [(f"pos0001_2024010{day}_1.txt", n, dt.datetime(2024, 1, day, 12), line) for n, line in enumerate(lines, 1)]
        (spark.createDataFrame(rows, landing.FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(path))
        time.sleep(0.01)
    return path


def stop_and_resume(start):
    """Stops a stream after its first batch, then lets it finish from its checkpoint."""
    query = start()
    while query.isActive and query.lastProgress is None:
        time.sleep(0.05)
    query.stop()
    start().awaitTermination()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_streams_survive_a_stop(spark, tmp_path, arrivals):
    path = {name: str(tmp_path / name) for name in ("product", "customer", "c1", "c2")}
    stop_and_resume(lambda: reports.product_balance_stream(spark, arrivals, path["product"], path["c1"], 1))
    stop_and_resume(lambda: reports.customer_summary_stream(spark, arrivals, path["customer"], path["c2"], 1))
    balance = reports.read_product_balance(spark, path["product"]).where("product_id is not null")
    assert rows(balance) == sorted([
        (10, D1, Decimal("4.50"), 3, Decimal("1.50")), (10, D2, Decimal("0.75"), 1, Decimal("0.75")),
        (11, D2, Decimal("1.00"), 1, Decimal("1.00"))], key=str)
    register = parse_register_lines(spark.createDataFrame(
        [("register_20231231_000.csv", 1, "h"), ("register_20231231_000.csv", 2, "7,Ana Lima,1990-01-01")],
        "file_name string, line_no int, line string"))
    summary = reports.read_customer_summary(spark, path["customer"], register).where("customer_id = 7")
    assert rows(summary) == sorted([
        (7, "Ana Lima", D1, Decimal("2.00"), 2, Decimal("1.00")),
        (7, "Ana Lima", D2, Decimal("1.75"), 2, Decimal("0.88"))], key=str)


def test_report_streams_hold_no_groups_of_earlier_batches(spark, tmp_path, arrivals):
    query = reports.customer_summary_stream(spark, arrivals, str(tmp_path / "customer"), str(tmp_path / "c"), 1)
    query.awaitTermination()
    assert [batch["stateOperators"] for batch in query.recentProgress if batch["numInputRows"]] == [[]] * len(SALES)


def test_landing_and_monitors_survive_a_stop(spark, tmp_path, arrivals):
    path = {name: str(tmp_path / name) for name in ("landed", "clean", "bad", "state", "seen", "c1", "c2", "c3")}
    stop_and_resume(lambda: landing.land(spark, arrivals, path["landed"], path["c1"], 1))
    assert landing.read_landed(spark, path["landed"]).count() == 6
    stop_and_resume(lambda: monitors.quarantine_stream(spark, arrivals, path["clean"], path["bad"], path["c2"], 1))
    routed = monitors.read_routed(spark, path["clean"], path["bad"])
    assert rows(routed.groupBy("status").count()) == [("ok", 5), ("quarantined", 1)]
    stop_and_resume(lambda: monitors.lateness_stream(spark, arrivals, path["state"], path["seen"], path["c3"], 0, 1))
    totals = monitors.read_lateness_totals(spark, path["state"]).select("sale_date", "total_amount", "late_lines")
    # The last file arrives after one of 2 January, so its line of 1 January is too late.
    assert rows(totals) == [(D1, Decimal("4.00"), 1), (D2, Decimal("1.75"), 0)]


def test_latest_groups_ignore_replays(spark, tmp_path):
    schema = "product_id int, sale_date date, total decimal(10,2)"
    out = str(tmp_path / "balance")
    sink = append_groups(out)
    first = [(1, D1, Decimal("10.00")), (2, D1, Decimal("5.00")), (3, None, Decimal("1.00"))]
    second = [(1, D1, Decimal("30.00")), (3, None, None)]
    for number, batch in enumerate((first, second)):
        sink(spark.createDataFrame(batch, schema), number)
        sink(spark.createDataFrame(batch, schema), number)  # a replay after a stop
    assert rows(latest_groups(spark, out, schema, ["product_id", "sale_date"])) == sorted(
        [(1, D1, Decimal("30.00")), (2, D1, Decimal("5.00")), (3, None, None)], key=str)


def test_batch_parts_overwrite_on_replay(spark, tmp_path):
    table = str(tmp_path / "parts")
    for number, row in ((0, (1, "x")), (1, (2, "y")), (1, (2, "y"))):
        write_batch_part(spark.createDataFrame([row], "k int, v string"), table, number)
    assert rows(read_batch_parts(spark, table, "k int, v string")) == [(1, "x"), (2, "y")]
