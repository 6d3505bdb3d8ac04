"""Publishing tables together, cleaning up, and erasing customers. Names and sales are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.operators.reports import customer_daily_summary
from tillroll.plans import audit, publishing
from tillroll.sinks.reports import read_table, write_table
from tillroll.sinks.versions import VersionedTables


def files(root):
    return [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]


@pytest.fixture()
def store(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path / "store"))


def test_a_version_appears_whole_or_not_at_all(spark, store, monkeypatch):
    with pytest.raises(LookupError):
        store.read("a")
    assert store.publish({"a": spark.range(3), "b": spark.range(4)}) == 1
    log = store._log

    def stopped(*args):
        raise KeyboardInterrupt
    monkeypatch.setattr(store, "_log", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.publish({"a": spark.range(30), "b": spark.range(40)})
    monkeypatch.setattr(store, "_log", log)
    assert (store.read("a").count(), store.read("b").count(), store.published()) == (3, 4, {1: True})
    assert store.publish({"a": spark.range(0), "b": spark.range(5)}) == 2
    assert (store.read("a").count(), store.read("b").count(), store.read("a", 1).count()) == (0, 5, 3)


def test_cleaning_removes_old_and_stopped_writes_and_can_be_stopped(spark, store, monkeypatch):
    store.publish({"a": spark.range(3)})
    monkeypatch.setattr(store, "_log", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish({"a": spark.range(9)})
    monkeypatch.undo()
    store.publish({"a": spark.range(4)})
    store.publish({"a": spark.range(5)})
    delete = store._delete

    def once(path):
        delete(path)
        raise KeyboardInterrupt
    monkeypatch.setattr(store, "_delete", once)
    with pytest.raises(KeyboardInterrupt):
        store.clean(keep=2)
    monkeypatch.undo()
    assert [store.read("a", v).count() for v in (2, 3)] == [4, 5]
    assert store.clean(keep=2) == [] and len(os.listdir(os.path.join(store.root, "data"))) == 2
    assert store.clean(keep=2) == [] and store.published() == {1: False, 2: True, 3: True}
    assert store.publish({"a": spark.range(1)}) == 4


def test_files_of_another_writer_are_reported_not_deleted(spark, store):
    store.publish({"a": spark.range(3)})
    other = VersionedTables(spark, store.root)
    other.publish({"a": spark.range(4)})
    left = other.clean(keep=1)
    assert len(left) == 1 and len(os.listdir(os.path.join(store.root, "data"))) == 2


@pytest.fixture()
def plain_files(spark):
    """Parquet without compression, so that names can be searched for in the bytes."""
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    yield
    spark.conf.unset("spark.sql.parquet.compression.codec")


def test_purge_leaves_no_name_in_any_file(spark, store, plain_files):
    day = lambda year, month=1: dt.date(year, month, 5)
    register = [(i, f"Name{i:05d}", f"19{i % 90 + 10}-01-01", day(2022)) for i in range(1, 400)]
    register += [(7, "Othername00007", None, day(2022)), (8, "Name00008", None, day(2024, 2)), (None, "Nobody", None, None)]
    register = spark.createDataFrame(register, "customer_id int, name string, birth_date string, listed_on date")
    sales = [(n, i, 1, Decimal(i), day(2023, 1 + n % 9)) for n in range(3) for i in range(1, 400)]
    sales += [(9, 9, 1, Decimal(5), day(2024)), (10, 7, 1, Decimal(5), None), (11, 3000, 1, Decimal(5), day(2023))]
    sales = spark.createDataFrame(sales, "sale_id int, customer_id int, product_id int, amount decimal(10,2), sale_date date")
    purged = publishing.inactive_customers(sales.where("customer_id <= 20 or customer_id > 399"), register, "2024-01-01").where("customer_id <= 20")
    assert {r[0] for r in purged.collect()} == {*range(1, 21)} - {8, 9}
    publishing.store_customer_data(store, sales, register.drop("listed_on"))
    before = set(store.tables()["register"].files)
    assert publishing.purge_customers(store, sales, purged) == 2
    assert publishing.purge_customers(store, sales, purged) is None
    remaining = register.drop("listed_on").join(purged, "customer_id", "left_anti")
    rows = lambda frame, like: sorted(map(repr, frame.select(like.columns).collect()))
    assert rows(store.read("register"), remaining) == rows(remaining, remaining)
    expected = customer_daily_summary(sales, remaining)
    assert rows(store.read("customer_summary"), expected) == rows(expected, expected)
    content = b"".join(open(file, "rb").read() for file in files(store.root))
    assert b"Name00007" not in content and b"Othername" not in content and b"Name00020" not in content and b"Name00300" in content
    assert len(before) == 1 or before & set(store.tables()["register"].files), "files without a purged customer stay as they are"


def test_audit_repairs_only_wrong_dates(spark, tmp_path):
    report = "product_id int, sale_date date, total_amount decimal(21,2)"
    day = lambda n: dt.date(2024, 3, n) if n else None
    rows = lambda *found: spark.createDataFrame([(p, day(d), t and Decimal(t)) for p, d, t in found], report)
    expected = rows((1, 1, 5), (2, 1, 7), (1, 2, 5), (1, 3, None), (1, 4, 4), (1, 0, 9), (1, 6, 1))
    path = str(tmp_path / "report")
    write_table(rows((1, 1, 5), (2, 1, 7), (1, 2, 6), (1, 3, None), (1, 3, None), (1, 0, 8), (1, 5, 3), (None, 6, 1)), path, "parquet")
    before = {file: os.path.getmtime(file) for file in files(os.path.join(path, "data"))}
    found = audit.repair(spark, path, expected, "balance", str(tmp_path / "audit")).collect()
    assert {(r.sale_date, r.status, r.stored_rows, r.expected_rows, r.repaired_rows) for r in found} == {
        (day(1), "ok", 2, 2, 2), (day(2), "different", 1, 1, 1), (day(3), "different", 2, 1, 1), (day(4), "missing", 0, 1, 1),
        (day(5), "unexpected", 1, 0, 0), (None, "different", 1, 1, 1), (day(6), "different", 1, 1, 1)}
    assert sorted(map(repr, read_table(spark, path, report).select(expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert all(os.path.getmtime(file) == time for file, time in before.items())
    assert {r.status for r in audit.repair(spark, path, expected, "balance", str(tmp_path / "audit")).collect()} == {"ok"}
