"""Deliveries of report changes on small made-up reports."""

import pytest

from tillroll.plans import deliveries

SCHEMA = ("report string, customer_id int, name string, product_id int, sale_date date, "
          "total_amount decimal(21,2), sale_count bigint, avg_ticket decimal(11,2)")


def reports(spark, totals):
    rows = [("customer_summary", customer, name, None, None, None, total, None) for (customer, name), total in totals.items()]
    return spark.createDataFrame(rows, SCHEMA)


def delivered(spark, path):
    return sorted((r.delivery, r.change, r.customer_id or 0, r.name, r.sale_count) for r in deliveries.read_deliveries(spark, path).collect())


def test_only_changes_are_delivered_and_each_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "changes")
    assert delivered(spark, path) == []
    first = reports(spark, {(1, "Ana"): 1, (2, "Rui"): 2, (None, "x"): 3})
    second = reports(spark, {(1, "Ana"): 1, (2, "Rui"): 5, (None, "X"): 3})
    assert deliveries.deliver_changes(first, path, 1) == 3
    assert deliveries.deliver_changes(first, path, 2) == 0

    def stopped(*_, **__):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "write_table", stopped)
        with pytest.raises(RuntimeError):
            deliveries.deliver_changes(second, path, 2)
    assert deliveries.deliver_changes(second, path, 2) == 3
    assert deliveries.deliver_changes(first, path, 2) == 0
    assert deliveries.deliver_changes(second, path, 3) == 0
    assert deliveries.deliver_changes(first, path, 4) == 3
    assert delivered(spark, path) == [
        (1, "insert", 0, "x", 3), (1, "insert", 1, "Ana", 1), (1, "insert", 2, "Rui", 2),
        (2, "delete", 0, "x", None), (2, "insert", 0, "X", 3), (2, "update", 2, "Rui", 5),
        (4, "delete", 0, "X", None), (4, "insert", 0, "x", 3), (4, "update", 2, "Rui", 2)]
