"""Choosing a broadcast by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``table`` with a broadcast hint if its rows, written as JSON, take at most ``limit`` bytes.

    A larger table is returned as it is, and joins shuffle it.  The rows are read once to measure
    them, so pass a table that is cheap to read.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table
