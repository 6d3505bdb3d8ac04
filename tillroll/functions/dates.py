"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))
