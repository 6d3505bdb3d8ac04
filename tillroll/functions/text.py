"""Small text helpers shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(col: Column | str) -> Column:
    """Drop one carriage return at the end of a line (CRLF files)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(col: Column) -> Column:
    """True for an empty line or one holding only spaces."""
    return F.length(F.rtrim(col)) == 0
