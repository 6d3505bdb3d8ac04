"""Writing rows as fixed-width text files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.fixed_width import SALES_LAYOUT, encode_line


def encode_rows(df: DataFrame, layout=SALES_LAYOUT) -> DataFrame:
    """One ``value`` line per row; a value wider than its field fails the job."""
    return df.select(encode_line(layout).alias("value"))


def write_fixed_width(df: DataFrame, path: str, layout=SALES_LAYOUT) -> None:
    """Encode and write text files.  Overflow raises while the tasks run, so the
    job aborts before its commit and no output becomes visible."""
    encode_rows(df, layout).write.mode("overwrite").text(path)
