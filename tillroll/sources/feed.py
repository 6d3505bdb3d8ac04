"""The sales feed: raw lines of fixed-width files, and their decoding.

Two entry points give the same line DataFrame (``feed_file``, ``value`` and,
where known, ``line_no`` and ``received_at``):

* :func:`read_feed_table` reads a landed table with one row per delivered line;
* :func:`read_feed_files` reads the delivered text files themselves.

:func:`decode_sales` turns lines into typed sale rows; :func:`classify_lines`
adds a quarantine status and reason; :func:`strict_guard` turns any
malformed line into a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fixed_width import SALES_LAYOUT, decode_columns, decode_field, only_digits, record_width
from tillroll.functions.text import is_blank, strip_cr

FEED_TABLE = "sale_feed"
LAYOUT_TABLE = "feed_layout"

# feed file names: pos<store>_<yyyyMMdd business day>_<delivery sequence>.txt
FEED_NAME_RE = r"^pos([0-9]+)_([0-9]{8})_([0-9]+)\.txt$"


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of delivered lines: feed_file, line_no, received_at, value."""
    return spark.read.parquet(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as lines: one row per line with its file name.

    A CR before the LF belongs to the terminator; empty and blank lines are
    kept, as are trailers of any length.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias("feed_file"),
                    strip_cr(F.col("value")).alias("value")))


def business_day(feed_file: Column) -> Column:
    return F.try_to_date(F.regexp_extract(feed_file, FEED_NAME_RE, 2), "yyyyMMdd")


def delivery_seq(feed_file: Column) -> Column:
    return F.regexp_extract(feed_file, FEED_NAME_RE, 3).try_cast("int")


def decode_sales(lines: DataFrame, layout=SALES_LAYOUT, keep=()) -> DataFrame:
    """Typed sale rows, one per line; malformed fields become NULL.

    ``keep`` names line columns (such as feed_file, line_no) carried along.
    """
    kept = [F.col(c) for c in keep]
    return _with_line(lines, kept, layout).select(*kept, *decode_columns(F.col("_line"), layout, F.col("_digits")))


def _with_line(lines: DataFrame, kept: list[Column], layout) -> DataFrame:
    """Lines without their final CR and whether they are all digits, as columns: made once, not for each field."""
    return (lines.select(*kept, strip_cr(F.col("value")).alias("_line"))
            .select("*", only_digits(F.col("_line"), layout).alias("_digits")))


def quarantine_reason(line: Column, layout=SALES_LAYOUT) -> Column:
    """First defect of a line (judged without its final CR), NULL if none.

    Its fields are taken from the columns that :func:`decode_columns` made of it.
    """
    width = record_width(layout)
    reason = F.when(is_blank(line), F.lit("blank")).when(F.length(line) < width, F.lit("short"))
    for f in layout:
        reason = reason.when(F.col(f.name).isNull(), F.lit(defect_name(f)))
    return reason


def defect_name(field) -> str:
    """Quarantine reason for a field that fails to decode: bad_<field>, or bad_date for dates."""
    return "bad_date" if field.kind == "date" else f"bad_{field.name}"


def classify_lines(lines: DataFrame, layout=SALES_LAYOUT, keep=("feed_file", "line_no")) -> DataFrame:
    """Every line with status 'ok' or 'quarantined', its reason, raw value and decoded fields."""
    line = F.col("_line")
    return (_with_line(lines, [*[F.col(c) for c in keep], F.col("value")], layout)
            .select("*", *decode_columns(line, layout, F.col("_digits")))
            .withColumn("reason", quarantine_reason(line, layout))
            .select(*keep,
                    F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
                    "reason", "value", *[f.name for f in layout]))


def strict_guard(lines: DataFrame, layout=SALES_LAYOUT) -> DataFrame:
    """Decode under the fail policy: the first malformed line fails the job.

    The check is a filter, so it runs whatever columns a caller later selects,
    and uses ``raise_error``, so it does not depend on ANSI or cast settings.
    """
    line = strip_cr(F.col("value"))
    fields = decode_columns(line, layout)
    bad = None
    for f in layout:
        cond = decode_field(line, f).isNull()
        bad = cond if bad is None else (bad | cond)
    where = [F.lit("malformed sales line")]
    if "feed_file" in lines.columns:
        where += [F.lit(" in "), F.col("feed_file")]
    if "line_no" in lines.columns:
        where += [F.lit(" line "), F.col("line_no").cast("string")]
    where += [F.lit(": '"), F.coalesce(line, F.lit("")), F.lit("'")]
    checked = lines.where(F.when(bad, F.raise_error(F.concat(*where))).otherwise(F.lit(True)))
    return checked.select(*fields)
