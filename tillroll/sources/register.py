"""The customer register: CSV files of ``id,name,birth_date`` with a header.

:func:`parse_register_lines` binds fields by position from a table of raw
lines (file_name, line_no, line).  :func:`read_register_csv` reads delivered
CSV files with Spark's CSV reader under the same explicit schema, never
inferring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillroll.functions.csv_fields import csv_fields, empty_to_null, strict_int
from tillroll.functions.text import strip_cr

REGISTER_TABLE = "register_lines"

REGISTER_SCHEMA = StructType([
    StructField("customer_id", IntegerType(), True),
    StructField("name", StringType(), True),
    StructField("birth_date", StringType(), True),
])

# register file names: register_<yyyyMMdd>_<part or 'fix'>.csv
REGISTER_NAME_RE = r"register_([0-9]{8})_"


def read_register_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def register_file_date(file_name: Column) -> Column:
    return F.try_to_date(F.regexp_extract(file_name, REGISTER_NAME_RE, 1), "yyyyMMdd")


def parse_register_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Register rows from raw lines: header and empty lines give no row.

    customer_id is the first field when it is a sign and digits within 32 bits
    (no spaces), name and birth_date the second and third fields as written
    (empty or missing gives NULL); later fields are dropped.  ``n_fields``
    keeps the field count for reject reports.
    """
    text = strip_cr(F.col("line"))
    parsed = (lines.where((F.col("line_no") > 1))
              .select(*[F.col(c) for c in keep], text.alias("_text"))
              .where(F.length("_text") > 0)
              .select(*keep, "_text", csv_fields(F.col("_text")).alias("_f")))
    return parsed.select(
        *keep,
        strict_int(F.col("_f")[0]).alias("customer_id"),
        empty_to_null(F.get(F.col("_f"), 1)).alias("name"),
        empty_to_null(F.get(F.col("_f"), 2)).alias("birth_date"),
        F.size("_f").alias("n_fields"),
        F.col("_text").alias("line_text"),
    )


def register_rows(lines: DataFrame) -> DataFrame:
    """The plain three-column register scan of all files."""
    return parse_register_lines(lines).select("customer_id", "name", "birth_date")


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered register CSV files under the explicit three-column schema.

    Fields bind by position (header names are ignored), bad integers become
    NULL without dropping the row, extra fields are dropped, and spaces,
    quotes and Unicode form in names are kept as written.
    """
    return (spark.read
            .schema(REGISTER_SCHEMA)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
            .csv(path))
