"""Writing and reading reports that can be replaced while they are read.

A report folder holds two things:

* ``data/version=<number>/``: the files of one write, one folder per date;
* ``log/``: one row per finished write, with the dates that it replaced.

A write never touches earlier files.  Its rows count from the moment its log row appears, which
is a single file, so a write stopped at any point changes nothing and can simply be run again.
:func:`read_table` follows the log:

* ``overwrite="all"`` hides everything written before (the default);
* ``overwrite="partitions"`` hides only the dates present in the new data.

Versions no longer shown stay on disk until their owner removes them, so readers that started
earlier can finish.  Rows are repartitioned on the partition column first, so each date folder
gets one file instead of one per task.
"""

from __future__ import annotations

import time
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "parquet")
OVERWRITE_MODES = ("all", "partitions")
LOG_SCHEMA = "version BIGINT, replaces_all BOOLEAN, partition_by STRING, partitions ARRAY<STRING>"

# CSV options that round-trip any string exactly: no trimming, RFC 4180 quote escaping.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
}


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {FORMATS}")
    return fmt


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/data/version={version}"


def _partition_name(column: str) -> F.Column:
    """A partition value as the log names it; NULL is the empty name."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def write_table(df: DataFrame, path: str, fmt: str = "csv", partition_by: str | None = "sale_date",
                overwrite: str = "all", files_per_partition: int = 1, writer_tasks: int | None = None,
                emptied: Sequence[str | None] = ()) -> int:
    """Write a report, one folder per value of ``partition_by``; returns the version's number.

    With ``overwrite="partitions"``, the partitions named in ``emptied`` are replaced too, by nothing
    if the data has no rows for them.

    An unknown format or overwrite mode is rejected before anything is
    written.  A partition column that is not in the frame gives a flat
    write and a warning.
    """
    check_format(fmt)
    if overwrite not in OVERWRITE_MODES:
        raise ValueError(f"unknown overwrite mode {overwrite!r}; use 'all' or 'partitions'")
    part = partition_by if partition_by and partition_by in df.columns else None
    if partition_by and part is None:
        warnings.warn(f"partition column {partition_by!r} is not in the data; writing unpartitioned",
                      stacklevel=2)
    spark = df.sparkSession
    log_path = f"{path.rstrip('/')}/log"
    log = read_if_written(spark, log_path, LOG_SCHEMA)
    newest = log.agg(F.max("version")).first()[0] if log is not None else None
    version = max(time.time_ns(), (newest or 0) + 1)
    schema = df.schema
    if part is not None:
        # an explicit task count: adaptive execution would otherwise coalesce
        # the small report into one task that opens every date folder in turn
        tasks = writer_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if files_per_partition > 1:
            spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c != part]), F.lit(files_per_partition))
            df = df.repartition(tasks, F.col(part), spread)
        else:
            df = df.repartition(tasks, F.col(part))
    writer = df.write.partitionBy(part) if part is not None else df.write
    target = version_path(path, version)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(target)
    else:
        writer.parquet(target)
    # Only partition values are read here, which Spark takes from the folder names.
    names = F.collect_set(_partition_name(part)) if part is not None else F.array(F.lit(""))
    written = _read_files(spark, [target], schema, fmt)
    gone = F.array(*[F.lit(value or "") for value in emptied]).cast("array<string>")
    (written.agg(F.array_union(names, gone).alias("partitions"))
     .select(F.lit(version).cast("bigint").alias("version"),
             F.lit(overwrite == "all" or part is None).alias("replaces_all"),
             F.lit(part).cast("string").alias("partition_by"), "partitions")
     .coalesce(1).write.mode("append").parquet(log_path))
    return version


def _read_files(spark: SparkSession, paths: list[str], schema: StructType | str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.options(**CSV_OPTIONS).csv(paths) if fmt == "csv" else reader.parquet(*paths)


def read_table(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """The current rows of a written report under its report schema (partition column included)."""
    check_format(fmt)
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path.rstrip('/')}/log")
    base = log.where("replaces_all").agg(F.max("version")).first()[0] or 0
    log = log.where(F.col("version") >= base)
    versions = [(r.version, r.partition_by) for r in log.select("version", "partition_by").collect()]
    if len(versions) == 1:
        return _read_files(spark, [version_path(path, versions[0][0])], schema, fmt)
    newest = (log.select("version", F.explode("partitions").alias("_partition"))
              .groupBy("_partition").agg(F.max("version").alias("_version")))
    parts = []
    for version, partition_by in versions:
        rows = _read_files(spark, [version_path(path, version)], schema, fmt)
        shown = newest.where(F.col("_version") == version).select("_partition")
        parts.append(rows.join(shown, _partition_name(partition_by) == F.col("_partition"), "left_semi"))
    return reduce(DataFrame.unionByName, parts)


def read_date_range(spark: SparkSession, path: str, schema, start: str, end: str,
                    fmt: str = "parquet", date_col: str = "sale_date") -> DataFrame:
    """Rows of a date-partitioned report with ``start <= date <= end`` (inclusive).

    The filter is on the partition column, so Spark prunes folders outside
    the range before reading any file (``PartitionFilters``).
    """
    df = read_table(spark, path, schema, fmt)
    d = F.col(date_col)
    return df.where(d.isNotNull() & (d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))


def compact(spark: SparkSession, path: str, schema, fmt: str = "parquet",
            partition_by: str = "sale_date") -> int:
    """Rewrite a partitioned report as one version in which every date folder holds one file."""
    return write_table(read_table(spark, path, schema, fmt), path, fmt, partition_by)
