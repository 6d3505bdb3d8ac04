"""Access to a folder holding the input tables as Parquet.

The folder holds ``sale_feed.parquet`` (one row per delivered sales line),
``register_lines.parquet`` (one row per register CSV line) and
``feed_layout.parquet`` (the declared sales line layout).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.fixed_width import SALES_LAYOUT, layout_from_table
from tillroll.sources.feed import classify_lines, decode_sales, read_feed_table
from tillroll.sources.register import parse_register_lines


class InputTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def feed_lines(self) -> DataFrame:
        return read_feed_table(self.spark, self.path("sale_feed"))

    @property
    def register_lines(self) -> DataFrame:
        return self.read("register_lines")

    @cached_property
    def layout(self):
        return layout_from_table(self.read("feed_layout"))

    def sales(self, keep=(), lines: DataFrame | None = None) -> DataFrame:
        """Decoded sale rows under the standard sales layout."""
        return decode_sales(self.feed_lines if lines is None else lines, SALES_LAYOUT, keep)

    def classified(self, keep=("feed_file", "line_no")) -> DataFrame:
        return classify_lines(self.feed_lines, SALES_LAYOUT, keep)

    def register(self) -> DataFrame:
        """Parsed register rows of all files, with file name and line number."""
        return parse_register_lines(self.register_lines)
