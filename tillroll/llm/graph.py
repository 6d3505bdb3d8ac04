"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

#: Small tables are kept in few files, which later stages then read with few tasks.
ROWS_PER_FILE = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round replaces every node by its least neighbour and drops the edges that became loops,
    so whole neighbourhoods merge at once and rounds grow with the logarithm of a component's
    width.  Aggregates and joins only: no node's neighbours are ever gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    files = edges.count() // ROWS_PER_FILE + 1
    both = edges.union(edges.select("b", "a"))
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = (both.groupBy("a").agg(F.min("b").alias("b"))
                 .select(F.col("a").alias("old"), F.least("a", "b").alias("new")).coalesce(files).checkpoint())
        labels = (labels.join(least, labels["component"] == least["old"], "left")
                  .select("node", F.coalesce("new", "component").alias("component"))
                  .coalesce(files).checkpoint())
        left, right = least.toDF("a", "x"), least.toDF("b", "y")
        edges = (edges.join(left, "a").join(right, "b").where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().coalesce(files).checkpoint())
    return labels
