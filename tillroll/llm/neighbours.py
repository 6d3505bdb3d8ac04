"""Approximate nearest neighbours: NN-descent builds a graph, greedy search answers queries.

Neighbours of a vector's neighbours are likely its own neighbours.  Each round joins every vector's
list with itself and keeps the closest partners found so far.  Lists start from groups of vectors on
the same side of random planes.  A query walks the graph from its own list, always expanding the
closest vectors not yet expanded.  Graph and walk use vectors rounded to one byte per component; what
the walk ends with is scored on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

PLANES = 14
START_GROUP = 512
EDGE = "id long, other long, score float"


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _encode(batches: Iterator[pa.RecordBatch], starts: int) -> Iterator[pa.RecordBatch]:
    """(id, code, sides): one byte per component, and the vector's side of some planes per start."""
    for batch in batches:
        if not len(batch):
            continue
        x = np.stack([np.asarray(v) for v in batch.column(1).to_numpy(zero_copy_only=False)])
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        planes = np.random.default_rng(11).standard_normal((x.shape[1], starts * PLANES))
        sides = ((x @ planes > 0).reshape(len(x), starts, PLANES) @ (1 << np.arange(PLANES)[::-1])).astype(np.int64)
        code = np.rint(x * (127 / np.abs(x).max(axis=1, keepdims=True))).astype(np.int8)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in code], pa.binary()),
                                          pa.array(list(sides), pa.list_(pa.int64()))], ["id", "code", "sides"])


def _cosines(codes: np.ndarray) -> np.ndarray:
    x = codes.astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    scores = np.round(x @ x.T, 5)
    np.fill_diagonal(scores, -2)
    return scores


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids, others, scores = (np.concatenate(p) for p in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others), pa.array(scores.astype(np.float32))], ["id", "other", "score"])


def _start(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The closest partners of each vector among its neighbours in the order of sides."""
    for batch in batches:
        ids, codes, parts = batch.column(0).to_numpy(), batch.column(1), []
        groups = -(-len(ids) // START_GROUP)
        for k in range(groups):
            i, j = k * len(ids) // groups, (k + 1) * len(ids) // groups
            own = ids[i:j]
            scores = _cosines(_matrix(codes[i:j], np.int8))
            best = np.argpartition(-scores, min(size, len(own) - 1), axis=1)[:, :min(size, len(own) - 1)]
            parts.append((np.repeat(own, best.shape[1]), own[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        if parts:
            yield _edges(parts)


def _join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each list that beat the worst partner of their first vector; lists come in order.

    Two vectors that were both in the list before have met already.
    """
    rest = None
    for batch in _with_end(batches):
        table = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        if table is None or not len(table):
            continue
        owner = table["owner"].to_numpy()
        cuts = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
        end = len(owner) if batch is None else int(cuts[-1])
        rest = table.slice(end)
        ids, worst, fresh = (table[name].to_numpy() for name in ("id", "worst", "fresh"))
        codes = _matrix(table["code"], np.int8)
        parts = []
        for i, j in zip(cuts, [*cuts[1:], len(owner)]):
            if j > end or j - i < 2:
                continue
            scores = _cosines(codes[i:j])
            a, b = np.nonzero((scores > worst[i:j, None]) & (fresh[i:j, None] | fresh[None, i:j]))
            parts.append((ids[i:j][a], ids[i:j][b], scores[a, b]))
        if parts:
            yield _edges(parts)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _closest(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` best partners of each vector; an edge met before is not ``fresh``."""
    rank = F.dense_rank().over(W.partitionBy("id").orderBy(F.desc("score"), "other"))
    return (edges.withColumn("rank", rank).where(F.col("rank") <= size)
            .groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")))


def encode_vectors(vectors: DataFrame, starts: int = 4) -> DataFrame:
    """(id, code, sides) of every (id, vector): what building and walking the graph need."""
    return vectors.mapInArrow(lambda b: _encode(b, starts), "id long, code binary, sides array<long>").checkpoint()


def neighbour_graph(encoded: DataFrame, size: int = 30, reverse: int = 15, settled: float = 0.02) -> DataFrame:
    """(id, other, score): about ``size`` close partners of every encoded vector, by NN-descent.

    A list is joined together with up to ``reverse`` vectors that list its owner, new ones first.
    Rounds end when at most the share ``settled`` of all edges is new.
    """
    starts, first = len(encoded.select("sides").first()[0]) if not encoded.isEmpty() else 1, None
    for start in range(starts):
        ordered = encoded.select("id", "code", F.col("sides")[start].alias("side")).repartitionByRange("side", "id").sortWithinPartitions("side", "id")
        found = ordered.select("id", "code").mapInArrow(lambda b: _start(b, size), EDGE)
        first = found if first is None else first.union(found)
    graph = _closest(first.withColumn("fresh", F.lit(True)), size).checkpoint()
    codes = encoded.select("id", "code")
    while True:
        edges, new = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if new <= settled * edges:
            return graph.select("id", "other", "score")
        chosen = F.row_number().over(W.partitionBy("other").orderBy(F.desc("fresh"), F.xxhash64("id", "other")))
        back = graph.withColumn("place", chosen).where(F.col("place") <= reverse).select(F.col("other").alias("owner"), "id", "fresh")
        lists = (graph.select(F.col("id").alias("owner"), F.col("other").alias("id"), "fresh").union(back)
                 .groupBy("owner", "id").agg(F.max("fresh").alias("fresh")))
        worst = graph.groupBy("id").agg(F.min("score").alias("worst"))
        pairs = (lists.join(codes.join(worst, "id"), "id").select("owner", "id", "worst", "fresh", "code")
                 .repartition("owner").sortWithinPartitions("owner").mapInArrow(_join_lists, EDGE))
        old = graph.withColumn("fresh", F.lit(False))
        graph = _closest(old.union(pairs.withColumn("fresh", F.lit(True))), size).checkpoint()


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines in double precision of (query, id, asked, vector)."""
    for batch in batches:
        if not len(batch):
            continue
        x, y = (np.stack([np.asarray(v, dtype=np.float64) for v in batch.column(i).to_numpy(zero_copy_only=False)]) for i in (2, 3))
        score = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["query", "id", "score"])


def _score_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines of (query, id, asked, code) on rounded vectors."""
    for batch in batches:
        if not len(batch):
            continue
        x, y = (_matrix(batch.column(i), np.int8).astype(np.float32) for i in (2, 3))
        score = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["query", "id", "score"])


def search_graph(graph: DataFrame, encoded: DataFrame, queries: DataFrame, width: int = 150) -> DataFrame:
    """(query, id): the ``width`` closest vectors that a greedy walk meets from each query, itself a node.

    Every round expands those of a query's ``width`` closest vectors that are not expanded yet; the
    walk ends when none is left.
    """
    codes = encoded.select("id", "code")
    asked = codes.join(queries, "id", "left_semi").select(F.col("id").alias("query"), F.col("code").alias("asked")).checkpoint()
    links = graph.select(F.col("id").alias("from"), F.col("other").alias("id"))
    best = W.partitionBy("query").orderBy(F.desc("score"), "id")
    near = asked.select("query", F.col("query").alias("id"), F.lit(1.0).cast("float").alias("score"), F.lit(False).alias("expanded"))
    while not near.where("not expanded").isEmpty():
        turn = near.where("not expanded").select("query", F.col("id").alias("from"))
        new = turn.join(links, "from").select("query", "id").distinct().join(near, ["query", "id"], "left_anti")
        scored = (new.join(codes, "id").join(asked, "query").select("query", "id", "asked", "code")
                  .mapInArrow(_score_codes, "query long, id long, score float"))
        met = near.withColumn("expanded", F.lit(True)).union(scored.withColumn("expanded", F.lit(False)))
        near = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= width).drop("rank").checkpoint()
    return near.select("query", "id")


def nearest_neighbours(table: DataFrame, is_query, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``count`` nearest rows found for each query row, by cosine.

    ``is_query`` is a boolean column expression over ``table``.  A row is never its own neighbour;
    ties go to the smaller id.  Rows without an id, and vectors that are null, empty, zero or hold a
    null or non-finite component, take no part.  All vectors must have one length, and ids differ.
    Equal vectors are one node of the graph, which remembers its least ids.
    """
    checkpoint_root(table.sparkSession)
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                         is_query.alias("asks"))
            .where(F.col("id").isNotNull() & sound & F.exists(vector, lambda x: x != 0)))
    nodes = rows.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector").checkpoint()
    least = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    members = (rows.select("id", "vector").withColumn("place", least).where(F.col("place") <= count + 1)
               .join(nodes.withColumnRenamed("id", "node"), "vector").select("node", F.col("id").alias("member")).checkpoint())
    asking = (rows.where("asks").join(nodes.withColumnRenamed("id", "node"), "vector")
              .select(F.col("id").alias("query_id"), F.col("node").alias("query")).checkpoint())

    encoded = encode_vectors(nodes)
    met = search_graph(neighbour_graph(encoded), encoded, asking.select(F.col("query").alias("id")).distinct())
    asked = nodes.select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    found = (met.join(nodes, "id").join(asked, "query").select("query", "id", "asked", "vector")
             .mapInArrow(_score, "query long, id long, score double"))
    best = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = found.withColumn("place", best).where(F.col("place") <= count + 1).drop("place")
    answer = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "member"))
    return (asking.join(found, "query").join(members, F.col("id") == F.col("node")).where("member <> query_id")
            .withColumn("rank", answer).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("member").alias(id_col), "score"))
