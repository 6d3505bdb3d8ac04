"""Near-duplicate documents: one-permutation hashing, banded buckets and star-shaped candidates.

One hash per shingle fills all bins of a document's signature; empty bins borrow from other bins
(optimal densification).  Documents that agree on all bins of a band share a bucket.  A bucket
proposes only links to one centre, so candidates grow with its members and not with their square.
Candidates are confirmed on full shingle sets.  Documents whose buckets still hold several components
after that are compared exactly, by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.llm.sizes import broadcast_if_small
from tillroll.llm.words import mix, sequence_hashes, split_words
from tillroll.session import checkpoint_root

#: Cells in which shingles are counted to tell rare from common ones.
CELLS = 1 << 18


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    for part in split_words(texts, lower=True):
        hashes = part.hashes()
        shingles = sequence_hashes(hashes, words)
        bounds = part.bounds()
        for i, j in zip(bounds[:-1], bounds[1:]):
            if j - i >= words:
                yield np.unique(shingles[i:j - words + 1])
            else:
                yield sequence_hashes(hashes[i:j], int(j - i)) if j > i else hashes[:0]


class Signatures:
    """Bucket keys of a shingle set: ``bands`` keys, each over ``rows`` bins of its signature."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        # Each bin has its own order of the others, in which it looks for a full one to borrow from.
        draws = mix(np.arange(self.bins ** 2, dtype=np.uint64).reshape(self.bins, self.bins))
        self.turn = np.argsort(np.argsort(draws, axis=1), axis=1).astype(np.int32)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        bins = (((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        full, least = bins[first], np.zeros(self.bins, dtype=np.uint64)
        least[full] = hashes[first]
        empty = np.setdiff1d(np.arange(self.bins), full, assume_unique=True)
        least[empty] = hashes[first][self.turn[np.ix_(empty, full)].argmin(axis=1)]
        return least

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        values = self.signature(hashes).reshape(self.bands, self.rows)
        total = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            total = mix(total) + values[:, k]
        return mix(total)


def _sign(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    signatures = Signatures(bands, rows)
    for batch in batches:
        size, one, two, keys, filled = [], [], [], [], [0]
        for hashes in shingle_sets(batch.column(1), words):
            size.append(len(hashes))
            one.append(hashes.sum(dtype=np.uint64))
            two.append(mix(hashes).sum(dtype=np.uint64))
            if len(hashes):
                keys.append(signatures.keys(hashes))
            filled.append(filled[-1] + bands * (len(hashes) > 0))
        flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.array(size, dtype=np.int64)),
            pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
            pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.array(filled, dtype=np.int32)), pa.array(flat)),
        ], ["id", "n_shingles", "one", "two", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), words))
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union.

    Only the sets that the pairs name are moved, so a round with few pairs costs little.
    """
    common = F.size(F.array_intersect("left", "right"))
    right = sets.toDF("b", "right").join(broadcast_if_small(pairs), "b")
    named = broadcast_if_small(pairs.select("a").distinct())
    left = sets.toDF("a", "left").join(named, "a", "left_semi")
    return (right.join(left, "a")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("all"))
            .where(F.col("common") * 100 >= F.col("all") * percent).select("a", "b"))


def _candidates(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) between the least document of each bucket and its other members.

    Sets whose lengths alone rule out a link are not paired.
    """
    centres = buckets.groupBy("key").agg(F.min_by(F.struct("id", "n_shingles"), "id").alias("centre"))
    alike = (F.least("n_shingles", "centre.n_shingles") * 100
             >= F.greatest("n_shingles", "centre.n_shingles") * percent)
    return (buckets.join(centres, "key").where("id <> centre.id").where(alike)
            .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())


def _components(links: DataFrame) -> DataFrame:
    """(id, component, size) of all linked documents."""
    found = connected_components(links).withColumnRenamed("node", "id")
    sizes = found.groupBy("component").agg(F.count("*").alias("size")).checkpoint()
    return found.join(broadcast_if_small(sizes), "component").select("id", "component", "size")


def _rare_first(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as any set linked to it must meet at least once.

    ``longest`` is the size of the largest set that can still be linked if this shingle is the
    first that both share.
    """
    for batch in batches:
        rows, shingles, longest = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        offsets, flat = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy()
        for i, j in zip(offsets[:-1], offsets[1:]):
            own, n = flat[i:j], int(j - i)
            kept = n + 1 + -n * percent // 100
            order = np.lexsort((own, counts[own & (CELLS - 1)]))[:kept]
            rows.append(len(order))
            shingles.append(own[order])
            longest.append(((100 + percent) * (n - np.arange(len(order))) - percent * n) // max(percent, 1))
        row = pa.array(np.repeat(np.arange(len(rows)), rows))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k).take(row) for k in range(3)), pa.array(np.repeat(np.diff(offsets), rows).astype(np.int64)),
             pa.array(np.concatenate(shingles)), pa.array(np.concatenate(longest))],
            ["id", "component", "size", "n", "shingle", "longest"])


def _remaining(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can be linked, among buckets with several components.

    Shingles are ordered from rare to common.  The first one that two linked sets share stands early
    in both, and in the smaller set so early that few sets qualify.  Of each shingle's largest
    component no two members are paired.
    """
    mixed = groups.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = groups.join(mixed.select("key"), "key", "left_semi").select("id", "component", "size").distinct().checkpoint()
    own = sets.join(broadcast_if_small(members), "id").select("id", "component", "size", "shingles").checkpoint()
    counted = (own.select(F.explode("shingles").alias("shingle"))
               .groupBy(F.col("shingle").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).agg(F.count("*").alias("n")).toArrow())
    counts = np.zeros(CELLS, dtype=np.int32)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    rare = own.mapInArrow(lambda batches: _rare_first(batches, counts, percent),
                          "id long, component long, size long, n long, shingle long, longest long").checkpoint()
    met = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max(F.struct("size", "component")).alias("most"))
           .where("low <> high").select("shingle", F.col("most.component").alias("largest")).checkpoint())
    rare = (rare.join(broadcast_if_small(met), "shingle")
            .select("id", "component", "n", "shingle", "longest", (F.col("component") == F.col("largest")).alias("inside"))
            .checkpoint())
    small, large = rare.where("longest >= n").alias("s"), rare.alias("l")
    fits = F.expr("s.shingle = l.shingle and s.component <> l.component and (s.n, s.id) < (l.n, l.id) "
                  "and l.n <= s.longest and s.n <= l.longest")
    pair = F.expr("least(s.id, l.id)").alias("a"), F.expr("greatest(s.id, l.id)").alias("b")
    return (small.where("not inside").join(large, fits).select(*pair)
            .union(small.where("inside").join(large.where("not inside"), fits).select(*pair)).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 30, rows: int = 5) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles (A-Z lower-cased) share at
    least ``percent`` of their union.  ``component_id`` is the least id reachable over links;
    ``kept`` marks the document that bears it.  A text shorter than a shingle is one shingle.
    Null, empty and blank texts have no shingles and are linked with nothing.  A row without an id
    is returned unlinked and kept.  Rows that repeat an id are each judged by their own text; groups
    with the same least id are one.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(lambda batches: _sign(batches, words, bands, rows),
                              "id long, n_shingles long, one long, two long, keys array<long>").checkpoint()
    # Equal sets are one class; only its least document takes part in the search.
    full = signed.where("n_shingles > 0 and id is not null")
    classes = full.groupBy("one", "two").agg(F.min("id").alias("id")).checkpoint()
    buckets = (full.join(classes, ["one", "two", "id"], "left_semi")
               .select("id", "n_shingles", F.explode("keys").alias("key")).distinct())
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = buckets.join(shared.select("key"), "key", "left_semi").checkpoint()
    sharing = broadcast_if_small(buckets.select("id").distinct().checkpoint())
    sets = (texts.join(sharing, "id", "left_semi")
            .mapInArrow(lambda batches: _sets(batches, words), "id long, shingles array<long>")
            .checkpoint())

    links = _confirmed(_candidates(buckets, percent).checkpoint(), sets, percent).checkpoint()
    sized = broadcast_if_small(_components(links).checkpoint())
    groups = buckets.join(sized, "id", "left").select(
        "id", "key", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))
    links = links.union(_confirmed(_remaining(groups, sets, percent).checkpoint(), sets, percent)).checkpoint()

    named = (classes.join(connected_components(links), F.col("id") == F.col("node"), "left")
             .select("one", "two", F.coalesce("component", "id").alias("component_id")))
    named = full.join(named, ["one", "two"]).select("id", "n_shingles", "component_id")
    rest = signed.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return named.union(rest).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` does not keep.

    Rows that repeat an id stay together if one of them is kept, so that no text is lost.
    """
    found = near_duplicates(docs, id_col, text_col, words, percent)
    dropped = found.groupBy(id_col).agg(F.max("kept").alias("kept")).where("not kept").select(id_col).checkpoint()
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(docs.columns)
