"""Periodic runs in documents: stretches of words that repeat themselves four times or more.

Periods are searched by octave, from P up to 2P.  For each octave a document is laid out in
overlapping tiles, long enough that every run of four periods lies whole in one of them:

1. At every P-th word, a boundary, hashes of word blocks tell at which periods of the octave the next
   words repeat.  Only tiles with such a boundary are solved.
2. Each tile is solved by itself.  The Z-function of the words after a boundary, and that of the
   reversed words before it, say how far a period holds on both sides.
3. The fragments are shuffled by document and period, and those that overlap are stitched to runs.

A period is only followed if no shorter one explains the same words, so few remain at any place,
however repetitive a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.sizes import broadcast_if_small
from tillroll.llm.words import mix, split_words
from tillroll.session import checkpoint_root

#: A run holds its period at least this often, and at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Tiles of short periods are not made shorter than this.
LEAST_TILE = 4096

_STEP = np.uint64(0x9FB21C651E98DF25)


class Blocks:
    """Hashes of all blocks of ``length`` words; two doubled blocks make one of the next octave."""

    def __init__(self, hashes: np.ndarray, length: int = 1):
        self.hashes, self.length = hashes, length

    def doubled(self) -> Blocks:
        first, second = self.hashes[:-self.length], self.hashes[self.length:]
        return Blocks(mix(first * _STEP + second), 2 * self.length)

    def repeats(self, at: np.ndarray, shift: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the two periods of words from ``at`` on stand ``shift`` words later as well.

        Two periods of an octave are two to four blocks long, so four blocks cover them.
        """
        same = at + shift + 2 * period <= len(self.hashes) + self.length - 1
        last = 2 * period - self.length
        for offset in (0, self.length, 2 * self.length, last):
            own = at[same] + np.minimum(offset, last)[same]
            same[same] = self.hashes[own] == self.hashes[own + shift[same]]
        return same


def _prime_factors(limit: int) -> np.ndarray:
    """The least prime factor of every number up to ``limit``."""
    least = np.arange(limit + 1)
    for p in range(2, int(limit ** 0.5) + 1):
        if least[p] == p:
            own = least[p * p::p]
            own[own == np.arange(p * p, limit + 1, p)] = p
    return least


def boundary_periods(blocks: Blocks, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries, and periods of the octave that hold for three periods from there and are no multiple of a shorter one."""
    length = blocks.length
    later = np.arange(length, len(blocks.hashes))
    boundary = later // length * length - length
    hit = np.flatnonzero(blocks.hashes[later] == blocks.hashes[boundary])
    at, period = boundary[hit], later[hit] - boundary[hit]
    holds = blocks.repeats(at, period, period)
    at, period = at[holds], period[holds]
    rest, whole = period.copy(), np.ones(len(at), dtype=bool)
    while (rest > 1).any():
        prime = factors[rest]
        open_ = np.flatnonzero(whole & (rest > 1))
        whole[open_] = ~blocks.repeats(at[open_], period[open_] // prime[open_], period[open_])
        rest = np.where(rest > 1, rest // np.maximum(prime, 1), rest)
    return at[whole], period[whole]


def solve_tile(words: np.ndarray, boundaries: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``words`` around a boundary in which ``period`` holds.

    The next place after the boundary where words a period apart differ gives the value of the
    Z-function there, the last one before it that of the reversed words.
    """
    breaks = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
    nearest = np.unique(np.searchsorted(breaks, boundaries[boundaries < len(words) - period]))
    for start, end in zip(breaks[nearest - 1] + 1, breaks[nearest] + period):
        if end - start >= LEAST_REPEATS * period:
            yield int(start), int(end)


def fragments(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of stretches that together make up every run; a run may come in several pieces."""
    blocks, factors = Blocks(words), _prime_factors(len(words) // 3)
    while LEAST_REPEATS * blocks.length <= len(words):
        at, period = boundary_periods(blocks, factors)
        # Runs of four periods are shorter than half a tile, and a tile starts at every half.
        half = max(LEAST_TILE // 2, 2 * LEAST_REPEATS * blocks.length)
        tile = np.concatenate([at // half, at // half - 1])
        key = np.stack([tile, np.tile(period, 2)], axis=1)[tile >= 0]
        places = np.tile(at, 2)[tile >= 0]
        order = np.lexsort((places, key[:, 1], key[:, 0]))
        key, places = key[order], places[order]
        cuts = np.flatnonzero(np.any(np.diff(key, axis=0, prepend=-1), axis=1))
        for i, j in zip(cuts, [*cuts[1:], len(key)]):
            number, q = map(int, key[i])
            low = number * half
            for start, end in solve_tile(words[low:low + 2 * half], places[i:j] - low, q):
                yield q, low + start, low + end
        blocks = blocks.doubled()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_words(batch.column(2)):
            hashes = part.hashes()
            # A word of its own between two texts keeps runs from crossing over.
            gaps = part.bounds()[1:-1]
            words = np.insert(hashes, gaps, mix(np.arange(len(gaps), dtype=np.uint64) ^ _STEP))
            first = part.bounds()[:-1] + np.arange(part.rows)
            rows = np.array(sorted(set(fragments(words))), dtype=np.int64).reshape(-1, 3)
            text = np.searchsorted(first, rows[:, 1], "right") - 1
            source = pa.array(part.first_row + text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), batch.column(1).take(source), pa.array(rows[:, 0]),
                 pa.array(rows[:, 1] - first[text]), pa.array(rows[:, 2] - first[text])],
                ["id", "digest", "period", "start", "end"])


def _stitched(found: DataFrame) -> DataFrame:
    """Runs from fragments: those of one document and period that share at least a period of words are one run."""
    place = W.partitionBy("id", "digest", "period").orderBy("start", "end")
    reach = F.max("end").over(place.rowsBetween(W.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("long")
    return (found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(place.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("id", "digest", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= LEAST_WORDS).select("id", "digest", "start", "length", "period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            words = (text.as_py() or b"").split()
            if runs.is_valid:
                start, length, period = (runs.values.field(name).to_numpy() for name in ("start", "length", "period"))
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.binary()).cast(pa.string())],
                                         ["id", "runs", "collapsed_text"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``runs`` and ``collapsed_text``.

    A run is a stretch of six words or more that repeats its shortest period at least four times and
    that no neighbouring word prolongs.  ``runs`` lists start (word number), length and period, by
    start, then period.  ``collapsed_text`` keeps of every run only its first period; words are
    joined by a space.  Null, empty and blank texts have no words.  Rows that repeat an id are each
    judged by their own text, and a null id is kept.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find, "id long, digest long, period long, start long, end long")
    runs = (_stitched(found).groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).checkpoint())
    joined = texts.join(broadcast_if_small(runs), F.expr("id <=> own_id and digest = own_digest"), "left")
    run = "array<struct<start: long, period: long, length: long>>"
    return (joined.select("id", "text", "runs").mapInArrow(_collapse, f"id long, runs {run}, collapsed_text string")
            .select(F.col("id").alias(id_col), F.coalesce("runs", F.array().cast(run)).alias("runs"), "collapsed_text"))
