"""Finding benchmark passages in documents: a prefix-filtered join on word shingles.

An item is known by its windows of ten consecutive words.  A window can only occur where each of its
shingles (three consecutive words) does, so it is enough to look for one of them, the rarest:

1. Shingles of all items are counted over the documents.
2. Every window is filed under its rarest shingle, its necessary prefix in the order of rarity.
3. Documents give up their words around these shingles only.  Windows are joined to them by shingle,
   kept if the text is long enough on both sides, and confirmed word by word.

Workers tell relevant shingles from others by a table of bits whose size is fixed, so a benchmark of
any size can be searched; a wrong "maybe" costs a row, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sizes import broadcast_if_small
from tillroll.llm.words import PUNCTUATION, Words, mix, sequence_hashes, split_words
from tillroll.session import checkpoint_root

SHINGLE = 3
FILTER_BITS = 24


class ShingleFilter:
    """A bit for each of 2^24 cells, set where a wanted shingle falls."""

    def __init__(self, shingles: DataFrame):
        cell = F.col("shingle").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        words = (shingles.groupBy(F.shiftright(cell, 5).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(shingle & 31 as int))")).alias("bits")).toArrow())
        self.bits = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        cell = shingles & ((1 << FILTER_BITS) - 1)
        return (self.bits[cell >> 5] >> (cell & 31).astype(np.uint32)) & np.uint32(1) == 1


def _shingles(part: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first word, and hash, of every run of ``length`` words within one text."""
    hashes = mix(sequence_hashes(part.hashes(), length) + np.uint64(length))
    whole = np.flatnonzero(part.row[:len(hashes)] == part.row[length - 1:length - 1 + len(hashes)])
    return whole, hashes[whole].view(np.int64)


def _plain(part: Words) -> np.ndarray:
    return np.where(PUNCTUATION[part.data], np.uint8(32), part.data)


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each window: the window's words before it, and from it on."""
    for batch in batches:
        rows = []
        for part in split_words(batch.column(1), lower=True, gaps=PUNCTUATION):
            plain, bounds = _plain(part), part.bounds()
            hashes = {}
            for item, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])):
                length = int(min(SHINGLE, j - i))
                if not length:
                    continue
                if length not in hashes:
                    hashes[length] = dict(zip(*map(np.ndarray.tolist, _shingles(part, length))))
                words = b" ".join(plain[part.start[i]:part.end[j - 1]].tobytes().split()).decode().split(" ")
                for first in range(max(1, len(words) - window + 1)):
                    own = words[first:first + window]
                    for k in range(len(own) - length + 1):
                        rows.append((batch.column(0)[part.first_row + item].as_py(), hashes[length][i + first + k],
                                     length, k, len(own) - k, " ".join(own[:k]), " ".join(own[k:])))
        names = ["item", "shingle", "length", "before", "after", "head", "tail"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _count(batches: Iterator[pa.RecordBatch], wanted: ShingleFilter, lengths: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_words(batch.column(0), lower=True, gaps=PUNCTUATION):
            for length in lengths:
                _, hashes = _shingles(part, length)
                found, counts = np.unique(hashes[wanted.holds(hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], ["shingle", "n"])


def _places(batches: Iterator[pa.RecordBatch], wanted: ShingleFilter, lengths: list[int], window: int) -> Iterator[pa.RecordBatch]:
    """A summary row per text, then a row per place of a wanted shingle with the words around it."""
    for batch in batches:
        for part in split_words(batch.column(2), lower=True, gaps=PUNCTUATION):
            plain, bounds = _plain(part), part.bounds()
            size = np.diff(bounds)
            places, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for length in lengths:
                at, own = _shingles(part, length)
                known = wanted.holds(own)
                places.append(at[known])
                hashes.append(own[known])
            at, hashes = np.concatenate(places), np.concatenate(hashes)
            row = part.row[at]
            low, high = np.maximum(bounds[row], at - window + 1), np.minimum(bounds[row + 1], at + window)
            head = [b" ".join(plain[a:b].tobytes().split()) for a, b in zip(part.start[low], part.start[at])]
            tail = [b" ".join(plain[a:b].tobytes().split()) for a, b in zip(part.start[at], part.end[high - 1])]
            source = pa.array(part.first_row + np.concatenate([np.arange(part.rows), row]))
            none = pa.nulls(part.rows, pa.string())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(source), batch.column(1).take(source),
                pa.array(np.concatenate([size, size[row]]).astype(np.int64)),
                pa.concat_arrays([pa.nulls(part.rows, pa.int64()), pa.array(hashes)]),
                pa.array(np.concatenate([np.zeros(part.rows, dtype=np.int64), at - bounds[row]])),
                pa.concat_arrays([none, pa.array(head, pa.binary()).cast(pa.string())]),
                pa.concat_arrays([none, pa.array(tail, pa.binary()).cast(pa.string())]),
            ], ["id", "digest", "n_words", "shingle", "at", "head", "tail"])


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased.  A window is
    ``window`` consecutive words of an item; a shorter item is one window.  ``n_hit`` counts the
    document's words inside any occurrence of a window, ``items`` lists, sorted as strings, the items
    whose windows occur.  Null, empty and wordless texts and items match nothing; items without an
    id are left out.  Rows that repeat an id are each judged by their own text.  Other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    named = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    filed = named.mapInArrow(
        lambda batches: _item_windows(batches, window),
        "item string, shingle long, length long, before long, after long, head string, tail string").checkpoint()
    lengths = sorted(r[0] for r in filed.select("length").distinct().collect())

    wanted = ShingleFilter(filed.select("shingle"))
    counted = (texts.select("text").mapInArrow(lambda batches: _count(batches, wanted, lengths), "shingle long, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n")))
    counted = filed.select("shingle").distinct().join(counted, "shingle").checkpoint()
    # A window with a shingle that no document holds occurs nowhere; the others go under their rarest.
    phrase = F.concat_ws(" ", F.nullif("head", F.lit("")), "tail").alias("phrase")
    n = F.coalesce("n", F.lit(0))
    windows = (filed.join(broadcast_if_small(counted), "shingle", "left").groupBy(phrase)
               .agg(F.min_by(F.struct("shingle", "before", "after", "head", "tail"), F.struct(n, "shingle", "before")).alias("first"),
                    F.min(n).alias("n"), F.collect_set("item").alias("items"))
               .where("n > 0").select("first.*", "phrase", "items").checkpoint())

    rare = ShingleFilter(windows.select("shingle"))
    found = texts.mapInArrow(lambda batches: _places(batches, rare, lengths, window),
                             "id long, digest long, n_words long, shingle long, at long, head string, tail string").checkpoint()
    fits = F.expr("d.shingle = w.shingle and d.at >= w.before and d.n_words - d.at >= w.after "
                  "and startswith(concat(d.tail, ' '), concat(w.tail, ' ')) "
                  "and (w.before = 0 or endswith(concat(' ', d.head), concat(' ', w.head)))")
    matches = (found.where("shingle is not null").alias("d").join(broadcast_if_small(windows.drop("items")).alias("w"), fits)
               .select("id", "digest", (F.col("at") - F.col("before")).alias("start"),
                       (F.col("before") + F.col("after")).alias("length"), "phrase"))

    # Sorted by start, a match adds the words that reach beyond all matches before it.
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "length"))), F.struct(zero.alias("hit"), zero.alias("end")),
        lambda total, m: F.struct(
            (total["hit"] + F.greatest(zero, m["start"] + m["length"] - F.greatest(total["end"], m["start"]))).alias("hit"),
            F.greatest(total["end"], m["start"] + m["length"]).alias("end")))["hit"]
    owners = broadcast_if_small(windows.select("phrase", F.explode("items").alias("item")))
    judged = (matches.join(owners, "phrase").groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"))
              .agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")).checkpoint())
    return (found.where("shingle is null")
            .join(broadcast_if_small(judged), F.expr("id <=> own_id and digest = own_digest"), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
                    F.coalesce(F.size("items"), zero).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
