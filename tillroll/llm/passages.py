"""Removing passages that earlier documents already hold.

A passage recurs if 13 consecutive words also stand in another document.  The search goes from
cheap to exact:

1. Every window of 13 words names one of its runs of five words, the one with the least hash, as
   its seed.  Equal windows name equal seeds, and neighbouring windows mostly share one, so a
   document has few seeds.  Only seeds found in two documents or more matter.
2. Around recurring seeds, documents yield segments: the words of all windows with that seed.
   Equal segments are counted once.
3. Segments are dealt into shards by seed.  A seed that very many documents hold would make one
   shard grow with the corpus, so its windows become segments of their own, dealt by their words.
4. A shard confirms which windows recur, compiles them into an Aho-Corasick automaton over words
   and streams its segments through it, which locates every occurrence and the first document that
   has it.
5. Documents lose the words under windows that start in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sizes import BROADCAST_BYTES, broadcast_if_small
from tillroll.llm.words import Words, sequence_hashes, split_words
from tillroll.session import checkpoint_root

WINDOW = 13
SEED = 5
#: Seeds in so many documents have their windows dealt one by one.
COMMON = 10_000
#: An automaton looks a word up among all words that can follow, so small ones are much faster.
SHARD_SEGMENTS = 256


def _window_seeds(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``part``: the place of its first word, its seed and the seed's place."""
    runs = sequence_hashes(part.hashes(), SEED)
    n = max(0, len(part.row) - WINDOW + 1)
    least, place = runs[:n].copy(), np.arange(n)
    for k in range(1, WINDOW - SEED + 1):
        other = runs[k:k + n]
        better = other < least
        least[better] = other[better]
        place[better] = np.flatnonzero(better) + k
    whole = np.flatnonzero(part.row[:n] == part.row[WINDOW - 1:WINDOW - 1 + n])
    # Seeds are even; the odd number above one marks it as common.
    return whole, least[whole].view(np.int64) & ~1, place[whole]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_words(batch.column(2)):
            window, seed, place = _window_seeds(part)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            source = pa.array(part.first_row + part.row[window[new]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), batch.column(1).take(source), pa.array(seed[new])], ["id", "digest", "seed"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_words(batch.column(2)):
            seeds = batch.column(3).slice(part.first_row, part.rows)
            recurring = np.unique(seeds.flatten().to_numpy())
            window, seed, place = _window_seeds(part)
            if not len(recurring) or not len(window):
                continue
            new = np.flatnonzero(np.diff(place, prepend=-1))
            size, own = np.diff(new, append=len(place)), seed[new]
            # Of the even and the odd form of a seed, only one can be listed.
            listed = recurring[np.minimum(np.searchsorted(recurring, own), len(recurring) - 1)]
            common = listed == own + 1
            known = (common | (listed == own)) & seeds.is_valid().to_numpy(zero_copy_only=False)[part.row[window[new]]]
            first, last, key = window[new][known & ~common], (window[new] + size - 1)[known & ~common], own[known & ~common]
            if (known & common).any():
                single = window[np.repeat(known & common, size)]
                first, last = np.concatenate([first, single]), np.concatenate([last, single])
                key = np.concatenate([key, sequence_hashes(part.hashes(), WINDOW)[single].view(np.int64)])
            last = last + WINDOW - 1
            row, data = part.row[first], part.data.tobytes()
            text = [b" ".join(data[i:j].split()) for i, j in zip(part.start[first].tolist(), part.end[last].tolist())]
            source = pa.array(part.first_row + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), batch.column(1).take(source), pa.array((key >> 32).astype(np.int32)),
                 pa.array((first - part.bounds()[row]).astype(np.int32)), pa.array(text, pa.binary()).cast(pa.string())],
                ["id", "digest", "key", "at", "segment"])


def locate_phrases(segments: list[str], first: list[int], last: list[int]) -> Iterator[tuple[int, list[int], list[int], list[int]]]:
    """Where windows recur in each segment: its number, then offsets, numbers of windows and first documents.

    Neighbouring windows with the same first document are one entry.  ``first`` and ``last`` are the
    least and greatest document that holds a segment.
    """
    letters: dict[str, str] = {}
    coded = []
    for segment in segments:
        # One character stands for a word; the gap in the code points is reserved for surrogates.
        coded.append("".join([letters.setdefault(w, chr(n if (n := len(letters)) < 0xD800 else n + 0x800))
                              for w in segment.split(" ")]))
    found: dict[str, tuple[int, int]] = {}
    for text, low, high in zip(coded, first, last):
        for i in range(len(text) - WINDOW + 1):
            phrase = text[i:i + WINDOW]
            seen = found.get(phrase)
            found[phrase] = (low, high) if seen is None else (min(low, seen[0]), max(high, seen[1]))
    automaton = ahocorasick.Automaton()
    for phrase, (low, high) in found.items():
        if low < high:
            automaton.add_word(phrase, low)
    if not len(automaton):
        return
    automaton.make_automaton()
    for number, text in enumerate(coded):
        offsets, counts, lows = [], [], []
        for end, low in automaton.iter(text):
            start = end - WINDOW + 1
            if lows and lows[-1] == low and offsets[-1] + counts[-1] == start:
                counts[-1] += 1
            else:
                offsets.append(start)
                counts.append(1)
                lows.append(low)
        if lows:
            yield number, offsets, counts, lows


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments come sorted by key; a shard ends between two keys once it is large enough."""
    def located(shard: pa.Table) -> pa.RecordBatch:
        rows = list(locate_phrases(*(shard[name].to_pylist() for name in ("segment", "first", "last"))))
        number, offsets, counts, lows = zip(*rows) if rows else ((), (), (), ())
        picked = shard.select(["key", "code"]).take(pa.array(number, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(picked["key"].chunks or [pa.array([], pa.int32())]),
             pa.concat_arrays(picked["code"].chunks or [pa.array([], pa.int64())]),
             pa.array(offsets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())), pa.array(lows, pa.list_(pa.int64()))],
            ["key", "code", "offsets", "counts", "lows"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table["key"].to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        begin = 0
        for end in starts.tolist():
            if end - begin >= SHARD_SEGMENTS:
                yield located(table.slice(begin, end - begin))
                begin = end
        rest = table.slice(begin)
    if rest is not None and len(rest):
        yield located(rest)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, removed = [], [], []
        for text, starts in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            words = (text.as_py() or b"").split()
            total.append(len(words))
            if starts.is_valid and len(starts.values):
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                at, windows = np.divmod(starts.values.to_numpy(), WINDOW)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + windows + WINDOW - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``, words joined by a space.

    A word goes if it lies in 13 consecutive words that also start in a document with a smaller id.
    All windows are judged on the texts as given.  Null, empty and blank texts have no words.  Rows
    that repeat an id never remove each other's words, and rows without an id neither lose words nor
    cost others theirs.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    # The digest tells rows apart that repeat an id with another text.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), (F.xxhash64(text_col) % 32768).cast("int").alias("digest"),
                        F.col(text_col).alias("text"))
    seeds = texts.where("id is not null").mapInArrow(_seeds, "id long, digest int, seed long")
    recurring = (seeds.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
                 .where("low < high").select("seed", F.when(F.col("n") >= COMMON, 1).alias("common")).checkpoint())
    hits = (seeds.join(broadcast_if_small(recurring, 4 * BROADCAST_BYTES), "seed").groupBy("id", "digest")
            .agg(F.collect_set(F.col("seed") + F.coalesce("common", F.lit(0))).alias("seeds")))
    segments = texts.join(hits, ["id", "digest"], "left").select("id", "digest", "text", "seeds").mapInArrow(
        _segments, "id long, digest int, key int, at int, segment string")
    code = F.xxhash64("segment").alias("code")
    located = (segments.groupBy("key", "segment").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .select("key", "segment", "first", "last", code)
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_locate, "key int, code long, offsets array<int>, counts array<int>, lows array<long>"))
    # A start and the number of windows from there on, always below 13, make one number.
    starts = F.transform(F.filter(F.arrays_zip("offsets", "counts", "lows"), lambda w: w["lows"] < F.col("id")),
                         lambda w: (w["offsets"] + F.col("at")).cast("long") * WINDOW + w["counts"])
    removed = (segments.select("id", "digest", "key", "at", code).join(located, ["key", "code"])
               .select("id", "digest", starts.alias("starts")).where(F.size("starts") > 0)
               .groupBy("id", "digest").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    return (texts.join(removed, ["id", "digest"], "left").select("id", "text", "starts")
            .mapInArrow(_strip, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
