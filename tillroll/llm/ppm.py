"""Scoring documents by prediction by partial matching (PPM), trained on part of the corpus.

The model is a trie of byte contexts over running text: each byte is predicted from the bytes before
it, across words.  A byte unseen in the longest context escapes to the next shorter one (escape
method C), where symbols of the longer context are excluded, down to a uniform choice.

How probable a byte is depends only on itself and its longest context, so the trie is kept as a table
of grams, one row for each context with a byte after it:

1. Grams are counted over all texts, summed per task before they are shuffled.
2. They are dealt by the last two bytes of the context.  What shorter contexts share these bytes lie
   in the same part, so each part of the trie works out the probabilities of its grams by itself.
3. Texts add up the probabilities of their grams.  Workers hold the common ones, which are at most a
   fixed number at any corpus size; the others are joined.

Words are counted and looked up in the same way, for a plain word-frequency score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, split_words
from tillroll.session import checkpoint_root

#: Bytes in the longest context.
ORDER = 5
#: UTF-8 has no such bytes: before a text, and after it.
START, END = 0xFE, 0xFF
#: Workers hold at most so many common grams, and as many words.
COMMON_ROWS = 1_200_000
MERGE_ROWS = 1_500_000
PART_GRAMS = 500_000


def grams(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, words joined by a space and ended by END: its text and its gram.

    A gram holds the byte in its lowest eight bits and its context above them, the nearest byte first.
    """
    length = part.end - part.start
    reach = np.concatenate([[0], np.cumsum(length + 1)])
    bounds = part.bounds()
    size = ORDER + np.maximum(reach[bounds[1:]] - reach[bounds[:-1]], 1)
    start = np.concatenate([[0], np.cumsum(size)])
    first = start[part.row] + ORDER + reach[:-1] - reach[bounds[part.row]]
    symbols = np.full(start[-1], 32, dtype=np.uint64)
    shift = np.repeat(first - part.start, length)
    own = np.arange(len(shift)) + np.repeat(part.start - (reach[:-1] - np.arange(len(length))), length)
    symbols[own + shift] = part.data[own]
    symbols[start[1:] - 1] = END
    symbols[(start[:-1, None] + np.arange(ORDER)).ravel()] = START
    keys = symbols.copy()
    for k in range(1, ORDER + 1):
        keys[k:] |= symbols[:-k] << np.uint64(8 * k)
    real = np.ones(len(keys), dtype=bool)
    real[(start[:-1, None] + np.arange(ORDER)).ravel()] = False
    return np.repeat(np.arange(part.rows), size - ORDER), keys[real]


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return (keys[first], *(np.add.reduceat(c[order], first) if len(first) else c[:0] for c in counts))


class Tally:
    """Counts of keys: in training texts, and in all."""

    def __init__(self):
        self.parts, self.waiting = [], 0

    def add(self, keys: np.ndarray, training: np.ndarray) -> None:
        for own, trained in ((keys[training], True), (keys[~training], False)):
            found, times = np.unique(own, return_counts=True)
            self.parts.append((found, times * trained, times))
            self.waiting += len(found)
        if self.waiting > MERGE_ROWS:
            self.parts = [self.total()]
            self.waiting = 0

    def total(self) -> tuple[np.ndarray, ...]:
        return _summed(*map(np.concatenate, zip(*self.parts))) if self.parts else (np.zeros(0, dtype=np.uint64),) + (np.zeros(0, dtype=np.int64),) * 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies = {True: Tally(), False: Tally()}
    for batch in batches:
        training = batch.column(0).to_numpy(zero_copy_only=False)
        for part in split_words(batch.column(1), lower=True):
            own = training[part.first_row:part.first_row + part.rows]
            tallies[True].add(part.hashes(), own[part.row])
            row, keys = grams(part)
            tallies[False].add(keys, own[row])
    for word, tally in tallies.items():
        keys, n, times = tally.total()
        for i in range(0, len(keys), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[part]), word)), pa.array(keys[part].view(np.int64)), pa.array(n[part]), pa.array(times[part])],
                ["word", "key", "n", "times"])


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _context_counts(keys: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams of a shorter context with their counts."""
    return _summed(keys & np.uint64((1 << 8 * (order + 1)) - 1), n)


def log10_probabilities(keys: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of each gram's byte after its context.

    ``levels`` holds, from the shortest context to the longest, the grams seen in training and their counts.
    """
    result, open_ = np.zeros(len(keys)), np.arange(len(keys))
    hidden, known = np.zeros(len(keys)), np.zeros(len(keys))
    for order in range(len(levels) - 1, -1, -1):
        seen, n = levels[order]
        contexts, at = np.unique(seen >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(at, weights=n, minlength=len(contexts)), np.bincount(at, minlength=len(contexts))
        key = keys[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
        context = _find(contexts, key >> np.uint64(8))
        here, context, key = open_[context >= 0], context[context >= 0], key[context >= 0]
        fresh = kinds[context] - known[here]
        room = total[context] - hidden[here] + fresh
        place = _find(seen, key)
        # If the longer context knew every symbol of this one, nothing is left to choose from here.
        part = np.where(place >= 0, n[place], fresh)
        result[here] += np.where(fresh > 0, np.log10(np.maximum(part, 1)) - np.log10(np.maximum(room, 1)), 0)
        if order:
            # Symbols of this context are excluded from the next shorter one.
            shorter, m = levels[order - 1]
            again = _find(shorter, seen & np.uint64((1 << 8 * order) - 1))
            shadow = np.bincount(at, weights=m[again], minlength=len(contexts))
            hidden[here] = shadow[context]
        known[here] = kinds[context]
        found = np.zeros(len(keys), dtype=bool)
        found[here[place >= 0]] = True
        open_ = open_[~found[open_]]
    result[open_] -= np.log10(np.maximum(256 - known[open_], 1))
    return result


def _predict(short: list[tuple[np.ndarray, np.ndarray]]):
    """Probabilities of grams that come sorted by the last two bytes of their context."""
    def solved(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        trained = n > 0
        levels = short + [_context_counts(keys[trained], n[trained], order) for order in range(2, ORDER + 1)]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(log10_probabilities(keys, levels))], ["key", "score"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append([batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()])
            rows += len(batch)
            if rows >= PART_GRAMS:
                keys, n = map(np.concatenate, zip(*waiting))
                near = keys >> np.uint64(8) & np.uint64(0xFFFF)
                end = int(np.flatnonzero(near != near[-1])[-1]) + 1 if (near != near[-1]).any() else 0
                if end:
                    yield solved(keys[:end], n[:end])
                waiting, rows = [[keys[end:], n[end:]]], len(keys) - end
        if rows:
            yield solved(*map(np.concatenate, zip(*waiting)))
    return predict


def _score(common: dict[bool, tuple[np.ndarray, ...]]):
    """A summary row per text over its common words and grams, and a row for each other one in it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_words(batch.column(3), lower=True):
                sums, others = [np.bincount(part.row, minlength=part.rows)], []
                for word, (row, keys) in ((True, (part.row, part.hashes())), (False, grams(part))):
                    table, *values = common[word]
                    # Sorted keys are found several times faster than keys in text order.
                    kinds, place = np.unique(keys, return_inverse=True)
                    at = _find(table, kinds)[place]
                    there = at >= 0
                    sums += [np.bincount(row[there], weights=v[at[there]], minlength=part.rows) for v in values]
                    others.append((row[~there], keys[~there], np.full(len(keys) - there.sum(), word)))
                row, keys, word = map(np.concatenate, zip(*others))
                source = pa.array(part.first_row + np.concatenate([np.arange(part.rows), row]))
                # Summaries have keys of their own, so that no group of rows without a key forms.
                first = lambda values, kind: pa.array(np.concatenate([values, np.zeros(len(row))]).astype(kind))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).take(source) for i in range(3)), pa.array(np.arange(len(source)) < part.rows),
                    pa.array(np.concatenate([np.zeros(part.rows, dtype=bool), word])),
                    pa.array(np.concatenate([np.arange(part.rows), keys.view(np.int64)])),
                    first(sums[0], np.int64), first(sums[1], np.int64), first(sums[2], np.float64), first(sums[3], np.float64)],
                    ["id", "digest", "held_out", "summary", "word", "key", "words", "known", "base", "score"])
    return score


def _arrays(table: DataFrame) -> list[np.ndarray]:
    collected = table.toArrow()
    return [column.to_numpy() for column in collected.columns]


def _least_common(table: DataFrame) -> int:
    """The least power of two that at most ``COMMON_ROWS`` rows of ``table`` reach in number of times."""
    steps = [1 << k for k in range(63)]
    reached = table.agg(*[F.count_if(F.col("times") >= step) for step in steps]).first()
    return next((step for step, n in zip(steps, reached) if n <= COMMON_ROWS), steps[-1])


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model trained on the texts that are not held out.

    ``held_out`` is a boolean column expression over ``docs``; null counts as false.  Texts are
    lower-cased (A-Z) and read as words joined by a space.  Tokens are words, then one end per text.
    Returns id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, ``base_score``
    (add-one word frequencies) and ``score``.  Null, empty and blank texts are an end alone.  Repeated
    rows are trained on and returned as often as they occur.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), (F.xxhash64(text_col) % 65536).alias("digest"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    counted = (texts.select(~F.col("held_out"), "text").mapInArrow(_count, "word boolean, key long, n long, times long")
               .groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("times").alias("times")).checkpoint())
    ends = texts.where("not held_out").count()
    totals = {r.word: r for r in counted.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("kinds")).collect()}
    tokens, kinds = (totals[True].n + ends, totals[True].kinds + (ends > 0)) if True in totals else (ends, int(ends > 0))

    trained = counted.where("not word and n > 0")
    # At most 65,536 and 256 rows: the contexts of one byte and of none.
    short = [_summed(keys.view(np.uint64), n) for keys, n in (
        _arrays(trained.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.sum("n").alias("n"))) for mask in (0xFF, 0xFFFF))]
    near = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    scored = (counted.where("not word").select("key", "n", near.alias("near")).repartition("near").sortWithinPartitions("near")
              .select("key", "n").mapInArrow(_predict(short), "key long, score double"))
    base = lambda n: F.log10((n + 1) / F.lit(float(tokens + kinds + 1)))
    words = counted.where("word").select("key", "times", (F.col("n") > 0).cast("long").alias("known"), base(F.col("n")).alias("base"))
    gram_scores = counted.where("not word").select("key", "times").join(scored, "key").checkpoint()

    common, least = {}, {}
    for word, table, columns in ((True, words, ("known", "base")), (False, gram_scores, ("score",))):
        least[word] = _least_common(table)
        key, *values = _arrays(table.where(F.col("times") >= least[word]).select("key", *columns))
        order = np.argsort(key.view(np.uint64))
        common[word] = (key.view(np.uint64)[order], *(v[order] for v in values))
    rare = (words.where(F.col("times") < least[True]).select(F.lit(True).alias("word"), "key", F.col("known").alias("own_known"), F.col("base").alias("own_base"), F.lit(0.0).alias("own_score"))
            .union(gram_scores.where(F.col("times") < least[False]).select(F.lit(False), "key", F.lit(0).cast("long"), F.lit(0.0), "score"))
            .withColumn("summary", F.lit(False)))
    parts = texts.mapInArrow(_score(common), "id long, digest long, held_out boolean, summary boolean, word boolean, key long, "
                             "words long, known long, base double, score double")
    both = lambda name: F.sum(F.col(name) + F.coalesce(f"own_{name}", F.lit(0)))
    sums = parts.join(rare, ["summary", "word", "key"], "left").groupBy("id", "digest", "held_out").agg(
        F.sum(F.col("summary").cast("long")).alias("rows"), F.sum("words").alias("words"),
        both("known").alias("known"), both("base").alias("base"), both("score").alias("score"))
    # Equal rows were added up; each gets its share back.
    share = lambda name: F.col(name) / F.col("rows")
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.col("id").alias(id_col), "held_out", (share("words") + 1).cast("long").alias("n_tokens"),
                    (share("known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (share("base") + base(F.lit(ends))).alias("base_score"), share("score").alias("score")))
