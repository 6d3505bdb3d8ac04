"""Document operators against plain Python on small rows; all texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import mixing, near_duplicates, passages, ppm, quality
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, q_row string, id long, kept string"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [a + b for a in ("the", "ka", "mo", "Ti", "für") for b in ("", "re", "lu", "né", "so.")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(vocabulary, k=30))
    texts += [f"{t}\n{shared} {t[:50]}" for t in texts[:6]]
    for text in texts[:8]:
        copy = text.split(" ")
        copy[len(copy) // 2] = "changed"
        texts += [text, " ".join(copy)]
    texts += [None, "", " \t\n", "one", "one", "ONE", "two words", "a b c\x0bd", "x y " * 3000, "&&& *** ### " * 20,
              "same line here\n" * 9]
    return [(i, text, None if i % 7 == 0 else f"s{i % 3}", "clash", -i, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_counts(docs, rows):
    found = by_id(quality.quality_report(docs))
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        own, seen = words(text), set()
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        count = Counter(runs)
        for i, run in enumerate(runs):
            if count[run] > 1:
                seen.update(range(i, i + 5))
        lines = [line for line in (text or "").split("\n") if words(line)]
        failed = len(own) < 10 or 100 * len(seen) > 20 * len(own)
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(seen), failed)
        assert not (failed and r.kept)
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {doc for doc, r in found.items() if r.kept}
    assert quality.keep_good_documents(docs).columns == docs.columns


@pytest.mark.parametrize("common, broadcast", [(passages.COMMON, True), (3, False)])
def test_repeated_passages(docs, rows, monkeypatch, common, broadcast):
    monkeypatch.setattr(passages, "COMMON", common)
    if not broadcast:
        monkeypatch.setattr(passages, "BROADCAST_BYTES", 0)
    first = {}
    for doc, text, *_ in rows:
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), doc)
    found = by_id(passages.remove_repeated_passages(docs))
    assert len(found) == len(rows)
    removed = 0
    for doc, text, *_ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < doc:
                gone.update(range(i, i + 13))
        removed += len(gone)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed) == (len(own), len(gone))
        assert hashlib.sha256(found[doc].kept_text.encode()).digest() == hashlib.sha256(kept.encode()).digest()
    assert removed


def test_passages_of_rows_that_repeat_an_id(spark):
    passage, other = (" ".join(f"{letter}{i}" for i in range(20)) for letter in "ab")
    table = [(1, passage), (2, passage), (2, passage), (2, f"{other} {passage} end"), (2, other), (None, passage), (None, other)]
    found = passages.remove_repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 20, 0), (0, 20, 0), (1, 20, 0), (2, 20, 0), (2, 20, 20), (2, 20, 20), (2, 41, 20)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, size):
    sets = {}
    for doc, text, *_ in rows:
        own = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if all(component[component[a]] == component[a] for a in component):
            break
    found = by_id(near_duplicates.near_duplicates(docs, words=size))
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {
        d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def test_one_document_links_many_that_are_not_alike(spark):
    shared = " ".join(f"s{i}" for i in range(104))
    texts = [shared if doc == 700 else f"{shared} " + " ".join(f"d{doc}w{i}" for i in range(20)) for doc in range(1000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_no_document_is_alike_enough(spark):
    shared = " ".join(f"s{i}" for i in range(104))
    texts = [f"{shared} " + " ".join(f"d{doc}w{i}" for i in range(14)) for doc in range(10)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert all(r.kept for r in near_duplicates.near_duplicates(docs).collect())
    assert near_duplicates.drop_near_duplicates(docs).count() == 10


def test_rows_that_repeat_an_id_lose_no_text(spark):
    text, other = " ".join(f"s{i}" for i in range(50)), " ".join(f"t{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text), (3, other), (1, other), (7, text), (9, "alone"), (9, "alone"), (None, text)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 1, True), (3, 1, False), (3, 3, True), (7, 3, False), (9, 9, True), (9, 9, True)]
    assert sorted(r.doc_id or 0 for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1, 3, 3, 9, 9]


def test_mix_reaches_its_targets(docs, rows):
    found = by_id(mixing.mix_sources(docs))
    again = by_id(mixing.mix_sources(docs.repartition(5)))
    assert found == again and len(found) == len(rows)
    sources, total = {}, 0
    for doc, text, source, *_ in rows:
        r = found[doc]
        assert r["size"] == len(words(text)) and 0 <= r.taken <= 3 * r["size"]
        sources.setdefault(source, [r.target, r.source_size, 0])[2] += r.taken
        total += r["size"]
    assert sum(target for target, *_ in sources.values()) == pytest.approx(total)
    for target, size, taken in sources.values():
        assert target <= 3 * size + 1e-6 and taken == pytest.approx(target, rel=0.02, abs=30)


def test_every_part_of_the_mix_keeps_to_the_weights(spark):
    # Two thousand documents of 100 words; sources a, b and c weigh 1, 2 and 3.
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 100).alias("text"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"),
        F.lit(1).alias("size"))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    order = [r.source for r in mixed.collect()]
    assert Counter(order) == pytest.approx({"a": 333, "b": 667, "c": 1000}, abs=2)
    for part in range(0, 2000, 250):
        own = Counter(order[part:part + 250])
        assert own["a"] == pytest.approx(250 / 6, abs=50) and own["c"] == pytest.approx(125, abs=50)
    taken = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({doc: n for doc, n in taken.items() if n})


def test_mixed_rows_that_repeat_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (2, "d", None), (None, "e f", "y"), (3, None, "y")], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 5
    found = mixing.mixed_documents(docs).collect()
    assert {r.doc_id for r in found} <= {1, 2, None} and found


def test_small_sources_reach_their_targets_beside_large_ones(spark):
    large = spark.range(40).select("id", F.lit("large").alias("source"), F.repeat(F.lit("a "), 1_000_000).alias("text"))
    small = spark.range(100, 160).select("id", F.concat(F.lit("small"), F.col("id") % 20).alias("source"), F.lit("b " * 11).alias("text"))
    found = mixing.mix_sources(large.union(small), id_col="id").where("id >= 100").collect()
    assert len(found) == 60 and all((r.taken, r.copies) == (33, 3) for r in found)


def plain_ppm(texts, order=5):
    """A function that gives the log10 probability of a text, by dictionaries of contexts."""
    contexts = {}
    stream = lambda own: [254] * order + [*" ".join(own).encode()] + [255]
    for own in texts:
        symbols = stream(own)
        for i in range(order, len(symbols)):
            for k in range(order + 1):
                contexts.setdefault(tuple(symbols[i - k:i]), Counter())[symbols[i]] += 1

    def score(own):
        symbols, total = stream(own), 0.0
        for i in range(order, len(symbols)):
            excluded = set()
            for k in range(order, -1, -1):
                seen = {s: n for s, n in contexts.get(tuple(symbols[i - k:i]), {}).items() if s not in excluded}
                if seen:
                    room = sum(seen.values()) + len(seen)
                    total += math.log10(seen.get(symbols[i], len(seen)) / room)
                    if symbols[i] in seen:
                        break
                    excluded |= seen.keys()
            else:
                total -= math.log10(256 - len(excluded))
        return total
    return score


@pytest.mark.parametrize("common", [1_000_000, 9])
def test_scores_equal_a_plain_model(spark, rows, monkeypatch, common):
    monkeypatch.setattr(ppm, "COMMON_ROWS", common)  # the smaller number leaves most contexts to the join
    rows = [*rows, (300, "x" * 3000, None, "", 0, ""), (301, "q" * 300, None, "", 0, "")]
    found = by_id(ppm.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 5 == 2))
    lowered = {doc: words("".join(c.lower() if c.isascii() else c for c in text or "")) for doc, text, *_ in rows}
    counts = Counter(w for doc, own in lowered.items() if doc % 5 != 2 for w in [*own, None])
    score = plain_ppm([own for doc, own in lowered.items() if doc % 5 != 2])
    size = sum(counts.values()) + len(counts) + 1
    for doc, own in lowered.items():
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, sum(counts[w] > 0 for w in [*own, None]), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in [*own, None]))
        assert r.score == pytest.approx(score(own))


def test_word_order_changes_a_score_and_repeated_rows_are_kept(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (1, text), (2, text), (12, text), (22, " ".join(sorted(text.split())))]
    found = ppm.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 9).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 5 and scores[12] == pytest.approx(scores[1]) and scores[12] > scores[22] + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (quality.quality_report, quality.keep_good_documents, passages.remove_repeated_passages,
                     near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates, mixing.mix_sources,
                     mixing.mixed_documents, lambda docs: ppm.score_documents(docs, F.lit(False))):
        assert operator(none).collect() == []
