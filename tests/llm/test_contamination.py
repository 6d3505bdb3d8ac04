"""Benchmark passages in documents, against a plain search. All texts are made up for the tests."""

import random
import re

import pytest

from tillroll.llm import contamination, sizes
from tillroll.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, window=10):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own and item is not None else ():
            windows.setdefault(tuple(own[i:i + window]), set()).add(item)
    result = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for phrase, holders in windows.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= holders
        result.append((doc, len(own), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(result, key=repr)


def found(spark, docs, items):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, item string, shingle int").repartition(3)
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id string, text string, id string")
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r["items"], r.contaminated) for r in find_contamination(docs, items).collect()), key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    vocabulary = ["the", "of", "Kalo", "für", "im", "7", "ra", "née", "so", "tu"]
    text = lambda n, gap=" ": gap.join(rng.choices(vocabulary, k=n))
    items = [(f"q{i}", text(rng.randint(12, 30))) for i in range(12)]
    items += [("short", "ra ra 7 so"), ("pair", "née née"), ("one", "zebra"), ("same", items[0][1]), ("none", ""), ("marks", "?!"),
              ("null", None), (None, text(15)), ("stem", items[1][1] + " " + text(12))]
    docs = [(i, text(rng.randint(1, 150))) for i in range(40)]
    for i in range(24):
        own = items[i % 12][1].split(" ")
        at = rng.randint(0, len(own) - 10)
        docs.append((100 + i, f"{text(5)} {', '.join(own[at:at + rng.choice([9, 10, 11, 40])]).upper()}. {text(9)}"))
    docs += [(200, None), (201, ""), (202, "?!"), (203, "a ZEBRA, zebra"), (203, "nothing here"), (203, "a ZEBRA, zebra"),
             (None, f"x {items[2][1]}"), (204, (items[3][1] + "\n") * 400), (205, "née. Née née")]
    return docs, items


def test_equals_a_plain_search(spark, tables):
    docs, items = tables
    assert found(spark, docs, items) == expected(docs, items)


def test_equals_a_plain_search_without_broadcasts(spark, tables, monkeypatch):
    monkeypatch.setattr(contamination, "broadcast_if_small", lambda table: sizes.broadcast_if_small(table, 0))
    docs, items = tables
    assert found(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [("a", "some words")]) == []
    assert found(spark, [(1, "some words")], []) == [(1, 2, 0, 0, [], False)]
