"""Periodic runs against a plain search over small texts made up for the tests."""

import random

import numpy as np
import pytest

from tillroll.llm import repetition, sizes


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def texts():
    rng = random.Random(6)
    made = []
    for i in range(150):
        words = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            unit = rng.choices("abcd", k=rng.randint(1, 12))
            words += unit * rng.randint(2, 9) + unit[:rng.randint(0, len(unit))]
        made.append(words)
    thue = [0]
    while len(thue) < 2048:
        thue += [1 - x for x in thue]
    made.append(list(map(str, thue)) * 5)
    unit = rng.choices("abcdefghijk", k=3000)
    return [*made, ["x"] * 30000, ["x", "y"] * 9000 + ["x"], unit * 4 + unit[:700], [*"aab"] * 3000 + [*"aabab"] * 2000]


def test_fragments_make_up_the_runs_of_each_text():
    words = ["a", "b", "c"] * 4000
    found = set(repetition.fragments(np.array([hash(w) for w in words]).astype(np.uint64)))
    assert {q for q, _, _ in found} == {3} and min(s for _, s, _ in found) == 0 and max(e for *_, e in found) == 12000


@pytest.mark.parametrize("limit", [None, 0])
def test_equals_a_plain_search(spark, monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(repetition, "broadcast_if_small", lambda table: sizes.broadcast_if_small(table, limit))
    made = texts() if limit is None else texts()[:40]
    rows = [(i, "\n ".join(words), "x", 0) for i, words in enumerate(made)]
    rows += [(900, None, "x", 0), (901, " \t", "x", 0), (902, "a " * 9, "x", 0), (902, "b", "x", 0), (902, "a " * 9, "x", 0), (None, "a " * 7, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, start int").repartition(3)
    found = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed_text) for r in repetition.find_runs(docs).collect()), key=repr)
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 5000 or doc is None else None
        expected.append((doc, runs, words))
    expected.sort(key=lambda r: repr(r[0]))
    found.sort(key=lambda r: repr(r[0]))
    by_id = {}
    for doc, runs, words in expected:
        by_id.setdefault(doc, []).append((runs, words))
    for doc, runs, collapsed in found:
        options = []
        for own, words in by_id[doc]:
            own = runs if own is None else own
            gone = {i for start, q, length in own for i in range(start + q, start + length)}
            options.append((own, " ".join(w for i, w in enumerate(words) if i not in gone)))
        assert (runs, collapsed) in options
    assert len(found) == len(rows)
    if limit is None:
        large = {doc: runs for doc, runs, _ in found}
        assert large[151] == [(0, 1, 30000)] and large[152] == [(0, 2, 18001)] and large[153] == [(0, 3000, 12700)]
        assert large[150][0] == (0, 2048, 10240) and len(large[150]) == 1


def test_empty_table(spark):
    assert repetition.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
