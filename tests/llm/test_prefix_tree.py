"""The conversation tree against a plain dictionary of prefixes; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm.prefix_tree import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, top int"


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()) for path, own in members.items())


@pytest.mark.parametrize("container", [1, 3, 20, 2000])
def test_equals_a_plain_tree(spark, container):
    rng = random.Random(container)
    turns = [("user", "hi"), ("user", "hé?"), ("bot", "hi"), ("", ""), ("bot", "a longer answer " * 5)]
    conversations = {conv: rng.choices(turns, k=rng.randint(1, 6)) for conv in range(100, 220)}
    conversations |= {conv: [turns[0]] * 9 for conv in range(5000, 5040)} | {conv: [turns[0]] * 9 for conv in range(60_000, 60_003)}
    conversations |= {7: [], 9000: [], 8: [turns[3]] * 2}
    rows = [(conv, i, role or None, text or None, "x", 1) for conv, own in conversations.items() for i, (role, text) in enumerate(own)]
    rows += [(None, 1, "user", "nobody", "x", 1)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, container=container).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected(conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "a", "x", "", 0), (1, None, "a", "first", "", 0), (1, 2, "a", "x", "", 0), (2, 0, "a", "first", "", 0)]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1)]


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
