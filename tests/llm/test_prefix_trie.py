"""The conversation trie against a direct search over all openings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sensorflow.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "text string, node int, conv_id bigint, turn int, role string, depth string"


def invented(seed: int = 3) -> list[tuple]:
    """Invented chats (conv_id, turn, role, text) that often open alike; with nulls and copies."""
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(-50, 3000), 260):
        say = lambda: rng.choice(["hi there", "hi", "", None, "what\tis  it\n", "é x "])
        opening = [("user", "hello to you all")] * (c % 3 > 0) + [("assistant", "hi")] * (c % 3 > 1)
        turns = opening + [(rng.choice(["user", None, "tool"]), say()) for _ in range(rng.randrange(4))]
        rows += [(c, None if i == 0 else i, r, t) for i, (r, t) in enumerate(turns)]
    rows += [(9000 + i, n, "user", f"common {n}") for i in range(40) for n in range(5)]
    rows += [(9100, n, "user", "long") for n in range(70)]
    rng.shuffle(rows)
    return rows


def expected(rows, more=()):
    talks = defaultdict(list, {c: [] for c in more})
    for c, n, role, text in rows:
        talks[c].append((-1 if n is None else n, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(ts)] for c, ts in talks.items()}
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []

    def visit(node):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [visit(c) for c in children[node]]
        leaves, saved = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        out.append((members[node][0], len(node), above, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return sorted(out, key=str)


def frame(spark, rows):
    return spark.createDataFrame([(t, 1, c, n, r, "x") for c, n, r, t in rows], SCHEMA)


@pytest.mark.parametrize(("part", "least", "items"), [(1000, 100, 500_000), (10**6, 3, 5), (1, 10**6, 20)])
def test_matches_direct_search(spark, part, least, items):
    rows, silent = invented(), [-99, 5000]
    more = spark.createDataFrame([(c,) for c in [*silent, 9000, None]], "conv_id bigint")
    got = prefix_trie(frame(spark, rows + [(None, 0, "user", "lost")]), more, part, least, items)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, silent)


def test_empty_table(spark):
    assert prefix_trie(frame(spark, [])).collect() == []


def test_queue_returns_items_in_order_however_often_it_spills():
    rng, queue, got, want = random.Random(1), SpillingQueue(7), [], []
    for _ in range(2000):
        if want and rng.random() < 0.45:
            got.append(queue.head() == min(want) and queue.pop() == min(want))
            want.remove(min(want))
        else:
            want.append((rng.randrange(50), rng.randrange(50)))
            queue.push(want[-1])
    assert all(got) and [queue.pop() for _ in want] == sorted(want) and queue.head() is None
