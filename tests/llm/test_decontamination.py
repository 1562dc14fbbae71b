"""Benchmark passages against a search of every window."""

from __future__ import annotations

import hashlib
import re

import pytest
from corpora import documents, odd_rows

from sensorflow.llm.decontamination import find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, width=10):
    windows = []
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - width + 1)) if w else ():
            windows.append((i, tuple(w[s : s + width])))
    out = []
    for i, t in dict.fromkeys(rows):
        w = words(t)
        hit, found = set(), set()
        for n in {len(x) for _, x in windows}:
            at = {}
            for s in range(len(w) - n + 1):
                at.setdefault(tuple(w[s : s + n]), []).append(s)
            for item, x in windows:
                if len(x) == n and x in at:
                    found.add(item)
                    for s in at[x]:
                        hit |= set(range(s, s + n))
        names = sorted(str(f) for f in found if f is not None)
        out.append((i, len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("short", [False, True])
def test_matches_full_search(spark, short):
    rows = odd_rows()
    texts = [t for _, t in rows if t and len(words(t)) > 30]
    items = [(i, " ".join(words(t)[i : i + 10 + i])) for i, t in enumerate(texts[:12])]
    items += [(3, items[3][1]), (30, items[3][1].upper()), (31, None), (32, ""), (None, items[4][1]), (33, "nowhere " * 12)]
    if short:
        items += [(40, "東京 x1"), (41, "Long word the"), (42, "one")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, start int")
    got = find_benchmark_passages(documents(spark, rows), table)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(documents(spark, []), none).collect() == []
    assert [r.n_hit for r in find_benchmark_passages(documents(spark, [(1, "a b")]), none).collect()] == [0]
