"""The n-gram join against all pairs of small invented tables."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from corpora import documents, odd_rows

from sensorflow.llm.components import connected_components, look_up
from sensorflow.llm.ngram_join import _compare, _nodes, band_shape, gram_sets, similar_documents
from sensorflow.llm.rolling import Texts


def near_copies(seed=2):
    """A large group of texts that differ by a few words each, pairs, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=150)
    rows = []
    for i in range(120):
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(150)] = rng.choice(words)
        rows.append((10_000 + i, " ".join(text)))
    for i in range(40):
        text = rng.choices(words, k=rng.randrange(3, 80))
        rows += [(20_000 + 2 * i, " ".join(text)), (20_001 + 2 * i, "\n".join(text[: len(text) - i % 3]))]
    return rows + odd_rows()


def expected(rows):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    known = {s for (i, _), s in zip(rows, sets, strict=True) if i is not None and s}
    links = {s: [o for o in known if o != s and len(s & o) * 5 >= 4 * len(s | o)] for s in known}
    class_of = {}
    for s in known:
        if s in class_of:
            continue
        group, todo = {s}, [s]
        while todo:
            new = [o for o in links[todo.pop()] if o not in group]
            group.update(new)
            todo += new
        first = min(i for (i, _), t in zip(rows, sets, strict=True) if i is not None and t in group)
        class_of.update(dict.fromkeys(group, first))
    return sorted(
        ((i, None if i is None else class_of.get(s, i), 0 if i is None else len(links.get(s, []))) for (i, _), s in zip(rows, sets, strict=True)),
        key=str,
    )


@pytest.mark.parametrize("block", [1500, 25])
def test_matches_all_pairs(spark, block):
    rows = near_copies()
    got = similar_documents(documents(spark, rows), recall=0.999999, block_texts=block)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


@pytest.mark.parametrize("size", [20_000, 2_000])
def test_blocks_of_few_bytes_match_all_pairs(spark, size):
    rows = near_copies()
    got = similar_documents(documents(spark, rows), recall=0.999999, block_bytes=size)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_long_texts_are_compared_in_little_memory():
    """Near copies of one long invented text: the peak is a small multiple of their size."""
    words = [f"w{i}" for i in range(20_000)]
    texts = [" ".join([*words, f"x{i}"]) for i in range(80)]
    values = [t.encode() for t in texts]
    nodes = [_nodes(*gram_sets(Texts([v]), 5), 1)[0] for v in values]
    table = pa.table({"text": texts, "node": nodes, "side": [0] * 80, "low": [0] * 80, "high": [0] * 80})
    tracemalloc.start()
    links = _compare(5, 0.8)(table)["links"].to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [79] * 80
    assert peak < 30 * sum(map(len, values))


def test_empty_table(spark):
    assert similar_documents(documents(spark, [])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(100, 101)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 109), 100)}


def test_look_up_of_frequent_rare_and_missing_keys(spark):
    rows = [(i, 7) for i in range(500)] + [(1000, 8), (1001, None), (1002, 9)]
    table = spark.createDataFrame([(7, "x"), (8, "y"), (10, "z")], "key int, name string")
    wanted = {(i, {7: "x", 8: "y"}.get(k)) for i, k in rows}
    frame = spark.createDataFrame(rows, "id int, key int")
    got = look_up(frame, table, "key", by="id", how="left").select("id", "name").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == wanted
    assert {tuple(r) for r in look_up(frame, table, "key", by="id").select("id", "name").collect()} == {w for w in wanted if w[1]}


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_bands_reach_the_recall_within_the_hashes_allowed(similarity, recall):
    bands, rows = band_shape(similarity, recall, 256)
    assert 1 - (1 - similarity**rows) ** bands >= recall
    assert bands * rows <= 256
