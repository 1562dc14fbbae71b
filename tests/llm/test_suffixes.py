"""Removal of repeated byte strings against a direct search, and the suffix order against Python's sort."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, odd_rows

from sensorflow.llm.blocks import text_blocks
from sensorflow.llm.rolling import BYTE_VALUES, prefix_hashes
from sensorflow.llm.suffixes import SuffixOrder, _answer_anchors, _send_anchors, _send_passages, remove_repeated_bytes


def expected(rows, width):
    texts = [(t or "").encode() for _, t in rows]
    rank = lambda i: float("-inf") if i is None else i
    first: dict[bytes, float] = {}
    for (i, _), t in zip(rows, texts, strict=True):
        for p in range(len(t) - width + 1):
            first[t[p : p + width]] = min(first.get(t[p : p + width], float("inf")), rank(i))
    out = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - width + 1):
            if first[t[p : p + width]] < rank(i):
                gone[p : p + width] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
    return sorted(out, key=str)


@pytest.mark.parametrize(
    ("width", "gram", "block", "bucket"), [(50, 24, 2 << 20, 12 << 20), (50, 24, 4000, 3000), (9, 4, 3000, 9000), (5, 5, 3000, 9000)]
)
def test_matches_direct_search(spark, width, gram, block, bucket):
    rows = odd_rows()
    got = remove_repeated_bytes(documents(spark, rows), width, gram, True, block, bucket)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, width)


@pytest.mark.parametrize(("width", "gram", "crowd"), [(50, 24, 0), (50, 24, 4), (9, 4, 4), (5, 5, 1)])
def test_crowded_anchors_match_direct_search(spark, width, gram, crowd):
    rows = odd_rows()
    got = remove_repeated_bytes(documents(spark, rows), width, gram, True, 3000, 3000, crowd)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, width)


def test_contexts_of_a_common_line_are_spread_over_buckets():
    line = "this invented line stands in every text of the table "
    texts = [hashlib.sha256(b"%d" % i).hexdigest() + line + hashlib.sha256(b"-%d" % i).hexdigest() for i in range(400)]
    table = pa.table({"doc_id": range(400), "text": texts, "block": [0] * 400})
    answers = _answer_anchors(100)(_send_anchors(50, 24, 1)(table))
    sent = _send_passages(50, 24, 1, 20)(table, answers)
    sizes = [len(x) for x in sent["bytes"].to_pylist()]
    assert len(sizes) == 20
    assert max(sizes) < sum(sizes) / 10


@pytest.mark.parametrize("shared", [None, 7])
def test_rows_that_share_an_id_are_spread_over_blocks(spark, shared):
    rows = [(shared if i % 4 else i, t) for i, (_, t) in enumerate(odd_rows())]
    docs = documents(spark, rows)
    keyed, _ = text_blocks(docs.where("doc_id is null or doc_id = 7"), 3000)
    assert keyed.select("block").distinct().count() > 3
    got = remove_repeated_bytes(docs, 50, 24, True, 3000, 3000)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_suffix_order_is_lexicographic():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    starts, groups = rng.permutation(3900)[:3000], rng.integers(0, 7, 3000)
    got = SuffixOrder(data, prefix_hashes(BYTE_VALUES[data]), starts, np.full(3000, 12), groups)
    text = data.tobytes()
    keys = [(int(groups[i]), text[starts[i] : starts[i] + 12]) for i in got.order]
    assert keys == sorted(keys)
    assert got.opens.tolist() == [True] + [a != b for a, b in zip(keys, keys[1:], strict=False)]
