"""Fingerprints: edited texts exactly, and likeness against the true overlap of n-grams."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from corpora import documents, odd_rows

from sensorflow.llm.fingerprints import _following, _sliced, compare_edited


def grams(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def overlap(a, b):
    a, b = grams(a), grams(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def prose(n, seed=4):
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 600))) for _ in range(n)]
    for i in range(1, n, 4):  # some are near the one before
        words = texts[i - 1].split()
        texts[i] = " ".join(words[: len(words) * rng.randrange(2, 10) // 10] + texts[i].split()[:40])
    return [(7 * i * i - 300, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("rows", "slice_bytes"), [(prose(300), 20_000), (odd_rows(), 4 << 20), (odd_rows(), 1500)])
def test_edits_and_likeness(spark, rows, slice_bytes):
    got = compare_edited(documents(spark, rows), slice_bytes).collect()
    rank = lambda r: (float("-inf") if r[0] is None else r[0], (r[1] or "").encode())
    ordered = sorted(rows, key=rank)
    errors, want, prints = [], [], {}
    for (i, t), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        t, after = t or "", after or ""
        q = len(t) // 4
        edited = t[: len(t) - q] + after[:q]
        want.append((i, len(t), hashlib.sha256(edited.encode()).hexdigest(), overlap(t, edited), overlap(t, after), t))
    by = sorted(got, key=lambda r: (str(r.doc_id), r.edited_sha256))
    want.sort(key=lambda r: (str(r[0]), r[2]))
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in by] == [w[:3] for w in want]
    for r, w in zip(by, want, strict=True):
        if len(grams(w[5])) > 1 or w[3] in (0, 1):
            errors.append(abs(r.near_edited - w[3]))
        if w[0] != 3000:  # rows that share an id may stand in either order here
            errors.append(abs(r.near_next - w[4]))
        assert prints.setdefault(w[5], r.fingerprint) == r.fingerprint
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.25


def test_small_tables(spark):
    assert compare_edited(documents(spark, [])).collect() == []
    (r,) = compare_edited(documents(spark, [(5, "abcdefgh")])).collect()
    assert (r.edited_sha256, r.near_next) == (hashlib.sha256(b"abcdefab").hexdigest(), 1.0)


def test_slices_of_ids_in_far_ranges(spark):
    """400 ranges of 100 ids each, as separate writers number their rows: no slice is much over its share."""
    ids = spark.range(40_000).selectExpr("shiftleft(id div 100, 33) + id % 100 AS rank")
    placed = _sliced(ids, 40_000 * 100, 10_000)
    slices = placed.groupBy("slice").agg({"rank": "min", "*": "count"}).toDF("slice", "first", "n").orderBy("slice").collect()
    assert max(r.n for r in slices) <= 200 and len(slices) >= 300
    firsts = [r["first"] for r in slices]
    assert firsts == sorted(firsts)
    after = {r.before: r["rank"] for r in _following(placed, 0).collect()}
    assert [after[r.slice] for r in slices] == [*firsts[1:], 0]
