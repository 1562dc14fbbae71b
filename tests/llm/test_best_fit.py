"""Best-fit packing: the exact round trip of every token, and as few sequences as plain best fit needs."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import documents, odd_rows
from tokenizers import Tokenizer

from sensorflow.llm.best_fit import pack_best_fit, plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def plain_best_fit(lengths, capacity):
    """Sequences used when each piece, longest first, goes where it leaves the least room."""
    room = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= n]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else capacity) - n)
    return len(room)


@pytest.mark.parametrize("capacity", [4096, 64, 7])
def test_round_trip(spark, definition, capacity):
    # Made up for the test: control strings, odd spaces and combining marks inside texts.
    rows = [r for r in odd_rows() if r[0] not in (3000, None)]
    rows += [(4000, "end <|endoftext|> next a<|endoftext|>b"), (4001, "a B\x1c x ́é\r\n\tIt's 12"), (4002, "ΟΔΟΣ Σ ΑΣ")]
    tokenizer = Tokenizer.from_file(PATH)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    pieces = pack_best_fit(documents(spark, rows).repartition(3), definition, capacity, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        assert p.start == p.piece * capacity
        by_doc[p.doc_id].append((p.piece, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in by_doc.items()} == want
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    assert len(by_sequence) == plain_best_fit([p.length for p in pieces], capacity)


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 5, 40, 200])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 5)])) for _ in range(rng.choice([1, 30, 400]))]
    used, ranks = defaultdict(set), defaultdict(list)
    for p in plan(Counter(lengths), capacity):
        for i in range(p.count):
            ranks[p.length].append(p.first + i)
            at = p.offset + i % p.each * p.length
            span = set(range(at, at + p.length))
            assert not span & used[p.sequence + i // p.each] and at + p.length <= capacity
            used[p.sequence + i // p.each] |= span
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in Counter(lengths).items()}
    assert all(s == set(range(len(s))) for s in used.values())
    assert len(used) == plain_best_fit(lengths, capacity)


def test_rows_that_share_an_id(spark, definition):
    rows = [(None, "one"), (None, "one"), (5, "two words"), (5, "two words"), (6, None)]
    pieces = pack_best_fit(documents(spark, rows), definition, 8).collect()
    assert Counter(p.doc_id for p in pieces) == {None: 2, 5: 2, 6: 1}
    assert len({(p.sequence_id, p.offset) for p in pieces}) == 5


def test_empty_table(spark, definition):
    assert pack_best_fit(documents(spark, []), definition).collect() == []
