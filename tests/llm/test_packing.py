"""Packing: the exact round trip of every token, full sequences and balanced cost."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpora import documents, odd_rows
from tokenizers import Tokenizer

from sensorflow.llm.packing import assign, load_encoding, pack

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(*(os.path.join(FOLDER, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))


@pytest.mark.parametrize("capacity", [2048, 64])
def test_round_trip(spark, encoding, capacity):
    # Made up for the test: texts that spell out a control token, alone and inside words.
    marks = ["<|endoftext|>", "end <|endoftext|> next", "a<|endoftext|>b<|endoftext|>", "<|endoftext", " <|endoftext|>  x"]
    rows = [r for r in odd_rows() if r[0] != 3000] + [(5000 + i, t) for i, t in enumerate(marks)]
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    pieces = pack(documents(spark, rows).coalesce(1), encoding, capacity, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        assert p.doc_tokens == len(want[p.doc_id])
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in by_doc.items()} == want
    filled = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        filled.append(at)
    assert max(filled) <= capacity and sum(n < capacity for n in filled) <= 1


def test_cost_is_balanced_and_each_gap_takes_one_piece():
    lengths = np.random.default_rng(1).integers(1, 2048, 3000)
    pieces = assign(lengths, 2048)
    cost = np.zeros(max(p[3] for p in pieces) + 1)
    for _, _, n, s in pieces:
        cost[s] += n + n * n / 2048
    assert len(pieces) <= len(lengths) + len(cost)
    assert np.std(cost) < 0.25 * np.mean(cost)


def test_control_strings_are_text_without_a_definition():
    plain = load_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    ids = plain.encode("<|endoftext|>", allowed_special="all")
    assert len(ids) > 1 and plain.decode(ids) == "<|endoftext|>"


def test_empty_table(spark, encoding):
    assert pack(documents(spark, []), encoding).collect() == []
