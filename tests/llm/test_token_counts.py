"""Token counts against a dynamic programme over each word alone."""

from __future__ import annotations

import os

from corpora import documents, odd_rows

from sensorflow.llm.token_counts import PrefixTrie, count_tokens, load_pieces


def direct(word, pieces):
    low = min(pieces.values()) - 10.0
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * low, best[end - 1][1] - size)]
        options += [(best[s][0] + pieces[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
        best.append(max(options))
    return -best[-1][1]


def test_matches_direct_count(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = odd_rows() + [(4000, "z" * 300 + " 🜁🜁 zz"), (4001, "internationalization internal inter")]
    want = sorted(
        ((i, len((t or "").split()), sum(direct("▁" + w, pieces) for w in (t or "").split())) for i, t in rows), key=str
    )
    assert sorted(map(tuple, count_tokens(documents(spark, rows), pieces).collect()), key=str) == want
    assert count_tokens(documents(spark, []), pieces).collect() == []


def test_shared_prefixes_are_scored_once():
    trie = PrefixTrie({"a": -1.0, "ab": -1.5, "b": -1.0, "c": -3.0})
    assert [trie.count(w) for w in ("abab", "aba", "abac", "abab")] == [2, 2, 3, 2]
    assert len(trie.scores) == 1 + 5
