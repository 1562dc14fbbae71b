"""Removing word windows that an earlier document already holds.

Rolling hashes (Rabin-Karp) are computed for every window of a fixed number of
words. Spark gathers equal hashes and tells each block which of them
also start in a document with a smaller id; the windows found merge into
maximal intervals, which are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorflow.llm import blocks as B
from sensorflow.llm.rolling import Texts, mix, prefix_hashes, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 13
# Turns the hash of a word into a second one.
SECOND = np.uint64(0xA0761D6478BD642F)


class _Windows:
    """Every window of a block: its hash, its document, and the order in which hashes are sent."""

    def __init__(self, texts: Texts, ids: np.ndarray, width: int, buckets: int):
        self.starts, self.ends = word_spans(texts.data)
        self.doc = np.searchsorted(texts.ends, self.starts)
        hashes = word_hashes(texts.data, self.starts, self.ends)
        windows = mix(window_hashes(prefix_hashes(hashes), width))
        places = mix(window_hashes(prefix_hashes(mix(hashes ^ SECOND)), width))
        self.at = np.flatnonzero(self.doc[: len(windows)] == self.doc[width - 1 :][: len(windows)])
        windows, places = windows[self.at], places[self.at]
        first, self.rank = B.distinct(windows)
        hashes, self.first_id = windows[first], ids[self.doc[self.at[first]]]
        # A second hash chooses the bucket, so different windows are mixed up only if both agree.
        bucket = B.buckets_of(places[first], buckets)
        # Within a bucket by document, so that repeated ids compress away in the shuffle.
        self.sent = np.lexsort((self.doc[self.at[first]], bucket))
        self.bucket, self.hashes = bucket[self.sent], hashes[self.sent]


def _send(width: int, buckets: int):
    def send(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        _, ids, texts = B.open_block(table)
        w = _Windows(texts, ids, width, buckets)
        ids = w.first_id[w.sent]
        cut = list(B.slices(w.bucket))
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in cut], pa.int32()),
                "block": pa.array([block] * len(cut), pa.int32()),
                "hashes": pa.array([w.hashes[s].tobytes() for _, s in cut], pa.binary()),
                "ids": pa.array([ids[s].tobytes() for _, s in cut], pa.binary()),
            }
        )

    return send


def _answer(table: pa.Table) -> pa.Table:
    """For each hash of a bucket: whether a smaller id sent it too."""
    hashes, counts = B.joined(table["hashes"], np.uint64)
    ids, _ = B.joined(table["ids"], np.int64)
    order = np.argsort(hashes)
    ranked, ids_ranked = hashes[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    least = np.minimum.reduceat(ids_ranked, np.flatnonzero(new))
    later = np.empty(len(order), bool)
    later[order] = ids_ranked > least[np.cumsum(new) - 1]
    return pa.table(
        {"block": table["block"], "bucket": table["bucket"], "flags": pa.array(B.packed_bits(later, counts), pa.binary())}
    )


def _remove(width: int, buckets: int, keep_text: bool):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids, texts = B.open_block(table)
        w = _Windows(texts, ids, width, buckets)
        earlier = np.zeros(len(w.sent), bool)
        earlier[w.sent] = B.unpacked(answers, {b: s.stop - s.start for b, s in B.slices(w.bucket)})
        hit = w.at[earlier[w.rank] | (ids[w.doc[w.at]] > w.first_id[w.rank])]
        change = np.zeros(len(w.starts) + 1, np.int64)
        np.add.at(change, hit, 1)
        np.subtract.at(change, hit + width, 1)
        gone = np.cumsum(change[:-1]) > 0
        n = np.bincount(w.doc, minlength=len(texts))
        removed = np.bincount(w.doc[gone], minlength=len(texts))
        opens = gone & ~np.concatenate(([False], gone[:-1] & (w.doc[1:] == w.doc[:-1])))[: len(gone)]
        spans = np.bincount(w.doc[opens], minlength=len(texts))
        # Kept words with one space after each: the byte behind a word is always a separator.
        edge = np.zeros(len(texts.data) + 1, np.int8)
        edge[w.starts[~gone]] += 1
        edge[w.ends[~gone] + 1] -= 1
        kept = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        spaced = texts.data.copy()
        spaced[w.ends] = 0x20
        before = np.concatenate(([0], np.cumsum(kept)))
        out = spaced[kept].tobytes()
        left = [
            out[a : max(a, b - 1)]
            for a, b in zip(before[texts.starts].tolist(), before[texts.ends + 1].tolist(), strict=True)
        ]
        columns = {
            "doc_id": table["doc_id"],
            "n_words": pa.array(n, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
        }
        if keep_text:
            columns["kept_text"] = pa.array(left, pa.binary()).cast(pa.string())
        return pa.table(columns)

    return remove


def remove_repeated_windows(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    keep_text: bool = False,
    block_bytes: int = B.BLOCK_BYTES,
    bucket_bytes: int = B.BUCKET_BYTES,
) -> DataFrame:
    """Remove each word covered by a window whose words also start in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A word is
    a maximal run of bytes other than space and 0x09 to 0x0D. Windows are judged
    on the input, not on what is left. Returns one row per input row: doc_id,
    n_words, n_removed, n_spans (maximal removed intervals), kept_sha256 of the
    kept words joined by one space, and with ``keep_text`` those words as
    ``kept_text``.

    Windows are told apart by a 64-bit hash of their words and by their bucket, which
    a second hash chooses. Buckets keep their size as a corpus grows, so the number of
    pairs of different windows that are taken for equal grows with the corpus, not with
    its square: about one is expected in 100 TB of text, and one window of it may be
    removed wrongly.

    A null text has no words. Documents with fewer words than a window keep all
    of them. A null id ranks before every other; rows that share an id do not
    remove from each other. An empty table gives an empty result.
    """
    keyed, size = B.text_blocks(docs, block_bytes)
    buckets = B.bucket_count(size, bucket_bytes)
    sent = keyed.groupBy("block").applyInArrow(
        _send(width, buckets), "bucket int, block int, hashes binary, ids binary"
    )
    answers = sent.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, flags binary")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return (
        keyed.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_remove(width, buckets, keep_text), schema + (", kept_text string" if keep_text else ""))
    )
