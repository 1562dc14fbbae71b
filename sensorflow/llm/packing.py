"""Packing tokenised documents into training sequences of one length, with balanced attention cost.

Attention costs about ``linear * n + quadratic * n**2`` for a document of n
tokens. Documents are taken by descending cost, and each goes to the sequence
of lowest cost that still has room. What fits nowhere whole is cut to fill the
gaps, so only the last sequence of a group is padded.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
# Document ends that are packed together; each group leaves one padded sequence.
GROUP_DOCUMENTS = 4096
LINEAR, QUADRATIC = 1.0, 1.0 / SEQUENCE_TOKENS

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str, definition: str | None = None) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and ranks.

    ``definition`` is the JSON file of the same tokenizer. Texts then get the ids that
    it gives them, those of control tokens where a text spells one out. Without it
    control strings count as ordinary text.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    control = {}
    if definition:
        with open(definition, encoding="utf-8") as f:
            control = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=control)


def assign(lengths: np.ndarray, capacity: int, linear: float = LINEAR, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) that fill ``ceil(total / capacity)`` sequences.

    Every length is positive and at most ``capacity``. All sequences are full but the last.
    """
    total = int(lengths.sum())
    count = -(-total // capacity)
    room = np.full(count, capacity, np.int64)
    if count:
        room[-1] = total - (count - 1) * capacity
    cost = np.zeros(count)
    pieces, rest = [], []
    for d in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[d])
        s = int(np.where(room >= n, cost, np.inf).argmin())
        if room[s] < n:
            rest.append(d)
            continue
        pieces.append((d, 0, n, s))
        room[s] -= n
        cost[s] += linear * n + quadratic * n * n
    gaps = iter(np.argsort(-room, kind="stable").tolist())
    s, left = 0, 0
    for d in rest:
        start, n = 0, int(lengths[d])
        while start < n:
            if not left:
                s = next(gaps)
                left = int(room[s])
            part = min(left, n - start)
            pieces.append((d, start, part, s))
            start, left = start + part, left - part
    return pieces


class _Packer:
    """Packs the documents of one partition; ids of sequences are unique over partitions."""

    def __init__(self, capacity: int, keep_ids: bool, partition: int):
        self.capacity, self.keep_ids = capacity, keep_ids
        self.sequence = partition << 33
        self.ends: list[tuple[int | None, np.ndarray, int, int]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total = len(ids)
        start = 0
        while total - start >= self.capacity:
            self._emit(doc_id, ids[start : start + self.capacity], start, total, self.sequence, 0)
            self.sequence += 1
            start += self.capacity
        if start < total:
            self.ends.append((doc_id, ids[start:].copy(), start, total))
        if len(self.ends) >= GROUP_DOCUMENTS:
            self.flush()

    def flush(self) -> None:
        pieces = assign(np.array([len(e[1]) for e in self.ends], np.int64), self.capacity)
        filled: dict[int, int] = {}
        for d, start, n, s in pieces:
            doc_id, ids, before, total = self.ends[d]
            offset = filled.get(s, 0)
            self._emit(doc_id, ids[start : start + n], before + start, total, self.sequence + s, offset)
            filled[s] = offset + n
        self.sequence += len(filled)
        self.ends = []

    def _emit(self, doc_id, ids, start, total, sequence, offset) -> None:
        data = ids.astype("<u4").tobytes()
        self.rows.append((doc_id, start, len(ids), zlib.crc32(data), total, sequence, offset, *([data] if self.keep_ids else [])))

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens (with
    the end id), sequence_id and offset (where the piece starts in its
    sequence). With ``keep_ids`` the ids follow as ``ids``, 32-bit integers in
    a binary column.

    A document longer than a sequence fills whole sequences and its end is
    packed with others. A null or empty text is its end id alone; repeated rows
    are separate documents. An empty table gives no pieces. Documents are packed
    with those read beside them, so nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, keep_ids, TaskContext.get().partitionId())
        kinds = [pa.int64()] * len(COLUMNS) + [pa.binary()] * keep_ids
        names = COLUMNS + ["ids"] * keep_ids

        def out() -> Iterator[pa.RecordBatch]:
            if rows := packer.take():
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                packer.add(doc_id, np.array([*encoding.encode(text or "", allowed_special="all"), end_id], np.uint32))
            yield from out()
        packer.flush()
        yield from out()

    schema = ", ".join(f"{c} bigint" for c in COLUMNS) + (", ids binary" if keep_ids else "")
    wanted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(run, schema)
