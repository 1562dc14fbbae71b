"""Packing documents into as few training sequences as possible, planned on lengths alone.

How well documents fit together depends only on how many there are of each length.
So best fit runs once over the histogram of lengths, which has one entry for each
length up to a sequence's and takes whole groups of equal sequences at a time. The
documents then take the planned places by their rank among those of their length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.session import run_folder

SEQUENCE_TOKENS = 4096
END_ID = 1
# Words, and as many parts of words, whose ids a task remembers; the longest of them in characters.
KNOWN_WORDS, KNOWN_CHARACTERS = 400_000, 64
# How the vocabulary's tokenizer splits lower-case words of printable ASCII characters.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Known(dict):
    """Results of a function on words, as long as there are few and the words are short."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        found = self.find(word)
        if len(word) <= KNOWN_CHARACTERS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space and never join characters across it.
    Words are cut at spaces and line feeds only; the tokenizer sees any other space.
    Plain ASCII words, the most common ones, go straight to the tokenizer's merge model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words, self.parts = _Known(self._word), _Known(self._part)

    def _part(self, part: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(part)])

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if word.isascii() and word.isprintable() and "<|" not in word:  # control strings start so
            return b"".join([self.parts[p] for p in ASCII_PARTS.findall(word.lower())])
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class Places(NamedTuple):
    """Places for ``count`` pieces of one length, from rank ``first`` on: ``each`` to a sequence, side by side."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan(histogram: dict[int, int], capacity: int) -> list[Places]:
    """Best fit by descending length over counts of pieces; no length exceeds ``capacity``.

    Sequences of equal room are kept as runs of consecutive numbers, and a run is
    filled in one step, so the work depends on ``capacity`` and not on the counts.
    """
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, how many
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, first, room = histogram[length], 0, length
        while left:
            while room < capacity and not runs[room]:
                room += 1
            each = room // length
            if not runs[room]:
                opened = -(-left // each)
                runs[room].append((sequences, opened))
                sequences += opened
            start, n = runs[room].pop()
            if left < each:
                each = left
            filled = min(n, left // each)
            places.append(Places(length, first, filled * each, each, start, capacity - room))
            runs[room - each * length].append((start, filled))
            if filled < n:
                runs[room].append((start + filled, n - filled))
            first, left = first + filled * each, left - filled * each
    return places


def tokenized(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document, each with its task and its number among the task's pieces of that length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, task = WordEncoder(definition), TaskContext.get().partitionId()
        seen, end = [0] * (capacity + 1), _packed([end_id])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    data = ids[at : at + 4 * capacity]
                    length = len(data) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(data), task, seen[length], data if keep_ids else None))
                    seen[length] += 1
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    wanted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint, ids binary"
    )


def pack_best_fit(
    docs: DataFrame,
    definition: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into few sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``definition`` is
    the JSON of a tokenizer that drops white space. Only documents longer than
    a sequence are cut, into pieces of ``capacity`` tokens and a shorter last one.

    Returns one row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32 (of the ids as little-endian 32-bit integers), sequence_id and
    offset (where it starts in its sequence; a sequence has no gaps). With ``keep_ids``
    the ids follow as ``ids``, 32-bit integers in a binary column.

    A null or empty text is its end id alone. Repeated rows, and rows that share an
    id or have none, are separate documents. An empty table gives no pieces.

    The pieces are written to the session's checkpoint folder first: ranks come from
    the order in which tasks met them, which a repeated task need not keep.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    tokenized(docs, definition, capacity, end_id, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    met = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = met.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = met.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most one row for each length
    schema = ", ".join(f"{c} bigint" for c in ("size", *Places._fields[1:4], "run_start", "run_offset"))
    places = spark.createDataFrame([tuple(p) for p in plan({r.length: r.n for r in histogram}, capacity)], schema)

    rank = F.col("before") + F.col("nth")
    at = F.col("rank") - F.col("first")
    fits = (F.col("length") == F.col("size")) & (at >= 0) & (at < F.col("count"))
    return (
        pieces.join(before, ["task", "length"])
        .withColumn("rank", rank)
        .join(F.broadcast(places), fits)  # its size depends on ``capacity`` alone
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("run_start") + F.floor(at / F.col("each"))).alias("sequence_id"),
            (F.col("run_offset") + at % F.col("each") * F.col("length")).alias("offset"),
            *(["ids"] if keep_ids else []),
        )
    )
