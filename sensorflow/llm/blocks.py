"""Documents in blocks of bounded size, and hashes exchanged between blocks.

A block is a few megabytes of whole documents, chosen by a hash of the document
id and the text, so one numpy pass covers thousands of texts and rows without an
id, or with the same one, are spread as well. Blocks find out which of their
hashes occur elsewhere by sending each distinct hash once to a bucket (a range
of hash values). A string that a third of all documents share therefore costs
one entry per block, not one per document, and no bucket grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.rolling import Texts

# Text per block: numpy temporaries take about a hundred times as much at the peak.
BLOCK_BYTES = 2 << 20
# Text whose hashes meet in one bucket.
BUCKET_BYTES = 12 << 20
# The rank of a document without an id: before all others.
NO_ID = -(2**63)


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, block) of every document, and the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint") + 1)).first()[0] or 0
    blocks = size // block_bytes + 1
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), F.lit(blocks)).cast("int").alias("block"),
    )
    return keyed, size


def bucket_count(size: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for the hashes of ``size`` bytes of text."""
    return int(size // bucket_bytes + 1)


def open_block(table: pa.Table) -> tuple[pa.Table, np.ndarray, Texts]:
    """A block's rows by ascending id (ties by text), their ids, and their texts.

    The order depends on the rows alone, so every pass over a block sees the same.
    """
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(order) < 0).any():  # null ids are sorted last and rank first
        table, ids = table.take(pa.array(order)), ids[order]
    return table, ids, Texts(table["text"].cast(pa.binary()).to_pylist())


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; ascending with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def slices(sorted_buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket that occurs, with its range of positions."""
    if len(sorted_buckets):
        cuts = [0, *(np.flatnonzero(np.diff(sorted_buckets)) + 1).tolist(), len(sorted_buckets)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield int(sorted_buckets[a]), slice(a, b)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first of each distinct hash, by ascending hash, and each hash's rank among them."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    ranked = hashes[order]
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new) - 1
    return order[new], rank


def joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of several rows as one array, and how many values each row had."""
    parts = column.to_pylist()
    width = np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(parts), dtype), np.array([len(p) // width for p in parts], np.int64)


def packed_bits(flags: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """``flags`` cut into rows of ``counts`` values, eight to a byte."""
    return [np.packbits(x).tobytes() for x in np.split(flags, np.cumsum(counts)[:-1])]


def unpacked(answers: pa.Table, sizes: dict[int, int]) -> np.ndarray:
    """One flag for each hash that a block sent, in the order sent; ``sizes``: how many by bucket."""
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["flags"].to_pylist(), strict=True))
    parts = [
        np.unpackbits(np.frombuffer(by_bucket[b], np.uint8), count=n) for b, n in sizes.items()
    ]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
