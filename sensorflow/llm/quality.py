"""Grading documents by ordinal regression on hashed text, and keeping the good ones.

A cumulative-link model: one weight per hashed feature gives a document's score,
and ordered thresholds cut the scores into grades, with
P(grade <= k) = sigmoid(threshold_k - score). The weights are shared by all
grades, so a rating that is rare still profits from the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.rolling import BYTE_VALUES, Texts, mix, prefix_hashes, span_hashes

FEATURE_BITS = 20
# Grades run from 0 to this one.
TOP_GRADE = 2
# Rated documents that a model is fitted on, at most; those with the smallest hash of their id.
SAMPLE_DOCUMENTS = 12_000
# A word's first bytes stand for its stem, so that its endings share a weight.
STEM_BYTES = (4, 6)
# Features whose spread over the grades has a smaller chi-square, in all or per document, have no weight.
LEAST_EXCESS, LEAST_MEAN_EXCESS = 50.0, 0.008
# Text taken at once into numpy.
SLICE_BYTES = 1 << 20

# Kinds of bytes: 0 white space and controls, 1 punctuation, 2 letters, digits and all of UTF-8 beyond ASCII.
KIND = np.full(256, 2, np.int8)
KIND[:0x21] = 0
KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
CAPITAL = np.zeros(256, np.int64)
CAPITAL[0x41:0x5B] = 1


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: (text, feature) pairs by text.

    Features are the words in lower case and their stems, the runs of punctuation,
    and the shares of punctuation, of capitals and of repeated words, each in eighths.
    """
    kind = KIND[texts.data]
    cuts = np.flatnonzero(np.diff(kind, prepend=np.int8(-1), append=np.int8(-1)))
    starts, ends = cuts[:-1], cuts[1:]
    kinds = kind[starts]
    starts, ends, kinds = (x[kinds > 0] for x in (starts, ends, kinds))
    doc = np.searchsorted(texts.ends, starts)
    prefix = prefix_hashes(BYTE_VALUES[LOWER[texts.data]])
    cells = []
    for length in (None, *STEM_BYTES):
        long = slice(None) if length is None else ends - starts > length
        first = starts[long]
        hashes = mix(span_hashes(prefix, first, ends[long] if length is None else first + length) + np.uint64(length or 0))
        cells.append((doc[long].astype(np.uint64) << np.uint64(FEATURE_BITS)) | (hashes >> np.uint64(64 - FEATURE_BITS)))
    cells = [np.unique(c) for c in cells]
    n = len(texts)
    size = np.maximum(texts.lengths, 1)
    before = np.concatenate(([0], np.cumsum(CAPITAL[texts.data])))
    runs = np.maximum(np.bincount(doc, minlength=n), 1)
    shares = (
        np.bincount(doc, (ends - starts) * (kinds == 1), n) * 4 / size,
        (before[texts.ends] - before[texts.starts]) / size,
        1 - np.bincount((cells[0] >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=n) / runs,
    )
    cells = np.unique(np.concatenate(cells))
    shape = [
        (np.arange(n), mix(np.minimum(share * 8, 7).astype(np.uint64) + np.uint64(1000 * i + 1)) >> np.uint64(64 - FEATURE_BITS))
        for i, share in enumerate(shares)
    ]
    rows = np.concatenate([(cells >> np.uint64(FEATURE_BITS)).astype(np.int64), *(r for r, _ in shape)])
    columns = np.concatenate([cells & np.uint64((1 << FEATURE_BITS) - 1), *(c for _, c in shape)]).astype(np.int64)
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights by feature and ascending thresholds between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def score(self, texts: Texts) -> np.ndarray:
        rows, columns = features(texts)
        return np.bincount(rows, self.weights[columns], len(texts))


def _telling(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Which features stand in clearly more or fewer documents of a grade than chance allows (chi-square)."""
    seen = np.bincount(columns, minlength=1 << FEATURE_BITS)
    excess = np.zeros(len(seen))
    for k in range(TOP_GRADE + 1):
        of_grade = grades == k
        expected = np.maximum(seen * of_grade.mean() if len(grades) else seen, 1e-9)
        excess += (np.bincount(columns, of_grade[rows], len(seen)) - expected) ** 2 / expected
    return excess >= max(LEAST_EXCESS, LEAST_MEAN_EXCESS * len(grades))


def fit(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-5
) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty, by Adam over the whole sample."""
    levels = TOP_GRADE
    share = np.array([(grades >= k).mean() if len(grades) else 1.0 for k in range(1, levels + 1)])
    cuts = -np.log(np.clip(share, 1e-3, 1 - 1e-3) / (1 - np.clip(share, 1e-3, 1 - 1e-3)))
    gaps = np.log(np.maximum(np.diff(cuts), 0.1))  # thresholds stay ordered: each is the last plus exp(gap)
    telling = _telling(rows, columns, grades)[columns]
    rows, (used, columns) = rows[telling], np.unique(columns[telling], return_inverse=True)
    at = np.concatenate([np.zeros(len(used)), cuts[:1], gaps])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    w = len(used)
    thresholds = lambda p: np.cumsum(np.concatenate([p[w : w + 1], np.exp(p[w + 1 :])]))
    n, index = len(grades), np.arange(len(grades))
    for step in range(1, steps + 1 if n else 1):
        cut = thresholds(at)
        below = np.column_stack([np.zeros(n), _sigmoid(cut - np.bincount(rows, at[:w][columns], n)[:, None]), np.ones(n)])
        slope = below * (1 - below)
        low, high = slope[index, grades], slope[index, grades + 1]
        chance = np.maximum(below[index, grades + 1] - below[index, grades], 1e-9)
        by_score = (high - low) / chance / n
        by_cut = np.array([(low / chance)[grades == k].sum() - (high / chance)[grades == k - 1].sum() for k in range(1, levels + 1)]) / n
        tail = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, by_score[rows], w) + penalty * at[:w], tail[:1], tail[1:] * np.exp(at[w + 1 :])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        at = at - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = at[:w]
    return OrdinalModel(weights, thresholds(at))


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from 0/1 ratings: 0 poor text, 1 sound text with toxic words, 2 sound and clean.

    Documents with a null id or rating, or without a rating, have no grade.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null")
    return rated.groupBy("doc_id").agg(F.min(grade).cast("int").alias("grade"))


def train(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit a model on at most ``sample`` documents that have a grade; copies count once.

    The features of the sample are gathered on the driver: about a kilobyte for
    each document. Without any graded document every text is taken for a good one.
    """
    chosen = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rated = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for part in _slices(batch["text"].cast(pa.binary()).to_pylist()):
                rows, columns = features(Texts(part))
                cuts = np.searchsorted(rows, np.arange(1, len(part)))
                cells += [c.tobytes() for c in np.split(columns.astype(np.int32), cuts)]
            yield pa.record_batch([batch["doc_id"], batch["grade"], pa.array(cells, pa.binary())], ["doc_id", "grade", "cells"])

    got = rated.select("doc_id", "text", "grade").mapInArrow(run, "doc_id bigint, grade int, cells binary").toPandas()
    got = got.sort_values(["doc_id", "cells"], kind="stable").drop_duplicates(["grade", "cells"])
    cells = [np.frombuffer(c, np.int32) for c in got["cells"]]
    rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    return fit(rows, np.concatenate([np.zeros(0, np.int32), *cells]).astype(np.int64), got["grade"].to_numpy(np.int64))


def _slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Runs of texts of about ``SLICE_BYTES``."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or b"")
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def grade_column(model: OrdinalModel, text: str = "text") -> Column:
    """A struct for each text: expected_grade, and p_1, p_2, ... as the chances of at least that grade.

    Null and empty texts have no words and are graded by that alone.
    """
    names = [f"p_{k}" for k in range(1, len(model.thresholds) + 1)]

    @F.pandas_udf(", ".join(f"{n} double" for n in ["expected_grade", *names]))
    def grade(values: pd.Series) -> pd.DataFrame:
        parts = [model.score(Texts([t.encode("utf-8", "replace") if t else None for t in part])) for part in _slices(list(values))]
        tails = model.tails(np.concatenate([np.zeros(0), *parts]))
        return pd.DataFrame(np.column_stack([tails.sum(axis=1), tails]), columns=["expected_grade", *names])

    return grade(F.col(text).cast("string"))
