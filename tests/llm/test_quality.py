"""Ordinal grading: accuracy on held-out invented texts, ordered grades and odd input."""

from __future__ import annotations

import random

import pytest
from corpora import documents, odd_rows
from pyspark.sql import functions as F

from sensorflow.llm.quality import grade_column, graded, train


def texts(seed, n):
    """Made-up documents: symbols, prose with one of a few rude words, and clean prose."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(n):
        kind = rng.choice([0, 1, 2, 2, 2])
        said = rng.choices(words, k=rng.randrange(30, 200))
        if kind == 1:
            said[5:5] = rng.sample(["rotten", "rude", "vile"], 2)
        if kind == 0:
            said = [w + "***" for w in said]
        rows.append((i, " ".join(said), kind))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = texts(1, 1500)
    labels = spark.createDataFrame(
        [(i, int(k > 0), int(k == 1)) for i, _, k in rows] + [(9001, None, 1), (None, 1, 1), (9002, 1, None), (3, 1, 0)],
        "doc_id bigint, quality int, toxic int",
    )
    return train(documents(spark, [r[:2] for r in rows]), graded(labels), 1200)


def test_held_out_accuracy(spark, model):
    rows = texts(1, 3000)[1500:]
    kinds = {i: k for i, _, k in rows}
    got = documents(spark, [r[:2] for r in rows]).select("doc_id", grade_column(model).alias("g")).select("doc_id", "g.*").collect()
    assert sum((r.p_2 >= 0.5) == (kinds[r.doc_id] == 2) for r in got) > 0.97 * len(rows)
    mean = [sum(r.expected_grade for r in got if kinds[r.doc_id] == k) / sum(v == k for v in kinds.values()) for k in range(3)]
    assert mean == sorted(mean)
    assert all(r.p_1 >= r.p_2 for r in got)


def test_odd_rows_are_graded(spark, model):
    rows = odd_rows()
    got = documents(spark, rows).select(F.col("doc_id"), grade_column(model)["expected_grade"].alias("e")).collect()
    assert len(got) == len(rows) and all(0 <= r.e <= 2 for r in got)
    assert documents(spark, []).select(grade_column(model)).collect() == []


def test_copies_count_once(spark):
    rows = [r[:2] for r in texts(2, 300)]
    copies = [(1000 + i, rows[7][1]) for i in range(200)]
    grade = lambda i: {0: 0, 1: 1}.get(i % 5, 2)
    kinds = [(i, grade(i)) for i, _ in rows] + [(i, grade(7)) for i, _ in copies]
    grades = spark.createDataFrame(kinds, "doc_id bigint, grade int")
    once, often = (train(documents(spark, r), grades) for r in (rows, rows + copies))
    assert (once.weights == often.weights).all() and (once.thresholds == often.thresholds).all()


def test_no_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    model = train(documents(spark, odd_rows()), graded(none))
    assert documents(spark, [(1, "a b")]).select(grade_column(model)["p_1"]).collect()[0][0] > 0.9
