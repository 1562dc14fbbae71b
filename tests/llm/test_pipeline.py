"""The pipeline's stages on a small folder of invented tables, odd rows included."""

from __future__ import annotations

import random

import pytest
from corpora import odd_rows

import corpus_pipeline
from corpus_pipeline import STAGES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))
    rows, labels, items = [], [], [say(20) for _ in range(3)]
    for i in range(900):
        text = say(rng.randrange(40, 90))
        kind = 2 if i >= 600 else i % 3
        if kind == 0:
            text = text.replace(" ", "*** ")
        if kind == 1:  # made-up rude words
            text = text.replace(" ", " vile rotten ", 2)
        rows.append((i, text))
        labels.append((i, int(kind > 0), int(kind == 1)))
    clean = rows[700:]
    rows += [(2000, clean[0][1]), (2001, clean[1][1] + " more"), (2002, say(40) + " " + items[0] + " " + say(40))]
    rows += [(2003, say(40) + " " + " ".join(clean[2][1].split()[:30]) + " " + say(40))]
    rows += [(10_000 + i, t) if i is not None else (None, t) for i, t in odd_rows(n=5)]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), first.schema)
        assert docs.schema == first.schema
        kept.append({r.doc_id: r for r in docs.collect()})
    graded, distinct, cut, clean = kept
    good = set(range(600, 900))
    assert len(good - set(graded)) < 9 and len(set(range(600)) & {i for i in graded if i is not None and i % 3 < 2}) < 12
    assert {2000, 2001} <= set(graded) and not {2000, 2001} & set(distinct)
    assert good & set(graded) <= set(distinct)
    assert set(cut) == set(distinct) and cut[2003].n_chars == len(cut[2003].text) < distinct[2003].n_chars - 50
    assert set(cut) - set(clean) == {2002}


def test_run_packs_every_token(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 300 and pieces.where("length < 1 or length > 2048").count() == 0


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).collect() == []
