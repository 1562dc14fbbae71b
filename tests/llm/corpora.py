"""Small invented document tables for the tests; none of the text is real."""

from __future__ import annotations

import random

SCHEMA = "text string, doc_id bigint, block int, hashes string, lang string"


def documents(spark, rows):
    """(doc_id, text) rows as a table that also has columns whose names the jobs use inside."""
    return spark.createDataFrame([(t, i, 7, "x", None) for i, t in rows], SCHEMA)


def odd_rows(seed: int = 5, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Nulls, empty and long texts, copies, shared passages, odd spaces and characters."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "être", "Ünd", "a", "x1", "long-word", " ", "東京", "end."]
    say = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(k))
    passages = [say(25), say(13), say(40)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [say(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), say(rng.randrange(12))]
        rows.append((rng.randrange(10**12) - 10**11 if i % 2 else i, "".join(parts)))
    rows += [(2001, None), (2002, ""), (2003, " \n "), (2004, "one"), (2005, "é" * 60), (2006, "é" * 61)]
    rows += [(2007, passages[2] * 30), (2008, passages[2] * 30), (2009, "the " * 900), (None, passages[0])]
    rows += [(3000, rows[3][1]), (3000, rows[3][1]), (3001, rows[5][1])]
    rng.shuffle(rows)
    return rows
