"""Short fingerprints of texts whose likeness estimates how many word n-grams they share.

One-permutation MinHash: every n-gram is hashed once, the top bits of the hash
choose a bin, and each bin keeps its smallest hash. An empty bin takes the value
of a full one, chosen by a hash of both bins, so that two texts choose alike
(optimal densification). Only the lowest eight bits of each value are stored;
the chance that two different values agree in them is taken out of the estimate.

All of it is built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
CODE_BITS = 8
CODES = 1 << CODE_BITS
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
# Text that is ordered by one task at a time.
SLICE_BYTES = 4 << 20
# The ids are cut into at most this many parts of equal count, and each part again.
MOST_PARTS = 256
# Slices whose first ids are put in order by one task.
SPAN_BITS = 12


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def _code(h: Column) -> Column:
    return h.bitwiseAND(CODES - 1)


def with_codes(table: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: for each bin in order, the bin's number and its code in one integer; none without words.

    A text with fewer words than an n-gram has one n-gram of all its words.
    """
    words, grams, least, full = (f"_{out}_{n}" for n in ("words", "grams", "least", "full"))
    table = table.withColumn(words, F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), ""))
    count = F.size(words) - GRAM_WORDS + 1
    each = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, GRAM_WORDS)))
    none = F.array().cast("array<bigint>")
    table = table.withColumn(
        grams, F.sort_array(F.when(count > 0, each).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(none))
    )
    # Sorted hashes stand bin by bin, each bin's smallest first.
    opens = F.filter(grams, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(grams, i - 1))))
    table = table.withColumn(least, opens).withColumn(full, F.transform(least, _bin))

    def borrowed(empty: Column) -> Column:
        ranked = F.transform(least, lambda h: F.xxhash64(empty, _bin(h)).bitwiseAND(-CODES).bitwiseOR(_code(h)))
        return empty * CODES + _code(F.array_min(ranked))

    empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), F.col(full))
    own = F.transform(least, lambda h: _bin(h) * CODES + _code(h))
    codes = F.sort_array(F.concat(own, F.transform(empty, borrowed)))
    return table.withColumn(out, F.when(F.size(least) > 0, codes).otherwise(none)).drop(words, grams, least, full)


def packed(codes: Column) -> Column:
    """The codes as text, two hexadecimal digits for each bin; empty for a text without words."""
    return F.array_join(F.transform(codes, lambda c: F.substring(F.hex(_code(c) + CODES), 2, 2)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of two texts by their codes; 1 for two texts without words."""
    agree = F.size(F.array_intersect(a, b)) / F.lit(float(BINS))
    estimate = F.greatest(F.lit(0.0), (agree - 1 / CODES) / (1 - 1 / CODES))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(estimate)


def _part(cuts: Column) -> Column:
    """The number of the part, from 0, that ``rank`` falls in; ``cuts`` holds both ends of every part."""
    return F.greatest(F.lit(0), F.least(F.size(cuts) - 2, F.size(F.filter(cuts, lambda c: c <= F.col("rank"))) - 1))


def _sliced(docs: DataFrame, size: int, slice_bytes: int) -> DataFrame:
    """Add ``slice``, which rises with ``rank`` and holds about ``slice_bytes`` of text, ``size`` in all.

    The ids are cut at their quantiles, and every part at its own quantiles, so ids
    may come in ranges far apart. The cuts are fixed here, at most 257 lists of 257
    ids, because computing them again could give others. Only beyond 65,536 slices
    are the smallest parts divided evenly by id.
    """
    slices = size // slice_bytes + 1
    parts = min(MOST_PARTS, math.ceil(math.sqrt(slices)))
    cut = F.percentile_approx("rank", [i / parts for i in range(parts + 1)], 100 * parts)
    outer = docs.agg(cut).first()[0] or [0, 0]
    placed = docs.withColumn("_outer", _part(F.from_json(F.lit(json.dumps(outer)), "array<bigint>")))
    found = dict(placed.groupBy("_outer").agg(cut).collect())
    inner = F.from_json(F.lit(json.dumps([found.get(i, []) for i in range(parts)])), "array<array<bigint>>")
    placed = placed.withColumn("_cuts", F.get(inner, F.col("_outer"))).withColumn("_inner", _part(F.col("_cuts")))
    fine = -(-slices // parts**2)
    low, high = (F.get("_cuts", F.col("_inner") + i).cast("double") for i in (0, 1))
    within = F.when(high > low, F.floor((F.col("rank").cast("double") - low) / (high - low) * fine)).otherwise(0)
    number = (F.col("_outer").cast("bigint") * parts + F.col("_inner")) * fine + F.least(F.lit(fine - 1), within)
    return placed.withColumn("slice", number).drop("_outer", "_cuts", "_inner")


def _following(placed: DataFrame, lowest: int) -> DataFrame:
    """For each slice, as ``before``, the first ``rank`` of the next one; ``lowest`` for the last."""
    firsts = placed.groupBy("slice").agg(F.min("rank").alias("first")).withColumn("span", F.shiftright("slice", SPAN_BITS))
    spans = firsts.groupBy("span").agg(F.min("first").alias("first"))
    spans = spans.select("span", F.lead("first").over(Window.orderBy("span")).alias("later"))
    near = firsts.withColumn("near", F.lead("first").over(Window.partitionBy("span").orderBy("slice")))
    return near.join(spans, "span").select(F.coalesce("near", "later", F.lit(lowest)).alias("rank"), F.col("slice").alias("before"))


def compare_edited(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Fingerprint every document and an edited form of it that ends like the next document begins.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. In the
    edited form the last quarter of the characters, rounded down, is replaced by
    the first as many (or all) of the next document by ascending id; after the
    last comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness of the document's
    fingerprint to those of its edited form and of the next document.

    A null text counts as empty. Rows that share an id are ordered by text, and a
    null id comes before all others. A single document is its own next one. An
    empty table gives an empty result.
    """
    ranked = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("rank"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    size, lowest = ranked.agg(F.sum(F.octet_length("text").cast("bigint") + 1), F.min("rank")).first()
    placed = _sliced(ranked, size or 0, slice_bytes)
    # Each slice also gets the first document of the next one, so no text is needed from elsewhere.
    following = _following(placed, lowest or 0)
    guests = ranked.join(following, "rank").select("doc_id", "rank", "text", F.col("before").alias("slice"), F.lit(1).alias("guest"))
    rows = placed.withColumn("guest", F.lit(0)).unionByName(guests)
    order = Window.partitionBy("slice").orderBy("guest", "rank", "text")

    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(F.lead("text").over(order), F.lit(1), cut))
    coded = with_codes(rows.withColumn("edited", edited), "text", "codes")
    coded = with_codes(coded, "edited", "edited_codes").withColumn("next_codes", F.lead("codes").over(order))
    return coded.where("guest = 0").select(
        "doc_id",
        size.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("codes")).alias("fingerprint"),
        packed(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
