"""Phrases whose words stand together more often than their parts would suggest.

All phrases of up to four words are counted over the whole corpus, in two passes:

1. Pairs of neighbouring words are counted by hash. Only where every pair of a phrase
   is frequent can the phrase be. A bit table of fixed size says which pairs are;
   where it errs, it lets a rare pair pass.
2. Each shard of texts sorts the phrases that may be frequent and builds a count
   transducer from them: an acyclic automaton that reads a phrase word by word and
   returns its count. Transducers are cut by prefix range. Those of one range are
   united and their weights added, which gives exact counts.

Composing the map from phrases to their parts with the counts is then a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.blocks import buckets_of, slices
from sensorflow.llm.rolling import BASE, U64, mix
from sensorflow.session import run_folder

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
SCORE_SCALE = 2_000_000
# A phrase is dropped if a longer one takes this share of its occurrences, in percent.
INSIDE_PERCENT = 80
# Words whose phrases are sorted together, and text whose phrases meet in one range.
SHARD_WORDS, RANGE_BYTES = 3_000_000, 24 << 20
# The table of frequent pairs has 2**PAIR_BITS bits (32 MB).
PAIR_BITS = 28
# A language's phrases are ranked in so many parts before the best are put together.
RANK_PARTS = 64

# A byte that occurs in no UTF-8 text stands for the end of a piece of text.
END = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + END * 10)


class Vocabulary(dict):
    """Numbers words as they first occur; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))


class Shard(NamedTuple):
    """Texts of one language as word numbers, each piece closed by 0."""

    lang: str
    ids: np.ndarray
    words: np.ndarray
    hashes: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word and the next, and whether both are in one piece."""
        h = self.hashes[self.ids]
        return mix(h[:-1] * U64(BASE) + h[1:]), (self.ids[:-1] > 0) & (self.ids[1:] > 0)


def shards(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[Shard]:
    """The texts of a partition in shards of about ``most`` words for each language."""
    read: dict[str, tuple[Vocabulary, list[np.ndarray]]] = {}
    size, end = 0, np.zeros(1, np.uint32)

    def closed() -> Iterator[Shard]:
        while read:
            lang, (vocabulary, parts) = read.popitem()
            start = lang.encode() + END
            hashes = np.array([xxhash.xxh3_64_intdigest(start + w) for w in vocabulary], U64)
            words = np.array([*vocabulary, None], object)[:-1]
            yield Shard(lang, np.concatenate([*parts, np.zeros(MAX_WORDS, np.uint32)]), words, hashes)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            if lang not in read:
                read[lang] = Vocabulary(), []
            vocabulary, parts = read[lang]
            words = text.translate(FOLDED).replace(END, b" " + END + b" ").split()
            parts += [vocabulary.numbers(words), end]
            size += len(words)
            if size >= most:
                yield from closed()
                size = 0
    yield from closed()


def in_order(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct phrase (a row of word numbers) once, sorted, with the sum of its counts."""
    wide = phrases.astype(U64)
    first, second = wide[:, 0] << U64(32) | wide[:, 1], wide[:, 2] << U64(32) | wide[:, 3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    return phrases[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def branches(phrases: np.ndarray) -> np.ndarray:
    """Whether a sorted phrase leaves the path of the one before it at or before each word."""
    new = np.ones(phrases.shape, bool)
    new[1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
    return new


class CountTransducer(NamedTuple):
    """An acyclic automaton over words, level by level; its paths are phrases, the last arcs carry counts.

    ``labels[i]`` are the words on the arcs of level i, ``fans[i]`` how many arcs leave
    the state that each of them leads to. The number 0 ends a phrase.
    """

    labels: list[np.ndarray]
    fans: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> CountTransducer:
        """From distinct sorted phrases: each adds the arcs after the words it shares with the one before."""
        new = branches(phrases)
        starts = [np.flatnonzero(new[:, i]) for i in range(MAX_WORDS)]
        fans = [np.add.reduceat(new[:, i + 1].astype(np.uint32), starts[i]) for i in range(MAX_WORDS - 1)]
        return cls([phrases[s, i] for i, s in enumerate(starts)], fans, counts)

    def paths(self) -> np.ndarray:
        """The phrases, in order."""
        columns = [self.labels[0]]
        for fan, labels in zip(self.fans, self.labels[1:], strict=True):
            columns = [*(np.repeat(c, fan) for c in columns), labels]
        return np.stack(columns, axis=1)

    def to_bytes(self) -> bytes:
        sizes = [len(x) for x in self.labels]
        return np.concatenate([sizes, *self.labels, *self.fans, self.counts]).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTransducer:
        values = np.frombuffer(data, "<u4")
        sizes = values[:MAX_WORDS].astype(np.int64).tolist()
        parts = np.split(values[MAX_WORDS:], np.cumsum([*sizes, *sizes[:-1]]))
        return cls(parts[:MAX_WORDS], parts[MAX_WORDS:-1], parts[-1])


def frequent_pairs(texts: DataFrame, min_count: int, shard_words: int) -> np.ndarray:
    """The bit table of word pairs that occur ``min_count`` times; its size is fixed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            pairs, inside = shard.pairs()
            found, n = np.unique(pairs[inside], return_counts=True)
            for i in range(0, len(found), 100_000):
                part = slice(i, i + 100_000)
                yield pa.record_batch([pa.array(found[part].view(np.int64)), pa.array(n[part])], ["pair", "n"])

    counted = texts.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.col("pair").bitwiseAND(F.lit(2**PAIR_BITS - 1)) + 1
    marked = counted.where(F.col("n") >= min_count).select(bit.alias("bit"))
    maps = marked.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(2**PAIR_BITS // 8, np.uint8)
    for r in maps.toLocalIterator():
        start = (r.part - 1) * len(r.bits)
        table[start : start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return table


def shard_phrases(shard: Shard, table: np.ndarray, ranges: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A shard's words, and its phrases of frequent pairs, as one transducer for each prefix range.

    Phrases are placed by their first two words, single words by themselves. Of
    overlapping phrases with one start only the longest is kept: it counts for the others.
    """
    pairs, inside = shard.pairs()
    bit = pairs & U64(2**PAIR_BITS - 1)
    go_on = inside & (table[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8) & 1).astype(bool)
    at = np.flatnonzero(go_on)
    third = go_on[at + 1]
    fourth = third & go_on[np.minimum(at + 2, len(go_on) - 1)]
    ids = shard.ids
    longer = np.stack([ids[at], ids[at + 1], ids[at + 2] * third, ids[np.minimum(at + 3, len(ids) - 1)] * fourth], axis=1)
    n = np.bincount(ids, minlength=len(shard.words))[1:]
    single = np.zeros((len(n), MAX_WORDS), np.uint32)
    single[:, 0] = np.arange(1, len(n) + 1)
    phrases, counts = in_order(np.concatenate([single, longer]), np.concatenate([n, np.ones(len(at), np.int64)]))
    h = shard.hashes
    key = np.where(phrases[:, 1] > 0, mix(h[phrases[:, 0]] * U64(BASE) + h[phrases[:, 1]]), mix(h[phrases[:, 0]]))
    place = buckets_of(key, ranges)
    order = np.argsort(place, kind="stable")
    for number, part in slices(place[order]):
        chosen = phrases[order[part]]
        used, labels = np.unique(np.append(chosen, 0), return_inverse=True)
        labels = labels.ravel()[:-1].reshape(chosen.shape).astype(np.uint32)
        yield number, END.join(shard.words[used[1:]]), CountTransducer.build(labels, counts[order[part]]).to_bytes()


def phrase_counts(texts: DataFrame, min_count: int, shard_words: int, range_bytes: int) -> DataFrame:
    """Every phrase of up to four words that occurs ``min_count`` times: lang, phrase, words, n.

    The phrase of no words has the number of all words; it may have several rows.
    """
    spark = texts.sparkSession
    ranges = int((texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // range_bytes + 1)
    table = spark.sparkContext.broadcast(frequent_pairs(texts, min_count, shard_words))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            for number, words, data in shard_phrases(shard, table.value, ranges):
                columns = [[shard.lang], pa.array([number], pa.int32()), [words], [data]]
                yield pa.record_batch([pa.array(c) for c in columns], ["lang", "range", "alphabet", "transducer"])

    def unite(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        vocabulary, parts, weights = Vocabulary(), [], []
        for alphabet, data in zip(rows["alphabet"].to_pylist(), rows["transducer"].to_pylist(), strict=True):
            one = CountTransducer.from_bytes(data)
            parts.append(vocabulary.numbers([END, *alphabet.split(END)])[one.paths()])
            weights.append(one.counts.astype(np.int64))
        phrases, counts = in_order(np.concatenate(parts), np.concatenate(weights))
        alone = phrases[:, 1] == 0
        names = list(vocabulary)
        found = [(b"", 0, int(counts[alone].sum()))]
        for size in range(1, MAX_WORDS + 1):
            of = alone if size == 1 else ~alone
            some, n = phrases[of], counts[of]
            if not len(some):
                continue
            starts = np.flatnonzero(branches(some)[:, size - 1])
            n = np.add.reduceat(n, starts)
            often = (n >= min_count) & (some[starts, size - 1] > 0)
            for row, f in zip(some[starts[often], :size].tolist(), n[often].tolist(), strict=True):
                found.append((b" ".join([names[w] for w in row]), size, f))
        text, size, n = zip(*found, strict=True)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(n)), "phrase": pa.array(text, pa.binary()).cast(pa.string()),
                         "words": pa.array(size, pa.int32()), "n": pa.array(n, pa.int64())})

    pieces = texts.mapInArrow(cut, "lang string, range int, alphabet binary, transducer binary")
    return pieces.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, words int, n bigint")


def _exact(count: Column) -> Column:
    """A count whose products may pass 64 bits."""
    return count.cast("decimal(20,0)")


def _part(words: Column, start: int, size: int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    shard_words: int = SHARD_WORDS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A-Z is lower-cased,
    texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs. A null lang is ``und``. Null and empty texts have no words, repeated
    rows count each, and an empty table gives no phrases.

    A phrase that occurs ``a`` times, ``min_count`` at least, can be cut in two parts that
    occur ``l`` and ``r`` times. Its score is the least of ``floor(2000000 * a / (l + r))``
    over its cuts, so it is high if neither part is common without the other. Phrases that
    mostly occur inside one longer phrase are left out.

    Returns lang, rank (from 1, by score, then a, then phrase), phrase, a, l, r, n (all
    words of the language) and score.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    folder = run_folder(spark, "phrases")
    phrase_counts(texts, min_count, shard_words, range_bytes).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.where("words > 0")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    inner = [(size, start, length) for size in range(3, MAX_WORDS + 1) for length in range(2, size) for start in range(1, size - length + 2)]
    inside = F.array_compact(F.array(*(F.when(F.col("words") == s, _part(F.col("parts"), i, k)) for s, i, k in inner)))
    covers = candidates.where("words > 2").select("lang", F.explode(inside).alias("phrase"), "a")
    covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    covered = F.coalesce(_exact(F.col("covered")) * 100 >= _exact(F.col("a")) * INSIDE_PERCENT, F.lit(False))
    free = candidates.join(covers, ["lang", "phrase"], "left").where(~covered)

    cuts = F.array_compact(
        F.array(
            *(
                F.when(F.col("words") > k, F.struct(F.lit(k).alias("k"), _part(F.col("parts"), 1, k).alias("left"), _part(F.col("parts"), k + 1, MAX_WORDS).alias("right")))
                for k in range(1, MAX_WORDS)
            )
        )
    )
    cut = free.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    both = _exact(F.col("l")) + _exact(F.col("r"))
    score = F.call_function("div", _exact(F.col("a")) * SCORE_SCALE, both)
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for scope in (["lang", "part"], ["lang"]):
        ranked = F.row_number().over(Window.partitionBy(*scope).orderBy(*best))
        scored = scored.withColumn("rank", ranked.cast("bigint")).where(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
