"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every ten consecutive words, winnowing keeps the five-word gram with the
smallest hash. Two texts that share ten words therefore share a fingerprint, and
a join of the fingerprints finds every document that can hold a benchmark
passage. In those documents the hits are extended: each window of ten words is
matched word by word, and the windows found merge into the words hit.

All of it is built-in column functions. Benchmark tables of any size work: Spark
broadcasts the fingerprints only where they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpoint_root

WINDOW_WORDS = 10
GRAM_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters ends a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(parts, "")


def grams(words: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    column, count = F.col(words), F.size(words) - width + 1
    hashes = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(column, i, width)))
    return F.when(count > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def winnowed(hashes: str, reach: int) -> Column:
    """The distinct smallest hashes of every ``reach`` neighbours."""
    column, count = F.col(hashes), F.size(hashes) - reach + 1
    least = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_min(F.slice(column, i, reach)))
    return F.when(count > 0, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(table: DataFrame, window: int, gram: int, short: list[int]) -> DataFrame:
    """Adds ``prints`` to a table with ``words``; runs as long as a short item are all kept."""
    out = table.withColumn("grams", grams("words", gram)).withColumn("prints", winnowed("grams", window - gram + 1))
    return out.withColumn("prints", F.concat("prints", *(grams("words", n) for n in short))).drop("grams")


def _windows(table: DataFrame, widths: list[int], *keep: str) -> DataFrame:
    """Every window of ``words``: its start, width and words."""

    def runs_of(width: int) -> Column:
        count = F.size("words") - width + 1
        each = F.transform(
            F.sequence(F.lit(1), count),
            lambda i: F.struct(i.alias("start"), F.lit(width).alias("width"), F.slice("words", i, width).alias("said")),
        )
        return F.when(count > 0, each)

    runs = [runs_of(n) for n in widths]
    return table.select(*keep, "words", F.explode(F.filter(F.array(*runs), lambda r: r.isNotNull())).alias("run")).select(*keep, F.inline("run"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Which words of which documents stand in a window that a benchmark item also has.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A window is ``window`` consecutive words
    of an item; an item of fewer words, but not none, is one window. Returns
    doc_id, n_words, n_hit (words inside any occurrence of a window), n_items
    (items with a window that occurs), items_sha256 (of their ids, sorted as
    strings, joined by commas) and contaminated (n_hit > 0).

    A null or empty text has no words and no hits. Rows with equal id and text
    are one document. Items may repeat; an item without an id counts for hits but
    not among the items. Either table may be empty.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text").cast("string")).alias("words"))
    items = items.where(F.size("words") > 0)
    sizes = items.select(F.size("words").alias("n")).where(F.col("n") < window).distinct()
    short = sorted(r.n for r in sizes.collect())  # below the window's width, so a handful at most
    listed = _fingerprints(items, window, gram, short).select(F.explode("prints").alias("print")).distinct()

    text = F.col("text").cast("string")
    key = ["doc_id", "key", "key2"]  # rows may share an id, so a document is known by id and text
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("doc_id", text).alias("key"),
        F.xxhash64(text, F.lit(1)).alias("key2"),
        text.alias("text"),
    )
    printed = _fingerprints(keyed.select(*key, words_of(F.col("text")).alias("words")), window, gram, short)
    checkpoint_root(docs.sparkSession)
    marked = (  # one short row per document, kept so that the texts are fingerprinted once
        printed.select(*key, F.size("words").alias("n_words"), F.explode_outer("prints").alias("print"))
        .join(listed.withColumn("found", F.lit(1)), "print", "left")
        .groupBy(*key, "n_words")
        .agg(F.max("found").alias("found"))
        .checkpoint()
    )

    possible = marked.where("found = 1").select("key", "key2")
    widths = [window, *short]
    said = _windows(keyed.join(possible, ["key", "key2"]).select("key", "key2", words_of(F.col("text")).alias("words")), widths, "key", "key2")
    whole = F.size("words")
    item_windows = _windows(items.where(whole >= window), [window], "item_id").select("item_id", "said")
    item_windows = item_windows.union(items.where(whole < window).select("item_id", F.col("words").alias("said"))).distinct()
    # Items with the same window are told apart only after the documents' windows have been matched.
    hits = said.join(item_windows.select("said").distinct(), "said", "left_semi").distinct()
    spans = F.sort_array(F.collect_list(F.struct("start", "width")))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["width"] - F.greatest(s["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], s["start"] + s["width"]).alias("end"),
        ),
    )
    counts = hits.groupBy("key", "key2").agg(covered["n"].alias("n_hit"))
    named = hits.select("key", "key2", "said").distinct().join(item_windows, "said").select("key", "key2", "item_id").distinct()
    named = named.groupBy("key", "key2").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return (
        marked.join(counts, ["key", "key2"], "left")
        .join(named, ["key", "key2"], "left")
        .select(
            "doc_id",
            F.col("n_words").cast("bigint").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.size(ids).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
