"""Joining documents whose word n-grams overlap: MinHash banding, then exact verification.

Every text gets a signature of minimum hashes, cut into bands. Two texts with
Jaccard similarity s agree in a band of r rows with probability s**r, so the
numbers of rows and bands follow from the similarity and the recall wanted.

Texts that share bands form clusters. A large one is cut into blocks that keep texts
near the same text together. The full n-gram sets are compared within a block, and
between two blocks only if they share a band, so a cluster that weak candidates chain
together is not compared as a whole. Copies with equal
n-gram sets are compared once, whatever their number. Link counts come from matrix
products over blocks: no pair of texts is ever written as a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components, each_salt, look_up, salt, salts_used
from sensorflow.llm.rolling import Texts, mix, prefix_hashes, span_hashes, window_hashes, word_hashes, word_spans
from sensorflow.session import checkpoint_root

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Minimum hashes of a signature: more make longer bands, which fewer unlike texts share.
MOST_HASHES = 256
# Texts of a block and their bytes, of which two blocks are compared at once, and columns of common n-grams held at once.
BLOCK_TEXTS = 1500
BLOCK_BYTES = 12 << 20
BLOCK_GRAMS = 4096
SLICE_BYTES = 1 << 20
U64 = np.uint64


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows of each): the longest bands that find a pair of exactly this similarity with this probability."""

    def bands(rows: int) -> int:
        chance = min(similarity**rows, 1 - 1e-9)
        return max(1, math.ceil(math.log(1 - recall) / math.log(1 - chance)))

    rows = 1
    while bands(rows + 1) * (rows + 1) <= most_hashes:
        rows += 1
    return bands(rows), rows


def gram_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text: (text, hash), sorted. Shorter texts have one gram of all their words."""
    starts, ends = word_spans(texts.data)
    doc = np.searchsorted(texts.ends, starts)
    prefix = prefix_hashes(word_hashes(texts.data, starts, ends))
    grams = window_hashes(prefix, width)
    inside = doc[: len(grams)] == doc[width - 1 :][: len(grams)]
    hashes, rows = mix(grams[inside]), doc[: len(grams)][inside]
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    if len(short):
        from_, to = first[short], first[short + 1]
        whole = mix(span_hashes(prefix, from_, to) + (to - from_).astype(U64))
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], hashes[new]


def _sliced_sets(values: list[bytes | None], width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The n-gram sets of about a megabyte of texts at a time: from, to, and ``gram_sets`` of that range."""
    at = 0
    while at < len(values):
        to, size = at, 0
        while to < len(values) and size < SLICE_BYTES:
            size += len(values[to] or b"")
            to += 1
        yield at, to, *gram_sets(Texts(values[at:to]), width)
        at = to


def _nodes(rows: np.ndarray, hashes: np.ndarray, n: int) -> list[bytes | None]:
    """A 16-byte name for each text's set of n-grams; null for an empty set."""
    first = np.searchsorted(rows, np.arange(n + 1))
    full = np.flatnonzero(np.diff(first))
    out: list[bytes | None] = [None] * n
    if len(full):
        sums = [np.add.reduceat(mix(hashes ^ U64(salt)), first[full]) for salt in (0x51ED270B, 0x2545F491)]
        names = np.column_stack(sums).astype(">u8").tobytes()
        for i, t in enumerate(full.tolist()):
            out[t] = names[16 * i : 16 * i + 16]
    return out


def _signatures(width: int, bands: int, band_rows: int):
    rng = np.random.default_rng(77)
    factors = rng.integers(0, 2**31, bands * band_rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    salts = rng.integers(0, 2**32, bands * band_rows, dtype=np.uint32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch["doc_id"], batch["text"].cast(pa.binary()).to_pylist()
            for at, to, rows, hashes in _sliced_sets(values, width):
                nodes = _nodes(rows, hashes, to - at)
                first = np.searchsorted(rows, np.arange(to - at + 1))
                full = np.flatnonzero(np.diff(first))
                keys = np.zeros((to - at, bands), U64)
                if len(full):
                    small = (hashes >> U64(32)).astype(np.uint32)
                    for b in range(bands):
                        key = np.full(len(full), b + 1, U64)
                        for i in range(b * band_rows, (b + 1) * band_rows):
                            key = mix(key ^ np.minimum.reduceat((small ^ salts[i]) * factors[i], first[full]).astype(U64))
                        keys[full, b] = key
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))
                sizes = pa.array([len(v or b"") for v in values[at:to]], pa.int64())
                columns = {"doc_id": ids.slice(at, to - at), "node": pa.array(nodes, pa.binary()), "bands": lists, "size": sizes}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _compare(width: int, similarity: float):
    """Count the links of each text of a block, and name the smallest text it is connected to there."""

    def compare(table: pa.Table) -> pa.Table:
        values, wanted = table["text"].cast(pa.binary()).to_pylist(), table["node"].to_pylist()
        names, parts = [], [(np.zeros(0, np.int64), np.zeros(0, U64))]
        for at, to, rows, hashes in _sliced_sets(values, width):
            names += _nodes(rows, hashes, to - at)
            parts.append((rows + at, hashes))
        rows, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        # An id may stand on several rows: only the text that has the wanted set counts.
        chosen = {w: i for i, (n, w) in enumerate(zip(names, wanted, strict=True)) if n == w}
        keep = np.array(sorted(chosen.values()), np.int64)
        place = np.full(len(values), -1)
        place[keep] = np.arange(len(keep))
        rows, hashes = place[rows][place[rows] >= 0], hashes[place[rows] >= 0]
        n = len(keep)
        sizes = np.bincount(rows, minlength=n)
        _, column = np.unique(hashes, return_inverse=True)
        shared = np.bincount(column, minlength=1) > 1
        rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), BLOCK_GRAMS):
            a, b = np.searchsorted(column, [low, low + BLOCK_GRAMS])
            held = np.zeros((n, min(BLOCK_GRAMS, int(shared.sum()) - low)), np.float32)
            held[rows[a:b], column[a:b] - low] = 1
            common += held @ held.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        # Two different blocks: pairs within one of them are counted elsewhere.
        side = table["side"].to_numpy()[keep]
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= side[:, None] != side
        label = np.arange(n)
        while True:
            near = np.minimum(label, np.where(linked, label, n).min(axis=1, initial=n))
            near = near[near]
            if (near == label).all():
                break
            label = near
        nodes = [wanted[i] for i in keep.tolist()]
        links = linked.sum(axis=1)
        hit = np.flatnonzero(links)
        return pa.table(
            {
                "a": pa.array([nodes[i] for i in hit.tolist()], pa.binary()),
                "b": pa.array([nodes[label[i]] for i in hit.tolist()], pa.binary()),
                "links": pa.array(links[hit], pa.int64()),
            }
        )

    return compare


def similar_documents(
    docs: DataFrame,
    width: int = GRAM_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    block_texts: int = BLOCK_TEXTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word grams have at least this Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, class_id (the smallest id among all documents
    connected by links, itself included) and n_links (how many other sets of
    grams the document's own is linked to; copies with an equal set count once).

    Words are separated by space and 0x09 to 0x0D. A text with fewer words than a
    gram has one gram of all its words; a null text, or one without words, is
    linked to nothing. A row without an id has no class. An empty table gives an
    empty result. A pair at exactly ``similarity`` is missed with probability
    1 - ``recall``, more similar ones far more rarely.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(
        _signatures(width, *band_shape(similarity, recall)), "doc_id bigint, node binary, bands array<bigint>, size bigint"
    ).checkpoint()
    sets = signed.where("doc_id is not null and node is not null").groupBy("node")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.max("size").alias("size"))

    banded = sets.select("node", F.explode("bands").alias("band")).withColumn("_salt", salt("node"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"), salts_used().alias("_used"))
    shared = shared.where("leader <> last").select("band", "leader", each_salt().alias("_salt"))
    candidates = banded.join(shared, ["band", "_salt"]).select("node", "band", "leader").checkpoint()

    clusters = connected_components(candidates.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    near = candidates.groupBy("node").agg(F.min("leader").alias("near")).join(clusters, "node").join(sets.select("node", "doc_id", "size"), "node")
    # In blocks: how much there is of a cluster, and of the texts near one text.
    filled = F.greatest(F.count("*") / block_texts, F.sum("size") / block_bytes)
    members = look_up(near, near.groupBy("root").agg(F.ceil(F.greatest(filled, F.lit(1))).cast("int").alias("blocks")), "root", by="node")
    members = look_up(members, near.groupBy("near").agg(filled.alias("filled")), "near", by="node")
    together = F.when(F.col("filled") < 0.25, F.xxhash64("near")).otherwise(F.xxhash64("node"))
    side = F.xxhash64("root", F.pmod(together, F.col("blocks")))
    members = members.select("node", "doc_id", side.alias("side")).checkpoint()

    held = candidates.join(members, "node").groupBy("band", "side").agg(F.count("*").alias("n"))
    meeting = held.join(held.select("band", F.col("side").alias("high")), "band").where("side < high or (side = high and n > 1)")
    meeting = meeting.select(F.col("side").alias("low"), "high").distinct()
    sides = meeting.withColumn("side", F.explode(F.array_distinct(F.array("low", "high"))))
    gathered = texts.join(members.join(sides, "side"), "doc_id").select("low", "high", "side", "node", "text")
    links = gathered.groupBy("low", "high").applyInArrow(_compare(width, similarity), "a binary, b binary, links bigint").checkpoint()

    classes = connected_components(links.where("a <> b").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    rooted = classes.join(sets.select("node", "doc_id"), "node")
    found = look_up(rooted, rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root", by="node")
    found = found.join(counts, "node").select("node", "class_id", "n_links")
    copies = sets.select("node", F.col("doc_id").alias("first_id")).join(found, "node", "left")
    return look_up(signed.select("doc_id", "node"), copies, "node", by="doc_id", how="left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "first_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
    )
