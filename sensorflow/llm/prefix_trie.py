"""Which openings conversations share: a trie of their turns, with totals of every subtree.

A node stands for one sequence of first turns. Totals are passed up the trie by
time-forward processing: nodes are sorted from the deepest level to the top, each
sends its totals to its parent through a priority queue, and finds those of its
children there when its turn comes. Neither the nodes nor the queue need fit in memory.

Nodes that many conversations share are few, whatever the input's size. Below
them the trie falls apart into shards of bounded size, which are processed in
parallel; the shared nodes then take up the totals of the shards' roots.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
# A node is shared if more conversations than this pass it, in parts of all; and if more than so many do.
SHARED_PART, SHARED_LEAST = 1000, 100
# Messages that a queue holds in memory.
QUEUE_ITEMS = 500_000
# Ids below 2**ID_BITS apart are joined to one text before they are hashed.
ID_BITS = 8

TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue that moves its items to sorted runs on disk when there are many."""

    def __init__(self, most: int = QUEUE_ITEMS):
        self.most, self.spilled = most, 0
        self.items: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # a heap: next item, run, the items after it

    def push(self, item: tuple) -> None:
        heappush(self.items, item)
        if len(self.items) > self.most:
            self._spill()

    def head(self) -> tuple | None:
        """The least item."""
        heads = [*self.items[:1], *(run[0] for run in self.runs[:1])]
        return min(heads) if heads else None

    def pop(self) -> tuple:
        if not self.runs or self.items and self.items[0] <= self.runs[0][0]:
            return heappop(self.items)
        item, number, rest = heappop(self.runs)
        self._add_run(number, rest)
        return item

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        self.items.sort()
        for i in range(0, len(self.items), 1000):
            pickle.dump(self.items[i : i + 1000], file)
        file.seek(0)
        self.items, self.spilled = [], self.spilled + 1
        self._add_run(self.spilled, self._read(file))

    def _add_run(self, number: int, items: Iterator[tuple]) -> None:
        first = next(items, None)
        if first is not None:
            heappush(self.runs, (first, number, items))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn's node by a hash of all turns up to it; conversations come whole and in order."""
    node = b""
    for batch in batches:
        nodes, parents = [], []
        for depth, content in zip(batch["depth"].to_pylist(), batch["content"].to_pylist(), strict=True):
            parent, node = (node, blake2b(node + content, digest_size=16).digest()) if depth else (None, b"")
            nodes.append(node)
            parents.append(parent)
        rest = [batch[c] for c in ("conv_id", "depth", "words", "ends")]
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), *rest],
                              ["node", "parent", "conv_id", "depth", "words", "ends"])


def _pass_up(most: int):
    """Add up the totals of all subtrees; nodes come by descending depth, then by name."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(most)
        for batch in batches:
            totals = []
            wanted = ("depth", "node", "parent", "top", "words", "n_convs", *TOTALS)
            for depth, node, parent, top, words, members, children, leaves, saved in zip(
                *(batch[c].to_pylist() for c in wanted), strict=True
            ):
                saved += (members - 1) * words
                while (message := queue.head()) and message[:2] == (-depth, node):
                    _, _, _, more_leaves, more_saved = queue.pop()
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                totals.append((children, leaves, saved))
                if not top:
                    queue.push((1 - depth, parent, node, leaves, saved))
            if totals:
                kept = [c for c in batch.schema.names if c not in TOTALS]
                new = [pa.array(c, pa.int64()) for c in zip(*totals, strict=True)]
                yield pa.record_batch([*(batch[c] for c in kept), *new], [*kept, *TOTALS])

    return run


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the id texts of each node, which come together and in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for n, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if n == node:
                digest.update(b"," + text.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = n, sha256(text.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that each conversation passes, the root first; ``ends`` marks its last.

    Texts are hashed where they are read, so only hashes are moved and sorted.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.lit(1).alias("said"),
        "turn",
        content.alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna())
    starts = ids.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(b"").alias("content"), F.lit(0).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "content")
    rows = said.unionByName(starts, allowMissingColumns=True).select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("depth"),
        "content",
        "words",
        F.lead("said").over(order).isNull().alias("ends"),
    )
    return rows.mapInArrow(_paths, "node binary, parent binary, conv_id bigint, depth int, words bigint, ends boolean")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shared_part: int = SHARED_PART,
    shared_least: int = SHARED_LEAST,
    queue_items: int = QUEUE_ITEMS,
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first, those with equal numbers by
    a hash of their content; a null role or text counts as empty. ``conversations``
    may name more conv_ids, those without turns included. Rows without a conv_id are left
    out, repeated rows are turns of their own, and without conversations there are no rows.

    Columns: conv_id, the smallest of the conversations that start this way; depth, its
    number of turns; parent_conv_id, the conv_id of the node above; n_convs, its
    conversations; n_children; n_leaves, the childless nodes in its subtree;
    saved_tokens, the words that need not be computed again when conversations share
    them, over its subtree; ends_sha256, the hash of the ids of the conversations that end
    here, ascending and joined by commas.

    A hash over the ids of one node is computed in order by one task, which reads them as a
    stream; all else is split, also for an opening that most conversations share.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "trie")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    paths = kept(conversation_paths(turns, conversations), "paths")
    nodes = kept(
        paths.groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes"
    )
    root = nodes.where("depth = 0").first()
    limit = max(shared_least, root.n_convs // shared_part) if root else 0
    is_shared = (F.col("depth") == 0) | (F.col("n_convs") > limit)

    # A shard is named by the first node of a conversation's path that is not shared.
    shared = nodes.where(is_shared & (F.col("depth") > 0)).select("node", F.lit(True).alias("shared"))
    below = paths.where("depth > 0").join(shared, "node", "left").where(F.col("shared").isNull())
    shards = below.groupBy("conv_id").agg(F.min(F.struct("depth", "node"))["node"].alias("shard"))
    none = {c: F.lit(0).cast("bigint") for c in TOTALS}
    columns = "node binary, parent binary, depth int, words bigint, n_convs bigint, conv_id bigint, top boolean"
    columns += "".join(f", {c} bigint" for c in TOTALS)
    names = [c.split()[0] for c in columns.split(", ")]
    upwards = [F.desc("depth"), "node"]
    lower = nodes.where(~is_shared).join(shards, "conv_id").withColumns(none | {"top": F.col("node") == F.col("shard")})
    lower = kept(
        lower.repartition("shard").sortWithinPartitions(*upwards).select(*names).mapInArrow(_pass_up(queue_items), columns), "lower"
    )

    arrived = lower.where("top").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    upper = nodes.where(is_shared).join(arrived, "node", "left").fillna(0, TOTALS).withColumn("top", F.col("depth") == 0)
    # At most ``shared_part`` nodes of a level are shared, so one task can take them all.
    upper = upper.repartition(1).sortWithinPartitions(*upwards).select(*names).mapInArrow(_pass_up(queue_items), columns)

    digits = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ids = paths.where("ends").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(digits.alias("ids"))
    ends = ids.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    ends = ends.mapInArrow(_hash_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        lower.unionByName(upper)
        .join(ends, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            *TOTALS,
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
