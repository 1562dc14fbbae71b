"""Connected components of a graph held in a table, and joins that spread frequent keys over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpoint_root

# Tasks over which the rows of one key are spread at most: one for each bit of a long.
SALTS = 64


def salt(column: str) -> Column:
    """Which of its key's tasks a row goes to."""
    return F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int")


def salts_used(column: str = "_salt") -> Column:
    """Aggregate: the salts among a key's rows, as the bits of a long."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column)))


def each_salt(used: str = "_used") -> Column:
    """One row for every salt that ``salts_used`` found."""
    has = lambda s: F.call_function("shiftright", F.col(used), s).bitwiseAND(F.lit(1)) == 1
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), has))


def look_up(rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which holds each ``key`` once.

    The rows of a key are spread by the column ``by``. The table's row is repeated only
    for the salts that its key's rows have, so rare keys cost next to nothing.
    """
    salted = rows.withColumn("_salt", salt(by))
    used = salted.groupBy(key).agg(salts_used().alias("_used"))
    spread = used.join(table, key).withColumn("_salt", each_salt()).drop("_used")
    return salted.join(spread, [key, "_salt"], how).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b); the root is the component's smallest node.

    Each round hands every node the smallest root around it and then that root's
    own root, so long chains shrink quickly. Rounds are cut by checkpoints, and
    only the number of changed nodes reaches the driver. A node with very many
    neighbours and the root of a very large component are spread over tasks.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root"))
    changed = 1
    while changed:
        around = look_up(both, roots.withColumnRenamed("node", "b"), "b", by="a").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(around, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("top"))
        step = look_up(nearer, above, "root", by="node").select("node", "old", F.col("top").alias("root")).checkpoint()
        changed = step.where("old <> root").count()
        roots = step.select("node", "root")
    return roots
