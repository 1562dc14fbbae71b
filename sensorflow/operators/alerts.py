"""Threshold alerts: label readings, then emit the first label and every change.

The alert flag of a scope starts unseen. The first valid reading always emits
its label; a later one emits only when its label differs from the last emitted
one. Because the flag always equals the label of the latest valid reading, an
alert is exactly a valid reading whose label differs from the previous valid
reading's (or that has none). Invalid records and copies of a record change
nothing: a copy sorts next to its original and repeats its label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.ordered import offset_bucket, previous_value, time_bucket

# CO2 threshold in ppm: at or above it the state is "yes".
THRESHOLD = 700
# Labels below and at-or-above the threshold.
LABELS = ("no", "yes")

# Scope of one alert flag, the order inside it, and a bucket that follows that order.
PARTITION_SCOPE = (["topic", "partition"], ["offset"], lambda: offset_bucket("offset"))
TOPIC_TIME_SCOPE = (["topic"], ["timestamp", "partition", "offset"], lambda: time_bucket("timestamp"))
# Keys compare exactly and all null keys form one scope: (is null, value) keeps
# the null scope apart from the empty key without a sentinel value.
KEY_TIME_SCOPE = (
    ["_key_is_null", "_key_value"],
    ["timestamp", "partition", "offset"],
    lambda: time_bucket("timestamp"),
)


def threshold_state(
    readings: DataFrame,
    threshold: int | float = THRESHOLD,
    labels: tuple[str, str] = LABELS,
    reading: str = "reading",
) -> DataFrame:
    """Add ``state``: ``labels[1]`` at or above ``threshold``, else ``labels[0]``."""
    return readings.withColumn(
        "state", F.when(F.col(reading) >= threshold, labels[1]).otherwise(labels[0])
    )


def _scoped(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    if "_key_is_null" in scope:
        df = df.withColumn("_key_is_null", F.col("key").isNull()).withColumn(
            "_key_value", F.coalesce(F.col("key"), F.lit(""))
        )
    return df


def with_previous_state(
    states: DataFrame,
    scope: tuple[list[str], list[str], object] = PARTITION_SCOPE,
    labels: tuple[str, str] = LABELS,
) -> DataFrame:
    """Add ``previous_state``: the state of the scope's previous valid reading.

    The scan carries a boolean (at or above the threshold) rather than the
    label text, which keeps its per-bucket summary a hash aggregate.
    """
    cols, order, bucket = scope
    df = _scoped(states, cols).withColumn("_high", F.col("state") == labels[1])
    by_offset = list(order) == ["offset"]
    out = previous_value(df, cols, order, bucket(), "_high", "_prev_high", small_carry=by_offset)
    previous = F.when(F.col("_prev_high"), labels[1]).when(~F.col("_prev_high"), labels[0])
    return out.withColumn("previous_state", previous).drop("_key_is_null", "_key_value", "_high", "_prev_high")


def changed() -> Column:
    """The reading emits: it is the scope's first, or its state differs from the previous one."""
    previous = F.col("previous_state")
    return previous.isNull() | (previous != F.col("state"))


def alerts(states: DataFrame, scope=PARTITION_SCOPE, labels: tuple[str, str] = LABELS) -> DataFrame:
    """Valid readings that emit an alert: the scope's first one and every change."""
    return with_previous_state(states, scope, labels).where(changed())


def state_transitions(states: DataFrame, scope=PARTITION_SCOPE, labels: tuple[str, str] = LABELS) -> DataFrame:
    """Changes of state only: the first reading of a scope gives no row."""
    return with_previous_state(states, scope, labels).where(
        F.col("previous_state").isNotNull() & (F.col("previous_state") != F.col("state"))
    )


def initial_state(states: DataFrame, scope_cols: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """The first valid reading of each scope in offset order, with its state."""
    first = F.min_by(F.struct("offset", "reading", "state"), "offset")
    return states.groupBy(*scope_cols).agg(first.alias("_first")).select(*scope_cols, "_first.*")


def alert_state_snapshot(states: DataFrame) -> DataFrame:
    """Per partition: its last valid reading and state, and how many alerts it emitted."""
    scope = ["topic", "partition"]
    last = states.groupBy(*scope).agg(
        F.max_by(F.struct("offset", "reading", "state"), "offset").alias("_last")
    )
    counts = alerts(states).groupBy(*scope).agg(F.count("*").alias("alerts"))
    return last.join(counts, scope).select(*scope, "_last.*", "alerts")
