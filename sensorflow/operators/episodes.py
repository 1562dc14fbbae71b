"""Stretches of readings in one state, and what else a device reported at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.alerts import KEY_TIME_SCOPE, LABELS, changed, with_previous_state
from sensorflow.operators.ordered import running_max, running_sum_count, time_bucket


def high_episodes(states: DataFrame, labels: tuple[str, str] = LABELS) -> DataFrame:
    """Longest runs of consecutive readings of a sensor at or above the threshold.

    ``states`` holds each valid reading once. Runs are numbered by how many began
    up to a reading; the low reading that ends a run is counted to it, so a plain
    aggregate gives start, end, size and peak. ``ended`` is null while a run lasts.
    """
    order = KEY_TIME_SCOPE[1]
    high = F.col("state") == labels[1]
    marked = with_previous_state(states, KEY_TIME_SCOPE, labels).withColumn("_starts", (high & changed()).cast("long"))
    scoped = marked.where(high | F.col("previous_state").eqNullSafe(labels[1])).withColumn(
        "_scope", F.struct(F.col("key").isNull().alias("none"), F.coalesce("key", F.lit("")).alias("key"))
    )
    runs = running_sum_count(scoped, ["_scope"], order, time_bucket("timestamp"), "_starts", "_run", "_rows")
    first = F.min_by(F.struct("partition", "offset", F.col("timestamp").alias("started")), F.struct(*order))
    return (
        runs.groupBy("_scope", "_run")
        .agg(
            first.alias("_first"),
            F.max("key").alias("key"),
            F.max(F.when(~high, F.col("timestamp"))).alias("ended"),
            F.count_if(high).alias("readings"),
            F.max("reading").alias("peak"),
        )
        .select("key", "_first.*", "ended", "readings", "peak")
    )


def latest_reports(events: DataFrame, reports: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Add to each event the latest report of every kind from the same ``key`` up to its time.

    ``reports`` has ``kind, key, timestamp, partition, offset`` and one column for each
    value of ``kinds``, which maps a kind to the column that holds its value. The result
    has the columns ``<kind>`` and ``<kind>_time``, null where there is no report.
    Among equal timestamps the larger partition, then the larger offset wins.

    Events and reports of a device and kind are scanned together in time slices, so
    a device with very many reports is spread over tasks and no pairs are made.
    """
    value = F.struct("timestamp", "partition", "offset", *sorted(set(kinds.values())))
    told = reports.where(F.col("key").isNotNull()).select("kind", "key", "timestamp", value.alias("_report"))
    event = F.struct(*(F.col(c) for c in events.columns))
    asked = events.select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"), "key", "timestamp", event.alias("_event"))
    both = told.unionByName(asked, allowMissingColumns=True)
    order = ["timestamp", F.col("_event").isNotNull()]
    scanned = running_max(
        both, ["kind", "key"], order, time_bucket("timestamp"), F.col("_report"), "_latest", small_carry=False
    ).where(F.col("_event").isNotNull())
    latest = {k: F.max(F.when(F.col("kind") == k, F.col("_latest"))).alias(f"_{k}") for k in kinds}
    found = [c for k, v in kinds.items() for c in (F.col(f"_{k}")[v].alias(k), F.col(f"_{k}")["timestamp"].alias(f"{k}_time"))]
    return scanned.groupBy("_event").agg(*latest.values()).select("_event.*", *found)
