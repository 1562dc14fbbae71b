"""The two sensor jobs as batch DataFrame plans, and their shared stages.

Rolling temperature: records -> decimal readings -> lateness clock (copies
dropped in the same pass) -> fallback key -> hopping windows -> counted pairs
-> sum and count per key and window -> gate -> qualified windows.
Physical plan: one shuffle on (topic, partition, offset range) for the clock,
one on (key, window) for the totals, and a small carry-in join.

CO2 alerts: records -> integer readings -> yes/no state -> previous state in
the scope's order -> first reading and changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import window_key_bytes, with_java_double_text
from sensorflow.operators.alerts import PARTITION_SCOPE, THRESHOLD, alerts, threshold_state
from sensorflow.operators.lateness import drop_late, mark_late, with_stream_time
from sensorflow.operators.readings import default_key, double_readings, int_readings
from sensorflow.operators.windows import (
    MIN_COUNT,
    WINDOW_HOP,
    WINDOW_SIZE,
    gated_average,
    hopping_windows,
    qualified_windows,
    window_sum_count,
    window_totals,
)
from sensorflow.sources.records import distinct_records

READING_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
AVERAGE_COLUMNS = ["key", "window_start", "window_end", "n", "average"]
ALERT_COLUMNS = ["partition", "offset", "reading", "state"]


def temperature_readings(records: DataFrame) -> DataFrame:
    """Valid decimal readings of the records (copies not yet removed)."""
    return double_readings(records.select(*READING_COLUMNS)).drop("value")


def clocked_windows(
    records: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP
) -> DataFrame:
    """Distinct valid readings with stream time, fallback key and every covering window."""
    clocked = with_stream_time(temperature_readings(records))
    return hopping_windows(default_key(clocked), size=size, hop=hop)


def counted_pairs(records: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """(reading, window) pairs that count under the no-grace lateness rule."""
    return drop_late(clocked_windows(records, size, hop))


def marked_pairs(records: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """Every (reading, window) pair with ``kept`` telling whether it counts."""
    return mark_late(clocked_windows(records, size, hop))


def rolling_temperature(
    records: DataFrame,
    size: str = WINDOW_SIZE,
    hop: str = WINDOW_HOP,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Final average per key and qualified window, after all input."""
    totals = window_sum_count(counted_pairs(records, size, hop))
    return qualified_windows(gated_average(totals, min_count)).select(*AVERAGE_COLUMNS)


def window_totals_ignoring_lateness(
    records: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP
) -> DataFrame:
    """Sum and count per key and window of every valid reading, late ones included."""
    readings = default_key(distinct_records(temperature_readings(records)))
    return window_totals(readings, size, hop)


def average_corrections(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Windows whose average late readings would have changed or completed, as published and in full.

    Both totals come from one pass over the (reading, window) pairs.
    """
    on_time = F.when(F.col("kept"), F.col("reading"))
    totals = marked_pairs(records).groupBy("key", "window_start", "window_end").agg(
        F.sum(on_time).alias("_total"), F.count(on_time).alias("_n"), F.sum("reading").alias("total"), F.count("reading").alias("n")
    )
    published = F.col("_n") >= min_count
    return totals.where((F.col("n") >= min_count) & (F.col("_n") < F.col("n"))).select(
        "key",
        "window_start",
        "window_end",
        F.when(published, F.col("_n")).alias("published_n"),
        F.when(published, F.col("_total") / F.col("_n")).alias("published_average"),
        "n",
        (F.col("total") / F.col("n")).alias("average"),
    )


def co2_states(records: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Valid integer readings with their yes/no state (copies not yet removed)."""
    readings = int_readings(records.select(*READING_COLUMNS)).drop("value")
    return threshold_state(readings, threshold)


def co2_alerts(records: DataFrame, threshold: int = THRESHOLD, scope=PARTITION_SCOPE) -> DataFrame:
    """Alerts of the CO2 job: per scope, the first valid reading and each change of state."""
    return alerts(co2_states(records, threshold), scope)


def alert_messages(alert_rows: DataFrame, producer_topic: str, *more: str) -> DataFrame:
    """Alerts as keyless text messages for the producer topic, with the further columns ``more``."""
    return alert_rows.select(
        F.lit(producer_topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("state").alias("value"),
        *more,
    )


def average_messages(averages: DataFrame, producer_topic: str, *more: Column, shortest: bool = True) -> DataFrame:
    """Window averages as text messages keyed by sensor key and window bounds.

    Without ``shortest`` the text is the JVM's own, which now and then has one digit
    more than needed to read back the same number, and takes a tenth of the time.
    """
    if shortest:
        averages = with_java_double_text(averages, "average", "value")
    else:
        averages = averages.withColumn("value", F.col("average").cast("string"))
    return averages.select(
        F.lit(producer_topic).alias("topic"),
        window_key_bytes("key", "window_start", "window_end").alias("key"),
        "value",
        *more,
    )
