"""Hopping event-time windows, their totals, the count gate and result formatting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.formatting import wall_clock_text, with_java_double_text

# The job's window: 5 minutes long, a new one every 30 seconds, epoch-aligned,
# so every reading falls in 10 windows. An average needs 20 readings.
WINDOW_SIZE = "5 minutes"
WINDOW_HOP = "30 seconds"
MIN_COUNT = 20

WINDOW_KEY = ["key", "window_start", "window_end"]
# Window lengths in a stretch: the readings of one key and stretch go to one task.
STRETCH_WINDOWS = 6


# Microseconds per unit of a duration string such as "5 minutes".
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Microseconds of a duration written as '<number> <unit>' (e.g. '30 seconds')."""
    amount, unit = duration.split()
    return int(float(amount) * _UNIT_MICROS[unit.lower().rstrip("s")])


def hopping_windows(
    df: DataFrame, time_col: str = "timestamp", size: str = WINDOW_SIZE, hop: str = WINDOW_HOP
) -> DataFrame:
    """One row per input row and covering window ``[window_start, window_end)``.

    Windows start on multiples of ``hop`` since the epoch; ``hop == size``
    gives tumbling windows. The latest covering start is the time rounded
    down to the hop; the others follow by stepping back one hop at a time,
    keeping those whose end still lies after the time.
    """
    size_us, hop_us = duration_micros(size), duration_micros(hop)
    steps = -(-size_us // hop_us)
    us = F.unix_micros(F.col(time_col))
    latest = us - F.pmod(us, F.lit(hop_us))
    start = latest - F.col("_step") * F.lit(hop_us).cast("bigint")
    out = (
        df.withColumn("_step", F.explode(F.array(*[F.lit(k) for k in range(steps)])))
        .withColumn("window_start", F.timestamp_micros(start))
        .withColumn("window_end", F.timestamp_micros(start + F.lit(size_us)))
        .drop("_step")
    )
    if size_us % hop_us:
        out = out.where(F.col("window_end") > F.col(time_col))
    return out


def window_sum_count(windowed: DataFrame, reading: str = "reading", key: str = "key") -> DataFrame:
    """Sum and count of the readings per key and window.

    Partial sums are combined map-side, so only one row per key and window
    and task crosses the shuffle, and the shuffle hashes on key *and* window,
    which spreads a hot key over many tasks.
    """
    return windowed.groupBy(key, "window_start", "window_end").agg(
        F.sum(reading).alias("total"), F.count(reading).alias("n")
    )


def _stretch(us: Column, size: str) -> Column:
    return F.floor(us / F.lit(STRETCH_WINDOWS * duration_micros(size)))


def gather_stretches(readings: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Readings shuffled by key and ``_stretch``, so that a task holds all readings of its windows.

    A window belongs to the stretch it starts in. A reading near the start of a stretch
    is also sent to the one before, whose last windows reach into this one; this copies
    a sixth of the readings, where sending each to all its windows would copy them tenfold.
    """
    at = F.unix_micros("timestamp")
    stretches = F.array_distinct(F.array(_stretch(at - duration_micros(size) + 1, size), _stretch(at, size)))
    return readings.withColumn("_stretch", F.explode(stretches)).repartition("key", "_stretch")


def in_stretch(start_us: Column, size: str = WINDOW_SIZE) -> Column:
    """True for windows whose start, in microseconds, lies in the row's ``_stretch``."""
    return _stretch(start_us, size) == F.col("_stretch")


def stretch_bounds(size: str = WINDOW_SIZE) -> tuple[Column, Column]:
    """The first microsecond of the row's ``_stretch``, and of the one after it."""
    length = F.lit(STRETCH_WINDOWS * duration_micros(size)).cast("bigint")
    return F.col("_stretch") * length, (F.col("_stretch") + 1) * length


def window_totals(readings: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """Sum and count per key and hopping window of readings that count in all their windows.

    No window begins or ends within a slice of time as long as the greatest common
    divisor of ``size`` and ``hop``. So each slice is summed up once, and the windows add up slices.
    """
    slices = slice_totals(gather_stretches(readings.select("key", "timestamp", "reading"), size), ["key", "_stretch"], size, hop)
    totals = totals_of_slices(slices, ["key", "_stretch"], size, hop)
    return totals.where(in_stretch(F.unix_micros("window_start"), size)).select(*WINDOW_KEY, "total", "n")


def slice_micros(size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> int:
    """Microseconds of the longest slices of which all windows are made."""
    return math.gcd(duration_micros(size), duration_micros(hop))


def slice_totals(readings: DataFrame, scope: Sequence[str], size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """``total`` and ``n`` of the readings per scope and ``slice_start``, in microseconds.

    All readings of a scope must be in one task. It sorts them once, in the order in which the
    windows need the slices; a hash aggregate would hold two tables of slices beside that sort.
    """
    at = F.unix_micros("timestamp")
    start = at - F.pmod(at, F.lit(slice_micros(size, hop)))
    placed = readings.select(*scope, start.alias("slice_start"), "reading")
    within = Window.partitionBy(*scope, "slice_start").orderBy("slice_start")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = placed.select(
        *scope, "slice_start", F.sum("reading").over(whole).alias("total"), F.count("reading").over(whole).alias("n"), F.row_number().over(within).alias("_place")
    )
    return summed.where(F.col("_place") == 1).drop("_place")


def totals_of_slices(slices: DataFrame, scope: Sequence[str], size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """Sum and count per scope and window, from the totals of each slice.

    A window is given out by the last slice in it that has readings, which looks back on
    those before it. So only slices are sorted and held, never a row for each of their windows.
    """
    size_us = duration_micros(size)
    near = Window.partitionBy(*scope).orderBy("slice_start")
    back = F.collect_list(F.struct("slice_start", "total", "n")).over(near.rangeBetween(slice_micros(size, hop) - size_us, 0))
    seen = slices.select(
        *scope, F.timestamp_micros("slice_start").alias("_at"), back.alias("_slices"), F.lead("slice_start").over(near).alias("_next")
    )
    start = F.unix_micros("window_start")
    last = F.col("_next").isNull() | (start + size_us <= F.col("_next"))
    within = F.filter("_slices", lambda s: s["slice_start"] >= start)
    windowed = hopping_windows(seen, "_at", size, hop).where(last).withColumn("_slices", within)
    add = lambda field, kind: F.aggregate(F.col("_slices")[field], F.lit(0).cast(kind), lambda x, y: x + y)
    return windowed.select(*scope, "window_start", "window_end", add("total", "double").alias("total"), add("n", "bigint").alias("n"))


def gated_average(totals: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``total / n`` when the window holds at least ``min_count`` readings, else null."""
    return totals.select(
        *WINDOW_KEY,
        "n",
        F.when(F.col("n") >= min_count, F.col("total") / F.col("n")).alias("average"),
    )


def qualified_windows(averages: DataFrame) -> DataFrame:
    """Windows whose average is defined (``NaN`` is a defined average)."""
    return averages.where(F.col("average").isNotNull())


def average_payload(averages: DataFrame) -> DataFrame:
    """Add ``payload``, the average as the published message text."""
    return with_java_double_text(averages, "average", "payload")


def window_report(averages: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add readable ``start_label`` and ``end_label`` of each window's bounds."""
    return averages.withColumn("start_label", wall_clock_text("window_start", time_zone)).withColumn(
        "end_label", wall_clock_text("window_end", time_zone)
    )
