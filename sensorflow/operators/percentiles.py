"""Rolling percentiles from small summaries of short time slices.

A window is made of whole slices, one hop long. The readings of a slice are sorted
once and reduced to at most ``POINTS`` readings, each with the number of readings it
stands for; a slice with no more readings keeps them all. Every window then merges the
summaries of its slices, so readings are not copied to each window. The readings of a
sensor are shuffled once, by stretches of time that hold whole windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.windows import MIN_COUNT, WINDOW_HOP, WINDOW_SIZE, duration_micros, gather_stretches, in_stretch

# Readings that a slice's summary holds. A percentile is off by less than n / 100 places.
POINTS = 400
# Name of each result and its share of the readings, as a fraction.
SHARES = {"median": (1, 2), "p95": (19, 20)}


def slice_summaries(clocked: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP, points: int = POINTS) -> DataFrame:
    """Per key, ``_stretch`` and slice: ``first_start`` of its latest window, ``reach``, ``n`` and the summary ``points``.

    ``reach`` is the number of windows that the readings count in, from the latest
    back; late readings count in fewer and are summed up on their own.
    """
    size_us, hop_us = duration_micros(size), duration_micros(hop)
    if size_us % hop_us:
        raise ValueError("the window size must be a multiple of the hop")
    at = F.unix_micros("timestamp")
    latest = at - F.pmod(at, F.lit(hop_us))
    open_for = F.ceil((F.col("_latest") + size_us - F.unix_micros("stream_time")) / hop_us)
    gathered = gather_stretches(clocked.select("key", "timestamp", "reading", "stream_time"), size)
    sliced = gathered.select("key", "_stretch", "reading", "stream_time", latest.alias("_latest"))
    sliced = sliced.withColumn("reach", F.least(open_for, F.lit(size_us // hop_us)).cast("int")).where("reach > 0")
    scope = Window.partitionBy("key", "_stretch", "_latest", "reach")
    # Neighbours in sorted order form groups of equal size; the middle one stands for its group.
    group = F.ceil(F.col("_all") / points)
    start = F.col("_place") - F.col("_place") % group
    weight = F.least(group, F.col("_all") - start)
    return (
        sliced.withColumn("_place", F.row_number().over(scope.orderBy("reading")) - 1)
        .withColumn("_all", F.count("*").over(scope))
        .where(F.col("_place") - start == F.floor(weight / 2))
        .groupBy("key", "_stretch", F.col("_latest").alias("first_start"), "reach")
        .agg(F.max("_all").alias("n"), F.collect_list(F.struct("reading", weight.alias("weight"))).alias("points"))
    )


def _at_share(share: tuple[int, int]) -> Column:
    """The reading at place ``n * share``, rounded up, of the sorted ``points``."""
    place = F.ceil(F.col("n") * share[0] / share[1])
    start = F.struct(F.lit(0).cast("bigint").alias("passed"), F.lit(None).cast("double").alias("reading"))
    step = lambda acc, p: F.struct(
        (acc["passed"] + p["weight"]).alias("passed"), F.when(acc["passed"] < place, p["reading"]).otherwise(acc["reading"]).alias("reading")
    )
    whole = F.size("points") == F.col("n")
    return F.when(whole, F.element_at("points", place.cast("int"))["reading"]).otherwise(F.aggregate("points", start, step)["reading"])


def rolling_percentiles(
    clocked: DataFrame, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP, min_count: int = MIN_COUNT, points: int = POINTS
) -> DataFrame:
    """Median and 95th percentile per key and window with ``min_count`` readings on time.

    ``clocked`` holds key, timestamp, reading and stream_time of each reading. Infinities
    sort as numbers do and NaN comes last. Results are readings, never interpolated.
    """
    hop_us, size_us = duration_micros(hop), duration_micros(size)
    back = F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    merged = (
        slice_summaries(clocked, size, hop, points)
        .select("key", "_stretch", "first_start", "n", "points", back.alias("_back"))
        .withColumn("_start", F.col("first_start") - F.col("_back") * F.lit(hop_us).cast("bigint"))
        .where(in_stretch(F.col("_start"), size))
        .groupBy("key", "_stretch", "_start")
        .agg(F.sum("n").alias("n"), F.flatten(F.collect_list("points")).alias("points"))
        .where(F.col("n") >= min_count)
        .withColumn("points", F.sort_array("points"))
    )
    return merged.select(
        "key",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + size_us).alias("window_end"),
        "n",
        *(_at_share(share).alias(name) for name, share in SHARES.items()),
    )
