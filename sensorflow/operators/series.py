"""Long series of single sensors: lasting shifts of level, and values on a regular grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.ordered import time_bucket
from sensorflow.operators.windows import duration_micros
from sensorflow.sources.records import gathered_records

TIME_ORDER = ["timestamp", "partition", "offset"]
# Readings on each side of a shift.
RUN_READINGS = 20
# Shares of explained variance closer than this are equal.
SHARE_TOLERANCE = 1e-9
# Readings of a sensor are handled in parts of 2**31 microseconds (36 minutes).
PART_BITS = 31
# Length of a span of an even series, in longest gaps.
SPAN_GAPS = 12


def level_shifts(readings: DataFrame, least: int = RUN_READINGS) -> DataFrame:
    """The split of each key's readings in two runs that explains most of their variance.

    ``readings`` holds finite readings; rows equal in every column are copies and count once.
    Both runs have ``least`` readings at least; keys with fewer than twice as many, or with
    equal readings only, have no row. The earliest of equally good splits counts.

    Every split is judged on its own row, from how many readings came before and how far they
    were off the key's mean. Readings are shuffled once, by key and part of time, and all later
    steps work on parts: each is summed up, the sums of earlier parts are carried in, and only
    splits that may be the best leave it. So a sensor with very many readings is spread over tasks.
    """
    part = ["key", "_part"]
    # Every reading has a key and a time. Said here, both uses of ``placed`` have the same plan, so it is shuffled once.
    parted = readings.withColumn("_part", time_bucket("timestamp", PART_BITS)).where("key is not null and _part is not null")
    placed = gathered_records(parted, part, TIME_ORDER)
    off = F.col("reading") - F.col("_centre")
    in_order = Window.partitionBy(*part).orderBy(*TIME_ORDER)
    whole = Window.partitionBy(*part)
    centred = placed.withColumn("_centre", F.avg("reading").over(whole)).select(
        *part,
        *TIME_ORDER,
        F.row_number().over(in_order).alias("_place"),
        F.coalesce(F.sum(off).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_off"),
    )
    before, total, n = F.col("_before"), F.col("_total"), F.col("_n")
    splits = (
        centred.join(_parts_before(placed, least).hint("merge"), part)
        .withColumn("_before", F.col("_earlier") + F.col("_place") - 1)
        .where((before >= least) & (n - before >= least))
        .withColumn("_total", F.col("_carried") + F.col("_off") + (F.col("_place") - 1) * F.col("_shift"))
        .withColumn("_share", total * total * n / (before * (n - before)) / F.col("_spread"))
    )
    # The earliest of the best splits is better than all before it in its part, and nearly as good as any there.
    near = splits.withColumn("_best", F.max("_share").over(whole)).where(F.col("_share") > F.col("_best") - SHARE_TOLERANCE)
    so_far = F.max("_share").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rising = near.withColumn("_so_far", so_far).where(F.col("_so_far").isNull() | (F.col("_share") > F.col("_so_far")))
    first = F.struct(
        "partition",
        "offset",
        F.col("timestamp").alias("changed"),
        before.alias("readings_before"),
        (F.col("_mean") + total / before).alias("mean_before"),
        (n - before).alias("readings_after"),
        (F.col("_mean") - total / (n - before)).alias("mean_after"),
        F.col("_share").alias("explained"),
    )
    tied = rising.withColumn("_best", F.max("_share").over(Window.partitionBy("key"))).where(F.col("_share") > F.col("_best") - SHARE_TOLERANCE)
    return tied.groupBy("key").agg(F.min_by(first, F.struct(*TIME_ORDER)).alias("first")).select("key", "first.*")


def _parts_before(placed: DataFrame, least: int) -> DataFrame:
    """For each key and part of time, what the key's earlier parts add up to.

    ``_earlier`` readings came before the part, and ``_carried`` is how far they were off the
    key's ``_mean`` in all; the part's own mean is ``_shift`` off it. Keys without splits are left out.
    """
    parts = placed.groupBy("key", "_part").agg(
        F.count("*").alias("_count"),
        F.avg("reading").alias("_centre"),
        F.var_pop("reading").alias("_variance"),
        F.min("reading").alias("_low"),
        F.max("reading").alias("_high"),
    )
    count, shift, whole = F.col("_count"), F.col("_shift"), Window.partitionBy("key")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    over_all = parts.withColumns({"_n": F.sum("_count").over(whole), "_low": F.min("_low").over(whole), "_high": F.max("_high").over(whole)})
    over_all = over_all.where((F.col("_n") >= 2 * least) & (F.col("_low") < F.col("_high")))
    shifted = over_all.withColumn("_mean", F.sum(F.col("_centre") * count / F.col("_n")).over(whole)).withColumn("_shift", F.col("_centre") - F.col("_mean"))
    return shifted.select(
        "key",
        "_part",
        "_n",
        "_mean",
        "_shift",
        F.sum((F.col("_variance") + shift * shift) * count).over(whole).alias("_spread"),
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_earlier"),
        F.coalesce(F.sum(shift * count).over(earlier), F.lit(0.0)).alias("_carried"),
    )


def _between(low: Column, high: Column, x: Column) -> Column:
    """``x`` without what rounding may have carried past its bounds."""
    return F.greatest(F.least(x, F.greatest(low, high)), F.least(low, high))


def even_series(readings: DataFrame, step: str = "30 seconds", gap: str = "5 minutes") -> DataFrame:
    """Value at the start and time-weighted mean of each interval of length ``step`` on a fixed grid.

    ``readings`` holds finite readings with key and timestamp; repeated ones change
    nothing, and of a key's readings at one time the largest counts. Between readings
    at most ``gap`` apart the value runs in a straight line. Only intervals that are
    covered throughout have a row.

    Each stretch between two readings is cut at the grid, which gives at most
    ``gap / step + 2`` parts, and the parts of an interval are summed up.

    Readings are shuffled once, by key and a long span of time, together with those so
    close to the span that a line from them reaches into it; the rest is done within a span.
    One sort finds the largest reading of each time and the one before it.
    """
    step_us, gap_us = duration_micros(step), duration_micros(gap)
    span_us = SPAN_GAPS * max(step_us, gap_us)
    at, span = F.unix_micros("timestamp"), lambda t: F.floor(t / F.lit(span_us))
    near = readings.select("key", "timestamp", "reading", F.explode(F.sequence(span(at - gap_us - step_us), span(at + gap_us))).alias("_span"))
    largest = Window.partitionBy("key", "_span", "timestamp").orderBy(F.desc("reading"))
    points = near.repartition("key", "_span").withColumn("_place", F.row_number().over(largest)).where(F.col("_place") == 1)
    before = F.lag(F.struct("timestamp", "reading")).over(Window.partitionBy("key", "_span").orderBy("timestamp"))
    lines = points.withColumn("_from", before).select(
        "key",
        "_span",
        F.unix_micros("_from.timestamp").alias("t0"),
        F.unix_micros("timestamp").alias("t1"),
        F.col("_from.reading").alias("v0"),
        F.col("reading").alias("v1"),
    ).where(F.col("t1") - F.col("t0") <= gap_us)
    t0, t1, v0, v1, start = map(F.col, ("t0", "t1", "v0", "v1", "start"))
    grid = lambda t: t - F.pmod(t, F.lit(step_us).cast("bigint"))
    value = lambda t: _between(v0, v1, v0 * ((t1 - t) / (t1 - t0)) + v1 * ((t - t0) / (t1 - t0)))
    parts = lines.withColumn("start", F.explode(F.sequence(grid(t0), grid(t1 - 1), F.lit(step_us).cast("bigint"))))
    parts = parts.where(span(start) == F.col("_span")).withColumns({"a": F.greatest(t0, start), "b": F.least(t1, start + step_us)})
    parts = parts.select("key", "_span", "start", "a", "b", value(F.col("a")).alias("va"), value(F.col("b")).alias("vb"))
    length = F.col("b") - F.col("a")
    known = parts.groupBy("key", "_span", "start").agg(
        F.sum(length).alias("covered"),
        F.max(F.when(F.col("a") == start, F.col("va"))).alias("value"),
        F.sum((F.col("va") / 2 + F.col("vb") / 2) * (length / step_us)).alias("mean"),
        F.min(F.least("va", "vb")).alias("low"),
        F.max(F.greatest("va", "vb")).alias("high"),
    )
    return known.where(F.col("covered") == step_us).select(
        "key", F.timestamp_micros("start").alias("start"), "value", _between(F.col("low"), F.col("high"), F.col("mean")).alias("mean")
    )
