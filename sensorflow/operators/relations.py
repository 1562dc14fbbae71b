"""Sensors of one building that follow each other with a delay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.climate import PLACE
from sensorflow.operators.windows import duration_micros

# Least correlation of two stretches that are alike, and how many stretches must be.
LIKENESS, LEAST_ALIKE = 0.9, 3
# Stretches that stray less from a straight line (standard deviation, in degrees) hold only noise.
LEAST_MOVE = 0.05
# Sensors of a block, of which two are compared at once.
BLOCK_SENSORS = 1000


def _shapes(values: np.ndarray, least_move: float) -> np.ndarray:
    """Each row without its mean and slope, at length 1; rows that hardly move become 0."""
    steps = values.shape[1]
    line, _ = np.linalg.qr(np.column_stack([np.ones(steps), np.arange(steps)]))
    centred = values - values.mean(axis=1, keepdims=True)
    off = centred - (centred @ line) @ line.T
    size = np.linalg.norm(off, axis=1, keepdims=True)
    return np.where(size >= least_move * np.sqrt(steps), off / np.maximum(size, 1e-300), 0)


def _alike(steps: int, likeness: float, least_move: float):
    """Pairs of sensors whose stretches are alike, at every delay at which they are."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        values, keys, side = np.stack(group["means"]), group["key"].to_numpy(), group["side"].to_numpy()
        # Two different blocks: pairs within one of them are compared elsewhere.
        wanted = side[:, None] != side if group["low"][0] != group["high"][0] else ~np.eye(len(keys), dtype=bool)
        leading, found = _shapes(values[:, :steps], least_move), []
        for delay in range(values.shape[1] - steps + 1):
            alike = leading @ _shapes(values[:, delay : delay + steps], least_move).T
            a, b = np.nonzero((alike >= likeness) & (wanted if delay else np.triu(wanted)))
            found.append(pd.DataFrame({"leader": keys[a], "follower": keys[b], "delay": delay, "likeness": alike[a, b]}))
        return pd.concat(found)

    return compare


def related_sensors(
    series: DataFrame,
    step: str,
    stretch: str = "30 minutes",
    longest: str = "10 minutes",
    likeness: float = LIKENESS,
    least: int = LEAST_ALIKE,
    least_move: float = LEAST_MOVE,
    block_sensors: int = BLOCK_SENSORS,
) -> DataFrame:
    """Pairs of sensors of one building of which one repeats the other's ups and downs, up to ``longest`` later.

    ``series`` holds the mean of each key and interval of length ``step``, as ``even_series``
    gives it. Time is cut into stretches. In each, the course of one sensor is correlated with
    that of every other after each delay, without mean and slope, so that rooms which merely
    warm up together over the day are not alike. A pair is related if at one delay at least
    ``least`` stretches are alike, and at least half of those in which both sensors are known
    throughout and for ``longest`` after. ``longest`` must not exceed ``stretch``.

    One row per pair: building, leader, follower, delay in seconds (0: both move at once, and
    the leader is the smaller key), alike and common (numbers of stretches) and likeness (mean
    correlation of those alike). The delay with most stretches alike counts, then the likest.
    Keys that name no room have no building and are left out.

    Only sensors of one building are compared, one stretch at a time and in blocks, so
    tasks stay small however long the history or large the building; only pairs that are
    alike become rows.
    """
    step_us = duration_micros(step)
    steps, delays = duration_micros(stretch) // step_us, duration_micros(longest) // step_us
    if not 0 <= delays <= steps:
        raise ValueError("longest must not exceed stretch")
    building = F.nullif(F.regexp_extract("key", PLACE, 1), F.lit("")).cast("int")
    place = F.floor(F.unix_micros("start") / step_us)
    timed = series.select(building.alias("building"), "key", "mean", F.floor(place / steps).alias("stretch"), F.pmod(place, F.lit(steps)).alias("at"))
    # The first steps of a stretch are also the time after the one before.
    own = F.struct("stretch", "at")
    before = F.struct((F.col("stretch") - 1).alias("stretch"), (F.col("at") + steps).alias("at"))
    uses = F.when(F.col("at") < delays, F.array(own, before)).otherwise(F.array(own))
    # A building implies a key. Said here, every use of ``known`` has the same plan, so its readings are shuffled once.
    known = (
        timed.where("building is not null and key is not null and stretch is not null")
        .select("building", "key", "mean", F.explode(uses).alias("use"))
        .groupBy("building", "key", "use.stretch")
        .agg(F.sort_array(F.collect_list(F.struct("use.at", "mean")))["mean"].alias("means"))
        .where(F.size("means") == steps + delays)
    )
    blocks = known.groupBy("building", "stretch").agg(F.ceil(F.count("*") / block_sensors).cast("int").alias("blocks"))
    sided = known.join(blocks, ["building", "stretch"]).withColumn("side", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    gathered = sided.withColumn("other", other).select(
        "building", "stretch", "key", "means", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")
    )
    alike = gathered.groupBy("building", "stretch", "low", "high").applyInPandas(
        _alike(steps, likeness, least_move), "leader string, follower string, delay long, likeness double"
    )
    delayed = alike.groupBy("leader", "follower", "delay").agg(F.count("*").alias("alike"), F.avg("likeness").alias("likeness"))
    order = F.struct("alike", "likeness", -F.col("delay"), "leader")
    best = delayed.where(F.col("alike") >= least).groupBy(F.least("leader", "follower"), F.greatest("leader", "follower"))
    best = best.agg(F.max_by(F.struct(*delayed.columns), order).alias("best")).select("best.*")
    stretches = known.groupBy("building", "key").agg(F.collect_set("stretch").alias("stretches"))
    of = lambda role: stretches.select(F.col("key").alias(role), F.col("stretches").alias(f"_{role}"), *(["building"] if role == "leader" else []))
    common = F.size(F.array_intersect("_leader", "_follower")).cast("bigint")
    pairs = best.join(of("leader"), "leader").join(of("follower"), "follower").withColumn("common", common)
    return pairs.where("2 * alike >= common").select(
        "building", "leader", "follower", (F.col("delay") * step_us / 1_000_000).alias("delay"), "alike", "common", "likeness"
    )
