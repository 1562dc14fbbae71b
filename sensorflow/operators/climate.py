"""Climate of rooms, floors and buildings by the hour, and readings unusual for their hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.alerts import THRESHOLD
from sensorflow.sources.records import gathered_records

# Sensor keys name a place; case and spaces around them don't matter.
PLACE = r"(?i)\A *bld([0-9]{2})-fl([0-9]{2})-rm([0-9]{3})-(?:temp|co2) *\z"
LEVELS = ["building", "floor", "room"]
# A score's scale makes it comparable to standard deviations of normally distributed readings.
SCORE_SCALE, UNUSUAL = 0.6745, 3.5
GROUP_READINGS = 20


def building_climate(readings: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Mean temperature, mean CO2 and the share of high CO2 readings per hour and place.

    ``readings`` holds each finite reading once with its ``kind`` (temperature or co2), key
    and timestamp. Each counts for the site and, if its key names a room, for the room, its
    floor and its building. Rooms are summed up first, so only their sums are added up again.
    """
    part = lambda i: F.nullif(F.regexp_extract("key", PLACE, i), F.lit("")).cast("int")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    placed = readings.select(hour.alias("hour"), "kind", "reading", *(part(i).alias(c) for i, c in enumerate(LEVELS, 1)))
    of = lambda kind: F.when(F.col("kind") == kind, F.col("reading"))
    rooms = placed.groupBy("hour", *LEVELS).agg(
        F.sum(of("temperature")).alias("_temperature"),
        F.count(of("temperature")).alias("_temperatures"),
        F.sum(of("co2")).alias("_co2"),
        F.count(of("co2")).alias("_co2s"),
        F.count_if(of("co2") >= threshold).alias("_high"),
    )
    sets = [["hour", *LEVELS[:i]] for i in range(len(LEVELS) + 1)]
    sums = rooms.groupingSets(sets, "hour", *LEVELS).agg(
        F.grouping("building").alias("_site"),
        *(F.try_divide(F.sum(a), F.sum(b)).alias(c) for a, b, c in
          (("_temperature", "_temperatures", "temperature"), ("_co2", "_co2s", "co2"), ("_high", "_co2s", "high"))),
    )
    return sums.where("_site = 1 or building is not null").drop("_site")


def seasonal_outliers(readings: DataFrame, least: int = GROUP_READINGS, unusual: float = UNUSUAL) -> DataFrame:
    """Readings far from the median of their topic, key and hour of the day, over all days.

    ``readings`` may hold copies, which count once. Distance is measured by the group's median
    deviation, which single faults don't change. Medians are taken over distinct values
    and how often they occur.

    Readings are shuffled and sorted once, by group, and each meets its group's medians there.
    """
    group = ["topic", "key", "_hour"]
    hour = F.floor(F.pmod(F.unix_seconds("timestamp"), F.lit(86_400)) / 3600)
    timed = gathered_records(readings.withColumn("_hour", hour), group)
    whole = Window.partitionBy(*group)
    middle = timed.withColumns({"median": F.percentile("reading", 0.5).over(whole), "_all": F.count("*").over(whole)})
    off = F.abs(F.col("reading") - F.col("median"))
    spread = middle.where(F.col("_all") >= least).withColumn("_deviation", F.percentile(off, 0.5).over(whole)).where("_deviation > 0")
    scored = spread.withColumn("score", SCORE_SCALE * (F.col("reading") - F.col("median")) / F.col("_deviation"))
    return scored.where(F.abs("score") > unusual).drop("_hour", "_all", "_deviation")
