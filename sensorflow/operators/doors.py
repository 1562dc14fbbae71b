"""Door openings, and how the air of a room changes with them.

Devices match by key; events and readings without a key are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.alerts import KEY_TIME_SCOPE, THRESHOLD, changed, threshold_state, with_previous_state
from sensorflow.operators.ordered import previous_value, running_max, time_bucket
from sensorflow.operators.windows import duration_micros

TIME_ORDER = KEY_TIME_SCOPE[1]
DOOR_LABELS = ("closed", "open")
EVENT = ["partition", "offset"]
BEFORE = "5 minutes"
LIMIT = "30 minutes"


def door_changes(events: DataFrame) -> DataFrame:
    """Door events that change a door's state; the first one of a device does."""
    keyed = events.where(F.col("key").isNotNull())
    return with_previous_state(keyed, KEY_TIME_SCOPE, DOOR_LABELS).where(changed()).select("key", *TIME_ORDER, "state")


def openings(changes: DataFrame) -> DataFrame:
    """When each door opened, and when it next closed: partition, offset, key, opened, closed."""
    opened = changes.where("state = 'open'").select(*EVENT, "key", F.col("timestamp").alias("opened"))
    events = changes.withColumn("_event", F.struct(*EVENT))
    ends = previous_value(events, ["key"], TIME_ORDER, time_bucket("timestamp"), "_event", "_opening", small_carry=False)
    ends = ends.where("state = 'closed' and _opening is not null").select("_opening.*", F.col("timestamp").alias("closed"))
    return opened.join(ends, EVENT, "left")


def near(events: DataFrame, at: str, readings: DataFrame, before: str | None = None, after: str | None = None) -> DataFrame:
    """Pairs of events and readings of one key at most ``before`` and ``after`` apart, ends included.

    Both are laid out in bins of time as long as the whole span, so an event meets
    the readings of two bins at most, and a busy device is spread over its bins.
    """
    low, high = (duration_micros(d) if d else 0 for d in (before, after))
    bin_of = lambda us: F.floor(us / (low + high)).alias("_bin")
    us = F.unix_micros(F.col(at))
    placed = events.withColumn("_bin", F.explode(F.sequence(bin_of(us - low), bin_of(us + high))))
    found = placed.join(readings.withColumn("_bin", bin_of(F.unix_micros("timestamp"))), ["key", "_bin"])
    apart = F.unix_micros("timestamp") - us
    return found.where((apart >= -low) & (apart <= high)).drop("_bin")


def door_effects(events: DataFrame, readings: DataFrame, before: str = BEFORE) -> DataFrame:
    """Mean temperature and CO2 just before each opening and while the door stood open.

    ``events`` holds each door event once, ``readings`` each valid reading once with its
    ``kind`` (temperature or co2), key, timestamp and reading. A reading falls in one
    opening at most, that of the latest change of its door; it is found in one scan
    over both, however long the door stood open.
    """
    changes, keyed = door_changes(events), readings.where(F.col("key").isNotNull())
    doors = openings(changes)
    change = F.struct(*TIME_ORDER, "state")
    both = changes.select("key", "timestamp", change.alias("_change")).unionByName(
        keyed.select("key", "timestamp", "kind", "reading"), allowMissingColumns=True
    )
    order = ["timestamp", F.col("kind").isNotNull()]  # a change counts for readings at the same time
    during = running_max(both, ["key"], order, time_bucket("timestamp"), F.col("_change"), "_latest", small_carry=False)
    during = during.where("kind is not null and _latest.state = 'open'")
    during = during.select("_latest.partition", "_latest.offset", "kind", F.lit("open").alias("phase"), "reading")
    prior = near(doors.select(*EVENT, "key", "opened"), "opened", keyed.select("key", "timestamp", "kind", "reading"), before=before)
    prior = prior.where("timestamp < opened").select(*EVENT, "kind", F.lit("before").alias("phase"), "reading")
    mean = lambda kind, phase: F.avg(F.when((F.col("kind") == kind) & (F.col("phase") == phase), F.col("reading"))).alias(f"{kind}_{phase}")
    means = during.unionByName(prior).groupBy(*EVENT).agg(*(mean(k, p) for k in ("temperature", "co2") for p in ("before", "open")))
    return doors.join(means, EVENT, "left")


def airing_patterns(events: DataFrame, temperatures: DataFrame, co2: DataFrame, limit: str = LIMIT, threshold: int = THRESHOLD) -> DataFrame:
    """When the temperature fell after each opening, and when CO2 then dropped below the threshold.

    ``temperatures`` and ``co2`` hold each valid reading once, without NaN. ``cooled`` is the
    first temperature below the latest one up to the opening, ``cleared`` the first fall of
    CO2 below the threshold after that. Both are null if they come later than ``limit``.
    """
    doors = openings(door_changes(events)).drop("closed")
    warm = temperatures.select("key", "timestamp", F.col("partition").alias("p"), F.col("offset").alias("o"), "reading")
    last = F.max_by("reading", F.struct("timestamp", "p", "o")).alias("start")
    started = near(doors, "opened", warm, before=limit).groupBy(*EVENT, "key", "opened").agg(last)
    cooler = near(started, "opened", warm.drop("p", "o"), after=limit).where("timestamp > opened and reading < start")
    cooled = cooler.groupBy(*EVENT, "key", "opened").agg(F.min("timestamp").alias("cooled"))
    states = threshold_state(co2.where(F.col("key").isNotNull()), threshold)
    falls = with_previous_state(states, KEY_TIME_SCOPE).where("previous_state = 'yes' and state = 'no'").select("key", "timestamp")
    clearer = near(cooled, "opened", falls, after=limit).where("timestamp > cooled")
    cleared = clearer.groupBy(*EVENT).agg(F.min("timestamp").alias("cleared"))
    return doors.join(cooled.drop("key", "opened"), EVENT, "left").join(cleared, EVENT, "left")
