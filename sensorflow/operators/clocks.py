"""How far each sensor's clock is off, judged by the order in which records arrived."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.ordered import offset_bucket
from sensorflow.operators.windows import WINDOW_HOP, duration_micros
from sensorflow.sources.records import gathered_records

# Records before and after a record that tell the time at which it arrived.
NEIGHBOURS = 16
# Hours with readings that a drift is told from.
LEAST_HOURS = 6
SECOND = 1_000_000
HOUR = 3600 * SECOND


def _arrivals(neighbours: int):
    """Add to each record of a run the median time of its neighbours from other keys; leave out those without any."""

    def arrived(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("offset", ignore_index=True)
        around = lambda values, fill: np.lib.stride_tricks.sliding_window_view(np.pad(values, neighbours, constant_values=fill), 2 * neighbours + 1)
        keys = pd.factorize(run["key"])[0]  # -1: no key
        near = around(keys, -1)
        others = (near != keys[:, None]) & (near >= 0) & (keys >= 0)[:, None]
        times = np.sort(np.where(others, around(run["_at"].to_numpy(), 0), np.iinfo(np.int64).max), axis=1)
        found = others.sum(axis=1)
        run["_arrived"] = times[np.arange(len(run)), found // 2]
        return run.loc[found > 0, ["topic", "key", "_at", "_arrived"]]

    return arrived


def delivery_delay(records: DataFrame, neighbours: int = NEIGHBOURS, early: str = WINDOW_HOP) -> DataFrame:
    """Clock error, drift and usual delay of each key of each topic, in seconds.

    ``records`` have a key; copies count once. No record says when it arrived, but
    its neighbours in the partition do: the median timestamp of those from other keys
    is taken for its arrival. Delays only hold a timestamp back, so the readings that are
    furthest ahead of their arrival show the clock's error. The upper quartile of an hour
    is taken for it: a quarter may have wrong timestamps, and three quarters may be late.

    - ``clock_ahead``: the median of these hourly errors; negative for a slow clock.
    - ``drift``: by how much the error grows in a day, from the medians of the first and the
      second half of the key's hours; null for a key with readings in fewer than six hours.
    - ``delay``: how much later than the quick readings of an hour the usual one arrives.
    - ``early_readings``: readings more than ``early`` ahead, which close windows too soon.

    Results are as exact as the time that a record's neighbours span allows. A key that
    sends most of a partition's records sets the time for all others there.
    A record without neighbours from other keys is left out. Neighbours are looked for
    within runs of 65,536 offsets, so a long partition is spread over tasks.
    """
    run = ["topic", "partition", "_run"]
    timed = records.select("topic", "partition", "offset", "key", F.unix_micros("timestamp").alias("_at"), offset_bucket().alias("_run"))
    timed = gathered_records(timed, run).groupBy(*run).applyInPandas(_arrivals(neighbours), "topic string, key string, _at long, _arrived long")
    ahead = (F.col("_at") - F.col("_arrived")) / SECOND
    hours = (
        timed.select("topic", "key", F.floor(F.col("_arrived") / HOUR).alias("hour"), ahead.alias("ahead"))
        .groupBy("topic", "key", "hour")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("ahead", [0.5, 0.75]).alias("shares"),
            F.count_if(F.col("ahead") > duration_micros(early) / SECOND).alias("early"),
        )
    )
    half = F.ntile(2).over(Window.partitionBy("topic", "key").orderBy("hour"))
    hours = hours.withColumns({"usual": F.get("shares", 0), "error": F.get("shares", 1), "half": half})
    change = lambda c: F.percentile(F.when(F.col("half") == 2, F.col(c)), 0.5) - F.percentile(F.when(F.col("half") == 1, F.col(c)), 0.5)
    return hours.groupBy("topic", "key").agg(
        F.sum("n").alias("readings"),
        F.percentile("error", 0.5).alias("clock_ahead"),
        F.when(F.count("*") >= LEAST_HOURS, change("error") / change("hour") * 24).alias("drift"),
        F.percentile(F.col("error") - F.col("usual"), 0.5).alias("delay"),
        F.sum("early").alias("early_readings"),
    )
