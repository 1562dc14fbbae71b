"""The update log of a windowed average: one revision per counted reading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.windows import MIN_COUNT, WINDOW_HOP, WINDOW_KEY, WINDOW_SIZE, duration_micros, gather_stretches, stretch_bounds

UPDATE_ORDER = ["timestamp", "partition", "offset"]
REVISION_SCHEMA = "key string, start bigint, partition int, offset bigint, n bigint, average double, is_last boolean"


def _revised(size: int, hop: int, min_count: int):
    """Running averages of all windows over sorted readings, one batch at a time."""
    window, stretch = ["group", "start"], ["key", "_stretch"]

    def revisions(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs[pairs["n"] >= min_count]
        return pairs.assign(average=pairs["total"] / pairs["n"])[["key", "start", "partition", "offset", "n", "average", "is_last"]]

    def revise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The latest revision of each window that the next batch may go on with, and the stretch it belongs to.
        held, at_end = None, None
        for batch in batches:
            if batch.empty:
                continue
            codes = batch.groupby(stretch, sort=False, dropna=False).ngroup().to_numpy()
            goes_on = at_end is not None and batch[stretch].iloc[:1].reset_index(drop=True).equals(at_end)
            group = codes if goes_on else codes + 1
            start = (batch["at"] - batch["at"] % hop).to_numpy()[:, None] - hop * np.arange(-(-size // hop))
            counts = (start + size > batch["clock"].to_numpy()[:, None]) & (start >= batch["first"].to_numpy()[:, None])
            row, back = np.nonzero(counts & (start < batch["end"].to_numpy()[:, None]))
            pairs = batch[["key", "partition", "offset", "reading"]].iloc[row].rename(columns={"reading": "total"})
            pairs = pairs.assign(group=group[row], start=start[row, back], n=1)
            pairs = pd.concat([held, pairs], ignore_index=True) if held is not None else pairs.reset_index(drop=True)
            # Windows that stay below the least count end here, unless the next batch may go on with them.
            so_far = pairs.groupby(window, sort=False)["n"].transform("sum")
            pairs = pairs[(so_far >= min_count) | (pairs["group"] == group[-1])].sort_values(window, kind="stable")
            firsts = np.flatnonzero(~pairs.duplicated(window))[1:]
            total = np.concatenate([np.cumsum(part) for part in np.split(pairs["total"].to_numpy(), firsts)])
            n = pairs.groupby(window, sort=False)["n"].cumsum()
            pairs = pairs.assign(n=n, total=total, is_last=~pairs.duplicated(window, keep="last"))
            still_open = pairs["is_last"] & (pairs["group"] == group[-1])
            yield revisions(pairs[~still_open])
            held, at_end = pairs[still_open].assign(group=0), batch[stretch].iloc[-1:].reset_index(drop=True)
        if held is not None:
            yield revisions(held)

    return revise


def average_revisions(counted: DataFrame, min_count: int = MIN_COUNT, size: str = WINDOW_SIZE, hop: str = WINDOW_HOP) -> DataFrame:
    """Every revision of every qualified window's average; ``is_last`` marks the final one.

    ``counted`` holds the (reading, window) pairs that count, with the readings' ``stream_time``.
    Per key and window, readings are taken by (timestamp, partition, offset); the n-th
    reading gives the average of the first n, for each n from ``min_count``
    to the window's final count.

    A reading that counts at all counts in its latest window, and in those before it that end
    after its stream time. So each reading is shuffled and sorted once, not once for every
    window, and a task reads a key's stretch of time in batches, holding one sum for each open window.
    """
    size_us, hop_us = duration_micros(size), duration_micros(hop)
    latest = F.unix_micros("timestamp") - F.unix_micros("window_start") < hop_us
    readings = gather_stretches(counted.where(latest).select("key", *UPDATE_ORDER, "reading", "stream_time"), size)
    first, end = stretch_bounds(size)
    ordered = readings.sortWithinPartitions("key", "_stretch", *UPDATE_ORDER).select(
        "key",
        "_stretch",
        F.unix_micros("timestamp").alias("at"),
        F.unix_micros("stream_time").alias("clock"),
        first.alias("first"),
        end.alias("end"),
        "partition",
        "offset",
        "reading",
    )
    found = ordered.mapInPandas(_revised(size_us, hop_us, min_count), REVISION_SCHEMA)
    start = F.col("start")
    return found.select(
        "key",
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + size_us).alias("window_end"),
        "partition",
        "offset",
        "n",
        "is_last",
        F.coalesce("average", F.lit(float("nan"))).alias("average"),  # pandas hands over NaN as null
    )


def average_updates(counted: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The log of revisions: key, window bounds, n, the reading that led to it, and the average."""
    return average_revisions(counted, min_count).select(*WINDOW_KEY, "n", "partition", "offset", "average")
