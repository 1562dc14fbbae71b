"""Ordered scans that scale: running values over one long, ordered sequence.

A plain window ``partitionBy(scope).orderBy(...)`` puts a whole scope (a topic
partition, a hot sensor) into one task. These helpers split each scope into
buckets that follow the order (offset ranges, time slices), compute within
each bucket in parallel, reduce every bucket to one summary row, scan the
small summary table for the value carried in from earlier buckets, and join
that carry back on (scope, bucket). The join side is one row per bucket.

With offset buckets it holds one row per 2**16 records, a bound small enough
to broadcast, and AQE does so at run time. Time buckets carry no such bound
(a sparse scope has a bucket per record), so those carry tables are always
joined by shuffle (``small_carry=False``), never broadcast.

A bucket column must be non-decreasing along the order within a scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket: 2**16 records of one partition sort in one task.
OFFSET_BUCKET_BITS = 16
# Time per bucket: 2**25 microseconds (about half a minute) of one scope.
TIME_BUCKET_BITS = 25

BUCKET = "_bucket"


def offset_bucket(offset: str = "offset", bits: int = OFFSET_BUCKET_BITS) -> Column:
    """Bucket of consecutive offsets (exact for any non-negative BIGINT)."""
    return F.shiftright(F.col(offset), bits)


def time_bucket(ts: str = "timestamp", bits: int = TIME_BUCKET_BITS) -> Column:
    """Bucket of consecutive event-time microseconds."""
    return F.shiftright(F.unix_micros(F.col(ts)), bits)


def _frame(scope: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*scope, BUCKET).orderBy(*order)


def _carry_join(df: DataFrame, carry: DataFrame, scope: Sequence[str], small: bool) -> DataFrame:
    if not small:
        carry = carry.hint("merge")
    return df.join(carry, [*scope, BUCKET], "left")


def running_max(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
    dedupe_on: str | None = None,
    small_carry: bool = True,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over the scope's rows up to and including this one.

    Nulls in ``value`` are skipped. With ``dedupe_on`` (a column unique per
    record within a scope, such as ``offset``), copies of a record, which sort
    next to each other, are dropped in the same pass.
    """
    base = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = _frame(scope, order)
    df = base.withColumn(
        "_local", F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    if dedupe_on:
        prev = F.col("_prev")
        df = (
            df.withColumn("_prev", F.lag(dedupe_on).over(w))
            .where(prev.isNull() | (prev != F.col(dedupe_on)))
            .drop("_prev")
        )
    carry = (
        base.groupBy(*scope, BUCKET)
        .agg(F.max("_v").alias("_bmax"))
        .withColumn(
            "_carry",
            F.max("_bmax").over(
                Window.partitionBy(*scope).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_bmax")
    )
    return (
        _carry_join(df, carry, scope, small_carry)
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_local", "_carry", "_v", BUCKET)
    )


def previous_value(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    small_carry: bool = True,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the scope in ``order`` (null for the first).

    With a fixed-width ``value`` and a single order column the bucket summary
    is a hash aggregate; a string value or a composite order falls back to a
    sort-based one.
    """
    base = df.withColumn(BUCKET, bucket)
    df = base.withColumn("_local", F.lag(value).over(_frame(scope, order)))
    carry = (
        base.groupBy(*scope, BUCKET)
        .agg(F.max_by(value, order[0] if len(order) == 1 else F.struct(*order)).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*scope).orderBy(BUCKET)))
        .drop("_last")
    )
    return (
        _carry_join(df, carry, scope, small_carry)
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_local", "_carry", BUCKET)
    )


def running_sum_count(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    total: str,
    count: str,
    small_carry: bool = False,
) -> DataFrame:
    """Add the running sum and count of ``value`` over the scope in ``order``, current row included."""
    base = df.withColumn(BUCKET, bucket)
    upto = _frame(scope, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = base.withColumn("_lsum", F.sum(value).over(upto)).withColumn("_lcnt", F.count(value).over(upto))
    before = Window.partitionBy(*scope).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        base.groupBy(*scope, BUCKET)
        .agg(F.sum(value).alias("_bsum"), F.count(value).alias("_bcnt"))
        .withColumn("_csum", F.sum("_bsum").over(before))
        .withColumn("_ccnt", F.sum("_bcnt").over(before))
        .drop("_bsum", "_bcnt")
    )
    return (
        _carry_join(df, carry, scope, small_carry)
        .withColumn(
            total,
            F.when(F.col("_csum").isNull(), F.col("_lsum")).otherwise(F.col("_csum") + F.col("_lsum")),
        )
        .withColumn(count, F.col("_lcnt") + F.coalesce(F.col("_ccnt"), F.lit(0)))
        .drop("_lsum", "_lcnt", "_csum", "_ccnt", BUCKET)
    )
