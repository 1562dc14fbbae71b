"""Consumer positions: where a group resumes, and reading from there.

Commits come from the offsets log (one row per commit). The current position of
a group on a partition is its latest commit: largest ``commit_time``, ties to
the larger offset. A partition without a commit starts at its smallest landed
offset (``auto.offset.reset=earliest``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_ID = ["topic", "partition"]
COMMIT_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset bigint, leader_epoch int, commit_time timestamp"
)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest committed offset per group, topic and partition."""
    return commits.groupBy("group_id", *PARTITION_ID).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias(
            "committed_offset"
        )
    )


def landed_partitions(records: Iterable[DataFrame]) -> DataFrame:
    """Smallest landed offset of every topic partition found in the record tables."""
    parts = [r.groupBy(*PARTITION_ID).agg(F.min("offset").alias("first_offset")) for r in records]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*PARTITION_ID).agg(F.min("first_offset").alias("first_offset"))


def resume_positions(
    commits: DataFrame, records: Iterable[DataFrame], groups: Iterable[str] | None = None
) -> DataFrame:
    """Start offset of every group on every partition of the topics it commits to.

    Partitions are those seen in any commit or landed record of the group's
    topics. ``committed`` tells whether the position comes from a commit.
    """
    partitions = (
        commits.select(*PARTITION_ID)
        .distinct()
        .join(landed_partitions(records), PARTITION_ID, "full_outer")
    )
    if groups is not None:
        commits = commits.where(F.col("group_id").isin(list(groups)))
    group_topics = commits.select("group_id", "topic").distinct()
    latest = latest_commits(commits)
    return (
        group_topics.join(partitions, "topic")
        .join(latest, ["group_id", *PARTITION_ID], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            F.coalesce("committed_offset", "first_offset").alias("start_offset"),
            F.col("committed_offset").isNotNull().alias("committed"),
        )
    )


def read_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records of the positioned partitions at or after each start offset.

    ``positions`` holds one row per topic partition; it is small (one row per
    partition) and joins on the partition id, so the record side is never
    shuffled when it fits a broadcast, and AQE decides that at run time.
    """
    pos = positions.select(*PARTITION_ID, "start_offset")
    return (
        records.join(pos, PARTITION_ID)
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def next_commits(read: DataFrame, group: str) -> DataFrame:
    """Commit rows recording the position after a read: last offset read + 1."""
    return read.groupBy(*PARTITION_ID).agg(
        F.lit(group).alias("group_id"),
        (F.max("offset") + 1).alias("committed_offset"),
        F.lit(None).cast("int").alias("leader_epoch"),
        F.current_timestamp().alias("commit_time"),
    ).select("group_id", "topic", "partition", "committed_offset", "leader_epoch", "commit_time")


def group_positions(
    commits: DataFrame, records: Iterable[DataFrame], group: str, topics: Iterable[str] | None = None
) -> DataFrame:
    """Positions of one group, optionally narrowed to some topics."""
    pos = resume_positions(commits, records, [group])
    if topics is not None:
        pos = pos.where(F.col("topic").isin(list(topics)))
    return pos.drop("group_id")
