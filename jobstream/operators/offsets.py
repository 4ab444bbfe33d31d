"""Consumer positions: where groups restart, how far behind they are, and
which commits moved backwards; plus replaying a time range of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.operators.ordered import ordered_scan
from jobstream.schemas import DEFAULT_TOPIC


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per topic partition: smallest offset, largest offset plus one."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(commits: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The latest commit of each (group, partition) on ``topic``: greatest
    ``committed_at``, ties to the greatest ``commit_id``."""
    last = F.max_by(F.struct("committed_offset", "committed_at"), F.struct("committed_at", "commit_id"))
    return (
        commits.filter(F.col("topic") == topic)
        .groupBy("group_id", "partition")
        .agg(last.alias("_c"))
        .select("group_id", "partition", "_c.committed_offset", "_c.committed_at")
    )


def resume_positions(commits: DataFrame, messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Start offset of every group with a commit on ``topic``, for every
    partition of the topic: its latest commit, else the partition's earliest
    offset.

    Groups and partitions are both few (they are aggregates), so the pairing
    is done by exploding the partition list, taken as a scalar subquery, per
    group rather than by joining two tables.
    """
    bounds = partition_bounds(messages)
    part_list = bounds.agg(F.collect_list(F.struct("partition", "first_offset")).alias("p")).scalar()
    latest = latest_commits(commits, topic)
    groups = commits.filter(F.col("topic") == topic).select("group_id").distinct()
    grid = groups.select("group_id", F.explode(part_list).alias("_p")).select(
        "group_id", "_p.partition", "_p.first_offset"
    )
    return grid.join(latest, ["group_id", "partition"], "left").select(
        "group_id",
        "partition",
        F.coalesce("committed_offset", "first_offset").alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("from_commit"),
        F.col("committed_at").alias("last_commit"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per group and partition: start, end and the number of messages at or
    after the start.

    The positions table has one row per (group, partition) and is broadcast
    against the message offsets; the count is then a partial aggregate.
    """
    pos = resume_positions(commits, messages, topic)
    ends = partition_bounds(messages).select("partition", "end_offset")
    offs = messages.select("partition", "offset")
    unread = (
        offs.join(F.broadcast(pos.select("group_id", "partition", "start_offset")), "partition")
        .filter(F.col("offset") >= F.col("start_offset"))
        .groupBy("group_id", "partition")
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        pos.join(ends, "partition", "left")
        .join(unread, ["group_id", "partition"], "left")
        .select(
            "group_id",
            "partition",
            "start_offset",
            "end_offset",
            F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"),
            "last_commit",
        )
    )


def offset_resets(commits: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Commits whose offset is below the one just before it in their
    (group, topic, partition), ordered by time then commit id."""
    kw = {"block_rows": block_rows} if block_rows else {}
    scanned = ordered_scan(
        commits, ["group_id", "topic", "partition"], ["committed_at", "commit_id"], lag_cols=["committed_offset"], **kw
    )
    back = scanned.filter(F.col("committed_offset") < F.col("_prev_committed_offset"))
    return back.select(
        "commit_id",
        "group_id",
        "topic",
        "partition",
        "committed_at",
        F.col("_prev_committed_offset").alias("previous_offset"),
        "committed_offset",
        (F.col("_prev_committed_offset") - F.col("committed_offset")).alias("reread"),
    )


def replay_time_range(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Messages between the per-partition offsets found by timestamp lookup.

    The start (end) position of a partition is its smallest offset stamped at
    or after ``start`` (``end``); everything in between is returned whatever
    its own timestamp, as a consumer seeking by time would read it.
    """
    ts_start, ts_end = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    bounds = messages.groupBy("partition").agg(
        F.min(F.when(F.col("timestamp") >= ts_start, F.col("offset"))).alias("_from"),
        F.min(F.when(F.col("timestamp") >= ts_end, F.col("offset"))).alias("_to"),
    ).filter(F.col("_from").isNotNull())
    return (
        messages.join(F.broadcast(bounds), "partition")
        .filter((F.col("offset") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("offset") < F.col("_to"))))
        .select("partition", "offset", "key", "value", "timestamp")
    )
