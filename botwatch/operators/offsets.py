"""Consumer offsets: positions in effect, lag, replay ranges and regressions.

The position of a (group, partition) at ``t`` is the offset of the latest
commit received at or before ``t`` (ties: the larger offset). Commits are
asynchronous, so a later commit can carry a smaller offset. Per-partition
position tables have one row per (group, partition): their size is bounded by
the topic's partition count times the number of groups, so they are joined to
messages by broadcast and the message side never shuffles on a hot partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import millis_between, utc_literal


def positions_at(commits: DataFrame, at: datetime, group_id: str | None = None) -> DataFrame:
    """``group_id, partition, committed_offset, committed_at`` in effect at ``at``."""
    c = commits.filter(F.col("committed_at") <= utc_literal(at))
    if group_id is not None:
        c = c.filter(F.col("group_id") == group_id)
    top = c.groupBy("group_id", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c"))
    return top.select("group_id", "partition", F.col("c.committed_offset").alias("committed_offset"),
                      F.col("c.committed_at").alias("committed_at"))


def consumer_lag(messages: DataFrame, commits: DataFrame, at: datetime) -> DataFrame:
    """Per (group, partition): position, log end at ``at``, lag in messages and the
    oldest unread arrival."""
    t = utc_literal(at)
    pos = positions_at(commits, at)
    seen = messages.filter(F.col("timestamp") <= t).select("partition", "offset", "timestamp")
    ends = seen.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    unread = (seen.join(F.broadcast(pos.select("group_id", "partition", "committed_offset")), "partition")
              .filter(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "partition").agg(F.min("timestamp").alias("oldest_unread")))
    out = (pos.join(ends, "partition", "left")
              .join(unread, ["group_id", "partition"], "left"))
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0).cast("long"))
    return out.select("group_id", "partition", "committed_offset", "end_offset",
                      lag.alias("lag_messages"), "oldest_unread")


def replay_after_restart(messages: DataFrame, commits: DataFrame, restart_at: datetime,
                         group_id: str = "spark_consumer") -> DataFrame:
    """Messages the group re-reads when restarted at ``restart_at``: everything
    that had arrived, from the position in effect of each partition (from the
    start of a partition without a commit)."""
    t = utc_literal(restart_at)
    pos = positions_at(commits, restart_at, group_id).select("partition", "committed_offset")
    arrived = messages.filter(F.col("timestamp") < t).select("partition", "offset", "timestamp")
    j = arrived.join(F.broadcast(pos), "partition", "left")
    return (j.filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
             .select("partition", "offset", "timestamp"))


def commit_regressions(commits: DataFrame, bucket: str = "hour") -> DataFrame:
    """Commits that moved a group's position backwards, with the largest earlier offset.

    A commit history grows with time, so it is never ordered as one window.
    Commits are bucketed by ``bucket`` of their time: the largest offset of
    all earlier buckets comes from a running maximum over the small
    per-bucket table, and only the commits of one bucket are ordered together.
    """
    keys = ["group_id", "partition"]
    c = commits.select(*keys, "committed_at", "committed_offset").distinct()
    c = c.withColumn("bucket", F.date_trunc(bucket, "committed_at"))
    per_bucket = c.groupBy(*keys, "bucket").agg(F.max("committed_offset").alias("bucket_max"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "bucket", F.max("bucket_max").over(before).alias("earlier_buckets_max"))
    within = (Window.partitionBy(*keys, "bucket").orderBy("committed_at", "committed_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("within_max", F.max("committed_offset").over(within))
    c = c.join(per_bucket, [*keys, "bucket"])
    c = c.withColumn("previous_max", F.greatest("earlier_buckets_max", "within_max"))
    return (c.filter(F.col("committed_offset") < F.col("previous_max"))
             .select(*keys, "committed_at", "committed_offset", "previous_max"))


def commit_delay(messages: DataFrame, commits: DataFrame, group_id: str = "spark_consumer") -> DataFrame:
    """Per partition and commit hour: how long after its arrival the group
    committed the last message a commit covers (the one before the committed
    offset). The detector commits only input older than its lookback plus a
    margin, so the minimum shows whether a restart re-reads enough.

    Commits join messages on (partition, offset), a unique key, so no key is hot.
    """
    c = (commits.filter(F.col("group_id") == group_id)
         .select("partition", "committed_at", (F.col("committed_offset") - 1).alias("offset")).distinct())
    m = messages.select("partition", "offset", F.col("timestamp").alias("arrival"))
    j = c.join(m, ["partition", "offset"])
    delay = millis_between(F.col("committed_at"), F.col("arrival"))
    return j.groupBy("partition", F.date_trunc("hour", "committed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("commits"), F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"))
