"""The blocklist: keyed resolution of store writes, expiry and block history.

The store keeps one row per address; a newer write replaces all statistics
of an older one and every write carries its own time to live. Writes are
ranked by ``(written_at, request_count, window_end, click_view_ratio,
categories_count, ttl_seconds)`` with nulls lowest, which makes the winner
independent of row order; exact repeats of a write cannot change a maximum,
so resolution needs no deduplication pass.

B(ip, t): the address is blocked at ``t`` when ``t < written_at + ttl`` of its
current write, the highest-ranked write with ``written_at <= t``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import (MICROS_PER_SECOND, ceil_div, micros, millis_between, plus_seconds,
                                         slot_start, utc_literal)
from botwatch.operators.windowed import is_click, is_view
from botwatch.session import materialize

RANK_FIELDS = ["written_at", "request_count", "window_end", "click_view_ratio", "categories_count", "ttl_seconds"]
WRITE_COLUMNS = ["ip", "request_count", "click_view_ratio", "categories_count", "written_at",
                 "ttl_seconds", "window_end", "detector", "batch_id"]
BLOCK_COLUMNS = ["ip", "request_count", "click_view_ratio", "categories_count", "window_end",
                 "written_at", "expires_at"]


def rank_key(extra: list[str] | None = None) -> Column:
    """Struct ordering writes; struct comparison ranks nulls lowest."""
    return F.struct(*[F.col(c) for c in RANK_FIELDS + (extra or [])])


def with_expiry(writes: DataFrame) -> DataFrame:
    """Add ``expires_at = written_at + ttl_seconds``."""
    return writes.withColumn("expires_at", plus_seconds(F.col("written_at"), F.col("ttl_seconds")))


def latest_writes(writes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The highest-ranked write per ``keys`` (default: per address)."""
    keys = keys or ["ip"]
    top = writes.groupBy(*keys).agg(F.max(rank_key()).alias("w"))
    return top.select(*keys, *[F.col(f"w.{c}").alias(c) for c in RANK_FIELDS])


def blocklist_upsert(writes: DataFrame) -> DataFrame:
    """One row per address holding its latest write, expiry ignored."""
    return with_expiry(latest_writes(writes)).select(*BLOCK_COLUMNS)


def blocklist_at(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Addresses blocked at ``as_of`` with the statistics of their current write.

    Only writes at or before ``as_of`` are read; the filter reaches the scan.
    An earlier write with a longer time to live does not keep an address blocked.
    """
    t = utc_literal(as_of)
    current = with_expiry(latest_writes(writes.filter(F.col("written_at") <= t)))
    return current.filter(t < F.col("expires_at")).select(*BLOCK_COLUMNS)


def blocklist_sample(writes: DataFrame, as_of: datetime, n: int = 10) -> DataFrame:
    """The first ``n`` blocked addresses at ``as_of`` in code-point order."""
    return (blocklist_at(writes, as_of).orderBy("ip").limit(n)
            .select("ip", "request_count", "click_view_ratio", "categories_count"))


def blocklist_diff(writes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Addresses whose blocked state differs between ``start`` and ``end``."""
    a = blocklist_at(writes, start).select("ip", F.lit(True).alias("was"))
    b = blocklist_at(writes, end).select("ip", F.lit(True).alias("now"))
    j = a.join(b, "ip", "full_outer")
    return (j.filter(F.col("was").isNull() | F.col("now").isNull())
             .select("ip", F.when(F.col("now"), F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def detection_log(writes: DataFrame) -> DataFrame:
    """One row per distinct write with its explicit expiry."""
    return with_expiry(writes.select(*WRITE_COLUMNS).distinct())


def block_intervals(writes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per address and write instant: the interval during which that instant's
    winning write keeps the address blocked, ``[written_at, min(expiry, next write))``.

    Writes are first reduced to one row per (address, written_at) with partial
    aggregation. Ordering then happens inside (address, ``bucket`` of time)
    groups; the next write after a bucket comes from a small per-(address,
    bucket) table, so no address's whole history is ordered in one task.
    """
    distinct = writes.select(*WRITE_COLUMNS).distinct()
    per_instant = distinct.groupBy("ip", "written_at").agg(
        F.max(rank_key()).alias("w"), F.count(F.lit(1)).alias("writes"))
    per_instant = per_instant.withColumns({
        "expires_at": plus_seconds(F.col("written_at"), F.col("w.ttl_seconds")),
        "bucket": F.date_trunc(bucket, "written_at")})
    firsts = per_instant.groupBy("ip", "bucket").agg(F.min("written_at").alias("first_in_bucket"))
    firsts = firsts.select("ip", "bucket", F.lead("first_in_bucket").over(
        Window.partitionBy("ip").orderBy("bucket")).alias("next_bucket_first"))
    within = Window.partitionBy("ip", "bucket").orderBy("written_at")
    iv = per_instant.join(firsts, ["ip", "bucket"]).withColumn(
        "next", F.coalesce(F.lead("written_at").over(within), F.col("next_bucket_first")))
    iv = iv.withColumn("end", F.when(F.col("next").isNull(), F.col("expires_at"))
                       .otherwise(F.least(F.col("expires_at"), F.col("next"))))
    return iv.withColumn("nonempty", F.col("end") > F.col("written_at")).drop("next", "next_bucket_first")


def block_episodes(writes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Maximal blocked periods ``[block_start, block_end)`` per address, with the
    number of distinct writes inside each.

    An interval starts a new episode unless the previous non-empty interval
    ends exactly at its start. Episode numbers are running sums of those
    starts: inside a bucket by a window, across buckets by a running sum over
    the small per-(address, bucket) table. The intervals are stored once,
    since three branches read them.
    """
    iv = materialize(block_intervals(writes, bucket).filter("nonempty"), "block_intervals")
    within = Window.partitionBy("ip", "bucket").orderBy("written_at")
    per_bucket = iv.groupBy("ip", "bucket").agg(
        F.max_by("end", "written_at").alias("last_end"), F.min("written_at").alias("first_start"))
    by_ip = Window.partitionBy("ip").orderBy("bucket")
    per_bucket = per_bucket.withColumn("prev_bucket_end", F.lag("last_end").over(by_ip))
    iv = iv.join(per_bucket.select("ip", "bucket", "prev_bucket_end"), ["ip", "bucket"])
    prev_end = F.coalesce(F.lag("end").over(within), F.col("prev_bucket_end"))
    iv = iv.withColumn("starts", F.coalesce(prev_end != F.col("written_at"), F.lit(True)).cast("long"))
    iv = iv.withColumn("local_id", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    starts = iv.groupBy("ip", "bucket").agg(F.sum("starts").alias("n_starts"))
    starts = starts.withColumn("offset_id", F.coalesce(F.sum("n_starts").over(
        by_ip.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    iv = iv.join(starts.select("ip", "bucket", "offset_id"), ["ip", "bucket"])
    iv = iv.withColumn("episode", F.col("offset_id") + F.col("local_id"))
    return iv.groupBy("ip", "episode").agg(
        F.min("written_at").alias("block_start"), F.max("end").alias("block_end"),
        F.sum("writes").alias("writes")).select("ip", "block_start", "block_end", "writes")


def blocked_count_timeline(episodes: DataFrame, spark, start: datetime, end: datetime,
                           step_seconds: int = 30) -> DataFrame:
    """Blocked addresses at every tick from ``start`` to ``end`` inclusive.

    Each episode adds +1 at its first covered tick and -1 after its last one;
    a running sum over the tick axis (one row per tick of the requested span)
    gives the count. Work on episodes is a distributed aggregation by tick.
    """
    step = step_seconds * MICROS_PER_SECOND
    t0 = int(start.timestamp() * MICROS_PER_SECOND) // step
    t1 = int(end.timestamp() * MICROS_PER_SECOND) // step
    first = F.greatest(ceil_div(micros(F.col("block_start")), step), F.lit(t0).cast("long"))
    after = ceil_div(micros(F.col("block_end")), step)
    deltas = episodes.filter(after > t0).select(F.explode(F.array(
        F.struct(first.alias("t"), F.lit(1).alias("d")),
        F.struct(after.alias("t"), F.lit(-1).alias("d")))).alias("x")).select("x.*")
    deltas = deltas.filter((F.col("t") <= t1)).groupBy("t").agg(F.sum("d").alias("d"))
    ticks = spark.range(t0, t1 + 1).withColumnRenamed("id", "t")
    axis = ticks.join(deltas, "t", "left").fillna(0, ["d"])
    running = F.sum("d").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    return axis.select(slot_start(F.col("t"), step_seconds).alias("tick"),
                       running.cast("long").alias("blocked_ips"))


def blocklist_churn(episodes: DataFrame) -> DataFrame:
    """Per hour: episodes starting and episodes ending in it."""
    starts = episodes.groupBy(F.date_trunc("hour", "block_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_blocks"))
    ends = episodes.groupBy(F.date_trunc("hour", "block_end").alias("hour")).agg(
        F.count(F.lit(1)).alias("releases"))
    return starts.join(ends, "hour", "full_outer").fillna(0, ["new_blocks", "releases"]).select(
        "hour", "new_blocks", "releases")


def repeat_offenders(episodes: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Addresses with at least ``min_episodes`` block episodes and their blocked time."""
    g = episodes.groupBy("ip").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(millis_between(F.col("block_end"), F.col("block_start"))).alias("blocked_ms"),
        F.min("block_start").alias("first_start"), F.max("block_end").alias("last_end"))
    return g.filter(F.col("episodes") >= min_episodes)


def traffic_while_blocked(events: DataFrame, episodes: DataFrame, slot_seconds: int = 30) -> DataFrame:
    """Events, clicks and views each address sent while it was blocked
    (``B(ip, arrival_time)``), addresses compared as exact text.

    A hot address can send a large share of all events, so events are never
    joined to episodes one by one on the address alone. Both sides are cut
    into arrival slots: events are counted per (address, slot) with partial
    aggregation and joined to the slots an episode covers entirely; only the
    events of slots where an episode starts or ends are checked one by one.
    """
    step = slot_seconds * MICROS_PER_SECOND
    s_us, e_us = micros(F.col("block_start")), micros(F.col("block_end"))
    full_from, full_to = ceil_div(s_us, step), F.call_function("div", e_us - F.pmod(e_us, F.lit(step)), F.lit(step))
    ep = episodes.select("ip", "block_start", "block_end", full_from.alias("ff"), full_to.alias("ft"))
    covered = ep.filter(F.col("ft") > F.col("ff")).select(
        "ip", F.explode(F.sequence(F.col("ff"), F.col("ft") - F.lit(1))).alias("slot"))
    edges = ep.select("ip", "block_start", "block_end", F.explode(F.array_distinct(F.array(
        F.call_function("div", s_us - F.pmod(s_us, F.lit(step)), F.lit(step)),
        F.call_function("div", e_us - F.pmod(e_us, F.lit(step)), F.lit(step))))).alias("slot"))
    edges = edges.join(covered, ["ip", "slot"], "left_anti")
    ev = events.select("ip", "arrival_time", "event_type",
                       F.call_function("div", micros(F.col("arrival_time")) -
                                       F.pmod(micros(F.col("arrival_time")), F.lit(step)), F.lit(step)).alias("slot"))
    counts = [F.count(F.lit(1)).alias("events"), F.count_if(is_click(F.col("event_type"))).alias("clicks"),
              F.count_if(is_view(F.col("event_type"))).alias("views")]
    per_slot = ev.groupBy("ip", "slot").agg(*counts)
    inside = per_slot.join(covered, ["ip", "slot"], "left_semi")
    edge_events = ev.join(edges, ["ip", "slot"]).filter(
        (F.col("arrival_time") >= F.col("block_start")) & (F.col("arrival_time") < F.col("block_end")))
    edge_counts = edge_events.groupBy("ip", "slot").agg(*counts)
    return inside.unionByName(edge_counts).groupBy("ip").agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views"))


def write_amplification(writes: DataFrame) -> DataFrame:
    """Per detector and hour: writes sent, distinct writes, repeats, addresses
    touched and the most distinct writes sharing one (address, batch)."""
    hour = F.date_trunc("hour", "written_at").alias("hour")
    distinct = writes.groupBy(*WRITE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_batch = distinct.groupBy("detector", hour, "ip", "batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("copies"))
    g = per_batch.groupBy("detector", "hour").agg(
        F.sum("copies").alias("writes"), F.sum("distinct_rows").alias("distinct_writes"),
        F.count_distinct("ip").alias("addresses"), F.max("distinct_rows").alias("max_per_ip_batch"))
    return g.select("detector", "hour", "writes", "distinct_writes",
                    (F.col("writes") - F.col("distinct_writes")).alias("repeated"),
                    "addresses", "max_per_ip_batch")


def write_latency(writes: DataFrame) -> DataFrame:
    """Per detector batch: distinct writes, and the delay from the end of the
    judged interval to the store's receipt (milliseconds, rounded down);
    writes without a window end (older writers) count but have no delay."""
    d = writes.select(*WRITE_COLUMNS).distinct()
    lag = millis_between(F.col("written_at"), F.col("window_end"))
    return d.groupBy("detector", "batch_id").agg(
        F.count(F.lit(1)).alias("writes"), F.min("written_at").alias("first_written_at"),
        F.min(lag).alias("min_delay_ms"), F.max(lag).alias("max_delay_ms"))
