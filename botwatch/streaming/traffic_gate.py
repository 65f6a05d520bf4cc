"""The blocklist enforced on live traffic: each event passes unless its address is blocked.

Events and store writes are read as two streams. An event is decided at once with the
writes known so far. If a write is read after events that arrived later than it, those
that it would have decided otherwise get a correction. So the result depends only on
the times of events and writes, not on which stream is ahead, and quiet writes never
hold traffic up.

State is kept for each span of ``longest_ttl`` seconds and group of addresses. An
address is dealt over ``ADDRESS_PARTS`` groups, as one may send a large share of all
traffic; its writes go to each of them, and also to the next span, where they can still
block. A span leaves the state once both streams have been read past its end.
"""

from __future__ import annotations

import struct
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from botwatch.functions.timecols import MICROS_PER_SECOND, floor_div, micros
from botwatch.operators.decode import VALID_EVENT_COLUMNS, valid_events
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from botwatch.streaming.triggers import apply_trigger

ADDRESS_PARTS = 8
DECISIONS = ("partition int, offset long, arrived long, ip string, happened long, category_id int, event_type string, "
             "blocked boolean, version long, route string")
Decision = Row(*[column.split()[0] for column in DECISIONS.split(", ")])
EVENT_KEY = ["partition", "offset", "arrived", "ip"]
#: What a row holds of an event or of a write; the other part is null.
EVENT_FIELDS = ["partition", "offset", "happened", "category_id", "event_type"]
WRITE_FIELDS = ["request_count", "judged_until", "click_view_ratio", "categories_count", "ttl_seconds"]
#: Where decisions are stored: events by their first decision, and later changes of it.
PASSED, BLOCKED, CORRECTED = "passed", "blocked", "corrected"
#: Sorts below every value of a write.
NOTHING = -2 ** 63


def sortable(ratio: float | None) -> int:
    """A whole number that sorts as Spark sorts the FLOAT: null first, NaN last."""
    if ratio is None:
        return NOTHING
    if ratio != ratio:
        return 2 ** 31
    bits, = struct.unpack("<i", struct.pack("<f", ratio + 0.0))
    return bits if bits >= 0 else -(bits & 0x7FFFFFFF)


def _rows(packed: bytes, width: int) -> Iterator[tuple]:
    return zip(*[iter(array("q", bytes(packed)))] * width)


@dataclass
class TrafficGate(StatefulProcessor):
    """Decides the events of one group of addresses and span."""

    span_seconds: int

    def init(self, handle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "version long, ips array<string>, writes binary, events binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.seen.get()
        version, ips, writes, events = stored or (0, [], b"", b"")
        version += 1
        current: dict[str, dict[int, tuple]] = defaultdict(dict)  # the highest-ranked write of each instant
        decided = defaultdict(list)
        for ip, at, *rank in _rows(writes, 7):
            current[ips[ip]][at] = tuple(rank)
        for ip, *event in _rows(events, 5):
            decided[ips[ip]].append(event)
        arrived, written = [], set()
        for _, _, _, ip, at, partition, offset, happened, category, kind, requests, judged_until, ratio, categories, ttl in rows:
            if partition is not None:
                arrived.append((ip, at, partition, offset, happened, category, kind))
                continue
            rank = tuple(NOTHING if x is None else x for x in (requests, judged_until, sortable(ratio), categories, ttl))
            if at not in current[ip] or rank > current[ip][at]:
                current[ip][at] = rank
                written.add(ip)
        instants = {ip: sorted(of_ip) for ip, of_ip in current.items()}

        def is_blocked(ip: str, at: int) -> bool:
            k = bisect_right(instants.get(ip, ()), at) - 1
            if k < 0:
                return False
            since = instants[ip][k]
            ttl = current[ip][since][-1]
            return ttl != NOTHING and at < since + ttl * MICROS_PER_SECOND

        for ip in written:
            for event in decided.get(ip, ()):
                partition, offset, at, before = event
                now = is_blocked(ip, at)
                if now != bool(before):
                    event[3] = int(now)
                    yield Decision(partition, offset, at, ip, None, None, None, now, version, CORRECTED)
        for ip, at, partition, offset, happened, category, kind in arrived:
            now = is_blocked(ip, at)
            decided[ip].append([partition, offset, at, int(now)])
            yield Decision(partition, offset, at, ip, happened, category, kind, now, version, BLOCKED if now else PASSED)
        if stored is None:
            self.handle.registerTimer((key[1] + 1) * self.span_seconds * 1000)
        ips = list(current.keys() | decided.keys())
        self.seen.update((version, ips,
                          array("q", [x for k, ip in enumerate(ips) for at, rank in current.get(ip, {}).items() for x in (k, at, *rank)]).tobytes(),
                          array("q", [x for k, ip in enumerate(ips) for event in decided.get(ip, ()) for x in (k, *event)]).tobytes()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.seen.clear()
        return iter([])

    def close(self) -> None:
        pass


def start_traffic_gate(messages: DataFrame, writes: DataFrame, folder: str, checkpoint: str, settings: DetectorSettings = DEFAULT_SETTINGS,
                       longest_ttl: int = 3600, reading_gap: int = 3600, bounded: bool = False) -> StreamingQuery:
    """Decide every valid event of ``messages`` and append it to ``folder``, passed and blocked ones apart.

    A write that lasts longer than ``longest_ttl`` seconds stops the stream with an error.
    Either stream, or a partition of it, may be read up to ``reading_gap`` seconds ahead of the others.
    """
    too_long = F.raise_error(F.format_string("the write for %s lasts %d seconds, more than longest_ttl", "ip", "ttl_seconds"))
    span = floor_div(F.col("at"), longest_ttl * MICROS_PER_SECOND)
    group = F.pmod(F.xxhash64("ip", "part"), F.lit(settings.address_groups))
    sent = valid_events(messages).select(
        "ip", F.col("arrival_time").alias("clock"), micros(F.col("arrival_time")).alias("at"),
        "partition", "offset", micros(F.col("event_time")).alias("happened"), "category_id", "event_type",
        F.pmod("offset", F.lit(ADDRESS_PARTS)).cast("int").alias("part")).withColumns({"group": group, "span": span})
    ttl = F.when(F.col("ttl_seconds") > longest_ttl, too_long.cast("int")).otherwise(F.col("ttl_seconds"))
    received = writes.where("written_at IS NOT NULL AND ip IS NOT NULL").select(
        "ip", F.col("written_at").alias("clock"), micros(F.col("written_at")).alias("at"),
        "request_count", micros(F.col("window_end")).alias("judged_until"), "click_view_ratio", "categories_count", ttl.alias("ttl_seconds"))
    groups = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(ADDRESS_PARTS - 1)),
                                          lambda part: F.pmod(F.xxhash64("ip", part), F.lit(settings.address_groups))))
    copied = received.withColumn("group", F.explode(groups)).withColumn("span", F.explode(F.array(span, span + 1)))
    both = (sent.unionByName(copied, allowMissingColumns=True).select("group", "span", "clock", "ip", "at", *EVENT_FIELDS, *WRITE_FIELDS)
            .withWatermark("clock", f"{reading_gap} seconds"))
    decisions = both.groupBy("group", "span").transformWithState(TrafficGate(longest_ttl), DECISIONS, "append", "EventTime")
    writer = decisions.writeStream.format("parquet").partitionBy("route").option("path", folder).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, "windowed", bounded, settings).start()


def decided_traffic(spark: SparkSession, folder: str, blocked: bool = False) -> DataFrame:
    """Events that passed, or with ``blocked`` those set aside, corrections applied."""
    rows = spark.read.schema(DECISIONS).parquet(folder)
    corrections = rows.where(F.col("route") == CORRECTED).groupBy(*EVENT_KEY).agg(F.max_by("blocked", "version").alias("corrected"))
    events = rows.where(F.col("route").isin(PASSED, BLOCKED)).join(corrections, EVENT_KEY, "left")
    return events.where(F.coalesce("corrected", "blocked") == blocked).select(
        "*", F.timestamp_micros("arrived").alias("arrival_time"), F.timestamp_micros("happened").alias("event_time")).select(*VALID_EVENT_COLUMNS)
