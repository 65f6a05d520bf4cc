"""Trailing statistics per tick (the trailing profile).

A tick is an instant at a multiple of ``slide``. The events of tick ``tau``
arrived in ``[tau - arrival_window, tau)`` and are younger than ``lookback``
at ``tau``: ``tau - event_time < lookback``, strictly, so events dated after
``tau`` count. An arrival therefore belongs to a contiguous run of at most
``arrival_window / slide`` ticks, ending early when the event grows too old.

As for the windowed profile, events are rolled up per (address, first tick,
last tick, category) with partial aggregation, and the totals of all ticks follow
from where these rows begin and cease to count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.ratios import trailing_ratio
from botwatch.functions.timecols import MICROS_PER_SECOND, ceil_div, micros, slot_of, slot_start, utc_literal
from botwatch.operators.spans import each_window, span_totals
from botwatch.operators.windowed import is_click
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

TRAILING_STATS_COLUMNS = ["tick", "ip", "request_count", "categories_count", "click_count", "click_view_ratio"]


def _tick_index(moment: datetime, slide: int) -> int:
    us = int(moment.timestamp() * MICROS_PER_SECOND)
    return -((-us) // (slide * MICROS_PER_SECOND))


def tick_ranges(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Events with ``first_tick`` and ``last_tick``, the tick numbers that count them."""
    s = settings.slide_seconds
    a = slot_of(F.col("arrival_time"), s)
    fresh_until = ceil_div(micros(F.col("event_time")) + F.lit(settings.lookback_seconds * MICROS_PER_SECOND),
                           s * MICROS_PER_SECOND) - F.lit(1)
    return (events.withColumn("first_tick", a + F.lit(1))
                  .withColumn("last_tick", F.least(a + F.lit(settings.ticks_per_arrival), fresh_until)))


def arrival_window_stats(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                         ticks_from: datetime | None = None, ticks_to: datetime | None = None) -> DataFrame:
    """Per tick and address: requests, exact distinct categories, clicks and the
    trailing click ratio, for every tick, or for ticks in ``[ticks_from, ticks_to]``.

    A tick range also restricts the scan to the arrivals those ticks can see.
    """
    s = settings.slide_seconds
    ev = events
    lo = hi = None
    if ticks_from is not None:
        lo = _tick_index(ticks_from, s)
        ev = ev.filter(F.col("arrival_time") >= utc_literal(ticks_from) -
                       F.expr(f"INTERVAL {settings.arrival_window_seconds} SECONDS"))
    if ticks_to is not None:
        hi = _tick_index(ticks_to, s)
        ev = ev.filter(F.col("arrival_time") < utc_literal(ticks_to))
    ranged = tick_ranges(ev, settings)
    first, last = F.col("first_tick"), F.col("last_tick")
    if lo is not None:
        first = F.greatest(first, F.lit(lo).cast("long"))
    if hi is not None:
        last = F.least(last, F.lit(hi).cast("long"))
    ranged = ranged.withColumn("first_tick", first).withColumn("last_tick", last).filter(
        F.col("last_tick") >= F.col("first_tick"))
    per_run = ranged.groupBy("ip", "first_tick", "last_tick", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_click(F.col("event_type"))).alias("clicks"))
    spans = span_totals(per_run.withColumnsRenamed({"first_tick": "first", "last_tick": "last"}), ["n", "clicks"], settings.ticks_per_arrival)
    stats = each_window(spans, "t").withColumnsRenamed({"n": "request_count", "categories": "categories_count", "clicks": "click_count"})
    return stats.select(
        slot_start(F.col("t"), s).alias("tick"), "ip", "request_count", "categories_count", "click_count",
        trailing_ratio(F.col("request_count"), F.col("click_count")).alias("click_view_ratio"))


def events_of_tick(events: DataFrame, tick: datetime, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Events counted at one tick: arrived in the arrival window, younger than lookback."""
    t = utc_literal(tick)
    arrived = (F.col("arrival_time") >= t - F.expr(f"INTERVAL {settings.arrival_window_seconds} SECONDS")) & \
              (F.col("arrival_time") < t)
    age_us = micros(t) - micros(F.col("event_time"))
    return events.filter(arrived & (age_us < F.lit(settings.lookback_seconds * MICROS_PER_SECOND)))


def stats_by_ip(events: DataFrame, tick: datetime, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per address at one tick: requests, exact categories, clicks and click ratio."""
    per_cat = events_of_tick(events, tick, settings).groupBy("ip", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_click(F.col("event_type"))).alias("clicks"))
    stats = per_cat.groupBy("ip").agg(
        F.sum("n").alias("request_count"), F.count(F.lit(1)).alias("categories_count"),
        F.sum("clicks").alias("click_count"))
    return stats.withColumn("click_view_ratio", trailing_ratio(F.col("request_count"), F.col("click_count")))


def event_ticks(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each event with each tick that counts it: arrived in the tick's arrival
    window and younger than the lookback at the tick; one row per (event, tick)."""
    ranged = tick_ranges(events.select("partition", "offset", "ip", "arrival_time", "event_time"), settings)
    ranged = ranged.filter(F.col("last_tick") >= F.col("first_tick"))
    ticks = ranged.withColumn("t", F.explode(F.sequence(F.col("first_tick"), F.col("last_tick"))))
    return ticks.select("partition", "offset", "ip", "arrival_time", "event_time",
                        slot_start(F.col("t"), settings.slide_seconds).alias("tick"))
