"""What clicks are worth: the view behind each one, and what advertisers owe for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import MICROS_PER_SECOND, ceil_div, floor_div, micros, slot_of
from botwatch.operators.windowed import is_click, is_view
from botwatch.plans.evidence import BOT, REPEATED
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

CHARGED, REFUSED = "charged", "refused"


def click_attribution(events: DataFrame, reach_seconds: int = 600, slot_seconds: int = 30) -> DataFrame:
    """Every click with the latest view of the same address and category that
    happened at most ``reach_seconds`` before it; nulls if there is none.

    Of views at the same time the first to arrive is taken. Events are put in order
    inside slots of event time only. The latest view of earlier slots comes from a
    table with one row for each slot, so a busy address is spread over many tasks.
    """
    t, group = micros(F.col("event_time")), ["ip", "category_id"]
    view = F.when(is_view(F.col("event_type")), F.struct(
        F.col("t"), -micros(F.col("arrival_time")), -F.col("partition"), -F.col("offset")))
    seen = (events.where(is_click(F.col("event_type")) | is_view(F.col("event_type")))
            .withColumns({"t": t, "slot": slot_of(F.col("event_time"), slot_seconds)})
            .select("partition", "offset", *group, "event_time", "event_type", "t", "slot", view.alias("view")))
    slots = seen.groupBy(*group, "slot").agg(F.max("view").alias("view"))
    before = Window.partitionBy(*group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slots.select(*group, "slot", F.last("view", ignorenulls=True).over(before).alias("earlier"))
    so_far = Window.partitionBy(*group, "slot").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicks = (seen.withColumn("view", F.max("view").over(so_far)).where(is_click(F.col("event_type")))
              .join(earlier, [*group, "slot"]).withColumn("view", F.coalesce("view", "earlier")))
    gap = F.col("t") - F.col("view")["t"]
    near = lambda value: F.when(gap <= reach_seconds * MICROS_PER_SECOND, value)
    return clicks.select("partition", "offset", *group, "event_time", near(-F.col("view")["col3"]).alias("view_partition"),
                         near(-F.col("view")["col4"]).alias("view_offset"), near(floor_div(gap, 1000)).alias("delay_ms"))


def with_blocked(events: DataFrame, episodes: DataFrame, slot_seconds: int = 30) -> DataFrame:
    """``events`` with ``is_blocked``: whether the address was blocked as the event arrived.

    Blocked periods are cut into slots of arrival time and meet events there, one
    row for each address and slot, so no event is repeated and no address is whole
    in one task.
    """
    step = slot_seconds * MICROS_PER_SECOND
    start, end = micros(F.col("block_start")), micros(F.col("block_end"))
    slots = episodes.select("ip", "block_start", "block_end", F.explode(
        F.sequence(floor_div(start, step), ceil_div(end, step) - 1)).alias("slot"))
    periods = slots.groupBy("ip", "slot").agg(F.collect_list(F.struct("block_start", "block_end")).alias("periods"))
    at = F.col("arrival_time")
    inside = F.exists("periods", lambda p: (p["block_start"] <= at) & (at < p["block_end"]))
    return (events.withColumn("slot", slot_of(at, slot_seconds)).join(periods, ["ip", "slot"], "left")
            .select(*events.columns, F.coalesce(inside, F.lit(False)).alias("is_blocked")))


def settled_clicks(traffic: DataFrame, episodes: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every click of ``traffic`` (events with their ``cause``) with its ``outcome``:
    refused as its address was blocked, credited as ``'repeated'`` or ``'bot'``, or charged."""
    clicks = with_blocked(traffic.where(is_click(F.col("event_type"))), episodes, settings.slide_seconds)
    credited = F.when(F.col("cause").isin(REPEATED, BOT), F.col("cause")).otherwise(CHARGED)
    return clicks.withColumn("outcome", F.when(F.col("is_blocked"), REFUSED).otherwise(credited)).drop("cause", "is_blocked")


def click_settlement(settled: DataFrame) -> DataFrame:
    """Per category: clicks, those refused and charged, credits by cause and what is due."""
    outcome = F.col("outcome")
    return settled.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(outcome == REFUSED).alias("refused"),
        F.count_if(outcome != REFUSED).alias("charged"), F.count_if(outcome == REPEATED).alias("credited_repeated"),
        F.count_if(outcome == BOT).alias("credited_bot"), F.count_if(outcome == CHARGED).alias("due"))
