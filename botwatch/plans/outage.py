"""What an outage of the trailing detector lets through."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import slot_of, utc_literal
from botwatch.operators.rules import trailing_bot_rule
from botwatch.operators.trailing import arrival_window_stats
from botwatch.operators.windowed import is_click
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def outage_exposure(events: DataFrame, resumed: DataFrame, stop: datetime, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per address: events that arrived while only a detector without the outage would have blocked it.

    ``resumed`` has the flags (tick, ip) of the restarted detector; up to ``stop`` both
    detectors flag the same. Ticks lie on slot borders and a block lasts a whole number
    of slots, so no slot is blocked in part. Events are counted for each address and
    slot before they meet the blocks, so a busy address never reaches one task whole.
    """
    slots, rest = divmod(settings.block_ttl_seconds, settings.slide_seconds)
    if rest:
        raise ValueError("block_ttl_seconds must be a multiple of slide_seconds")
    still_blocking = stop - timedelta(seconds=settings.block_ttl_seconds)
    steady = trailing_bot_rule(arrival_window_stats(events, settings, ticks_from=still_blocking), settings)
    flags = steady.select("ip", "tick", F.lit(True).alias("steady"), (F.col("tick") <= utc_literal(stop)).alias("stopped")).unionByName(
        resumed.select("ip", "tick", F.lit(False).alias("steady"), F.lit(True).alias("stopped")))
    first = slot_of(F.col("tick"), settings.slide_seconds)
    exposed = (flags.withColumn("slot", F.explode(F.sequence(first, first + F.lit(slots - 1))))
               .groupBy("ip", "slot").agg(F.bool_or("steady").alias("steady"), F.bool_or("stopped").alias("stopped"))
               .where("steady AND NOT stopped"))
    traffic = (events.where(F.col("arrival_time") >= utc_literal(stop))
               .groupBy("ip", slot_of(F.col("arrival_time"), settings.slide_seconds).alias("slot"))
               .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_click(F.col("event_type"))).alias("clicks"),
                    F.min("arrival_time").alias("first_arrival"), F.max("arrival_time").alias("last_arrival")))
    return traffic.join(exposed, ["ip", "slot"], "left_semi").groupBy("ip").agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
