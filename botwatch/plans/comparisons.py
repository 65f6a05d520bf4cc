"""How the live windowed detector compares with the full history and with a fresh start."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import millis_between, utc_literal
from botwatch.operators.rules import windowed_flag
from botwatch.operators.windowed import stats_by_window_ip
from botwatch.plans.windowed_replay import replay_windowed
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

MISSED, OVERTURNED = "missed", "overturned"


def detection_audit(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Windows and addresses that only the full history flags (``'missed'``) or
    only the stream emitted (``'overturned'``), with the history's totals.

    Requests and categories only grow, so a group that the stream emitted and
    the history does not flag broke the ratio, and has more clicks than the
    ratio allows. Groups that are neither flagged nor have such clicks leave
    before the join.
    """
    emitted = replay_windowed(events, settings).emissions("exact").select("window_start", "ip").distinct().withColumn("live", F.lit(True))
    stats = stats_by_window_ip(events, settings).withColumn("flagged", windowed_flag(settings))
    both = stats.where(F.col("flagged") | (F.col("click_count") > settings.max_ratio)).join(emitted, ["window_start", "ip"], "left")
    found = F.when(F.col("flagged") & F.col("live").isNull(), MISSED).when(~F.col("flagged") & F.col("live"), OVERTURNED)
    return both.withColumn("finding", found).where("finding is not null").select(
        "window_start", "window_end", "ip", "finding", "request_count", "categories_count", "click_count", "view_count")


def cold_start_delay(continuous: DataFrame, fresh: DataFrame, start: datetime) -> DataFrame:
    """Per address: its first detection after ``start`` by a detector that never
    stopped and by one started then, and the delay in milliseconds.

    Both inputs hold (ip, written_at). A side that never detects an address is
    null, and so is the delay.
    """
    def first(detections: DataFrame, name: str) -> DataFrame:
        return detections.where(F.col("written_at") > utc_literal(start)).groupBy("ip").agg(F.min("written_at").alias(name))

    both = first(continuous, "continuous_first").join(first(fresh, "fresh_first"), "ip", "full")
    return both.withColumn("delay_ms", millis_between(F.col("fresh_first"), F.col("continuous_first")))
