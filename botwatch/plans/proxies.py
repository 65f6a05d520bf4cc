"""Blocked addresses that many people share.

A bot works in bursts, so it is silent most of the day. Behind a proxy, someone is
always there: the address is active whenever the site is, and clicks about as often
as people do. Blocking it shuts them all out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.blocklist import traffic_while_blocked
from botwatch.operators.windowed import is_click
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def shared_proxy_exemptions(events: DataFrame, episodes: DataFrame, min_presence: float = 0.6, max_click_factor: float = 2.0,
                            settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row for each address that was ever blocked and sent events.

    ``presence`` is the share of all traffic that arrived in hours in which the address
    was active, so quiet hours hardly count. An address is ``exempt`` if its presence is
    at least ``min_presence`` and its share of clicks at most ``max_click_factor`` times
    that of all traffic. ``refused`` counts the events that its blocks have cost so far.
    """
    hourly = events.groupBy("ip", F.date_trunc("hour", "arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_click(F.col("event_type"))).alias("clicks"))
    by_hour = hourly.groupBy("hour").agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"))
    overall = by_hour.agg(F.sum("n").alias("all_events"), (F.sum("clicks") / F.sum("n")).alias("usual_click_share"))
    weights = by_hour.crossJoin(overall).select("hour", (F.col("n") / F.col("all_events")).alias("weight"), "usual_click_share")
    blocked = hourly.join(episodes.select("ip").distinct(), "ip", "left_semi").join(weights, "hour")
    profile = blocked.groupBy("ip").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_hours"), F.round(F.sum("weight"), 6).alias("presence"),
        (F.sum("clicks") / F.sum("n")).alias("click_share"), F.first("usual_click_share").alias("usual_click_share"))
    refused = traffic_while_blocked(events, episodes, settings.slide_seconds).select("ip", F.col("events").alias("refused"))
    like_people = F.col("click_share") <= F.lit(max_click_factor) * F.col("usual_click_share")
    return profile.join(refused, "ip", "left").select(
        "ip", "events", F.coalesce("refused", F.lit(0)).alias("refused"), "active_hours", "presence", "click_share", "usual_click_share",
        ((F.col("presence") >= min_presence) & like_people).alias("exempt"))
