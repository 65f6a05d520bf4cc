"""Analyses across the two detector profiles and their thresholds.

Trailing rows are ``arrival_window_stats`` (per tick and address); windowed
rows are ``stats_by_window_ip`` with exact categories (per window and address).
A tick is compared with the window ending at it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.ratios import capped_int, windowed_ratio
from botwatch.functions.timecols import millis_between, plus_seconds, utc_literal
from botwatch.operators.rules import trailing_flag, windowed_flag, windowed_ratio_breaks
from botwatch.operators.windowed import is_click
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

SWEEP_REQUESTS = (10, 20, 50, 100)
SWEEP_CATEGORIES = (3, 5, 10)
SWEEP_RATIOS = (2, 5, 10)


def _reasons(df: DataFrame, s: DetectorSettings, ratio_breaks) -> DataFrame:
    return df.select("*", (F.col("request_count") > s.max_requests).alias("r_req"),
                     (F.col("categories_count") > s.max_categories).alias("r_cat"),
                     ratio_breaks.alias("r_ratio"))


def trailing_reasons(trailing: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flagged trailing rows with one boolean per broken threshold."""
    return _reasons(trailing.filter(trailing_flag(s)), s, F.col("click_view_ratio") > s.max_ratio)


def windowed_reasons(windowed: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flagged windowed rows with one boolean per broken threshold."""
    return _reasons(windowed.filter(windowed_flag(s)), s, windowed_ratio_breaks(s.max_ratio))


def _breakdown(flagged: DataFrame, profile: str, time_col: str) -> DataFrame:
    n_rules = F.col("r_req").cast("int") + F.col("r_cat").cast("int") + F.col("r_ratio").cast("int")
    return flagged.groupBy(F.date_trunc("hour", time_col).alias("hour")).agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if("r_req").alias("by_requests"),
        F.count_if("r_cat").alias("by_categories"), F.count_if("r_ratio").alias("by_ratio"),
        F.count_if(n_rules == 1).alias("single_rule")).select(F.lit(profile).alias("profile"), "*")


def flag_reason_breakdown(trailing: DataFrame, windowed: DataFrame,
                          s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flagged rows per profile and hour, by broken threshold."""
    return _breakdown(trailing_reasons(trailing, s), "trailing", "tick").unionByName(
        _breakdown(windowed_reasons(windowed, s), "windowed", "window_end"))


def profile_disagreement(trailing: DataFrame, windowed: DataFrame,
                         s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(tick, address) pairs flagged by exactly one profile. Only flagged rows
    take part in the join; a missing statistics row counts as not flagged."""
    t = trailing.filter(trailing_flag(s)).select("tick", "ip", F.lit(True).alias("trailing_flagged"))
    w = windowed.filter(windowed_flag(s)).select(F.col("window_end").alias("tick"), "ip",
                                                 F.lit(True).alias("windowed_flagged"))
    j = t.join(w, ["tick", "ip"], "full_outer")
    return (j.filter(F.col("trailing_flagged").isNull() | F.col("windowed_flagged").isNull())
             .select("tick", "ip", F.coalesce("trailing_flagged", F.lit(False)).alias("trailing_flagged"),
                     F.coalesce("windowed_flagged", F.lit(False)).alias("windowed_flagged")))


def _blocked_at(writes: DataFrame, profile: str, as_of: datetime, s: DetectorSettings) -> DataFrame:
    t = utc_literal(as_of)
    # Only writes in (as_of - ttl, as_of] can block at as_of, and when one
    # exists the newest write is among them.
    recent = writes.filter((F.col("written_at") <= t) &
                           (F.col("written_at") > t - F.expr(f"INTERVAL {s.block_ttl_seconds} SECONDS")))
    top = recent.groupBy("ip").agg(F.max(F.struct("written_at", "request_count", "categories_count",
                                                  "click_view_ratio")).alias("w"))
    return top.select(F.lit(profile).alias("profile"), "ip",
                      capped_int(F.col("w.request_count")).alias("request_count"),
                      F.col("w.click_view_ratio").cast("float").alias("click_view_ratio"),
                      capped_int(F.col("w.categories_count")).alias("categories_count"),
                      F.col("w.written_at").alias("window_end"),
                      plus_seconds(F.col("w.written_at"), s.block_ttl_seconds).alias("expires_at"))


def blocked_at_from_events(trailing: DataFrame, windowed: DataFrame, as_of: datetime,
                           s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The blocklist each profile would hold at ``as_of``; each flagged row is a
    write at its tick or window end, lasting the block TTL."""
    tw = trailing.filter(trailing_flag(s)).withColumnRenamed("tick", "written_at")
    ww = (windowed.filter(windowed_flag(s))
          .withColumn("click_view_ratio", windowed_ratio(F.col("click_count"), F.col("view_count")))
          .withColumnRenamed("window_end", "written_at"))
    return _blocked_at(tw, "trailing", as_of, s).unionByName(_blocked_at(ww, "windowed", as_of, s))


def ip_rule_profile(windowed: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per address ever flagged by the windowed rule: how often, why and when."""
    f = windowed_reasons(windowed, s)
    return f.groupBy("ip").agg(
        F.count(F.lit(1)).alias("flagged_windows"), F.count_if("r_req").alias("by_requests"),
        F.count_if("r_cat").alias("by_categories"), F.count_if("r_ratio").alias("by_ratio"),
        F.min("window_end").alias("first_window_end"), F.max("window_end").alias("last_window_end"),
        F.max("request_count").alias("max_request_count"))


def _level(col, thresholds) -> F.Column:
    """How many of the ascending ``thresholds`` the value is strictly above."""
    out = F.lit(0)
    for t in thresholds:
        out = out + (col > t).cast("int")
    return out


def threshold_sweep(windowed: DataFrame, spark, requests=SWEEP_REQUESTS, categories=SWEEP_CATEGORIES,
                    ratios=SWEEP_RATIOS) -> DataFrame:
    """Flagged groups and addresses for every combination of thresholds.

    Each row reduces to the number of grid thresholds it exceeds on each
    axis; a row is flagged under a combination when any axis exceeds it, and
    an address when the maximum over its rows does. Counting signatures (a
    handful of values per axis) replaces evaluating every row once per combination.
    """
    ratio = F.when(F.col("view_count") > 0, windowed_ratio(F.col("click_count"), F.col("view_count")))
    sig = windowed.select("ip", _level(F.col("request_count"), requests).alias("lr"),
                          _level(F.col("categories_count"), categories).alias("lc"),
                          F.coalesce(_level(ratio, ratios), F.lit(0)).alias("lq"))
    groups = sig.groupBy("lr", "lc", "lq").agg(F.count(F.lit(1)).alias("n"))
    ips = (sig.groupBy("ip").agg(F.max("lr").alias("lr"), F.max("lc").alias("lc"), F.max("lq").alias("lq"))
              .groupBy("lr", "lc", "lq").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame(
        [(r, i, c, j, q, k) for i, r in enumerate(requests) for j, c in enumerate(categories)
         for k, q in enumerate(ratios)],
        "max_requests int, ir int, max_categories int, ic int, max_ratio int, iq int")

    def count_under(sigs: DataFrame, name: str) -> DataFrame:
        hit = (F.col("lr") > F.col("ir")) | (F.col("lc") > F.col("ic")) | (F.col("lq") > F.col("iq"))
        return (grid.crossJoin(F.broadcast(sigs)).groupBy("max_requests", "max_categories", "max_ratio")
                .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).cast("long").alias(name)))

    keys = ["max_requests", "max_categories", "max_ratio"]
    out = grid.select(*keys).join(count_under(groups, "flagged_groups"), keys, "left").join(
        count_under(ips, "flagged_ips"), keys, "left")
    return out.fillna(0, ["flagged_groups", "flagged_ips"]).select(*keys, "flagged_groups", "flagged_ips")


def bot_traffic_share(events: DataFrame, windowed: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per event hour: events and clicks, and those from addresses the windowed
    rule ever flagged. Events are counted per (hour, address) first, so the
    join with the flagged set sees one row per address and hour."""
    flagged = windowed.filter(windowed_flag(s)).select("ip").distinct().withColumn("flagged", F.lit(True))
    per = events.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_click(F.col("event_type"))).alias("clicks"))
    j = per.join(flagged, "ip", "left")
    g = j.groupBy("hour").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("flagged"), F.col("events")).otherwise(0)).cast("long").alias("flagged_events"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("flagged"), F.col("clicks")).otherwise(0)).cast("long").alias("flagged_clicks"))
    return g.withColumn("flagged_click_share",
                        F.when(F.col("clicks") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("flagged_clicks") / F.col("clicks")))


def detection_latency(events: DataFrame, trailing: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per address the trailing profile flags: first arrival, first flagged tick, delay."""
    first_flag = trailing.filter(trailing_flag(s)).groupBy("ip").agg(F.min("tick").alias("first_flag"))
    first_event = events.groupBy("ip").agg(F.min("arrival_time").alias("first_event"))
    j = first_flag.join(first_event, "ip")
    return j.select("ip", "first_event", "first_flag",
                    millis_between(F.col("first_flag"), F.col("first_event")).alias("latency_ms"))


def approx_flag_agreement(stats_both: DataFrame, s: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Window groups by (flagged with exact categories, flagged with the estimate),
    with the categories-only disagreement spelled out."""
    exact = windowed_flag(s, "categories_count")
    approx = windowed_flag(s, "categories_estimate")
    return stats_both.groupBy(exact.alias("exact_flagged"), approx.alias("approx_flagged")).agg(
        F.count(F.lit(1)).alias("groups"), F.count_distinct("ip").alias("addresses"),
        F.avg(F.abs(F.col("categories_estimate") - F.col("categories_count"))).alias("mean_abs_category_error"))
