"""Traffic reports over decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.operators.heavy_hitters import frequent_addresses
from botwatch.operators.windowed import is_click, is_view

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _actions():
    t = F.col("event_type")
    return [F.count(F.lit(1)).alias("events"), F.count_if(is_click(t)).alias("clicks"),
            F.count_if(is_view(t)).alias("views")]


def top_ips_by_requests(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the most events, ties by address; ranked 1..n.

    Counting is a partial aggregation; the top-k then needs no global sort.
    """
    counts = events.groupBy("ip").agg(*_actions())
    top = counts.orderBy(F.desc("events"), F.asc("ip")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("events"), F.asc("ip"))).cast("int").alias("rank"),
                      "ip", "events", "clicks", "views")


def ip_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per address: volume, actions, categories, first and last activity."""
    g = events.groupBy("ip").agg(
        *_actions(), F.count_distinct("category_id").alias("categories"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.min("arrival_time").alias("first_arrival"), F.max("arrival_time").alias("last_arrival"))
    return g.select("ip", "events", "clicks", "views",
                    (F.col("events") - F.col("clicks") - F.col("views")).alias("other_types"),
                    "categories", "first_event", "last_event", "first_arrival", "last_arrival")


def action_of(event_type) -> F.Column:
    """``click``, ``view`` or ``other``."""
    return F.when(is_click(event_type), "click").when(is_view(event_type), "view").otherwise("other")


def traffic_per_minute(events: DataFrame) -> DataFrame:
    """Events and distinct addresses per event-time minute and action."""
    return events.groupBy(F.date_trunc("minute", "event_time").alias("minute"),
                          action_of(F.col("event_type")).alias("action")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("ip").alias("addresses"))


def category_traffic(events: DataFrame) -> DataFrame:
    """Per category: events, clicks, views and distinct addresses."""
    return events.groupBy("category_id").agg(*_actions(), F.count_distinct("ip").alias("addresses"))


def approx_distinct_ips_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event-time hour: exact events and an HLL++ estimate of distinct addresses."""
    return events.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("ip", rsd).alias("addresses_estimate"))


def approx_top_talkers(events: DataFrame, share: float = 0.005, k: int = 1000) -> DataFrame:
    """Addresses sending at least ``share`` of all events, found with bounded
    memory per task (``botwatch.operators.heavy_hitters``); estimates exceed
    true counts by at most ``N / (k + 1)``."""
    return frequent_addresses(events, share, k)


def request_count_percentiles(stats: DataFrame, quantiles=QUANTILES, accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of ``request_count`` (rank error 1/accuracy) and the row count."""
    agg = stats.agg(F.percentile_approx("request_count", list(quantiles), accuracy).alias("v"),
                    F.count(F.lit(1)).alias("groups"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))), "groups").select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value"), "groups")


def address_case_variants(events: DataFrame) -> DataFrame:
    """Addresses whose texts differ only in letter case (IPv6 written upper-case
    by some senders): one row per spelling, with the folded address, the
    number of spellings and each spelling's events. Exact-text matching
    counts such a client as several addresses."""
    per = events.groupBy(F.lower("ip").alias("folded"), "ip").agg(*_actions())
    spellings = per.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    return (per.join(spellings.filter(F.col("spellings") > 1), "folded")
               .select("folded", "ip", "spellings", "events", "clicks", "views"))
