"""Sliding event-time windows per address (the windowed profile).

Windows are ``lookback`` long and start at every multiple of ``slide`` since
the epoch, so each instant lies in ``lookback / slide`` windows.

No event is copied for each of its windows. Events are first rolled up per
(address, slide slot, category), with map-side partial aggregation, so a busy
address collapses to one row per slot and category however many events it
sends. The totals of all windows then follow from where each of these rows
begins and ceases to count (``operators.spans``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import slot_of, slot_start
from botwatch.operators.spans import each_window, span_aggregates, span_totals
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

# Relative standard deviation of the category estimate (HLL++), as the
# windowed detector uses it.
CATEGORY_RSD = 0.05

CATEGORY_MODES = ("exact", "approx", "both")


def is_click(event_type: Column) -> Column:
    """Exactly ``click``: case and white space matter."""
    return event_type == F.lit("click")


def is_view(event_type: Column) -> Column:
    """Exactly ``view``: case and white space matter."""
    return event_type == F.lit("view")


def action_counts() -> list[Column]:
    """Events, clicks and views of a group."""
    return [F.count(F.lit(1)).alias("n"),
            F.count_if(is_click(F.col("event_type"))).alias("clicks"),
            F.count_if(is_view(F.col("event_type"))).alias("views")]


def summed_counts() -> list[Column]:
    """Sums of ``n``, ``clicks`` and ``views`` of rolled-up rows."""
    return [F.sum("n").alias("n"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views")]


def expand_to_windows(rows: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                      slot_col: str = "slot") -> DataFrame:
    """One row per window holding the slot: adds ``wslot``, the first slot of the window."""
    n = settings.windows_per_event
    return (rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                .withColumn("wslot", F.col(slot_col) - F.col("_k"))
                .drop("_k"))


def with_window_bounds(df: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Turn ``wslot`` into ``window_start`` and ``window_end`` timestamps."""
    s, n = settings.slide_seconds, settings.windows_per_event
    return (df.withColumn("window_start", slot_start(F.col("wslot"), s))
              .withColumn("window_end", slot_start(F.col("wslot") + F.lit(n), s)))


def event_slots(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Events with ``slot``, the slide slot of their event time."""
    return events.withColumn("slot", slot_of(F.col("event_time"), settings.slide_seconds))


def slot_categories(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(ip, slot, category_id, n, clicks, views) of events, with the ``first`` and ``last`` window they count in."""
    rows = event_slots(events, settings).groupBy("ip", "slot", "category_id").agg(*action_counts())
    return rows.withColumns({"first": F.col("slot") - F.lit(settings.windows_per_event - 1), "last": F.col("slot")})


def named_statistics(spans: DataFrame, *more: str) -> DataFrame:
    """Totals of spans under the names of the statistics."""
    return spans.select("ip", "block", "first", "last", F.col("n").alias("request_count"), F.col("categories").cast("long").alias("categories_count"),
                        F.col("clicks").alias("click_count"), F.col("views").alias("view_count"), *more)


def stats_by_span_ip(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                     worth: Callable[..., Column] | None = None) -> DataFrame:
    """The exact statistics of each run of windows (``first`` to ``last``) that hold the same events of an address.

    ``worth`` can leave out stretches of an address by their totals, as in ``span_totals``.
    """
    return named_statistics(span_totals(slot_categories(events, settings), ["n", "clicks", "views"], settings.windows_per_event, worth))


def stats_by_window_ip(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                       categories: str = "exact") -> DataFrame:
    """Per sliding window and address: requests, distinct categories, clicks, views.

    ``categories`` is ``'exact'`` (distinct count in ``categories_count``),
    ``'approx'`` (HLL++ estimate in ``categories_estimate``) or ``'both'``.
    The estimate is taken over the window's distinct categories; HLL ignores
    repeats, so it equals the estimate over the raw events.
    """
    if categories not in CATEGORY_MODES:
        raise ValueError(f"categories must be one of {CATEGORY_MODES}")
    cols = ["window_start", "window_end", "ip", "request_count"]
    if categories in ("exact", "both"):
        cols.append("categories_count")
    cols += ["click_count", "view_count"]
    if categories == "exact":
        spans = stats_by_span_ip(events, settings)
    else:
        cols.append("categories_estimate")
        rows = slot_categories(events, settings).drop("first", "last")
        spans = named_statistics(span_aggregates(
            rows, settings.windows_per_event, n=lambda w: F.sum("n").over(w), clicks=lambda w: F.sum("clicks").over(w),
            views=lambda w: F.sum("views").over(w), categories=lambda w: F.size(F.collect_set("category_id").over(w)),
            categories_estimate=lambda w: F.approx_count_distinct("category_id", CATEGORY_RSD).over(w)), "categories_estimate")
    return with_window_bounds(each_window(spans, "wslot"), settings).select(*cols)


def event_windows(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each event with each sliding window that contains its event time
    (``window_start <= event_time < window_end``): the windowed profile's
    assignment, one row per (event, window)."""
    ev = event_slots(events.select("partition", "offset", "ip", "event_time"), settings)
    return with_window_bounds(expand_to_windows(ev, settings), settings).select(
        "partition", "offset", "ip", "event_time", "window_start", "window_end")
