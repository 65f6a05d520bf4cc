"""Bot rules of the two profiles and the blocklist row projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.ratios import capped_int, windowed_ratio
from botwatch.operators.spans import each_window
from botwatch.operators.windowed import stats_by_span_ip, with_window_bounds
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def trailing_flag(settings: DetectorSettings = DEFAULT_SETTINGS, categories: str = "categories_count") -> Column:
    """Requests, exact categories or the trailing ratio strictly above threshold."""
    return ((F.col("request_count") > settings.max_requests)
            | (F.col(categories) > settings.max_categories)
            | (F.col("click_view_ratio") > settings.max_ratio))


def windowed_ratio_breaks(max_ratio: int) -> Column:
    """Views present and clicks div views strictly above ``max_ratio``."""
    return (F.col("view_count") > 0) & (windowed_ratio(F.col("click_count"), F.col("view_count")) > max_ratio)


def windowed_flag(settings: DetectorSettings = DEFAULT_SETTINGS, categories: str = "categories_count") -> Column:
    """Requests or categories strictly above threshold, or clicks div views above it."""
    return ((F.col("request_count") > settings.max_requests)
            | (F.col(categories) > settings.max_categories)
            | windowed_ratio_breaks(settings.max_ratio))


def trailing_bot_rule(stats: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of trailing statistics that break any trailing threshold."""
    return stats.filter(trailing_flag(settings))


def windowed_bot_rule(stats: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                      categories: str = "categories_count") -> DataFrame:
    """Rows of window statistics that break any windowed threshold, with their ratio."""
    return (stats.filter(windowed_flag(settings, categories))
                 .withColumn("click_view_ratio", windowed_ratio(F.col("click_count"), F.col("view_count"))))


def flagged_windows(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``windowed_bot_rule`` over the exact statistics of ``events``.

    Most addresses never have enough events for a threshold. Their windows are not
    counted, so memory goes to those that may be flagged.
    """
    def may_break(n: Column, clicks: Column, views: Column, categories: Column) -> Column:
        return (n > settings.max_requests) | (categories > settings.max_categories) | ((clicks > settings.max_ratio) & (views > 0))

    spans = windowed_bot_rule(stats_by_span_ip(events, settings, may_break), settings)
    return with_window_bounds(each_window(spans, "wslot"), settings).select(
        "window_start", "window_end", "ip", "request_count", "categories_count", "click_count", "view_count", "click_view_ratio")


def blocklist_row(df: DataFrame, categories: str = "categories_count") -> DataFrame:
    """Narrow counts to INT (capped at the INT maximum) and the ratio to FLOAT."""
    return (df.withColumn("request_count", capped_int(F.col("request_count")))
              .withColumn("categories_count", capped_int(F.col(categories)))
              .withColumn("click_view_ratio", F.col("click_view_ratio").cast("float")))
