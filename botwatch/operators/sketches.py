"""Distinct categories from mergeable sketches, one for each address and 30-s slot.

A sketch takes a bounded number of bytes however many events it has seen, and
merging the sketches of several slots gives the sketch of their union. Stored
once, they answer any span of whole slots without reading the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.spans import span_aggregates
from botwatch.operators.windowed import event_slots
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

#: Base-two logarithm of a sketch's cells; 2048 cells give a standard error of about 2%.
SKETCH_BITS = 11


def category_sketches(events: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(ip, slot, sketch): the categories of each address in each slot of event time."""
    return event_slots(events, settings).groupBy("ip", "slot").agg(
        F.hll_sketch_agg("category_id", SKETCH_BITS).alias("sketch"))


def window_categories(sketches: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(ip, block, first, last, categories_estimate): each run of sliding windows that
    merges the same slots. ``operators.spans.each_window`` gives the single windows."""
    return span_aggregates(sketches, settings.windows_per_event,
                           categories_estimate=lambda w: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(w)))


def span_categories(sketches: DataFrame, slots: int) -> DataFrame:
    """(first_slot, ip, categories_estimate) of consecutive spans of ``slots`` slots, such as hours or days."""
    first = F.col("slot") - F.pmod("slot", F.lit(slots))
    return sketches.groupBy(first.alias("first_slot"), "ip").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("categories_estimate"))
