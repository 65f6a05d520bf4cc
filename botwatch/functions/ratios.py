"""Click ratios and output narrowing of the two detector profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2**31 - 1


def trailing_ratio(request_count: Column, click_count: Column) -> Column:
    """Clicks over all other events, real division; 0.0 when every event is a click."""
    others = request_count - click_count
    return F.when(others == 0, F.lit(0.0)).otherwise(click_count.cast("double") / others.cast("double"))


def windowed_ratio(click_count: Column, view_count: Column) -> Column:
    """Integer part of clicks over views as DOUBLE; 0.0 without views."""
    return F.when(view_count == 0, F.lit(0.0)).otherwise(
        F.call_function("div", click_count.cast("long"), view_count.cast("long")).cast("double"))


def capped_int(count: Column) -> Column:
    """A BIGINT count as INT, values above the INT maximum becoming the maximum."""
    return F.least(count, F.lit(INT_MAX).cast("long")).cast("int")
