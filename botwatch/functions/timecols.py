"""Exact integer time arithmetic on timestamp columns.

Timestamps are handled as epoch microseconds so that slot numbers and
differences are exact for any date in years 1 to 9999, negative ones included.
Integer division goes through SQL ``div`` on BIGINT, never through doubles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_div(x: Column, d: int) -> Column:
    """``x`` divided by the positive constant ``d``, rounded toward negative infinity."""
    exact = x - F.pmod(x, F.lit(d).cast("long"))
    return F.call_function("div", exact, F.lit(d).cast("long"))


def ceil_div(x: Column, d: int) -> Column:
    """``x`` divided by the positive constant ``d``, rounded toward positive infinity."""
    return -floor_div(-x, d)


def micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts)


def slot_of(ts: Column, slot_seconds: int) -> Column:
    """Index of the ``slot_seconds`` slot holding the instant: floor(t / slot)."""
    return floor_div(micros(ts), slot_seconds * MICROS_PER_SECOND)


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Timestamp at which slot number ``slot`` begins."""
    return F.timestamp_micros(slot.cast("long") * F.lit(slot_seconds * MICROS_PER_SECOND))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded toward negative infinity."""
    return floor_div(micros(later) - micros(earlier), 1000)


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """Timestamp ``seconds`` later; ``seconds`` may be a column."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(micros(ts) + s.cast("long") * F.lit(MICROS_PER_SECOND))


def utc_instant(text: str) -> datetime:
    """An ISO date-time text read as UTC, e.g. ``'2026-03-02 12:00:00'``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def utc_literal(moment: str | datetime) -> Column:
    """A timestamp literal for a UTC moment, independent of the session time zone."""
    if isinstance(moment, str):
        moment = utc_instant(moment)
    return F.lit(moment)
