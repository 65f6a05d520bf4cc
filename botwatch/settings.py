"""Detector parameters.

Both detector profiles share thresholds and durations; each is a field here so
that callers can change it without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorSettings:
    """Thresholds and durations of the bot detectors.

    A group is flagged when a statistic is strictly above its threshold.
    ``address_groups`` is how many parts the addresses' stream state is kept in;
    raise it with the traffic, before the first run on a checkpoint.
    """

    max_requests: int = 20
    max_ratio: int = 5
    max_categories: int = 5
    lookback_seconds: int = 600
    slide_seconds: int = 30
    arrival_window_seconds: int = 660
    watermark_seconds: int = 660
    block_ttl_seconds: int = 600
    replay_lag_seconds: int = 30
    address_groups: int = 32
    topic: str = "incoming-events"

    @property
    def windows_per_event(self) -> int:
        """Sliding event-time windows that contain one instant."""
        return self.lookback_seconds // self.slide_seconds

    @property
    def ticks_per_arrival(self) -> int:
        """Trailing ticks whose arrival range contains one instant."""
        return self.arrival_window_seconds // self.slide_seconds


DEFAULT_SETTINGS = DetectorSettings()
