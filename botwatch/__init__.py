"""botwatch: bot detection for ad click/view streams, built on Spark DataFrames.

The package turns raw message-queue records or JSON-lines files into typed
events, computes per-address statistics over sliding time windows, flags
addresses that behave like bots and keeps a blocklist whose entries expire.
Every operator is a ``DataFrame -> DataFrame`` function that works on both
batch tables and Structured Streaming inputs.
"""

from botwatch.settings import DetectorSettings, DEFAULT_SETTINGS

__all__ = ["DetectorSettings", "DEFAULT_SETTINGS"]
