"""Recovery of the trailing detector after a restart.

The trailing consumer commits a position only once its input is older than
the lookback plus a margin, so a restart from committed positions re-reads
enough input to refill the ten-minute view of the first tick.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import MICROS_PER_SECOND
from botwatch.operators.decode import valid_events
from botwatch.operators.offsets import replay_after_restart
from botwatch.operators.trailing import stats_by_ip
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def first_tick_after(moment: datetime, settings: DetectorSettings = DEFAULT_SETTINGS) -> datetime:
    """The tick at or after ``moment``."""
    step = settings.slide_seconds * MICROS_PER_SECOND
    us = int(moment.timestamp() * MICROS_PER_SECOND)
    t = -((-us) // step) * step
    return datetime.fromtimestamp(t / MICROS_PER_SECOND, tz=moment.tzinfo)


def rebuilt_trailing_view(messages: DataFrame, commits: DataFrame, restart_at: datetime,
                          group_id: str = "spark_consumer",
                          settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per address at the first tick of the restarted detector: statistics from
    the re-read input, from the whole history, and whether they agree."""
    tick = first_tick_after(restart_at, settings)
    reread = replay_after_restart(messages, commits, restart_at, group_id).select("partition", "offset")
    reread_msgs = messages.join(reread, ["partition", "offset"], "left_semi")
    rebuilt = stats_by_ip(valid_events(reread_msgs), tick, settings)
    full = stats_by_ip(valid_events(messages.filter(F.col("timestamp") < F.lit(restart_at))), tick, settings)
    cols = ["request_count", "categories_count", "click_count", "click_view_ratio"]
    j = rebuilt.select("ip", *[F.col(c).alias(f"rebuilt_{c}") for c in cols]).join(
        full.select("ip", *[F.col(c).alias(f"full_{c}") for c in cols]), "ip", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.coalesce(F.col(f"rebuilt_{c}") == F.col(f"full_{c}"), F.lit(False))
    return j.select(F.lit(tick).alias("tick"), "ip", *[F.col(f"rebuilt_{c}").alias(c) for c in cols],
                    same.alias("matches_full_history"))
