"""What stands behind a block, and what is left of the traffic without bots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.payload import payload_text
from botwatch.functions.ratios import trailing_ratio
from botwatch.functions.timecols import MICROS_PER_SECOND, micros, slot_of
from botwatch.operators.blocklist import rank_key
from botwatch.operators.decode import VALID_EVENT_COLUMNS, decode_text
from botwatch.operators.rules import flagged_windows
from botwatch.operators.windowed import is_click
from botwatch.session import materialize
from botwatch.settings import DEFAULT_SETTINGS, DetectorSettings

KEPT, UNDECODABLE, REPEATED, BOT = "kept", "undecodable", "repeated", "bot"


def block_evidence(episodes: DataFrame, writes: DataFrame, events: DataFrame,
                   settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each blocked period (ip, block_start, block_end): the request count its
    first write recorded, and what the trailing profile counts at block_start.

    Events meet periods by address and stretch of arrival time, as long as the
    arrival window. A period looks back into two stretches at most, and no task
    holds more of a busy address than one stretch.
    """
    span = settings.arrival_window_seconds
    first = writes.groupBy("ip", F.col("written_at").alias("block_start")).agg(
        F.max(rank_key())["request_count"].alias("recorded_requests"))
    periods = episodes.select("ip", "block_start", "block_end").join(first, ["ip", "block_start"])
    last = slot_of(F.col("block_start"), span)
    asked = periods.select("ip", "block_start", F.explode(F.array(last - 1, last)).alias("stretch"))
    seen = events.select("ip", "arrival_time", "event_time", "category_id", is_click(F.col("event_type")).alias("click"),
                         slot_of(F.col("arrival_time"), span).alias("stretch"))
    start = micros(F.col("block_start"))
    counted = seen.join(asked, ["ip", "stretch"]).where(
        (F.col("arrival_time") < F.col("block_start"))
        & (start - micros(F.col("arrival_time")) <= span * MICROS_PER_SECOND)
        & (start - micros(F.col("event_time")) < settings.lookback_seconds * MICROS_PER_SECOND))
    per_category = counted.groupBy("ip", "block_start", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("click").alias("clicks"))
    stats = per_category.groupBy("ip", "block_start").agg(
        F.sum("n").alias("request_count"), F.count(F.lit(1)).alias("categories_count"), F.sum("clicks").alias("click_count"))
    stats = stats.withColumn("click_view_ratio", trailing_ratio(F.col("request_count"), F.col("click_count")))
    found = ["request_count", "categories_count", "click_count", "click_view_ratio"]
    return periods.join(stats, ["ip", "block_start"], "left").fillna(0, found).select(
        "ip", "block_start", "block_end", "recorded_requests", *found)


def sorted_traffic(messages: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every message with its ``cause``: why it is no traffic to bill, or ``'kept'``.

    The first that applies counts: undecodable; repeated, if an equal payload
    arrived earlier; bot, if a window around the event flags its address. The
    counts behind the flags include repeated deliveries.

    Payloads are compared by their SHA-256, so no text is shuffled.
    """
    texts = messages.select("partition", "offset", F.col("timestamp").alias("arrival_time"),
                            F.unhex(F.sha2("value", 256)).alias("digest"), payload_text(F.col("value")).alias("_text"))
    decoded = materialize(decode_text(texts, "_text").select(*VALID_EVENT_COLUMNS, "is_valid", "digest"), "digested_events")
    events = decoded.where("is_valid").withColumn("slot", slot_of(F.col("event_time"), settings.slide_seconds))
    firsts = events.groupBy("digest").agg(F.min(F.struct("arrival_time", "partition", "offset")).alias("e")).select(
        "e.partition", "e.offset", F.lit(True).alias("is_first"))
    flagged = flagged_windows(events, settings)
    window = slot_of(F.col("window_start"), settings.slide_seconds)
    bots = flagged.select("ip", F.explode(F.sequence(window, window + F.lit(settings.windows_per_event - 1))).alias("slot")) \
        .distinct().withColumn("is_bot", F.lit(True))
    cause = F.when(F.col("is_first").isNull(), REPEATED).when(F.col("is_bot"), BOT).otherwise(KEPT)
    judged = events.join(firsts, ["partition", "offset"], "left").join(bots, ["ip", "slot"], "left")
    rejects = decoded.where("not is_valid").select(*VALID_EVENT_COLUMNS, F.lit(UNDECODABLE).alias("cause"))
    return judged.select(*VALID_EVENT_COLUMNS, cause.alias("cause")).union(rejects)
