"""Runnable jobs: each reads the stored inputs under ``base_dir`` and returns
one result DataFrame. ``base_dir`` holds ``event_messages``,
``event_log_files``, ``blocklist_writes`` and ``offset_commits`` as Parquet.

Moments default to the reporting moment of the traffic day and can be passed
as ISO texts in UTC. Jobs whose work includes writing tables (rejects,
quarantine, detection folders, emission tables, the keyed blocklist) write
them under a fresh run folder of the cluster's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.ratios import capped_int
from botwatch.functions.timecols import plus_seconds, slot_start, utc_instant
from botwatch.operators import blocklist, clocks, decode, files, offsets, reports, rules, sinks, sketches, topic
from botwatch.operators.trailing import TRAILING_STATS_COLUMNS, arrival_window_stats, event_ticks, stats_by_ip
from botwatch.operators.spans import each_window
from botwatch.operators.windowed import event_windows, stats_by_span_ip, stats_by_window_ip, with_window_bounds
from botwatch.operators.recovery import rebuilt_trailing_view
from botwatch.plans import clicks, comparisons, early_warning, evidence, outage, profiles, proxies
from botwatch.plans.windowed_replay import replay_windowed
from botwatch.session import materialize, new_run_folder, prepare_session
from botwatch.schemas import LINE_SCHEMA
from botwatch.settings import DEFAULT_SETTINGS as S
from botwatch.settings import DetectorSettings
from botwatch.sources.tables import read_table
from botwatch.sources.topic import archive_stream
from botwatch.streaming.blocklist_view import live_blocklist, start_live_blocklist, write_log_stream
from botwatch.streaming.detectors import read_detections, start_landing_publisher, start_windowed_detector
from botwatch.streaming.slots import (run_slot_detector, run_window_statistics, trailing_detections, trailing_judge,
                                      windowed_detections, windowed_judge)
from botwatch.streaming.traffic_gate import decided_traffic, start_traffic_gate

REPORT_MOMENT = "2026-03-02 12:00:00"
OUTAGE_END = "2026-03-02 14:00:00"
DIFF_FROM, DIFF_TO = "2026-03-02 11:00:00", "2026-03-02 12:00:00"
DETECTOR_COLUMNS = ["ip", "request_count", "click_view_ratio", "categories_count", "window_end", "written_at", "expires_at"]
DAY_START, DAY_END = "2026-03-02 00:00:00", "2026-03-03 00:00:00"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "event_messages")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.valid_events(_messages(spark, base_dir))


def _shared_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events decoded once and stored, for jobs whose branches all read them."""
    return materialize(_events(spark, base_dir), "valid_events")


def _writes(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "blocklist_writes")


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "offset_commits")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "event_log_files")


def _windowed(spark, base_dir, categories="exact"):
    return stats_by_window_ip(_events(spark, base_dir), S, categories)


def _trailing(spark, base_dir):
    return arrival_window_stats(_events(spark, base_dir), S)


# ---- decoding -------------------------------------------------------------

def payload_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text."""
    return topic.payload_texts(_messages(spark, base_dir))


def json_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four event keys of every payload, each read by type."""
    return decode.json_field_table(_messages(spark, base_dir))


def epoch_to_timestamp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``unix_time`` as milliseconds and as seconds."""
    return decode.epoch_timestamps(_messages(spark, base_dir))


def decode_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded, with validity and reason."""
    return decode.decode_events(_messages(spark, base_dir))


def drop_malformed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the decodable events."""
    return _events(spark, base_dir)


def rejected_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode once and write accepted events and rejects as two tables of one
    routed write; return the rejects table."""
    routed = decode.routed_records(_messages(spark, base_dir))
    folder = new_run_folder(spark, "decoded")
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)
    stored = spark.read.schema(routed.schema).parquet(folder)
    return stored.filter(F.col("route") == "rejects").select("partition", "offset", "value", "reason")


def reject_rate_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of undecodable messages per partition and arrival hour."""
    return topic.reject_rate_by_hour(_messages(spark, base_dir))


def file_events_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines decoded with ``unix_time`` in seconds; invalid lines go to a
    quarantine table with path, line number and reason."""
    d = decode.decode_lines(_lines(spark, base_dir), "s")
    folder = new_run_folder(spark, "file_events")
    d.write.mode("overwrite").partitionBy("is_valid").parquet(folder)
    out = spark.read.schema(d.schema).parquet(folder)
    return out.select("path", "line_no", F.col("is_valid").cast("boolean").alias("is_valid"), "ip", "event_time",
                      "category_id", "event_type", "reason")


# ---- clocks ---------------------------------------------------------------

def drop_future_events_job(spark: SparkSession, base_dir: str, now: str = REPORT_MOMENT) -> DataFrame:
    """Valid events dated strictly before ``now``."""
    return clocks.drop_future_events(_events(spark, base_dir), utc_instant(now))


def fresh_events_job(spark: SparkSession, base_dir: str, now: str = REPORT_MOMENT) -> DataFrame:
    """Valid events younger than ten minutes at ``now``."""
    return clocks.fresh_events(_events(spark, base_dir), utc_instant(now), S)


def event_age_job(spark: SparkSession, base_dir: str, now: str = REPORT_MOMENT) -> DataFrame:
    """Event ages at ``now`` and arrival lags."""
    return clocks.event_age(_events(spark, base_dir), utc_instant(now))


def arrival_lag_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and future-dated events per partition and arrival hour."""
    return clocks.arrival_lag_report(_events(spark, base_dir), S)


# ---- traffic reports ------------------------------------------------------

def top_ips_by_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest addresses."""
    return reports.top_ips_by_requests(_events(spark, base_dir), 20)


def ip_activity_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per address."""
    return reports.ip_activity_summary(_events(spark, base_dir))


def traffic_per_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event-time minute and action."""
    return reports.traffic_per_minute(_events(spark, base_dir))


def category_traffic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per ad category."""
    return reports.category_traffic(_events(spark, base_dir))


def address_case_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that differ only in letter case, with their traffic."""
    return reports.address_case_variants(_events(spark, base_dir))


def approx_distinct_ips_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct addresses per event hour."""
    return reports.approx_distinct_ips_per_hour(_events(spark, base_dir))


def approx_top_talkers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses sending at least half a percent of all events."""
    return reports.approx_top_talkers(_events(spark, base_dir), 0.005)


def request_count_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of per-window request counts."""
    return reports.request_count_percentiles(_windowed(spark, base_dir))


# ---- windowed profile -----------------------------------------------------

def stats_by_window_ip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per sliding window and address, exact categories."""
    return _windowed(spark, base_dir)


def approx_distinct_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories per window and address, estimated from one stored sketch
    for each address and 30-s slot, beside the exact number."""
    events = _shared_events(spark, base_dir)
    estimated = sketches.window_categories(materialize(sketches.category_sketches(events), "category_sketches"))
    exact = stats_by_span_ip(events).select("ip", "block", "first", F.col("categories_count").alias("exact_categories"))
    # Few stored bytes stand for many windows, which must not be taken for a table small enough to broadcast.
    both = estimated.hint("merge").join(exact.hint("merge"), ["ip", "block", "first"])
    return with_window_bounds(each_window(both, "wslot"), S).select("window_start", "ip", "categories_estimate", "exact_categories")


def windowed_bot_rule_job(spark: SparkSession, base_dir: str, settings: DetectorSettings = S) -> DataFrame:
    """Window groups breaking a windowed threshold."""
    return rules.flagged_windows(_events(spark, base_dir), settings)


def approx_flag_agreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed flags with estimated against exact category counts."""
    return profiles.approx_flag_agreement(_windowed(spark, base_dir, "both"), S)


def threshold_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged groups and addresses under a grid of thresholds."""
    return profiles.threshold_sweep(_windowed(spark, base_dir), spark)


def ip_rule_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why and when each flagged address was flagged."""
    return profiles.ip_rule_profile(_windowed(spark, base_dir), S)


def bot_traffic_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly share of traffic from flagged addresses."""
    ev = _shared_events(spark, base_dir)
    return profiles.bot_traffic_share(ev, stats_by_window_ip(ev, S), S)


def file_windowed_detections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The windowed rule over the landing files, exact categories."""
    ev = decode.decode_lines(_lines(spark, base_dir), "s").filter("is_valid")
    flagged = rules.flagged_windows(ev, S)
    return flagged.select("window_start", "window_end", "ip", "request_count", "categories_count",
                          "click_count", "view_count", "click_view_ratio")


# ---- trailing profile -----------------------------------------------------

def arrival_window_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing statistics for every tick."""
    return _trailing(spark, base_dir)


def stats_by_ip_job(spark: SparkSession, base_dir: str, tick: str = REPORT_MOMENT) -> DataFrame:
    """Trailing statistics at one tick."""
    return stats_by_ip(_events(spark, base_dir), utc_instant(tick), S)


def trailing_bot_rule_job(spark: SparkSession, base_dir: str, tick: str = REPORT_MOMENT,
                          settings: DetectorSettings = S) -> DataFrame:
    """Addresses breaking a trailing threshold at one tick."""
    return rules.trailing_bot_rule(stats_by_ip(_events(spark, base_dir), utc_instant(tick), settings), settings)


def trailing_detections_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flagged tick and address over the whole topic."""
    return rules.trailing_bot_rule(_trailing(spark, base_dir), S).select(*TRAILING_STATS_COLUMNS)


def detection_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from an address's first event to its first trailing flag."""
    ev = _shared_events(spark, base_dir)
    return profiles.detection_latency(ev, arrival_window_stats(ev, S), S)


#: Seconds that one partition of a stored topic may be read ahead of another: more than it spans.
STORED_GAP = 3 * 86400


def _detected(spark: SparkSession, base_dir: str, profile: str, judge, settings: DetectorSettings,
              start: datetime | None = None) -> DataFrame:
    """Run a detector as a stream over the stored topic, from its earliest record
    or the first that arrived at ``start``, to its newest, and return its detections."""
    prepare_session(spark)
    folder = new_run_folder(spark, f"{profile}_detector")
    messages = archive_stream(spark, f"{base_dir}/event_messages.parquet", starting_timestamp=start)
    run_slot_detector(messages, f"{folder}/tables", f"{folder}/checkpoint", judge, settings, STORED_GAP)
    if profile == "trailing":
        return trailing_detections(spark, f"{folder}/tables", settings)
    return windowed_detections(spark, f"{folder}/tables", f"{folder}/checkpoint", settings)


def trailing_bot_detector_job(spark: SparkSession, base_dir: str, settings: DetectorSettings = S) -> DataFrame:
    """Run the trailing detector over the topic: detections for every tick up to
    the latest valid arrival, as blocklist writes at the tick."""
    return _detected(spark, base_dir, "trailing", trailing_judge, settings).select(*DETECTOR_COLUMNS)


# ---- both profiles --------------------------------------------------------

def flag_reason_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows per profile and hour by threshold."""
    ev = _shared_events(spark, base_dir)
    return profiles.flag_reason_breakdown(arrival_window_stats(ev, S), stats_by_window_ip(ev, S), S)


def profile_disagreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks and addresses flagged by only one profile."""
    ev = _shared_events(spark, base_dir)
    return profiles.profile_disagreement(arrival_window_stats(ev, S), stats_by_window_ip(ev, S), S)


def blocked_at_from_events_job(spark: SparkSession, base_dir: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Each profile's blocklist at ``as_of`` from raw events."""
    ev = _shared_events(spark, base_dir)
    t = utc_instant(as_of)
    ttl = timedelta(seconds=S.block_ttl_seconds)
    trailing = arrival_window_stats(ev, S, ticks_from=t - ttl, ticks_to=t)
    # Windows ending in (t - ttl, t] hold only events dated in (t - ttl - lookback, t).
    since = t - ttl - timedelta(seconds=S.lookback_seconds)
    recent = ev.filter((F.col("event_time") > F.lit(since)) & (F.col("event_time") < F.lit(t)))
    windowed = stats_by_window_ip(recent, S)
    return profiles.blocked_at_from_events(trailing, windowed, t, S)


# ---- windowed stream replay -----------------------------------------------

def watermark_late_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final window statistics of the watermarked stream in 30-s arrival batches,
    from the sums that the stream keeps in its checkpoint."""
    prepare_session(spark)
    folder = new_run_folder(spark, "window_statistics")
    stats = run_window_statistics(archive_stream(spark, f"{base_dir}/event_messages.parquet"), f"{folder}/tables", f"{folder}/checkpoint", S)
    return stats.select("window_start", "window_end", "ip", "request_count", "categories_count", "click_count", "view_count")


def update_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update-mode emissions per batch, appended to a table in one write; writing
    batches again replaces their own rows and no others."""
    replay = replay_windowed(_shared_events(spark, base_dir), S)
    cols = ["batch_end", "window_start", "window_end", "ip", "request_count", "categories_count",
            "click_count", "view_count", "click_view_ratio"]
    folder = new_run_folder(spark, "update_mode")
    batches = replay.watermarks.select(slot_start(F.col("b") + 1, S.slide_seconds).alias("batch_end"))
    sinks.write_batches(replay.emissions("exact").select(*cols), batches, folder, write=0)
    return sinks.read_batches(spark, folder, "batch_end").select(*cols)


def late_event_loss_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events the windowed stream loses, per partition and arrival hour."""
    losses = replay_windowed(_shared_events(spark, base_dir), S).event_losses()
    hour = F.date_trunc("hour", slot_start(F.col("b"), S.slide_seconds))
    return losses.groupBy("partition", hour.alias("hour")).agg(
        F.sum("events").alias("events"), F.sum("lost_late").alias("lost_late"), F.sum("lost_future").alias("lost_future"))


def _last_windowed_detections(spark: SparkSession, base_dir: str, categories: str, settings: DetectorSettings) -> DataFrame:
    found = _detected(spark, base_dir, "windowed", windowed_judge(categories), settings)
    last = found.groupBy("window_end", "ip").agg(F.max(F.struct(
        "written_at", *[c for c in DETECTOR_COLUMNS if c not in ("window_end", "ip", "written_at")])).alias("e"))
    return last.select("*", "e.*").select(*DETECTOR_COLUMNS)


def windowed_bot_detector_job(spark: SparkSession, base_dir: str, settings: DetectorSettings = S) -> DataFrame:
    """Run the windowed detector over the topic with estimated category counts:
    the last detection of each window and address."""
    return _last_windowed_detections(spark, base_dir, "approx", settings)


def windowed_bot_detector_exact_job(spark: SparkSession, base_dir: str, settings: DetectorSettings = S) -> DataFrame:
    """Run the windowed detector over the topic with exact category counts: the
    last detection of each window and address."""
    return _last_windowed_detections(spark, base_dir, "exact", settings)


def windowed_stream_blocklist_at_job(spark: SparkSession, base_dir: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """The store left by the live windowed detector at ``as_of``."""
    t = utc_instant(as_of)
    em = replay_windowed(_shared_events(spark, base_dir), S).emissions("exact")
    writes = em.withColumn("written_at", F.col("batch_end"))
    lit_t = F.lit(t)
    recent = writes.filter((F.col("batch_end") <= lit_t) &
                           (F.col("batch_end") > lit_t - F.expr(f"INTERVAL {S.block_ttl_seconds} SECONDS")))
    top = recent.groupBy("ip").agg(F.max(F.struct("batch_end", "request_count", "window_end",
                                                  "categories_count", "click_view_ratio")).alias("e"))
    return top.select("ip", capped_int(F.col("e.request_count")).alias("request_count"),
                      F.col("e.click_view_ratio").cast("float").alias("click_view_ratio"),
                      capped_int(F.col("e.categories_count")).alias("categories_count"),
                      F.col("e.window_end").alias("window_end"), F.col("e.batch_end").alias("written_at"),
                      plus_seconds(F.col("e.batch_end"), S.block_ttl_seconds).alias("expires_at"))


def live_detection_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bots that the live windowed detector missed, and flags that later events overturned."""
    return comparisons.detection_audit(_shared_events(spark, base_dir), S)


def detector_cold_start_delay_job(spark: SparkSession, base_dir: str, start: str = REPORT_MOMENT) -> DataFrame:
    """Start the windowed detector afresh at ``start``, on a new stream position, and
    compare each address's first detection with that of a detector that never stopped."""
    t = utc_instant(start)
    fresh = _detected(spark, base_dir, "windowed", windowed_judge("exact"), S, start=t)
    continuous = replay_windowed(_events(spark, base_dir), S).emissions("exact").withColumnRenamed("batch_end", "written_at")
    return comparisons.cold_start_delay(continuous, fresh, t)


def detector_outage_exposure_job(spark: SparkSession, base_dir: str, stop: str = REPORT_MOMENT, restart: str = OUTAGE_END) -> DataFrame:
    """Stop the trailing detector at ``stop`` and restart it at ``restart`` as a stream,
    each partition at the position its group had committed: the traffic of each
    address that got through and that a detector without the outage would have blocked."""
    prepare_session(spark)
    stopped, restarted = utc_instant(stop), utc_instant(restart)
    positions = offsets.positions_at(_commits(spark, base_dir), stopped, "spark_consumer")
    backlog = archive_stream(spark, f"{base_dir}/event_messages.parquet", starting_offsets=positions).withColumn(
        "timestamp", F.greatest("timestamp", F.lit(restarted)))
    folder = new_run_folder(spark, "restarted_detector")
    run_slot_detector(backlog, f"{folder}/tables", f"{folder}/checkpoint", trailing_judge, S, STORED_GAP)
    resumed = trailing_detections(spark, f"{folder}/tables", S).withColumnRenamed("written_at", "tick")
    return outage.outage_exposure(_shared_events(spark, base_dir), resumed, stopped, S)


# ---- blocklist ------------------------------------------------------------

def blocklist_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the writes into the keyed blocklist table; the merge is a maximum
    per address, so batch order does not matter and a repeated batch changes nothing."""
    return materialize(blocklist.blocklist_upsert(_writes(spark, base_dir)), "blocklist")


def blocklist_scan_job(spark: SparkSession, base_dir: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Addresses blocked at ``as_of``."""
    return blocklist.blocklist_at(_writes(spark, base_dir), utc_instant(as_of))


def blocklist_sample_job(spark: SparkSession, base_dir: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Ten blocked addresses at ``as_of`` in address order."""
    return blocklist.blocklist_sample(_writes(spark, base_dir), utc_instant(as_of), 10)


def blocklist_diff_job(spark: SparkSession, base_dir: str, start: str = DIFF_FROM, end: str = DIFF_TO) -> DataFrame:
    """Addresses added to or removed from the blocklist between two moments."""
    return blocklist.blocklist_diff(_writes(spark, base_dir), utc_instant(start), utc_instant(end))


def block_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous blocked periods per address."""
    return blocklist.block_episodes(_writes(spark, base_dir))


def blocked_count_timeline_job(spark: SparkSession, base_dir: str, start: str = DAY_START,
                               end: str = DAY_END) -> DataFrame:
    """Blocked addresses at every 30-s tick of the day."""
    return blocklist.blocked_count_timeline(blocklist.block_episodes(_writes(spark, base_dir)), spark,
                                            utc_instant(start), utc_instant(end), S.slide_seconds)


def blocklist_churn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks starting and ending per hour."""
    return blocklist.blocklist_churn(blocklist.block_episodes(_writes(spark, base_dir)))


def repeat_offenders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses blocked in three or more episodes."""
    return blocklist.repeat_offenders(blocklist.block_episodes(_writes(spark, base_dir)), 3)


def clicks_from_blocked_ips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic that arrived from addresses while they were blocked."""
    ep = materialize(blocklist.block_episodes(_writes(spark, base_dir)), "block_episodes")
    return blocklist.traffic_while_blocked(_shared_events(spark, base_dir), ep, S.slide_seconds)


def shared_proxy_exemptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which blocked addresses look like proxies that many people share, and what their blocks cost."""
    episodes = materialize(blocklist.block_episodes(_writes(spark, base_dir)), "block_episodes")
    return proxies.shared_proxy_exemptions(_shared_events(spark, base_dir), episodes, settings=S)


def blocklist_write_amplification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store writes per detector and hour, with repeats."""
    return blocklist.write_amplification(_writes(spark, base_dir))


def blocklist_write_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from the judged interval's end to the store's receipt, per detector batch."""
    return blocklist.write_latency(_writes(spark, base_dir))


def detection_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct detection write, stored one folder per (detector, batch),
    each folder overwritten when its batch is written again."""
    log = blocklist.detection_log(_writes(spark, base_dir))
    folder = new_run_folder(spark, "detection_log")
    sinks.overwrite_partitions(log.repartition("detector", "batch_id"), folder, ["detector", "batch_id"])
    return spark.read.schema(log.schema).parquet(folder).select(*blocklist.WRITE_COLUMNS, "expires_at")


def cassandra_sink_job(spark: SparkSession, base_dir: str, session_factory: Callable[[], object] | None = None) -> DataFrame:
    """The inserts that bring the latest write of every address to the wide-column
    store: CQL text with the 600-s TTL and the four values. With a store's
    ``session_factory`` they are sent from the executors."""
    rows = blocklist.blocklist_upsert(_writes(spark, base_dir)).select(*sinks.STORE_COLUMNS)
    if session_factory:
        rows = materialize(rows, "store_rows")
        sinks.write_to_store(rows, session_factory, ttl_seconds=S.block_ttl_seconds)
    return sinks.bound_inserts(rows, ttl_seconds=S.block_ttl_seconds)


def block_evidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every block, the traffic its address sent just before."""
    writes = _writes(spark, base_dir)
    return evidence.block_evidence(blocklist.block_episodes(writes), writes, _events(spark, base_dir), S)


def bot_free_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic fit for billing: each valid event once, without bots. All messages
    go to one table with a folder for each cause of removal."""
    traffic = evidence.sorted_traffic(_messages(spark, base_dir), S)
    folder = new_run_folder(spark, "sorted_traffic")
    traffic.write.mode("overwrite").partitionBy("cause").parquet(folder)
    stored = spark.read.schema(traffic.schema).parquet(folder)
    return stored.where(F.col("cause") == evidence.KEPT).drop("cause")


def click_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the ad view that led to it; clicks without one are suspect."""
    return clicks.click_attribution(_events(spark, base_dir))


def click_settlement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is owed for the clicks of each ad category. Clicks are stored with a folder
    for each outcome, so every credit can be traced to its click and cause."""
    traffic = evidence.sorted_traffic(_messages(spark, base_dir), S).where(F.col("cause") != evidence.UNDECODABLE)
    settled = clicks.settled_clicks(traffic, blocklist.block_episodes(_writes(spark, base_dir)), S)
    folder = new_run_folder(spark, "settled_clicks")
    settled.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return clicks.click_settlement(spark.read.schema(settled.schema).parquet(folder))


def early_bot_warning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each address is to be flagged some time, judged by its first five events."""
    events = _shared_events(spark, base_dir)
    flagged = rules.flagged_windows(events, S)
    return early_warning.early_bot_warning(events, flagged, f"{new_run_folder(spark, 'early_warning')}/model")


# ---- topic, offsets, files ------------------------------------------------

def topic_peek_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten messages as text."""
    return topic.topic_peek(_messages(spark, base_dir), 10)


def topic_partition_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets, counts and payload statistics per partition."""
    return topic.partition_summary(_messages(spark, base_dir))


def duplicate_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return topic.duplicate_deliveries(_messages(spark, base_dir))


def committed_offsets_at_job(spark: SparkSession, base_dir: str, at: str = REPORT_MOMENT) -> DataFrame:
    """Positions in effect at ``at``."""
    return offsets.positions_at(_commits(spark, base_dir), utc_instant(at))


def consumer_lag_job(spark: SparkSession, base_dir: str, at: str = REPORT_MOMENT) -> DataFrame:
    """Consumer lag per group and partition at ``at``."""
    return offsets.consumer_lag(_messages(spark, base_dir), _commits(spark, base_dir), utc_instant(at))


def replay_after_restart_job(spark: SparkSession, base_dir: str, restart_at: str = REPORT_MOMENT) -> DataFrame:
    """Messages the detector's group re-reads after a restart at ``restart_at``."""
    return offsets.replay_after_restart(_messages(spark, base_dir), _commits(spark, base_dir),
                                        utc_instant(restart_at), "spark_consumer")


def replay_from_time_job(spark: SparkSession, base_dir: str, start: str = REPORT_MOMENT) -> DataFrame:
    """Start a new stream position at an arrival time and return what it delivers."""
    prepare_session(spark)
    stream = archive_stream(spark, f"{base_dir}/event_messages.parquet", starting_timestamp=utc_instant(start))
    return _delivered(stream.select("partition", "offset", "timestamp", "value"), "topic_from_time")


def replay_from_job(spark: SparkSession, base_dir: str, restart_at: str = REPORT_MOMENT) -> DataFrame:
    """Restart the detector's group as a stream, each partition at its committed
    position, and return what it reads again: all that had arrived by then."""
    positions = offsets.positions_at(_commits(spark, base_dir), utc_instant(restart_at), "spark_consumer")
    stream = archive_stream(spark, f"{base_dir}/event_messages.parquet", starting_offsets=positions)
    again = stream.where(F.col("timestamp") < F.lit(utc_instant(restart_at)))
    return _delivered(again.select("partition", "offset", "timestamp", "value"), "topic_from_positions")


def consumer_commit_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after arrival the detector group commits, per partition and hour."""
    return offsets.commit_delay(_messages(spark, base_dir), _commits(spark, base_dir), "spark_consumer")


def commit_regressions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a position backwards."""
    return offsets.commit_regressions(_commits(spark, base_dir))


def file_line_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and quality per landing file."""
    return files.line_quality(_lines(spark, base_dir))


def _published_lines(spark: SparkSession, base_dir: str) -> str:
    """Publish the stored landing lines with the streaming publisher (each file
    once, remembered in the checkpoint) into a Parquet topic archive standing
    in for the topic, and return the archive's folder."""
    prepare_session(spark)
    lines = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{base_dir}/event_log_files.parquet")
    folder = new_run_folder(spark, "publish")
    start_landing_publisher(lines, f"{folder}/checkpoint", sink_folder=f"{folder}/topic",
                            topic=S.topic, bounded=True).awaitTermination()
    return f"{folder}/topic"


def file_events_to_topic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stored landing lines to the topic and return the messages."""
    return spark.read.parquet(_published_lines(spark, base_dir))


def landing_files_to_blocklist_job(spark: SparkSession, base_dir: str, settings: DetectorSettings = S) -> DataFrame:
    """Publish the landing lines to the topic, run the trailing detector on it as a
    stream and merge its detections into the keyed store: the latest write of
    every address ever blocked. Undecodable messages stay in the detector's records."""
    topic_folder, folder = _published_lines(spark, base_dir), new_run_folder(spark, "landing_to_blocklist")
    run_slot_detector(archive_stream(spark, topic_folder), f"{folder}/tables", f"{folder}/checkpoint", trailing_judge,
                      settings, STORED_GAP, decoder=decode.routed_history)
    found = trailing_detections(spark, f"{folder}/tables", settings, to_the_end=True)
    store = materialize(blocklist.blocklist_upsert(found), "store")
    return store.select("ip", "request_count", "click_view_ratio", "categories_count", "written_at", "expires_at")


# ---- streams ----------------------------------------------------------------

def _delivered(stream: DataFrame, name: str) -> DataFrame:
    """Drain ``stream`` on a new checkpoint into a table and read it back."""
    folder = new_run_folder(stream.sparkSession, name)
    (stream.writeStream.format("parquet").option("path", f"{folder}/data")
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/data")


def kafka_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribe to ``incoming-events`` from the stored topic records as a stream
    (earliest offset on a new checkpoint, positions saved in the checkpoint)
    and return every record delivered, unchanged."""
    prepare_session(spark)
    stream = archive_stream(spark, f"{base_dir}/event_messages.parquet").filter(
        F.col("topic") == S.topic)
    return _delivered(stream, "topic_copy")


def micro_batch_trigger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded runs of both live detectors: each drains the stored topic records
    and stops (a live run uses a 30-s trigger for trailing and back-to-back
    batches for windowed); returns both detection tables, with the batch ids of the windowed one."""
    prepare_session(spark)
    folder = new_run_folder(spark, "detector_runs")
    messages = archive_stream(spark, f"{base_dir}/event_messages.parquet")
    windowed = start_windowed_detector(messages, f"{folder}/windowed/out", f"{folder}/windowed/checkpoint", S, bounded=True)
    run_slot_detector(messages, f"{folder}/trailing/out", f"{folder}/trailing/checkpoint", trailing_judge, S, STORED_GAP)
    windowed.await_termination()
    found = read_detections(spark, windowed.detections_folder).unionByName(
        trailing_detections(spark, f"{folder}/trailing/out"), allowMissingColumns=True)
    return found.select("detector", *DETECTOR_COLUMNS, "batch_id")


def blocklist_live_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the store's write log as a stream that keeps each address's current
    write in its state, and list the addresses blocked at the newest write."""
    prepare_session(spark)
    checkpoint = new_run_folder(spark, "live_blocklist")
    start_live_blocklist(write_log_stream(spark, f"{base_dir}/blocklist_writes.parquet"), checkpoint, bounded=True).awaitTermination()
    return live_blocklist(spark, checkpoint).drop("window_end")


def live_traffic_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read topic and store writes as two streams and pass on each event unless its
    address is blocked as it arrives; blocked events are set aside in the same run folder."""
    prepare_session(spark)
    folder = new_run_folder(spark, "traffic_filter")
    start_traffic_gate(archive_stream(spark, f"{base_dir}/event_messages.parquet"), write_log_stream(spark, f"{base_dir}/blocklist_writes.parquet"),
                       f"{folder}/traffic", f"{folder}/checkpoint", S, reading_gap=STORED_GAP, bounded=True).awaitTermination()
    return decided_traffic(spark, f"{folder}/traffic")


def trailing_restart_recovery_job(spark: SparkSession, base_dir: str, restart_at: str = REPORT_MOMENT) -> DataFrame:
    """Rebuild the trailing view at a restart from the input the consumer group
    re-reads (its committed positions onward) and compare it with the view
    computed from the whole history, address by address."""
    return rebuilt_trailing_view(_messages(spark, base_dir), _commits(spark, base_dir),
                                 utc_instant(restart_at), "spark_consumer", S)


def jsonl_file_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the stored landing lines as a file stream, each file once (read
    files are remembered in the checkpoint), and return every line unchanged."""
    prepare_session(spark)
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{base_dir}/event_log_files.parquet")
    return _delivered(stream, "landing_copy")


def event_time_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event with each of the sliding event-time windows holding it."""
    return event_windows(_events(spark, base_dir), S)


def arrival_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event with each trailing tick that counts it."""
    return event_ticks(_events(spark, base_dir), S)


def blocklist_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged window groups as the store's rows: counts as INT (capped at the
    INT maximum), ratio as FLOAT, with the window they judge."""
    flagged = rules.flagged_windows(_events(spark, base_dir), S)
    return rules.blocklist_row(flagged).select("ip", "request_count", "click_view_ratio", "categories_count",
                                               "window_end")
