"""Window and tick statistics against brute-force versions at sf0.01."""

import pytest
from pyspark.sql import functions as F

from botwatch.operators import decode
from botwatch.operators.trailing import arrival_window_stats, stats_by_ip
from botwatch.operators.windowed import stats_by_window_ip
from botwatch.sources.tables import read_table

import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(spark, data_root, request):
    import os
    return decode.valid_events(read_table(spark, os.path.join(data_root, request.param), "event_messages"))


@pytest.fixture(scope="module")
def py_events(events):
    rows = events.select("ip", F.unix_micros("event_time").alias("t"), F.unix_micros("arrival_time").alias("a"),
                         F.col("category_id").alias("cat"), F.col("event_type").alias("type")).collect()
    return [r.asDict() for r in rows]


def test_window_stats_match_brute_force(events, py_events):
    want = brute.window_stats(py_events)
    got = {(r["s"], r["ip"]): (r["request_count"], r["categories_count"], r["click_count"], r["view_count"])
           for r in stats_by_window_ip(events).select(F.unix_micros("window_start").alias("s"), "*").collect()}
    assert got == want


def test_window_estimates_within_bounds(events):
    st = stats_by_window_ip(events, categories="both").collect()
    errs = [abs(r["categories_estimate"] - r["categories_count"]) for r in st]
    assert all(e <= max(2, 0.1 * r["categories_count"]) for e, r in zip(errs, st))


def test_trailing_stats_match_brute_force(events, py_events):
    want = brute.trailing_stats(py_events)
    got = {(r["t"], r["ip"]): (r["request_count"], r["categories_count"], r["click_count"])
           for r in arrival_window_stats(events).select(F.unix_micros("tick").alias("t"), "*").collect()}
    assert got == want


def test_single_tick_equals_all_ticks(spark, events):
    from datetime import datetime, timezone
    tick = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
    one = {r["ip"]: tuple(r)[1:] for r in stats_by_ip(events, tick).collect()}
    allt = {r["ip"]: tuple(r)[2:] for r in arrival_window_stats(events).filter(F.col("tick") == F.lit(tick)).collect()}
    assert one == allt and one


def test_ranged_ticks_equal_all_ticks(events):
    from datetime import datetime, timezone
    lo = datetime(2026, 3, 2, 11, 50, tzinfo=timezone.utc)
    hi = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
    part = arrival_window_stats(events, ticks_from=lo, ticks_to=hi).collect()
    full = arrival_window_stats(events).filter((F.col("tick") >= F.lit(lo)) & (F.col("tick") <= F.lit(hi))).collect()
    assert sorted(map(tuple, part)) == sorted(map(tuple, full))


def test_rules_follow_settings(events, py_events):
    from botwatch.operators.rules import trailing_bot_rule, windowed_bot_rule
    from botwatch.settings import DetectorSettings
    s = DetectorSettings(max_requests=50, max_categories=10, max_ratio=2)
    win = brute.window_stats(py_events)
    want = {k for k, (n, c, k2, v) in win.items() if n > 50 or c > 10 or (v > 0 and k2 // v > 2)}
    got = {(r["s"], r["ip"]) for r in windowed_bot_rule(stats_by_window_ip(events), s)
           .select(F.unix_micros("window_start").alias("s"), "ip").collect()}
    assert got == want
    tick = brute.trailing_stats(py_events)
    ratio = lambda n, k: 0.0 if n == k else k / (n - k)
    want = {k for k, (n, c, k2) in tick.items() if n > 50 or c > 10 or ratio(n, k2) > 2}
    got = {(r["t"], r["ip"]) for r in trailing_bot_rule(arrival_window_stats(events), s)
           .select(F.unix_micros("tick").alias("t"), "ip").collect()}
    assert got == want
