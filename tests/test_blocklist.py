"""Blocklist resolution and episodes against the definition of B(ip, t)."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from botwatch.operators import blocklist
from botwatch.sources.tables import read_table

import brute

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = ("ip string, request_count int, click_view_ratio float, categories_count int, written_at timestamp, "
          "ttl_seconds int, window_end timestamp, detector string, batch_id long")


def _writes(spark, rows):
    full = [(ip, n, 1.0, 3, T0 + timedelta(seconds=w), ttl, T0 + timedelta(seconds=we), "windowed", 1)
            for ip, w, we, n, ttl in rows]
    return spark.createDataFrame(full, SCHEMA)


# Made-up writes: (address, written_at s, window_end s, request_count, ttl s).
UPSERT = [("a", 0, 30, 25, 600), ("a", 300, 330, 21, 600), ("b", 0, 30, 30, 600),
          ("c", 0, 30, 22, 600), ("c", 0, 60, 21, 600)]


@pytest.mark.parametrize("as_of,want", [(299, {"a": 25, "b": 30, "c": 22}), (599, {"a": 21, "b": 30, "c": 22}),
                                        (600, {"a": 21}), (900, {})])
def test_upsert_and_expiry(spark, as_of, want):
    w = _writes(spark, UPSERT)
    w = w.unionByName(w)
    got = {r["ip"]: r["request_count"] for r in blocklist.blocklist_at(w, T0 + timedelta(seconds=as_of)).collect()}
    assert got == want


def test_shorter_ttl_ends_block(spark):
    w = _writes(spark, [("a", 0, 30, 25, 1200), ("a", 100, 130, 25, 60)])
    assert blocklist.blocklist_at(w, T0 + timedelta(seconds=200)).count() == 0
    ep = blocklist.block_episodes(w).collect()
    assert [(r["block_start"], r["block_end"], r["writes"]) for r in ep] == [
        (T0.replace(tzinfo=None), (T0 + timedelta(seconds=160)).replace(tzinfo=None), 2)]


def _us(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_episodes_match_definition(spark, sf001):
    writes = read_table(spark, sf001, "blocklist_writes")
    by_ip = defaultdict(list)
    for r in writes.collect():
        d = r.asDict()
        d["written_at"] = _us(d["written_at"])
        d["window_end"] = None if d["window_end"] is None else _us(d["window_end"])
        by_ip[d["ip"]].append(d)
    want = {(ip, s, e) for ip, ws in by_ip.items() for s, e in brute.episodes(ws)}
    got = {(r["ip"], _us(r["block_start"]), _us(r["block_end"])) for r in blocklist.block_episodes(writes).collect()}
    assert got == want and got


def test_scan_matches_definition(spark, sf001):
    writes = read_table(spark, sf001, "blocklist_writes")
    by_ip = defaultdict(list)
    for r in writes.collect():
        d = r.asDict()
        d["written_at"] = _us(d["written_at"])
        by_ip[d["ip"]].append(d)
    for hour in (3, 9, 12, 18):
        t = datetime(2026, 3, 2, hour, tzinfo=timezone.utc)
        want = {ip for ip, ws in by_ip.items() if brute.blocked(ws, _us(t))}
        got = {r["ip"] for r in blocklist.blocklist_at(writes, t).collect()}
        assert got == want


def test_timeline_matches_episodes(spark, sf001):
    writes = read_table(spark, sf001, "blocklist_writes")
    ep = blocklist.block_episodes(writes)
    start, end = datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 3, tzinfo=timezone.utc)
    tl = blocklist.blocked_count_timeline(ep, spark, start, end).collect()
    assert len(tl) == 2881
    eps = [(_us(r["block_start"]), _us(r["block_end"])) for r in ep.collect()]
    for r in tl[::97]:
        t = _us(r["tick"])
        assert r["blocked_ips"] == sum(1 for s, e in eps if s <= t < e)


def test_traffic_while_blocked(spark, sf001):
    from botwatch.operators import decode
    writes = read_table(spark, sf001, "blocklist_writes")
    ev = decode.valid_events(read_table(spark, sf001, "event_messages"))
    ep = blocklist.block_episodes(writes)
    eps = defaultdict(list)
    for r in ep.collect():
        eps[r["ip"]].append((_us(r["block_start"]), _us(r["block_end"])))
    want = defaultdict(lambda: [0, 0, 0])
    for r in ev.select("ip", F.unix_micros("arrival_time").alias("a"), "event_type").collect():
        if any(s <= r["a"] < e for s, e in eps.get(r["ip"], [])):
            w = want[r["ip"]]
            w[0] += 1
            w[1] += r["event_type"] == "click"
            w[2] += r["event_type"] == "view"
    got = {r["ip"]: [r["events"], r["clicks"], r["views"]]
           for r in blocklist.traffic_while_blocked(ev, ep).collect()}
    assert got == dict(want)


def test_commit_regressions_across_buckets(spark):
    from botwatch.operators.offsets import commit_regressions
    # Made-up commits: the regression at 02:00 is only visible against an earlier hour.
    rows = [("g", "t", 0, 100, T0 + timedelta(minutes=10), None), ("g", "t", 0, 300, T0 + timedelta(minutes=50), None),
            ("g", "t", 0, 250, T0 + timedelta(hours=2), None), ("g", "t", 0, 400, T0 + timedelta(hours=2, minutes=1), None),
            ("g", "t", 0, 350, T0 + timedelta(hours=2, minutes=2), None), ("g", "t", 1, 5, T0, None)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, "
                                     "committed_at timestamp, metadata string")
    got = sorted((r["committed_offset"], r["previous_max"]) for r in commit_regressions(df).collect())
    assert got == [(250, 300), (350, 400)]


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_episodes_do_not_depend_on_buckets(spark, sf001, bucket):
    writes = read_table(spark, sf001, "blocklist_writes")
    a = sorted(map(tuple, blocklist.block_episodes(writes, bucket).collect()))
    b = sorted(map(tuple, blocklist.block_episodes(writes, "year").collect()))
    assert a == b and a


def test_episode_spanning_buckets(spark):
    # Made-up writes every 5 minutes for three hours keep one address blocked throughout.
    rows = [("a", 100 * 60 + 300 * i, 0, 25, 600) for i in range(36)]
    ep = blocklist.block_episodes(_writes(spark, rows)).collect()
    assert len(ep) == 1 and ep[0]["writes"] == 36


def test_nulls_rank_lowest_and_stay_null(spark):
    # Made-up writes: ties on written_at and request_count are broken by window_end,
    # where a null ranks lowest; a winner's null categories_count stays null.
    w = T0 + timedelta(seconds=10)
    rows = [("a", 25, 1.0, 3, w, 600, None, "windowed", 1),
            ("a", 25, 1.0, 3, w, 600, T0 + timedelta(seconds=30), "windowed", 1),
            ("b", 25, 1.0, None, w, 600, None, "trailing", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["ip"]: r for r in blocklist.blocklist_upsert(df).collect()}
    assert got["a"]["window_end"] is not None
    assert got["b"]["categories_count"] is None and got["b"]["window_end"] is None
    assert blocklist.blocklist_at(df, T0 + timedelta(seconds=609)).count() == 2
    assert blocklist.blocklist_at(df, T0 + timedelta(seconds=610)).count() == 0
