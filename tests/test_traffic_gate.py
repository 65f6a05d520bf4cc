"""The blocklist enforced on live traffic, and traffic let through by an outage, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from botwatch import jobs
from botwatch.operators import decode
from botwatch.sources.tables import read_table
from botwatch.streaming.traffic_gate import  sortable

import brute

GAP = 3 * 86400


def _writes_by_ip(writes):
    by_ip = defaultdict(list)
    for w in writes.distinct().collect():
        by_ip[w["ip"]].append(w.asDict() | {"written_at": brute.us(w["written_at"]), "window_end": w["window_end"] and brute.us(w["window_end"])})
    return by_ip


def _split(events, writes):
    """Passed and blocked events by the definition."""
    by_ip, out = _writes_by_ip(writes), {False: Counter(), True: Counter()}
    for e in events:
        out[brute.blocked(by_ip[e["ip"]], brute.us(e["arrival_time"]))][tuple(e)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_event_passes_or_is_set_aside(spark, data_root, name):
    base = os.path.join(data_root, name)
    events = decode.valid_events(read_table(spark, base, "event_messages")).collect()
    want = _split(events, read_table(spark, base, "blocklist_writes"))
    assert Counter(tuple(r) for r in jobs.live_traffic_filter_job(spark, base).collect()) == want[False]
    refused = sum(want[True].values())
    assert refused == sum(r["events"] for r in jobs.clicks_from_blocked_ips_job(spark, base).collect()) > 0


def test_ratios_sort_as_in_spark():
    ordered = [None, float("-inf"), -1.5, 0.0, 1e-30, 0.5, 7.0, float("inf"), float("nan")]
    keys = [sortable(x) for x in ordered]
    assert keys == sorted(set(keys)) and sortable(-0.0) == sortable(0.0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outage_exposure(spark, data_root, name):
    base = os.path.join(data_root, name)
    stop, restart = (brute.us(datetime(2026, 3, 2, h, tzinfo=timezone.utc)) for h in (12, 14))
    events = decode.valid_events(read_table(spark, base, "event_messages")).collect()
    latest = {}
    for c in read_table(spark, base, "offset_commits").where("group_id = 'spark_consumer'").collect():
        if c["committed_at"] is not None and brute.us(c["committed_at"]) <= stop:
            latest[c["partition"]] = max(latest.get(c["partition"], (0, 0)), (brute.us(c["committed_at"]), c["committed_offset"]))

    def flags(rows):
        made = [{"t": brute.us(e["event_time"]), "a": a, "ip": e["ip"], "cat": e["category_id"], "type": e["event_type"]} for e, a in rows]
        return {(tick, ip) for (tick, ip), (n, cats, clicks) in brute.trailing_stats(made).items()
                if n > 20 or cats > 5 or (n > clicks and clicks / (n - clicks) > 5)}

    def blocks(found):
        by_ip = defaultdict(list)
        for tick, ip in found:
            by_ip[ip].append(tick)
        return lambda ip, at: any(tick <= at < tick + 600 * brute.US for tick in by_ip[ip])

    steady = flags([(e, brute.us(e["arrival_time"])) for e in events])
    again = flags([(e, max(brute.us(e["arrival_time"]), restart)) for e in events if e["offset"] >= latest.get(e["partition"], (0, 0))[1]])
    is_steady, is_stopped = blocks(steady), blocks({f for f in steady if f[0] <= stop} | again)
    want = defaultdict(list)
    for e in events:
        at = brute.us(e["arrival_time"])
        if is_steady(e["ip"], at) and not is_stopped(e["ip"], at):
            want[e["ip"]].append(e)
    got = {r["ip"]: tuple(r)[1:] for r in jobs.detector_outage_exposure_job(spark, base).collect()}
    assert got == {ip: (len(rows), sum(e["event_type"] == "click" for e in rows), min(e["arrival_time"] for e in rows), max(e["arrival_time"] for e in rows))
                   for ip, rows in want.items()}
    assert got
