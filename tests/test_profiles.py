"""Cross-profile analyses and detector outputs against brute-force versions
built from the definitions (tests/brute.py), at sf0.01."""

import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from botwatch import jobs
from botwatch.operators import decode
from botwatch.sources.tables import read_table

import brute

US = 1_000_000
NOON = int(datetime(2026, 3, 2, 12, tzinfo=timezone.utc).timestamp()) * US
INT_MAX = 2**31 - 1


def _us(ts):
    return None if ts is None else int(ts.replace(tzinfo=timezone.utc).timestamp()) * US + ts.microsecond


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def ev(spark, base):
    rows = decode.valid_events(read_table(spark, base, "event_messages")).select(
        "partition", "offset", "ip", F.unix_micros("event_time").alias("t"), F.unix_micros("arrival_time").alias("a"),
        F.col("category_id").alias("cat"), F.col("event_type").alias("type")).collect()
    return [r.asDict() for r in rows]


@pytest.fixture(scope="module")
def windows(ev):
    return brute.window_stats(ev)


@pytest.fixture(scope="module")
def ticks(ev):
    return brute.trailing_stats(ev)


def w_flag(n, c, k, v, mr=20, mc=5, mq=5):
    return n > mr or c > mc or (v > 0 and k // v > mq)


def t_ratio(n, k):
    return 0.0 if n == k else k / (n - k)


def t_flag(n, c, k):
    return n > 20 or c > 5 or t_ratio(n, k) > 5


def test_windowed_rule_and_profile(spark, base, windows):
    flagged = {k: v for k, v in windows.items() if w_flag(*v)}
    got = {(_us(r["window_start"]), r["ip"]) for r in jobs.windowed_bot_rule_job(spark, base).collect()}
    assert got == set(flagged)
    prof = defaultdict(lambda: [0, 0, 0, 0, None, None, 0])
    for (s, ip), (n, c, k, v) in flagged.items():
        p = prof[ip]
        p[0] += 1
        p[1] += n > 20
        p[2] += c > 5
        p[3] += v > 0 and k // v > 5
        end = s + 600 * US
        p[4] = end if p[4] is None else min(p[4], end)
        p[5] = end if p[5] is None else max(p[5], end)
        p[6] = max(p[6], n)
    got = {r["ip"]: [r["flagged_windows"], r["by_requests"], r["by_categories"], r["by_ratio"],
                     _us(r["first_window_end"]), _us(r["last_window_end"]), r["max_request_count"]]
           for r in jobs.ip_rule_profile_job(spark, base).collect()}
    assert got == {k: v for k, v in prof.items()}


def test_threshold_sweep(spark, base, windows):
    got = {(r["max_requests"], r["max_categories"], r["max_ratio"]): (r["flagged_groups"], r["flagged_ips"])
           for r in jobs.threshold_sweep_job(spark, base).collect()}
    assert len(got) == 36
    for (mr, mc, mq), (g, i) in got.items():
        hit = [k for k, v in windows.items() if w_flag(*v, mr, mc, mq)]
        assert (g, i) == (len(hit), len({ip for _, ip in hit}))


def test_flag_reasons_and_disagreement(spark, base, windows, ticks):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (s, ip), (n, c, k, v) in windows.items():
        if w_flag(n, c, k, v):
            rs = [n > 20, c > 5, v > 0 and k // v > 5]
            w = want[("windowed", (s + 600 * US) - (s + 600 * US) % (3600 * US))]
            w[0] += 1; w[1] += rs[0]; w[2] += rs[1]; w[3] += rs[2]; w[4] += sum(rs) == 1
    for (t, ip), (n, c, k) in ticks.items():
        if t_flag(n, c, k):
            rs = [n > 20, c > 5, t_ratio(n, k) > 5]
            w = want[("trailing", t - t % (3600 * US))]
            w[0] += 1; w[1] += rs[0]; w[2] += rs[1]; w[3] += rs[2]; w[4] += sum(rs) == 1
    got = {(r["profile"], _us(r["hour"])): [r["flagged"], r["by_requests"], r["by_categories"], r["by_ratio"],
                                            r["single_rule"]] for r in jobs.flag_reason_breakdown_job(spark, base).collect()}
    assert got == dict(want)
    tf = {k for k, v in ticks.items() if t_flag(*v)}
    wf = {(s + 600 * US, ip) for (s, ip), v in windows.items() if w_flag(*v)}
    got = {(_us(r["tick"]), r["ip"]): (r["trailing_flagged"], r["windowed_flagged"])
           for r in jobs.profile_disagreement_job(spark, base).collect()}
    assert got == {k: (k in tf, k in wf) for k in tf ^ wf}


def test_trailing_detector_and_latency(spark, base, ev, ticks):
    last = max(e["a"] for e in ev)
    want = {(t, ip): (min(n, INT_MAX), min(c, INT_MAX)) for (t, ip), (n, c, k) in ticks.items()
            if t_flag(n, c, k) and t <= last}
    got = {(_us(r["window_end"]), r["ip"]): (r["request_count"], r["categories_count"])
           for r in jobs.trailing_bot_detector_job(spark, base).collect()}
    assert got == want
    first_flag = {}
    for (t, ip), v in ticks.items():
        if t_flag(*v):
            first_flag[ip] = min(first_flag.get(ip, t), t)
    first_ev = {}
    for e in ev:
        first_ev[e["ip"]] = min(first_ev.get(e["ip"], e["a"]), e["a"])
    got = {r["ip"]: r["latency_ms"] for r in jobs.detection_latency_job(spark, base).collect()}
    assert got == {ip: (f - first_ev[ip]) // 1000 for ip, f in first_flag.items()}


def test_blocked_at_from_events(spark, base, windows, ticks):
    want = {}
    for profile, rows in (("trailing", {(t, ip): (n, c) for (t, ip), (n, c, k) in ticks.items() if t_flag(n, c, k)}),
                          ("windowed", {(s + 600 * US, ip): (n, c) for (s, ip), (n, c, k, v) in windows.items()
                                        if w_flag(n, c, k, v)})):
        cur = {}
        for (w, ip), (n, c) in rows.items():
            if w <= NOON and (ip not in cur or (w, n) > cur[ip][:2]):
                cur[ip] = (w, n, c)
        for ip, (w, n, c) in cur.items():
            if NOON < w + 600 * US:
                want[(profile, ip)] = (w, n, c)
    got = {(r["profile"], r["ip"]): (_us(r["window_end"]), r["request_count"], r["categories_count"])
           for r in jobs.blocked_at_from_events_job(spark, base).collect()}
    assert got == want


def test_bot_traffic_share(spark, base, ev, windows):
    flagged = {ip for (s, ip), v in windows.items() if w_flag(*v)}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for e in ev:
        w = want[e["t"] - e["t"] % (3600 * US)]
        w[0] += 1
        w[1] += e["ip"] in flagged
        w[2] += e["type"] == "click"
        w[3] += e["ip"] in flagged and e["type"] == "click"
    got = {_us(r["hour"]): [r["events"], r["flagged_events"], r["clicks"], r["flagged_clicks"]]
           for r in jobs.bot_traffic_share_job(spark, base).collect()}
    assert got == dict(want)


def test_replay_outputs(spark, base, ev):
    final, emissions = brute.windowed_replay(ev)
    last = {}
    for be, s, ip, n, c, k, v in emissions:
        if (s, ip) not in last or be > last[(s, ip)][0]:
            last[(s, ip)] = (be, n, c, 0.0 if v == 0 else float(k // v))
    got = {(_us(r["window_end"]) - 600 * US, r["ip"]): (_us(r["written_at"]), r["request_count"],
                                                          r["categories_count"], r["click_view_ratio"])
           for r in jobs.windowed_bot_detector_exact_job(spark, base).collect()}
    assert got == last
    approx = {(_us(r["window_end"]) - 600 * US, r["ip"]): r for r in jobs.windowed_bot_detector_job(spark, base).collect()}
    exact_only = set(last) ^ set(approx)
    for key in exact_only:
        n_c = final[key]
        assert n_c[1] in range(3, 9)  # groups differing only through an estimate near the threshold
    for key in set(last) & set(approx):
        assert abs(approx[key]["categories_count"] - last[key][2]) <= max(2, 0.1 * last[key][2])
    cur = {}
    for be, s, ip, n, c, k, v in emissions:
        if be <= NOON and (ip not in cur or (be, n, s + 600 * US) > cur[ip][:3]):
            cur[ip] = (be, n, s + 600 * US)
    want = {ip: x for ip, x in cur.items() if NOON < x[0] + 600 * US}
    got = {r["ip"]: (_us(r["written_at"]), r["request_count"], _us(r["window_end"]))
           for r in jobs.windowed_stream_blocklist_at_job(spark, base).collect()}
    assert got == want


def test_late_event_loss(spark, base, ev):
    batches = defaultdict(list)
    for e in ev:
        batches[e["a"] // (30 * US)].append(e)
    max_kept = None
    want = defaultdict(lambda: [0, 0, 0])
    for b in sorted(batches):
        now = (b + 1) * 30 * US
        wm = None if max_kept is None else max_kept - 660 * US
        bm = None
        for e in batches[b]:
            w = want[(e["partition"], e["a"] - e["a"] % (3600 * US))]
            w[0] += 1
            if e["t"] >= now:
                w[2] += 1
                continue
            bm = e["t"] if bm is None else max(bm, e["t"])
            last_end = (e["t"] - e["t"] % (30 * US)) + 600 * US
            if wm is not None and last_end <= wm:
                w[1] += 1
        if bm is not None:
            max_kept = bm if max_kept is None else max(max_kept, bm)
    got = {(r["partition"], _us(r["hour"])): [r["events"], r["lost_late"], r["lost_future"]]
           for r in jobs.late_event_loss_job(spark, base).collect()}
    assert got == dict(want)
