"""Report jobs against plain-Python versions over the same decoded events,
on the stored sf0.01 tables and on the odd copy with nulls and repeats."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from botwatch import jobs
from botwatch.operators import decode
from botwatch.sources.tables import read_table

import brute

US = 1_000_000
NOON = int(datetime(2026, 3, 2, 12, tzinfo=timezone.utc).timestamp()) * US


def _us(ts):
    return None if ts is None else int(ts.replace(tzinfo=timezone.utc).timestamp()) * US + ts.microsecond


def _floor(x, d):
    return x - x % d


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def ev(spark, base):
    rows = decode.valid_events(read_table(spark, base, "event_messages")).collect()
    return [dict(r.asDict(), t=_us(r["event_time"]), a=_us(r["arrival_time"])) for r in rows]


def _collect(df):
    return [r.asDict() for r in df.collect()]


def test_top_ips(spark, base, ev):
    c = Counter(e["ip"] for e in ev)
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = sorted(_collect(jobs.top_ips_by_requests_job(spark, base)), key=lambda r: r["rank"])
    assert [(r["ip"], r["events"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 21))
    clicks = Counter(e["ip"] for e in ev if e["event_type"] == "click")
    assert all(r["clicks"] == clicks[r["ip"]] for r in got)


def test_activity_summary(spark, base, ev):
    by = defaultdict(list)
    for e in ev:
        by[e["ip"]].append(e)
    got = {r["ip"]: r for r in _collect(jobs.ip_activity_summary_job(spark, base))}
    assert set(got) == set(by)
    for ip, es in by.items():
        r = got[ip]
        clicks = sum(e["event_type"] == "click" for e in es)
        views = sum(e["event_type"] == "view" for e in es)
        assert (r["events"], r["clicks"], r["views"], r["other_types"]) == (len(es), clicks, views, len(es) - clicks - views)
        assert r["categories"] == len({e["category_id"] for e in es})
        assert _us(r["first_event"]) == min(e["t"] for e in es) and _us(r["last_arrival"]) == max(e["a"] for e in es)


def test_traffic_per_minute_and_categories(spark, base, ev):
    want = defaultdict(lambda: [0, set()])
    for e in ev:
        act = e["event_type"] if e["event_type"] in ("click", "view") else "other"
        w = want[(_floor(e["t"], 60 * US), act)]
        w[0] += 1
        w[1].add(e["ip"])
    got = {(_us(r["minute"]), r["action"]): (r["events"], r["addresses"])
           for r in _collect(jobs.traffic_per_minute_job(spark, base))}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    cats = defaultdict(lambda: [0, 0, 0, set()])
    for e in ev:
        c = cats[e["category_id"]]
        c[0] += 1
        c[1] += e["event_type"] == "click"
        c[2] += e["event_type"] == "view"
        c[3].add(e["ip"])
    got = {r["category_id"]: (r["events"], r["clicks"], r["views"], r["addresses"])
           for r in _collect(jobs.category_traffic_job(spark, base))}
    assert got == {k: (a, b, c, len(d)) for k, (a, b, c, d) in cats.items()}


def test_approximate_reports(spark, base, ev):
    hours = defaultdict(set)
    n = Counter()
    for e in ev:
        h = _floor(e["t"], 3600 * US)
        hours[h].add(e["ip"])
        n[h] += 1
    for r in _collect(jobs.approx_distinct_ips_per_hour_job(spark, base)):
        h = _us(r["hour"])
        exact = len(hours[h])
        assert r["events"] == n[h]
        tol = 0.05 * exact if exact >= 1000 else max(2, 0.1 * exact)
        assert abs(r["addresses_estimate"] - exact) <= tol
    total = len(ev)
    counts = Counter(e["ip"] for e in ev)
    got = {r["ip"]: r["events_estimate"] for r in _collect(jobs.approx_top_talkers_job(spark, base))}
    for ip, c in counts.items():
        if c >= 0.005 * total:
            assert ip in got
        if c < 0.004 * total:
            assert ip not in got
    assert all(counts[ip] <= est <= counts[ip] + 0.001 * total for ip, est in got.items())


def test_clock_jobs(spark, base, ev):
    assert {(r["partition"], r["offset"]) for r in _collect(jobs.drop_future_events_job(spark, base))} == \
        {(e["partition"], e["offset"]) for e in ev if e["t"] < NOON}
    assert {(r["partition"], r["offset"]) for r in _collect(jobs.fresh_events_job(spark, base))} == \
        {(e["partition"], e["offset"]) for e in ev if NOON - e["t"] < 600 * US}
    got = {(r["partition"], r["offset"]): (r["age_ms"], r["arrival_lag_ms"]) for r in _collect(jobs.event_age_job(spark, base))}
    assert got == {(e["partition"], e["offset"]): ((NOON - e["t"]) // 1000, (e["a"] - e["t"]) // 1000) for e in ev}
    lag = defaultdict(list)
    for e in ev:
        lag[(e["partition"], _floor(e["a"], 3600 * US))].append(e["a"] - e["t"])
    got = {(r["partition"], _us(r["hour"])): (r["events"], r["late_events"], r["future_events"], r["max_lag_ms"], r["min_lag_ms"])
           for r in _collect(jobs.arrival_lag_report_job(spark, base))}
    assert got == {k: (len(v), sum(x > 660 * US for x in v), sum(x < 0 for x in v), max(v) // 1000, min(v) // 1000)
                   for k, v in lag.items()}


def test_reject_rate(spark, base):
    d = _collect(decode.decode_events(read_table(spark, base, "event_messages")).select(
        "partition", "arrival_time", "is_valid"))
    want = defaultdict(lambda: [0, 0])
    for r in d:
        w = want[(r["partition"], _floor(_us(r["arrival_time"]), 3600 * US))]
        w[0] += 1
        w[1] += not r["is_valid"]
    got = {(r["partition"], _us(r["hour"])): (r["messages"], r["rejected"])
           for r in _collect(jobs.reject_rate_by_hour_job(spark, base))}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_file_line_quality(spark, base):
    lines = _collect(read_table(spark, base, "event_log_files"))
    valid = {(r["path"], r["line_no"]): r["is_valid"] for r in _collect(jobs.file_events_decode_job(spark, base))}
    by = defaultdict(list)
    for r in lines:
        by[r["path"]].append(r)
    got = {r["path"]: r for r in _collect(jobs.file_line_quality_job(spark, base))}
    for path, ls in by.items():
        ls.sort(key=lambda r: r["line_no"])
        seen, rep = set(), 0
        for r in ls:
            rep += r["value"] in seen
            seen.add(r["value"])
        g = got[path]
        assert g["lines"] == len(ls)
        assert g["blank"] == sum(r["value"].strip(" \t\r") == "" for r in ls)
        assert g["invalid"] == sum(not valid[(path, r["line_no"])] for r in ls)
        assert g["repeated"] == rep
        assert g["last_line_valid"] == valid[(path, ls[-1]["line_no"])]


def test_percentiles(spark, base):
    from botwatch.operators.windowed import stats_by_window_ip
    counts = sorted(r[0] for r in stats_by_window_ip(decode.valid_events(read_table(spark, base, "event_messages")))
                    .select("request_count").collect())
    n = len(counts)
    for r in _collect(jobs.request_count_percentiles_job(spark, base)):
        assert r["groups"] == n
        target = r["q"] * n
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert any(abs(k - target) <= 0.001 * n + 1 for k in (min(ranks), max(ranks))) or \
            min(ranks) - 1 <= target <= max(ranks)


def test_address_case_variants(spark, base, ev):
    spell = defaultdict(Counter)
    for e in ev:
        spell[e["ip"].lower()][e["ip"]] += 1
    want = {(f, ip): (len(c), n) for f, c in spell.items() if len(c) > 1 for ip, n in c.items()}
    got = {(r["folded"], r["ip"]): (r["spellings"], r["events"]) for r in _collect(jobs.address_case_variants_job(spark, base))}
    assert got == want


def test_frequent_addresses_bounds_small_k(spark):
    from botwatch.operators.heavy_hitters import frequent_addresses
    # Made-up traffic: a few heavy senders among many light ones, spread over tasks.
    rows = [("hot",)] * 400 + [("warm",)] * 120 + [(f"u{i}",) for i in range(2000)] + [("mild",)] * 60
    df = spark.createDataFrame(rows, "ip string").repartition(6)
    n, k = len(rows), 40
    truth = Counter(r[0] for r in rows)
    got = {r["ip"]: r["events_estimate"] for r in frequent_addresses(df, 0.04, k).collect()}
    assert "hot" in got and "warm" in got
    for ip, est in got.items():
        assert truth[ip] <= est <= truth[ip] + n / (k + 1)
    assert all(ip in got for ip, c in truth.items() if c >= 0.04 * n)


def test_category_sketches_merge_into_windows_and_spans(spark, base, ev):
    from botwatch.operators.sketches import category_sketches, span_categories
    windows = brute.window_stats([e | {"cat": e["category_id"], "type": e["event_type"]} for e in ev])
    rows = {(_us(r["window_start"]), r["ip"]): r for r in _collect(jobs.approx_distinct_categories_job(spark, base))}
    assert set(rows) == set(windows)
    for key, (_, exact, _, _) in windows.items():
        assert rows[key]["exact_categories"] == exact and abs(rows[key]["categories_estimate"] - exact) <= max(2, 0.1 * exact)
    hours = defaultdict(set)
    for e in ev:
        hours[e["t"] // (3600 * US), e["ip"]].add(e["category_id"])
    sketches = category_sketches(decode.valid_events(read_table(spark, base, "event_messages")))
    got = {(r["first_slot"] // 120, r["ip"]): r["categories_estimate"] for r in _collect(span_categories(sketches, 120))}
    assert set(got) == set(hours) and all(abs(got[k] - len(v)) <= max(2, 0.1 * len(v)) for k, v in hours.items())


def test_duplicate_deliveries(spark, base):
    copies = defaultdict(list)
    for r in read_table(spark, base, "event_messages").where("value IS NOT NULL").collect():
        copies[bytes(r["value"])].append(r)
    want = {v: (len(m), min(r["timestamp"] for r in m), max(r["timestamp"] for r in m), len({r["partition"] for r in m}))
            for v, m in copies.items() if len(m) > 1}
    rows = jobs.duplicate_deliveries_job(spark, base).collect()
    assert len(rows) == len(want) and {bytes(r["value"]): tuple(r)[1:] for r in rows} == want
