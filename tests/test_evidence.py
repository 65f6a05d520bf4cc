"""Evidence behind blocks and traffic without bots, against plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botwatch import jobs
from botwatch.operators import decode
from botwatch.sources.tables import read_table

import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def events(spark, base):
    return [{"t": brute.us(r["event_time"]), "a": brute.us(r["arrival_time"]), "ip": r["ip"], "cat": r["category_id"],
             "type": r["event_type"], "at": (r["partition"], r["offset"])}
            for r in decode.valid_events(read_table(spark, base, "event_messages")).collect()]


def test_block_evidence(spark, base, events):
    writes, by_ip = defaultdict(list), defaultdict(list)
    for r in read_table(spark, base, "blocklist_writes").collect():
        writes[r["ip"]].append(r.asDict() | {"written_at": brute.us(r["written_at"]), "window_end": r["window_end"] and brute.us(r["window_end"])})
    for e in events:
        by_ip[e["ip"]].append(e)
    want = set()
    for ip, own in writes.items():
        for start, end in brute.episodes(own):
            recorded = max((w for w in own if w["written_at"] <= start), key=brute.rank)["request_count"]
            seen = [e for e in by_ip[ip] if start - brute.ARRIVAL <= e["a"] < start and start - e["t"] < brute.LOOKBACK]
            n, clicks = len(seen), sum(e["type"] == "click" for e in seen)
            want.add((ip, start, end, recorded, n, len({e["cat"] for e in seen}), clicks, clicks / (n - clicks) if n > clicks else 0.0))
    got = [tuple(brute.us(x) if hasattr(x, "tzinfo") else x for x in r) for r in jobs.block_evidence_job(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[4] for r in got)


def test_bot_free_events(spark, base, events):
    messages = read_table(spark, base, "event_messages")
    value = {(r["partition"], r["offset"]): bytes(r["value"] or b"") for r in messages.collect()}
    flagged = {key for key, (n, cats, clicks, views) in brute.window_stats(events).items()
               if n > 20 or cats > 5 or (views and clicks // views > 5)}
    seen, want = set(), []
    for e in sorted(events, key=lambda e: (e["a"], e["at"])):
        if value[e["at"]] in seen:
            continue
        seen.add(value[e["at"]])
        first = e["t"] // brute.SLIDE * brute.SLIDE
        if not any((first - k * brute.SLIDE, e["ip"]) in flagged for k in range(20)):
            want.append(e["at"])
    got = jobs.bot_free_events_job(spark, base)
    assert got.columns == decode.VALID_EVENT_COLUMNS
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == sorted(want) and want


def test_every_message_has_one_cause(spark, base):
    from botwatch.plans.evidence import sorted_traffic
    messages = read_table(spark, base, "event_messages")
    causes = {r["cause"]: r["count"] for r in sorted_traffic(messages).groupBy("cause").count().collect()}
    assert sum(causes.values()) == messages.count()
    assert causes["undecodable"] == messages.count() - decode.valid_events(messages).count()
