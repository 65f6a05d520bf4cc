"""Totals of sliding windows from spans. All rows are made up for the tests."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from botwatch import jobs
from botwatch.operators.rules import flagged_windows, windowed_bot_rule
from botwatch.operators.spans import each_window, span_aggregates, span_totals
from botwatch.operators.trailing import arrival_window_stats
from botwatch.operators.windowed import stats_by_window_ip
from botwatch.plans.evidence import sorted_traffic
from botwatch.schemas import MESSAGE_SCHEMA

EVENTS = "partition int, offset long, arrival_time timestamp, ip string, event_time timestamp, category_id int, event_type string"
NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def _events(spark, counts):
    """``counts`` views of each address, ten seconds apart, of one category."""
    rows = [(0, i, NOON + timedelta(seconds=10 * i), ip, NOON + timedelta(seconds=10 * i), 7, "view")
            for ip, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, EVENTS)


def _operators(df):
    """Names in the physical plan, from the result down."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line.strip(" :+-*").split(" ")[0].split("(")[0] for line in plan.splitlines()]


def test_span_totals_equal_counting_each_window(spark):
    random, rows, want = Random(5), [], defaultdict(lambda: [0, 0, set()])
    for _ in range(400):
        ip, category, first = random.choice("ab"), random.randrange(4), random.randrange(-60, 60)
        last, n = first + random.randrange(5), random.randrange(1, 4)
        rows.append((ip, category, first, last, n, n - 1))
        for window in range(first, last + 1):
            total = want[ip, window]
            total[0], total[1] = total[0] + n, total[1] + n - 1
            total[2].add(category)
    df = spark.createDataFrame(rows, "ip string, category_id int, first long, last long, n long, clicks long")
    got = [tuple(r) for r in each_window(span_totals(df, ["n", "clicks"], 5), "w").select("ip", "w", "n", "clicks", "categories").collect()]
    assert sorted(got) == sorted((*key, n, clicks, len(seen)) for key, (n, clicks, seen) in want.items())


def test_span_aggregates_equal_counting_each_window(spark):
    random, want = Random(6), defaultdict(set)
    rows = [(random.choice("ab"), random.randrange(-60, 60), random.randrange(9)) for _ in range(60)]
    for ip, slot, value in rows:
        for window in range(slot - 4, slot + 1):
            want[ip, window].add(value)
    spans = span_aggregates(spark.createDataFrame(rows, "ip string, slot long, value int"), 5,
                            seen=lambda w: F.collect_set("value").over(w))
    got = [(r["ip"], r["w"], set(r["seen"])) for r in each_window(spans, "w").collect()]
    assert len(got) == len(want) and {(ip, w): seen for ip, w, seen in got} == want


@pytest.mark.parametrize("statistics", [stats_by_window_ip, arrival_window_stats, lambda ev: stats_by_window_ip(ev, categories="both"),
                                        ])
def test_single_windows_are_made_after_all_grouping(spark, statistics):
    """Rows copied for each window before they are sorted or grouped would take many times the input's memory."""
    operators = _operators(statistics(_events(spark, {"a": 3})))
    steps = [name for name in operators if name in ("Generate", "HashAggregate", "ObjectHashAggregate", "SortAggregate", "Window", "Sort", "Exchange")]
    assert steps[0] == "Generate" and "Window" in steps


def test_estimated_categories_are_never_broadcast(spark, tmp_path):
    """The sketches take few bytes, but the windows made from them do not."""
    payload = b'{"ip": "a", "unix_time": 1772452800000, "category_id": 7, "type": "view"}'
    messages = spark.createDataFrame([(None, payload, "incoming-events", 0, 1, NOON, 0)], MESSAGE_SCHEMA)
    messages.write.parquet(f"{tmp_path}/event_messages.parquet")
    found = jobs.approx_distinct_categories_job(spark, str(tmp_path))
    assert not [name for name in _operators(found) if name.startswith("Broadcast")]
    assert [(r["ip"], r["categories_estimate"], r["exact_categories"]) for r in found.collect()] == [("a", 1, 1)] * 20


def test_addresses_that_cannot_break_a_threshold_leave_before_their_windows_are_sorted(spark):
    found = flagged_windows(_events(spark, {"quiet": 20, "busy": 21}))
    steps = [name for name in _operators(found) if name in ("Generate", "Filter", "Window")]
    assert steps[:6] == ["Generate", "Filter", "Window"] * 2
    assert {(r["ip"], r["request_count"]) for r in found.collect()} == {("busy", 21)}


def test_flagged_windows_equal_the_rule_over_all_windows(spark):
    random, kinds = Random(8), ["click", "view", "other"]
    rows = [(0, i, NOON, f"address {random.randrange(30) ** 2 // 30}", NOON + timedelta(seconds=random.randrange(9000)),
             random.randrange(8), random.choices(kinds, [8, 1, 1])[0]) for i in range(900)]
    events = spark.createDataFrame(rows, EVENTS)
    want = windowed_bot_rule(stats_by_window_ip(events)).collect()
    assert want and sorted(flagged_windows(events).collect(), key=str) == sorted(want, key=str)


def test_billing_counts_windows_only_where_a_threshold_can_break(spark):
    payload = b'{"ip": "a", "unix_time": 1772452800000, "category_id": 7, "type": "click"}'
    traffic = sorted_traffic(spark.createDataFrame([(None, payload, "incoming-events", 0, 1, NOON, 0)], MESSAGE_SCHEMA))
    steps = [name for name in _operators(traffic) if name in ("Generate", "Filter", "Window")]
    assert "Window Generate Filter Window" in " ".join(steps)
    assert [r["cause"] for r in traffic.collect()] == ["kept"]
