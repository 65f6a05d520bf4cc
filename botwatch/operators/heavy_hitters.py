"""Frequent addresses in bounded memory: mergeable Misra-Gries summaries.

Each task reads its events in Arrow batches and keeps at most ``k`` counters.
A batch's counts are added to the counters; when more than ``k`` remain, the
``(k+1)``-th largest count is subtracted from all of them and the
non-positive ones are dropped. The amounts subtracted in a task add up to at
most ``n / (k + 1)`` for its ``n`` events, and an address's true count in the
task is at most its counter plus that total. Summing counters and totals over
tasks therefore gives, for every address that appears in some summary, an
estimate that is never below the true count and at most ``N / (k + 1)``
above it; an address found in no summary has at most ``N / (k + 1)`` events.
Only the summaries (at most ``k + 1`` rows per task) leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "ip string, counter long, decrement long, events long"


def _merge(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def summarize(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one task's ``ip`` column."""
    counters = pd.Series(dtype="int64")
    decrement = 0
    events = 0
    for pdf in batches:
        ips = pdf["ip"]
        events += len(ips)
        batch = ips.value_counts()
        counters = counters.add(batch, fill_value=0).astype("int64")
        counters, cut = _merge(counters, k)
        decrement += cut
    out = pd.DataFrame({"ip": counters.index.astype(object), "counter": counters.values.astype("int64"),
                        "decrement": 0, "events": 0})
    tail = pd.DataFrame({"ip": [None], "counter": [0], "decrement": [decrement], "events": [events]})
    yield pd.concat([out, tail], ignore_index=True)


def frequent_addresses(events: DataFrame, share: float, k: int = 1000) -> DataFrame:
    """Addresses estimated to send at least ``share`` of all events, with
    estimates between the true count and the true count plus ``N / (k + 1)``.

    With ``k + 1 >= 1 / slack`` every address above ``share`` is reported and
    none below ``share - slack``.
    """
    summaries = events.select("ip").mapInPandas(lambda it: summarize(it, k), SUMMARY_SCHEMA)
    totals = summaries.filter(F.col("ip").isNull()).agg(
        F.sum("decrement").alias("slack"), F.sum("events").alias("n"))
    counters = summaries.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.sum("counter").alias("c"))
    est = counters.crossJoin(F.broadcast(totals)).withColumn("events_estimate", F.col("c") + F.col("slack"))
    return est.filter(F.col("events_estimate") >= F.col("n") * F.lit(share)).select("ip", "events_estimate")
