"""Live streams against their batch counterparts, on made-up input.

All events, addresses and store writes below are invented for the tests.
"""

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from botwatch.operators import blocklist, decode
from botwatch.operators.decode import VALID_EVENT_COLUMNS
from botwatch.schemas import MESSAGE_SCHEMA

import brute

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T0_MS = int(T0.timestamp() * 1000)


def _message(i, ip, t_ms, arrival, cat=1000, kind="view", partition=0):
    payload = json.dumps({"unix_time": t_ms, "category_id": cat, "ip": ip, "type": kind})
    return (None, bytearray(payload.encode()), "incoming-events", partition, i, arrival, 1)


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    time.sleep(0.05)


def _live_blocklist(spark, writes, folder, parts, **options):
    """The live blocklist after ``parts`` of ``writes``, with a stop before each part."""
    from botwatch.streaming.blocklist_view import start_live_blocklist, write_log_stream
    for k, part in enumerate(parts):
        writes.filter(part).coalesce(1).write.parquet(f"{folder}/writes/part{k}")
        start_live_blocklist(write_log_stream(spark, f"{folder}/writes"), f"{folder}/state", bounded=True, **options).awaitTermination()
    return f"{folder}/state"


@pytest.mark.parametrize("order", ["in order", "mixed", "newest first"])
def test_live_blocklist_equals_scan_and_forgets_expired_writes(spark, sf001, tmp_path, order):
    from botwatch.sources.tables import read_table
    from botwatch.streaming.blocklist_view import kept_writes, live_blocklist
    writes = read_table(spark, sf001, "blocklist_writes")
    quarter = F.floor(F.hour("written_at") / 6) if order != "mixed" else F.col("batch_id") % 4
    state = _live_blocklist(spark, writes, tmp_path, [quarter == k for k in (3, 2, 1, 0)[::1 if order == "newest first" else -1]], longest_ttl=1200)
    as_of = writes.agg(F.max("written_at")).collect()[0][0].replace(tzinfo=timezone.utc)
    want = blocklist.blocklist_at(writes, as_of)
    assert sorted(live_blocklist(spark, state).collect()) == sorted(want.collect())
    assert kept_writes(spark, state).where(F.col("written_at") < as_of - timedelta(seconds=2 * 1200)).isEmpty()
    assert kept_writes(spark, state).count() < writes.select("ip").distinct().count()


def test_late_write_with_long_ttl_does_not_bring_back_an_address(spark, tmp_path):
    from botwatch.streaming.blocklist_view import live_blocklist
    day = 86400
    # Made-up writes: (part, ip, written_at in days, ttl). The older write of "a" would last until day 4.
    made = [(0, "a", 1.0, 600), (0, "b", 3.5, 600), (1, "a", 0.5, 7 * day // 2), (1, "c", 3.5, 600), (1, "d", None, 600), (1, "e", 3.4, None)]
    writes = spark.createDataFrame([(part, ip, None if at is None else T0 + timedelta(days=at), 30, ttl) for part, ip, at, ttl in made],
                                   "part int, ip string, written_at timestamp, request_count int, ttl_seconds int")
    state = _live_blocklist(spark, writes, tmp_path, [F.col("part") == 0, F.col("part") == 1], longest_ttl=4 * day)
    assert sorted(r["ip"] for r in live_blocklist(spark, state).collect()) == ["b", "c"]
    with pytest.raises(Exception, match="the write for a lasts 302400 seconds"):
        _live_blocklist(spark, writes, tmp_path / "short", [F.lit(True)], longest_ttl=day)


def test_landing_folder_stream(spark, tmp_path):
    from botwatch.sources.landing import read_landing_folder, stream_landing_folder
    folder = tmp_path / "landing" / "hour=00"
    os.makedirs(folder)
    # Made-up file contents with a byte-order mark, carriage returns, a blank line and no final newline.
    (folder / "a.jsonl").write_bytes('﻿{"x": 1}\r\n\r\n{"x": 2}\r\n'.encode())
    (folder / "b.jsonl").write_bytes(b'{"x": 3}\n{"x": 4')
    batch = sorted((os.path.basename(r["path"]), r["line_no"], r["value"])
                   for r in read_landing_folder(spark, str(tmp_path / "landing")).collect())
    assert batch == [("a.jsonl", 1, '﻿{"x": 1}\r'), ("a.jsonl", 2, "\r"), ("a.jsonl", 3, '{"x": 2}\r'),
                     ("b.jsonl", 1, '{"x": 3}'), ("b.jsonl", 2, '{"x": 4')]
    out = []
    q = (stream_landing_folder(spark, str(tmp_path / "landing")).writeStream
         .foreachBatch(lambda b, _: out.extend((os.path.basename(r["path"]), r["line_no"], r["value"])
                                               for r in b.collect()))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(out) == batch


def test_large_landing_file_is_numbered_in_parts(spark, tmp_path):
    """Made-up lines, some blank or ending in a carriage return, in files of many parts."""
    from botwatch.sources.landing import read_landing_folder
    lines = [("x" * (k % 37) + ("\r" if k % 5 == 0 else "")) if k % 11 else "" for k in range(3000)]
    (tmp_path / "a.jsonl").write_bytes(("\ufeff" + "\n".join(lines) + "\n").encode())
    (tmp_path / "b.jsonl").write_bytes("\n".join([*lines[:900], "no end"]).encode())
    keep = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in keep:
        spark.conf.set(k, "4096")
    try:
        read = read_landing_folder(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 1 and spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        got = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in read.collect()}
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    want = {("a.jsonl", k + 1): line for k, line in enumerate(lines)} | {("b.jsonl", k + 1): line for k, line in enumerate([*lines[:900], "no end"])}
    want["a.jsonl", 1] = "\ufeff" + lines[0]
    assert got == want
