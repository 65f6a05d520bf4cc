"""Decoding rules on made-up payloads (every payload here is invented for the test)."""

import pytest

from botwatch.operators import decode

BASE = '{"unix_time": 1704067200000, "category_id": 1000, "ip": "172.10.0.8", "type": "click"}'

CASES = [
    (BASE, True),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": "172.10.0.8", "type": "click", "z": 1}', True),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": "", "type": "CLICK"}', True),
    ('{"unix_time": 1704067200000, "category_id": 1000.0, "ip": "a", "type": "click"}', True),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": "a", "ip": "b", "type": "click"}', True),
    (' \r\n' + BASE + '\r\n ', True),
    ('{"unix_time": 1704067200000, "category_id": "1000", "ip": "a", "type": "click"}', False),
    ('{"unix_time": 1704067200000, "category_id": 1000.5, "ip": "a", "type": "click"}', False),
    ('{"unix_time": 1704067200000, "category_id": 2147483648, "ip": "a", "type": "click"}', False),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": 17, "type": "click"}', False),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": "a", "type": null}', False),
    ('{"unix_time": 1704067200000, "ip": "a", "type": "click"}', False),
    ('{"unix_time": 1704067200000, "category_id": 1000, "IP": "a", "type": "click"}', False),
    ("{'unix_time': 1704067200000, 'category_id': 1000, 'ip': 'a', 'type': 'click'}", False),
    ('{"unix_time": 1704067200000, "category_id": 1000, "ip": "a"', False),
    ('[' + BASE + ']', False),
    ('', False),
    (None, False),
    ('plain text', False),
    ('{"unix_time": 9223372036854775807, "category_id": 1000, "ip": "a", "type": "click"}', False),
    ('{"unix_time": "1704067200000", "category_id": 1000, "ip": "a", "type": "click"}', False),
    ('﻿' + BASE, False),
    (BASE + ' {"a": 1}', False),
    (BASE + 'x', False),
    ('{"unix_time": 1704067200000, "category_id": -5, "ip": "a b", "type": " view", "x": {"ip": 1}}', True),
]


def _messages(spark, payloads):
    rows = [(None, None if p is None else bytearray(p.encode("utf-8")), "incoming-events", 0, i,
             None, 1) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    return df


def test_decode_cases(spark):
    msgs = _messages(spark, [c[0] for c in CASES])
    got = {r["offset"]: r for r in decode.decode_events(msgs).collect()}
    for i, (payload, valid) in enumerate(CASES):
        r = got[i]
        assert r["is_valid"] == valid, (payload, r["reason"])
        assert (r["reason"] is None) == valid
        if not valid:
            assert r["ip"] is None and r["event_time"] is None and r["reason"]


def test_decoded_values(spark):
    msgs = _messages(spark, [CASES[4][0], CASES[3][0], CASES[-1][0]])
    rows = {r["offset"]: r for r in decode.decode_events(msgs).collect()}
    assert rows[0]["ip"] == "b"
    assert rows[1]["category_id"] == 1000
    assert rows[2]["category_id"] == -5 and rows[2]["ip"] == "a b" and rows[2]["event_type"] == " view"
    assert rows[0]["event_time"].isoformat().startswith("2024-01-01T00:00:00")


def test_invalid_utf8_is_replaced(spark):
    raw = b'{"unix_time": 1704067200000, "category_id": 1, "ip": "\xff\xfe", "type": "view"}'
    df = spark.createDataFrame([(None, bytearray(raw), "t", 0, 0, None, 1)],
                               "key binary, value binary, topic string, partition int, offset long, "
                               "timestamp timestamp, timestampType int")
    r = decode.decode_events(df).collect()[0]
    assert r["is_valid"] and r["ip"] == "��"


@pytest.mark.parametrize("unit,value,valid", [("s", 253402300799, True), ("s", 253402300800, False),
                                              ("ms", -62135596800000, True), ("ms", -62135596800001, False)])
def test_time_range(spark, unit, value, valid):
    line = '{"unix_time": %d, "category_id": 1, "ip": "a", "type": "view"}' % value
    df = spark.createDataFrame([("f", 1, line)], "path string, line_no long, value string")
    r = decode.decode_lines(df, unit).select("is_valid").collect()[0]
    assert r["is_valid"] == valid


def test_valid_plus_rejected_is_everything(spark, sf001):
    from botwatch.sources.tables import read_table
    msgs = read_table(spark, sf001, "event_messages")
    n = msgs.count()
    assert decode.valid_events(msgs).count() + decode.rejected_records(msgs).count() == n
    assert decode.rejected_records(msgs).filter("reason is null or reason = ''").count() == 0
