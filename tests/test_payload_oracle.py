"""Field reading and decoding of every stored payload against an independent
reading with Python's json module (last repeated key wins, exact decimals)."""

import json
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from botwatch import jobs
from botwatch.sources.tables import read_table

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def read_fields(text):
    """(ip, unix_time, category_id, type) by the field rules, or four Nones."""
    if text is None:
        return (None,) * 4
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return (None,) * 4
    if not isinstance(obj, dict) or not text.strip(" \t\r\n").startswith("{"):
        return (None,) * 4

    def string(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def integral(k, lo, hi):
        v = obj.get(k)
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            return None
        if isinstance(v, Decimal) and v != v.to_integral_value():
            return None
        v = int(v)
        return v if lo <= v <= hi else None

    return (string("ip"), integral("unix_time", -2**63, 2**63 - 1),
            integral("category_id", -2**31, 2**31 - 1), string("type"))


def _ms_ok(ms):
    return ms is not None and -62135596800000 <= ms <= 253402300799999


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def payloads(spark, base):
    rows = read_table(spark, base, "event_messages").select("partition", "offset", "value").collect()
    return {(r["partition"], r["offset"]): (None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace"))
            for r in rows}


def test_json_fields(spark, base, payloads):
    got = {(r["partition"], r["offset"]): (r["ip"], r["unix_time"], r["category_id"], r["type"])
           for r in jobs.json_fields_job(spark, base).collect()}
    want = {k: read_fields(t) for k, t in payloads.items()}
    bad = [(payloads[k], got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]


def test_payload_text(spark, base, payloads):
    got = {(r["partition"], r["offset"]): r["text"] for r in jobs.payload_text_job(spark, base).collect()}
    assert got == payloads


def test_decode_and_epoch(spark, base, payloads):
    got = {(r["partition"], r["offset"]): r for r in jobs.decode_events_job(spark, base)
           .select("partition", "offset", "is_valid", "ip", "category_id", "event_type", "reason").collect()}
    for k, t in payloads.items():
        ip, ut, cat, typ = read_fields(t)
        valid = None not in (ip, ut, cat, typ) and _ms_ok(ut)
        r = got[k]
        assert r["is_valid"] == valid, (t, r["reason"])
        assert (r["reason"] is None) == valid
        if valid:
            assert (r["ip"], r["category_id"], r["event_type"]) == (ip, cat, typ)
    ep = {(r["partition"], r["offset"]): r for r in jobs.epoch_to_timestamp_job(spark, base)
          .filter("time_ms > timestamp'1900-01-01' and time_s > timestamp'1900-01-01' "
                  "and time_s < timestamp'2200-01-01'").collect()}
    for k, r in ep.items():
        ut = read_fields(payloads[k])[1]
        assert r["unix_time"] == ut
        assert r["time_ms"].replace(tzinfo=timezone.utc) == EPOCH + timedelta(milliseconds=ut)
        assert r["time_s"].replace(tzinfo=timezone.utc) == EPOCH + timedelta(seconds=ut)
    assert sum(1 for t in payloads.values() if read_fields(t)[1] is not None) == \
        jobs.epoch_to_timestamp_job(spark, base).count()
