"""Jobs against the SQL of their expected results, run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from botwatch import jobs
from botwatch.operators.expected_sql import expected_sql

TABLES = ["event_messages", "event_log_files", "blocklist_writes", "offset_commits"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 4)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, base, con, name):
    want = _rows(con.execute(expected_sql()[name]).fetchall())
    got_df = getattr(jobs, f"{name}_job")(spark, base)
    got = _rows(got_df.collect())
    assert len(got) == len(want)
    assert got == want
