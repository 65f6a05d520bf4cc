"""Parts of a table that are small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_parts(table: DataFrame, key: str, most_rows: int) -> list[DataFrame]:
    """``table``, dealt out by the hash of ``key`` into parts of about ``most_rows`` rows at most.

    There is always at least one part. The table is counted first and read once
    for each part, so it should be a stored one. Rows with equal keys stay together.
    """
    n = -(-table.count() // most_rows) or 1
    if n == 1:
        return [table]
    return [table.where(F.pmod(F.xxhash64(key), F.lit(n)) == k) for k in range(n)]
