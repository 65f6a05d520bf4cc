"""Words and word shingles of UTF-8 texts, shared by the text operators.

Words are maximal runs of anything but ASCII white space (space and the
control characters 9 to 13), which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

SEED = 42


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``length`` words joined by single spaces.

    Fewer words than ``length`` form one shingle; no words give none.
    """
    if not words:
        return np.empty(0, np.uint64)
    length = min(length, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    slices = map(slice, starts[: len(words) - length + 1].tolist(), ends[length - 1:].tolist())
    digests = map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED))
    return np.fromiter(digests, np.uint64, len(words) - length + 1)
