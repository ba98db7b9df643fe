"""Arrow string columns as flat byte arrays, and vectorised word splitting on them.

Operators that look at every byte of a corpus work on a few megabytes of
concatenated text at a time, so that memory stays bounded whatever the number
or length of the documents (one document is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands whole texts to Python a few megabytes at a time.

    Spark's defaults suit short rows; whole documents would fill the memory of both
    sides. The settings stay on the session, as they count when the plan runs.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def text_chunks(
    column: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    Nulls are empty texts. ``offsets`` has one entry more than there are rows.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_table(*classes: str | bytes | range) -> np.ndarray:
    """256 byte classes: 0 separates words, and a change of class also ends a word."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(classes, 1):
        table[list(members.encode() if isinstance(members, str) else members)] = number
    return table


def word_spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and for each row boundary the number of words before it."""
    n = len(kinds)
    edge = np.ones(n + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    on = kinds != 0
    starts = np.flatnonzero(edge[:-1] & on)
    ends = np.flatnonzero(edge[1:] & on) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, size: int) -> np.ndarray:
    low = np.full(1024, base, np.uint64)
    low[0] = 1
    low = np.cumprod(low, dtype=np.uint64)
    high = np.full(size // 1024 + 1, pow(base, 1024, 1 << 64), np.uint64)
    high[0] = 1
    return np.outer(np.cumprod(high, dtype=np.uint64), low).ravel()[: max(size, 1)]


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    # A zero byte must count too, so that a text differs from the same text with a NUL behind it.
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans hash alike wherever they stand."""
    down = _powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))
