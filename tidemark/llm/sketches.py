"""Bloom filters of what a table holds once and of what it holds at least twice.

Every task marks its own keys in two bit tables and sends them on in compressed segments.
Tables combine in any order: what two of them saw once was seen twice.  Their size is fixed,
so that what is sent to every task is too; the fuller a table, the more keys it lets
pass that occur only once, but it never misses one that occurs twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidemark.llm.words import mix

#: Bytes of a table unless given, and of the segments in which it is combined.
SIZE, SEGMENT = 1 << 24, 1 << 16
#: Places that each key marks.
PLACES = 2
SCHEMA = "segment int, once binary, twice binary"


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bits that 64-bit keys mark in a table of ``size`` bytes, a row for each place."""
    at = np.stack([mix(mix(keys) + np.uint64(k)) & np.uint64(8 * size - 1) for k in range(1, PLACES + 1)]).astype(np.int64)
    return at >> 3, np.left_shift(1, at & 7).astype(np.uint8)


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table may have each key."""
    where, bits = _places(keys, len(table))
    return ((table[where] & bits) != 0).all(axis=0)


def _mark(table: np.ndarray, keys: np.ndarray) -> None:
    where, bits = _places(keys, len(table))
    np.bitwise_or.at(table, where.ravel(), bits.ravel())


def _segments(once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    shrink = zstandard.ZstdCompressor(level=1).compress
    some = np.flatnonzero(once.reshape(-1, SEGMENT).any(axis=1))
    parts = [[shrink(t[k * SEGMENT : (k + 1) * SEGMENT]) for k in some] for t in (once, twice)]
    return pa.record_batch([pa.array(some, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], ["segment", "once", "twice"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one segment follow each other; only its two tables are held."""
    grow, last = zstandard.ZstdDecompressor().decompress, None
    out = lambda: pa.record_batch([pa.array([last], pa.int32()), pa.array([once.tobytes()], pa.binary()), pa.array([twice.tobytes()], pa.binary())], ["segment", "once", "twice"])
    for batch in batches:
        for segment, a, b in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = (np.frombuffer(grow(x), np.uint8) for x in (a, b))
            if segment != last:
                if last is not None:
                    yield out()
                once, twice, last = a, b, segment
            else:
                once, twice = once | a, twice | b | (once & a)
    if last is not None:
        yield out()


def _seen(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int, which: str) -> np.ndarray:
    def mark(batches):
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for keys in keys_of(batch):
                keys, times = np.unique(keys, return_counts=True)
                _mark(twice, keys[(times > 1) | holds(once, keys)])
                _mark(once, keys)
        yield _segments(once, twice)

    parts = rows.mapInArrow(mark, SCHEMA).repartition("segment").sortWithinPartitions("segment")
    table = np.zeros(size, np.uint8)
    for segment, part in parts.mapInArrow(_combined, SCHEMA).select("segment", which).collect():
        table[segment * SEGMENT : (segment + 1) * SEGMENT] = np.frombuffer(part, np.uint8)
    return table


def seen(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int = SIZE) -> np.ndarray:
    """A Bloom filter of the keys that ``keys_of`` makes of all Arrow batches of ``rows``.

    ``size`` is its number of bytes, a power of two and at least SEGMENT."""
    return _seen(rows, keys_of, size, "once")


def seen_twice(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int = SIZE) -> np.ndarray:
    """Like ``seen``, of the keys that are made more than once."""
    return _seen(rows, keys_of, size, "twice")
