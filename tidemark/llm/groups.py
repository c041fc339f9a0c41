"""Compare the rows of groups pair by pair, however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one part of a group; two parts meet in a task at a time.
PART = 512


def places(rows: DataFrame, key: str, by: str, most: int = PART) -> DataFrame:
    """Where each row meets the others of its group, so that no task holds more than about
    twice ``most`` rows of one.

    A group of n rows has ceil(n / most) parts, and each row goes once to every pair of
    parts that includes its own.  Returns ``by`` and an array of ``places``: key, i and
    j, the pair, and part, the row's own.
    """
    rows = rows.select(by, key)
    sizes = rows.groupBy(key).count().withColumn("parts", F.ceil(F.col("count") / most).cast("int")).drop("count")
    own = F.pmod(F.xxhash64(by), F.col("parts").cast("long")).cast("int")
    rows = rows.join(sizes, key).withColumn("part", own)
    pair = lambda k: F.struct(F.col(key).alias("key"), F.least("part", k).alias("i"), F.greatest("part", k).alias("j"), "part")
    rows = rows.select(by, F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair).alias("places"))
    return rows.groupBy(by).agg(F.flatten(F.collect_list("places")).alias("places"))


def meet(rows: DataFrame) -> DataFrame:
    """Send rows to all their ``places``: rows of the same (key, i, j) follow each other in one partition."""
    rows = rows.withColumn("place", F.explode("places")).select(*(c for c in rows.columns if c != "places"), "place.*")
    return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def by_group(
    batches: Iterator[pa.RecordBatch], columns: list[str], work: Callable[[pa.Table], pa.RecordBatch | None]
) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with each run of rows that are equal in ``columns``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            now = tuple(values[:, begin].tolist())
            if held and now != last and (out := work(pa.Table.from_batches(held))) is not None:
                yield out
            held = [*held, batch.slice(begin, end - begin)] if now == last else [batch.slice(begin, end - begin)]
            last = now
    if held and (out := work(pa.Table.from_batches(held))) is not None:
        yield out


def shared(rows: np.ndarray, values: np.ndarray, n: int, step: int = 4096) -> np.ndarray:
    """How many values each two of ``n`` rows have in common; ``values`` are distinct within a row."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    keep = times[column] > 1
    rows, column = rows[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out, at = np.zeros((n, n), np.float32), 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + step))
        block = np.zeros((n, column[end - 1] - column[at] + 1), np.float32)
        block[rows[at:end], column[at:end] - column[at]] = 1
        out += block @ block.T
        at = end
    return out


def smallest_reached(linked: np.ndarray, step: int = 1024) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    label = np.arange(len(linked))
    some = np.flatnonzero(linked.any(axis=1))
    linked, own = linked[np.ix_(some, some)], np.arange(len(some))
    while True:
        least = [np.where(linked[at : at + step], own, len(own)).min(axis=1, initial=len(own)) for at in range(0, len(own), step)]
        new = np.minimum(own, np.concatenate([own[:0], *least]))
        new = new[new]
        if (new == own).all():
            label[some] = some[own]
            return label
        own = new
