"""Join documents whose word n-grams overlap, by chosen paths.

A set of shingles is split on a few of its members: every set that draws the
same member follows it into the same bucket.  Members are drawn by shared hashes,
with a chance in proportion to 1 / size, so similar sets are likely to draw one
in common and unrelated ones are not.  Large buckets split again on further
members; small ones are compared pair by pair.  The whole is repeated, with other
hashes, until a pair at the threshold meets with the asked probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import by_group, meet, places, shared, smallest_reached
from tidemark.llm.storage import written
from tidemark.llm.words import Words, mix, pieces, shingles, split

#: Members that a set draws at each split, on average.
DRAWN = 1.5
#: Splits of a bucket before it is compared pair by pair whatever its size.
DEPTH = 3
#: Buckets of at most this many sets are not split further.
SMALL = 4
#: Shingles worked on at once.
STEP = 1 << 19


def runs_needed(threshold: float, recall: float) -> int:
    """Repetitions until a pair at the threshold shares a bucket of the deepest level."""
    meets = 1.0
    for _ in range(DEPTH):
        meets = 1 - math.exp(-DRAWN * threshold * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def distinct(sets: Words) -> Words:
    """Each text's shingles once, in ascending order."""
    owner = sets.owner()
    order = np.lexsort((sets.hashes, owner))
    hashes, owner = sets.hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[keep], np.searchsorted(owner[keep], np.arange(len(sets.rows))))


def _pieces(texts: pa.Array, width: int) -> Iterator[Words]:
    """The shingle sets of runs of texts with a bounded number of words, or of a single text."""
    for _, some in pieces(texts):
        words = split(some)
        at = 0
        while at < len(some):
            end = max(at + 1, int(np.searchsorted(words.rows, words.rows[at] + STEP, "right")) - 1)
            rows = words.rows[at : end + 1]
            yield distinct(shingles(Words(words.hashes[rows[0] : rows[-1]], rows - rows[0]), width))
            at = end


def _draw(sets: Words, owner: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members that each set draws on each of its paths: positions in ``path``, and the longer paths."""
    size = (sets.rows[1:] - sets.rows[:-1])[owner]
    which = np.repeat(np.arange(len(path)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - sets.rows[:-1][owner], size)
    chance = np.minimum(DRAWN / np.maximum(size, 1), 1 - 2**-50) * 2.0**64
    member = sets.hashes[at]
    drawn = member * np.repeat(path | np.uint64(1), size) <= np.repeat(chance.astype(np.uint64), size)
    which = which[drawn]
    return which, mix(path[which] * np.uint64(5) + member[drawn])


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(values))


PATHS = "size long, sum1 long, sum2 long, " + ", ".join(f"path{k} array<long>, from{k} array<int>" for k in range(1, DEPTH + 1))


def paths(sets: Words, runs: int) -> pa.RecordBatch:
    """For each set its size, two sums that equal sets have in common, and its buckets at each
    level with the index of the bucket above."""
    n = len(sets.rows) - 1
    total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hashes + np.uint64(k)))]) for k in (1, 2)]
    out = [pa.array(sets.counts())] + [pa.array((t[sets.rows[1:]] - t[sets.rows[:-1]]).view(np.int64)) for t in total]
    found: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(DEPTH)]
    for run in range(runs):
        owner, path = np.arange(n), np.full(n, mix(np.array([run + 1], np.uint64))[0])
        for level in range(DEPTH):
            above, path = _draw(sets, owner, path)
            owner = owner[above]
            found[level].append((owner, path, above))
    # Where a run's paths of the level above begin in each set's list.
    begin = [np.zeros(n, np.int64)] * runs
    for level in found:
        following = []
        owner, path, above = (np.concatenate(x) for x in zip(*level))
        index, done = [], np.zeros(n, np.int64)
        for run, (own, _, up) in enumerate(level):
            index.append(up + begin[run][own])
            following.append(done - np.searchsorted(own, np.arange(n)))
            done = done + np.bincount(own, minlength=n)
        order = np.argsort(owner, kind="stable")
        out += [_lists(owner[order], path[order].view(np.int64), n), _lists(owner[order], np.concatenate(index)[order].astype(np.int32), n)]
        begin = following
    return pa.RecordBatch.from_arrays(out, [c.split()[0] for c in PATHS.split(", ")])


def _buckets(sets: DataFrame) -> DataFrame:
    """The buckets to compare, as doc and key: of those with the same members, one."""
    now, ready = sets.select("doc", F.explode("path1").alias("key")), None
    for level in range(1, DEPTH + 1):
        sizes = now.groupBy("key").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("members"), F.min("doc").alias("least")
        ).where("n > 1")
        sizes = written(sizes, f"bucket-sizes-{level}")
        done = sizes if level == DEPTH else sizes.where(F.col("n") <= SMALL)
        kept = now.join(done.groupBy("n", "members", "least").agg(F.min("key").alias("key")).select("key"), "key")
        ready = kept if ready is None else ready.union(kept)
        if level == DEPTH or sizes.where(F.col("n") > SMALL).isEmpty():
            return ready
        large = sizes.where(F.col("n") > SMALL).select(F.col("key").alias("above"))
        below = sets.select("doc", f"path{level}", F.explode(F.arrays_zip(f"path{level + 1}", f"from{level + 1}")).alias("x"))
        below = below.select("doc", F.col(f"x.path{level + 1}").alias("key"), F.get(f"path{level}", f"x.from{level + 1}").alias("above"))
        now = below.join(large, "above").select("doc", "key")


def similar(documents: DataFrame, *, width: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """For each document the smallest doc_id of its group of near-duplicates, and its number of links.

    ``documents`` needs doc_id (whole numbers, each once) and text.  Words are runs of
    anything but white space, with a-z for A-Z; a text of fewer than ``width`` words
    is one shingle, and one without words (null, empty) links with nothing.  Two
    documents are linked where the Jaccard similarity of their sets of shingles is at
    least ``threshold``.  Texts with equal sets count as links but are compared only
    once; links of different sets are found with probability ``recall`` or more.

    Returns doc_id, class_id and n_links.
    """
    runs = runs_needed(threshold, recall)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _pieces(batch.column(1), width):
                made = paths(sets, runs)
                docs = batch.column(0).slice(at, made.num_rows)
                at += made.num_rows
                yield pa.RecordBatch.from_arrays([docs, *made.columns], ["doc", *made.schema.names])

    sets = written(texts.mapInArrow(scan, "doc long, " + PATHS), "shingle-paths")
    worded = sets.where("size > 0").groupBy("size", "sum1", "sum2").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    worded = written(worded, "equal-sets")
    first = worded.select(F.col("first").alias("doc"), "copies")
    keys = written(_buckets(sets.join(first.select("doc"), "doc", "left_semi")), "buckets")
    own = places(keys, "key", "doc").join(first, "doc")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in _pieces(batch.column("text"), width):
                n = len(some.rows) - 1
                # Half of each hash is enough to compare members within a bucket.
                held = pa.ListArray.from_arrays(pa.array(some.rows.astype(np.int32)), pa.array((some.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                kept = [batch.column(c).slice(at, n) for c in ("doc", "copies", "places")]
                at += n
                yield pa.RecordBatch.from_arrays([*kept, held], ["doc", "copies", "places", "members"])

    placed = "array<struct<key: long, i: int, j: int, part: int>>"
    members = texts.join(own, "doc").mapInArrow(shingle, f"doc long, copies long, places {placed}, members array<int>")
    met = meet(members.withColumn("keys", F.array_distinct("places.key")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return by_group(batches, ["key", "i", "j"], lambda group: _compare(group, threshold))

    found = written(met.mapInArrow(compare, "doc long, links long, to long"), "links")
    reached = components(found.select(F.col("doc").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    per_set = worded.join(links, worded["first"] == links["doc"], "left").drop("doc")
    per_set = per_set.join(reached, F.col("first") == F.col("node"), "left").select(
        "size", "sum1", "sum2",
        F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return sets.select("doc", "size", "sum1", "sum2").join(per_set, ["size", "sum1", "sum2"], "left").select(
        F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of each entry of a column of lists."""
    lists = lists.combine_chunks()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()


def _compare(group: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Links within one bucket, or between two parts of it, that no earlier bucket has found."""
    n = len(group)
    if n < 2:
        return None
    order = np.argsort(group["doc"].to_numpy())
    group = group.take(pa.array(order))
    row, value = _flat(group["members"])
    size = np.bincount(row, minlength=n)
    common = shared(row, value, n)
    linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    part, i, j = group["part"].to_numpy(), group["i"][0].as_py(), group["j"][0].as_py()
    if i != j:
        linked &= part[:, None] != part[None, :]
    if linked.any():
        row, value = _flat(group["keys"])
        earlier = value < group["key"][0].as_py()
        linked &= shared(row[earlier], value[earlier], n) == 0
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    doc, copies = group["doc"].to_numpy(), group["copies"].to_numpy()
    to = doc[smallest_reached(linked)]
    return pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array((linked @ copies)[some]), pa.array(to[some])], ["doc", "links", "to"])
