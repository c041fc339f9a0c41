"""Link embedding vectors that point the same way, exactly.

Two unit vectors within a squared distance of ``d`` have, in one of ``BLOCKS`` equal
shares of their dimensions, a squared distance of at most ``d / BLOCKS``.  So each
share is joined by range under that budget, on a grid over its first dimensions; a
random rotation first spreads the differences evenly.  Vectors that meet in a cell
of any share are compared in full.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import by_group, meet, places, shared, smallest_reached
from tidemark.llm.storage import written
from tidemark.llm.words import mix

#: A block more narrows each range a little, but compares all vectors in range once more.
BLOCKS = 2
#: Vectors of one part of a crowded cell.
PART = 6000


@functools.lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, scaled first so that very large or small numbers stay exact enough."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cells(vectors: np.ndarray, least: float, axes: int) -> list[list[int]]:
    """The grid cells, of all blocks, that each vector reaches within half the block's budget."""
    n, size = vectors.shape
    turned = _unit(vectors) @ _rotation(size)
    blocks = np.array_split(np.arange(size), min(BLOCKS, size))
    reach = math.sqrt((2 - 2 * least) / len(blocks)) * (1 + 1e-9) + 1e-9
    out: list[list[np.ndarray]] = []
    for b, dims in enumerate(blocks):
        # Half a cell on, so that no border runs through the middle, where vectors are dense.
        own = turned[:, dims[:axes]] / (2 * reach) + 0.5
        low, high = np.floor(own - 0.25 - 1e-9).astype(np.int64), np.floor(own + 0.25 + 1e-9).astype(np.int64)
        for side in itertools.product((0, 1), repeat=own.shape[1]):
            key = np.full(n, size * 1000 + b, np.uint64)
            for k, up in enumerate(side):
                key = mix(key * np.uint64(3) + (high if up else low)[:, k].astype(np.uint64))
            out.append(key.view(np.int64))
    return [sorted(set(row)) for row in np.stack(out, axis=1).tolist()]


def near(embeddings: DataFrame, *, least: float = 0.95) -> DataFrame:
    """Links of every vector to the others whose cosine with it is ``least`` or more.

    ``embeddings`` needs vec_id (whole numbers, each once) and embedding.  Vectors that
    are null, empty or zero, or hold null or non-finite numbers, link with nothing, nor
    do vectors of different length.  Equal vectors are compared once and counted all.

    Returns vec_id, n_links and component_id, the smallest vec_id reachable by links.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.size("v") > 0
    usable &= F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    rows = written(rows.withColumns({"h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit(1), "v")}), "vectors")
    same = rows.where("v is not null").groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    same = written(same, "equal-vectors")
    axes = max(1, round(math.log10(max(same.count(), 1))) - 2)
    first = rows.select("vec_id", "v").join(same.select(F.col("first").alias("vec_id"), "copies"), "vec_id")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                keys = cells(some.column("v").flatten().to_numpy().reshape(-1, size), least, axes)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "v", "copies", "keys"])

    placed = first.mapInArrow(place, "vec_id long, v array<double>, copies long, keys array<long>")
    met = meet(placed.join(places(placed.select("vec_id", F.explode("keys").alias("key")), "key", "vec_id", PART), "vec_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return by_group(batches, ["key", "i", "j"], lambda group: _compare(group, least))

    found = written(met.mapInArrow(compare, "vec_id long, links long, to long"), "vector-links")
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    per_vector = (
        same.join(links, same["first"] == links["vec_id"], "left")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select("h1", "h2", F.coalesce("component", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    plain = rows.select("vec_id", F.when(F.col("v").isNotNull(), F.col("h1")).alias("h1"), "h2")
    return plain.join(per_vector, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _compare(group: pa.Table, least: float, step: int = 1024) -> pa.RecordBatch | None:
    """Links within one cell, or between two parts of it, that no smaller common cell has found."""
    n = len(group)
    if n < 2:
        return None
    group = group.take(pa.array(np.argsort(group["vec_id"].to_numpy())))
    exact = _unit(group["v"].combine_chunks().flatten().to_numpy().reshape(n, -1))
    rough = exact.astype(np.float32)
    part, i, j = group["part"].to_numpy(), group["i"][0].as_py(), group["j"][0].as_py()
    one, two = np.flatnonzero(part == i), np.flatnonzero(part == j)
    across = rough[two].T
    linked = np.zeros((n, n), bool)
    for at in range(0, len(one), step):
        # Each pair is met once: within a part, only vectors from here on remain.
        begin = at if i == j else 0
        # Single precision rules most pairs out; the rest is decided in double.
        a, b = np.nonzero(rough[one[at : at + step]] @ across[:, begin:] >= least - 1e-4)
        for k in range(0, len(a), 1 << 18):
            x, y = one[a[k : k + (1 << 18)] + at], two[b[k : k + (1 << 18)] + begin]
            close = (x != y) & (np.einsum("ij,ij->i", exact[np.minimum(x, y)], exact[np.maximum(x, y)]) >= least)
            x, y = x[close], y[close]
            linked[x, y] = linked[y, x] = True
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked = linked[np.ix_(some, some)]
    group = group.take(pa.array(some))
    keys = group["keys"].combine_chunks()
    row, value = np.repeat(np.arange(len(some)), keys.value_lengths().to_numpy()), keys.flatten().to_numpy()
    earlier = value < group["key"][0].as_py()
    linked &= shared(row[earlier], value[earlier], len(some)) == 0
    vec, copies, kept = group["vec_id"].to_numpy(), group["copies"].to_numpy(), linked.any(axis=1)
    if not kept.any():
        return None
    return pa.RecordBatch.from_arrays(
        [pa.array(vec[kept]), pa.array((linked @ copies)[kept]), pa.array(vec[smallest_reached(linked)][kept])], ["vec_id", "links", "to"]
    )
