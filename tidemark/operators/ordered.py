"""Order-dependent aggregates per key that stay parallel when one key is hot.

Running totals, previous-row lookups and prefix maxima depend on arrival order.
A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the data would hold a third of the job.
These helpers split the order into contiguous **blocks** of the ordering
column and work in two levels:

1. inside each (key, block) a window computes the local result;
2. a small table with one row per non-empty (key, block) -- its total, first
   and last row -- is scanned per key in block order to give each block what
   came before it, and joined back on (key, block).

Rows of a hot key are spread over all its blocks.  The block table has at most
``max_blocks`` rows per key, so its per-key window is bounded whatever the data
size.  Without keys (a global order) the block table has at most ``max_blocks``
rows in total, a proven bound that makes it safe to broadcast.

Block boundaries are equal-width ranges of the ordering column, planned from
its minimum, maximum and count (``plan_blocks``) so a block holds about
``rows_per_block`` rows when the column is spread evenly, as arrival positions
are.  Results never depend on the plan: only the parallelism does.

Most keys are small, and splitting them too would give the block table nearly as many rows as
there are, the more blocks the more rows.  A plan that knows the keys (``plan_blocks`` with
``keys``) splits only large ones; a small key stays in one place and needs nothing carried to it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20
MAX_BLOCKS = 1 << 16
#: With planned keys, only those with more than this part of a block's rows are split, and so many at most.
SMALL_KEY, LARGE_KEYS = 1 / 16, 4096

# Session settings that override the defaults above (for example to test many
# small blocks, or to size blocks for a cluster's executors).
ROWS_PER_BLOCK_CONF = "spark.tidemark.rowsPerBlock"
MAX_BLOCKS_CONF = "spark.tidemark.maxBlocks"

#: The keys as one value, which is never null even where keys are: rows can be joined by it where they are.
GROUP = "_group"
BLOCK = "_block"


@dataclass(frozen=True)
class Blocks:
    """Equal-width ranges of an ordering column: block = (value - origin) div width.
    ``large`` has the hashes of the keys to split, None for all."""

    origin: int
    width: int
    large: tuple[int, ...] | None = None

    def of(self, col: str) -> Column:
        return F.expr(f"(`{col}` - ({self.origin})) div {self.width}")

    def splits(self, keys: list[str]) -> Column:
        return F.lit(True) if self.large is None or not keys else F.xxhash64(*keys).isin(*self.large)


def plan_blocks(
    df: DataFrame,
    order_col: str = "seq",
    rows_per_block: int | None = None,
    max_blocks: int | None = None,
    keys: list[str] | None = None,
) -> Blocks:
    """Plan blocks of ``order_col`` from one small aggregate over ``df``.

    Pass the cheapest frame that spans the same values (for example the raw
    feed's ``seq`` column rather than parsed, deduplicated records).  With ``keys``, the same
    aggregate estimates which of them are large, and only those are split.
    """
    conf = df.sparkSession.conf
    rows_per_block = rows_per_block or int(conf.get(ROWS_PER_BLOCK_CONF, str(ROWS_PER_BLOCK)))
    max_blocks = max_blocks or int(conf.get(MAX_BLOCKS_CONF, str(MAX_BLOCKS)))
    stats = [F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")]
    if keys:
        stats.append(F.expr(f"approx_top_k(xxhash64({', '.join(f'`{key}`' for key in keys)}), {LARGE_KEYS}, {LARGE_KEYS})").alias("top"))
    row = df.agg(*stats).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return Blocks(0, 1)
    n_blocks = min(max_blocks, max(1, math.ceil(row["n"] / rows_per_block)))
    width = max(1, math.ceil((row["hi"] - row["lo"] + 1) / n_blocks))
    large = tuple(key["item"] for key in row["top"] if key["count"] > rows_per_block * SMALL_KEY) if keys else None
    return Blocks(int(row["lo"]), int(width), large)


def _place(keys: list[str]) -> list[str]:
    return [GROUP, BLOCK] if keys else [BLOCK]


def _blocked(df: DataFrame, keys: list[str], blocks: Blocks, block_col: str) -> DataFrame:
    """Rows with their group and block, not yet shuffled.  Carries aggregate from here,
    combined map-side before the shuffle: where a task reads rows that came after each
    other, about one partial row per (key, block) moves."""
    # Rows without a place in the order come first.
    rows = df.withColumn(BLOCK, F.coalesce(F.when(blocks.splits(keys), blocks.of(block_col)), F.lit(-(2**63))))
    return rows.withColumn(GROUP, F.struct(*keys)) if keys else rows


def _clustered_rows(df: DataFrame, keys: list[str], blocks: Blocks, block_col: str, dedupe: bool) -> DataFrame:
    """Rows with their group and block, hash-partitioned by them.

    This is the only time that the rows move: the window inside each (key, block)
    and the join with what came before it work on this partitioning.  With
    ``dedupe``, identical redelivered rows are dropped inside the same
    exchange: copies share every column, hence their (key, block) partition.
    """
    # Where no key is split, the block is the same for all rows, and windows ask for the group alone.
    place = [GROUP] if keys and blocks.large == () else _place(keys)
    rows = _blocked(df, keys, blocks, block_col).drop(*keys).repartition(*place)
    rows = rows.distinct() if dedupe else rows
    return rows.select(*[F.col(GROUP)[c].alias(c) if c in keys else F.col(c) for c in df.columns], *_place(keys))


def _join_back(rows: DataFrame, per_block: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each row's block carry."""
    # Without keys there is one row per block and at most max_blocks blocks: bounded, so broadcast.
    return rows.join(per_block if keys else F.broadcast(per_block), _place(keys), "left").drop(GROUP)


def _block_window(keys: list[str]) -> Window:
    return Window.partitionBy(GROUP).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    sums: dict[str, str],
    blocks: Blocks,
    block_col: str = "seq",
    dedupe: bool = False,
) -> DataFrame:
    """For each ``out: value`` in ``sums`` add ``out`` = BIGINT sum of ``value`` over
    the key's rows up to and including this one in ``order``.

    ``order`` must be consistent with ``block_col``: a row in an earlier block
    comes earlier in ``order``.  With ``dedupe``, identical rows count once.
    """
    rows = _clustered_rows(df, keys, blocks, block_col, dedupe)
    # Copies count once, so their sums can only be made after they have met.
    summed = rows if dedupe else _blocked(df, keys, blocks, block_col)
    per_block = summed.where(blocks.splits(keys)).groupBy(*_place(keys)).agg(
        *[F.sum(F.col(value).cast("bigint")).alias(f"_block_{out}") for out, value in sums.items()]
    )
    before = _block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *_place(keys), *[F.sum(f"_block_{out}").over(before).alias(f"_before_{out}") for out in sums]
    )
    local = Window.partitionBy(*_place(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for out, value in sums.items():
        rows = rows.withColumn(f"_local_{out}", F.sum(F.col(value).cast("bigint")).over(local))
    joined = _join_back(rows, per_block, keys)
    for out in sums:
        joined = joined.withColumn(out, F.col(f"_local_{out}") + F.coalesce(F.col(f"_before_{out}"), F.lit(0)))
    return joined.drop(BLOCK, *[f"_local_{out}" for out in sums], *[f"_before_{out}" for out in sums])


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    value: str,
    out: str,
    blocks: Blocks,
    block_col: str = "seq",
    dedupe: bool = False,
) -> DataFrame:
    """Add ``out`` = BIGINT sum of ``value`` over the key's rows up to and including
    this one in ``order``."""
    return running_sums(df, keys, order, {out: value}, blocks, block_col, dedupe)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    cols: list[str],
    blocks: Blocks,
    block_col: str = "seq",
    prefix: str = "prev_",
    dedupe: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: that column on the key's previous
    row in ``order`` (null on the key's first row)."""
    rows = _clustered_rows(df, keys, blocks, block_col, dedupe)
    packed = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    per_block = _blocked(df, keys, blocks, block_col).groupBy(*_place(keys)).agg(F.max_by(packed, order_key).alias("_last"))
    per_block = per_block.select(*_place(keys), F.lag("_last").over(_block_window(keys)).alias("_carried"))
    rows = rows.withColumn("_prev", F.lag(packed).over(Window.partitionBy(*_place(keys)).orderBy(*order)))
    joined = _join_back(rows, per_block, keys)
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    return joined.select(
        *[c for c in joined.columns if c not in ("_prev", "_carried", BLOCK)],
        *[prev[c].alias(prefix + c) for c in cols],
    )


def first_row(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    cols: list[str],
    blocks: Blocks,
    block_col: str = "seq",
    prefix: str = "first_",
    dedupe: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: that column on the key's first row in ``order``."""
    rows = _clustered_rows(df, keys, blocks, block_col, dedupe)
    packed = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    per_block = _blocked(df, keys, blocks, block_col).groupBy(*_place(keys)).agg(F.min_by(packed, order_key).alias("_head"))
    every = _block_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_block = per_block.select(*_place(keys), F.first("_head").over(every).alias("_first"))
    joined = _join_back(rows, per_block, keys)
    return joined.select(
        *[c for c in joined.columns if c not in ("_first", BLOCK)],
        *[F.col("_first")[c].alias(prefix + c) for c in cols],
    )


def prefix_max_before(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    value: str,
    out: str,
    blocks: Blocks,
    block_col: str = "seq",
    dedupe: bool = False,
) -> DataFrame:
    """Add ``out`` = largest ``value`` over the key's rows strictly before this one
    in ``order`` (null on the first row).  With no keys, over all rows."""
    rows = _clustered_rows(df, keys, blocks, block_col, dedupe)
    per_block = _blocked(df, keys, blocks, block_col).groupBy(*_place(keys)).agg(F.max(value).alias("_block_max"))
    before = _block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*_place(keys), F.max("_block_max").over(before).alias("_before"))
    local = Window.partitionBy(*_place(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max(value).over(local))
    joined = _join_back(rows, per_block, keys)
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before"))).drop("_local", "_before", BLOCK)
