"""Per-key state folded in arrival order, as table operators.

Each function is the table form of a keyed state operator: the rows of a key,
in a given order, pass one at a time through a state value and each emits one
output row.  They are expressed as window computations over (key, block) with a
small per-block carry (``tidemark.operators.ordered``), so hot keys stay parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import Blocks, first_row, previous_row, running_sum


def running_total(
    df: DataFrame,
    key: str,
    value: str,
    blocks: Blocks,
    out: str = "total",
    order: list[Column | str] | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``seq`` order (BIGINT, never wraps).
    Every other column of the row -- its own label, say -- is kept as it is.
    With ``dedupe``, identical redelivered rows count once."""
    return running_sum(df, [key], order or ["seq"], value, out, blocks, dedupe=dedupe)


def pair_sum(
    df: DataFrame,
    key: str,
    value: str,
    blocks: Blocks,
    carried: list[str] | None = None,
    order: list[Column | str] | None = None,
    block_col: str = "seq",
    dedupe: bool = False,
) -> DataFrame:
    """Adjacent-pair sums per key.

    The key's first row passes unchanged.  Every later row emits the previous
    row's ``carried`` fields with ``value`` = previous value + this value
    (BIGINT).  The state keeps the last *input* row, not the last output, so
    100, 200, 400 give 100, 300, 600.  Returns the frame with ``value`` and
    ``carried`` replaced by the emitted ones.
    """
    carried = carried or []
    marked = df.withColumn("_present", F.lit(True))
    prev = previous_row(
        marked, [key], order or ["seq"], ["_present", value, *carried], blocks, block_col, "_prev_", dedupe
    )
    first = F.col("_prev__present").isNull()
    out = prev.withColumn(
        value,
        F.when(first, F.col(value).cast("bigint")).otherwise(
            F.col(f"_prev_{value}").cast("bigint") + F.col(value).cast("bigint")
        ),
    )
    for c in carried:
        out = out.withColumn(c, F.when(first, F.col(c)).otherwise(F.col(f"_prev_{c}")))
    return out.drop("_present", *[f"_prev_{c}" for c in ["_present", value, *carried]])


def first_row_sum(
    df: DataFrame,
    key: str,
    value: str,
    blocks: Blocks,
    carried: list[str] | None = None,
    order: list[Column | str] | None = None,
    block_col: str = "seq",
) -> DataFrame:
    """Running sum per key with the key's *first* row's ``carried`` fields:
    100, 200, 400 give 100, 300, 700."""
    carried = carried or []
    order = order or ["seq"]
    out = running_sum(df, [key], order, value, "_running", blocks, block_col)
    if carried:
        out = first_row(out, [key], order, carried, blocks, block_col, "_first_")
        for c in carried:
            out = out.withColumn(c, F.col(f"_first_{c}"))
        out = out.drop(*[f"_first_{c}" for c in carried])
    return out.withColumn(value, F.col("_running")).drop("_running")
