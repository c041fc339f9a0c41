"""Lateness under a watermark that trails the largest event time seen.

A serial reading of a feed in arrival (``seq``) order assigns each row the
watermark in force when it arrived:

    watermark(row) = max(ts_ms of all earlier rows, any key) - delay
    late(row)      = window_end(row) - 1 <= watermark(row)

so a row behind the watermark is still kept while its window is open.  The
max is a global prefix maximum in ``seq`` order; it is computed in two levels
over ``seq`` blocks (see ``tidemark.operators.ordered``), never on one task.

``floor`` starts the maximum at a value (the bounded-disorder assigner starts
it at 0); without it the first row has no watermark and is never late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import window_end
from tidemark.operators.ordered import Blocks, prefix_max_before

WINDOW_MS = 5000


def audit(
    df: DataFrame,
    blocks: Blocks,
    ts_col: str = "ts_ms",
    delay_ms: int = 0,
    floor_ms: int | None = None,
    window_ms: int = WINDOW_MS,
    seed_ms: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``watermark``, ``window_end`` (epoch ms) and ``is_late`` to every row.

    ``seed_ms`` is the largest time of rows that came before this frame (an
    earlier micro-batch, say); it counts as seen by every row.  With ``dedupe``,
    identical redelivered rows are dropped in the same shuffle.
    """
    seen = prefix_max_before(df, [], ["seq"], ts_col, "_seen", blocks, dedupe=dedupe)
    if seed_ms is not None:
        seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(seed_ms)))
    if floor_ms is not None:
        seen = seen.withColumn("_seen", F.greatest(F.coalesce(F.col("_seen"), F.lit(floor_ms)), F.lit(floor_ms)))
    end = window_end(F.col(ts_col), window_ms)
    return (
        seen.withColumn("watermark", F.try_subtract("_seen", F.lit(delay_ms)))
        .withColumn("window_end", end)
        .withColumn("is_late", F.coalesce(F.col("window_end") - 1 <= F.col("watermark"), F.lit(False)))
        .drop("_seen")
    )


def split_late(audited: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, late) rows of an audited frame."""
    return audited.where(~F.col("is_late")), audited.where(F.col("is_late"))
