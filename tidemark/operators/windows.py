"""Tumbling, sliding and session aggregates over epoch-millisecond event times.

All windows are epoch aligned and computed with integer arithmetic on
milliseconds.  Aggregates are ordinary ``groupBy`` aggregations, so Spark
combines them map-side before the shuffle and a hot key costs one partial row
per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import to_timestamp, window_start


def tumbling(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window of each row."""
    start = window_start(F.col(ts_col), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", F.try_add(start, F.lit(size_ms)))


def sliding(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) for every sliding window holding the row.

    Window starts are multiples of ``slide_ms``; a row lies in the windows whose
    start is in ``(ts - size, ts]``, at most ``ceil(size / slide)`` of them.
    """
    ts = F.col(ts_col)
    latest = window_start(ts, size_ms, slide_ms)
    n = -(-size_ms // slide_ms)
    starts = F.array(*[F.try_subtract(latest, F.lit(i * slide_ms)) for i in range(n)])
    out = df.withColumn("window_start_ms", F.explode(starts))
    out = out.where(ts - F.col("window_start_ms") < size_ms)
    return out.withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))


def window_sum(df: DataFrame, keys: list[str], value: str, with_count: bool = False) -> DataFrame:
    """Sum (BIGINT) of ``value`` per key and window; the frame must carry window columns."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias("total")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    out = df.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)
    return out.select(
        *keys,
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_end_ms")).alias("window_end"),
        *[c for c in ("total", "n") if c in out.columns],
    )


def window_int_avg(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Integer average of ``value`` per key and window, with the window end as ``hwe``."""
    out = df.groupBy(*keys, "window_end_ms").agg(
        F.sum(F.col(value).cast("bigint")).alias("_total"), F.count(F.col(value)).alias("_n")
    )
    return out.select(
        *keys,
        to_timestamp(F.col("window_end_ms")).alias("hwe"),
        # Integer division truncates toward zero, as the average of INT values does.
        F.expr("`_total` div `_n`").cast("int").alias("ab"),
    )


def session_sum(df: DataFrame, keys: list[str], ts_col: str, value: str, gap_ms: int) -> DataFrame:
    """Sum of ``value`` per key over sessions of ``ts_col`` (epoch ms) with ``gap_ms``.

    A session starts at a key's first row and wherever the next row in time order
    comes more than ``gap_ms`` after the previous one; rows exactly ``gap_ms``
    apart share a session.  Returns keys, ``session_start_ms`` (first time),
    ``session_end_ms`` (last time + gap) and ``total``.

    Rows inside one ``gap_ms`` bucket of time are less than ``gap_ms`` apart, so
    they always share a session.  The rows are therefore first aggregated per
    (key, bucket) -- map-side, so a hot key never lands on one task -- and only
    these bucket summaries, at most one per ``gap_ms`` of a key's time span, are
    ordered per key to find where sessions break.
    """
    ts = F.col(ts_col)
    buckets = df.groupBy(*keys, window_start(ts, gap_ms).alias("_bucket")).agg(
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"), F.sum(F.col(value).cast("bigint")).alias("_sum")
    )
    by_time = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_time))
    starts = F.coalesce(F.try_subtract("_first", "_prev_last") > gap_ms, F.lit(True))
    buckets = buckets.withColumn("_start", F.when(starts, F.col("_first")))
    running = by_time.rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("session_start_ms", F.max("_start").over(running))
    out = buckets.groupBy(*keys, "session_start_ms").agg(
        F.max("_last").alias("_end"), F.sum("_sum").alias("total")
    )
    return out.select(*keys, "session_start_ms", F.try_add("_end", F.lit(gap_ms)).alias("session_end_ms"), "total")


def merge_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Join sessions of the same key that reach into each other, as when later rows close the gap between two.

    Takes and returns the columns of ``session_sum``; an end beyond 64 bits is their largest number here.
    """
    end = F.coalesce("session_end_ms", F.lit(2**63 - 1))
    rows = sessions.select(*keys, "session_start_ms", end.alias("session_end_ms"), "total")
    by_time = Window.partitionBy(*keys).orderBy("session_start_ms")
    reached = F.max("session_end_ms").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_reached", reached)
    start = F.when(F.col("_reached").isNull() | (F.col("session_start_ms") > F.col("_reached")), F.col("session_start_ms"))
    rows = rows.withColumn("_start", F.max(start).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    merged = rows.groupBy(*keys, "_start").agg(F.max("session_end_ms").alias("session_end_ms"), F.sum("total").alias("total"))
    return merged.select(*keys, F.col("_start").alias("session_start_ms"), "session_end_ms", "total")
