"""Patterns over a key's events in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def followed_within(
    df: DataFrame, keys: list[str], ts_col: str, kind_col: str, first: str, then: str, breaks: tuple[str, ...], within_ms: int
) -> DataFrame:
    """Pairs of a ``first`` event and a later ``then`` event of the same key, at most ``within_ms``
    apart, with no other ``first`` and none of ``breaks`` between them.

    Needs ``seq``, which orders events of equal time.  Returns the keys, ``first_seq``, ``then_seq``,
    ``wait_ms`` and ``n_between``, the number of events between the two.

    A pair lies in one stretch of ``within_ms`` or in two that follow each other.  So every event goes to
    its own stretch and to the next one, and a hot key is spread over as many tasks as it has stretches.
    """
    ts = F.col(ts_col)
    # Rounds toward zero: the stretch around zero is twice as long, which does no harm.
    own = F.expr(f"`{ts_col}` div {within_ms}")
    places = F.array(F.struct(own.alias("stretch"), F.lit(True).alias("own")), F.struct((own + 1).alias("stretch"), F.lit(False).alias("own")))
    rows = df.select(*keys, "seq", ts.alias("_ts"), F.col(kind_col).alias("_kind"), F.inline(places))
    in_order = Window.partitionBy(*keys, "stretch").orderBy("_ts", "seq")
    rows = rows.withColumn("_n", F.row_number().over(in_order))
    mark = F.when(F.col("_kind").isin(first, *breaks), F.struct("_kind", "seq", "_ts", "_n"))
    rows = rows.withColumn("_last", F.last(mark, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    wait = F.col("_ts") - F.col("_last._ts")
    pairs = rows.where(F.col("own") & (F.col("_kind") == then) & (F.col("_last._kind") == first) & (wait <= within_ms))
    between = (F.col("_n") - F.col("_last._n") - 1).cast("bigint")
    return pairs.select(*keys, F.col("_last.seq").alias("first_seq"), F.col("seq").alias("then_seq"), wait.alias("wait_ms"), between.alias("n_between"))
