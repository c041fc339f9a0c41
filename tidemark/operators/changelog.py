"""Add/retract changelogs as tables, and netting them back into tables.

A changelog row carries the changed row's columns plus ``is_add``: true adds a
row, false withdraws one, and an update is a retraction followed by an add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import Blocks, running_sums


def group_sum(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Total (BIGINT) of ``value`` per ``key`` over all rows; zeros included."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out or value))


def group_sum_changes(
    df: DataFrame, key: str, value: str, blocks: Blocks, out: str | None = None, dedupe: bool = False
) -> DataFrame:
    """The changelog of a continuously updated grouped sum, one input row at a time
    in ``seq`` order.

    A key's first row adds its total, even when it is 0.  A later row that
    changes the total retracts the old total and then adds the new one; a row
    that leaves it unchanged emits nothing.  Returns ``seq``, ``is_add``, ``key``
    and the total as ``out`` (BIGINT).
    """
    out = out or value
    totals = running_sums(
        df.withColumn("_one", F.lit(1)), [key], ["seq"], {"_total": value, "_pos": "_one"}, blocks, dedupe=dedupe
    )
    value_col = F.col(value).cast("bigint")
    first = F.col("_pos") == 1
    changes = F.when(
        first, F.array(F.struct(F.lit(True).alias("is_add"), F.col("_total").alias("_v")))
    ).when(
        value_col != 0,
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("_total") - value_col).alias("_v")),
            F.struct(F.lit(True).alias("is_add"), F.col("_total").alias("_v")),
        ),
    )
    exploded = totals.select("seq", key, F.explode(changes).alias("_c"))
    return exploded.select("seq", F.col("_c.is_add").alias("is_add"), key, F.col("_c._v").alias(out))


def materialize(changes: DataFrame, cols: list[str]) -> DataFrame:
    """Net a changelog back into a table: ``n`` = adds - retractions per distinct
    value of ``cols`` (nulls compare equal), keeping values with ``n > 0``."""
    signed = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    return changes.groupBy(*cols).agg(F.sum(signed).cast("bigint").alias("n")).where(F.col("n") > 0)
