"""Equi-joins of keyed records, their changelogs and windowed forms.

Hot keys: a left outer join cannot have its *right* side split by adaptive
skew handling, and the salary side is the one with a hot key.  So left joins
are built as an inner join (which adaptive execution may split on either side)
plus the left rows whose key has no match, found against the *distinct* right
keys -- a map-side-combined aggregate that no hot key can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    """The distinct non-null values of ``key``, named ``alias``."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()


def inner_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every (left, right) pair with equal keys; nulls never match.  Column names
    of the two sides must not clash."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def left_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join as inner pairs plus unmatched left rows padded with nulls."""
    pairs = inner_pairs(left, right, left_key, right_key)
    keys = distinct_keys(right, right_key, "_rk")
    unmatched = left.join(keys, left[left_key] == keys["_rk"], "left_anti")
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return pairs.unionByName(unmatched.select(*pairs.columns))


def left_join_changes(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_seq: str = "person_seq",
    right_seq: str = "salary_seq",
) -> DataFrame:
    """The add/retract changelog of an unbounded streaming left join, as a table.

    Each left row ``l`` is its own left row.  With ``first`` the smallest right
    sequence number for ``l``'s key, the changes are

    * add ``(l, NULL)`` at ``l``'s sequence when ``first`` is null or later than ``l``;
    * retract ``(l, NULL)`` at ``first`` when ``first`` is later than ``l``;
    * add ``(l, r)`` for every matching right row ``r``, at the later of the two.

    Returns the left and right columns plus ``emit_seq`` and ``is_add``.
    """
    firsts = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_fk")).agg(
        F.min(right_seq).alias("_first")
    )
    with_first = left.join(firsts, left[left_key] == firsts["_fk"], "left").drop("_fk")
    null_right = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    lseq, first = F.col(left_seq), F.col("_first")
    adds_unmatched = with_first.where(first.isNull() | (first > lseq)).select(
        *left.columns, *null_right, lseq.alias("emit_seq"), F.lit(True).alias("is_add")
    )
    retracts = with_first.where(first > lseq).select(
        *left.columns, *null_right, first.alias("emit_seq"), F.lit(False).alias("is_add")
    )
    pairs = inner_pairs(left, right, left_key, right_key).select(
        *left.columns,
        *right.columns,
        F.greatest(lseq, F.col(right_seq)).alias("emit_seq"),
        F.lit(True).alias("is_add"),
    )
    return adds_unmatched.unionByName(retracts).unionByName(pairs)


def same_window_left_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, window_col: str = "window_start_ms"
) -> DataFrame:
    """Left join of rows sharing the key and the window; the right frame's window
    column must be named ``'r_' + window_col``."""
    rw = "r_" + window_col
    pairs = left.join(right, (left[left_key] == right[right_key]) & (left[window_col] == right[rw]), "inner")
    keys = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_rk"), F.col(rw).alias("_rw"))
    keys = keys.distinct()
    unmatched = left.join(keys, (left[left_key] == keys["_rk"]) & (left[window_col] == keys["_rw"]), "left_anti")
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return pairs.unionByName(unmatched.select(*pairs.columns))


def pair_window_sum(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_value: str
) -> DataFrame:
    """Sum of ``right_value`` over all (left, right) key pairs, per left key and
    left window, without building the pairs.

    Every left row in a (key, window) pairs with every right row of the key, so
    the sum is (left rows in the window) x (sum of the key's right values).
    Both sides are aggregated first, map-side, and only the aggregates meet.
    The left frame carries ``window_start_ms`` and ``window_end_ms``.
    """
    counts = left.groupBy(left_key, "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("_n"))
    totals = right.groupBy(F.col(right_key).alias("_rk")).agg(
        F.sum(F.col(right_value).cast("bigint")).alias("_total")
    )
    joined = counts.join(totals, counts[left_key] == totals["_rk"], "inner")
    return joined.select(left_key, "window_start_ms", "window_end_ms", (F.col("_n") * F.col("_total")).alias("total"))
