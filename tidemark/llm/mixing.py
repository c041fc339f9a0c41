"""Mix sources to target weights: how often does the mix take each document?"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

#: Documents of a source that are sorted together, at most as expected.
BLOCK = 10_000
WORD = r"[^\x20\x09-\x0D]+"
#: Signs that prose has few of.
RARE_SIGNS = "#$%&*|=<>{}[]\\^~_@!"


def word_count(text: str) -> Column:
    """Runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def prose(text: str) -> Column:
    """A document's quality weight, from 0.05 to 1: the less of it are signs rare in prose, the more."""
    length = F.greatest(F.length(text), F.lit(1))
    signs = F.length(text) - F.length(F.translate(text, RARE_SIGNS, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * signs / length), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times all sizes by them.  No target exceeds ``most`` times its source's size; what
    a source can't take goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn - 1) % len(weights) + 1)
    rows = sizes.withColumn("number", turn).withColumn("weight", weight).withColumn("top", F.col("source_size") * float(most))
    # By rising top per weight, the sources before one are full when its turn comes: what is
    # then left for each unit of weight is greatest at the first source that isn't filled.
    order = Window.orderBy(F.col("top") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * float(share) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    level = F.max("left").over(everywhere)
    rows = rows.withColumn("left", left / F.sum("weight").over(after))
    return rows.withColumn("target", F.least("top", level * F.col("weight"))).drop("left", "top", "weight")


def mix(documents: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often a mix takes each document, so that sources contribute by their weights.

    ``documents`` needs doc_id, source, size (0 or more; null counts as 0) and quality
    (above 0; null counts as 1).  A source whose target exceeds its size is taken whole
    as often as it fits.  The rest is drawn without replacement: each document gets an
    exponential random number divided by its quality, and the smallest are taken until
    the sum of sizes comes closest to the target.  The random numbers are hashes of
    doc_id and ``seed``, so reruns agree; rows that repeat a doc_id are ordered by size.

    Returns doc_id, size, source, source_size, target and times, a row per document.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long"))
    # A random number above 0 and below 1, with 52 bits.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / F.coalesce("quality", F.lit(1.0))
    rows = written(documents.select("doc_id", "source", size.alias("size"), key.alias("key")), "mix-keys")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = written(targets.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).drop("n"), "mix-targets")
    # A large source is sorted in blocks by many tasks; sums over blocks carry the running size on.
    # Of exponential numbers, whatever their rate, at most a part of w / e lies between x and x * exp(w).
    # So with w = e / blocks, no mixture of quality weights overfills a block.
    block = F.floor(F.log(F.col("key")) * F.col("blocks") / math.e)
    keyed = rows.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own").withColumn("block", block)
    sums = keyed.groupBy("number", "block").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("before") + F.sum("size").over(within)
    drawn = (F.col("rest") > 0) & (running - F.col("size") / 2 <= F.col("rest"))
    return (
        keyed.join(sums, ["number", "block"])
        .withColumn("times", F.col("whole") + F.when(drawn, 1).otherwise(0))
        .select("doc_id", "size", "source", "source_size", "target", "times")
    )
