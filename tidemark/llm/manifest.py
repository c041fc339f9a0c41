"""A Merkle tree over the records of a table, one subtree for each of its groups.

Sixteen consecutive digests hash to their parent, level by level.  On each level, columns
that lag and lead by fixed offsets, masked by a node's slot and the length of its run, bring
its siblings beside it; the first child of a run has them all and hashes the parent.  Windows
span ``STRETCH`` nodes, so a group that holds most of the table is still spread over all tasks.
Levels shrink sixteenfold; on the way down each node adds its siblings to its parent's path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

FANOUT = 16
#: Consecutive nodes that share a window; a multiple of FANOUT.
STRETCH = FANOUT**3
#: Types of a path: the digests before and after a node in its run, from the lowest level up.
PATH = "array<struct<before: binary, after: binary>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256, in lowercase hex, of fields written one after the other: ``-`` for null, else the
    number of UTF-8 bytes, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def parent(children: Column) -> Column:
    """The digest of digests that follow each other in ``children``; they are hashed as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf, in hex, leads to by the siblings on its path."""
    top = F.aggregate(path, F.unhex(leaf), lambda node, level: parent(F.concat(level["before"], node, level["after"])))
    return F.lower(F.hex(top))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the lowest level up and left to right in each."""
    joined = F.aggregate(path, F.lit(b""), lambda done, level: F.concat(done, level["before"], level["after"]))
    return F.sha2(F.lower(F.hex(joined)), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 in ``order`` as ``at``, and add their number ``n``.

    Rows are sorted over all tasks and written, which fixes who comes where; only the
    number of rows of each tree in each task is summed up over tasks.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "manifest-order").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    parts = parts.select("tree", "part", "first", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("done"), F.sum("held").over(tree).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("at", F.col("row") - F.col("first") + F.col("done")).drop("row", "part", "first", "done")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node within its run of FANOUT."""
    slot = F.col("at") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("n") - F.col("at") + slot)
    stretch = Window.partitionBy("tree", F.floor(F.col("at") / STRETCH)).orderBy("at")
    before = [F.when(slot >= k, F.lag("digest", k).over(stretch)).otherwise(F.lit(b"")) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("digest", k).over(stretch)).otherwise(F.lit(b"")) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, lowest first, and each tree's top with its height."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where("n = 1").withColumn("height", F.lit(len(levels))))
        level = written(_with_siblings(nodes.where("n > 1")), "manifest-level")
        if level.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(level)
        nodes = level.where(F.col("at") % FANOUT == 0).select(
            "tree",
            F.floor(F.col("at") / FANOUT).alias("at"),
            F.ceil(F.col("n") / FANOUT).alias("n"),
            parent(F.concat("digest", "after")).alias("digest"),
            F.lit(None).cast(level.schema["item"].dataType).alias("item"),
        )


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``path`` of all leaves, from those of the tops; ``subroot`` and ``root`` are handed down."""
    down = ["tree", "at", "item", "path", "subroot", "root"]
    above = tops.where(F.col("height") == len(levels)).select(*down)
    for height in range(len(levels) - 1, -1, -1):
        over = above.select("tree", F.col("at").alias("up"), F.col("path").alias("rest"), "subroot", "root")
        own = levels[height].withColumn("up", F.floor(F.col("at") / FANOUT)).join(over, ["tree", "up"])
        own = own.withColumn("path", F.concat(F.array(F.struct("before", "after")), "rest"))
        above = own.select(*down).unionByName(tops.where(F.col("height") == height).select(*down))
    return above


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """The tree over ``leaf``, a digest in hex for each record: add ``subroot`` of the record's
    group, ``root`` of all groups and ``path``, the siblings that lead from the leaf to the root.

    A group's leaves ascend by ``order``, groups by their UTF-8 bytes; null comes first in both.
    Rows that repeat a value of ``order`` are all leaves, ordered by digest; equal rows can't be
    told apart, and each has its own place.  The group of a single record is that leaf.  An empty
    table has no root and no row.  Columns of ``records`` named subroot, root or path are replaced.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "path")]
    # Null sorts before all texts, which get a letter in front.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(tree.alias("tree"), F.unhex(leaf).alias("digest"), F.struct(*kept).alias("item"), F.col(order).alias("place"))
    levels, tops = _climb(_placed(written(leaves, "manifest-leaves"), ["place", "digest"]).drop("place"))
    tops = written(tops, "manifest-subroots")
    groups = tops.select(F.lit("").alias("tree"), "digest", F.struct("tree", "at", "item", "digest", "height").alias("item"))
    groups = groups.withColumn("name", F.col("item.tree"))
    upper, root = _climb(_placed(groups, ["name"]).drop("name"))
    root = root.withColumns({"path": F.array().cast(PATH), "subroot": F.lit(b""), "root": F.col("digest")})
    found = _descend(upper, root).select("item.*", "path", F.col("item.digest").alias("subroot"), "root")
    hexed = lambda c: F.lower(F.hex(c)).alias(c)
    return _descend(levels, written(found, "manifest-groups")).select("item.*", hexed("subroot"), hexed("root"), "path")
