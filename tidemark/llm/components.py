"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over ``links`` (a, b), as node and component.

    In each round a node's larger neighbours, and then its smaller ones, are linked
    to the smallest of them, which at least halves long chains; the rounds end when
    every node hangs on its component's smallest.  A node with very many links is
    summed up by ``min`` before the shuffle and never gathered.  Every round is
    written to the checkpoint folder.  Nodes without a link have no row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        new = small.where("a <> b").distinct().checkpoint()
        if new.count() == links.count() and new.exceptAll(links).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = new
