"""Line feeds: one text record per row, with its arrival position and time.

Every feed has the declared schema ``seq BIGINT, arrival_ts TIMESTAMP,
line STRING``; it is never inferred.  ``seq`` orders arrivals; rows that share
a ``seq`` are redeliveries of one arrival and are identical.

A feed is addressed by a path: a Parquet file, or a folder of Parquet files
(the usual layout on a cluster).  ``feed_path`` builds the path of a named feed
inside a folder that holds one ``<name>.parquet`` per feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.lines import FEED_FORMATS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FEED_NAMES: tuple[str, ...] = tuple(FEED_FORMATS)


def feed_path(folder: str, name: str) -> str:
    """Path of feed ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A feed as a table, with the declared line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a file stream, with the declared line schema.

    A folder is watched for new Parquet files.  A single file is read through
    its folder with a file-name filter, because a file stream needs a folder.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def arrivals(df: DataFrame) -> DataFrame:
    """Each arrival once: redelivered rows (same ``seq``) collapse to one.

    Rows sharing a ``seq`` are copies, identical in every column, and so is
    everything derived from them; a plain ``distinct`` therefore keeps each
    arrival exactly once.  It runs as a hash aggregate with map-side
    combining, and its shuffle spreads on all columns, ``seq`` included, so no
    hot key can skew it.
    """
    return df.distinct()


def tagged_feeds(spark: SparkSession, folder: str, names: tuple[str, ...] = FEED_NAMES) -> DataFrame:
    """All named feeds in one table with a ``source`` column naming each."""
    parts = [read_feed(spark, feed_path(folder, name)).withColumn("source", F.lit(name)) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("source", "seq", "arrival_ts", "line")
