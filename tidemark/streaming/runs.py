"""Running streaming queries as resumable jobs over file streams.

A job keeps everything under one stable folder (see ``tidemark.session``):
``checkpoint/<query>`` for each streaming query and ``output/<table>`` for what
it writes.  Running the same job again resumes from its checkpoints: files
already processed are skipped and new ones are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources.feeds import read_feed_stream

# Session setting for the number of new files in a micro-batch, and its default.
MAX_FILES_CONF, MAX_FILES = "spark.tidemark.maxFilesPerTrigger", 1000
LIVE_TRIGGER = "2 seconds"


def checkpoint_dir(job_dir: str, query: str) -> str:
    return f"{job_dir}/checkpoint/{query}"


def output_dir(job_dir: str, table: str) -> str:
    return f"{job_dir}/output/{table}"


def start(writer: DataStreamWriter, job_dir: str, query: str, live: bool = False) -> StreamingQuery:
    """Start a query with its checkpoint in the job folder.

    Live queries trigger every two seconds, so state is checkpointed at that
    interval; otherwise the query processes what is available and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir(job_dir, query))
    writer = writer.trigger(processingTime=LIVE_TRIGGER) if live else writer.trigger(availableNow=True)
    return writer.start()


def run(writer: DataStreamWriter, job_dir: str, query: str) -> None:
    """Process everything available, then stop; raise if the query failed."""
    handle = start(writer, job_dir, query)
    handle.awaitTermination()
    if handle.exception() is not None:
        raise RuntimeError(f"streaming query {query} failed: {handle.exception()}")


def ensure_dir(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a file stream, with bounded micro-batches."""
    return read_feed_stream(spark, path, int(spark.conf.get(MAX_FILES_CONF, str(MAX_FILES))))
