"""Streaming jobs whose results do not depend on how their input arrives.

A job streams the new files of its feeds into a store of its own, exactly once and
with nothing dropped for being late.  Files may come in any order and in any number of
runs, and the result is always that of the table operator over all arrivals so far.

Jobs with a ``step`` work on what is new (``tidemark.streaming.stretches``): they cost as much as
the new files, and older files only replace what was published since.  The others
compute their table anew over everything stored.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import FEED_FORMATS
from tidemark.operators import parse
from tidemark.session import stable_dir
from tidemark.sources.feeds import feed_path, read_feed
from tidemark.sources.sinks import write_table
from tidemark.streaming.runs import ensure_dir, feed_stream, output_dir, run
from tidemark.streaming.stretches import Step, advance, read_result


@dataclass(frozen=True)
class Job:
    """A table operator of (spark, folder) to publish over ``feeds``, in ``order`` if it has one.

    With a ``step``, the published rows are those of all stretches and, through ``finish``, of the
    state after the last; with ``newest_only``, they are that state alone.
    """

    name: str
    feeds: tuple[str, ...]
    table: Callable[[SparkSession, str], DataFrame]
    order: tuple[str, ...] = ()
    step: Step | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None
    newest_only: bool = False


def land(spark: SparkSession, folder: str, feeds: tuple[str, ...], job_dir: str) -> str:
    """Stream the feeds' new files into the job's store; returns its folder, laid out like the source."""
    store = output_dir(job_dir, "feeds")
    for feed in feeds:
        path = feed_path(store, feed)
        ensure_dir(spark, path)
        run(feed_stream(spark, feed_path(folder, feed)).writeStream.format("parquet").option("path", path), job_dir, feed)
    return store


def publish(spark: SparkSession, job: Job, folder: str) -> tuple[DataFrame, DataFrame]:
    """Take in what is new and write the job's result and its quarantine: null and malformed
    lines with source, seq, line and reason.  Returns both as written.

    A result with an order is written in it: its files, by name, follow each other.
    """
    job_dir = stable_dir(spark, job.name, folder)
    if job.step:
        advance(spark, job.feeds, job.step, folder, job_dir)
        result, state, quarantine = read_result(spark, job.feeds, job.step, job_dir)
        if job.finish:
            result = job.finish(state) if job.newest_only else result.unionByName(job.finish(state))
        return result.orderBy(*job.order) if job.order else result, quarantine
    store = land(spark, folder, job.feeds, job_dir)
    run_name = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    bad = None
    for feed in job.feeds:
        rows = parse.rejects(read_feed(spark, feed_path(store, feed)), FEED_FORMATS[feed])
        rows = rows.select(F.lit(feed).alias("source"), "seq", "line", "reason")
        bad = rows if bad is None else bad.union(rows)
    quarantine = write_table(bad, output_dir(job_dir, f"quarantine/{run_name}"))
    result = job.table(spark, store)
    if not job.order:
        return write_table(result, output_dir(job_dir, f"result/{run_name}")), quarantine
    written = write_table(result.orderBy(*job.order), output_dir(job_dir, f"result/{run_name}"))
    return written.orderBy(*job.order), quarantine
