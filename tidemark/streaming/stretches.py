"""Results that grow with the feed: each run works on the lines that are new, and on what they change.

Arrivals are kept in **stretches** of consecutive ``seq``.  A stretch has its lines, parsed once as
they come in and stored by feed, the result rows that they give, and the state after them:
running totals, say, or windows still open.
A batch of later lines makes a new stretch, which needs only the state before it.  Lines
older than some stretches go into the one they belong to, and from there on results and
states are made anew: what was published of these stretches is replaced, nothing else.

Which stretches count is written to a log after all their files, one entry for each batch.
Readers take the newest entry, so they always see the whole result after some batch; a batch that is
repeated after a failure changes nothing.  Files of replaced stretches stay, as a reader may still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.lines import FEED_FORMATS
from tidemark.operators import parse
from tidemark.sources.feeds import LINE_SCHEMA, feed_path
from tidemark.sources.sinks import write_table
from tidemark.streaming.runs import feed_stream, run

ARRIVALS = StructType([*LINE_SCHEMA.fields]).add("source", "string")


@dataclass
class Past:
    """What came before a stretch: the last ``seq``, the state table and small ``marks`` such as the
    largest time seen; ``earlier`` reads a feed's records.  None and empty before the first one."""

    folder: str
    until: int | None = None
    state: DataFrame | None = None
    marks: dict = field(default_factory=dict)
    earlier: Callable[[str], DataFrame] | None = None

    def written(self, rows: DataFrame) -> DataFrame:
        """Keep rows that both the result and the new state are made of."""
        return write_table(rows, f"{self.folder}/{uuid.uuid4().hex}")


#: Takes the past and the stretch's records by feed; returns its result, the new state and marks.
Step = Callable[[Past, dict[str, DataFrame]], tuple[DataFrame, DataFrame, dict]]


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def newest_entry(spark: SparkSession, job_dir: str) -> dict:
    """The last entry of the log."""
    fs, pattern = _file_system(spark, f"{job_dir}/log/*.json")
    names = sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])
    if not names:
        return {"batch": -1, "stretches": [], "quarantine": []}
    return json.loads(spark.read.text(names[-1], wholetext=True).first().value)


def commit_entry(spark: SparkSession, job_dir: str, entry: dict) -> None:
    """Write under another name first: a log entry is there as a whole or not at all."""
    fs, draft = _file_system(spark, f"{job_dir}/log/{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(entry).encode()))
    out.close()
    if not fs.rename(draft, _file_system(spark, f"{job_dir}/log/{entry['batch']:012d}.json")[1]):
        raise RuntimeError(f"batch {entry['batch']} of {job_dir} is already in its log")


def stored_table(spark: SparkSession, part: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(part["schema"])).parquet(part["path"])


def stored(rows: DataFrame, path: str) -> dict:
    write_table(rows, path)
    return {"path": path, "schema": rows.schema.jsonValue()}


def _typed(lines: DataFrame, feed: str) -> DataFrame:
    return parse.typed_lines(lines.select(*LINE_SCHEMA.names), FEED_FORMATS[feed])


def _lines(spark: SparkSession, stretches: list[dict], feed: str) -> DataFrame:
    """The feed's typed lines in stretches that follow each other; a file may hold lines of several."""
    paths = sorted({f"{folder}/{feed}" for s in stretches for folder in s["arrivals"]})
    schema = _typed(spark.createDataFrame([], LINE_SCHEMA), feed).schema
    return spark.read.schema(schema).parquet(*paths).where(F.col("seq").between(stretches[0]["since"], stretches[-1]["until"]))


def _records(lines: DataFrame, feed: str) -> DataFrame:
    return parse.records(lines, FEED_FORMATS[feed], "arrival_ts", distinct=False)


def _made(spark: SparkSession, feeds: tuple[str, ...], step: Step, stretch: dict, before: list[dict], folder: str) -> dict:
    """The stretch with its result and state, given the stretches before it."""
    past = Past(folder)
    if before:
        last = before[-1]
        past = Past(folder, last["until"], stored_table(spark, last["state"]), last["marks"], lambda feed: _records(_lines(spark, before, feed), feed))
    result, state, marks = step(past, {feed: _records(_lines(spark, [stretch], feed), feed) for feed in feeds})
    name = f"{folder}/{uuid.uuid4().hex}"
    return stretch | {"result": stored(result, f"{name}-result"), "state": stored(state, f"{name}-state"), "marks": marks}


def _take(spark: SparkSession, feeds: tuple[str, ...], step: Step, job_dir: str, batch: DataFrame, number: int) -> None:
    """Add a batch of lines, some of which may have been here before."""
    log = newest_entry(spark, job_dir)
    if number <= log["batch"]:
        return
    folder = f"{job_dir}/stretches/{number:012d}-{uuid.uuid4().hex[:8]}"
    known = []
    if log["stretches"]:
        low = batch.agg(F.min("seq")).first()[0]
        known = [s for s in log["stretches"] if low is not None and s["until"] >= low]
    arrived, ends = {}, []
    for feed in feeds:
        # Copies meet by seq, and lines stay in its order: sums per key and stretch of time are then small before they move.
        lines = batch.where(F.col("source") == feed).repartitionByRange("seq").distinct()
        if known:
            lines = lines.join(_lines(spark, known, feed).select("seq"), "seq", "left_anti")
        seen = Observation()
        lines = lines.observe(seen, F.min("seq").alias("low"), F.max("seq").alias("high"))
        arrived[feed] = write_table(_typed(lines, feed), f"{folder}/arrivals/{feed}")
        ends += [seq for seq in (seen.get["low"], seen.get["high"]) if seq is not None]
    if not ends:
        return
    low, high = min(ends), max(ends)
    done = [s for s in log["stretches"] if s["until"] < low]
    later = log["stretches"][len(done) :]
    # Lines from before a stretch are one of their own, as are those after the last; others join the stretch they fall into.
    open_end = not later or high > later[-1]["until"]
    todo, start = [], low
    if later and high < later[0]["since"]:
        todo, start = [{"since": low, "until": high, "arrivals": []}], later[0]["since"]
    for stretch in later:
        todo.append({"since": min(start, stretch["since"]), "until": stretch["until"], "arrivals": stretch["arrivals"]})
        start = stretch["until"] + 1
    if open_end:
        todo.append({"since": start, "until": high, "arrivals": []})
    for stretch in todo:
        if stretch["since"] <= high and stretch["until"] >= low:
            stretch["arrivals"] = [*stretch["arrivals"], f"{folder}/arrivals"]
        done.append(_made(spark, feeds, step, stretch, done, folder))
    bad = [parse.rejects(arrived[feed], FEED_FORMATS[feed], distinct=False).withColumn("source", F.lit(feed)) for feed in feeds]
    rejected = stored(reduce(DataFrame.unionByName, bad).select("source", "seq", "line", "reason"), f"{folder}/quarantine")
    commit_entry(spark, job_dir, {"batch": number, "stretches": done, "quarantine": [*log["quarantine"], rejected]})


def advance(spark: SparkSession, feeds: tuple[str, ...], step: Step, folder: str, job_dir: str) -> None:
    """Take in all files of the feeds that are new since the last run."""
    streams = [feed_stream(spark, feed_path(folder, feed)).withColumn("source", F.lit(feed)) for feed in feeds]
    lines = reduce(DataFrame.unionByName, streams)
    run(lines.writeStream.foreachBatch(lambda batch, number: _take(spark, feeds, step, job_dir, batch, number)), job_dir, "stretches")


def read_result(spark: SparkSession, feeds: tuple[str, ...], step: Step, job_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The result rows of all stretches, the state after them and the quarantined lines."""
    log = newest_entry(spark, job_dir)
    if not log["stretches"]:
        nothing = spark.createDataFrame([], ARRIVALS)
        result, state, _ = step(Past(f"{job_dir}/empty"), {feed: _records(_typed(nothing, feed), feed) for feed in feeds})
        return result, state, nothing.select("source", "seq", "line", F.lit("").alias("reason"))
    whole = lambda parts: spark.read.schema(StructType.fromJson(parts[0]["schema"])).parquet(*(p["path"] for p in parts))
    return whole([s["result"] for s in log["stretches"]]), stored_table(spark, log["stretches"][-1]["state"]), whole(log["quarantine"])
