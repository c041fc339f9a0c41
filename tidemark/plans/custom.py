"""Jobs that run callers' functions over the feeds.

Each job pairs an entry point of ``tidemark.operators.custom`` with a small
function of the kind a caller would pass, over the real feeds.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import to_timestamp
from tidemark.operators import custom, lateness
from tidemark.plans.windows import DISORDER_MS, WINDOW_MS, feed_blocks, feed_records


def canonical_key(batch: pd.DataFrame) -> pd.DataFrame:
    """Keys that differ only in case or Unicode form get one canonical spelling
    (NFKC, then case folding), beside the exact key."""
    canon = batch["key"].map(lambda k: unicodedata.normalize("NFKC", k).casefold())
    return batch.assign(canonical_key=canon)[["seq", "key", "label", "amount", "canonical_key"]]


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled amounts with a caller's one-to-one function: the canonical key."""
    records = feed_records(spark, data_dir, "amount_lines")
    return custom.map_records(
        records, canonical_key, "seq long, key string, label string, amount int, canonical_key string"
    )


def name_parts(batch: pd.DataFrame) -> pd.DataFrame:
    """One row per '#'-separated part of each event's name, numbered from 0."""
    parts = batch.assign(part=batch["name"].str.split("#")).explode("part")
    parts["part_no"] = parts.groupby(level=0).cumcount()
    return parts[["seq", "id", "part_no", "part"]].reset_index(drop=True)


def udf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events with a caller's one-to-many function: the parts of each name."""
    records = feed_records(spark, data_dir, "timed_event_lines")
    return custom.flat_map_records(records, name_parts, "seq long, id int, part_no int, part string")


def add_amounts(left: dict, right: dict) -> dict:
    """A caller's associative reduce: amounts add up (Python integers never wrap)."""
    return {"amount": int(left["amount"]) + int(right["amount"])}


def udf_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed amounts reduced per key and 5 s arrival-time window with a caller's
    associative function."""
    records = feed_records(spark, data_dir, "tally_lines", "arrival_ts")
    arrival_ms = F.unix_millis("arrival_ts")
    records = records.withColumn("window_start_ms", arrival_ms - F.pmod(arrival_ms, F.lit(WINDOW_MS)))
    reduced = custom.window_reduce(
        records,
        ["key", "window_start_ms"],
        ["amount"],
        add_amounts,
        "key string, window_start_ms long, amount long",
        feed_blocks(spark, data_dir, "tally_lines"),
    )
    return reduced.select(
        "key",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "amount",
    )


def count_and_peak(key: tuple, state, chunk: pd.DataFrame):
    """A caller's ordered fold: per key, how many lines so far and the largest amount so far."""
    count, peak = state if state is not None else (0, None)
    counts = count + pd.Series(range(1, len(chunk) + 1), index=chunk.index)
    peaks = chunk["amount"].astype("int64").cummax()
    if peak is not None:
        peaks = peaks.clip(lower=peak)
    out = pd.DataFrame({"seq": chunk["seq"], "key": chunk["key"], "n": counts, "peak": peaks})
    return (int(counts.iloc[-1]), int(peaks.iloc[-1])), out


def udf_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled amounts through a caller's ordered fold per key, one output per line."""
    records = feed_records(spark, data_dir, "amount_lines")
    return custom.keyed_fold(records, ["key"], ["seq"], count_and_peak, "seq long, key string, n long, peak long")


def rank_members(key: tuple, start: int, end: int, chunks):
    """A caller's window function: each member with its window bounds and its
    arrival rank inside the window."""
    rank = 0
    for chunk in chunks:
        n = len(chunk)
        ranks = range(rank + 1, rank + n + 1)
        rank += n
        yield [(key[0], start, end, seq, name, r) for seq, name, r in zip(chunk["seq"], chunk["name"], ranks)]


def longest_pause(key: tuple, start: int, end: int, chunks):
    """A caller's window function: rows and longest time between neighbours of windows with more than one row."""
    n, last, longest = 0, None, 0
    for chunk in chunks:
        for ts in chunk["ts_ms"].tolist():
            longest = longest if last is None else max(longest, ts - last)
            n, last = n + 1, ts
    if n > 1:
        yield [(key[0], start, end, n, longest)]


PAUSES = "id int, window_start_ms long, window_end_ms long, n_rows long, longest_ms long"


def pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``longest_pause`` over each id's windows of the timed events that were open when their rows came."""
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    audited = lateness.audit(events, feed_blocks(spark, data_dir, "timed_event_lines"), delay_ms=DISORDER_MS, floor_ms=0, dedupe=True)
    kept = custom.event_window(audited.where(~F.col("is_late")), "ts_ms", WINDOW_MS)
    return custom.process_windows(kept, ["id"], "window_start_ms", "window_end_ms", ["ts_ms", "seq"], longest_pause, PAUSES)


def balance(key: tuple, state, chunk: pd.DataFrame):
    """A caller's ordered fold: a balance that never falls below 0, and what was short of it."""
    held, out = state or 0, []
    for seq, amount in zip(chunk["seq"].tolist(), chunk["amount"].tolist()):
        total = held + amount
        held = max(0, total)
        out.append((seq, key[0], held, held - total))
    return held, out


BALANCES = "seq long, key string, balance long, shortfall long"


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``balance`` over each key of the labelled amounts."""
    return custom.keyed_fold(feed_records(spark, data_dir, "amount_lines"), ["key"], ["seq"], balance, BALANCES)


def udf_process_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events per id and 5 s event-time window through a caller's window function."""
    records = custom.event_window(feed_records(spark, data_dir, "timed_event_lines"), "ts_ms", WINDOW_MS)
    ranked = custom.process_windows(
        records,
        ["id"],
        "window_start_ms",
        "window_end_ms",
        ["seq"],
        rank_members,
        "id int, window_start_ms long, window_end_ms long, seq long, name string, rank long",
    )
    return ranked.select(
        "id",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_end_ms")).alias("window_end"),
        "seq",
        "name",
        "rank",
    )


def udf_keyed_state_stream(spark: SparkSession, data_dir: str, job_dir: str) -> DataFrame:
    """The keyed fold of ``udf_keyed_state`` on the amount feed read as a stream,
    its state kept in Spark's state store across micro-batches and restarts."""
    from tidemark.functions import lines as L
    from tidemark.sources.feeds import feed_path
    from tidemark.streaming.records import stream_records
    from tidemark.streaming.runs import feed_stream, output_dir, run

    lines = feed_stream(spark, feed_path(data_dir, "amount_lines"))
    records = stream_records(lines, L.LABELLED_AMOUNT)
    folded = custom.keyed_fold_stream(records, ["key"], ["seq"], count_and_peak, "seq long, key string, n long, peak long")
    writer = folded.writeStream.format("parquet").option("path", output_dir(job_dir, "folded"))
    run(writer, job_dir, "folded")
    return spark.read.parquet(output_dir(job_dir, "folded"))
