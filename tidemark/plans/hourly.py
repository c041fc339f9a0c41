"""Sessions of the order feed, published hour by hour."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import FEED_FORMATS
from tidemark.operators import parse, windows
from tidemark.plans.sql import duck_timestamp, valid_records_sql
from tidemark.plans.windows import SESSION_GAP_MS, session_times
from tidemark.session import stable_dir
from tidemark.sources.feeds import feed_path, read_feed
from tidemark.streaming.stretches import commit_entry, newest_entry, stored, stored_table

HOUR_US = 3_600_000_000
SESSION = ["a", "session_start_ms", "session_end_ms", "total"]


def publish_hour(spark: SparkSession, data_dir: str, hour: int) -> None:
    """Take the order lines that arrived in one clock hour (UTC), numbered from 1970, into the published sessions.

    Reads that hour's lines and the sessions published before, and writes the new table of sessions, what
    changed in it, and the hour's null and malformed lines.  All of it counts once the hour is in the job's
    log; an hour that is there already, or lies before one, changes nothing.
    """
    job_dir = stable_dir(spark, "hourly_sessions", data_dir)
    log = newest_entry(spark, job_dir)
    if log["stretches"] and hour <= log["batch"]:
        return
    since, until = (F.timestamp_micros(F.lit(h * HOUR_US)) for h in (hour, hour + 1))
    lines = read_feed(spark, feed_path(data_dir, "order_lines")).where((F.col("arrival_ts") >= since) & (F.col("arrival_ts") < until))
    fmt, folder = FEED_FORMATS["order_lines"], f"{job_dir}/hours/{hour}-{uuid.uuid4().hex[:8]}"
    found = windows.session_sum(parse.records(lines, fmt), ["a"], "ts_ms", "b", SESSION_GAP_MS)
    if log["stretches"]:
        before = stored_table(spark, log["stretches"][-1]["state"])
        found = found.unionByName(before)
    state = stored(windows.merge_sessions(found, ["a"]), f"{folder}/sessions")
    changes = stored_table(spark, state).withColumn("sign", F.lit(1))
    if log["stretches"]:
        changes = changes.unionByName(before.withColumn("sign", F.lit(-1)))
    changes = changes.groupBy(*SESSION).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    changes = changes.select(F.timestamp_micros(F.lit(hour * HOUR_US)).alias("run"), (F.col("sign") > 0).alias("is_add"), *SESSION)
    part = {"state": state, "result": stored(changes, f"{folder}/changes")}
    rejected = stored(parse.rejects(lines, fmt), f"{folder}/quarantine")
    commit_entry(spark, job_dir, {"batch": hour, "stretches": [*log["stretches"], part], "quarantine": [*log["quarantine"], rejected]})


def hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that the hours made to the published event-time sessions (5 s gap) per a of the orders.

    Publishes the hours that are not yet, one after the other.  A session that later lines extend, or join
    with another, is withdrawn and the new one added.  Call it when an hour is over: lines that come for a
    published hour are not taken.
    """
    hour = F.expr(f"(unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), {HOUR_US})) div {HOUR_US}")
    hours = read_feed(spark, feed_path(data_dir, "order_lines")).select(hour.alias("hour"))
    for row in hours.where("hour IS NOT NULL").distinct().orderBy("hour").collect():
        publish_hour(spark, data_dir, row.hour)
    runs = newest_entry(spark, stable_dir(spark, "hourly_sessions", data_dir))["stretches"]
    if runs:
        schema = stored_table(spark, runs[0]["result"]).schema
        changes = spark.read.schema(schema).parquet(*(run["result"]["path"] for run in runs))
    else:
        changes = spark.createDataFrame([], "run timestamp, is_add boolean, a int, session_start_ms long, session_end_ms long, total long")
    return session_times(changes, "run", "is_add")


HOURLY_SESSIONS_SQL = f"""
WITH o AS (SELECT a, b, ts_ms, epoch_us(arrival_ts) // {HOUR_US} AS hour FROM ({valid_records_sql('order_lines', 'arrival_ts')})),
runs AS (SELECT hour AS run, lead(hour) OVER (ORDER BY hour) AS next FROM (SELECT DISTINCT hour FROM o)),
f AS (SELECT run, next, a, b, ts_ms,
             CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY run, a ORDER BY ts_ms) <= 5000 THEN 0 ELSE 1 END AS st
      FROM runs JOIN o ON o.hour <= run),
g AS (SELECT *, sum(st) OVER (PARTITION BY run, a ORDER BY ts_ms, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f),
s AS (SELECT run, next, a, min(ts_ms) AS ss, max(ts_ms) + 5000 AS se, CAST(sum(b) AS BIGINT) AS total FROM g GROUP BY run, next, a, sid),
now AS (SELECT run, a, ss, se, total FROM s),
before AS (SELECT next AS run, a, ss, se, total FROM s WHERE next IS NOT NULL),
c AS (SELECT true AS is_add, * FROM (FROM now EXCEPT FROM before) UNION ALL SELECT false, * FROM (FROM before EXCEPT FROM now))
SELECT epoch_ms(CAST(run * 3600000 AS BIGINT)) AS run, is_add, a, {duck_timestamp('ss')} AS session_start, {duck_timestamp('se')} AS session_end, total
FROM c
"""
