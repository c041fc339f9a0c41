"""Windowed and session aggregates, lateness audits and late-row handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lines as L
from tidemark.functions.time import format_utc_seconds, to_timestamp
from tidemark.operators import lateness, parse, windows
from tidemark.operators.ordered import Blocks, plan_blocks, running_sum
from tidemark.plans.feeds import event_time_table, typed_feed
from tidemark.plans.sql import duck_timestamp, pmod_sql, trunc_div_sql, valid_records_sql
from tidemark.session import run_dir
from tidemark.sources.feeds import feed_path, read_feed
from tidemark.sources.sinks import write_table

# Job settings, in milliseconds: tumbling and sliding window size, slide of the
# sliding windows, session gap, and disorder tolerated by the bounded watermark.
WINDOW_MS = 5000
SLIDE_MS = 2000
SESSION_GAP_MS = 5000
DISORDER_MS = 2000

ORDERS_SQL = valid_records_sql("order_lines")
EVENTS_SQL = valid_records_sql("timed_event_lines")
TIMED_PERSONS_SQL = valid_records_sql("timed_person_lines")


def feed_records(spark: SparkSession, data_dir: str, feed: str, *extra: str, distinct: bool = True) -> DataFrame:
    """Valid records of a feed (lazy, nothing written), one per arrival; with
    ``distinct=False`` redeliveries are left for the next operator to drop
    inside its own shuffle."""
    return parse.records(read_feed(spark, feed_path(data_dir, feed)), L.FEED_FORMATS[feed], *extra, distinct=distinct)


def feed_blocks(spark: SparkSession, data_dir: str, *feeds: str) -> Blocks:
    """Arrival-order blocks planned from the feeds' ``seq`` column alone."""
    seqs = None
    for feed in feeds:
        part = read_feed(spark, feed_path(data_dir, feed)).select("seq")
        seqs = part if seqs is None else seqs.unionByName(part)
    return plan_blocks(seqs, "seq")


# ---- windows over the whole order feed ------------------------------------------------


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of b per a and epoch-aligned 5 s window of the order feed."""
    orders = windows.tumbling(feed_records(spark, data_dir, "order_lines"), "ts_ms", WINDOW_MS)
    return windows.window_sum(orders, ["a"], "b", with_count=True)


TUMBLING_SUM_SQL = f"""
SELECT a, {duck_timestamp('ws')} AS window_start, {duck_timestamp('ws + 5000')} AS window_end,
       CAST(sum(b) AS BIGINT) AS total, count(*) AS n
FROM (SELECT a, b, ts_ms - {pmod_sql('ts_ms', 5000)} AS ws FROM ({ORDERS_SQL}))
GROUP BY a, ws
"""


def sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a over 5 s windows starting every 2 s."""
    orders = windows.sliding(feed_records(spark, data_dir, "order_lines"), "ts_ms", WINDOW_MS, SLIDE_MS)
    return windows.window_sum(orders, ["a"], "b")


SLIDING_SUM_SQL = f"""
SELECT a, {duck_timestamp('ws')} AS window_start, {duck_timestamp('ws + 5000')} AS window_end,
       CAST(sum(b) AS BIGINT) AS total
FROM (SELECT a, b, ts_ms, ts_ms - {pmod_sql('ts_ms', 2000)} - 2000 * i AS ws
      FROM ({ORDERS_SQL}) CROSS JOIN (VALUES (0), (1), (2)) AS k(i))
WHERE ws > ts_ms - 5000
GROUP BY a, ws
"""


def session_sum_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a over event-time sessions with a 5 s gap, whole feed."""
    orders = feed_records(spark, data_dir, "order_lines")
    return session_times(windows.session_sum(orders, ["a"], "ts_ms", "b", SESSION_GAP_MS))


def session_times(sessions: DataFrame, *extra: str) -> DataFrame:
    """Sessions of the orders with their bounds as timestamps, after any ``extra`` columns."""
    return sessions.select(
        *extra,
        "a",
        to_timestamp(F.col("session_start_ms")).alias("session_start"),
        to_timestamp(F.col("session_end_ms")).alias("session_end"),
        "total",
    )


SESSION_SUM_EVENT_TIME_SQL = f"""
WITH o AS ({ORDERS_SQL}),
f AS (SELECT a, b, ts_ms,
             CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY a ORDER BY ts_ms) <= 5000 THEN 0 ELSE 1 END AS st
      FROM o),
g AS (SELECT *, sum(st) OVER (PARTITION BY a ORDER BY ts_ms, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT a, {duck_timestamp('min(ts_ms)')} AS session_start, {duck_timestamp('max(ts_ms) + 5000')} AS session_end,
       CAST(sum(b) AS BIGINT) AS total
FROM g GROUP BY a, sid
"""


def tumbling_int_avg_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average of b per a and 5 s window over every valid order row."""
    orders = windows.tumbling(feed_records(spark, data_dir, "order_lines"), "ts_ms", WINDOW_MS)
    return windows.window_int_avg(orders, ["a"], "b")


TUMBLING_INT_AVG_ALL_ROWS_SQL = f"""
SELECT a, {duck_timestamp('we')} AS hwe, CAST({trunc_div_sql('s', 'n')} AS INTEGER) AS ab
FROM (SELECT a, ts_ms - {pmod_sql('ts_ms', 5000)} + 5000 AS we, sum(b) AS s, count(*) AS n
      FROM ({ORDERS_SQL}) GROUP BY a, we)
"""


# ---- lateness ---------------------------------------------------------------------------


def _audit_columns(audited: DataFrame, key: str) -> DataFrame:
    return audited.select("seq", key, "ts_ms", "watermark", "window_end", "is_late")


def lateness_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timed event: the bounded-disorder watermark (largest earlier time, at
    least 0, minus 2 s), its window end and whether it arrived late."""
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_event_lines")
    return _audit_columns(lateness.audit(events, blocks, delay_ms=DISORDER_MS, floor_ms=0, dedupe=True), "id")


def _lateness_sql(records: str, key: str, delay: int, floor: bool) -> str:
    seen = "greatest(coalesce(seen, 0), 0)" if floor else "seen"
    return f"""
WITH r AS ({records}),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r),
w AS (SELECT seq, {key}, ts_ms, {seen} - {delay} AS watermark,
             ts_ms - {pmod_sql('ts_ms', 5000)} + 5000 AS window_end FROM m)
SELECT seq, {key}, ts_ms, watermark, window_end, coalesce(window_end - 1 <= watermark, false) AS is_late FROM w
"""


LATENESS_BOUNDED_SQL = _lateness_sql(EVENTS_SQL, "id", 2000, True)


def lateness_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: the ascending-time watermark (largest earlier time minus 1 ms)."""
    orders = feed_records(spark, data_dir, "order_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "order_lines")
    return _audit_columns(lateness.audit(orders, blocks, delay_ms=1, dedupe=True), "a")


LATENESS_ASCENDING_SQL = _lateness_sql(ORDERS_SQL, "a", 1, False)


def lateness_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timed person row: the watermark equal to the latest time seen before it."""
    persons = feed_records(spark, data_dir, "timed_person_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_person_lines")
    return _audit_columns(lateness.audit(persons, blocks, delay_ms=0, dedupe=True), "pid")


LATENESS_LAST_SEEN_SQL = _lateness_sql(TIMED_PERSONS_SQL, "pid", 0, False)


def drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events whose window is still open on arrival (2 s of tolerated disorder).

    The audit is written once, partitioned by ``is_late``: the ``false`` part is
    the kept table and the ``true`` part the side table of late rows.
    """
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_event_lines")
    audited = lateness.audit(events, blocks, delay_ms=DISORDER_MS, floor_ms=0, dedupe=True)
    out = run_dir(spark, "drop_late_rows")
    written = write_table(audited.select("seq", "id", "name", "ts_ms", "is_late"), out, partition_by=["is_late"])
    return written.where(~F.col("is_late")).select("seq", "id", "name", "ts_ms")


DROP_LATE_ROWS_SQL = f"""
SELECT e.seq, e.id, e.name, e.ts_ms FROM ({EVENTS_SQL}) e JOIN ({LATENESS_BOUNDED_SQL}) l ON e.seq = l.seq
WHERE NOT l.is_late
"""


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event id: valid rows, late rows, and how far it trailed the largest earlier time."""
    audited = lateness_bounded(spark, data_dir)
    # The distance can exceed 64 bits; what then exceeds them counts as the most they hold.
    behind = F.col("watermark").cast("decimal(20,0)") + DISORDER_MS - F.col("ts_ms")
    behind = F.least(F.greatest(F.lit(0), behind), F.lit(2**63 - 1).cast("decimal(20,0)"))
    return audited.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("is_late").cast("bigint")).alias("n_late"),
        F.max(behind).cast("bigint").alias("max_behind_ms"),
    )


LATENESS_REPORT_SQL = f"""
SELECT id, count(*) AS n_rows, CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(max(greatest(0, watermark + 2000 - ts_ms)) AS BIGINT) AS max_behind_ms
FROM ({LATENESS_BOUNDED_SQL}) GROUP BY id
"""


def tolerance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many timed events need each whole second of tolerated disorder to be on time,
    and how many would still be late under it: the choice of a watermark delay."""
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_event_lines")
    audited = lateness.audit(events, blocks, floor_ms=0, dedupe=True)
    # A row is on time once the tolerance exceeds how far its window's last millisecond lies
    # behind the largest earlier time.  Decimals hold the distance of any two 64-bit times.
    wide = "decimal(20,0)"
    last = F.col("ts_ms").cast(wide) - F.pmod("ts_ms", F.lit(WINDOW_MS)) + (WINDOW_MS - 1)
    audited = audited.withColumn("behind", F.col("watermark").cast(wide) - last)
    need = F.when(F.col("behind") < 0, F.lit(0).cast("bigint")).otherwise(F.expr("behind div 1000") + 1)
    needs = audited.groupBy(need.alias("tolerance_s")).agg(F.count(F.lit(1)).alias("n_rows"))
    needs = write_table(needs.withColumn("descending", -F.col("tolerance_s")), run_dir(spark, "tolerance_profile"))
    summed = running_sum(needs, [], ["descending"], "n_rows", "n_from", plan_blocks(needs, "descending"), "descending")
    return summed.select("tolerance_s", "n_rows", (F.col("n_from") - F.col("n_rows")).alias("n_late"))


TOLERANCE_PROFILE_SQL = f"""
WITH b AS (SELECT greatest(coalesce(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
                  - (ts_ms - {pmod_sql('ts_ms', 5000)} + 4999) AS behind
           FROM ({EVENTS_SQL})),
n AS (SELECT CASE WHEN behind < 0 THEN 0 ELSE behind // 1000 + 1 END AS tolerance_s, count(*) AS n_rows FROM b GROUP BY 1)
SELECT CAST(tolerance_s AS BIGINT) AS tolerance_s, n_rows,
       CAST(sum(n_rows) OVER (ORDER BY tolerance_s DESC) - n_rows AS BIGINT) AS n_late
FROM n
"""


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed event's time as a timestamp and as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    events = feed_records(spark, data_dir, "timed_event_lines")
    ts = F.col("ts_ms")
    return events.select("seq", "ts_ms", to_timestamp(ts).alias("event_time"), format_utc_seconds(ts).alias("formatted"))


FORMAT_EVENT_TIME_SQL = f"""
SELECT seq, ts_ms, {duck_timestamp('ts_ms')} AS event_time,
       CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') END AS formatted
FROM ({EVENTS_SQL})
"""


# ---- the windowed jobs -------------------------------------------------------------------


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each id's 5 s event-time window, late rows (2 s of tolerated
    disorder) dropped, windows still open at the end included."""
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_event_lines")
    kept, _ = lateness.split_late(lateness.audit(events, blocks, delay_ms=DISORDER_MS, floor_ms=0, dedupe=True))
    kept = windows.tumbling(kept, "ts_ms", WINDOW_MS)
    return kept.select(
        "seq",
        "id",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_end_ms")).alias("window_end"),
        "name",
        "ts_ms",
    )


WINDOW_MEMBERS_SQL = f"""
SELECT e.seq, e.id, {duck_timestamp('e.ts_ms - ' + pmod_sql('e.ts_ms', 5000))} AS window_start,
       {duck_timestamp('l.window_end')} AS window_end, e.name, e.ts_ms
FROM ({EVENTS_SQL}) e JOIN ({LATENESS_BOUNDED_SQL}) l ON e.seq = l.seq WHERE NOT l.is_late
"""


def tumbling_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average of b per a and 5 s window of the order table, rows whose
    window had closed under the ascending watermark dropped.

    The parsed feed is registered as the table ``orders`` (malformed lines
    quarantined beside it) and queried by name; the result is written.
    """
    typed = typed_feed(spark, data_dir, "order_lines", job="tumbling_int_avg_orders")
    orders = event_time_table(typed, "orders")
    blocks = feed_blocks(spark, data_dir, "order_lines")
    kept, _ = lateness.split_late(lateness.audit(orders, blocks, delay_ms=1))
    result = windows.window_int_avg(windows.tumbling(kept, "ts_ms", WINDOW_MS), ["a"], "b")
    out = run_dir(spark, "tumbling_int_avg")
    return write_table(result, out)


TUMBLING_INT_AVG_SQL = f"""
SELECT a, {duck_timestamp('we')} AS hwe, CAST({trunc_div_sql('s', 'n')} AS INTEGER) AS ab
FROM (SELECT o.a, l.window_end AS we, sum(o.b) AS s, count(*) AS n
      FROM ({ORDERS_SQL}) o JOIN ({LATENESS_ASCENDING_SQL}) l ON o.seq = l.seq
      WHERE NOT l.is_late GROUP BY o.a, l.window_end)
"""


def corrected_averages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Correct the averages that ``tumbling_int_avg`` published, for rows that came late.

    Returns the corrections, with the old and the new average and the number of late rows,
    and the published table with them applied; both are written.
    """
    published = tumbling_int_avg(spark, data_dir)
    orders = feed_records(spark, data_dir, "order_lines", distinct=False)
    audited = lateness.audit(orders, feed_blocks(spark, data_dir, "order_lines"), delay_ms=1, dedupe=True)
    windowed = windows.tumbling(audited, "ts_ms", WINDOW_MS)
    late = windowed.groupBy("a", "window_end_ms").agg(F.sum(F.col("is_late").cast("bigint")).alias("n_late"))
    late = late.where("n_late > 0").select("a", to_timestamp(F.col("window_end_ms")).alias("hwe"), "n_late")
    complete = tumbling_int_avg_all_rows(spark, data_dir).withColumnRenamed("ab", "new_ab")
    old = published.withColumnRenamed("ab", "old_ab")
    changed = late.join(complete, ["a", "hwe"]).join(old, ["a", "hwe"], "left")
    changed = changed.where(~F.col("old_ab").eqNullSafe(F.col("new_ab")))
    corrections = write_table(changed.select("a", "hwe", "old_ab", "new_ab", "n_late"), run_dir(spark, "late_corrections"))
    updated = published.join(corrections, ["a", "hwe"], "full").select("a", "hwe", F.coalesce("new_ab", "ab").alias("ab"))
    return corrections, write_table(updated, run_dir(spark, "corrected_averages"))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published window averages that late rows change, and those that only late rows have."""
    return corrected_averages(spark, data_dir)[0]


LATE_CORRECTIONS_SQL = f"""
SELECT a, hwe, p.ab AS old_ab, c.ab AS new_ab, n_late
FROM ({TUMBLING_INT_AVG_ALL_ROWS_SQL}) c
JOIN (SELECT a, {duck_timestamp('window_end')} AS hwe, count(*) AS n_late
      FROM ({LATENESS_ASCENDING_SQL}) WHERE is_late GROUP BY ALL) l USING (a, hwe)
LEFT JOIN ({TUMBLING_INT_AVG_SQL}) p USING (a, hwe)
WHERE p.ab IS DISTINCT FROM c.ab
"""


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amount per key over arrival-time sessions with a 5 s gap.

    Arrival time is processing time, so it never decreases along ``seq`` and
    time order is arrival order; the session operator therefore works on
    arrival microseconds directly.
    """
    tallies = feed_records(spark, data_dir, "tally_lines", "arrival_ts")
    tallies = tallies.withColumn("arrival_us", F.unix_micros("arrival_ts"))
    sessions = windows.session_sum(tallies, ["key"], "arrival_us", "amount", SESSION_GAP_MS * 1000)
    return sessions.select(
        "key",
        F.timestamp_micros("session_start_ms").alias("session_start"),
        F.timestamp_micros("session_end_ms").alias("session_end"),
        "total",
    )


ARRIVAL_SESSIONS_SQL = f"""
WITH t AS ({valid_records_sql('tally_lines', 'arrival_ts')}),
f AS (SELECT key, amount, seq, arrival_ts,
             CASE WHEN arrival_ts - lag(arrival_ts) OVER (PARTITION BY key ORDER BY seq) <= INTERVAL 5 SECOND
                  THEN 0 ELSE 1 END AS st
      FROM t),
g AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       CAST(sum(amount) AS BIGINT) AS total
FROM g GROUP BY key, sid
"""


# ---- table forms of the streaming window sums -----------------------------------------


def tumbling_sum_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a and 5 s window, rows late under the ascending watermark dropped."""
    orders = feed_records(spark, data_dir, "order_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "order_lines")
    kept, _ = lateness.split_late(lateness.audit(orders, blocks, delay_ms=1, dedupe=True))
    return windows.window_sum(windows.tumbling(kept, "ts_ms", WINDOW_MS), ["a"], "b")


TUMBLING_SUM_ON_TIME_SQL = f"""
SELECT a, {duck_timestamp('ws')} AS window_start, {duck_timestamp('ws + 5000')} AS window_end,
       CAST(sum(b) AS BIGINT) AS total
FROM (SELECT o.a, o.b, o.ts_ms - {pmod_sql('o.ts_ms', 5000)} AS ws
      FROM ({ORDERS_SQL}) o JOIN ({LATENESS_ASCENDING_SQL}) l ON o.seq = l.seq WHERE NOT l.is_late)
GROUP BY a, ws
"""


def sliding_sum_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a over sliding windows, each row counted only in its windows
    that end after the largest earlier time."""
    orders = feed_records(spark, data_dir, "order_lines", distinct=False)
    audited = lateness.audit(orders, feed_blocks(spark, data_dir, "order_lines"), delay_ms=0, dedupe=True)
    rows = windows.sliding(audited, "ts_ms", WINDOW_MS, SLIDE_MS)
    rows = rows.where(F.col("watermark").isNull() | (F.col("window_end_ms") > F.col("watermark")))
    return windows.window_sum(rows, ["a"], "b")


SLIDING_SUM_ON_TIME_SQL = f"""
WITH m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM ({ORDERS_SQL})),
w AS (SELECT a, b, ts_ms, seen, ts_ms - {pmod_sql('ts_ms', 2000)} - 2000 * i AS ws
      FROM m CROSS JOIN (VALUES (0), (1), (2)) AS k(i))
SELECT a, {duck_timestamp('ws')} AS window_start, {duck_timestamp('ws + 5000')} AS window_end,
       CAST(sum(b) AS BIGINT) AS total
FROM w WHERE ws > ts_ms - 5000 AND (seen IS NULL OR ws + 5000 > seen)
GROUP BY a, ws
"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timed events set aside as late under 2 s of tolerated disorder, with the
    watermark they met and the end of the window that had already closed."""
    events = feed_records(spark, data_dir, "timed_event_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "timed_event_lines")
    _, late = lateness.split_late(lateness.audit(events, blocks, delay_ms=DISORDER_MS, floor_ms=0, dedupe=True))
    return late.select("seq", "id", "name", "ts_ms", "watermark", "window_end")


LATE_EVENTS_SQL = f"""
SELECT e.seq, e.id, e.name, e.ts_ms, l.watermark, l.window_end
FROM ({EVENTS_SQL}) e JOIN ({LATENESS_BOUNDED_SQL}) l ON e.seq = l.seq WHERE l.is_late
"""
