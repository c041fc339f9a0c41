"""What happens in the timed feeds: event patterns, the busiest keys and how late lines come."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import lines as L
from tidemark.functions.time import MAX_TIMESTAMP_MS, MIN_TIMESTAMP_MS
from tidemark.operators import parse
from tidemark.operators.patterns import followed_within
from tidemark.plans.sql import reject_reason_sql, valid_records_sql
from tidemark.plans.windows import EVENTS_SQL, SLIDING_SUM_SQL, feed_records, sliding_sum
from tidemark.sources.feeds import arrivals, feed_path, read_feed

#: The longest time from an open to the buy that it led to.
DECISION_MS = 5000
#: Keys listed for each window.
TOP = 3
TIMED_FEEDS = ("timed_event_lines", "order_lines", "timed_person_lines", "timed_salary_lines")
MINUTE_US = 60_000_000


def event_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buy within 5 s of an open of the same id, with no close and no other open between them.

    An event's kind is its name up to the first ``#``.  Events are taken in the order of their time, so
    none is late.
    """
    events = feed_records(spark, data_dir, "timed_event_lines").withColumn("kind", F.substring_index("name", "#", 1))
    found = followed_within(events, ["id"], "ts_ms", "kind", "open", "buy", ("close",), DECISION_MS)
    return found.select(F.col("then_seq").alias("buy_seq"), F.col("first_seq").alias("open_seq"), "id", "wait_ms", "n_between")


EVENT_PATTERN_SQL = f"""
WITH e AS (SELECT seq, id, ts_ms, string_split(name, '#')[1] AS kind, row_number() OVER (PARTITION BY id ORDER BY ts_ms, seq) AS n
           FROM ({EVENTS_SQL})),
m AS (SELECT *, max(CASE WHEN kind IN ('open', 'close') THEN n END)
                OVER (PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM e)
SELECT b.seq AS buy_seq, o.seq AS open_seq, b.id, b.ts_ms - o.ts_ms AS wait_ms, b.n - o.n - 1 AS n_between
FROM m b JOIN e o ON b.id = o.id AND b.mark = o.n
WHERE b.kind = 'buy' AND o.kind = 'open' AND b.ts_ms - o.ts_ms <= 5000
"""


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three keys with the largest sum of b in each 5 s window of the orders, a window every 2 s.

    Equal sums rank by key.  Windows outside years 1 to 9999 are left out.
    """
    sums = sliding_sum(spark, data_dir).where("window_start IS NOT NULL")
    # Spark cuts each task's rows to the first of each window before it shuffles them.
    ranked = sums.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("total"), "a")))
    return ranked.where(F.col("rank") <= TOP).select("window_start", "window_end", "rank", "a", "total")


TOP_KEYS_SQL = f"""
SELECT window_start, window_end, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, a) AS INTEGER) AS rank, a, total
FROM ({SLIDING_SUM_SQL}) WHERE window_start IS NOT NULL QUALIFY rank <= {TOP}
"""


def feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timed feed and minute of arrival: valid and rejected lines, and the median, 99th percentile and
    largest delay of event time behind arrival, in milliseconds.

    The values are exact.  They come from the number of lines with each delay, so that a busy minute
    is summed up before it meets in one task.  Times outside years 1 to 9999 have no delay.
    """
    us, ts = F.unix_micros("arrival_ts"), F.col("ts_ms")
    delay = F.when(ts.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.floor(us / 1000).cast("bigint") - ts)

    def classified(feed: str) -> DataFrame:
        rows = parse.classify(read_feed(spark, feed_path(data_dir, feed)), L.FEED_FORMATS[feed])
        valid = F.col("outcome") == L.OUTCOME_VALID
        minute = F.timestamp_micros(us - F.pmod(us, F.lit(MINUTE_US)))
        return arrivals(rows.select("seq", F.lit(feed).alias("source"), minute.alias("minute"), "outcome", F.when(valid, delay).alias("delay")))

    count = lambda *outcomes: F.count(F.when(F.col("outcome").isin(*outcomes), 1))
    lines = reduce(DataFrame.unionByName, map(classified, TIMED_FEEDS))
    counts = lines.groupBy("source", "minute", "delay").agg(
        count(L.OUTCOME_VALID).alias("n_valid"), count(L.OUTCOME_NULL, L.OUTCOME_MALFORMED).alias("n_rejected")
    )
    minute = Window.partitionBy("source", "minute")
    delayed = F.when(F.col("delay").isNotNull(), F.col("n_valid"))
    upto = F.sum(delayed).over(minute.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumns({"upto": upto, "n": F.sum(delayed).over(minute)})
    # The first delay that at least this many lines do not exceed.
    nth = lambda percent: F.min(F.when(F.expr(f"upto >= ({percent} * n + 99) div 100"), F.col("delay")))
    return counts.groupBy("source", "minute").agg(
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_rejected").alias("n_rejected"),
        nth(50).alias("median_ms"),
        nth(99).alias("p99_ms"),
        F.max("delay").alias("max_ms"),
    )


def _feed_delay_sql(feed: str) -> str:
    minute = "epoch_ms(CAST(epoch_us(arrival_ts) // 60000000 * 60000 AS BIGINT)) AS minute"
    return f"""
SELECT '{feed}' AS source, minute, count(v.seq) AS n_valid, count(r.seq) AS n_rejected,
       list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
FROM (SELECT DISTINCT seq, {minute} FROM {feed}) l
LEFT JOIN (SELECT seq, CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_us(arrival_ts) // 1000 - ts_ms END AS delay
           FROM ({valid_records_sql(feed, 'arrival_ts')})) v ON l.seq = v.seq
LEFT JOIN ({reject_reason_sql(feed)}) r ON l.seq = r.seq
GROUP BY minute"""


FEED_DELAY_SQL = f"""
SELECT source, minute, n_valid, n_rejected, delays[(len(delays) + 1) // 2] AS median_ms,
       delays[(99 * len(delays) + 99) // 100] AS p99_ms, delays[-1] AS max_ms
FROM ({' UNION ALL '.join(map(_feed_delay_sql, TIMED_FEEDS))})
"""
