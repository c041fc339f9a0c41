"""Streaming jobs equal their table operators, in whatever order and number of runs the files come."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows
from tidemark.operators import parse
from tidemark.functions.lines import FEED_FORMATS
from tidemark.plans import feeds, streams
from tidemark.sources.feeds import FEED_NAMES, feed_path, read_feed
from tidemark.streaming.jobs import land, publish

JOBS = [
    streams.RUNNING_SUM, streams.ARRIVAL_SESSIONS, streams.GROUP_SUM, streams.GROUP_SUM_CHANGELOG, streams.INNER_JOIN,
    streams.EVENT_SESSIONS, streams.WINDOW_LEFT_JOIN, streams.TUMBLING_SUM, streams.SLIDING_SUM, streams.WINDOW_MEMBERS,
    streams.TUMBLING_INT_AVG, streams.LEFT_JOIN_CHANGELOG, streams.LEFT_JOIN_PAIR_SUM,
    streams.JOIN_WINDOW_PAIR_SUM, streams.PAUSES, streams.BALANCES,
]


def same(a, b):
    assert a.columns == b.columns
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def pieces(spark, source, feed):
    """The feed in three parts, the newest first."""
    lines = read_feed(spark, feed_path(source, feed))
    low, high = lines.approxQuantile("seq", [0.3, 0.6], 0.0)
    return [lines.where(F.col("seq") > high), lines.where(F.col("seq") <= low), lines.where(F.col("seq").between(low + 1, high))]


@pytest.mark.parametrize("job", JOBS, ids=[j.name for j in JOBS])
def test_files_in_any_order_over_several_runs_give_the_table_result(spark, job):
    source, folder = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = {feed: pieces(spark, source, feed) for feed in job.feeds}
    spark.conf.set("spark.tidemark.maxFilesPerTrigger", "1")
    try:
        for k in range(3):
            for n, feed in enumerate(job.feeds):
                # Feeds do not advance together: the second has no file in the middle run, and two in the last.
                for at in ([k], [[0], [], [1, 2]][k])[n]:
                    parts[feed][at].coalesce(1).write.mode("append").parquet(feed_path(folder, feed))
            if k != 1:
                result, quarantine = publish(spark, job, folder)
    finally:
        spark.conf.unset("spark.tidemark.maxFilesPerTrigger")
    same(result, job.table(spark, source))
    for feed in job.feeds:
        expected = parse.rejects(read_feed(spark, feed_path(source, feed)), FEED_FORMATS[feed])
        same(quarantine.where(F.col("source") == feed).select("seq", "line", "reason"), expected.select("seq", "line", "reason"))


def test_changelog_files_follow_the_total_order(spark):
    result, _ = publish(spark, streams.LEFT_JOIN_CHANGELOG, data_dir("sf0.001"))
    files = sorted({f.removeprefix("file://") for f in result.inputFiles()}, key=os.path.basename)
    read = [tuple(r) for f in files for r in spark.read.parquet(f).select("emit_seq", "person_seq", "is_add").collect()]
    assert read and read == sorted(read)


def test_ingested_stream_equals_the_table(spark):
    source = data_dir("odd")
    store = land(spark, source, FEED_NAMES, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    same(feeds.ingest_lines(spark, store), feeds.ingest_lines(spark, source))


def test_wall_clock_sessions_close_and_account_for_every_line(spark):
    path = data_dir("sf0.001")
    sessions = streams.wall_clock_sessions(spark, path, gap_seconds=2)
    total = {r.key: tuple(r)[1:] for r in sessions.groupBy("key").agg(F.sum("total"), F.sum("n")).collect()}
    records = streams.windows.feed_records(spark, path, "tally_lines")
    assert total == {r.key: tuple(r)[1:] for r in records.groupBy("key").agg(F.sum("amount"), F.count("*")).collect()}
    assert sessions.where(F.col("session_end") <= F.col("session_start")).count() == 0


def test_wall_clock_sessions_run_again_without_new_lines(spark):
    """Made-up lines of one key."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, "x 5"), (2, "x 6")], "seq long, line string").selectExpr("seq", "timestamp '2025-01-01' AS arrival_ts", "line")
    rows.write.parquet(feed_path(folder, "tally_lines"))
    for _ in range(2):
        assert [r.total for r in streams.wall_clock_sessions(spark, folder, gap_seconds=1, wait_seconds=60).collect()] == [11]


def test_wall_clock_sessions_still_open_at_the_limit_raise(spark):
    with pytest.raises(TimeoutError):
        streams.wall_clock_sessions(spark, data_dir("odd"), gap_seconds=60, wait_seconds=3)


def test_a_feed_without_bad_lines_and_an_empty_feed(spark):
    """Made-up lines: one valid line at each end of the range of event times, and no others."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in FEED_NAMES:
        spark.createDataFrame([], "seq long, arrival_ts timestamp, line string").write.parquet(feed_path(folder, name))
    assert feeds.line_rejects(spark, folder).count() == 0
    times = [2**63 - 1, -(2**63), 1000]
    for name, line in (("order_lines", "1 2 3 {}"), ("timed_event_lines", "1 x {}"), ("timed_person_lines", "1 2 {}")):
        rows = spark.createDataFrame([(k, line.format(t)) for k, t in enumerate(times)], "seq long, line string")
        rows.selectExpr("seq", "timestamp '2025-01-01' AS arrival_ts", "line").write.mode("append").parquet(feed_path(folder, name))
    w = streams.windows
    for query in (w.tumbling_sum, w.sliding_sum, w.session_sum_event_time, w.lateness_bounded, w.lateness_ascending, w.lateness_last_seen,
                  w.lateness_report, w.drop_late_rows, w.window_members, w.tumbling_int_avg, w.tumbling_int_avg_all_rows, w.format_event_time,
                  streams.joins.window_left_join):
        assert query(spark, folder).collect(), query.__name__
    ordinary = w.tumbling_sum(spark, folder).where("window_start = timestamp '1970-01-01 00:00:00'").collect()
    assert [r.total for r in ordinary] == [2]


@pytest.mark.parametrize("table", sorted(feeds.EVENT_TABLES))
def test_streamed_tables_declare_their_event_time(spark, table):
    stream, column = feeds.stream_table(spark, data_dir("sf0.001"), table), feeds.EVENT_TABLES[table][1]
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert stream.isStreaming and re.search(rf"EventTimeWatermark .*\b{column}#", plan)


def test_closed_windows_come_once_over_several_runs(spark):
    """Made-up orders in two files, the second without late rows."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(*lines):
        rows = spark.createDataFrame(lines, "seq long, line string").selectExpr("seq", "timestamp '2025-01-01' AS arrival_ts", "line")
        rows.coalesce(1).write.mode("append").parquet(feed_path(folder, "order_lines"))
        return {(r.a, r.hwe.timestamp(), r.ab) for r in streams.closed_window_averages(spark, folder).collect()}

    assert arrive((1, "1 -3 0 1000"), (2, "1 -4 0 2000"), (2, "1 -4 0 2000"), (3, "x"), (4, "1 8 0 6000")) == {(1, 5.0, -3)}
    assert arrive((4, "1 8 0 6000"), (5, "1 3 0 7000"), (6, "2 1 0 10000")) == {(1, 5.0, -3), (1, 10.0, 5)}


def test_closed_windows_of_one_batch_equal_the_sql(spark):
    folder = data_dir("sf0.001")
    assert assert_same(streams.closed_window_averages(spark, folder), duck(folder), streams.CLOSED_WINDOW_AVERAGES_SQL) > 0


def test_jobs_of_the_quarantine_run_beside_each_other(spark, monkeypatch):
    """Each made-up job here waits until another one runs too."""
    import threading

    both = threading.Barrier(2, timeout=30)
    bad = spark.createDataFrame([("feed", 1, "x", "missing_field")], "source string, seq long, line string, reason string")

    def publish(spark, job, folder):
        both.wait()
        return None, bad.withColumn("line", F.lit(job.name))

    monkeypatch.setattr(streams, "publish", publish)
    rows = streams.quarantine_by_job(spark, "nowhere").collect()
    assert len(rows) == 8 and {"running_sum_job": "running_sum", "session_sum_job": "arrival_sessions"}.items() <= {r.job: r.line for r in rows}.items()
