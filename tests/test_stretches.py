"""Jobs on new lines only: what a run reads, what it writes, and what older lines replace.  All lines are made up."""

import json
import tempfile

import pytest

from tidemark.plans import steps
from tidemark.sources.feeds import feed_path
from tidemark.streaming import stretches


class Feed:
    """A job whose step notes how many records each call gets."""

    def __init__(self, spark, name, step):
        self.spark, self.name, self.step, self.sizes = spark, name, step, []
        self.folder, self.job_dir = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def counted(self, past, records):
        self.sizes.append(records[self.name].count())
        return self.step(past, records)

    def arrive(self, *lines):
        rows = self.spark.createDataFrame(lines, "seq long, line string")
        rows = rows.selectExpr("seq", "timestamp_seconds(seq) AS arrival_ts", "line")
        rows.coalesce(1).write.mode("append").parquet(feed_path(self.folder, self.name))
        self.sizes.clear()
        stretches.advance(self.spark, (self.name,), self.counted, self.folder, self.job_dir)
        result, state, bad = stretches.read_result(self.spark, (self.name,), self.step, self.job_dir)
        self.parts = [[tuple(r) for r in stretches.stored_table(self.spark, s["result"]).collect()] for s in self.log()["stretches"]]
        return sorted(map(tuple, result.collect())), state, bad

    def log(self):
        return stretches.newest_entry(self.spark, self.job_dir)


def test_a_run_reads_new_lines_and_what_older_ones_change(spark):
    feed = Feed(spark, "amount_lines", steps.running_sum)
    assert feed.arrive((10, "k a 1"), (11, "k b 2"), (12, "bad"))[0] == [(10, "k", "a", 1, 1), (11, "k", "b", 2, 3)]
    assert feed.arrive((20, "k c 4"), (21, "j d 5"))[0][2:] == [(20, "k", "c", 4, 7), (21, "j", "d", 5, 5)]
    assert feed.sizes == [2]
    first = feed.log()["stretches"][0]
    # A copy of an old line and a new one from between the stretches: the first stays as it is.
    result, _, bad = feed.arrive((11, "k b 2"), (19, "k e 8"), (12, "bad"))
    assert result[2:] == [(19, "k", "e", 8, 11), (20, "k", "c", 4, 15), (21, "j", "d", 5, 5)]
    assert feed.sizes == [1, 2] and feed.log()["stretches"][0] == first
    assert [(r.source, r.seq, r.line) for r in bad.collect()] == [("amount_lines", 12, "bad")]


def test_a_repeated_batch_changes_nothing(spark):
    feed = Feed(spark, "amount_lines", steps.running_sum)
    before = feed.arrive((1, "k a 1"))[0]
    log = feed.log()
    batch = spark.createDataFrame([(2, None, "k a 1", "amount_lines")], stretches.ARRIVALS)
    stretches._take(spark, ("amount_lines",), feed.step, feed.job_dir, batch, log["batch"])
    assert json.dumps(feed.log()) == json.dumps(log)
    with pytest.raises(Exception):
        stretches.commit_entry(spark, feed.job_dir, log)
    assert sorted(map(tuple, stretches.read_result(spark, ("amount_lines",), feed.step, feed.job_dir)[0].collect())) == before


def test_windows_come_out_once_when_they_close(spark):
    feed = Feed(spark, "order_lines", steps.window_int_avg)
    in_seconds = lambda rows: [(a, hwe.timestamp(), ab) for a, hwe, ab in rows]
    feed.arrive((1, "1 -3 0 -9000"), (2, "1 -4 0 -8000"), (3, "1 8 0 1000"))
    assert in_seconds(feed.parts[0]) == [(1, -5.0, -3)]
    result, state, _ = feed.arrive((4, "1 4 0 2000"), (5, "2 1 0 6000"), (6, "1 9 0 3000"))
    assert in_seconds(feed.parts[1]) == [(1, 5.0, 6)] and in_seconds(result) == [(1, -5.0, -3), (1, 5.0, 6)]
    assert in_seconds(map(tuple, steps.averages(state).collect())) == [(2, 10.0, 1)]


def test_totals_that_changed(spark):
    feed = Feed(spark, "timed_person_lines", steps.group_sum)
    feed.arrive((1, "1 5 0"), (2, "2 6 0"))
    _, state, _ = feed.arrive((3, "2 1 0"), (4, "3 0 0"))
    assert sorted(feed.parts[1]) == [(2, 7), (3, 0)] and sorted(map(tuple, state.collect())) == [(1, 5), (2, 7), (3, 0)]


def test_a_step_reads_typed_lines_of_its_feeds(spark):
    """Made-up persons and salaries: lines are parsed once, as they come in, and a feed is read without the other."""
    folder, job_dir = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    feeds, seen = ("person_lines", "salary_lines"), {}
    arrived = [[(1, "ann 1 30"), (1, "ann 1 30"), (3, None), (5, ""), (7, "ann 1")], [(2, "1 +7 rest"), (4, " "), (6, "1 99999999999")]]
    for feed, lines in zip(feeds, arrived):
        rows = spark.createDataFrame(lines, "seq long, line string").selectExpr("seq", "timestamp_seconds(seq) AS arrival_ts", "line")
        rows.write.parquet(feed_path(folder, feed))

    def step(past, records):
        for feed, rows in records.items():
            assert "split(" not in rows._jdf.queryExecution().optimizedPlan().toString()
            assert rows.inputFiles() and all(f"/{feed}/" in file for file in rows.inputFiles())
            seen[feed] = [tuple(r) for r in rows.drop("arrival_ts").collect()]
        return steps.left_join_pair_sum(past, records)

    stretches.advance(spark, feeds, step, folder, job_dir)
    assert seen == {"person_lines": [(1, "ann", 1, 30)], "salary_lines": [(2, 1, 7)]}
    bad = stretches.read_result(spark, feeds, step, job_dir)[2]
    assert sorted(map(tuple, bad.collect())) == [
        ("person_lines", 3, None, "null"), ("person_lines", 7, "ann 1", "missing_field"),
        ("salary_lines", 4, " ", "missing_field"), ("salary_lines", 6, "1 99999999999", "out_of_range"),
    ]
