"""Event patterns, busiest keys, delays of feeds, histories of persons and sessions published by the hour."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows
from tests.test_golden import lines, write_feeds
from tidemark.plans import activity, hourly, joins, windows

CASES = [
    (activity.event_pattern, activity.EVENT_PATTERN_SQL),
    (activity.top_keys, activity.TOP_KEYS_SQL),
    (activity.feed_delay, activity.FEED_DELAY_SQL),
    (joins.pay_history, joins.PAY_HISTORY_SQL),
    (hourly.hourly_sessions, hourly.HOURLY_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert assert_same(job(spark, path), duck(path), sql) > 0


@pytest.mark.parametrize("job", [job for job, _ in CASES], ids=[job.__name__ for job, _ in CASES])
def test_empty_feeds_give_no_rows(spark, job):
    assert job(spark, write_feeds(spark, {})).collect() == []


def test_a_buy_counts_while_its_open_is_the_last_mark(spark):
    """Made-up events, two of them at the ends of the range of times."""
    texts = ["open#1 0", "tap 1", "buy#2 2", "buy 3", "close 4", "buy 5", "open -5001", "buy -1", "Open 9000", f"open {2**63 - 1}", f"buy {-(2**63)}"]
    folder = write_feeds(spark, {"timed_event_lines": lines(*[f"7 {t}" for t in texts], "8 open 5000", "8 buy 10000", "8 buy 10001")})
    assert sorted(map(tuple, activity.event_pattern(spark, folder).collect())) == [(3, 1, 7, 2, 1), (4, 1, 7, 3, 2), (8, 7, 7, 5000, 0), (13, 12, 8, 5000, 0)]


def test_salaries_go_to_the_version_that_was_current(spark):
    """Made-up persons and salaries; the third line of the person repeats the second."""
    person = [(2, 0, "ann 1 30"), (4, 0, "ann 1 31"), (6, 0, "ann 1 31"), (8, 0, "bo 1 31")]
    paid = [(1, 0, "1 5"), (3, 0, "1 6"), (5, 0, "1 7"), (7, 0, "1 8"), (9, 0, "2 9")]
    history, early = joins.pay_history_tables(spark, write_feeds(spark, {"person_lines": person, "salary_lines": paid}))
    assert sorted(map(tuple, history.collect())) == [(1, 2, 4, "ann", 30, 1, 6), (1, 4, 8, "ann", 31, 2, 15), (1, 8, None, "bo", 31, 0, 0)]
    assert sorted(map(tuple, early.collect())) == [(1, 1, 5), (9, 2, 9)]


def test_histories_do_not_depend_on_the_size_of_blocks(spark):
    path = data_dir("odd")
    whole = sorted(spark_rows(joins.pay_history(spark, path)), key=repr)
    spark.conf.set("spark.tidemark.rowsPerBlock", "7")
    try:
        assert sorted(spark_rows(joins.pay_history(spark, path)), key=repr) == whole
    finally:
        spark.conf.unset("spark.tidemark.rowsPerBlock")


def test_a_late_order_joins_published_sessions(spark):
    """Made-up orders; the one of the second hour lies between two sessions of the first."""
    hour = 3_600_000
    folder = write_feeds(spark, {"order_lines": [(1, 0, "1 1 0 0"), (2, 0, "1 2 0 9000"), (3, 0, "2 3 0 0"), (4, hour, "1 4 0 4500"), (5, hour, "x")]})
    changes = hourly.hourly_sessions(spark, folder)
    got = sorted((r.run.hour, r.is_add, r.a, r.session_start.second, r.total) for r in changes.collect())
    assert got == [(0, True, 1, 0, 1), (0, True, 1, 9, 2), (0, True, 2, 0, 3), (1, False, 1, 0, 1), (1, False, 1, 9, 2), (1, True, 1, 0, 7)]
    assert sorted(spark_rows(hourly.hourly_sessions(spark, folder))) == sorted(spark_rows(changes))


def test_changes_add_up_to_the_sessions_of_the_whole_feed(spark):
    path = data_dir("sf0.001")
    changes, names = hourly.hourly_sessions(spark, path), ["a", "session_start", "session_end", "total"]
    left = changes.groupBy(*names).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n <> 0")
    assert left.where("n <> 1").count() == 0
    assert sorted(spark_rows(left.drop("n"))) == sorted(spark_rows(windows.session_sum_event_time(spark, path)))
