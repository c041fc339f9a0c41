import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tidemark.plans import windows as P

CASES = [
    ("tumbling_sum", P.tumbling_sum, P.TUMBLING_SUM_SQL),
    ("sliding_sum", P.sliding_sum, P.SLIDING_SUM_SQL),
    ("session_sum_event_time", P.session_sum_event_time, P.SESSION_SUM_EVENT_TIME_SQL),
    ("tumbling_int_avg_all_rows", P.tumbling_int_avg_all_rows, P.TUMBLING_INT_AVG_ALL_ROWS_SQL),
    ("lateness_bounded", P.lateness_bounded, P.LATENESS_BOUNDED_SQL),
    ("lateness_ascending", P.lateness_ascending, P.LATENESS_ASCENDING_SQL),
    ("lateness_last_seen", P.lateness_last_seen, P.LATENESS_LAST_SEEN_SQL),
    ("drop_late_rows", P.drop_late_rows, P.DROP_LATE_ROWS_SQL),
    ("lateness_report", P.lateness_report, P.LATENESS_REPORT_SQL),
    ("format_event_time", P.format_event_time, P.FORMAT_EVENT_TIME_SQL),
    ("window_members", P.window_members, P.WINDOW_MEMBERS_SQL),
    ("tumbling_int_avg", P.tumbling_int_avg, P.TUMBLING_INT_AVG_SQL),
    ("arrival_sessions", P.arrival_sessions, P.ARRIVAL_SESSIONS_SQL),
    ("late_events", P.late_events, P.LATE_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_window_jobs_match_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


ORDERED = ["lateness_bounded", "lateness_ascending", "drop_late_rows", "lateness_report", "window_members", "tumbling_int_avg"]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ORDERED], ids=ORDERED)
def test_many_small_blocks_give_the_same_result(spark, name, job, sql):
    path = data_dir("sf0.001")
    spark.conf.set("spark.tidemark.rowsPerBlock", "37")
    try:
        assert_same(job(spark, path), duck(path), sql)
    finally:
        spark.conf.unset("spark.tidemark.rowsPerBlock")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.tumbling_sum_on_time, P.TUMBLING_SUM_ON_TIME_SQL), (P.sliding_sum_on_time, P.SLIDING_SUM_ON_TIME_SQL)],
    ids=["tumbling_sum_on_time", "sliding_sum_on_time"],
)
def test_on_time_window_sums_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert assert_same(job(spark, path), duck(path), sql) > 0
