"""Pay sheets, text exports, corrections of published averages and the choice of a watermark delay."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows
from tests.test_golden import lines, write_feeds
from tidemark.plans import exports, joins, keyed, windows

CASES = [
    (joins.join_window_pair_sum, joins.JOIN_WINDOW_PAIR_SUM_SQL),
    (windows.late_corrections, windows.LATE_CORRECTIONS_SQL),
    (joins.current_pay, joins.CURRENT_PAY_SQL),
    (exports.text_exports, exports.TEXT_EXPORTS_SQL),
    (keyed.running_sum_first_row, keyed.RUNNING_SUM_FIRST_ROW_SQL),
    (joins.sql_over_feeds, joins.SQL_OVER_FEEDS_SQL),
    (windows.tolerance_profile, windows.TOLERANCE_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert assert_same(job(spark, path), duck(path), sql) > 0


@pytest.mark.parametrize("job", [job for job, _ in CASES], ids=[job.__name__ for job, _ in CASES])
def test_empty_feeds_give_no_rows(spark, job):
    assert job(spark, write_feeds(spark, {})).count() == 0


def test_pay_sheet_takes_the_latest_person_and_sets_other_salaries_aside(spark):
    """Made-up persons and salaries."""
    folder = write_feeds(
        spark, {"person_lines": lines("ann 1 30", " 2 40", "anna 1 31"), "salary_lines": lines("1 5", "9 7", "1 2147483647")}
    )
    sheet, unknown = joins.pay_tables(spark, folder)
    assert sorted(map(tuple, sheet.collect())) == [(1, "anna", 31, 2, 2147483652), (2, "", 40, 0, 0)]
    assert list(map(tuple, unknown.collect())) == [(2, 9, 7)]


def test_corrections_turn_the_published_averages_into_the_complete_ones(spark):
    path = data_dir("sf0.001")
    _, updated = windows.corrected_averages(spark, path)
    assert sorted(spark_rows(updated)) == sorted(spark_rows(windows.tumbling_int_avg_all_rows(spark, path)))


def test_text_with_breaks_tabs_and_escapes_reads_back_equal(spark):
    """Made-up keys that resemble what the files use as escapes."""
    keys = ["a\nb", "\r\n", "%0A", "%25", "%250A", "\t", "", "\\n", "\u2028", "é"]
    folder = write_feeds(spark, {"tally_lines": lines(*[f"{key} +007 rest" for key in keys])})
    got = exports.text_exports(spark, folder).orderBy("seq").collect()
    assert [(r.source, r.line) for r in got] == [("tally_lines", f"{key} 7") for key in keys]


def test_any_sql_text_over_the_feeds(spark):
    path = data_dir("sf0.001")
    got = joins.sql_over_feeds(spark, path, "select sid, count(*) as n from salary group by sid")
    assert got.agg(F.sum("n")).first()[0] == windows.feed_records(spark, path, "salary_lines").count()


def test_tolerance_at_the_ends_of_the_time_range(spark):
    """Made-up times: the last row trails the first by the whole 64-bit range."""
    times = [2**63 - 1, 2**63 - 1, -(2**63)]
    folder = write_feeds(spark, {"timed_event_lines": lines(*[f"1 a {t}" for t in times])})
    got = sorted(map(tuple, windows.tolerance_profile(spark, folder).collect()))
    assert [r[1:] for r in got] == [(2, 1), (1, 0)] and got[0][0] == 0 and got[1][0] > 2**54
