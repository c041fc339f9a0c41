"""Laws the jobs promise, checked on the small clean and dirty tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import feeds as FEEDS
from tidemark.plans import joins as J
from tidemark.plans import keyed as K
from tidemark.plans import windows as W


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_line_counts_add_up_and_match_the_quarantine(spark, folder):
    summary = {r.source: r for r in FEEDS.line_quality_summary(spark, folder).collect()}
    rejects = Counter(r.source for r in FEEDS.line_rejects(spark, folder).collect())
    assert len(summary) == 8
    for source, r in summary.items():
        assert r.n_null + r.n_empty + r.n_malformed + r.n_valid == r.n_arrivals <= r.n_rows
        assert r.n_null + r.n_malformed == rejects[source]


def test_left_join_changelog_never_goes_negative_and_nets_to_the_join(spark, folder):
    changes = J.left_join_changelog(spark, folder).collect()
    running = defaultdict(int)
    for c in changes:
        value = (c.name, c.id, c.age, c.salary)
        running[value] += 1 if c.is_add else -1
        assert running[value] >= 0
    netted = {v: n for v, n in running.items() if n > 0}
    joined = Counter((r.name, r.id, r.age, r.salary) for r in J.left_join(spark, folder).collect())
    assert netted == dict(joined)


def test_grouped_sum_changelog_nets_to_the_grouped_sum(spark, folder):
    changes = K.group_sum_changelog(spark, folder).collect()
    running = defaultdict(int)
    for c in changes:
        running[(c.pid, c.salary)] += 1 if c.is_add else -1
        assert running[(c.pid, c.salary)] >= 0
    current = {pid: salary for (pid, salary), n in running.items() if n > 0}
    assert current == {r.pid: r.salary for r in K.group_sum(spark, folder).collect()}
    assert all(n in (0, 1) for n in running.values())


def test_late_rows_add_up(spark, folder):
    report = W.lateness_report(spark, folder).agg(F.sum("n_late"), F.sum("n_rows")).first()
    audit = W.lateness_bounded(spark, folder)
    assert report[0] == audit.where("is_late").count() == W.late_events(spark, folder).count()
    assert report[1] == audit.count() == W.drop_late_rows(spark, folder).count() + report[0]


def test_averages_over_all_rows_equal_the_job_when_nothing_is_late(spark, folder):
    """Restricted to windows that lost no row to lateness, both averages agree."""
    late = W.lateness_ascending(spark, folder).where("is_late")
    late_windows = {(r.a, r.window_end) for r in late.collect()}

    def by_window(df):
        rows = df.select("a", F.unix_millis("hwe").alias("end_ms"), "ab").collect()
        return {(r.a, r.end_ms): r.ab for r in rows}

    job = by_window(W.tumbling_int_avg(spark, folder))
    full = by_window(W.tumbling_int_avg_all_rows(spark, folder))
    for window, ab in job.items():
        if window not in late_windows:
            assert full[window] == ab
