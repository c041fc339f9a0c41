"""Golden cases: tiny feeds built here, with results worked out by hand.

All rows are made up for these tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import feeds as FEEDS
from tidemark.plans import joins as J
from tidemark.plans import keyed as K
from tidemark.plans import streams as S
from tidemark.plans import windows as W
from tidemark.sources.feeds import FEED_NAMES, LINE_SCHEMA

EPOCH = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def write_feeds(spark, rows_by_feed):
    """A data folder with every feed; ``rows_by_feed`` maps a feed to (seq, arrival ms, line)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in FEED_NAMES:
        rows = [(seq, EPOCH + dt.timedelta(milliseconds=ms), line) for seq, ms, line in rows_by_feed.get(name, [])]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def ms(ts):
    return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def lines(*texts, step=1000):
    return [(i + 1, i * step, t) for i, t in enumerate(texts)]


def test_running_sum_keeps_the_current_label_and_never_wraps(spark):
    folder = write_feeds(spark, {"amount_lines": lines("a x 1", "b y 2147483647", "", "a z 2", "a w -5", "b v 1")})
    expected = [
        (1, "a", "x", 1, 1),
        (2, "b", "y", 2147483647, 2147483647),
        (4, "a", "z", 2, 3),
        (5, "a", "w", -5, -2),
        (6, "b", "v", 1, 2147483648),
    ]
    for job in (K.running_sum, S.running_sum):
        assert sorted(tuple(r) for r in job(spark, folder).collect()) == expected


def orders_at(*pairs):
    return [(i + 1, i * 1000, f"{a} {b} 0 {t}") for i, (a, b, t) in enumerate(pairs)]


def test_session_tumbling_and_sliding_boundaries(spark):
    folder = write_feeds(spark, {"order_lines": orders_at((1, 1, 0), (1, 2, 5000), (1, 4, 10001))})
    tumbling = sorted((ms(r.window_start), ms(r.window_end), r.total) for r in W.tumbling_sum(spark, folder).collect())
    assert tumbling == [(0, 5000, 1), (5000, 10000, 2), (10000, 15000, 4)]
    sliding = sorted((ms(r.window_start), r.total) for r in W.sliding_sum(spark, folder).collect())
    assert sliding == [(-4000, 1), (-2000, 1), (0, 1), (2000, 2), (4000, 2), (6000, 4), (8000, 4), (10000, 4)]
    sessions = sorted(
        (ms(r.session_start), ms(r.session_end), r.total) for r in W.session_sum_event_time(spark, folder).collect()
    )
    assert sessions == [(0, 10000, 3), (10001, 15001, 4)]


def test_arrival_sessions_merge_rows_exactly_one_gap_apart(spark):
    folder = write_feeds(spark, {"tally_lines": [(1, 0, "a 1"), (2, 5000, "a 2"), (3, 10001, "a 4")]})
    base = ms(EPOCH.replace(tzinfo=None))
    for job in (W.arrival_sessions, S.arrival_sessions):
        got = sorted((ms(r.session_start) - base, ms(r.session_end) - base, r.total) for r in job(spark, folder).collect())
        assert got == [(0, 10000, 3), (10001, 15001, 4)]


EVENTS = ["1 a 1000", "2 b 6998", "1 c 4999", "2 d 6999", "1 e 3000", "1 f 9000", "1 g 5000", "1 h 12000"]


def test_bounded_disorder_watermarks_and_window_members(spark):
    folder = write_feeds(spark, {"timed_event_lines": lines(*EVENTS)})
    audit = sorted((r.seq, r.watermark, r.is_late) for r in W.lateness_bounded(spark, folder).collect())
    assert [w for _, w, _ in audit] == [-2000, -1000, 4998, 4998, 4999, 4999, 7000, 7000]
    assert [s for s, _, late in audit if late] == [5]
    expected = {
        (1, 0, "a"), (1, 0, "c"), (1, 5000, "f"), (1, 5000, "g"), (2, 5000, "b"), (2, 5000, "d"), (1, 10000, "h"),
    }
    for job in (W.window_members, S.window_members):
        got = {(r.id, ms(r.window_start), r.name) for r in job(spark, folder).collect()}
        assert got == expected
    assert [r.seq for r in W.late_events(spark, folder).collect()] == [5]


ORDERS = ["1 3 0 1000", "2 -3 0 2000", "1 4 0 4999", "2 -4 0 3000", "1 10 0 5000", "1 99 0 4000", "1 1 0 10000"]


def test_integer_average_truncates_and_drops_the_late_row(spark):
    folder = write_feeds(spark, {"order_lines": lines(*ORDERS)})
    got = sorted((r.a, ms(r.hwe), r.ab) for r in W.tumbling_int_avg(spark, folder).collect())
    assert got == [(1, 5000, 3), (1, 10000, 10), (1, 15000, 1), (2, 5000, -3)]
    everything = {(r.a, ms(r.hwe)): r.ab for r in W.tumbling_int_avg_all_rows(spark, folder).collect()}
    assert everything[(1, 5000)] == 35


def person_salary_feeds(spark):
    # Made-up people and salaries; seqs interleave across the two feeds.
    return write_feeds(
        spark,
        {
            "person_lines": [(1, 0, "ann 1 30"), (5, 4000, "bob 2 40"), (6, 5000, "cy 3 50")],
            "salary_lines": [(2, 1000, "1 100"), (3, 2000, "1 200"), (4, 3000, "2 70"), (7, 6000, "1 400")],
        },
    )


def test_left_join_changelog_and_its_state_consumers(spark):
    folder = person_salary_feeds(spark)
    changes = [
        (1, True, "ann", 1, 30, None),
        (2, False, "ann", 1, 30, None),
        (2, True, "ann", 1, 30, 100),
        (3, True, "ann", 1, 30, 200),
        (5, True, "bob", 2, 40, 70),
        (6, True, "cy", 3, 50, None),
        (7, True, "ann", 1, 30, 400),
    ]
    for job in (J.left_join_changelog, S.left_join_changelog):
        got = [(r.emit_seq, r.is_add, r.name, r.id, r.age, r.salary) for r in job(spark, folder).collect()]
        assert got == changes
    order = ["emit_seq", "person_seq", "is_add", "salary_seq"]
    keyed = J.left_join_changes(W.feed_records(spark, folder, "person_lines"), W.feed_records(spark, folder, "salary_lines"))

    def rendered(df):
        k = keyed.select(*[F.col(c).alias(f"k_{c}") for c in order])
        cond = [df[c].eqNullSafe(k[f"k_{c}"]) for c in ("person_seq", "salary_seq", "is_add")]
        return [r.rendered for r in df.join(k, cond).orderBy(*[f"k_{c}" for c in order]).collect()]

    assert rendered(J.left_join_pair_sum(spark, folder)) == [
        "1_ann_30_0", "1_ann_30_0", "1_ann_30_100", "1_ann_30_300", "2_bob_40_70", "3_cy_50_0", "1_ann_30_600",
    ]
    assert rendered(J.left_join_first_row_sum(spark, folder))[-1] == "1_ann_30_700"
    assert rendered(J.join_change_records(spark, folder))[:2] == ["1_ann_30_0", "1_ann_30_0"]
    joined = sorted((r.name, r.salary) for r in J.left_join(spark, folder).collect())
    assert joined == [("ann", 100), ("ann", 200), ("ann", 400), ("bob", 70), ("cy", None)]
    netted = {(r.name, r.salary): r.n for r in J.left_join_changelog_materialize(spark, folder).collect()}
    assert netted == {("ann", 100): 1, ("ann", 200): 1, ("ann", 400): 1, ("bob", 70): 1, ("cy", None): 1}


def test_pair_sum_carries_the_previous_row(spark):
    folder = write_feeds(spark, {"salary_lines": [(1, 0, "9 1"), (2, 1000, "9 2"), (3, 2000, "9 4")]})
    assert [r.salary for r in K.pair_sum(spark, folder).orderBy("seq").collect()] == [1, 3, 6]


TIMED_PERSONS = [(1, 0, "1 100 1000"), (3, 2000, "2 50 2000"), (5, 4000, "1 200 3000"), (7, 6000, "1 0 4000")]


def test_grouped_sum_changelog(spark):
    folder = write_feeds(spark, {"timed_person_lines": TIMED_PERSONS})
    expected = [(1, True, 1, 100, "1__0_100"), (3, True, 2, 50, "2__0_50"), (5, False, 1, 100, "1__0_100"), (5, True, 1, 300, "1__0_300")]
    for job in (K.group_sum_changelog, S.group_sum_changelog):
        assert [tuple(r) for r in job(spark, folder).collect()] == expected
    pairs = [r.salary for r in K.group_sum_pair_sum(spark, folder).orderBy("seq", "is_add").collect()]
    assert pairs == [100, 50, 200, 400]
    for job in (K.group_sum, S.group_sum):
        assert sorted(tuple(r) for r in job(spark, folder).collect()) == [(1, 300), (2, 50)]


def test_timed_joins(spark):
    folder = write_feeds(
        spark,
        {
            "timed_person_lines": TIMED_PERSONS,
            "timed_salary_lines": [(2, 1000, "1 7 1500"), (4, 3000, "1 8 6000"), (6, 5000, "3 9 2500")],
        },
    )
    assert J.inner_join(spark, folder).count() == 6
    assert [(r.pid, ms(r.window_start), r.salary) for r in J.join_tumbling_sum(spark, folder).collect()] == [(1, 0, 45)]
    got = sorted((r.pid, r.salary_salary) for r in J.window_left_join(spark, folder).collect())
    assert got == sorted([(1, 7), (1, 7), (1, 7), (2, None)])


EDGE_LINES = ["", "a 1 extra", "a 1 ", "a +5", "a 005", " 1", " ", "a", "a  1", "a 5.0", "a x", "a 5\t", "a 2147483648", None]


def test_line_edge_cases(spark):
    folder = write_feeds(spark, {"tally_lines": lines(*EDGE_LINES)})
    records = sorted((r.seq, r.key, r.amount) for r in FEEDS.parse_keyed_amounts(spark, folder).collect())
    assert records == [(2, "a", 1), (3, "a", 1), (4, "a", 5), (5, "a", 5), (6, "", 1)]
    reasons = {r.seq: r.reason for r in FEEDS.line_rejects(spark, folder).collect()}
    assert reasons == {
        7: "missing_field", 8: "missing_field", 9: "not_integer", 10: "not_integer", 11: "not_integer",
        12: "not_integer", 13: "out_of_range", 14: "null",
    }
    summary = FEEDS.line_quality_summary(spark, folder).where(F.col("source") == "tally_lines").first()
    assert (summary.n_rows, summary.n_null, summary.n_empty, summary.n_malformed, summary.n_valid) == (14, 1, 1, 7, 5)


def test_redelivered_arrivals_count_once(spark):
    rows = [(1, 0, "a x 5"), (2, 1000, "a y 7"), (1, 0, "a x 5"), (3, 2000, "a z 1"), (2, 1000, "a y 7")]
    folder = write_feeds(spark, {"amount_lines": rows})
    for job in (K.running_sum, S.running_sum):
        assert sorted((r.seq, r.total) for r in job(spark, folder).collect()) == [(1, 5), (2, 12), (3, 13)]


@pytest.mark.parametrize("value,text", [(0, "1970-01-01 00:00:00"), (1000, "1970-01-01 00:00:01"), (-1, "1969-12-31 23:59:59"), (253402300799999, "9999-12-31 23:59:59")])
def test_format_event_time(spark, value, text):
    folder = write_feeds(spark, {"timed_event_lines": [(1, 0, f"1 n {value}")]})
    assert W.format_event_time(spark, folder).first().formatted == text
