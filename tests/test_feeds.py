import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tidemark.plans import feeds as P

CASES = [
    ("ingest_lines", P.ingest_lines, P.INGEST_LINES_SQL),
    ("filter_non_empty", P.filter_non_empty, P.FILTER_NON_EMPTY_SQL),
    ("parse_labelled_amounts", P.parse_labelled_amounts, P.PARSE_LABELLED_AMOUNTS_SQL),
    ("parse_keyed_amounts", P.parse_keyed_amounts, P.PARSE_KEYED_AMOUNTS_SQL),
    ("parse_timed_events", P.parse_timed_events, P.PARSE_TIMED_EVENTS_SQL),
    ("parse_persons", P.parse_persons, P.PARSE_PERSONS_SQL),
    ("parse_salaries", P.parse_salaries, P.PARSE_SALARIES_SQL),
    ("source_orders", P.source_orders, P.SOURCE_ORDERS_SQL),
    ("source_persons", P.source_persons, P.SOURCE_PERSONS_SQL),
    ("source_salaries", P.source_salaries, P.SOURCE_SALARIES_SQL),
    ("line_rejects", P.line_rejects, P.LINE_REJECTS_SQL),
    ("line_quality_summary", P.line_quality_summary, P.LINE_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_jobs_match_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


def test_quality_summary_bounds_what_a_task_collapses(spark, monkeypatch):
    """The more rows the feeds have, the more tasks they are dealt over."""
    from tidemark.operators import parse

    monkeypatch.setattr(parse, "ARRIVALS_PER_TASK", 10)
    rows = [("tally_lines", i // 2, line) for i, line in enumerate([x for x in ("k 1", "", "k", None) * 6 for _ in range(2)])]
    summary = parse.line_quality_summary(spark.createDataFrame(rows, "source string, seq long, line string"))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and f", {spark.sparkContext.defaultParallelism + 4})" in line]
    assert [tuple(r) for r in summary.collect()] == [("tally_lines", 48, 24, 6, 6, 6, 6)]


def test_stored_lines_give_the_same_records_and_rejects(spark):
    """Made-up lines, many of them malformed, under every format."""
    from tidemark.functions.lines import FEED_FORMATS
    from tidemark.operators import parse

    lines = [None, "", " ", "  ", "5", "5 ", "5  ", "a b 1", " b -1", "1 2 +3 4 x", "1  3", "1 2 99999999999", "1 2 3.0", "1 2 3 ", "\t1 2 3", "1 x 7", "x 1 7 8"]
    table = spark.createDataFrame(list(enumerate(lines * 2)), "seq long, line string")
    for fmt in FEED_FORMATS.values():
        for taken in (parse.records, parse.rejects):
            rows, expected = taken(parse.typed_lines(table, fmt), fmt), taken(table, fmt)
            assert rows.columns == expected.columns
            assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect())) != []
