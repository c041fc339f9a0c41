"""Callers' functions checked against brute force over the same small rows."""

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import custom as C
from tidemark.plans.windows import feed_records


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_udf_map_matches_python(spark, folder):
    got = {r.seq: r.canonical_key for r in C.udf_map(spark, folder).collect()}
    rows = feed_records(spark, folder, "amount_lines").collect()
    assert got == {r.seq: unicodedata.normalize("NFKC", r.key).casefold() for r in rows}


def test_udf_flat_map_matches_python(spark, folder):
    got = sorted((r.seq, r.part_no, r.part) for r in C.udf_flat_map(spark, folder).collect())
    rows = feed_records(spark, folder, "timed_event_lines").collect()
    expected = sorted((r.seq, i, p) for r in rows for i, p in enumerate(r.name.split("#")))
    assert got == expected


def test_udf_window_reduce_equals_builtin_sum(spark, folder):
    spark.conf.set("spark.tidemark.rowsPerBlock", "41")
    try:
        got = sorted(tuple(r) for r in C.udf_window_reduce(spark, folder).collect())
    finally:
        spark.conf.unset("spark.tidemark.rowsPerBlock")
    rows = feed_records(spark, folder, "tally_lines", "arrival_ts")
    ms = F.unix_millis("arrival_ts")
    ws = ms - F.pmod(ms, F.lit(5000))
    expected = rows.groupBy("key", ws.alias("ws")).agg(F.sum("amount").alias("amount")).select(
        "key", F.timestamp_millis("ws"), F.timestamp_millis(F.col("ws") + 5000), "amount"
    )
    assert got == sorted(tuple(r) for r in expected.collect())


def test_udf_keyed_state_matches_a_serial_fold(spark, folder):
    got = {r.seq: (r.n, r.peak) for r in C.udf_keyed_state(spark, folder).collect()}
    state = defaultdict(lambda: (0, None))
    expected = {}
    for r in sorted(feed_records(spark, folder, "amount_lines").collect(), key=lambda r: r.seq):
        n, peak = state[r.key]
        peak = r.amount if peak is None else max(peak, r.amount)
        state[r.key] = (n + 1, peak)
        expected[r.seq] = (n + 1, peak)
    assert got == expected


def test_udf_process_window_ranks_in_arrival_order(spark, folder):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted((r.id, r.seq, r.rank) for r in C.udf_process_window(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    windows = defaultdict(list)
    for r in feed_records(spark, folder, "timed_event_lines").collect():
        windows[(r.id, r.ts_ms - r.ts_ms % 5000)].append(r.seq)
    expected = sorted((k[0], s, i + 1) for k, seqs in windows.items() for i, s in enumerate(sorted(seqs)))
    assert got == expected


def test_udf_keyed_state_stream_equals_table(spark):
    import tempfile

    folder = data_dir("odd")
    job_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sorted(tuple(r) for r in C.udf_keyed_state_stream(spark, folder, job_dir).collect())
    assert got == sorted(tuple(r) for r in C.udf_keyed_state(spark, folder).collect())
