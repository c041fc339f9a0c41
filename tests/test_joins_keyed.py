import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tidemark.operators import ordered
from tidemark.plans import joins as J
from tidemark.plans import keyed as K

CASES = [
    ("left_join", J.left_join, J.LEFT_JOIN_SQL),
    ("left_join_changelog", J.left_join_changelog, J.LEFT_JOIN_CHANGELOG_SQL),
    ("join_change_records", J.join_change_records, J.JOIN_CHANGE_RECORDS_SQL),
    ("left_join_changelog_materialize", J.left_join_changelog_materialize, J.LEFT_JOIN_CHANGELOG_MATERIALIZE_SQL),
    ("left_join_pair_sum", J.left_join_pair_sum, J.LEFT_JOIN_PAIR_SUM_SQL),
    ("left_join_first_row_sum", J.left_join_first_row_sum, J.LEFT_JOIN_FIRST_ROW_SUM_SQL),
    ("inner_join", J.inner_join, J.INNER_JOIN_SQL),
    ("join_tumbling_sum", J.join_tumbling_sum, J.JOIN_TUMBLING_SUM_SQL),
    ("window_left_join", J.window_left_join, J.WINDOW_LEFT_JOIN_SQL),
    ("group_sum", K.group_sum, K.GROUP_SUM_SQL),
    ("group_sum_changelog", K.group_sum_changelog, K.GROUP_SUM_CHANGELOG_SQL),
    ("group_sum_changelog_materialize", K.group_sum_changelog_materialize, K.GROUP_SUM_CHANGELOG_MATERIALIZE_SQL),
    ("group_sum_pair_sum", K.group_sum_pair_sum, K.GROUP_SUM_PAIR_SUM_SQL),
    ("pair_sum", K.pair_sum, K.PAIR_SUM_SQL),
    ("running_sum", K.running_sum, K.RUNNING_SUM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_join_and_keyed_jobs_match_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


ORDERED = ["left_join_pair_sum", "left_join_first_row_sum", "group_sum_changelog", "group_sum_pair_sum", "pair_sum", "running_sum"]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ORDERED], ids=ORDERED)
def test_many_small_blocks_give_the_same_result(spark, name, job, sql):
    path = data_dir("sf0.001")
    spark.conf.set("spark.tidemark.rowsPerBlock", "29")
    try:
        assert_same(job(spark, path), duck(path), sql)
    finally:
        spark.conf.unset("spark.tidemark.rowsPerBlock")


def test_rows_move_once_for_ordered_sums(spark):
    """Null keys are a group like others, and the rows aren't shuffled again to meet what came before their block."""
    rows = [(seq, key, "x") for seq, key in enumerate(["a", None, "b", None, "a", "a", None])]
    table = spark.createDataFrame(rows, "seq long, key string, label string").withColumn("n", F.col("seq") + 1)
    summed = ordered.running_sum(table, ["key"], ["seq"], "n", "total", ordered.Blocks(0, 2))
    assert [r.total for r in summed.orderBy("seq").collect()] == [1, 2, 3, 6, 6, 12, 13]
    assert summed.columns == ["seq", "key", "label", "n", "total"]
    plan = summed._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\(([^)]*)\), (\w+)", plan)
    assert [how for _, how in moved].count("REPARTITION_BY_COL") == 1 and len(moved) == 4, plan


def test_only_large_keys_are_split_into_blocks(spark):
    """Small keys stay in one place and carry nothing; null keys are large here, and rows without a place come first."""
    keys = [None if n % 2 else f"k{n % 14}" for n in range(400)]
    rows = [(None if n == 6 else n, key, n) for n, key in enumerate(keys)]
    table = spark.createDataFrame(rows, "seq long, key string, n int")
    blocks = ordered.plan_blocks(table, rows_per_block=1000, keys=["key"])
    assert len(blocks.large) == 1 and ordered.plan_blocks(table).large is None
    blocks = ordered.Blocks(0, 50, blocks.large)
    placed = ordered._blocked(table, ["key"], blocks, "seq").groupBy("key").agg(F.countDistinct("_block").alias("n"))
    assert {r.key: r.n for r in placed.collect()} == {None: 8} | {f"k{n}": 1 for n in range(0, 14, 2)}
    totals, expected = {}, []
    for seq, key, n in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        totals[key] = totals.get(key, 0) + n
        expected.append((seq, key, n, totals[key]))
    for plan in (blocks, ordered.Blocks(0, 50, ()), ordered.Blocks(0, 50)):
        for dedupe in (False, True):
            summed = ordered.running_sum(table.union(table) if dedupe else table, ["key"], ["seq"], "n", "total", plan, dedupe=dedupe)
            assert sorted(map(repr, map(tuple, summed.collect()))) == sorted(map(repr, expected))
            if plan.large == ():
                assert summed.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
