"""Physical plans of the table jobs: no Python in the data path, nothing funnelled
through one task except the bounded per-block summary of the global watermark."""

import pytest

from tests.conftest import data_dir
from tidemark.plans import feeds, joins, keyed, windows

TABLE_JOBS = [
    feeds.filter_non_empty,
    feeds.line_quality_summary,
    keyed.running_sum,
    keyed.pair_sum,
    keyed.group_sum,
    keyed.group_sum_pair_sum,
    joins.left_join,
    joins.inner_join,
    joins.join_tumbling_sum,
    joins.window_left_join,
    joins.join_change_records,
    joins.left_join_pair_sum,
    joins.left_join_first_row_sum,
    windows.tumbling_sum,
    windows.sliding_sum,
    windows.session_sum_event_time,
    windows.tumbling_int_avg_all_rows,
    windows.lateness_bounded,
    windows.lateness_report,
    windows.format_event_time,
    windows.window_members,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


@pytest.mark.parametrize("job", TABLE_JOBS, ids=[j.__name__ for j in TABLE_JOBS])
def test_table_jobs_stay_in_the_jvm_and_spread_out(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert not [line for line in plan if any(node in line for node in PYTHON_NODES)]
    for i, line in enumerate(plan):
        if "Exchange SinglePartition" in line:
            below = next(ln for ln in plan[i + 1 :] if ln.strip())
            assert "HashAggregate(keys=[_block" in below, "only per-block summaries may meet in one task"


def test_scans_read_only_the_columns_they_need(spark):
    plan = "\n".join(physical_plan(keyed.group_sum(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    assert "arrival_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]
