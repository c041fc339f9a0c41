"""Grouped sums, their changelog, and per-key running and pair sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog, keyed
from tidemark.plans.feeds import typed_feed
from tidemark.plans.sql import valid_records_sql
from tidemark.plans.windows import feed_blocks, feed_records
from tidemark.session import run_dir
from tidemark.sources.sinks import write_table

TIMED_PERSONS_SQL = valid_records_sql("timed_person_lines")
SALARIES_SQL = valid_records_sql("salary_lines")
AMOUNTS_SQL = valid_records_sql("amount_lines")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per pid of the timed person feed, time ignored."""
    return changelog.group_sum(feed_records(spark, data_dir, "timed_person_lines"), "pid", "salary")


GROUP_SUM_SQL = f"SELECT pid, CAST(sum(salary) AS BIGINT) AS salary FROM ({TIMED_PERSONS_SQL}) GROUP BY pid"


def group_sum_changes(df: DataFrame, blocks, dedupe: bool = False) -> DataFrame:
    """The grouped-sum changelog of timed person records, rendered as person-salary records."""
    changes = changelog.group_sum_changes(df, "pid", "salary", blocks, dedupe=dedupe)
    return changes.select(
        "seq",
        "is_add",
        "pid",
        "salary",
        F.concat(F.col("pid").cast("string"), F.lit("__0_"), F.col("salary").cast("string")).alias("rendered"),
    )


def group_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per pid published as a retract/add changelog, written in
    (seq, retraction first) order with malformed lines quarantined."""
    typed = typed_feed(spark, data_dir, "timed_person_lines", job="group_sum_changelog_input")
    changes = group_sum_changes(typed, feed_blocks(spark, data_dir, "timed_person_lines"))
    out = run_dir(spark, "group_sum_changelog")
    return write_table(changes.orderBy("seq", "is_add"), out).orderBy("seq", "is_add")


GROUP_SUM_CHANGELOG_SQL = f"""
WITH r AS (SELECT seq, pid, salary,
                  CAST(sum(salary) OVER (PARTITION BY pid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
                  row_number() OVER (PARTITION BY pid ORDER BY seq) AS pos
           FROM ({TIMED_PERSONS_SQL}))
SELECT seq, true AS is_add, pid, total AS salary, concat(pid, '__0_', total) AS rendered FROM r
WHERE pos = 1 OR salary <> 0
UNION ALL
SELECT seq, false, pid, total - salary, concat(pid, '__0_', total - salary) FROM r WHERE pos > 1 AND salary <> 0
"""


def _group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = feed_records(spark, data_dir, "timed_person_lines", distinct=False)
    return group_sum_changes(typed, feed_blocks(spark, data_dir, "timed_person_lines"), dedupe=True)


def group_sum_changelog_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped-sum changelog netted back into current totals."""
    return changelog.materialize(_group_changes(spark, data_dir), ["pid", "salary"])


GROUP_SUM_CHANGELOG_MATERIALIZE_SQL = f"""
SELECT pid, salary, CAST(sum(CASE WHEN is_add THEN 1 ELSE -1 END) AS BIGINT) AS n
FROM ({GROUP_SUM_CHANGELOG_SQL}) GROUP BY pid, salary HAVING sum(CASE WHEN is_add THEN 1 ELSE -1 END) > 0
"""


def group_sum_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped-sum changelog, flags ignored, through per-pid pair-sum state."""
    changes = _group_changes(spark, data_dir)
    blocks = feed_blocks(spark, data_dir, "timed_person_lines")
    summed = keyed.pair_sum(changes, "pid", "salary", blocks, order=["seq", "is_add"])
    return summed.select("seq", "is_add", "pid", F.col("salary").cast("bigint").alias("salary"))


GROUP_SUM_PAIR_SUM_SQL = f"""
SELECT seq, is_add, pid,
       CAST(CASE WHEN lag(salary) OVER w IS NULL THEN salary ELSE lag(salary) OVER w + salary END AS BIGINT) AS salary
FROM ({GROUP_SUM_CHANGELOG_SQL}) WINDOW w AS (PARTITION BY pid ORDER BY seq, is_add)
"""


def pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per salary id in arrival order: each salary plus the previous one (the first unchanged)."""
    records = feed_records(spark, data_dir, "salary_lines", distinct=False)
    summed = keyed.pair_sum(records, "sid", "salary", feed_blocks(spark, data_dir, "salary_lines"), dedupe=True)
    return summed.select("seq", "sid", "salary")


PAIR_SUM_SQL = f"""
SELECT seq, sid,
       CAST(CASE WHEN lag(salary) OVER w IS NULL THEN salary ELSE lag(salary) OVER w + salary END AS BIGINT) AS salary
FROM ({SALARIES_SQL}) WINDOW w AS (PARTITION BY sid ORDER BY seq)
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled amount line: its key's running total (BIGINT) with the line's own label."""
    records = feed_records(spark, data_dir, "amount_lines", distinct=False)
    blocks = feed_blocks(spark, data_dir, "amount_lines")
    totals = keyed.running_total(records, "key", "amount", blocks, dedupe=True)
    return totals.select("seq", "key", "label", "amount", "total")


RUNNING_SUM_SQL = f"""
SELECT seq, key, label, amount,
       CAST(sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM ({AMOUNTS_SQL})
"""


def running_sum_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled amount line: its key's running total (BIGINT) with the key's first label."""
    records = feed_records(spark, data_dir, "amount_lines")
    summed = keyed.first_row_sum(records, "key", "amount", feed_blocks(spark, data_dir, "amount_lines"), ["label"])
    return summed.select("seq", "key", "label", F.col("amount").alias("total"))


RUNNING_SUM_FIRST_ROW_SQL = f"""
SELECT seq, key, first_value(label) OVER w AS label, CAST(sum(amount) OVER w AS BIGINT) AS total
FROM ({AMOUNTS_SQL}) WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""
