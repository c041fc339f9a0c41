"""Joins of person and salary feeds, the left-join changelog and what consumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.render import render_person_salary
from tidemark.functions.time import to_timestamp, window_start
from tidemark.operators import changelog, joins, keyed, windows
from tidemark.operators.ordered import Blocks, prefix_max_before, previous_row
from tidemark.plans.feeds import event_time_table, typed_feed
from tidemark.plans.sql import duck_timestamp, pmod_sql, valid_records_sql
from tidemark.plans.windows import WINDOW_MS, feed_blocks, feed_records
from tidemark.session import run_dir
from tidemark.sources.sinks import write_table

PERSONS_SQL = valid_records_sql("person_lines")
SALARIES_SQL = valid_records_sql("salary_lines")
TIMED_PERSONS_SQL = valid_records_sql("timed_person_lines")
TIMED_SALARIES_SQL = valid_records_sql("timed_salary_lines")

# Total order of the left-join changelog: retractions before adds at equal positions.
CHANGE_ORDER = ["emit_seq", "person_seq", "is_add", "salary_seq"]


def persons(df: DataFrame) -> DataFrame:
    return df.select(F.col("seq").alias("person_seq"), "name", F.col("pid").alias("id"), "age")


def salaries(df: DataFrame) -> DataFrame:
    return df.select(F.col("seq").alias("salary_seq"), "sid", "salary")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person row with every salary row of its id; persons without one get nulls."""
    p = persons(feed_records(spark, data_dir, "person_lines"))
    s = salaries(feed_records(spark, data_dir, "salary_lines"))
    joined = joins.left_outer(p, s, "id", "sid")
    return joined.select("person_seq", "salary_seq", "name", "id", "age", "salary")


LEFT_JOIN_SQL = f"""
SELECT p.seq AS person_seq, s.seq AS salary_seq, p.name, p.pid AS id, p.age, s.salary
FROM ({PERSONS_SQL}) p LEFT JOIN ({SALARIES_SQL}) s ON p.pid = s.sid
"""


#: Persons and their salaries, over the tables ``person`` and ``salary``.
PERSON_SALARIES = "select p.name, p.pid as id, p.age, s.salary from person as p left join salary as s on p.pid = s.sid"


def sql_over_feeds(spark: SparkSession, data_dir: str, sql: str = PERSON_SALARIES) -> DataFrame:
    """The result of any SQL text over the tables ``person`` (name, pid, age) and ``salary`` (sid, salary)."""
    for feed, table in (("person_lines", "person"), ("salary_lines", "salary")):
        feed_records(spark, data_dir, feed).drop("seq").createOrReplaceTempView(table)
    return spark.sql(sql)


SQL_OVER_FEEDS_SQL = f"WITH person AS ({PERSONS_SQL}), salary AS ({SALARIES_SQL}) {PERSON_SALARIES}"


def pay_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The pay sheet of current persons, and the salaries of ids that no person has; both are written.

    A person may be sent again with a new name or age; the latest record is current.
    """
    p = typed_feed(spark, data_dir, "person_lines", job="current_pay_persons")
    s = typed_feed(spark, data_dir, "salary_lines", job="current_pay_salaries")
    current = p.groupBy(F.col("pid").alias("id")).agg(F.max_by(F.struct("name", "age"), "seq").alias("p"))
    paid = s.groupBy("sid").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("salary").cast("bigint")).alias("total"))
    sheet = current.join(paid, F.col("id") == F.col("sid"), "left").select(
        "id",
        "p.name",
        "p.age",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n_salaries"),
        F.coalesce("total", F.lit(0).cast("bigint")).alias("salary"),
    )
    unknown = s.join(joins.distinct_keys(p, "pid", "pid"), F.col("sid") == F.col("pid"), "left_anti")
    return (
        write_table(sheet, run_dir(spark, "current_pay")),
        write_table(unknown.select("seq", "sid", "salary"), run_dir(spark, "salaries_without_person")),
    )


def current_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id's latest person record with the number and sum of its salaries."""
    return pay_tables(spark, data_dir)[0]


CURRENT_PAY_SQL = f"""
SELECT p.pid AS id, p.name, p.age, count(s.seq) AS n_salaries, CAST(coalesce(sum(s.salary), 0) AS BIGINT) AS salary
FROM (SELECT * FROM ({PERSONS_SQL}) QUALIFY row_number() OVER (PARTITION BY pid ORDER BY seq DESC) = 1) p
LEFT JOIN ({SALARIES_SQL}) s ON p.pid = s.sid
GROUP BY p.pid, p.name, p.age
"""


def pay_history_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The versions of each person's record with the salaries that came while each was current, and the
    salaries that had no person yet; both are written.

    A record opens a version where its name or age differs from the id's record before.
    """
    p = typed_feed(spark, data_dir, "person_lines", job="pay_history_persons")
    s = typed_feed(spark, data_dir, "salary_lines", job="pay_history_salaries")
    blocks = feed_blocks(spark, data_dir, "person_lines", "salary_lines")
    changed = previous_row(p, ["pid"], ["seq"], ["name", "age"], blocks)
    changed = changed.where(~(F.col("name").eqNullSafe(F.col("prev_name")) & F.col("age").eqNullSafe(F.col("prev_age"))))
    versions = changed.select(F.col("pid").alias("id"), F.col("seq").alias("valid_from"), "name", "age", (-F.col("seq")).alias("back"))
    # Going backwards, the row before is the version after.
    versions = previous_row(versions, ["id"], ["back"], ["valid_from"], Blocks(-blocks.origin, blocks.width), "back")
    versions = versions.select("id", "valid_from", F.col("prev_valid_from").alias("valid_to"), "name", "age")
    versions = write_table(versions, run_dir(spark, "person_versions"))
    both = s.select("seq", F.col("sid").alias("id"), "salary").unionByName(
        versions.select(F.col("valid_from").alias("seq"), "id", "valid_from"), allowMissingColumns=True
    )
    placed = prefix_max_before(both, ["id"], ["seq", F.col("valid_from").isNull()], "valid_from", "version", blocks)
    placed = placed.where("salary IS NOT NULL").select("seq", "id", "salary", "version", F.col("version").isNull().alias("unplaced"))
    placed = write_table(placed, run_dir(spark, "salaries_by_version"), partition_by=["unplaced"])
    paid = placed.where("NOT unplaced").groupBy(F.col("id").alias("sid"), "version")
    paid = paid.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("salary").cast("bigint")).alias("total"))
    history = versions.join(paid, (F.col("id") == F.col("sid")) & (F.col("valid_from") == F.col("version")), "left").select(
        *versions.columns, F.coalesce("n", F.lit(0).cast("bigint")).alias("n_salaries"), F.coalesce("total", F.lit(0).cast("bigint")).alias("salary")
    )
    early = placed.where("unplaced").select("seq", F.col("id").alias("sid"), "salary")
    return write_table(history, run_dir(spark, "pay_history")), early


def pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of a person's record with the number and sum of the salaries that came while it was current."""
    return pay_history_tables(spark, data_dir)[0]


PAY_HISTORY_SQL = f"""
WITH c AS (SELECT *, lag(seq) OVER w AS p_seq, lag(name) OVER w AS p_name, lag(age) OVER w AS p_age
           FROM ({PERSONS_SQL}) WINDOW w AS (PARTITION BY pid ORDER BY seq)),
v AS (SELECT pid AS id, seq AS valid_from, lead(seq) OVER (PARTITION BY pid ORDER BY seq) AS valid_to, name, age
      FROM c WHERE p_seq IS NULL OR name <> p_name OR age <> p_age)
SELECT v.id, valid_from, valid_to, name, age, count(s.seq) AS n_salaries, CAST(coalesce(sum(s.salary), 0) AS BIGINT) AS salary
FROM v LEFT JOIN ({SALARIES_SQL}) s ON s.sid = v.id AND s.seq >= valid_from AND (valid_to IS NULL OR s.seq < valid_to)
GROUP BY ALL
"""


def left_join_changes(p: DataFrame, s: DataFrame) -> DataFrame:
    """The left-join changelog of typed person and salary records, in its published column order."""
    changes = joins.left_join_changes(persons(p), salaries(s), "id", "sid")
    return changes.select("emit_seq", "is_add", "name", "id", "age", "salary", "person_seq", "salary_seq")


def left_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbounded left join of persons and salaries as an add/retract changelog.

    Both feeds are typed with their malformed lines quarantined, and the
    changelog is written in its total order (emit_seq, person_seq, retractions
    first, salary_seq).
    """
    p = typed_feed(spark, data_dir, "person_lines", job="left_join_changelog_persons")
    s = typed_feed(spark, data_dir, "salary_lines", job="left_join_changelog_salaries")
    out = run_dir(spark, "left_join_changelog")
    return write_table(left_join_changes(p, s).orderBy(*CHANGE_ORDER), out).orderBy(*CHANGE_ORDER)


LEFT_JOIN_CHANGELOG_SQL = f"""
WITH p AS ({PERSONS_SQL}), s AS ({SALARIES_SQL}),
f AS (SELECT sid, min(seq) AS first FROM s GROUP BY sid),
pf AS (SELECT p.*, f.first FROM p LEFT JOIN f ON p.pid = f.sid)
SELECT seq AS emit_seq, true AS is_add, name, pid AS id, age, CAST(NULL AS INTEGER) AS salary,
       seq AS person_seq, CAST(NULL AS BIGINT) AS salary_seq
FROM pf WHERE first IS NULL OR first > seq
UNION ALL
SELECT first, false, name, pid, age, NULL, seq, NULL FROM pf WHERE first > seq
UNION ALL
SELECT greatest(p.seq, s.seq), true, p.name, p.pid, p.age, s.salary, p.seq, s.seq
FROM p JOIN s ON p.pid = s.sid
"""


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = feed_records(spark, data_dir, "person_lines")
    s = feed_records(spark, data_dir, "salary_lines")
    return left_join_changes(p, s)


def join_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left-join change as a person-salary record, null salary as 0, flag kept."""
    changes = _changes(spark, data_dir).withColumn("salary", F.coalesce(F.col("salary"), F.lit(0)))
    return changes.select(
        "person_seq",
        "salary_seq",
        "is_add",
        "name",
        "id",
        "age",
        "salary",
        render_person_salary(F.col("id"), F.col("name"), F.col("age"), F.col("salary")).alias("rendered"),
    )


JOIN_CHANGE_RECORDS_SQL = f"""
SELECT person_seq, salary_seq, is_add, name, id, age, coalesce(salary, 0) AS salary,
       concat_ws('_', id, name, age, coalesce(salary, 0)) AS rendered
FROM ({LEFT_JOIN_CHANGELOG_SQL})
"""


def left_join_changelog_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join changelog netted back into a table: adds minus retractions per row value."""
    return changelog.materialize(_changes(spark, data_dir), ["name", "id", "age", "salary"])


LEFT_JOIN_CHANGELOG_MATERIALIZE_SQL = f"""
SELECT name, id, age, salary, CAST(sum(CASE WHEN is_add THEN 1 ELSE -1 END) AS BIGINT) AS n
FROM ({LEFT_JOIN_CHANGELOG_SQL}) GROUP BY name, id, age, salary HAVING sum(CASE WHEN is_add THEN 1 ELSE -1 END) > 0
"""


def _change_state_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    changes = _changes(spark, data_dir).withColumn("salary", F.coalesce(F.col("salary"), F.lit(0)))
    # The join behind the changelog is made once; the ordered state reads it several times.
    changes = write_table(changes, run_dir(spark, "left_join_changes"))
    return changes, feed_blocks(spark, data_dir, "person_lines", "salary_lines")


def state_output(df: DataFrame) -> DataFrame:
    return df.select(
        "person_seq",
        "salary_seq",
        "is_add",
        "id",
        "name",
        "age",
        F.col("salary").cast("bigint").alias("salary"),
        render_person_salary(F.col("id"), F.col("name"), F.col("age"), F.col("salary")).alias("rendered"),
    )


def left_join_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join changelog, flags ignored, through per-id pair-sum state: each
    change emits the previous record with previous plus current salary."""
    changes, blocks = _change_state_input(spark, data_dir)
    summed = keyed.pair_sum(changes, "id", "salary", blocks, ["name", "age"], CHANGE_ORDER, "emit_seq")
    return state_output(summed)


def _state_sql(expr_name: str, expr_age: str, expr_salary: str) -> str:
    return f"""
WITH c AS (SELECT *, coalesce(salary, 0) AS sal FROM ({LEFT_JOIN_CHANGELOG_SQL})),
o AS (SELECT *,
        lag(name) OVER w AS p_name, lag(age) OVER w AS p_age, lag(sal) OVER w AS p_sal,
        first_value(name) OVER w AS f_name, first_value(age) OVER w AS f_age,
        sum(sal) OVER (w ROWS UNBOUNDED PRECEDING) AS run_sal,
        row_number() OVER w AS pos
      FROM c WINDOW w AS (PARTITION BY id ORDER BY emit_seq, person_seq, is_add, salary_seq NULLS FIRST))
SELECT person_seq, salary_seq, is_add, id, {expr_name} AS name, {expr_age} AS age,
       CAST({expr_salary} AS BIGINT) AS salary,
       concat_ws('_', id, {expr_name}, {expr_age}, CAST({expr_salary} AS BIGINT)) AS rendered
FROM o
"""


LEFT_JOIN_PAIR_SUM_SQL = _state_sql(
    "CASE WHEN pos = 1 THEN name ELSE p_name END",
    "CASE WHEN pos = 1 THEN age ELSE p_age END",
    "CASE WHEN pos = 1 THEN sal ELSE p_sal + sal END",
)


def left_join_first_row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join changelog through per-id state that keeps the first record's
    fields and accumulates every salary."""
    changes, blocks = _change_state_input(spark, data_dir)
    summed = keyed.first_row_sum(changes, "id", "salary", blocks, ["name", "age"], CHANGE_ORDER, "emit_seq")
    return state_output(summed)


LEFT_JOIN_FIRST_ROW_SUM_SQL = _state_sql("f_name", "f_age", "run_sal")


# ---- timed persons and salaries ----------------------------------------------------------


def _renamed(persons: DataFrame, salaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = persons.select(F.col("seq").alias("person_seq"), "pid", F.col("salary").alias("person_salary"), F.col("ts_ms").alias("p_ts"))
    s = salaries.select(F.col("seq").alias("salary_seq"), "sid", F.col("salary").alias("salary_salary"), F.col("ts_ms").alias("s_ts"))
    return p, s


def _timed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _renamed(feed_records(spark, data_dir, "timed_person_lines"), feed_records(spark, data_dir, "timed_salary_lines"))


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed person row with every timed salary row of its id, regardless of time."""
    return timed_pairs(feed_records(spark, data_dir, "timed_person_lines"), feed_records(spark, data_dir, "timed_salary_lines"))


def timed_pairs(persons: DataFrame, salaries: DataFrame) -> DataFrame:
    """The inner join of timed person and salary records."""
    p, s = _renamed(persons, salaries)
    pairs = joins.inner_pairs(p, s, "pid", "sid")
    return pairs.select(
        "person_seq",
        "salary_seq",
        "pid",
        "person_salary",
        to_timestamp(F.col("p_ts")).alias("time"),
        "salary_salary",
        to_timestamp(F.col("s_ts")).alias("stime"),
    )


INNER_JOIN_SQL = f"""
SELECT p.seq AS person_seq, s.seq AS salary_seq, p.pid, p.salary AS person_salary,
       {duck_timestamp('p.ts_ms')} AS time, s.salary AS salary_salary, {duck_timestamp('s.ts_ms')} AS stime
FROM ({TIMED_PERSONS_SQL}) p JOIN ({TIMED_SALARIES_SQL}) s ON p.pid = s.sid
"""


def join_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of joined salaries per pid and 5 s window of the person's time."""
    p, s = _timed(spark, data_dir)
    p = windows.tumbling(p, "p_ts", WINDOW_MS)
    summed = joins.pair_window_sum(p, s, "pid", "sid", "salary_salary")
    return summed.select(
        "pid",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_end_ms")).alias("window_end"),
        F.col("total").alias("salary"),
    )


JOIN_TUMBLING_SUM_SQL = f"""
SELECT pid, {duck_timestamp('ws')} AS window_start, {duck_timestamp('ws + 5000')} AS window_end,
       CAST(sum(s.salary) AS BIGINT) AS salary
FROM (SELECT pid, ts_ms - {pmod_sql('ts_ms', 5000)} AS ws FROM ({TIMED_PERSONS_SQL})) p
JOIN ({TIMED_SALARIES_SQL}) s ON p.pid = s.sid
GROUP BY pid, ws
"""


def join_window_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined salaries of each pid and 5 s window, added to those of the pid's previous window.

    Both feeds are queried through the tables ``persons`` and ``salaries``, with their
    event-time columns ``time`` and ``stime``.
    """
    p = event_time_table(feed_records(spark, data_dir, "timed_person_lines"), "persons")
    s = event_time_table(feed_records(spark, data_dir, "timed_salary_lines"), "salaries")
    totals = joins.pair_window_sum(windows.tumbling(p, "ts_ms", WINDOW_MS), s, "pid", "sid", "salary")
    # One row per window: a hot pid has no more of them than its time span has windows.
    before = F.lag("total").over(Window.partitionBy("pid").orderBy("window_start_ms"))
    summed = totals.withColumn("salary", F.coalesce(before, F.lit(0)) + F.col("total"))
    return summed.select(
        "pid",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        to_timestamp(F.col("window_end_ms")).alias("window_end"),
        "total",
        "salary",
        render_person_salary(F.col("pid"), F.lit(""), F.lit(0), F.col("salary")).alias("rendered"),
    )


JOIN_WINDOW_PAIR_SUM_SQL = f"""
SELECT pid, window_start, window_end, salary AS total,
       coalesce(lag(salary) OVER w, 0) + salary AS salary, concat(pid, '__0_', coalesce(lag(salary) OVER w, 0) + salary) AS rendered
FROM ({JOIN_TUMBLING_SUM_SQL}) WINDOW w AS (PARTITION BY pid ORDER BY window_start)
"""


def window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed persons left-joined to timed salaries of the same id and 5 s window."""
    return same_window_rows(feed_records(spark, data_dir, "timed_person_lines"), feed_records(spark, data_dir, "timed_salary_lines"))


def same_window_rows(persons: DataFrame, salaries: DataFrame) -> DataFrame:
    """The left join of timed person and salary records that share the id and the window."""
    p, s = _renamed(persons, salaries)
    p = p.withColumn("window_start_ms", window_start(F.col("p_ts"), WINDOW_MS))
    s = s.withColumn("r_window_start_ms", window_start(F.col("s_ts"), WINDOW_MS))
    joined = joins.same_window_left_join(p, s, "pid", "sid")
    return joined.select(
        "person_seq",
        "salary_seq",
        "pid",
        to_timestamp(F.col("window_start_ms")).alias("window_start"),
        "person_salary",
        "salary_salary",
    )


WINDOW_LEFT_JOIN_SQL = f"""
SELECT p.seq AS person_seq, s.seq AS salary_seq, p.pid, {duck_timestamp('p.ws')} AS window_start,
       p.salary AS person_salary, s.salary AS salary_salary
FROM (SELECT *, ts_ms - {pmod_sql('ts_ms', 5000)} AS ws FROM ({TIMED_PERSONS_SQL})) p
LEFT JOIN (SELECT *, ts_ms - {pmod_sql('ts_ms', 5000)} AS ws FROM ({TIMED_SALARIES_SQL})) s
  ON p.pid = s.sid AND p.ws = s.ws
"""
