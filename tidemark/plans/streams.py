"""Streaming jobs over a folder of feeds, run until they have caught up with their input.

Each function takes in the files that are new since the job last ran and returns the
job's result over everything that has arrived.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import to_timestamp
from tidemark.plans import custom, joins, keyed, steps, windows
from tidemark.plans.feeds import SOURCE_ORDERS_SQL, stream_table
from tidemark.session import stable_dir
from tidemark.sources.feeds import feed_path
from tidemark.streaming.jobs import Job, publish
from tidemark.streaming.runs import ensure_dir, output_dir, run
from tidemark.streaming.wall_clock import wall_clock_session_stream

TIMED = ("timed_person_lines", "timed_salary_lines")
PAY = ("person_lines", "salary_lines")
#: Jobs that run beside each other where several are asked for.
JOBS_AT_ONCE = 4


def _left_join_changes(spark: SparkSession, folder: str) -> DataFrame:
    return joins.left_join_changes(*(windows.feed_records(spark, folder, feed) for feed in PAY))


RUNNING_SUM = Job("running_sum", ("amount_lines",), keyed.running_sum, step=steps.running_sum)
ARRIVAL_SESSIONS = Job("arrival_sessions", ("tally_lines",), windows.arrival_sessions, step=steps.arrival_sessions, finish=steps.sessions)
GROUP_SUM = Job("group_sum", ("timed_person_lines",), keyed.group_sum, step=steps.group_sum, finish=lambda totals: totals, newest_only=True)
GROUP_SUM_CHANGELOG = Job("group_sum_changelog", ("timed_person_lines",), keyed.group_sum_changelog, ("seq", "is_add"), steps.group_sum_changelog)
INNER_JOIN = Job("inner_join", TIMED, joins.inner_join, step=steps.inner_join)
EVENT_SESSIONS = Job(
    "event_sessions", ("order_lines",), windows.session_sum_event_time, step=steps.event_sessions, finish=windows.session_times, newest_only=True
)
WINDOW_LEFT_JOIN = Job("window_left_join", TIMED, joins.window_left_join, step=steps.window_left_join, finish=lambda alone: alone)
TUMBLING_SUM = Job("tumbling_sum", ("order_lines",), windows.tumbling_sum_on_time, step=steps.window_sum, finish=steps.totals)
SLIDING_SUM = Job("sliding_sum", ("order_lines",), windows.sliding_sum_on_time, step=steps.sliding_sum, finish=steps.totals)
WINDOW_MEMBERS = Job("window_members", ("timed_event_lines",), windows.window_members, step=steps.window_members, finish=steps.members)
TUMBLING_INT_AVG = Job("tumbling_int_avg", ("order_lines",), windows.tumbling_int_avg, step=steps.window_int_avg, finish=steps.averages)
LEFT_JOIN_CHANGELOG = Job("left_join_changelog", PAY, _left_join_changes, tuple(joins.CHANGE_ORDER), steps.left_join_changelog)
LEFT_JOIN_PAIR_SUM = Job("left_join_pair_sum", PAY, joins.left_join_pair_sum, step=steps.left_join_pair_sum)

_PAUSES_STEP, _LAST_PAUSES = steps.with_function(custom.longest_pause, custom.PAUSES)
PAUSES = Job("pauses", ("timed_event_lines",), custom.pauses, step=_PAUSES_STEP, finish=_LAST_PAUSES)
BALANCES = Job("balances", ("amount_lines",), custom.balances, step=steps.with_fold(custom.balance, custom.BALANCES))

JOIN_WINDOW_PAIR_SUM = Job("join_window_pair_sum", TIMED, joins.join_window_pair_sum)


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per key of the labelled amount feed."""
    return publish(spark, RUNNING_SUM, data_dir)[0]


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time sessions (5 s gap) per key of the keyed amount feed."""
    return publish(spark, ARRIVAL_SESSIONS, data_dir)[0]


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total salary per pid of the timed person feed."""
    return publish(spark, GROUP_SUM, data_dir)[0]


def group_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of those totals, old ones retracted and new ones added, in order."""
    return publish(spark, GROUP_SUM_CHANGELOG, data_dir)[0]


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed persons joined to timed salaries on pid = sid, each pair once."""
    return publish(spark, INNER_JOIN, data_dir)[0]


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions (5 s gap) per a of the order feed."""
    return publish(spark, EVENT_SESSIONS, data_dir)[0]


def window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed persons left-joined to timed salaries of the same id and 5 s window."""
    return publish(spark, WINDOW_LEFT_JOIN, data_dir)[0]


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a and 5 s window of the order feed, late rows (ascending watermark) dropped."""
    return publish(spark, TUMBLING_SUM, data_dir)[0]


def sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of b per a over 5 s windows every 2 s of the order feed; a row is dropped only
    from windows already closed when it arrived."""
    return publish(spark, SLIDING_SUM, data_dir)[0]


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each id's 5 s window of the timed events, late rows (2 s of tolerated disorder) dropped."""
    return publish(spark, WINDOW_MEMBERS, data_dir)[0]


def tumbling_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average of b per a and 5 s window, through the order table registered by name
    with its event-time column."""
    return publish(spark, TUMBLING_INT_AVG, data_dir)[0]


def left_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person-salary left join as a changelog, in total order."""
    return publish(spark, LEFT_JOIN_CHANGELOG, data_dir)[0]


def left_join_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """That changelog through per-id pair-sum state."""
    return publish(spark, LEFT_JOIN_PAIR_SUM, data_dir)[0]


def join_window_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined salaries per pid and 5 s window, added to those of the pid's previous window."""
    return publish(spark, JOIN_WINDOW_PAIR_SUM, data_dir)[0]


def window_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's function over each id's 5 s window of the timed events, called when the window closes: here
    the longest time between two rows of windows that have more than one."""
    found = publish(spark, PAUSES, data_dir)[0]
    bounds = [to_timestamp(F.col(f"{c}_ms")).alias(c) for c in ("window_start", "window_end")]
    return found.select("id", *bounds, "n_rows", "longest_ms")


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's fold over each key's amounts in order, its state kept between runs: here a balance that
    never falls below 0."""
    return publish(spark, BALANCES, data_dir)[0]


#: Over the stream of orders, registered by name; ``div`` rounds toward zero.
CLOSED_WINDOW_AVERAGES = """
select a, window.end as hwe, cast(sum(b) div count(*) as int) as ab
from orders_stream group by a, window(rowtime, '5 seconds')
"""


def closed_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average of b per a and 5 s window by streaming SQL, each window written once, when
    the largest time seen has passed its end.

    A run costs as much as its new files.  In return, windows still open are not in the result,
    and which rows are late depends on the micro-batches, as Spark moves its watermark between
    them, beginning at 1970: earlier windows count as closed.  Use ``tumbling_int_avg``, which goes
    by arrival order, where every window must come out.
    """
    job_dir = stable_dir(spark, "closed_window_averages", data_dir)
    stream_table(spark, data_dir, "orders")
    averages, path = spark.sql(CLOSED_WINDOW_AVERAGES), output_dir(job_dir, "averages")
    ensure_dir(spark, path)
    run(averages.writeStream.format("parquet").option("path", path), job_dir, "averages")
    return spark.read.schema(averages.schema).parquet(path)


#: For a feed that comes in one micro-batch.
CLOSED_WINDOW_AVERAGES_SQL = f"""
SELECT a, hwe, ab FROM ({windows.TUMBLING_INT_AVG_ALL_ROWS_SQL})
WHERE hwe > TIMESTAMP '1970-01-01' AND hwe <= (SELECT max(rowtime) FROM ({SOURCE_ORDERS_SQL}))
"""


def wall_clock_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 5, wait_seconds: int = 900) -> DataFrame:
    """Live processing-time sessions of the keyed amount feed.

    Starts the live job, lets it take in everything available, then keeps it
    running until every session has been silent for the gap and closed, stops it and
    returns the closed sessions.  Raises TimeoutError if that takes ``wait_seconds``:
    sessions are then still open, and running the job again goes on with them.
    """
    feed = feed_path(data_dir, "tally_lines")
    job_dir = stable_dir(spark, "wall_clock_sessions", feed)
    query = wall_clock_session_stream(spark, feed, job_dir, gap_seconds)
    try:
        deadline = time.monotonic() + wait_seconds
        while time.monotonic() < deadline and query.isActive:
            time.sleep(1)
            if _caught_up_and_closed(query):
                break
        else:
            raise query.exception() or TimeoutError(f"sessions are still open after {wait_seconds} seconds")
    finally:
        query.stop()
    return spark.read.parquet(output_dir(job_dir, "sessions"))


def _caught_up_and_closed(query) -> bool:
    """A batch after the first took no new input and no session is left open; or there was nothing to start a batch for."""
    if not any("addBatch" in p["durationMs"] for p in query.recentProgress):
        status = query.status
        return status["message"].startswith("Waiting") and not status["isDataAvailable"]
    progress = query.lastProgress
    if not progress or progress.get("batchId", 0) < 1 or progress.get("numInputRows", 0) > 0:
        return False
    sessions = [op for op in progress.get("stateOperators", []) if "WithState" in op.get("operatorName", "")]
    return bool(sessions) and all(op.get("numRowsTotal", 0) == 0 for op in sessions)


def quarantine_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null and malformed lines that each streaming job set aside, as it wrote them."""
    jobs = {
        "running_sum_job": RUNNING_SUM,
        "session_sum_job": ARRIVAL_SESSIONS,
        "window_members_job": WINDOW_MEMBERS,
        "tumbling_int_avg_stream": TUMBLING_INT_AVG,
        "left_join_changelog_job": LEFT_JOIN_CHANGELOG,
        "left_join_pair_sum_job": LEFT_JOIN_PAIR_SUM,
        "group_sum_changelog_job": GROUP_SUM_CHANGELOG,
        "join_window_pair_sum_job": JOIN_WINDOW_PAIR_SUM,
    }
    # The jobs share nothing, so one uses the cores that another leaves idle.
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        written = list(pool.map(lambda job: publish(spark, job, data_dir)[1], jobs.values()))
    return reduce(DataFrame.union, [bad.select(F.lit(name).alias("job"), "*") for name, bad in zip(jobs, written)])
