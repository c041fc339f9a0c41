"""The jobs' results stretch by stretch: what new records add, given the state that earlier ones left.

Each function takes the past and a stretch's records by feed, and returns the stretch's result, the
state after it and small marks (``tidemark.streaming.stretches``).  Together the results of all
stretches, and what is still open at the end, equal the table form of the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import to_timestamp
from tidemark.operators import changelog, keyed, lateness, windows
from tidemark.operators.custom import FoldFn, WindowFn, process_windows, resumed_fold
from tidemark.operators.ordered import plan_blocks
from tidemark.plans import joins
from tidemark.plans.keyed import group_sum_changes
from tidemark.plans.windows import DISORDER_MS, SESSION_GAP_MS, SLIDE_MS, WINDOW_MS, session_times
from tidemark.streaming.stretches import Past, Step

Outcome = tuple[DataFrame, DataFrame, dict]


def _after_totals(past: Past, rows: DataFrame, key: str, value: str) -> DataFrame:
    """The rows, after one for each key that has its total so far; it stands where the past ends."""
    rows = rows.withColumn(value, F.col(value).cast("bigint"))
    if past.state is None:
        return rows
    return past.state.withColumn("seq", F.lit(past.until).cast("bigint")).unionByName(rows, allowMissingColumns=True)


def _new(past: Past, rows: DataFrame, seq: str = "seq") -> DataFrame:
    return rows if past.until is None else rows.where(F.col(seq) > past.until)


def running_sum(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: each key's total."""
    rows = _after_totals(past, records["amount_lines"].select("seq", "key", "label", "amount"), "key", "amount")
    totals = keyed.running_total(rows, "key", "amount", plan_blocks(rows, keys=["key"]))
    result = _new(past, totals).select("seq", "key", "label", F.col("amount").cast("int").alias("amount"), "total")
    return result, changelog.group_sum(rows, "key", "amount"), {}


def group_sum(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: each pid's total.  The result has the totals that changed, or are new."""
    rows = records["timed_person_lines"].select("pid", "salary")
    changed = rows.select("pid").distinct()
    totals = past.written(changelog.group_sum(_after_totals(past, rows.withColumn("seq", F.lit(0)), "pid", "salary"), "pid", "salary"))
    return totals.join(changed, "pid", "left_semi"), totals, {}


def group_sum_changelog(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: each pid's total."""
    rows = _after_totals(past, records["timed_person_lines"].select("seq", "pid", "salary"), "pid", "salary")
    changes = _new(past, group_sum_changes(rows, plan_blocks(rows)))
    return changes.orderBy("seq", "is_add"), changelog.group_sum(rows, "pid", "salary"), {}


# ---- the person-salary join -----------------------------------------------------------


def _join_changes(past: Past, paid: DataFrame | None, records: dict[str, DataFrame]) -> DataFrame:
    """What new persons and salaries change in the left join; ``paid`` has the ids that had a salary before, as ``sid``."""
    persons, salaries = records["person_lines"], records["salary_lines"]
    if past.until is None:
        return joins.left_join_changes(persons, salaries)
    of_new = joins.left_join_changes(persons, past.earlier("salary_lines").unionByName(salaries))
    of_old = _new(past, joins.left_join_changes(past.earlier("person_lines"), salaries), "emit_seq")
    # An earlier person's row without salary went when its id's very first salary came.
    of_old = of_old.join(paid, (F.col("id") == F.col("sid")) & ~F.col("is_add"), "left_anti")
    return of_new.unionByName(of_old)


def left_join_changelog(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: the ids that have a salary."""
    ids = records["salary_lines"].select("sid")
    ids = ids if past.state is None else ids.unionByName(past.state)
    return _join_changes(past, past.state, records).orderBy(*joins.CHANGE_ORDER), ids.distinct(), {}


def left_join_pair_sum(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: of each id whether it has a salary, and the record of its last change."""
    paid = None if past.state is None else past.state.where("paid").select(F.col("id").alias("sid"))
    changes = past.written(_join_changes(past, paid, records).withColumn("salary", F.coalesce("salary", F.lit(0))))
    if past.state is not None:
        last = past.state.where("last IS NOT NULL").select("id", "last.*").withColumn("emit_seq", F.lit(past.until).cast("bigint"))
        changes = changes.unionByName(last, allowMissingColumns=True)
    summed = keyed.pair_sum(changes, "id", "salary", plan_blocks(changes, "emit_seq"), ["name", "age"], joins.CHANGE_ORDER, "emit_seq")
    order = F.struct(*(F.coalesce(c, F.lit(-(2**63))) if c != "is_add" else F.coalesce(c, F.lit(False)) for c in joins.CHANGE_ORDER))
    lasts = changes.groupBy("id").agg(F.max_by(F.struct("name", "age", "salary"), order).alias("last")).withColumn("paid", F.lit(False))
    ids = records["salary_lines"].select(F.col("sid").alias("id")).distinct().withColumn("paid", F.lit(True))
    state = lasts.unionByName(ids, allowMissingColumns=True)
    if past.state is not None:
        state = state.unionByName(past.state.where("paid").select("id", "paid"), allowMissingColumns=True)
    return joins.state_output(_new(past, summed, "emit_seq")), state.groupBy("id").agg(F.max("paid").alias("paid"), F.first("last", True).alias("last")), {}


# ---- the joins of timed persons and salaries -------------------------------------------


def _with_earlier(past: Past, records: dict[str, DataFrame], feed: str) -> DataFrame:
    return records[feed] if past.earlier is None else past.earlier(feed).unionByName(records[feed])


def inner_join(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Each pair once, when the later of the two has come.  No state: earlier lines are read again for their ids."""
    persons, salaries = records["timed_person_lines"], records["timed_salary_lines"]
    pairs = joins.timed_pairs(persons, _with_earlier(past, records, "timed_salary_lines"))
    if past.earlier is not None:
        pairs = pairs.unionByName(joins.timed_pairs(past.earlier("timed_person_lines"), salaries))
    return pairs, persons.where("false").select("seq"), {}


def window_left_join(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Pairs of the same window; state: the persons that have no salary in theirs, as result rows."""
    rows = joins.same_window_rows(records["timed_person_lines"], _with_earlier(past, records, "timed_salary_lines"))
    if past.earlier is not None:
        of_old = joins.same_window_rows(past.earlier("timed_person_lines"), records["timed_salary_lines"])
        rows = rows.unionByName(of_old.where("salary_seq IS NOT NULL"))
    rows = past.written(rows)
    paired, alone = rows.where("salary_seq IS NOT NULL"), rows.where("salary_seq IS NULL")
    if past.state is not None:
        alone = alone.unionByName(past.state.join(paired.select("person_seq").distinct(), "person_seq", "left_anti"))
    return paired, alone, {}


# ---- windows that come out once, when they close --------------------------------------


def _on_time(past: Past, rows: DataFrame, delay_ms: int, floor_ms: int | None = None) -> tuple[DataFrame, Column, dict]:
    """Rows whose window was open when they came, with the window; whether a window has closed by now; the largest time seen."""
    audited = lateness.audit(rows, plan_blocks(rows), delay_ms=delay_ms, floor_ms=floor_ms, seed_ms=past.marks.get("seen"))
    seen = max((t for t in (past.marks.get("seen"), floor_ms, rows.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
    closed = F.coalesce(F.col("window_end_ms") - 1 <= F.try_subtract(F.lit(seen).cast("bigint"), F.lit(delay_ms)), F.lit(False))
    return windows.tumbling(lateness.split_late(audited)[0], "ts_ms", WINDOW_MS), closed, {"seen": seen}


def _window_sums(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Sum and number of b per a and window of the orders; state: those of open windows."""
    kept, closed, marks = _on_time(past, records["order_lines"], delay_ms=1)
    sums = kept.select("a", "window_start_ms", "window_end_ms", F.col("b").cast("bigint").alias("total"), F.lit(1).cast("bigint").alias("n"))
    sums = sums if past.state is None else sums.unionByName(past.state)
    sums = past.written(sums.groupBy("a", "window_start_ms", "window_end_ms").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    return sums.where(closed), sums.where(~closed), marks


def averages(sums: DataFrame) -> DataFrame:
    return sums.select("a", to_timestamp(F.col("window_end_ms")).alias("hwe"), F.expr("total div n").cast("int").alias("ab"))


def window_int_avg(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Integer averages of closed windows."""
    closed, still_open, marks = _window_sums(past, records)
    return averages(closed), still_open, marks


def totals(sums: DataFrame) -> DataFrame:
    return sums.select("a", *_bounds(), "total")


def window_sum(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Sums of closed windows."""
    closed, still_open, marks = _window_sums(past, records)
    return totals(closed), still_open, marks


def sliding_sum(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Sums of closed sliding windows, each row counted in those still open when it came; state: the sums of open ones."""
    rows, before = records["order_lines"], past.marks.get("seen")
    audited = lateness.audit(rows, plan_blocks(rows), delay_ms=0, seed_ms=before)
    spread = windows.sliding(audited, "ts_ms", WINDOW_MS, SLIDE_MS)
    spread = spread.where(F.col("watermark").isNull() | (F.col("window_end_ms") > F.col("watermark")))
    sums = spread.select("a", "window_start_ms", "window_end_ms", F.col("b").cast("bigint").alias("total"))
    sums = sums if past.state is None else sums.unionByName(past.state)
    sums = past.written(sums.groupBy("a", "window_start_ms", "window_end_ms").agg(F.sum("total").alias("total")))
    seen = max((t for t in (before, rows.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
    closed = F.coalesce(F.col("window_end_ms") <= F.lit(seen).cast("bigint"), F.lit(False))
    return totals(sums.where(closed)), sums.where(~closed), {"seen": seen}


def _bounds() -> list[Column]:
    return [to_timestamp(F.col(f"{c}_ms")).alias(c) for c in ("window_start", "window_end")]


def members(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "id", *_bounds(), "name", "ts_ms")


def closed_events(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Timed events of closed windows, with the window's bounds; state: the events of open ones."""
    kept, closed, marks = _on_time(past, records["timed_event_lines"], delay_ms=DISORDER_MS, floor_ms=0)
    rows = kept.select("seq", "id", "name", "ts_ms", "window_start_ms", "window_end_ms")
    rows = past.written(rows if past.state is None else rows.unionByName(past.state))
    return rows.where(closed), rows.where(~closed), marks


def window_members(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Members of closed windows."""
    rows, still_open, marks = closed_events(past, records)
    return members(rows), still_open, marks


def with_function(fn: WindowFn, schema: str) -> tuple[Step, Callable[[DataFrame], DataFrame]]:
    """Call ``fn`` with all timed events and the bounds of each id's window once it closes: the step, and how to finish open windows."""

    def finish(rows: DataFrame) -> DataFrame:
        return process_windows(rows, ["id"], "window_start_ms", "window_end_ms", ["ts_ms", "seq"], fn, schema)

    def step(past: Past, records: dict[str, DataFrame]) -> Outcome:
        rows, still_open, marks = closed_events(past, records)
        return finish(rows), still_open, marks

    return step, finish


def with_fold(fn: FoldFn, schema: str) -> Step:
    """Fold the amount lines of each key in order with ``fn``; state: what it returned last for each key, pickled."""

    def step(past: Past, records: dict[str, DataFrame]) -> Outcome:
        rows = records["amount_lines"].select("seq", "key", "label", "amount")
        rows = past.written(resumed_fold(rows, past.state, ["key"], ["seq"], fn, schema))
        return rows.where("fold_state IS NULL").drop("fold_state"), rows.where("fold_state IS NOT NULL").select("key", "fold_state"), {}

    return step


# ---- sessions -----------------------------------------------------------------------


def sessions(rows: DataFrame) -> DataFrame:
    return rows.select("key", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "total")


def arrival_sessions(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """Sessions that no later arrival can extend, as arrival time never decreases; state: the others, one per key."""
    gap = SESSION_GAP_MS * 1000
    rows = records["tally_lines"].withColumn("us", F.unix_micros("arrival_ts"))
    found = windows.session_sum(rows, ["key"], "us", "amount", gap).toDF("key", "first", "end", "total")
    if past.state is not None:
        # A session that was open goes on in the key's first new one, if that begins before its end.
        start = found.groupBy("key").agg(F.min("first").alias("next"))
        going_on = past.state.join(start, "key", "left")
        joined = F.coalesce(F.col("next") <= F.col("end"), F.lit(False))
        earlier = going_on.where(joined).select("key", F.col("next").alias("first"), F.col("first").alias("begun"), F.col("total").alias("more"))
        found = found.join(earlier, ["key", "first"], "left").select(
            "key", F.coalesce("begun", "first").alias("first"), "end", (F.col("total") + F.coalesce("more", F.lit(0))).alias("total")
        )
        found = found.unionByName(going_on.where(~joined).drop("next"))
    now = max((t for t in (past.marks.get("now"), rows.agg(F.max("us")).first()[0]) if t is not None), default=None)
    found, closed = past.written(found), F.coalesce(F.col("end") < F.lit(now).cast("bigint"), F.lit(False))
    return sessions(found.where(closed)), found.where(~closed), {"now": now}


def event_sessions(past: Past, records: dict[str, DataFrame]) -> Outcome:
    """State: all sessions so far, as an order of any time may come yet.  The result has those of ids with new orders."""
    found = windows.session_sum(records["order_lines"], ["a"], "ts_ms", "b", SESSION_GAP_MS)
    found = found if past.state is None else found.unionByName(past.state)
    found = past.written(windows.merge_sessions(found, ["a"]))
    return session_times(found.join(records["order_lines"].select("a").distinct(), "a", "left_semi")), found, {}
