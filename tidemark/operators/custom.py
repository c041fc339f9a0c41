"""Entry points for callers' own functions, on tables and streams.

Built-in operators cover the library's own jobs; these run logic a caller
supplies, always through Arrow batches (``mapInPandas`` / grouped
``applyInPandas``), never row-at-a-time UDFs:

* ``map_records``     -- one row to one row;
* ``flat_map_records`` -- one row to any number of rows;
* ``window_reduce``   -- an associative reduce over each key's window;
* ``keyed_fold``      -- an ordered fold per key with one state value,
  emitting rows at each input (``keyed_fold_stream`` on streams);
* ``process_windows`` -- a function that sees each key's window, in order,
  together with the window's bounds.

Group functions receive each group's rows as an *iterator* of pandas chunks in
order: the frame is clustered by the group and sorted within partitions by the
group and the order, and ``mapInPandas`` walks each partition's Arrow batches,
cutting them into runs of equal keys.  No group is ever held in memory whole --
a hot key only takes longer, it never runs out of room -- and the Python cost is
per batch, not per group, so millions of small windows stay cheap.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.time import window_end, window_start
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.ordered import Blocks

BatchFn = Callable[[pd.DataFrame], pd.DataFrame]


def map_records(df: DataFrame, fn: BatchFn, schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it must return one row per input row."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError(f"a one-to-one function returned {len(out)} rows for {len(batch)}")
            yield out

    return df.mapInPandas(apply, schema)


def flat_map_records(df: DataFrame, fn: BatchFn, schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may return any number of rows."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)


def _key_tuples(batch: pd.DataFrame, cols: list[str]) -> list[tuple]:
    values = batch[cols].astype(object).where(batch[cols].notna(), None)
    return list(values.itertuples(index=False, name=None))


def _runs(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Cut a partition's stream of sorted batches into runs of equal ``cols``."""
    for batch in batches:
        if not len(batch):
            continue
        keys = _key_tuples(batch, cols)
        begin = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[begin]:
                yield keys[begin], batch.iloc[begin:i]
                begin = i


def _groups(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[tuple[tuple, Iterator[pd.DataFrame]]]:
    """Each group of a partition sorted by ``cols``, with its rows as an iterator
    of chunks; a group that spans batches continues into the next one."""
    for key, pieces in groupby(_runs(batches, cols), key=lambda run: run[0]):
        yield key, (piece for _, piece in pieces)


def _clustered(df: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """Rows of a group in one partition, consecutive and in ``order``."""
    return df.repartition(*cols).sortWithinPartitions(*cols, *order)


_NONE = object()
OUTPUT_ROWS = 10000


def _reduce_groups(cols: list[str], values: list[str], combine: Callable[[dict, dict], dict]):
    """Fold each run of equal ``cols`` with ``combine``; records are taken from each
    batch once, so the cost per row is one call of ``combine``."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, acc, out = _NONE, None, []
        for batch in batches:
            if not len(batch):
                continue
            for row_key, record in zip(_key_tuples(batch, cols), batch[values].to_dict("records")):
                if row_key != key:
                    if key is not _NONE:
                        out.append({**dict(zip(cols, key)), **acc})
                    key, acc = row_key, record
                else:
                    acc = combine(acc, record)
            if len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out)
                out = []
        if key is not _NONE:
            out.append({**dict(zip(cols, key)), **acc})
        if out:
            yield pd.DataFrame(out)

    return apply


def _buffered(outputs: Iterator, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Gather a function's outputs -- pandas frames, or lists of row tuples in
    ``columns`` order -- into batches of about ``OUTPUT_ROWS`` rows."""
    frames, rows, size = [], [], 0
    for out in outputs:
        if isinstance(out, pd.DataFrame):
            if len(out):
                frames.append(out)
                size += len(out)
        else:
            rows.extend(out)
            size += len(out)
        if size >= OUTPUT_ROWS:
            yield _combine(frames, rows, columns)
            frames, rows, size = [], [], 0
    if frames or rows:
        yield _combine(frames, rows, columns)


def _combine(frames: list[pd.DataFrame], rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    if rows:
        frames = [*frames, pd.DataFrame(rows, columns=columns)]
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def _columns(schema: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(schema).fields]


def window_reduce(
    df: DataFrame,
    keys: list[str],
    values: list[str],
    combine: Callable[[dict, dict], dict],
    schema: str,
    blocks: Blocks,
    order: str = "seq",
) -> DataFrame:
    """Combine the ``values`` of each group of ``keys`` (a key and its window, say)
    with ``combine``, an associative function of two rows (dicts) to one.

    Rows are reduced in ``order`` in two phases: first within contiguous
    blocks of the order, in parallel, then the per-block results in block
    order.  Associativity makes the result equal to one left-to-right fold, and
    no group -- however hot -- is reduced by a single task alone.
    ``schema`` names ``keys`` then ``values``.
    """
    staged = df.withColumn("_block", blocks.of(order))
    part_keys = [*keys, "_block"]
    fields = StructType.fromDDL(schema).fields
    partial_schema = StructType([*fields[: len(keys)], StructField("_block", LongType()), *fields[len(keys) :]])
    partials = _clustered(staged, part_keys, [order]).select(*part_keys, *values).mapInPandas(
        _reduce_groups(part_keys, values, combine), partial_schema
    )
    merged = _clustered(partials, keys, ["_block"]).select(*keys, *values)
    return merged.mapInPandas(_reduce_groups(keys, values, combine), schema)


FoldFn = Callable[[tuple, object, pd.DataFrame], tuple[object, pd.DataFrame]]


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], fn: FoldFn, schema: str) -> DataFrame:
    """Run ``fn(key, state, chunk) -> (state, out)`` over each key's rows in
    ``order``, chunk by chunk; ``state`` starts as ``None`` and may be any
    picklable value.  ``out`` is a pandas frame or a list of row tuples
    following ``schema``."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, chunks in _groups(batches, keys):
            state = None
            for chunk in chunks:
                state, out = fn(key, state, chunk)
                yield out

    columns = _columns(schema)
    return _clustered(df, keys, order).mapInPandas(lambda it: _buffered(fold(it), columns), schema)


def keyed_fold_stream(df: DataFrame, keys: list[str], order: list[str], fn: FoldFn, schema: str) -> DataFrame:
    """``keyed_fold`` on a stream: the state lives in Spark's state store between
    micro-batches (pickled), and each batch's rows of a key are folded in ``order``."""

    def fold(key, batches, group_state):
        state = pickle.loads(group_state.get[0]) if group_state.exists else None
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        state, out = fn(key, state, rows)
        group_state.update((pickle.dumps(state),))
        yield out

    return df.groupBy(*keys).applyInPandasWithState(
        fold, schema, "state binary", "append", GroupStateTimeout.NoTimeout
    )


WindowFn = Callable[[tuple, int, int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def process_windows(
    df: DataFrame,
    keys: list[str],
    start_col: str,
    end_col: str,
    order: list[str],
    fn: WindowFn,
    schema: str,
) -> DataFrame:
    """Call ``fn(key, start, end, chunks)`` once per key and window with the
    window's rows in ``order`` as an iterator of pandas chunks; it yields any
    rows, as pandas frames or lists of row tuples following ``schema``."""
    group = [*keys, start_col, end_col]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, chunks in _groups(batches, group):
            *k, start, end = key
            yield from fn(tuple(k), start, end, chunks)

    columns = _columns(schema)
    return _clustered(df, group, order).mapInPandas(lambda it: _buffered(apply(it), columns), schema)


def event_window(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add the epoch-aligned tumbling window (``window_start_ms``, ``window_end_ms``)."""
    start = window_start(F.col(ts_col), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", window_end(F.col(ts_col), size_ms))


def resumed_fold(df: DataFrame, states: DataFrame | None, keys: list[str], order: list[str], fn: FoldFn, schema: str) -> DataFrame:
    """``keyed_fold`` that goes on from ``states``: a row of ``keys`` and ``fold_state`` for each key so far.

    Returns the rows of ``fn`` with ``fold_state`` null and, for each key, a row that has it; ``schema`` includes ``keys``.
    """
    rows = df.withColumn("fold_state", F.lit(None).cast("binary"))
    if states is not None:
        rows = rows.unionByName(states.select(*keys, "fold_state"), allowMissingColumns=True)
    rows = rows.withColumn("fold_new", F.col("fold_state").isNull())
    columns, frames = _columns(schema), df.columns

    def fold(batches: Iterator[pd.DataFrame], ended: list[dict]) -> Iterator[pd.DataFrame]:
        for key, chunks in _groups(batches, keys):
            state = None
            for chunk in chunks:
                if not chunk["fold_new"].iloc[0]:
                    state = pickle.loads(chunk["fold_state"].iloc[0])
                    chunk = chunk.iloc[1:]
                if len(chunk):
                    state, out = fn(key, state, chunk[frames])
                    yield out
            ended.append({**dict(zip(keys, key)), "fold_state": pickle.dumps(state)})

    # A row of state has no other fields; nulls would turn a chunk's whole numbers into floats.
    whole = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer") and f.name not in keys]
    rows = rows.withColumns({c: F.when(F.col("fold_new"), F.col(c)).otherwise(0) for c in whole})

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ended: list[dict] = []
        for frame in _buffered(fold(batches, ended), columns):
            yield frame.assign(fold_state=None)
            if len(ended) >= OUTPUT_ROWS:
                yield pd.DataFrame(ended, columns=[*columns, "fold_state"], dtype=object)
                ended.clear()
        yield pd.DataFrame(ended, columns=[*columns, "fold_state"], dtype=object)

    return _clustered(rows, keys, ["fold_new", *order]).mapInPandas(apply, f"{schema}, fold_state binary")
