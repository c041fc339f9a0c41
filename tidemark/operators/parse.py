"""Typing line feeds: classify every line, keep valid records, quarantine the rest.

All of this is column expressions over the scan: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import lines as L
from tidemark.functions.lines import LineFormat
from tidemark.sources.feeds import arrivals

#: Rows that a task collapses to arrivals at once; bounds its memory whatever the size of the feeds.
ARRIVALS_PER_TASK = 1 << 19


def classify(df: DataFrame, fmt: LineFormat, line_col: str = "line") -> DataFrame:
    """Add ``outcome`` (null, empty, malformed, valid), ``reason`` and the
    format's typed fields to every row of a line table."""
    line = F.col(line_col)
    reason = L.failure_reason(line, fmt)
    keep = [c for c in df.columns if c not in fmt.field_names]
    return df.select(
        *keep,
        L.outcome(line, reason).alias("outcome"),
        F.when(line.isNull(), F.lit("null")).when(line != "", reason).alias("reason"),
        *L.typed_fields(line, fmt),
    )


def typed_lines(df: DataFrame, fmt: LineFormat) -> DataFrame:
    """``classify`` for lines that are stored and read again: valid ones have only their typed fields, and
    others only their line and reason.  ``records`` and ``rejects`` take such rows as they are."""
    line, parts, valid = F.col("line"), F.col("_parts"), F.col("outcome") == L.OUTCOME_VALID
    # One step after the other, so that each line is split and judged once.
    split = df.withColumns({"_parts": L.tokens(line), "_present": L.present_token_count(line)})
    reason = F.when(line != "", L.failure_reason(line, fmt, parts, F.col("_present")))
    judged = split.withColumn("reason", F.when(line.isNull(), F.lit("null")).otherwise(reason))
    judged = judged.withColumn("outcome", L.outcome(line, F.col("reason")))
    return judged.select(
        *[c for c in df.columns if c != "line"],
        F.when(~valid, line).alias("line"),
        "outcome",
        "reason",
        *[F.when(valid, value).alias(name) for name, value in zip(fmt.field_names, L.typed_fields(line, fmt, parts))],
    )


def _classified(df: DataFrame, fmt: LineFormat) -> DataFrame:
    return df if "outcome" in df.columns else classify(df, fmt)


def records(df: DataFrame, fmt: LineFormat, *extra: str, distinct: bool = True) -> DataFrame:
    """Valid records of ``fmt``: ``seq``, any ``extra`` columns, then the fields.

    With ``distinct`` (the default) a redelivered arrival yields one record.
    """
    out = _classified(df, fmt).where(F.col("outcome") == L.OUTCOME_VALID)
    out = out.select("seq", *extra, *fmt.field_names)
    return arrivals(out) if distinct else out


def rejects(df: DataFrame, fmt: LineFormat, distinct: bool = True) -> DataFrame:
    """Null and malformed lines with the reason they fail (empty lines are no record)."""
    out = _classified(df, fmt).where(F.col("outcome").isin(L.OUTCOME_NULL, L.OUTCOME_MALFORMED))
    out = out.select("seq", "line", "reason")
    return arrivals(out) if distinct else out


def non_empty(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not null and have at least one character; nothing is trimmed."""
    return df.where(F.col(line_col).isNotNull() & (F.length(line_col) > 0))


def tagged_classify(tagged: DataFrame) -> DataFrame:
    """``classify`` for a union of feeds tagged with ``source``: each row is judged
    by its own feed's format.  Adds ``outcome`` and ``reason``."""
    line = F.col("line")
    reason = None
    for name, fmt in L.FEED_FORMATS.items():
        cond = F.col("source") == name
        branch = L.failure_reason(line, fmt)
        reason = F.when(cond, branch) if reason is None else reason.when(cond, branch)
    return tagged.select(
        *tagged.columns,
        L.outcome(line, reason).alias("outcome"),
        F.when(line.isNull(), F.lit("null")).when(line != "", reason).alias("reason"),
    )


def line_rejects(tagged: DataFrame) -> DataFrame:
    """Every null or malformed arrival of the tagged feeds with its reason."""
    out = tagged_classify(tagged).where(F.col("outcome").isin(L.OUTCOME_NULL, L.OUTCOME_MALFORMED))
    return out.select("source", "seq", "line", "reason").distinct()


def line_quality_summary(tagged: DataFrame) -> DataFrame:
    """Per feed: stored rows, arrivals, and arrivals by outcome.

    Two aggregations: arrivals are first collapsed per (source, seq) with the
    stored-row count carried along, then counted per source.  Few rows share a
    ``seq``, so the first one holds nearly all rows it is given: they are dealt
    over as many tasks as keep each to about ``ARRIVALS_PER_TASK``.
    """
    outcomes = [L.OUTCOME_NULL, L.OUTCOME_EMPTY, L.OUTCOME_MALFORMED, L.OUTCOME_VALID]
    code = F.lit(None)
    for i, value in enumerate(outcomes):
        code = F.when(F.col("outcome") == value, F.lit(i)) if i == 0 else code.when(F.col("outcome") == value, F.lit(i))
    # Copies share their outcome; coding it as a number keeps the per-arrival
    # aggregate a hash aggregate (no sort), combined map-side.
    parts = tagged.sparkSession.sparkContext.defaultParallelism + tagged.count() // ARRIVALS_PER_TASK
    per_arrival = (
        tagged_classify(tagged)
        .select("source", "seq", code.alias("code"))
        .repartition(parts, "source", "seq")
        .groupBy("source", "seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("code").alias("code"))
    )

    def count_of(value: str):
        return F.sum(F.when(F.col("code") == outcomes.index(value), 1).otherwise(0)).cast("bigint")

    return per_arrival.groupBy("source").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_arrivals"),
        count_of(L.OUTCOME_NULL).alias("n_null"),
        count_of(L.OUTCOME_EMPTY).alias("n_empty"),
        count_of(L.OUTCOME_MALFORMED).alias("n_malformed"),
        count_of(L.OUTCOME_VALID).alias("n_valid"),
    )
