"""Jobs over raw line feeds: ingestion, typing, quarantine and line quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lines as L
from tidemark.functions.time import to_timestamp
from tidemark.operators import parse
from tidemark.plans.sql import duck_timestamp, reject_reason_sql, valid_records_sql
from tidemark.session import run_dir
from tidemark.sources.feeds import FEED_NAMES, arrivals, feed_path, read_feed, tagged_feeds
from tidemark.sources.sinks import write_table
from tidemark.streaming.runs import feed_stream


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight feeds, each arrival once, written as one table partitioned by source.

    Lines are kept exactly as stored, null, empty and malformed ones included.
    """
    lines = arrivals_per_source(tagged_feeds(spark, data_dir))
    out = run_dir(spark, "ingest_lines")
    return write_table(lines, out, partition_by=["source"]).select("source", "seq", "arrival_ts", "line")


def arrivals_per_source(tagged: DataFrame) -> DataFrame:
    """Each (source, seq) once; copies are identical rows, so ``distinct`` is exact."""
    return tagged.distinct()


INGEST_LINES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS source, seq, arrival_ts, line FROM {name}" for name in FEED_NAMES
)


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals of all feeds whose line is not null and not empty; blanks pass."""
    lines = parse.non_empty(tagged_feeds(spark, data_dir))
    return arrivals_per_source(lines).select("source", "seq", "line")


FILTER_NON_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS source, seq, line FROM {name} WHERE line IS NOT NULL AND length(line) > 0"
    for name in FEED_NAMES
)


def typed_feed(
    spark: SparkSession, data_dir: str, feed: str, extra: tuple[str, ...] = (), job: str | None = None
) -> DataFrame:
    """Type one feed, write its valid records and its quarantine in one pass,
    and return the valid records.

    Every arrival is classified once and written to one table partitioned by
    ``outcome``: the ``valid`` partition holds typed records, ``malformed`` and
    ``null`` hold the quarantined lines with ``seq`` and ``line``.
    """
    fmt = L.FEED_FORMATS[feed]
    classified = parse.classify(read_feed(spark, feed_path(data_dir, feed)), fmt)
    # Valid rows keep only their fields, quarantined rows only their line and
    # reason, so that nothing is shuffled and stored twice.
    valid = F.col("outcome") == L.OUTCOME_VALID
    classified = classified.where(F.col("outcome") != L.OUTCOME_EMPTY).select(
        "seq",
        "arrival_ts",
        F.when(~valid, F.col("line")).alias("line"),
        "outcome",
        "reason",
        *[F.when(valid, F.col(name)).alias(name) for name in fmt.field_names],
    )
    out = run_dir(spark, job or f"typed_{feed}")
    written = write_table(arrivals(classified), out, partition_by=["outcome"])
    return written.where(F.col("outcome") == L.OUTCOME_VALID).select("seq", *extra, *fmt.field_names)


def quarantine(spark: SparkSession, typed_table: str) -> DataFrame:
    """The quarantined lines of a table written by ``typed_feed``."""
    written = spark.read.parquet(typed_table)
    return written.where(F.col("outcome") != L.OUTCOME_VALID).select("seq", "line", "reason")


def parse_labelled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled amount lines ``key label amount`` as typed records."""
    return typed_feed(spark, data_dir, "amount_lines", job="parse_labelled_amounts")


PARSE_LABELLED_AMOUNTS_SQL = valid_records_sql("amount_lines")


def parse_keyed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed amount lines ``key amount`` as typed records with their arrival time."""
    return typed_feed(spark, data_dir, "tally_lines", extra=("arrival_ts",), job="parse_keyed_amounts")


PARSE_KEYED_AMOUNTS_SQL = valid_records_sql("tally_lines", "arrival_ts")


def parse_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed event lines ``id name ts_ms`` as typed records with an event timestamp."""
    events = typed_feed(spark, data_dir, "timed_event_lines", job="parse_timed_events")
    return events.withColumn("event_time", to_timestamp(F.col("ts_ms")))


PARSE_TIMED_EVENTS_SQL = (
    f"SELECT seq, id, name, ts_ms, {duck_timestamp('ts_ms')} AS event_time "
    f"FROM ({valid_records_sql('timed_event_lines')})"
)


def parse_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person lines ``name pid age`` as typed records; re-sent persons are all kept."""
    return typed_feed(spark, data_dir, "person_lines", job="parse_persons")


PARSE_PERSONS_SQL = valid_records_sql("person_lines")


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary lines ``sid salary`` as typed records."""
    return typed_feed(spark, data_dir, "salary_lines", job="parse_salaries")


PARSE_SALARIES_SQL = valid_records_sql("salary_lines")


#: Tables of timed records: the feed of each and its event-time column.
EVENT_TABLES = {
    "orders": ("order_lines", "rowtime"),
    "persons": ("timed_person_lines", "time"),
    "salaries": ("timed_salary_lines", "stime"),
}


def event_time_table(records: DataFrame, table: str, name: str | None = None) -> DataFrame:
    """Register a feed's records, as a temporary view called ``name`` or else ``table``, with
    ``ts_ms`` as a timestamp in the table's event-time column.

    The column is declared ascending: the watermark is the largest time seen.  Spark closes
    a window at ``end <= watermark``, so the equivalent delay is zero.  On stored tables the
    declaration has no effect; on streams it decides when windows close.
    """
    column = EVENT_TABLES[table][1]
    declared = records.withColumn(column, to_timestamp(F.col("ts_ms"))).withWatermark(column, "0 seconds")
    declared.createOrReplaceTempView(name or table)
    return records.sparkSession.table(name or table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of ``EVENT_TABLES`` as a stream, registered as ``<table>_stream``, for streaming SQL.

    Each arrival comes once; Spark remembers every one for that, so use the RocksDB state store.
    """
    feed = EVENT_TABLES[table][0]
    records = parse.records(feed_stream(spark, feed_path(data_dir, feed)), L.FEED_FORMATS[feed])
    return event_time_table(records, table, f"{table}_stream")


def source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines ``a b c ts_ms`` as the table ``orders`` with event time ``rowtime``."""
    typed = typed_feed(spark, data_dir, "order_lines", job="source_orders")
    return event_time_table(typed, "orders").drop("ts_ms")


SOURCE_ORDERS_SQL = (
    f"SELECT seq, a, b, c, {duck_timestamp('ts_ms')} AS rowtime FROM ({valid_records_sql('order_lines')})"
)


def source_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed person lines ``pid salary ts_ms`` as the table ``persons`` with event time ``time``."""
    typed = typed_feed(spark, data_dir, "timed_person_lines", job="source_persons")
    return event_time_table(typed, "persons").drop("ts_ms")


SOURCE_PERSONS_SQL = (
    f"SELECT seq, pid, salary, {duck_timestamp('ts_ms')} AS time FROM ({valid_records_sql('timed_person_lines')})"
)


def source_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed salary lines ``sid salary ts_ms`` as the table ``salaries`` with event time ``stime``."""
    typed = typed_feed(spark, data_dir, "timed_salary_lines", job="source_salaries")
    return event_time_table(typed, "salaries").drop("ts_ms")


SOURCE_SALARIES_SQL = (
    f"SELECT seq, sid, salary, {duck_timestamp('ts_ms')} AS stime FROM ({valid_records_sql('timed_salary_lines')})"
)


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null or malformed arrival of the eight feeds with its reason, written
    to a quarantine table; a bad line never fails the run."""
    rejected = parse.line_rejects(tagged_feeds(spark, data_dir))
    out = run_dir(spark, "line_rejects")
    return write_table(rejected, out, partition_by=["source"]).select("source", "seq", "line", "reason")


LINE_REJECTS_SQL = " UNION ALL ".join(reject_reason_sql(name) for name in FEED_NAMES)


def line_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: stored rows, arrivals, and null, empty, malformed and valid arrivals.
    Every feed gets a row, with zeros if it is empty."""
    summary = parse.line_quality_summary(tagged_feeds(spark, data_dir))
    # One row per feed name: eight rows, joined to eight rows.
    names = spark.createDataFrame([(name,) for name in FEED_NAMES], "source string")
    counts = [c for c in summary.columns if c != "source"]
    joined = names.join(F.broadcast(summary), "source", "left")
    return joined.select("source", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts])


LINE_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source,
       (SELECT count(*) FROM {name}) AS n_rows,
       (SELECT count(DISTINCT seq) FROM {name}) AS n_arrivals,
       (SELECT count(DISTINCT seq) FROM {name} WHERE line IS NULL) AS n_null,
       (SELECT count(DISTINCT seq) FROM {name} WHERE line = '') AS n_empty,
       (SELECT count(*) FROM ({reject_reason_sql(name)}) WHERE reason <> 'null') AS n_malformed,
       (SELECT count(*) FROM ({valid_records_sql(name)})) AS n_valid"""
    for name in FEED_NAMES
)
