"""Records and results exported as text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import BIGINT, FEED_FORMATS, STRING, LineFormat
from tidemark.plans import keyed
from tidemark.plans.sql import valid_records_sql
from tidemark.plans.windows import feed_records
from tidemark.session import run_dir
from tidemark.sources.text import checked_text

RUNNING_TOTAL = LineFormat("running_total", (("key", STRING), ("label", STRING), ("total", BIGINT)))


def text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of all feeds and the running totals, exported as text and read back
    equal: per record its source, seq and fields joined by single spaces."""
    out = run_dir(spark, "text_exports")
    tables = {name: (feed_records(spark, data_dir, name), fmt) for name, fmt in FEED_FORMATS.items()}
    tables["running_sum"] = (keyed.running_sum(spark, data_dir), RUNNING_TOTAL)
    back = [
        checked_text(records, fmt, f"{out}/{name}").select(
            F.lit(name).alias("source"), "seq", F.concat_ws(" ", *[F.col(c).cast("string") for c in fmt.field_names]).alias("line")
        )
        for name, (records, fmt) in tables.items()
    ]
    return reduce(DataFrame.union, back)


def _lines_sql(source: str, fields: list[str], records: str) -> str:
    return f"SELECT '{source}' AS source, seq, concat_ws(' ', {', '.join(fields)}) AS line FROM ({records})"


TEXT_EXPORTS_SQL = " UNION ALL ".join(
    [_lines_sql(name, fmt.field_names, valid_records_sql(name)) for name, fmt in FEED_FORMATS.items()]
    + [_lines_sql("running_sum", RUNNING_TOTAL.field_names, keyed.RUNNING_SUM_SQL)]
)
