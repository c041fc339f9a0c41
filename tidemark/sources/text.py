"""Records as text files: one line each, its number and fields separated by single spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import STRING, LineFormat, tokens


def _escaped(text: Column) -> Column:
    """A field may hold any character but a space, line breaks included."""
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _checksum(fmt: LineFormat) -> list[Column]:
    """Number of records, and a sum over them that any changed field changes."""
    digest = F.xxhash64("seq", *fmt.field_names).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(digest), F.lit(0)).cast("string").alias("digest")]


def write_text(records: DataFrame, fmt: LineFormat, path: str) -> dict:
    """Write ``seq`` and the fields of ``fmt``, none of them null, to text files in the new folder
    ``path``.  Returns the checksum of what was written."""
    seen = Observation()
    fields = [_escaped(F.col(name)) if kind == STRING else F.col(name).cast("string") for name, kind in fmt.fields]
    records = records.select("seq", *fmt.field_names).observe(seen, *_checksum(fmt))
    records.select(F.concat_ws(" ", F.col("seq").cast("string"), *fields)).write.option("lineSep", "\n").text(path)
    return seen.get


def read_text(spark: SparkSession, fmt: LineFormat, path: str) -> DataFrame:
    """The records that ``write_text`` wrote, with the types that ``fmt`` declares."""
    parts = tokens(F.col("value"))
    fields = [
        (_plain(parts[k]) if kind == STRING else parts[k].cast(kind)).alias(name) for k, (name, kind) in enumerate(fmt.fields, 1)
    ]
    return spark.read.option("lineSep", "\n").text(path).select(parts[0].cast("bigint").alias("seq"), *fields)


def checked_text(records: DataFrame, fmt: LineFormat, path: str) -> DataFrame:
    """Write records as text and return them as read back; raises an error if they differ."""
    wrote = write_text(records, fmt, path)
    back = read_text(records.sparkSession, fmt, path)
    read = back.agg(*_checksum(fmt)).first().asDict()
    if read != wrote:
        raise RuntimeError(f"{path} holds other records than were written: {read}, not {wrote}")
    return back
