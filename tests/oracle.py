"""Compare a Spark result with DuckDB SQL over the same feeds, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = []
    for name, kind in zip(rel.columns, rel.types):
        if str(kind).startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{name}") AS "{name}"')
        else:
            exprs.append(f'"{name}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return list(rel.columns), [tuple(_norm(v) for v in row) for row in rows]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)
