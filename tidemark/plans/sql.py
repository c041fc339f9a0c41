"""DuckDB text shared by the SQL statements that state the jobs' results.

``valid_records_sql`` states, in SQL, which lines of a feed are valid records
and what their fields are; ``reject_reason_sql`` states why the others fail.
Both follow the line rules of ``tidemark.functions.lines``.
"""

from __future__ import annotations

from tidemark.functions.lines import FEED_FORMATS, STRING

DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}

# DuckDB epoch-millisecond to TIMESTAMP, null outside years 1 to 9999.
def duck_timestamp(ms: str) -> str:
    return f"CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({ms}) END"


def valid_records_sql(feed: str, extra: str = "") -> str:
    """``seq``, ``extra`` columns and typed fields of the valid lines, one row per arrival."""
    fmt = FEED_FORMATS[feed]
    checks = [f"len(t) >= {len(fmt.fields)}"]
    cols = []
    for i, (name, kind) in enumerate(fmt.fields, start=1):
        if kind == STRING:
            cols.append(f"t[{i}] AS {name}")
        else:
            duck = DUCK_TYPES[kind]
            checks.append(f"regexp_full_match(t[{i}], '[+-]?[0-9]+') AND TRY_CAST(t[{i}] AS {duck}) IS NOT NULL")
            cols.append(f"TRY_CAST(t[{i}] AS {duck}) AS {name}")
    extra_sel = f", {extra}" if extra else ""
    return (
        f"SELECT seq{extra_sel}, {', '.join(cols)} FROM ("
        f"SELECT DISTINCT seq{extra_sel}, string_split(line, ' ') AS t FROM {feed} "
        f"WHERE line IS NOT NULL AND line <> '') WHERE {' AND '.join(checks)}"
    )


def reject_reason_sql(feed: str) -> str:
    """``source``, ``seq``, ``line``, ``reason`` of the null and malformed arrivals."""
    fmt = FEED_FORMATS[feed]
    branches = []
    for i, (_, kind) in enumerate(fmt.fields, start=1):
        branches.append(f"WHEN n < {i} THEN 'missing_field'")
        if kind != STRING:
            duck = DUCK_TYPES[kind]
            branches.append(f"WHEN NOT regexp_full_match(t[{i}], '[+-]?[0-9]+') THEN 'not_integer'")
            branches.append(f"WHEN TRY_CAST(t[{i}] AS {duck}) IS NULL THEN 'out_of_range'")
    case = "CASE WHEN line IS NULL THEN 'null' " + " ".join(branches) + " END"
    return (
        f"SELECT '{feed}' AS source, seq, line, reason FROM ("
        f"SELECT seq, line, {case} AS reason FROM ("
        f"SELECT DISTINCT seq, line, string_split(line, ' ') AS t, "
        f"CASE WHEN rtrim(line, ' ') = '' THEN 0 ELSE len(string_split(rtrim(line, ' '), ' ')) END AS n "
        f"FROM {feed} WHERE line IS NULL OR line <> '')) WHERE reason IS NOT NULL"
    )


def pmod_sql(x: str, m: int) -> str:
    """Non-negative remainder, so windows round toward minus infinity."""
    return f"((({x}) % {m}) + {m}) % {m}"


def trunc_div_sql(total: str, count: str) -> str:
    """Integer division truncated toward zero, stated on non-negative operands."""
    return f"(CASE WHEN {total} >= 0 THEN {total} // {count} ELSE -((-{total}) // {count}) END)"
