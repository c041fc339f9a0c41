"""Line formats and the column expressions that split and type a text line.

Every feed carries one record per line, fields separated by single spaces.
A line is split at every single space; tokens after the last field are
ignored and two adjacent spaces give an empty token.  Text fields take their
token verbatim; integer fields must be ASCII digits with an optional sign and
fit the field's width.  A null line or ``""`` is no record; any other line
that fails is malformed, and the first failing field (in line order) names the
reason: ``missing_field``, ``not_integer`` or ``out_of_range``.

For reasons, trailing empty tokens do not count as present, the way Java's
``String.split`` drops them: ``"5  "`` lacks its second field rather than
holding an empty one.  Because the last field of every format is an integer,
this never changes whether a line is valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict decimal integer: optional sign, ASCII digits only, whole token.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

STRING = "string"
INT = "int"
BIGINT = "bigint"


@dataclass(frozen=True)
class LineFormat:
    """Names and types of a line's fields, in line order."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]


# The eight record formats read by the jobs.
LABELLED_AMOUNT = LineFormat("labelled_amount", (("key", STRING), ("label", STRING), ("amount", INT)))
KEYED_AMOUNT = LineFormat("keyed_amount", (("key", STRING), ("amount", INT)))
TIMED_EVENT = LineFormat("timed_event", (("id", INT), ("name", STRING), ("ts_ms", BIGINT)))
ORDER = LineFormat("order", (("a", INT), ("b", INT), ("c", INT), ("ts_ms", BIGINT)))
PERSON = LineFormat("person", (("name", STRING), ("pid", INT), ("age", INT)))
SALARY = LineFormat("salary", (("sid", INT), ("salary", INT)))
TIMED_PERSON = LineFormat("timed_person", (("pid", INT), ("salary", INT), ("ts_ms", BIGINT)))
TIMED_SALARY = LineFormat("timed_salary", (("sid", INT), ("salary", INT), ("ts_ms", BIGINT)))

# Which format each line feed carries.
FEED_FORMATS: dict[str, LineFormat] = {
    "amount_lines": LABELLED_AMOUNT,
    "tally_lines": KEYED_AMOUNT,
    "timed_event_lines": TIMED_EVENT,
    "order_lines": ORDER,
    "person_lines": PERSON,
    "salary_lines": SALARY,
    "timed_person_lines": TIMED_PERSON,
    "timed_salary_lines": TIMED_SALARY,
}

OUTCOME_NULL = "null"
OUTCOME_EMPTY = "empty"
OUTCOME_MALFORMED = "malformed"
OUTCOME_VALID = "valid"


def tokens(line: Column) -> Column:
    """All tokens of a line split at single spaces, trailing empties kept."""
    return F.split(line, " ", -1)


def present_token_count(line: Column) -> Column:
    """Number of tokens once trailing empty tokens are dropped."""
    trimmed = F.rtrim(line)
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(tokens(trimmed)))


def token(line: Column, index: int) -> Column:
    """Token ``index`` (from 0) of the line, null when there is none."""
    return F.get(tokens(line), index)


def failure_reason(line: Column, fmt: LineFormat, parts: Column | None = None, present: Column | None = None) -> Column:
    """Why a non-empty line is not a valid record of ``fmt``; null if valid.

    Fields are checked in line order and the first failing one decides.  Columns that hold the line's
    tokens and their number already can be given as ``parts`` and ``present``.
    """
    present = present_token_count(line) if present is None else present
    reason = None
    for index, (_, kind) in enumerate(fmt.fields):
        tok = token(line, index) if parts is None else F.get(parts, index)
        checks = [(present <= index, "missing_field")]
        if kind != STRING:
            checks.append((~tok.rlike(INTEGER_PATTERN), "not_integer"))
            checks.append((tok.try_cast(kind).isNull(), "out_of_range"))
        for cond, label in checks:
            reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return reason


def outcome(line: Column, reason: Column) -> Column:
    """Classify a line as null, empty, malformed or valid."""
    return (
        F.when(line.isNull(), F.lit(OUTCOME_NULL))
        .when(line == "", F.lit(OUTCOME_EMPTY))
        .when(reason.isNotNull(), F.lit(OUTCOME_MALFORMED))
        .otherwise(F.lit(OUTCOME_VALID))
    )


def typed_fields(line: Column, fmt: LineFormat, parts: Column | None = None) -> list[Column]:
    """The format's fields as typed columns (meaningful for valid lines); ``parts`` as in ``failure_reason``."""
    cols = []
    for index, (name, kind) in enumerate(fmt.fields):
        tok = token(line, index) if parts is None else F.get(parts, index)
        cols.append((tok if kind == STRING else tok.try_cast(kind)).alias(name))
    return cols
