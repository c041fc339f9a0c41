"""Text rendering of person-salary records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_person_salary(id_: Column, name: Column, age: Column, salary: Column) -> Column:
    """``id_name_age_salary``; defaults fill nulls (empty name, zero numbers) first,
    since ``concat_ws`` would otherwise skip them and shift the fields."""
    return F.concat_ws(
        "_",
        F.coalesce(id_.cast("string"), F.lit("0")),
        F.coalesce(name, F.lit("")),
        F.coalesce(age.cast("string"), F.lit("0")),
        F.coalesce(salary.cast("string"), F.lit("0")),
    )
