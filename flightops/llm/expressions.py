"""Small building blocks for column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` evaluated once however often `body` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of `pattern`: array of (start, end, match) in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    nothing = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def placed(all_found: Column) -> Column:
        # The text between matches gives the distance from one match to the next.
        gaps = F.split(text, pattern, -1)
        steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), all_found.alias("match"))

        def add(state: Column, step: Column) -> Column:
            start = state["at"] + step["gap"]
            end = start + F.length(step["match"])
            span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        real = F.slice(steps, 1, F.size(all_found))
        return F.aggregate(real, nothing, add, lambda state: state["spans"])

    return bind(F.coalesce(found, F.array().cast("array<string>")),
                lambda all_found: F.when(F.size(all_found) > 0, placed(all_found)).otherwise(none))
