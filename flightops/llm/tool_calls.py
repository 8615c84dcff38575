"""Tool calls of conversations: linked to their results, checked, ordered, as canonical JSON."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.stage import stored

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
#: Limits of a JSON schema: their name, what they measure, and whether a value holds them.
LIMITS = [
    ("minimum", (int, float), lambda x, limit: x >= limit), ("maximum", (int, float), lambda x, limit: x <= limit),
    ("exclusiveMinimum", (int, float), lambda x, limit: x > limit),
    ("exclusiveMaximum", (int, float), lambda x, limit: x < limit),
    ("minLength", str, lambda x, limit: len(x) >= limit), ("maxLength", str, lambda x, limit: len(x) <= limit),
    ("minItems", list, lambda x, limit: len(x) >= limit), ("maxItems", list, lambda x, limit: len(x) <= limit),
]


def call_depths(calls: DataFrame) -> DataFrame:
    """Topological level of each call: 0 without a parent, else one more than the parent's.

    Every round doubles how far each call looks up its chain, so long chains
    take few rounds and no conversation is gathered in one task.  Calls on a
    cycle get null.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"))
    chains = calls.join(known, ["conv_id", "parent_id"], "left_semi").select(
        *KEY, F.col("parent_id").alias("above"), F.lit(1).cast("long").alias("depth"))
    tops = calls.join(chains, KEY, "left_anti").select(
        *KEY, F.lit(None).cast("string").alias("above"), F.lit(0).cast("long").alias("depth"))
    table = stored(chains.union(tops), "depths")
    rounds = math.ceil(math.log2(table.count() + 2))
    for _ in range(rounds):
        if table.where("above is not null").isEmpty():
            break
        upper = table.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"),
                             F.col("depth").alias("more"))
        table = stored(table.join(upper, ["conv_id", "above"], "left").select(
            *KEY, F.col("next").alias("above"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "depths")
    return table.select(*KEY, F.when(F.col("above").isNull(), F.col("depth")).alias("depth"))


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def faults(value: object, schema: dict, name: str) -> list[str]:
    """What is wrong with a value, and all values in it, under a JSON schema.

    Looks at type (one or several), enum, limits, items, required and
    properties.  Names that `properties` does not list are faults unless
    additionalProperties allows them.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{name} is no {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and not any(
            value == known and isinstance(value, bool) == isinstance(known, bool) for known in schema["enum"]):
        found.append(f"{name} is none of the allowed values")
    found += [f"{name} breaks {limit} {schema[limit]}" for limit, kind, holds in LIMITS
              if limit in schema and isinstance(value, kind) and not isinstance(value, bool)
              and not holds(value, schema[limit])]
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += faults(item, schema["items"], f"{name}[{i}]")
    if isinstance(value, dict):
        inside = f"{name}." if name else ""
        properties = schema.get("properties", {})
        others = schema.get("additionalProperties", "properties" not in schema)
        found += [f"{inside}{part} is missing" for part in schema.get("required", []) if part not in value]
        for part, item in sorted(value.items()):
            if part in properties:
                found += faults(item, properties[part], inside + part)
            elif others is False:
                found.append(f"{inside}{part} is unknown")
            elif isinstance(others, dict):
                found += faults(item, others, inside + part)
    return found


def problems_of(arguments: object, schema: dict | None) -> list[str]:
    """What is wrong with a call's arguments under its tool's JSON schema."""
    if schema is None:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are no object"]
    return faults(arguments, {"properties": {}} | schema, "")


def canonical(value: object) -> str:
    """JSON with sorted names, no blanks, and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call with its result, in canonical JSON.

    `calls` has conv_id, call_id, turn, name, arguments (JSON text) and
    parent_id (the call whose result it uses, or null); `results` has conv_id,
    call_id and content.  Returns conv_id, call_id, turn, depth, answered,
    problems (empty if the call is valid) and json.  Sorting a conversation by
    (depth, turn, call_id) puts every call after the one it needs.  Of several
    calls or results with one id the least counts, and the call says so in its
    problems; rows without conv_id or call_id are left out; results without a
    call are dropped.
    """
    named = " and ".join(f"{c} is not null" for c in KEY)
    content = F.struct("turn", "name", "arguments", "parent_id")
    single = stored(calls.where(named).groupBy(*KEY).agg(
        F.min(content).alias("call"), (F.min(content) != F.max(content)).alias("ambiguous")).select(
        *KEY, "call.*", "ambiguous"), "calls")
    answers = results.where(named).groupBy(*KEY).agg(
        F.min("content").alias("result"), F.lit(True).alias("answered"),
        F.coalesce(F.min("content") != F.max("content"), F.lit(False)).alias("several"))
    linked = single.join(call_depths(single), KEY).join(answers, KEY, "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("answered", "several", "ambiguous")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            problems, lines = [], []
            for row in batch.itertuples(index=False):
                name = None if pd.isna(row.name) else row.name
                try:
                    arguments = json.loads(row.arguments)
                except (TypeError, ValueError, RecursionError):
                    arguments = None
                found = problems_of(arguments, schemas.get(name))
                found += [text for text, holds in (("call id is not unique", row.ambiguous),
                                                   ("several results", row.several), ("no result", not row.answered),
                                                   ("calls need each other", pd.isna(row.depth))) if holds]
                problems.append(found)
                lines.append(canonical({"id": row.call_id, "name": name, "arguments": arguments,
                                        "result": None if pd.isna(row.result) else row.result}))
            yield batch[[*KEY, "turn", "depth", "answered"]].assign(problems=problems, json=lines)

    return linked.mapInPandas(write, "conv_id long, call_id string, turn long, depth long, answered boolean,"
                                     " problems array<string>, json string")
