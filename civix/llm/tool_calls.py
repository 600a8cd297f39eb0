"""Chat logs with tool calls: link calls to results, order them, validate arguments, and write canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that ``link_tool_calls`` reads.
MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"

_EVENTS = "conv_id long, turn long, step long, kind string, call_id string, name string, status string, json string"
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical_json(value: Any) -> str:
    """JSON without white space, keys in UTF-16 order, whole numbers without a fraction.

    Raises ValueError on NaN and on half a surrogate pair, which has no UTF-8 form.
    """
    def plain(v: Any) -> Any:
        if isinstance(v, dict):
            return {k: plain(v[k]) for k in sorted(v, key=lambda k: k.encode("utf-16-be", "surrogatepass"))}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() and abs(v) < 1e21 else v

    text = json.dumps(plain(value), ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    text.encode()
    return text


def _has_type(value: Any, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, _TYPES[kind])


def fits_schema(value: Any, schema: dict) -> bool:
    """Whether ``value`` fits a JSON schema of type (one or a list), enum, properties, required, additionalProperties and items.

    A reference to another call's result, ``{"$result": id}``, fits everywhere.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return True
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_has_type(value, kind) for kind in kinds):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(k in value for k in schema.get("required", ()))
                and (schema.get("additionalProperties", True) or all(k in known for k in value))
                and all(fits_schema(v, known[k]) for k, v in value.items() if k in known))
    return not isinstance(value, list) or all(fits_schema(v, schema.get("items", {})) for v in value)


def _references(value: Any) -> Iterator[str]:
    if isinstance(value, dict):
        if isinstance(value.get("$result"), str):
            yield value["$result"]
        value = list(value.values())
    if isinstance(value, list):
        for v in value:
            yield from _references(v)


def dependency_order(needs: list[set[int]]) -> tuple[list[int], set[int]]:
    """Order items so that each follows those it needs, and name the items on cycles.

    Items whose cycles meet stay together, in their given order, behind everything else that they need.
    """
    group = list(range(len(needs)))
    while True:
        graph: dict[int, set[int]] = {g: set() for g in group}
        for i, others in enumerate(needs):
            graph[group[i]] |= {group[o] for o in others} - {group[i]}
        try:
            order = list(TopologicalSorter({g: sorted(others) for g, others in graph.items()}).static_order())
            break
        except CycleError as error:
            joined = set(error.args[1])
            group = [min(joined) if g in joined else g for g in group]
    members: dict[int, list[int]] = {g: [] for g in order}
    for i, g in enumerate(group):
        members[g].append(i)
    return [i for g in order for i in members[g]], {i for i, g in enumerate(group) if len(members[g]) > 1 or i in needs[i]}


def ordered_calls(calls: list, schemas: dict[str, dict]) -> list[tuple[str | None, str | None, str, str]]:
    """One message's calls as (id, name, status, canonical JSON), each after the calls whose results it refers to.

    Status is ``ok``, ``unknown_tool``, ``bad_json``, ``bad_arguments`` or ``cycle``. Calls on cycles stay together in
    their given order. Arguments that are no JSON, or hold half a surrogate pair, are written as the string they are.
    """
    rows, references = [], []
    for call in calls:
        status = "ok"
        try:
            arguments = json.loads(call["arguments"] or "{}")
            canonical_json(arguments)
        except (ValueError, RecursionError):
            arguments, status = call["arguments"], "bad_json"
        if status == "ok" and call["name"] not in schemas:
            status = "unknown_tool"
        elif status == "ok" and not fits_schema(arguments, schemas[call["name"]]):
            status = "bad_arguments"
        rows.append([call["id"], call["name"], status, canonical_json({"arguments": arguments, "id": call["id"], "name": call["name"]})])
        references.append(set(_references(arguments)))
    at = {row[0]: i for i, row in reversed(list(enumerate(rows)))}
    order, on_cycles = dependency_order([{at[r] for r in found if r in at} for found in references])
    for i in on_cycles:
        rows[i][2] = "cycle"
    return [tuple(rows[i]) for i in order]


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message, tool call and tool result: conv_id, turn, step, kind, call_id, name, status, json.

    Sorted by turn and step, a conversation has every call after the calls it depends on and every result right
    behind its call, wherever the log had it. Calls and results are joined by conversation and call id. When an id is
    used twice in a conversation, results belong to its first call. A result without a call keeps its own turn with
    status ``orphan``; a call without a result has no result row. ``schemas`` gives each known tool's arguments schema.
    Null roles, texts and ids stay null in the JSON. Columns beyond ``MESSAGES`` are ignored.
    """
    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            events = []
            for conv_id, turn, role, text, calls in frame.itertuples(index=False):
                events.append((conv_id, turn, 0, "message", None, None, "ok", canonical_json({"content": text, "role": role})))
                found = ordered_calls(list(calls) if calls is not None else [], schemas)
                events += [(conv_id, turn, 2 * i + 1, "call", *call) for i, call in enumerate(found)]
            yield pd.DataFrame(events, columns=[c.split()[0] for c in _EVENTS.split(", ")]).astype({"conv_id": "Int64", "turn": "Int64"})

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["json"] = [canonical_json({"content": t, "name": n, "role": "tool", "tool_call_id": i})
                             for t, n, i in zip(frame["json"], frame["name"], frame["call_id"], strict=True)]
            yield frame

    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    keys = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn")]
    said = messages.where(~is_result).select(*keys, "role", "text", "tool_calls").mapInPandas(expand, _EVENTS)
    first = (said.where("kind = 'call' and call_id is not null").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "step", "name")).alias("call")))
    results = (messages.where(is_result).select(*keys, F.col("tool_call_id").alias("call_id"), "text").join(first, ["conv_id", "call_id"], "left")
               .select("conv_id", F.coalesce("call.turn", "turn").alias("turn"), F.coalesce(F.col("call.step") + 1, F.lit(1)).cast("long").alias("step"),
                       F.lit("result").alias("kind"), "call_id", "call.name", F.when(F.col("call").isNull(), "orphan").otherwise("ok").alias("status"),
                       F.col("text").alias("json")))
    return said.unionByName(results.mapInPandas(answer, _EVENTS))
