"""Linking tool calls to their results, in an order that respects references.

A call names a tool and passes arguments as JSON; a result answers the call
with the same identifier in the same conversation.  An argument can be the
result of another call, written {"$ref": "<call id>"}.  Calls are put in an
order in which each stands after those it refers to.  That is the order of
turns unless a call refers to a later turn; only such calls are moved, so the
number of rounds follows the longest chain of forward references, not the
length of a conversation.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None),
}


def well_formed(text: str) -> str:
    """The text with each half of a character that JSON escapes can leave behind replaced, as no file can hold it."""
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def canonical(value) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a fraction."""

    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 1 << 53 else x

    return well_formed(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def parse(text: str | None):
    """The JSON value of a text; ValueError for anything that strict JSON doesn't allow."""

    def refuse(constant):
        raise ValueError(constant)

    return json.loads(text or "", parse_constant=refuse)


def references(value) -> list[str]:
    """Identifiers of the calls whose results the arguments take."""
    if isinstance(value, dict):
        if value.keys() == {"$ref"} and isinstance(value["$ref"], str):
            return [value["$ref"]]
        value = list(value.values())
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema's types, enums, bounds, required and additional properties, items and patterns.

    A reference fits any schema, as its value isn't known yet.
    """
    if isinstance(value, dict) and value.keys() == {"$ref"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    is_a = lambda k: isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) or k == "integer" and isinstance(value, float) and value.is_integer()
    if kinds and not any(map(is_a, kinds)):
        return [f"{at}: not {' or '.join(kinds)}"]
    out = [] if "enum" not in schema or value in schema["enum"] else [f"{at}: not one of the allowed values"]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        out += [f"{at}: below {schema['minimum']}"] if value < schema.get("minimum", value) else []
        out += [f"{at}: above {schema['maximum']}"] if value > schema.get("maximum", value) else []
    if isinstance(value, str):
        out += [f"{at}: too short"] if len(value) < schema.get("minLength", 0) else []
        out += [f"{at}: too long"] if len(value) > schema.get("maxLength", len(value)) else []
        out += [f"{at}: doesn't match its pattern"] if "pattern" in schema and not re.search(schema["pattern"], value) else []
    if isinstance(value, list) and "items" in schema:
        out += [e for i, v in enumerate(value) for e in errors(v, schema["items"], f"{at}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties", True) is False:
            out += [f"{at}.{k}: unknown" for k in sorted(value.keys() - known.keys())]
        out += [e for k in sorted(value.keys() & known.keys()) for e in errors(value[k], known[k], f"{at}.{k}")]
    return out


def checked_calls(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Each call with canonical arguments (null if they aren't JSON), what is wrong with them, and its references."""

    def run(batches):
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("tool").to_pylist(), batch.column("arguments").to_pylist()):
                try:
                    value = parse(text)
                    wrong = errors(value, schemas[name]) if name in schemas else ["unknown tool"]
                    rows.append((canonical(value), [well_formed(w) for w in wrong], sorted({well_formed(r) for r in references(value)})))
                except (ValueError, RecursionError):
                    rows.append((None, ["arguments aren't JSON"], []))
            text, wrong, refs = zip(*rows) if rows else ([], [], [])
            strings = pa.list_(pa.string())
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "arguments": pa.array(text, pa.string()), "errors": pa.array(wrong, strings), "refers_to": pa.array(refs, strings)
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return calls.mapInArrow(
        run, "conv_id bigint, call_id string, turn bigint, tool string, arguments string, errors array<string>, refers_to array<string>"
    )


def ordered(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, at, step): sorting by at, step and call_id puts each call after those it refers to.

    `at` is the latest turn that the call depends on and `step` its depth
    there; both are null for calls in a circle of references and behind one.
    """
    node = ["conv_id", "call_id"]
    names = calls.select(*node, "turn")
    edges = calls.select(*node, F.explode("refers_to").alias("needs"))
    edges = edges.join(names.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"])
    edges = stored(edges, "references")
    place = stored(names.select(*node, F.struct(F.col("turn").alias("at"), F.lit(0).alias("step")).alias("place"), F.lit(0).alias("moved")), "places")
    rounds = 0
    while True:
        rounds += 1
        needed = place.select("conv_id", F.col("call_id").alias("needs"), "place")
        after = edges.join(needed, ["conv_id", "needs"]).groupBy(*node).agg(
            F.max("place").alias("after"), F.max(F.col("place").isNull()).alias("blocked")
        )
        step = F.struct(F.col("after.at").alias("at"), (F.col("after.step") + 1).alias("step"))
        after = after.select(*node, F.when(F.col("after").isNotNull(), step).alias("after"), "blocked")
        late = F.col("place").isNotNull() & (F.coalesce("blocked", F.lit(False)) | F.coalesce(F.col("after") > F.col("place"), F.lit(False)))
        place = place.join(after, node, "left").select(
            *node,
            F.when(late, F.when(~F.col("blocked"), F.col("after"))).otherwise(F.col("place")).alias("place"),
            F.when(late, F.lit(rounds)).otherwise(F.col("moved")).alias("moved"),
        )
        place = stored(place, "places")
        # A call that still moves after as many rounds as its conversation has moved calls is in a circle, or behind one.
        moved = place.where("moved > 0").groupBy("conv_id").agg(F.count("*").alias("n"), F.max("moved").alias("last"))
        still = moved.where(F.col("last") == rounds)
        if still.isEmpty():
            return place.select(*node, "place.at", "place.step")
        endless = still.where(F.col("n") < rounds).select("conv_id", "last")
        stuck = (F.col("last") == F.col("moved")) & F.col("last").isNotNull()
        place = place.join(endless, "conv_id", "left").withColumn("place", F.when(~stuck, F.col("place"))).drop("last")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls (conv_id, call_id, turn, tool, arguments) with their results (conv_id, call_id, turn, content).

    Returns conv_id, call_id, tool, at, step, status, errors and message, the
    canonical JSON of the call and its result.  Sorting a conversation by at,
    step and call_id gives the order.  status is `linked`, `invalid` (unknown
    tool or bad arguments), `unanswered`, `circular` or `orphan` (a result
    without a call); the last two have no place in the order.  Of repeated
    identifiers the earliest turn counts.  Rows with a null conv_id or call_id
    can't be linked: calls are `unanswered`, results `orphan`.  A result that
    isn't JSON, or holds numbers or depths beyond what can be written, is taken
    as plain text; arguments of that kind are invalid.  Halves of characters
    are replaced.
    """
    node = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def first(df: DataFrame, *rest: str) -> DataFrame:
        grouped = df.where(named).groupBy(*node).agg(F.min(F.struct("turn", *rest)).alias("first")).select(*node, "first.*")
        return grouped.union(df.where(~named).select(*node, "turn", *rest))

    calls = calls.select(F.col("conv_id").cast("bigint"), "call_id", F.col("turn").cast("bigint"), "tool", "arguments")
    calls = stored(checked_calls(first(calls, "tool", "arguments"), schemas), "calls")
    answers = first(results.select(F.col("conv_id").cast("bigint"), "call_id", "turn", "content"), "content")
    answers = answers.select(*node, "content", F.lit(True).alias("answered"))
    linked = calls.withColumn("called", F.lit(True)).join(answers.hint("shuffle_hash"), node, "full")
    linked = linked.join(ordered(calls.where(named)), node, "left")
    status = (
        F.when(F.col("called").isNull(), "orphan")
        .when(F.size("errors") > 0, "invalid")
        .when(F.col("at").isNull() & named, "circular")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("linked")
    )

    def write(batches):
        for batch in batches:
            columns = {n: batch.column(n).to_pylist() for n in ("call_id", "tool", "arguments", "content")}
            messages = []
            for call_id, tool, arguments, content in zip(*columns.values()):
                try:
                    result = canonical(parse(content))
                except (ValueError, RecursionError):
                    result = canonical(content)  # plain text, or numbers and depths that can't be written as JSON
                parts = {"arguments": arguments or "null", "id": canonical(call_id), "name": canonical(tool), "result": result}
                messages.append("{%s}" % ",".join(f'"{k}":{v}' for k, v in parts.items()))
            kept = [n for n in batch.schema.names if n not in ("arguments", "content")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(messages, pa.string())], [*kept, "message"])

    return linked.select(*node, "tool", "at", "step", status.alias("status"), F.coalesce("errors", F.array()).cast("array<string>").alias("errors"), "arguments", "content").mapInArrow(
        write,
        "conv_id bigint, call_id string, tool string, at bigint, step int, status string, errors array<string>, message string",
    )
