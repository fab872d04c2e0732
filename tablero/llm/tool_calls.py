"""Chat formatting: tool calls linked with their results.

A call and its result meet by conversation and call id.  A call may use an
earlier result by putting ``{"$result": "<call id>"}`` into its arguments, so
calls are ordered topologically: step 0 needs no other call, and each further
step needs the one before.  Arguments are checked against the tool's JSON schema,
and each linked call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.frames import settle

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
REFERENCE = "$result"
KEYS = ["conv_id", "call_id"]


def canonical(value) -> str:
    """JSON with sorted keys and without spaces; whole numbers have no fraction.
    Characters stand as they are, unless the text could not be stored as UTF-8."""
    value = _whole(value)
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    try:
        text.encode()
    except UnicodeEncodeError:  # half of a surrogate pair
        text = json.dumps(value, sort_keys=True, separators=(",", ":"), allow_nan=False)
    return text


def _whole(value):
    if isinstance(value, dict):
        return {k: _whole(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_whole(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks ``schema``: types, required and unknown keys, listed
    values, and least and greatest numbers.  A reference to another call's result
    fits anywhere."""
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and float(value).is_integer()} if number else {}
    if kind and not fits.get(kind, kind in TYPES and isinstance(value, TYPES[kind])):
        return [f"{at}: not of type {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not a listed value")
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{key}: missing" for key in schema.get("required", []) if key not in value]
        for key in sorted(value):
            if key in known:
                errors += schema_errors(value[key], known[key], f"{at}.{key}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def references(value) -> set[str]:
    """Ids of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return {str(value[REFERENCE])}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def read_call(tool: str | None, arguments: str | None, schemas: dict) -> tuple:
    """Canonical arguments, the calls they need, and errors."""
    try:
        value = json.loads(arguments or "{}", parse_constant=_refuse)
        line, needs = canonical(value), sorted(references(value))
        errors = schema_errors(value, schemas[tool]) if tool in schemas else ["unknown tool"]
    except (ValueError, RecursionError, OverflowError):
        return None, [], ["arguments are not JSON"]
    return line, needs, errors


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``turn``, ``step``, ``valid``,
    ``errors`` and ``line``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``
    and ``arguments`` (JSON text); rows of role ``assistant`` with a call id are
    calls, those of role ``tool`` results.  Of calls or results that share an id in
    a conversation the first turn counts.  Calls without a result keep a null
    result and an error; results without a call, and rows without a conversation
    or call id, are left out.  Calls that need each other in a circle, or one that
    is, have no step.  Within a step the order is by turn."""
    known = messages.filter("conv_id is not null and call_id is not null")
    first = F.struct(F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"), "tool", "arguments", "text")
    calls = (known.filter("role = 'assistant'").groupBy(*KEYS).agg(F.min(first).alias("c"))
             .select(*KEYS, "c.turn", "c.tool", "c.arguments"))
    results = (known.filter("role = 'tool'").groupBy(*KEYS).agg(F.min(first).alias("r"))
               .select(*KEYS, F.struct("r.text").alias("result")))

    @F.pandas_udf("arguments string, needs array<string>, errors array<string>")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for tools, arguments in batches:
            yield pd.DataFrame([read_call(t, a, schemas) for t, a in zip(tools, arguments)],
                               columns=["arguments", "needs", "errors"])

    linked = settle(calls.join(results.hint("shuffle_hash"), KEYS, "left")
                    .withColumn("read", read("tool", "arguments"))
                    .select(*KEYS, "turn", "tool", "result", "read.*"))
    needs = linked.select(*KEYS, F.explode("needs").alias("need"))
    there = linked.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("there"))
    needs = settle(needs.join(there, ["conv_id", "need"], "left"))
    missing = needs.filter("there is null").groupBy(*KEYS).agg(F.lit(True).alias("lost"))
    steps = topological_steps(linked.select(*KEYS), needs.filter("there").select(*KEYS, "need"))

    @F.pandas_udf("string")
    def write(ids: pd.Series, tools: pd.Series, arguments: pd.Series, has: pd.Series,
              texts: pd.Series) -> pd.Series:
        return pd.Series([canonical({"id": i, "name": t, "arguments": json.loads(a) if a else None,
                                     "result": r if h else None})
                          for i, t, a, h, r in zip(ids, tools, arguments, has, texts)])
    errors = F.concat("errors", *[F.when(test, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
                                  for test, text in ((F.col("result").isNull(), "no result"),
                                                     (F.col("lost").isNotNull(), "needs an unknown call"),
                                                     (F.col("step").isNull(), "needs itself"))])
    return (linked.join(steps, KEYS, "left").join(missing, KEYS, "left")
            .select(*KEYS, "turn", "step", errors.alias("errors"),
                    write("call_id", "tool", "arguments", F.col("result").isNotNull(),
                          F.col("result.text")).alias("line"))
            .select(*KEYS, "turn", "step", (F.size("errors") == 0).alias("valid"), "errors", "line"))


def topological_steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``step`` of each call: one more than the highest step it needs.

    Each round settles the calls whose needs are all settled; the rounds are as
    many as the longest chain, and each reads only the calls that are still open."""
    open_calls, step, placed = calls, 0, None
    while True:
        waiting = needs.select(*KEYS).distinct()
        ready = settle(open_calls.join(waiting, KEYS, "left_anti").select(*KEYS, F.lit(step).alias("step")))
        placed = ready if placed is None else placed.union(ready)
        if ready.isEmpty():
            return placed
        open_calls = settle(open_calls.join(waiting, KEYS, "left_semi"))
        if open_calls.isEmpty():
            return placed
        done = ready.select("conv_id", F.col("call_id").alias("need"))
        needs, step = settle(needs.join(done, ["conv_id", "need"], "left_anti").select(*KEYS, "need")), step + 1
