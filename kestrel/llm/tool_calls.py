"""Chat formatting with tool calls: link calls to their results, order them, check them, write them as JSON.

A conversation becomes a list of messages in canonical JSON (sorted keys, no
blanks), one row each, ordered by (turn, step).  One row per message keeps a
conversation of any length out of any single task.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text_batches import with_columns
from kestrel.session import checkpointed

#: JSON types by the names that schemas use; a truth value is no number.
TYPES = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
}


def canonical_json(value: object) -> str:
    """Sorted keys, no blanks, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def check_arguments(arguments: str | None, schema: Mapping[str, tuple[str, bool]] | None) -> tuple[str, list[str]]:
    """Canonical arguments, and what is wrong with them under a schema of name -> (type, required)."""
    try:
        values = json.loads(arguments or "{}", parse_constant=_refuse)
        text = canonical_json(values)
        text.encode()  # a lone surrogate cannot be stored
    except (ValueError, RecursionError):
        return "{}", ["arguments are not JSON"]
    if schema is None:
        return text, ["unknown tool"]
    if not isinstance(values, dict):
        return text, ["arguments are not an object"]
    wrong = [f"missing {name}" for name, (_, required) in schema.items() if required and name not in values]
    for name, value in values.items():
        if name not in schema:
            wrong.append(f"unexpected {name}")
        elif schema[name][0] in TYPES and not TYPES[schema[name][0]](value):
            wrong.append(f"{name} is not of type {schema[name][0]}")
    return text, sorted(wrong)


def call_steps(calls: DataFrame) -> DataFrame:
    """(call_id, step): calls of a turn in topological order of their dependencies.

    ``after`` lists the ids of calls whose results a call uses.  Step 1 has the
    calls that wait for none of their own turn, step n + 1 those that wait for
    step n.  Calls in or behind a circle of dependencies, or that wait for a
    later turn, get a null step.  One round of joins per step.
    """
    nodes = checkpointed(calls.select("conv_id", "turn", "call_id", "after").where("call_id is not null").dropDuplicates(["call_id"]))
    needs = nodes.select("call_id", "conv_id", "turn", F.explode(F.array_distinct("after")).alias("need")).where("need is not null")
    target = nodes.select(F.col("call_id").alias("need"), F.col("conv_id").alias("c"), F.col("turn").alias("t"))
    # A dependency on an earlier turn is met before the turn begins; one on an unknown call cannot be waited for.
    waits = checkpointed(needs.join(target, "need").where("conv_id <=> c and not coalesce(t < turn, false)").select("call_id", "need"))
    done = nodes.join(waits, "call_id", "left_anti").select("call_id", F.lit(1).alias("step"))
    steps, step, open_waits = [done], 1, waits
    while not open_waits.isEmpty():
        step += 1
        left = checkpointed(open_waits.join(done.select(F.col("call_id").alias("need")), "need", "left_anti").select("call_id", "need"))
        done = checkpointed(
            open_waits.select("call_id").distinct().join(left, "call_id", "left_anti").select("call_id", F.lit(step).alias("step"))
        )
        if done.isEmpty():
            steps.append(left.select("call_id", F.lit(None).cast("int").alias("step")).distinct())
            break
        steps.append(done)
        open_waits = left
    out = steps[0]
    for more in steps[1:]:
        out = out.unionByName(more)
    return out


def _written(calls: DataFrame) -> DataFrame:
    """Add ``errors`` and the JSON message of each call from its arguments and the parameters of its tool."""

    def write(rows: pa.Array) -> dict[str, object]:
        errors, messages = [], []
        for r in rows.to_pylist():
            schema = None if r["parameters"] is None else {p["parameter"]: (p["type"], p["required"]) for p in r["parameters"]}
            arguments, wrong = check_arguments(r["arguments"], schema)
            wrong += ["no id"] if r["call_id"] is None else [] if r["answered"] else ["no result"]
            errors.append(wrong + ([] if r["step"] else ["circular dependency"]))
            name, call_id = (json.dumps(r[k], ensure_ascii=False) for k in ("tool", "call_id"))
            messages.append(f'{{"arguments":{arguments},"id":{call_id},"role":"call","tool":{name}}}')
        return {"errors": pa.array(errors, pa.list_(pa.string())), "message": pa.array(messages, pa.string())}

    packed = calls.withColumn("call", F.struct("call_id", "tool", "arguments", "parameters", "answered", "step"))
    return with_columns(packed, write, "errors array<string>, message string", "call", ["conv_id", "turn", "call_id", "step"])


def format_conversations(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """All messages of all conversations: (conv_id, turn, step, kind, call_id, errors, message).

    - ``turns`` (conv_id, turn, role, text): step 0 of each turn.
    - ``calls`` (conv_id, turn, call_id, tool, arguments, after): steps from 1; see :func:`call_steps`.
    - ``results`` (call_id, content): follow their call, in the same step.
    - ``tools`` (tool, parameter, type, required): what each tool takes; a null parameter declares a tool without any.

    Messages are ordered by turn, step, kind and call_id.  A call is kept
    whatever is wrong with it, with the faults in ``errors``.  Repeated call
    ids or results count once (the smallest row); results without a call are
    returned with the error "no call" and null conversation.  Calls and
    results without an id are all kept, with the error "no id"; such calls
    stand in step 1, as nothing can wait for them.  Null fields are written as
    JSON null.
    """
    as_json = lambda **fields: F.to_json(
        F.struct(*[F.col(c).alias(k) if c in ("role", "text", "call_id", "content") else F.lit(c).alias(k) for k, c in sorted(fields.items())]),
        {"ignoreNullFields": "false"},
    )
    columns = ("conv_id", "turn", "step", "kind", "call_id", "errors", "message")
    no_errors = F.array().cast("array<string>")
    said = turns.select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit("0 text").alias("kind"), F.lit(None).cast("string").alias("call_id"),
        no_errors.alias("errors"), as_json(role="role", text="text").alias("message"),
    )

    fields = ("conv_id", "turn", "tool", "arguments", "after")
    one_call = calls.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct(*fields)).alias("c")).select("call_id", "c.*")
    one_call = checkpointed(one_call)
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("content"))
    parameters = tools.where("tool is not null").groupBy("tool").agg(
        F.array_sort(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required")))).alias("parameters")
    )
    placed = checkpointed(one_call.join(call_steps(one_call), "call_id"))
    linked = placed.join(answers.select("call_id", F.lit(True).alias("answered")).hint("shuffle_hash"), "call_id", "left")
    without_id = calls.where("call_id is null").select("call_id", *fields, F.lit(1).alias("step"), F.lit(False).alias("answered"))
    called = _written(linked.unionByName(without_id).join(parameters, "tool", "left")).withColumn("kind", F.lit("1 call"))

    place = placed.select("call_id", "conv_id", "turn", "step", F.lit(True).alias("called"))
    all_answers = answers.unionByName(results.where("call_id is null").select("call_id", "content"))
    answered = all_answers.join(place.hint("shuffle_hash"), "call_id", "left").select(
        "conv_id", "turn", "step", F.lit("2 result").alias("kind"), "call_id",
        F.when(F.col("called"), no_errors)
        .otherwise(F.array(F.when(F.col("call_id").isNull(), "no id").otherwise("no call"))).alias("errors"),
        as_json(role="result", id="call_id", content="content").alias("message"),
    )
    return said.unionByName(called.select(*columns)).unionByName(answered.select(*columns))
