"""Format chat logs with tool calls as canonical JSON lines.

Results are joined to their calls by identifier and ordered after them,
arguments are validated against the tools' schemas, and each message becomes
one line of JSON with sorted keys and no spare space.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def violations(value: object, schema: dict, place: str = "") -> list[str]:
    """Where ``value`` breaks a JSON schema of types, required and allowed properties, choices and bounds."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds)
    if kinds and not fits:
        return [f"{place or 'arguments'}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{place or 'arguments'}: not a choice")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{place}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{place}{k}: missing" for k in schema.get("required", []) if k not in value]
        for key in sorted(value):
            if key in known:
                found += violations(value[key], known[key], f"{place}{key}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{place}{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [v for i, item in enumerate(value) for v in violations(item, schema["items"], f"{place}[{i}]")]
    return found


def _no_json(constant: str) -> None:
    raise ValueError(constant)


def _arguments(text: str | None, tool: str, schemas: dict[str, dict]) -> tuple[object, list[str]]:
    """The arguments of a call and what is wrong with them.

    What can't be written as JSON in UTF-8 stays the text that it was: NaN and infinite numbers, half a surrogate
    pair, or nesting beyond what Python follows.
    """
    try:
        value = json.loads(text or "{}", parse_constant=_no_json)
        json.dumps(value, ensure_ascii=False, allow_nan=False).encode()
        return value, violations(value, schemas[tool]) if tool in schemas else ["unknown tool"]
    except ValueError:
        return text, ["arguments: not JSON"]
    except RecursionError:
        return text, ["arguments: nested too deeply"]


def _line(message: dict, schemas: dict[str, dict]) -> tuple[str, str | None]:
    """The JSON line of a message and what is wrong with its arguments, if it is a call."""
    out, wrong = {k: message[k] for k in ("role", "text") if message[k] is not None}, None
    if message["call_id"] is not None:
        out["call_id"] = message["call_id"]
    if message["tool"] is not None:
        out["tool"] = message["tool"]
        out["arguments"], found = _arguments(message["arguments"], message["tool"], schemas)
        wrong = "; ".join(found) or None
    return json.dumps(out, sort_keys=True, separators=(",", ":"), ensure_ascii=False), wrong


def chat_lines(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message, in an order in which no result stands before its call.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``tool`` and ``arguments`` (JSON); a call names a tool, a result has the
    role ``tool``.  Sorting a conversation by ``turn_order``, ``after`` and
    ``turn`` gives that order: a result that was logged too early moves behind its call.
    ``status`` is ``message``, ``answered``, ``unanswered``, ``invalid`` (see
    ``problem``), ``result`` or ``orphan`` (a result without a call).  Of calls
    with the same id the earliest counts for the order.  Repeated rows are
    messages of their own, rows without a ``conv_id`` are one conversation, and
    an empty table gives no lines.
    """
    own = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments").withColumn(
        "kind", F.when(F.col("tool").isNotNull(), "call").when(F.col("role") == "tool", "result").otherwise("message"))
    ids = own.where("call_id is not null and kind <> 'message'").groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("kind") == "call", F.coalesce("turn", F.lit(-1)))).alias("called"),
        F.max((F.col("kind") == "result").cast("int")).alias("has_result"))
    same = F.col("m.conv_id").eqNullSafe(F.col("i.conv_id")) & (F.col("m.call_id") == F.col("i.call_id"))
    linked = own.alias("m").join(ids.alias("i"), same, "left").select("m.*", "called", "has_result")

    def render(rows: pa.Array) -> pa.Array:
        lines = [_line(m, schemas) for m in rows.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in lines], pa.string()), pa.array([x for _, x in lines], pa.string())],
                                          ["line", "problem"])

    line = F.arrow_udf(render, "line string, problem string")(F.struct("role", "text", "call_id", "tool", "arguments"))
    late = (F.col("kind") == "result") & F.col("called").isNotNull()
    status = (F.when(F.col("kind") == "message", "message").when(F.col("kind") == "result", F.when(late, "result").otherwise("orphan"))
              .when(F.col("out.problem").isNotNull(), "invalid").when(F.col("has_result") == 1, "answered").otherwise("unanswered"))
    return linked.withColumn("out", line).select(
        "conv_id", "turn", F.when(late, F.greatest("turn", "called")).otherwise(F.col("turn")).alias("turn_order"),
        late.cast("int").alias("after"), "call_id", status.alias("status"), "out.problem", "out.line")
