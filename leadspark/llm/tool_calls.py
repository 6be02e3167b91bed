"""Linking tool calls of chats to their results.

Calls and results meet in a hash join on conversation and call id. A call may
name an earlier one whose result it uses; calls are ordered so that it comes
after that. Arguments are checked against the tool's JSON schema, and call and
result are written as one canonical JSON text, so that equal calls are equal
texts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from .corpus import kept, slices

_TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no spare white space and whole numbers as such."""
    def plain(x: Any) -> Any:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is_a(value: Any, kind: str) -> bool:
    if kind in ("number", "integer"):
        whole = not isinstance(value, float) or value.is_integer()
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or whole)
    return isinstance(value, _TYPES[kind])


def schema_error(value: Any, schema: Mapping[str, Any], where: str = "arguments") -> str | None:
    """What is wrong with a value by a JSON schema, or None. Known keywords:
    type, enum, minimum, maximum, properties, required, additionalProperties
    (false) and items."""
    kinds = schema.get("type", [])
    if kinds and not any(_is_a(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return f"{where}: wrong type"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where}: not in enum"
    if _is_a(value, "number") and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        return f"{where}: out of range"
    inner = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = sorted(set(schema.get("required", ())) - value.keys())
        extra = sorted(value.keys() - known.keys()) if schema.get("additionalProperties") is False else []
        if missing or extra:
            return f"{where}: " + (f"{missing[0]} missing" if missing else f"{extra[0]} unknown")
        inner = [(value[k], known[k], f"{where}.{k}") for k in sorted(known.keys() & value.keys())]
    elif isinstance(value, list) and "items" in schema:
        inner = [(x, schema["items"], f"{where}[{i}]") for i, x in enumerate(value)]
    return next((e for e in (schema_error(*x) for x in inner) if e), None)


def with_depth(calls: DataFrame) -> DataFrame:
    """Adds ``depth``: how many calls a call builds on, one after the other;
    null in and behind a circle.

    Every round joins each call with the one it points to and points twice as
    far, so the rounds grow with the logarithm of the longest chain. A round
    that ends no chain leaves only circles.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after")).distinct()
    state = kept(calls.join(known.withColumn("known", F.lit(True)), ["conv_id", "after"], "left")
                 .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("target"))
                 .withColumn("depth", F.col("target").isNotNull().cast("long")))
    before, pending = -1, state.where("target is not null").count()
    while pending and pending != before:
        ahead = state.select("conv_id", F.col("call_id").alias("target"), F.col("target").alias("next"), F.col("depth").alias("more"))
        state = kept(state.join(ahead, ["conv_id", "target"], "left")
                     .select("conv_id", "call_id", F.col("next").alias("target"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        before, pending = pending, state.where("target is not null").count()
    return calls.join(state.select("conv_id", "call_id", F.when(F.col("target").isNull(), F.col("depth")).alias("depth")), ["conv_id", "call_id"])


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """One row for each call and for each result without a call.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON)
    and ``after`` (the id of the call it builds on, or null); ``results`` has
    ``conv_id``, ``call_id`` and ``content``. Returned are ``conv_id``, ``call_id``,
    ``place`` (from 1 within the conversation, every call after the one it builds
    on), ``status`` and ``message``.

    ``status`` is ``ok``, ``no result``, ``no call``, ``circular`` (such calls come
    last), or says what is wrong with tool or arguments. Repeated rows count
    once; of different calls with one id the earliest counts, of different
    results the smallest text. Rows without ``conv_id`` or ``call_id`` cannot be
    linked and are left out. Other columns are ignored.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                arguments, error = row["arguments"], None
                if row["called"] is None:
                    error = "no call"
                else:
                    try:
                        arguments = json.loads(arguments or "")
                        canonical_json([[[arguments]]])  # deeper than it will stand in the message
                        schema = schemas.get(row["name"])
                        error = "unknown tool" if schema is None else schema_error(arguments, schema)
                    except (ValueError, RecursionError):  # the latter for some hundred levels of brackets
                        error = "arguments: not JSON"
                error = error or ("circular" if row["depth"] is None else None if row["answered"] else "no result")
                message = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
                rows.append((row["conv_id"], row["call_id"], row["position"], error or "ok",
                             canonical_json({k: v for k, v in message.items() if v is not None} if error != "arguments: not JSON"
                                            else {**message, "arguments": row["arguments"]})))
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), fields)], names)

    fields = [pa.field("c", pa.string())] * 2 + [pa.field("p", pa.int64())] + [pa.field("s", pa.string())] * 2
    names = ["conv_id", "call_id", "position", "status", "message"]
    first = F.struct("turn", "name", "arguments", "after")
    single = (calls.where("conv_id is not null and call_id is not null").groupBy(F.col("conv_id").cast("string").alias("conv_id"), "call_id")
              .agg(F.min(first).alias("c")).select("conv_id", "call_id", "c.*"))
    answers = (results.where("conv_id is not null and call_id is not null").groupBy(F.col("conv_id").cast("string").alias("conv_id"), "call_id")
               .agg(F.min("content").alias("content")).withColumn("answered", F.lit(True)))
    linked = with_depth(kept(single)).withColumn("called", F.lit(True)).join(answers, ["conv_id", "call_id"], "full")
    order = [F.col("conv_id"), F.col("depth").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("call_id")]
    placed = kept(with_positions(linked, order).withColumn("position", F.col("position").cast("long"))
                  .mapInArrow(check, "conv_id string, call_id string, position long, status string, message string"))
    starts = placed.groupBy("conv_id").agg(F.min("position").alias("start"))
    return placed.join(starts, "conv_id").select("conv_id", "call_id", (F.col("position") - F.col("start") + 1).alias("place"), "status", "message")
