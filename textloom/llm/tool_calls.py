"""Chat messages with linked and checked tool calls, as canonical JSON.

Calls and their results are joined by identifier. A result is placed behind
its call however late or early it was logged. Arguments are checked against
the tool's schema, and every message is written as JSON in one fixed form, so
equal messages are equal strings. Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Argument types and the names under which Spark reports a JSON value's type.
TYPES = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*",
}


@dataclass(frozen=True)
class Argument:
    """One argument of a tool; ``type`` is a key of ``TYPES``."""

    name: str
    type: str
    required: bool = True


def canonical(json: Column) -> Column:
    """JSON text without spaces and with the keys of every object in order; null if invalid."""
    return F.to_json(F.try_parse_json(json))


def argument_errors(arguments: Column, tool: Column,
                    schemas: dict[str, tuple[Argument, ...]]) -> Column:
    """What is wrong with a call's arguments, as an array of short messages."""
    value = F.try_parse_json(arguments)
    whole = F.schema_of_variant(value)
    faults = []
    for name, fields in schemas.items():
        checks = []
        for field in fields:
            kind = F.schema_of_variant(F.try_variant_get(value, f"$['{field.name}']", "variant"))
            missing = kind.isNull() | (kind == "VOID")
            checks.append(F.when(missing, F.lit(f"{field.name}: missing") if field.required
                                 else F.lit(None))
                          .when(~kind.rlike(f"^({TYPES[field.type]})$"),
                                F.lit(f"{field.name}: not {field.type}")))
        known = F.array(*[F.lit(f.name) for f in fields]).cast("array<string>")
        extra = F.transform(F.array_except(F.json_object_keys(arguments), known),
                            lambda key: F.concat(key, F.lit(": unknown")))
        faults.append((name, F.concat(F.array_compact(F.array(*checks).cast("array<string>")),
                                      extra)))
    found = F.array(F.lit("unknown tool"))
    for name, errors in faults:
        found = F.when(tool == name, errors).otherwise(found)
    return (F.when(value.isNull(), F.array(F.lit("arguments are not JSON")))
            .when(~whole.startswith("OBJECT"), F.array(F.lit("arguments are not an object")))
            .otherwise(found))


def link_tool_calls(messages: DataFrame, schemas: dict[str, tuple[Argument, ...]]) -> DataFrame:
    """One row per row of ``messages``, with calls and results linked.

    Reads conv_id, turn, role, text, call_id, tool and arguments (JSON text);
    other columns are ignored. A message with a tool is a call, one with role
    ``tool`` is the result of the call of its conversation with the same
    call_id. If a call_id is used again, the first call counts, and each of its
    results is linked.

    ``after_turn`` and ``place`` order a conversation: sorted by them and
    ``turn``, every result stands behind its call. ``status`` is ``message``,
    ``linked``, ``no call`` (a result without call), ``no result``, ``repeated``
    (a later call with a used call_id) or ``invalid`` (a call whose arguments
    break the schema; ``errors`` says how). Nulls are left out of the JSON. An
    empty table gives an empty result.

    Columns: conv_id, turn, after_turn, place, status, errors, message.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call = F.col("tool").isNotNull() & ~F.col("role").eqNullSafe(F.lit("tool"))
    is_result = F.col("role").eqNullSafe(F.lit("tool"))
    keys = ["conv_id", "call_id"]
    # One row for each identifier: where it is called and whether it is answered.
    links = rows.filter((is_call | is_result) & F.col("call_id").isNotNull()).groupBy(*keys).agg(
        F.min(F.when(is_call, F.col("turn"))).alias("call_turn"),
        F.max(is_result).alias("answered")).select(
        F.col("conv_id").alias("link_conv"), F.col("call_id").alias("link_call"),
        "call_turn", "answered")
    joined = rows.join(links, F.col("conv_id").eqNullSafe(F.col("link_conv"))
                       & (F.col("call_id") == F.col("link_call"))
                       & (is_call | is_result), "left")
    errors = F.when(is_call, argument_errors(F.col("arguments"), F.col("tool"), schemas)).otherwise(
        F.array().cast("array<string>"))
    called = F.col("call_turn").isNotNull()
    checked = joined.select(
        "*", errors.alias("errors"),
        F.when(is_result & called, F.greatest("turn", "call_turn")).otherwise(F.col("turn"))
        .alias("after_turn"), F.when(is_result, 1).otherwise(0).alias("place"))
    status = (F.when(is_result, F.when(called, "linked").otherwise("no call"))
              .when(~is_call, "message")
              .when(F.size("errors") > 0, "invalid")
              .when(F.col("turn") > F.col("call_turn"), "repeated")
              .when(F.coalesce("answered", F.lit(False)), "linked")
              .otherwise("no result"))
    # Fields stand in alphabetical order, as the keys inside the arguments do.
    call = F.when(is_call, F.struct(
        F.coalesce(canonical(F.col("arguments")), F.col("arguments")).alias("arguments"),
        F.col("call_id").alias("id"), F.col("tool").alias("name")))
    message = F.to_json(F.struct(
        F.col("text").alias("content"), F.col("role").alias("role"), call.alias("tool_call"),
        F.when(is_result, F.col("call_id")).alias("tool_call_id")))
    return checked.select("conv_id", "turn", "after_turn", "place", status.alias("status"),
                          "errors", message.alias("message"))
