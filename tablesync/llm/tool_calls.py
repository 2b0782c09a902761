"""Formatting chats that use tools: calls are linked to their results, ordered and checked.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. Two more columns are optional:
``tool_calls``, a list of ``id``, ``name`` and JSON ``arguments``, and ``tool_call_id``, by which a
message of role ``tool`` names the call that it answers. An argument ``{"$ref": id}`` stands for the
result of another call, which must be of the same message or an earlier one.

As no reference may point forward, the order of the messages is already topological, and only the
calls inside one message have to be sorted. No step needs a whole conversation in one place.
"""

import heapq
import json
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tablesync.functions.columns import find_field, quoted_col, union_all
from tablesync.llm import json_values
from tablesync.llm.execution import make_batched_udf
from tablesync.llm.json_values import Schema, canonical
from tablesync.llm.skew import with_group_position, deterministic_salt
from tablesync.session import materialize, materialized

TOOL_ROLE = "tool"
ITEMS_PER_PART = 1000

# The ways in which an identifier is mentioned.
_JOIN_SIDES = ("call", "result", "use")

_CALLS_DDL = "array<struct<id: string, name: string, arguments: string>>"
_STRING_LIST_TYPE = pa.list_(pa.string())
_VALIDATED_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "call_id": pa.string(),
            "json": pa.string(),
            "problems": _STRING_LIST_TYPE,
            "uses": _STRING_LIST_TYPE,
        }
    )
)
_VALIDATED_CALLS_DDL = "array<struct<call_id: string, json: string, problems: array<string>, uses: array<string>>>"


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one item for each message and each call, given the JSON Schema of each tool.

    The columns are ``conv_id``, ``place`` (which orders a conversation), ``kind`` (``message``,
    ``tool_call`` or ``tool_result``), the item's canonical ``json``, and its ``problems``. A
    message is followed by its calls in topological order, and each call by its results.

    Nothing is dropped for being faulty. Calls can have the problems ``missing_id``,
    ``repeated_id`` (the first call of an identifier owns it), ``unknown_tool``,
    ``malformed_arguments``, ``path: keyword`` for each broken schema rule, ``cycle``,
    ``unresolved_reference`` and ``no_result``. Results can have ``repeated_result``, or
    ``no_call``, in which case they stay where they were.

    A null ``conv_id`` is a conversation of its own, null turns come last, and a null role or text
    is written as null. Messages with the same turn are ordered by a hash of their content.
    Repeated rows give repeated items. Other columns are ignored, and an empty table gives no rows.
    """
    for schema in schemas.values():
        json_values.check_schema(schema)
    rows = _normalise_messages(messages)
    is_result = col("role").eqNullSafe(TOOL_ROLE)
    check = make_batched_udf(
        rows.sparkSession, partial(_validate_calls, schemas), _VALIDATED_CALLS_DDL
    )
    write = make_batched_udf(rows.sparkSession, _canonicalise_json, "string")

    def items(kind: str, source: DataFrame, *fields: str) -> DataFrame:
        item = struct(lit(kind).alias("type"), col("text").alias("content"), *fields)
        text = (
            write(to_json(item, {"ignoreNullFields": "false"}))
            if fields
            else col("json")
        )
        described = lit(kind).alias("kind"), text.alias("json"), "problems"
        return source.select("conversation.conv_id", "place", *described)

    checked = (
        rows.where(size("tool_calls") > 0)
        .select(
            "conversation", "turn", "digest", posexplode(check(to_json("tool_calls")))
        )
        .select("conversation", "col.*", _sort_key(col("pos") + 1).alias("place"))
    )
    placed = rows.withColumn("place", _sort_key(lit(0)))
    results = placed.where(is_result)
    with materialized(checked) as calls, materialized(
        _aggregate_call_ids(calls, results)
    ) as identifiers:
        asked = items("tool_call", _link_calls(calls, identifiers))
        answered = items("tool_result", _link_results(results, identifiers), "call_id")
        linked = materialize(asked.union(answered))
    plain = placed.where(~is_result).withColumn(
        "problems", array().cast("array<string>")
    )
    return items("message", plain, "role").union(linked)


def serialise_conversations(
    items: DataFrame, items_per_part: int = ITEMS_PER_PART
) -> DataFrame:
    """Join the items of ``link_tool_calls`` into one canonical JSON array for each conversation.

    The columns are ``conv_id``, ``part``, ``n_items``, ``n_calls``, the sorted distinct
    ``problems`` and ``json``. A conversation of more than ``items_per_part`` items is written in
    several parts, numbered from 0. An item that is repeated exactly is written once.
    """
    conversation = struct("conv_id").alias("conversation")
    items = items.select(conversation, "place", "kind", "json", "problems")
    sizes = items.groupBy("conversation").count()
    long = materialize(sizes.where(col("count") > items_per_part).drop("count"))
    parts = items.join(long, "conversation", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    if not long.isEmpty():
        distinct = items.join(long, "conversation", "left_semi").distinct()
        part = call_function("div", col("position"), lit(items_per_part))
        ordered = with_group_position(distinct, "conversation", ["place"])
        parts = parts.unionByName(ordered.withColumn("part", part).drop("position"))

    gathered = sort_array(collect_set(struct("place", "kind", "json", "problems")))
    return (
        parts.groupBy("conversation", "part")
        .agg(gathered.alias("items"))
        .select(
            "conversation.conv_id",
            "part",
            size("items").alias("n_items"),
            size(F.filter("items.kind", lambda kind: kind == "tool_call")).alias(
                "n_calls"
            ),
            sort_array(array_distinct(flatten("items.problems"))).alias("problems"),
            concat(lit("["), array_join("items.json", ","), lit("]")).alias("json"),
        )
    )


def topological_order(needs: list[set[int]]) -> list[int]:
    """Order tasks after those they need, else as given. Any that wait for a cycle are left out."""
    waiting = [len(each) for each in needs]
    needed_by = [[] for _ in needs]
    for task, others in enumerate(needs):
        for other in others:
            needed_by[other].append(task)
    ready = [task for task, count in enumerate(waiting) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for task in needed_by[order[-1]]:
            waiting[task] -= 1
            if not waiting[task]:
                heapq.heappush(ready, task)
    return order


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Select the known columns. The key becomes a struct, in which nulls are equal."""
    calls, answered = lit(None), lit(None)
    if find_field(messages.schema, "tool_calls"):
        calls = transform(
            "tool_calls", lambda c: struct(c["id"], c["name"], c["arguments"])
        )
    if find_field(messages.schema, "tool_call_id"):
        answered = quoted_col("tool_call_id")
    rows = messages.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        *(col(name).cast("string").alias(name) for name in ("role", "text")),
        calls.cast(_CALLS_DDL).alias("tool_calls"),
        answered.cast("string").alias("call_id"),
    )
    content = ["role", "text", to_json("tool_calls"), "call_id"]
    return rows.withColumn("digest", xxhash64(*content, *map(isnull, content)))


def _sort_key(step: Column) -> Column:
    """Return the sort key of a message (step 0) or of one of its calls (from 1 on)."""
    last = isnull("turn").cast("long")
    return array(last, coalesce("turn", lit(0)), "digest", step)


def _aggregate_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result of each identifier, and the salts of each side.

    Both sides are reduced to this before they are joined, so a much-used identifier neither
    multiplies rows nor gathers them in one task.
    """
    mentions = [
        calls.select("conversation", "call_id", "place", lit("call").alias("side")),
        results.select("conversation", "call_id", "place", lit("result").alias("side")),
        _explode_dependencies(calls).withColumn("side", lit("use")),
    ]
    firsts = [
        F.min(when(col("side") == side, col("place"))).alias(f"first_{side}")
        for side in ("call", "result")
    ]
    salts = [
        collect_set(when(col("side") == side, deterministic_salt("place"))).alias(
            f"{side}_salts"
        )
        for side in _JOIN_SIDES
    ]
    identified = union_all(mentions).where("call_id IS NOT NULL")
    return identified.groupBy("conversation", "call_id").agg(*firsts, *salts)


def _explode_dependencies(calls: DataFrame) -> DataFrame:
    return calls.select("conversation", explode("uses").alias("call_id"), "place")


def _join_first_occurrences(
    rows: DataFrame, identifiers: DataFrame, side: str
) -> DataFrame:
    """Join the rows of one side to their identifiers, which come once for each salt that asks."""
    keys = ["conversation", "call_id"]
    salts = explode(f"{side}_salts").alias("salt")
    firsts = identifiers.select(*keys, salts, "first_call", "first_result")
    salted = rows.withColumn("salt", deterministic_salt("place"))
    return salted.join(firsts.hint("shuffle_hash"), [*keys, "salt"], "left")


def _link_calls(calls: DataFrame, identifiers: DataFrame) -> DataFrame:
    # Stored, these few rows have a true size, which spares the calls a second shuffle.
    unresolved = materialize(
        _join_first_occurrences(_explode_dependencies(calls), identifiers, "use")
        .where("first_call IS NULL OR first_call > place")
        .select("conversation", "place", lit(True).alias("unresolved"))
        .distinct()
    )
    found = _flag_problems(
        repeated_id=col("first_call") != col("place"),
        unresolved_reference=col("unresolved"),
        no_result=isnull("first_result"),
    )
    linked = _join_first_occurrences(calls, identifiers, "call")
    linked = linked.join(unresolved, ["conversation", "place"], "left")
    return linked.withColumn("problems", concat("problems", found))


def _link_results(results: DataFrame, identifiers: DataFrame) -> DataFrame:
    problems = _flag_problems(
        no_call=isnull("first_call"),
        repeated_result=col("first_result") != col("place"),
    )
    after_call = coalesce(concat("first_call", "place"), "place")
    linked = _join_first_occurrences(results, identifiers, "result")
    return linked.withColumns({"problems": problems, "place": after_call})


def _flag_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def _canonicalise_json(texts: pa.Array) -> pa.Array:
    return pa.array(
        [canonical(json.loads(text)) for text in texts.to_pylist()], pa.string()
    )


def _validate_calls(schemas: Mapping[str, Schema], messages: pa.Array) -> pa.Array:
    lists = (json.loads(calls or "[]") for calls in messages.to_pylist())
    checked = [
        _sort_calls_by_dependency(
            [_validate_and_serialise_call(schemas, call or {}) for call in calls]
        )
        for calls in lists
    ]
    return pa.array(checked, _VALIDATED_CALLS_TYPE)


def _validate_and_serialise_call(
    schemas: Mapping[str, Schema], call: Mapping[str, str]
) -> dict:
    """Check and write one call. Arguments that cannot be parsed are kept as a string."""
    call_id = call.get("id")
    name = call.get("name")
    arguments = call.get("arguments")
    problems = ["missing_id"] * (call_id is None) + ["unknown_tool"] * (
        name not in schemas
    )
    try:
        arguments = json_values.parse(arguments or "{}")
    except ValueError:
        problems.append("malformed_arguments")
    else:
        problems += json_values.iter_violations(arguments, schemas.get(name, True))
    item = {
        "type": "tool_call",
        "call_id": call_id,
        "name": name,
        "arguments": arguments,
    }
    uses = sorted(set(json_values.iter_references(arguments)))
    return {
        "call_id": call_id,
        "json": canonical(item),
        "problems": problems,
        "uses": uses,
    }


def _sort_calls_by_dependency(calls: list[dict]) -> list[dict]:
    """Sort the calls of one message. What remains in ``uses`` must come from earlier messages."""
    owner = {call["call_id"]: place for place, call in reversed(list(enumerate(calls)))}
    order = topological_order(
        [{owner[used] for used in c["uses"] if used in owner} for c in calls]
    )
    stuck = sorted(set(range(len(calls))) - set(order))
    for place in stuck:
        calls[place]["problems"].append("cycle")
    for call in calls:
        call["uses"] = [used for used in call["uses"] if used not in owner]
    return [calls[place] for place in order + stuck]
