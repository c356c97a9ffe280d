"""Link tool calls to their results, order them, check their arguments and write canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import stored

# Type names of a tool's parameter schema, with the kinds of parsed value each accepts.
ACCEPTED = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


KEY = ["conv_id", "call_id"]


NEVER = 1 << 62  # depth of calls that wait for each other


def _chain_depths(chains: DataFrame) -> DataFrame:
    """Depth of every call when each waits for one other at most: ``conv_id``, ``call_id``, ``depth``.

    Every pass doubles the distance looked back, so long chains take few passes. Calls in or
    after a circle have the depth ``NEVER``.
    """
    state = stored(chains.select(*KEY, "up", F.col("up").isNotNull().cast("long").alias("depth")), "tool-calls")
    reach, total = 1, state.count()
    while reach <= total and not state.where("up IS NOT NULL").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = _in_conversation(state, above, ["up"], "left", keep=["next", "more"]).select(
            *KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
        state, reach = stored(state, "tool-calls"), 2 * reach
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).otherwise(NEVER).alias("depth"))


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls in a row each call waits for, at most: ``conv_id``, ``call_id``, ``depth``.

    ``after_ids`` are the calls of the same conversation whose results a call needs. One that
    needs none, or only such as aren't in the table, has depth 0. Calls that wait for each other
    in a circle, and all calls after them, have null depth.

    Each call first follows the latest call it needs, and depths are measured along these chains.
    Calls that need a deeper one follow that instead, until none is left. Tables never grow beyond
    one row per call or need, and calls that need their latest results are done at once.
    """
    known = calls.where("call_id IS NOT NULL").groupBy(*KEY).agg(F.max("turn").alias("turn"))
    known = stored(known, "tool-calls")
    needs = calls.select(*KEY, F.explode("after_ids").alias("up")).where("call_id IS NOT NULL AND up IS NOT NULL").distinct()
    turns = known.select("conv_id", F.col("call_id").alias("up"), F.col("turn").alias("up_turn"))
    needs = stored(_in_conversation(needs, turns, ["up"], keep=["up_turn"]), "tool-calls")
    latest = needs.groupBy(*KEY).agg(F.max(F.struct("up_turn", "up")).alias("latest")).select(*KEY, F.col("latest.up").alias("up"))
    chains = stored(_in_conversation(known, latest, ["call_id"], "left", keep=["up"]).select(*KEY, "up"), "tool-calls")
    while True:
        depths = stored(_chain_depths(chains), "tool-calls")
        above = depths.select("conv_id", F.col("call_id").alias("up"), F.col("depth").alias("up_depth"))
        deepest = _in_conversation(needs, above, ["up"], keep=["up_depth"]).groupBy(*KEY).agg(F.max(F.struct("up_depth", "up")).alias("deepest"))
        better = _in_conversation(deepest, depths, ["call_id"], keep=["depth"]).where(F.least(F.col("deepest.up_depth") + 1, F.lit(NEVER)) > F.col("depth"))
        better = stored(better.select(*KEY, F.col("deepest.up").alias("other")), "tool-calls")
        if better.isEmpty():
            return depths.select(*KEY, F.when(F.col("depth") < NEVER, F.col("depth")).alias("depth"))
        chains = _in_conversation(chains, better, ["call_id"], "left", keep=["other"]).select(*KEY, F.coalesce("other", "up").alias("up"))
        chains = stored(chains, "tool-calls")


def _in_conversation(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner", keep: list[str] | None = None) -> DataFrame:
    """Join rows of one conversation on ``names``; rows without a conversation belong together.

    Of ``right`` only the columns in ``keep`` are taken over, by default all but the keys.
    """
    keys = ["conv_id", *names]
    taken = right.select(*keys, *keep) if keep else right
    other = taken.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id"))
    for name in names:
        same &= F.col(name) == F.col(f"_{name}")
    return left.join(other, same, how).drop(*[f"_{k}" for k in keys])


def argument_kinds(arguments: Column) -> Column:
    """Kind of value per argument name (null unless the arguments are a JSON object)."""
    given = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments.cast("map<string,variant>"))
    return F.transform_values(given, lambda _, value: F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))


def argument_errors(kinds: Column, parameters: Column) -> Column:
    """What is wrong with a call, given its argument kinds and its tool's parameters by name."""
    accepted = F.create_map(*[x for name, kind in ACCEPTED.items() for x in (F.lit(name), F.array(*map(F.lit, kind)))])

    def error(parameter: Column) -> Column:
        name, rule = parameter["key"], parameter["value"]
        kind = F.element_at(kinds, name)
        fits = F.coalesce(F.array_contains(F.element_at(accepted, rule["type"]), kind), F.lit(True))
        return F.when(kind.isNull() & rule["required"], F.concat(F.lit("missing "), name)).when(
            kind.isNotNull() & ~fits, F.concat(F.lit("wrong type "), name)
        )

    surplus = F.transform(F.array_except(F.map_keys(kinds), F.map_keys(parameters)), lambda p: F.concat(F.lit("unexpected "), p))
    faults = F.concat(F.array_compact(F.transform(F.map_entries(parameters), error)), surplus)
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(kinds.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(faults))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call with its result, its place in order, its argument errors and canonical JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``after_ids`` (the calls whose results it
    needs, or null), ``tool``, ``arguments`` (JSON text). ``results``: ``conv_id``, ``call_id``,
    ``content``. ``schemas``: ``tool``, ``parameter``, ``type``, ``required``; a tool without
    parameters has one row with a null parameter. Call ids only count within a conversation.

    Returns ``conv_id``, ``turn``, ``call_id``, ``depth``, ``tool``, ``errors`` (empty if
    valid), ``answered`` and ``message``. Sorting a conversation by ``depth``, ``turn`` and
    ``call_id`` puts every call after those it needs. A call without result stays, with
    ``answered`` false. Several results of a call give a row each, as do repeated calls. A
    result whose call is missing gives a row with null call columns but its conversation, and the
    error ``no call``.
    Arguments that aren't JSON are kept as text. ``message`` has sorted keys, no white space
    and no null fields.
    """
    parameter = F.struct("parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required")))
    unique = schemas.where("tool IS NOT NULL").groupBy("tool", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
    named = F.collect_list(F.when(F.col("parameter").isNotNull(), parameter))
    tools = unique.groupBy("tool").agg(F.map_from_entries(named).alias("parameters"))

    answers = results.select(*KEY, "content", F.lit(True).alias("answered"))
    own = calls.select("conv_id", "turn", "call_id", "tool", "arguments")
    linked = _in_conversation(own.hint("shuffle_hash"), answers, ["call_id"], "left")
    linked = _in_conversation(linked, call_depths(calls), ["call_id"], "left").join(tools, "tool", "left")
    linked = linked.withColumn("parsed", F.try_parse_json("arguments")).withColumn("kinds", argument_kinds(F.col("parsed")))
    as_text = F.variant_get(F.parse_json(F.to_json(F.struct("arguments"))), "$.arguments", "variant")
    call = F.struct(
        F.coalesce("parsed", as_text).alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name")
    )
    known = linked.select(
        "conv_id",
        "turn",
        "call_id",
        "depth",
        "tool",
        argument_errors(F.col("kinds"), F.col("parameters")).alias("errors"),
        F.coalesce("answered", F.lit(False)).alias("answered"),
        F.to_json(F.struct(call.alias("call"), F.col("content").alias("result"))).alias("message"),
    )
    orphans = _in_conversation(results.select(*KEY, "content"), calls.select(*KEY), ["call_id"], "left_anti").select(
        "conv_id", *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in ("turn", "call_id", "depth", "tool")],
        F.array(F.lit("no call")).alias("errors"),
        F.lit(True).alias("answered"),
        F.to_json(F.struct(F.col("content").alias("result"))).alias("message"),
    )
    return known.unionByName(orphans)
