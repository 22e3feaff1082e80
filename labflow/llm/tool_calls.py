"""Tool calls of chats, linked with their results, checked, ordered and written as canonical JSON.

Calls and results are joined by conversation and call id. A call may need
others first; its step is one more than the largest step among those, so
sorting a conversation by step, turn and id puts every call after what it
needs. Steps are found for all conversations together. Chains, in which each
call needs one other, are shortened first by jumping twice as far each time,
so a long one takes few joins.
Arguments are checked against the parameters that the tool declares. JSON is
parsed into variants, which keep object keys sorted.

Everything is a join, a grouping or an SQL function over rows of single calls,
so a very long conversation is spread over tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.shared import stored

KEY = ["conv_id", "call_id"]


def _anchored(needs: DataFrame) -> DataFrame:
    """``(conv_id, call_id, anchor, distance)`` for calls that need exactly one other.

    The anchor is the first call up the chain that needs none or several.
    Every round doubles the distance covered. A chain that is still open when
    it would have to be longer than all calls together runs in a circle; its
    calls are missing.
    """
    chains = needs.groupBy(*KEY).agg(F.min("first").alias("anchor"), F.count("*").alias("n")).where("n = 1")
    chains = stored(chains.select(*KEY, "anchor", F.lit(1).alias("distance")), "chains")
    inside = lambda: chains.select("conv_id", F.col("call_id").alias("anchor"))
    calls, covered = chains.count(), 1
    while covered <= calls and not chains.join(inside(), ["conv_id", "anchor"], "left_semi").isEmpty():
        onward = chains.select("conv_id", F.col("call_id").alias("anchor"), F.col("anchor").alias("next"), F.col("distance").alias("more"))
        longer = chains.join(onward, ["conv_id", "anchor"], "left").select(
            *KEY, F.coalesce("next", "anchor").alias("anchor"), (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance")
        )
        chains, covered = stored(longer, "chains"), 2 * covered
    return chains.join(inside(), ["conv_id", "anchor"], "left_anti").select(*KEY, "anchor", "distance")


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``, from 0, for ``calls`` with ``needs``, the ids of calls that come first.

    Needs that name no call of the conversation are left aside. Calls that
    need themselves through others have no step and are missing.
    """
    known = stored(calls.select(*KEY).distinct(), "calls")
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("first")).distinct()
    needs = stored(needs.join(known.withColumnRenamed("call_id", "first"), ["conv_id", "first"], "left_semi"), "needs")
    chains = stored(_anchored(needs), "anchored")
    single = needs.groupBy(*KEY).count().where("count = 1")
    # What calls with several needs wait for: the anchors of these needs, as far away as their chains are long.
    of_first = chains.select("conv_id", F.col("call_id").alias("first"), "anchor", "distance")
    waiting = needs.join(single, KEY, "left_anti").join(of_first, ["conv_id", "first"], "left").select(
        *KEY, F.coalesce("anchor", "first").alias("anchor"), F.coalesce("distance", F.lit(0)).alias("distance")
    )
    waiting = stored(waiting, "waiting")
    steps = stored(known.join(needs, KEY, "left_anti").withColumn("step", F.lit(0)), "steps")
    while not waiting.isEmpty():
        done = steps.select("conv_id", F.col("call_id").alias("anchor"), "step")
        ready = waiting.join(done, ["conv_id", "anchor"], "left").groupBy(*KEY).agg(
            F.max(F.col("step") + F.col("distance") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open")
        ).where("open = 0")
        ready = stored(ready.select(*KEY, "step"), "ready")
        if ready.isEmpty():
            break
        steps, waiting = steps.unionByName(ready), stored(waiting.join(ready, KEY, "left_anti"), "waiting")
    ends = steps.select("conv_id", F.col("call_id").alias("anchor"), "step")
    chained = chains.join(ends, ["conv_id", "anchor"]).select(*KEY, (F.col("step") + F.col("distance")).alias("step"))
    return steps.unionByName(chained)


def linked_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, with its step, its faults and its JSON.

    ``calls (conv_id, turn, call_id, tool, arguments, needs)`` and ``results
    (conv_id, turn, call_id, content)`` hold JSON texts; ``parameters (tool,
    parameter, type, required)`` names types as Spark does (``STRING``,
    ``BIGINT``, ``DOUBLE``, ``BOOLEAN``, ``ARRAY<STRING>``); plain ``ARRAY``
    and ``OBJECT`` take any contents, ``DOUBLE`` also whole numbers, and
    parameters that aren't required also null. Of several calls or results with
    one id the earliest counts. Rows without a conversation or id are left out.

    ``faults`` lists what is wrong: ``no_call``, ``no_result``, ``cycle``,
    ``unknown_tool``, ``not_json``, and ``missing:``, ``type:`` or
    ``undeclared:`` with a parameter's name. A content that is no JSON is kept
    as a string.
    """
    named = " and ".join(f"{k} is not null" for k in KEY)
    first = lambda df, *columns: df.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", *columns)).alias("first")).select(*KEY, "first.*")
    calls = stored(first(calls, "tool", "arguments", "needs"), "first-calls")
    answers = first(results, "content").withColumnRenamed("turn", "result_turn")
    declared = parameters.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("declared"))

    linked = calls.withColumn("called", F.lit(True)).join(answers.withColumn("answered", F.lit(True)).hint("shuffle_hash"), KEY, "full")
    linked = linked.join(call_steps(calls), KEY, "left").join(declared, "tool", "left")
    linked = linked.withColumn("parsed", F.try_parse_json("arguments")).withColumn("given", F.expr("try_cast(parsed as map<string, variant>)"))
    kind = lambda value: F.regexp_replace(F.schema_of_variant(value), r"^DECIMAL\(.*", "DOUBLE")
    fits = lambda value, p: (
        (kind(value) == p["type"])
        | F.startswith(kind(value), F.concat(p["type"], F.lit("<")))
        | ((p["type"] == "DOUBLE") & (kind(value) == "BIGINT"))
        | (~p["required"] & (kind(value) == "VOID"))
    )
    flag = lambda condition, name: F.when(condition, F.lit(name))
    called = F.col("called").isNotNull()
    per_parameter = F.transform("declared", lambda p: F.when(
        ~F.map_contains_key("given", p["parameter"]), F.when(p["required"], F.concat(F.lit("missing:"), p["parameter"]))
    ).when(~fits(F.col("given")[p["parameter"]], p), F.concat(F.lit("type:"), p["parameter"])))
    undeclared = F.transform(
        F.array_except(F.map_keys("given"), F.transform("declared", lambda p: p["parameter"])), lambda n: F.concat(F.lit("undeclared:"), n)
    )
    none = F.array().cast("array<string>")
    faults = F.array_sort(F.array_compact(F.concat(
        F.array(
            flag(~called, "no_call"), flag(F.col("answered").isNull(), "no_result"), flag(called & F.col("step").isNull(), "cycle"),
            flag(called & F.col("declared").isNull(), "unknown_tool"), flag(called & F.col("given").isNull(), "not_json"),
        ),
        F.coalesce(per_parameter, none), F.coalesce(undeclared, none),
    )))
    content = F.coalesce(F.try_parse_json("content"), F.expr("cast(content as variant)"))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), content.alias("result"), "tool"))
    return linked.select(*KEY, "step", F.coalesce("turn", "result_turn").alias("turn"), "tool", faults.alias("faults"), message.alias("json"))
