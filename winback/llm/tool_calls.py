"""Tool calls of conversations, linked to their results and put in an order that can be replayed.

Calls and results may come in any order and from different logs.  They are joined by conversation
and call id; a call that uses the result of another comes after it; arguments are checked against
the tool's schema; and every message is written as canonical JSON, with sorted keys and no spaces.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.llm.staging import stored

# The type that Spark reports for a JSON value, by the type a schema asks for.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level, in_cycle): how many calls come before each through ``after_id``.

    Every round, each call jumps as far again as it has come, so a chain of n calls takes log n
    rounds.  Calls that never reach a start depend on themselves.
    """
    ids = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("after_id"), F.lit(True).alias("known"))
    paths = calls.select(*ids, "after_id").join(known, ["conv_id", "after_id"], "left")
    paths = paths.select(*ids, F.when(F.col("known"), F.col("after_id")).alias("before"), F.col("known").isNotNull().cast("long").alias("level"))
    open_before = None
    while True:
        paths = stored(paths, "call-levels")
        still_open = paths.where("before is not null").count()
        if still_open in (0, open_before):
            return paths.select(*ids, F.when(F.col("before").isNull(), F.col("level")).alias("level"), F.col("before").isNotNull().alias("in_cycle"))
        open_before = still_open
        ahead = paths.select("conv_id", F.col("call_id").alias("before"), F.col("before").alias("next"), F.col("level").alias("further"))
        paths = paths.join(ahead, ["conv_id", "before"], "left").select(*ids, F.col("next").alias("before"), (F.col("level") + F.coalesce("further", F.lit(0))).alias("level"))


def _argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments`` under ``parameters``, an array of (parameter, type, required)."""
    given = F.map_entries(F.try_variant_get(arguments, "$", "map<string,variant>"))
    wanted = lambda name: F.element_at(F.filter(parameters, lambda p: p["parameter"] == name), 1)
    type_pattern = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def of_given(entry: Column) -> Column:
        rule = F.try_element_at(F.filter(parameters, lambda p: p["parameter"] == entry["key"]), F.lit(1))
        of_type = lambda name: F.regexp_like(F.schema_of_variant(entry["value"]), F.concat(F.lit("^("), F.try_element_at(type_pattern, name), F.lit(")$")))
        # Numbers such as 1.0 are whole as well.
        number = F.try_variant_get(entry["value"], "$", "double")
        fits = of_type(rule["type"]) | ((rule["type"] == "integer") & of_type(F.lit("number")) & (number == F.rint(number)))
        return F.when(rule.isNull(), F.concat(F.lit("unknown argument "), entry["key"])).when(~fits, F.concat(F.lit("wrong type of "), entry["key"]))

    names = F.transform(given, lambda e: e["key"])
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["parameter"]))
    found = F.concat(F.transform(missing, lambda p: F.concat(F.lit("missing argument "), p["parameter"])), F.array_compact(F.transform(given, of_given)))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.array_sort(found))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call and each result: conv_id, step, turn, kind, call_id, problems, message.

    ``calls``: conv_id, turn, call_id, after_id (the call whose result it uses, or null), name,
    arguments (JSON text).  ``results``: conv_id, turn, call_id, content.  ``schemas``: name,
    parameter, type (JSON schema), required.  Sorted by (conv_id, step, turn), every call stands
    before its results and after those it uses.

    Messages are never dropped: ``problems`` names calls without a result, results without a call
    (step null), ids that an earlier call has, calls in a cycle, and arguments that do not fit.
    Null ids link with nothing, and calls in a cycle have no step.  A name or parameter that the schemas repeat counts once.
    Other columns are ignored; empty tables give no rows.
    """
    ids = ["conv_id", "call_id"]
    calls = calls.select(*ids, "turn", "after_id", "name", "arguments")
    results = results.select(*ids, "turn", "content")
    firsts = stored(calls.where("conv_id is not null and call_id is not null").groupBy(*ids).agg(F.min(F.struct("turn", "after_id", "name", "arguments")).alias("first")), "first-calls")
    levels = _levels(firsts.select(*ids, "first.after_id"))
    answered = results.select(*ids).distinct().withColumn("answered", F.lit(True))
    parameters = schemas.groupBy("name", "parameter").agg(F.min(F.struct("type", "required")).alias("rule"))
    parameters = parameters.groupBy("name").agg(F.collect_list(F.struct("parameter", "rule.type", "rule.required")).alias("parameters"))

    arguments = F.try_parse_json("arguments")
    is_first = F.struct("turn", "after_id", "name", "arguments").eqNullSafe(F.col("first"))
    problems = F.concat(
        _argument_problems(arguments, F.col("parameters")),
        F.array_compact(
            F.array(
                F.when(F.col("answered").isNull(), "no result"),
                F.when(F.col("first").isNull(), "no id").when(~is_first, "repeated id"),
                F.when(F.col("in_cycle"), "depends on itself"),
            )
        ),
    )
    message = F.to_json(F.struct(F.coalesce(arguments, F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"), F.col("call_id").alias("id"), "name"))
    call_rows = (
        calls.join(firsts.select(*ids, "first"), ids, "left")
        .join(levels, ids, "left")
        .join(answered, ids, "left")
        .join(parameters, "name", "left")
        .select("conv_id", (F.col("level") * 2).alias("step"), "turn", F.lit("call").alias("kind"), "call_id", problems.alias("problems"), message.alias("message"))
    )
    result_rows = results.join(levels, ids, "left").select(
        "conv_id",
        (F.col("level") * 2 + 1).alias("step"),
        "turn",
        F.lit("result").alias("kind"),
        "call_id",
        F.when(F.col("in_cycle").isNull(), F.array(F.lit("no call"))).otherwise(F.array().cast("array<string>")).alias("problems"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"))).alias("message"),
    )
    return call_rows.unionByName(result_rows)
