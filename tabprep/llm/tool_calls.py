"""Link tool calls of conversations to their results and order them.

Calls and results meet by identifier, arguments are checked against the tool's
schema, and every call becomes one line of canonical JSON: sorted keys, no
white space, each number in one form.  A call may need results of others: it
comes after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.ranking import positional_rank
from tabprep.session import ensure_checkpoint_dir, scratch_dir, stored

#: JSON schema types by the type names that Spark gives to parsed JSON values.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
              "array": "ARRAY.*", "object": "OBJECT.*"}
#: A JSON text falls into strings, numbers and what lies between them.
JSON_PARTS = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[-0-9][-+.0-9eE]*|[^"0-9-]+|.)'
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
#: Begins a string that stands for a number while keys are sorted.
AS_TEXT = "\1"


def parse_value(text: str | Column) -> Column:
    """The value of a text that is exactly one JSON value, else null.  Spark ignores what follows a
    value; so the text is read in a list, before its own hash."""
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    read = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(read, "$[1]", "bigint") == mark) & F.try_variant_get(read, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(read, "$[0]", "variant"))


def canonical_number(number: Column) -> Column:
    """One text for each number: 1e2, 100.0 and 100 are 100.  Integers keep all digits.  What has over
    ten decimals or is below 1e-5 or above 1e28 is written as a double."""
    exact, double = number.try_cast("decimal(38,10)"), number.try_cast("double")
    plain = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")
    return (F.when(number.rlike("^-?[0-9]+$"), F.when(number == "-0", "0").otherwise(number))
            .when(double == 0, "0").when((exact.cast("double") == double) & (F.abs(double) >= 1e-5), plain)
            .otherwise(double.cast("string")))


def canonical_json(text: str) -> Column:
    """A JSON value with sorted keys, no white space and canonical numbers; any other text as a
    JSON string.  Numbers are texts while Spark sorts the keys, so that none is rounded."""
    raw = F.col(text)
    parts = F.transform(F.regexp_extract_all(raw, F.lit(JSON_PARTS), F.lit(1)), lambda part: F.when(
        part.rlike(JSON_NUMBER), F.concat(F.lit('"\\u0001'), canonical_number(part), F.lit('"'))).otherwise(part))
    free = (F.instr(raw, AS_TEXT) == 0) & (F.instr(raw, "\\u0001") == 0)
    sorted_keys = F.regexp_replace(F.to_json(parse_value(F.array_join(parts, ""))), r'"\\u0001([^"]*)"', "$1")
    value = parse_value(raw)
    return (F.when(value.isNull(), F.to_json(raw.cast("variant"))).when(free, sorted_keys).otherwise(F.to_json(value)))


def argument_errors(arguments: str, tool: str, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, in a fixed order (right: nothing).

    ``schemas`` holds for each tool ``properties`` (name to ``{"type": ...}``)
    and ``required`` names, as in JSON Schema.
    """
    parsed = parse_value(arguments)
    names = F.coalesce(F.json_object_keys(arguments), F.array().cast("array<string>"))
    errors = F.when(parsed.isNull(), F.array(F.lit("not JSON")))
    errors = errors.when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.array(F.lit("not an object")))
    for name, schema in schemas.items():
        properties, found = schema.get("properties", {}), []
        for field in schema.get("required", []):
            found.append(F.when(~F.array_contains(names, field), F.lit(f"missing {field}")))
        for field, rule in properties.items():
            kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{field}']", "variant"))
            right = kind.rlike(f"^({JSON_TYPES[rule['type']]})$")
            found.append(F.when(F.array_contains(names, field) & ~F.coalesce(right, F.lit(False)),
                                F.lit(f"{field} is no {rule['type']}")))
        known = F.array(*map(F.lit, properties)).cast("array<string>")
        unknown = F.transform(F.array_sort(F.array_except(names, known)), lambda n: F.concat(F.lit("unknown "), n))
        errors = errors.when(F.col(tool) == name, F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown))
    return errors.otherwise(F.array(F.lit("unknown tool")))


def dependency_levels(needs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``level`` of every ``node``: 0 if it needs nothing, else one more than the
    highest level that it needs.  ``needs`` has pairs (``node``, ``needed``) of
    existing nodes.  Nodes in or behind a cycle have no row.

    In every round a link to a node with a single open need moves on to what that
    one needs, so a chain takes as many rounds as its length has binary digits.
    Only where nodes wait for several others that wait for several themselves
    does a round settle one level.
    """
    ensure_checkpoint_dir(needs.sparkSession)
    most = nodes.count()
    zero = F.lit(0).cast("long")
    # ``level`` is the least that the node can have.  Every node has a row that is not open.
    links = needs.select("node", "needed", F.lit(1).cast("long").alias("steps"), zero.alias("level"),
                         F.lit(True).alias("open")).union(
        nodes.select("node", F.lit(None).cast("string"), zero, zero, F.lit(False))).distinct().checkpoint()
    while True:
        state = links.groupBy("node").agg(F.max("level").alias("level"), F.count_if("open").alias("n_open"),
                                          F.max(F.when(F.col("open"), F.struct("needed", "steps"))).alias("next"))
        known = state.where("n_open <= 1").select(
            F.col("node").alias("needed"), F.col("level").alias("below"), "next", F.lit(True).alias("met"))
        met, steps = F.col("met").isNotNull(), F.col("steps") + F.coalesce("next.steps", zero)
        # A way of as many steps as there are nodes runs in a cycle: it stays open and leads nowhere.
        further = F.when(steps < most, F.col("next.needed"))
        moved = links.where("needed is not null").join(known.hint("shuffle_hash"), "needed", "left").select(
            "node", F.when(met, further).otherwise(F.col("needed")).alias("needed"), steps.alias("steps"),
            F.when(met, F.greatest("level", F.col("steps") + F.col("below"))).otherwise(F.col("level")).alias("level"),
            (F.col("open") & ~(met & F.col("next").isNull())).alias("open"), met.alias("met"))
        # Rows that lead nowhere would all meet in one task of the join.
        moved = moved.unionByName(links.where("needed is null").withColumn("met", F.lit(False)))
        links = moved.groupBy("node", "needed", "open").agg(
            F.max("steps").alias("steps"), F.max("level").alias("level"), F.max("met").alias("met")).checkpoint()
        if links.where("met").isEmpty():
            return state.where("n_open = 0").select("node", F.col("level").cast("int").alias("level"))
        links = links.drop("met")


def _numbered(rows: DataFrame, work: str) -> DataFrame:
    """``rows`` with their ``occurrence``, from 0, among those of the same ``name``, by turn.  Only names
    that are repeated need a sort."""
    repeated = stored(rows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"), work)
    first = F.lit(0).cast("long").alias("occurrence")
    if repeated.isEmpty():
        return rows.select("*", first)
    more = positional_rank(rows.join(repeated, "name", "left_semi"), ["turn", "text"], by=["name"], rank_col="occurrence")
    return rows.join(repeated, "name", "left_anti").select("*", first).unionByName(more)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result without a call, in an order that respects needs.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments``
    (JSON text) and ``needs`` (identifiers); ``results`` has ``conv_id``,
    ``turn``, ``call_id`` and ``content``; other columns are ignored.  A call
    without an identifier gets one from its turn; a result without one is dropped.  Where a
    conversation repeats an identifier, its k-th call belongs to its k-th result, and
    ``occurrence`` is k, from 0.  ``status`` is "linked", "unanswered" or, for a result without a
    call, "no call".  A need means the first call of that identifier; needs that name no call of
    the conversation are ignored.  ``position`` counts from 0 in each conversation by level, turn and
    identifier; calls in a cycle have no ``level`` and come last.  ``line`` holds arguments that are
    not JSON as text.
    """
    work = scratch_dir(calls.sparkSession, "tool-calls")
    # Conversation numbers have no colon, so the pair can be told from the text.
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    named = F.coalesce("call_id", F.concat(F.lit("turn-"), F.col("turn").cast("string")))
    calls = calls.select("conv_id", named.alias("call_id"), F.concat_ws(":", conversation, named).alias("name"), "turn",
                         "tool", F.col("arguments").alias("text"), "needs")
    results = results.where("call_id is not null").select(
        "conv_id", "call_id", F.concat_ws(":", conversation, "call_id").alias("name"), "turn", F.col("content").alias("text"))
    sides = [_numbered(rows, f"{work}/repeated-{i}").select("name", "occurrence", F.struct(
        *[c for c in rows.columns if c != "name"]).alias(side)) for i, (rows, side) in enumerate(((calls, "call"), (results, "result")))]
    linked = sides[0].join(sides[1].hint("shuffle_hash"), ["name", "occurrence"], "full_outer")
    node = lambda name, occurrence: F.concat_ws("\n", name, occurrence.cast("string"))
    linked = stored(linked.select(
        node(F.col("name"), F.col("occurrence")).alias("node"), F.coalesce("call.conv_id", "result.conv_id").alias("conv_id"),
        F.coalesce("call.call_id", "result.call_id").alias("call_id"), "occurrence",
        F.coalesce("call.turn", "result.turn").alias("turn"), "call.needs",
        F.when(F.col("call").isNull(), "no call").when(F.col("result").isNull(), "unanswered").otherwise("linked").alias("status"),
        F.col("call.tool").alias("tool"), F.col("call.text").alias("arguments"), F.col("result.text").alias("content")),
        f"{work}/linked")

    existing = linked.where("status <> 'no call'").select("node")
    needs = (linked.select("node", "conv_id", F.explode("needs").alias("other")).where("other is not null")
             .select("node", node(F.concat_ws(":", conversation, "other"), F.lit(0)).alias("needed"))
             .join(existing.select(F.col("node").alias("needed")).hint("shuffle_hash"), "needed", "left_semi"))
    # Only identifiers are sorted; the texts move once more, to their positions.
    order = linked.select("node", "conv_id", "turn", "call_id", "occurrence").join(
        dependency_levels(needs, existing).hint("shuffle_hash"), "node", "left")
    order = positional_rank(order, [F.col("level").asc_nulls_last(), F.col("turn").asc_nulls_last(), "call_id", "occurrence"],
                            by=["conv_id"], rank_col="position").select("node", "level", "position")
    rows = linked.join(order.hint("shuffle_hash"), "node")
    others = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    line = F.when(F.col("arguments").isNull(), others).otherwise(
        F.concat(F.lit('{"arguments":'), canonical_json("arguments"), F.lit(","), F.substring(others, 2, 1 << 30)))
    errors = F.when(F.col("status") != "no call", argument_errors("arguments", "tool", schemas))
    return rows.select("conv_id", "position", "call_id", "occurrence", "level", "turn", "status",
                       errors.alias("errors"), line.alias("line"))
