"""Linking, ordering and checking of tool calls made up for the tests."""

import json
import random

from tabprep.llm.tool_calls import canonical_json, dependency_levels, link_tool_calls

SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"]}}
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 1, "late", "add", '{"b": 1.5, "a": 1}', ["early"]), (1, 2, "early", "add", '{"a":"x","c":0}', ["gone"]),
        (1, 3, "x", "add", "{", ["y"]), (1, 4, "y", "drop", "{}", ["x"]), (1, 5, "late", "add", "{}", None),
        (1, 6, None, "add", None, None), (2, 1, "late", "add", "[1]", []),
    ], CALLS)
    results = spark.createDataFrame([(1, 9, "late", "3"), (1, 8, "late", "2"), (1, 9, "lost", "?"), (3, 1, None, "")],
                                    RESULTS)
    found = link_tool_calls(calls, results, SCHEMAS).collect()
    rows = {(r["conv_id"], r["call_id"]): r for r in found if r["occurrence"] == 0}
    assert len(found) == 8 and len(rows) == 7
    late, early = rows[1, "late"], rows[1, "early"]
    assert early["position"] < late["position"] and (early["level"], late["level"]) == (0, 1)
    assert late["line"] == '{"arguments":{"a":1,"b":1.5},"id":"late","result":"2","tool":"add"}'
    assert (late["status"], late["errors"]) == ("linked", [])
    again = next(r for r in found if r["occurrence"] == 1)
    assert again["line"] == '{"arguments":{},"id":"late","result":"3","tool":"add"}' and again["status"] == "linked"
    assert early["errors"] == ["a is no integer", "unknown c"]
    assert rows[1, "x"]["level"] is None and rows[1, "x"]["errors"] == ["not JSON"]
    assert rows[1, "y"]["errors"] == ["unknown tool"]
    assert rows[1, "lost"]["status"] == "no call" and rows[1, "turn-6"]["status"] == "unanswered"
    assert rows[2, "late"]["errors"] == ["not an object"] and rows[2, "late"]["status"] == "unanswered"
    assert link_tool_calls(calls.where("false"), results.where("false"), SCHEMAS).count() == 0


def test_canonical_json(spark):
    cases = {
        '{"b": 1e2, "a": [100.0, 100, -0, 1.50, 2.5E-1, 0.0]}': '{"a":[100,100,0,1.5,0.25,0],"b":100}',
        '{"n": 123456789012345678901234567890123456789012345}': '{"n":123456789012345678901234567890123456789012345}',
        '{"s": "1e2 \\\\ 5\\" 007", "1e2": null}': '{"1e2":null,"s":"1e2 \\\\ 5\\" 007"}',
        '[0.1234567890123, 1e-7, 1e40, true]': "[0.1234567890123,1.0E-7,1.0E40,true]", ' "x" ': '"x"',
        '{"a":1} x': '"{\\"a\\":1} x"', '{"a":1}] x': '"{\\"a\\":1}] x"', '{"a":012}': '"{\\"a\\":012}"', "": '""', "{": '"{"',
        '{"a":"\\u00015","b":5}': '{"a":"\\u00015","b":5}',
    }
    cases[json.dumps({"long": "a\\\n\"" * 50_000})] = json.dumps({"long": "a\\\n\"" * 50_000}, separators=(",", ":"))
    rows = spark.createDataFrame(list(cases.items()), "text string, expected string")
    for r in rows.withColumn("got", canonical_json("text")).collect():
        assert r["got"] == r["expected"]


def test_linking_matches_plain_python(spark):
    rng = random.Random(2)
    name = lambda: rng.choice([None, "call_0", "call_0", "call_0", "a", "b:c"])
    calls = [(rng.choice([None, 1, 2]), turn, name(), "add", json.dumps({"a": turn}), None) for turn in range(60)]
    results = [(rng.choice([None, 1, 2]), turn, name(), f"result {turn}") for turn in range(60, 110)]
    expected, sides = [], ({}, {})
    for side, rows in zip(sides, (calls, results)):
        for conv, turn, call, *rest in rows:
            if call or side is sides[0]:
                side.setdefault((conv, call or f"turn-{turn}"), []).append((turn, rest[-1] if side is sides[1] else rest[1]))
    for key in {*sides[0], *sides[1]}:
        mine, answers = (sorted(side.get(key, [])) for side in sides)
        for k in range(max(len(mine), len(answers))):
            call, answer = mine[k] if k < len(mine) else None, answers[k] if k < len(answers) else None
            expected.append((*key, k, (call or answer)[0], json.loads(call[1]) if call else None, answer and answer[1]))
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    got = [(r["conv_id"], r["call_id"], r["occurrence"], r["turn"], json.loads(r["line"]).get("arguments"),
            json.loads(r["line"]).get("result")) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    positions = [(r["conv_id"], r["position"]) for r in found]
    assert len(set(positions)) == len(positions)


def levels(spark, needs, nodes):
    pairs = spark.createDataFrame([(str(a), str(b)) for a, b in needs], "node string, needed string")
    found = dependency_levels(pairs, spark.createDataFrame([(str(n),) for n in nodes], "node string")).collect()
    assert len(found) == len({r["node"] for r in found})
    return {int(r["node"]): r["level"] for r in found}


def test_levels_match_plain_python(spark):
    rng = random.Random(4)
    needs = [(n, rng.randrange(max(0, n - 9), n)) for n in range(1, 60) for _ in range(rng.choice([0, 1, 1, 2, 3]))]
    # Cycles of three, of one and of nodes with two needs each, and nodes behind them.
    needs += [(60, 61), (61, 62), (62, 60), (63, 60), (63, 5), (64, 64), (65, 66), (65, 67), (66, 65), (66, 67),
              (67, 65), (67, 66), (68, 65), (69, 68)]
    expected = {}
    for _ in range(70):
        for n in range(70):
            own = [b for a, b in needs if a == n]
            if all(b in expected for b in own):
                expected[n] = max((expected[b] + 1 for b in own), default=0)
    assert set(expected) == set(range(60))
    assert levels(spark, needs, range(70)) == expected


def test_long_chain_takes_few_jobs(spark):
    context = spark.sparkContext
    context.setJobGroup("long-chain", "levels of a long chain")
    try:
        assert levels(spark, [(n, n - 1) for n in range(1, 150)], range(150)) == {n: n for n in range(150)}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("long-chain")) < 150
