"""Linked tool calls of a made-up chat, with each fault once."""

import json

from labflow.llm.tool_calls import call_steps, linked_tool_calls

CALLS = "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>, content string"
RESULTS = "conv_id long, turn int, call_id string, content string"
PARAMETERS = "tool string, parameter string, type string, required boolean"


def test_calls_are_ordered_checked_and_written(spark):
    calls = [
        (1, 1, "c", "add", '{"b": 2, "a": 1}', ["b", "gone"], "x"),
        (1, 2, "b", "add", '{"a": "one"}', ["a"], "x"),
        (1, 3, "a", "add", '{"a": 1, "z": 0}', None, "x"),
        (1, 9, "a", "add", "{}", None, "x"),
        (2, 1, "a", "add", "no json", ["b"], "x"),
        (2, 2, "b", "other", "{}", ["a"], "x"),
        (None, 1, "a", "add", "{}", None, "x"),
    ]
    results = [(1, 4, "a", "done"), (1, 5, "b", '{"y":1,"x":2}'), (1, 6, "c", None), (2, 3, "q", "7")]
    parameters = spark.createDataFrame([("add", "a", "BIGINT", True), ("add", "b", "BIGINT", False)], PARAMETERS)
    frames = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    got = {(r.conv_id, r.call_id): r for r in linked_tool_calls(*frames, parameters).collect()}
    assert {k: r.step for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None, (2, "q"): None
    }
    assert {k: r.faults for k, r in got.items()} == {
        (1, "a"): ["undeclared:z"], (1, "b"): ["type:a"], (1, "c"): [],
        (2, "a"): ["cycle", "no_result", "not_json"], (2, "b"): ["cycle", "no_result", "unknown_tool"], (2, "q"): ["no_call"],
    }
    assert got[1, "b"].json == '{"arguments":{"a":"one"},"id":"b","result":{"x":2,"y":1},"tool":"add"}'
    assert json.loads(got[1, "a"].json)["result"] == "done"
    assert json.loads(got[1, "c"].json)["arguments"] == {"a": 1, "b": 2}
    empty = linked_tool_calls(frames[0].limit(0), frames[1].limit(0), parameters.limit(0))
    assert empty.count() == 0


def test_steps_of_long_chains_junctions_and_circles(spark):
    needs = {0: [], 100: [99], 50: [49, 3], 200: [100, 50, 0], 201: [200], 202: [201, 200], 300: [302], 301: [300], 302: [301], 303: [302], 304: [303, 0]}
    needs |= {i: [i - 1] for i in range(1, 100) if i != 50}

    def longest(call, above=()):
        if call in above:
            return None
        below = [longest(n, (*above, call)) for n in needs[call]]
        return None if None in below else max(below, default=-1) + 1

    calls = [(conv, str(call), [*map(str, own), "gone"]) for conv in (1, 2) for call, own in needs.items()]
    got = call_steps(spark.createDataFrame(calls, "conv_id long, call_id string, needs array<string>")).collect()
    expected = {(conv, str(call)): longest(call) for conv in (1, 2) for call in needs}
    assert len(got) == len({(r.conv_id, r.call_id) for r in got})
    assert {(r.conv_id, r.call_id): r.step for r in got} == {k: v for k, v in expected.items() if v is not None}


def test_values_that_fit_a_declared_type(spark):
    declared = [("t", "share", "DOUBLE", True), ("t", "note", "STRING", False), ("t", "tags", "ARRAY<STRING>", False), ("t", "any", "OBJECT", False)]
    arguments = {
        "a": '{"share": 1, "note": null, "tags": ["x"], "any": {"k": [1]}}', "b": '{"share": 0.5}',
        "c": '{"share": null, "tags": [1], "any": []}', "d": '{"share": 1e300, "note": 5}',
    }
    calls = spark.createDataFrame([(1, 1, k, "t", v, None) for k, v in arguments.items()], "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, k, "1") for k in arguments], RESULTS)
    got = {r.call_id: r.faults for r in linked_tool_calls(calls, results, spark.createDataFrame(declared, PARAMETERS)).collect()}
    assert got == {"a": [], "b": [], "c": ["type:any", "type:share", "type:tags"], "d": ["type:note"]}


def test_very_long_arguments(spark):
    text = "word " * 400_000
    calls = spark.createDataFrame([(1, 1, "a", "t", json.dumps({"x": text}), None, "extra")], CALLS)
    results = spark.createDataFrame([(1, 2, "a", text)], RESULTS)
    row = linked_tool_calls(calls, results, spark.createDataFrame([("t", "x", "STRING", True)], PARAMETERS)).first()
    assert row.faults == [] and json.loads(row.json) == {"arguments": {"x": text}, "id": "a", "result": text, "tool": "t"}
