"""Linking, ordering, checking and writing of tool calls in made-up conversations."""

from __future__ import annotations

import json

import pytest

from kestrel.llm.tool_calls import check_arguments, format_conversations

TURNS = "conv_id long, turn int, role string, text string, step int"
CALLS = "conv_id long, turn int, call_id string, tool string, arguments string, after array<string>"
RESULTS = "call_id string, content string, turn int"
TOOLS = "tool string, parameter string, type string, required boolean"
SCHEMA = {"q": ("string", True), "n": ("integer", False)}


@pytest.mark.parametrize(
    "arguments, text, wrong",
    [
        ('{"q": "é", "n": 3}', '{"n":3,"q":"é"}', []), (None, "{}", ["missing q"]), ("", "{}", ["missing q"]),
        ('{"q": 1, "n": true, "z": null}', '{"n":true,"q":1,"z":null}', ["n is not of type integer", "q is not of type string", "unexpected z"]),
        ("[1]", "[1]", ["arguments are not an object"]), ("{", "{}", ["arguments are not JSON"]), ('{"q": NaN}', "{}", ["arguments are not JSON"]),
        ("[" * 100_000, "{}", ["arguments are not JSON"]), ('{"q": "\\ud800"}', "{}", ["arguments are not JSON"]),
    ],
)
def test_arguments(arguments, text, wrong):
    assert check_arguments(arguments, SCHEMA) == (text, wrong)


def test_messages_are_linked_and_ordered(spark):
    # Made-up chat: "c" uses "a" and "b", "b" uses "a"; "x" and "y" wait for each other; "d" uses an earlier turn.
    turns = [(1, 0, "user", 'Say "hi"', 7), (1, 1, "assistant", None, 7), (1, 2, "assistant", "é", 7), (2, None, None, None, 7)]
    calls = [
        (1, 1, "c", "find", '{"q":"3"}', ["a", "b", None]), (1, 1, "a", "find", '{"q":"1"}', None), (1, 1, "b", "find", "{}", ["a"]),
        (1, 1, "x", "now", None, ["y"]), (1, 1, "y", "now", None, ["x"]), (1, 2, "d", "gone", "{}", ["a", "nowhere"]),
        (1, 1, "a", "find", '{"q":"1"}', None), (1, 1, None, "find", None, None), (2, None, "e", None, None, []),
    ]
    results = [("a", "one", 1), ("a", "one", 1), ("c", "three", 1), ("lost", None, 1), (None, "none", 1)]
    tools = [("find", "q", "string", True), ("now", None, None, None)]
    got = format_conversations(
        spark.createDataFrame(turns, TURNS), spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS),
        spark.createDataFrame(tools, TOOLS),
    ).collect()
    by_call = {(r.kind, r.call_id): r for r in got if r.call_id}
    assert {k[1]: r.step for k, r in by_call.items() if k[0] == "1 call"} == {"a": 1, "b": 2, "c": 3, "x": None, "y": None, "d": 1, "e": 1}
    assert by_call["1 call", "a"].errors == [] and by_call["2 result", "a"].step == 1
    assert by_call["1 call", "b"].errors == ["missing q", "no result"]
    assert by_call["1 call", "x"].errors == ["no result", "circular dependency"]
    assert by_call["1 call", "d"].errors == by_call["1 call", "e"].errors == ["unknown tool", "no result"]
    assert by_call["2 result", "lost"].errors == ["no call"] and len(got) == len(turns) + 8 + 4
    without_id = sorted((r.kind, r.conv_id, r.step, r.errors) for r in got if r.kind != "0 text" and not r.call_id)
    assert without_id == [("1 call", 1, 1, ["missing q", "no id"]), ("2 result", None, None, ["no id"])]
    for r in got:
        message = json.loads(r.message)
        assert r.message == json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert by_call["1 call", "c"].message == '{"arguments":{"q":"3"},"id":"c","role":"call","tool":"find"}'


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], s) for s in (TURNS, CALLS, RESULTS, TOOLS)]
    assert format_conversations(*empty).count() == 0
