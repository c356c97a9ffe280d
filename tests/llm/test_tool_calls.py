import json
import random

from scorewright.llm.tool_calls import call_depths, link_tool_calls

CALLS = "conv_id long, turn int, call_id string, after_ids array<string>, tool string, arguments string, answered int"
SCHEMAS = [("find", "q", "string", True), ("find", "n", "integer", False), ("sum", "x", "number", True), ("sum", "deep", "object", None), ("now", None, None, None), (None, "q", "string", True)]


def link(spark, calls, results):
    tables = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string")
    return link_tool_calls(*tables, spark.createDataFrame(SCHEMAS, "tool string, parameter string, type string, required boolean"))


def test_calls_are_linked_checked_ordered_and_written(spark):
    calls = [  # made-up calls, some faulty on purpose
        (1, 0, "a", None, "find", '{"q": "x", "n": 3}', 0),
        (1, 2, "b", ["a"], "find", '{"n": "3", "zoom": 1}', 0),
        (1, 4, "c", ["b", "a", None], "sum", '{"x": 1.50, "deep": {"b": [1, null], "a": "é"}}', 0),
        (1, 6, "d", ["gone"], "draw", "{}", 0),
        (1, 8, "e", None, "sum", "{broken", 0),
        (1, 9, "f", None, "sum", "[1]", 0),
        (1, 9, "g", None, "sum", None, 0),
        (None, None, None, None, None, None, None),
    ]
    rows = link(spark, calls, [(1, "a", "one"), (1, "a", "two"), (1, "c", None), (1, "lost", "who?"), (None, None, "?"), (2, "b", "elsewhere")]).collect()
    found = {}
    for r in rows:
        found.setdefault(r.call_id, []).append(r)
    assert [found[c][0].depth for c in "abcde"] == [0, 1, 2, 0, 0]
    assert {c: found[c][0].errors for c in "abcdefg"} == {
        "a": [], "b": ["missing q", "unexpected zoom", "wrong type n"], "c": [], "d": ["unknown tool"],
        "e": ["arguments are no JSON object"], "f": ["arguments are no JSON object"], "g": ["arguments are no JSON object"],
    }
    assert [len(found[c]) for c in "abc"] == [2, 1, 1] and [found[c][0].answered for c in "abc"] == [True, False, True]
    assert found["c"][0].message == '{"call":{"arguments":{"deep":{"a":"é","b":[1,null]},"x":1.5},"id":"c","name":"sum"}}'
    assert json.loads(found["e"][0].message)["call"]["arguments"] == "{broken"
    assert sum(r.errors == ["no call"] for r in rows) == 3 and len(rows) == 12


def test_depths_of_long_chains_and_circles(spark):
    calls = [(1, i, f"c{i}", [f"c{i - 1}"] if i else None, None, None, 0) for i in range(70)]
    calls += [(1, 0, "x", ["z"], None, None, 0), (1, 0, "y", ["x"], None, None, 0), (1, 0, "z", ["y"], None, None, 0), (1, 0, "after", ["x"], None, None, 0)]
    found = {r.call_id: r.depth for r in call_depths(spark.createDataFrame(calls, CALLS)).collect()}
    assert found == {f"c{i}": i for i in range(70)} | dict.fromkeys(("x", "y", "z", "after"))


def depths_by_hand(calls):
    """Longest chain before each call by plain recursion; None in and after circles."""
    needs = {}
    for conv, _, call, after, *_ in calls:
        needs.setdefault((conv, call), set()).update((conv, a) for a in after or ())

    def depth(key, seen):
        if key in seen:
            return None
        before = [depth(k, seen | {key}) for k in needs[key] if k in needs]
        return None if None in before else max((d + 1 for d in before), default=0)

    return {key: depth(key, frozenset()) for key in needs}


def test_calls_with_common_ids_stay_in_their_conversation(spark):
    pick = random.Random(2)
    calls = [(1, 0, "call_0", None, "now", "{}", 0), (2, 0, "call_0", None, "now", '{"x": 1}', 0), (None, 0, "call_0", [], "now", "{}", 0)]
    rows = link(spark, calls, [(1, "call_0", "one"), (2, "call_0", "two"), (None, "call_0", "three")]).collect()
    found = {r.conv_id: (json.loads(r.message)["result"], r.errors) for r in rows}
    assert len(rows) == 3 and found == {1: ("one", []), 2: ("two", ["unexpected x"]), None: ("three", [])}
    graph = [(1, 0, "a", None), (1, 1, "b", ["a"]), (1, 2, "c", ["a"]), (1, 3, "d", ["b", "c"]), (2, 0, "d", ["a"])]
    for conv in range(3, 9):  # calls that need up to three others, earlier ones or, rarely, any
        for i in range(12):
            after = [f"k{pick.randrange(i or 1)}" for _ in range(pick.randint(0, 3))] if i else []
            graph.append((conv, i, f"k{i}", after + [f"k{pick.randrange(12)}"] * (pick.random() < 0.04)))
    calls = [(*g, None, None, 0) for g in graph]
    depths = {(r.conv_id, r.call_id): r.depth for r in call_depths(spark.createDataFrame(calls, CALLS)).collect()}
    assert depths == depths_by_hand(calls) and depths[1, "d"] == 2 and depths[2, "d"] == 0


def test_empty_tables_and_no_python(spark):
    linked = link(spark, [], [])
    assert linked.count() == 0
    plan = linked._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
