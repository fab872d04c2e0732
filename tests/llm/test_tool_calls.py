import json

from tablero.llm.tool_calls import canonical, link_tool_calls, schema_errors

SCHEMA = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string"
TOOLS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                 "properties": {"a": {"type": "number", "minimum": 0}, "b": {"type": "integer"}}}}


def test_canonical_json():
    assert canonical({"b": 1.0, "a": [True, None, "é"]}) == '{"a":[true,null,"é"],"b":1}'
    assert canonical({"x": "\ud800"}) == '{"x":"\\ud800"}'


def test_schema_errors():
    assert schema_errors({"a": 1, "b": 2.0}, TOOLS["add"]) == []
    assert schema_errors({"a": -1, "b": True, "c": 0}, TOOLS["add"]) == [
        "$.a: out of range", "$.b: not of type integer", "$.c: unknown"]
    assert schema_errors({"a": {"$result": "x"}}, TOOLS["add"]) == []
    assert schema_errors({}, TOOLS["add"]) == ["$.a: missing"]


def test_links_orders_and_checks_calls(spark):
    # Chat turns and calls are made up for the test.
    def use(call):
        return json.dumps({"a": {"$result": call}})
    rows = [(1, 5, "assistant", "", "c", "add", use("b")), (1, 3, "assistant", "", "b", "add", use("a")),
            (1, 1, "assistant", "", "a", "add", '{"b": 2, "a": 1.0}'), (1, 2, "tool", "3", "a", None, None),
            (1, 4, "tool", "é", "b", None, None), (1, 6, "tool", "5", "c", None, None),
            (1, 9, "tool", "late copy", "a", None, None), (1, 9, "assistant", "", "a", "add", "{}"),
            (2, 1, "assistant", "", "a", "add", use("b")), (2, 2, "assistant", "", "b", "add", use("a")),
            (3, 1, "assistant", "", "a", "add", '{"a": NaN}'), (3, 2, "assistant", "", "b", "mul", "{}"),
            (3, 3, "assistant", "", "d", "add", use("nowhere")), (3, 4, "tool", "x", "orphan", None, None),
            (3, 5, "user", "hello", None, None, None), (None, 1, "assistant", "", "a", "add", "{}")]
    found = {(r.conv_id, r.call_id): r for r in
             link_tool_calls(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()}
    assert len(found) == 8
    assert [found[1, c].step for c in "abc"] == [0, 1, 2] and all(found[1, c].valid for c in "abc")
    assert found[1, "a"].line == '{"arguments":{"a":1,"b":2},"id":"a","name":"add","result":"3"}'
    assert found[2, "a"].step is None and found[2, "a"].errors == ["no result", "needs itself"]
    assert found[3, "a"].errors == ["arguments are not JSON", "no result"]
    assert found[3, "b"].errors == ["unknown tool", "no result"]
    assert found[3, "d"].errors == ["no result", "needs an unknown call"]
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0
