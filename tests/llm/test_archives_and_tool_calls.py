import gzip
import hashlib
import json

from pyspark.sql import functions as F

from flightops.llm.tool_calls import link_tool_calls, problems_of
from flightops.llm.warc import normalise_archives, read_records, write_archives
from flightops.session import scratch_path


def test_archives_round_trip(spark):
    # The pages are made up for the test.
    pages = [(1, "u", "x" * 1000), (2, None, "x" * 1000), (3, "u v", "é\r\n\r\n" * 300), (4, "u", None), (5, "u", "x")]
    path = scratch_path(spark, "archive-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{path}/whole")
    index = normalise_archives(spark, f"{path}/whole", f"{path}/records")
    got = {r["page_id"]: tuple(r)[1:] for r in read_records(index).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        kind = ("revisit", 2) if page == 1 else ("response", None)
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    one = index.where(F.col("record_id") == "<urn:page:3>").first()
    with open(one["file"].removeprefix("file:"), "rb") as stream:
        stream.seek(one["offset"])
        assert gzip.decompress(stream.read(one["length"])).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_calls_are_linked_checked_and_ordered(spark):
    # The calls are made up for the test.
    calls = [(1, f"c{i}", i, "add", '{"b": 2, "a": 1}', f"c{i - 1}" if i else None) for i in range(9)] + [
        (2, "x", 0, "add", '{"a": "1"}', "y"), (2, "y", 1, "none", "no json", "x"), (2, None, 1, "add", "{}", None)]
    results = [(1, "c0", "3"), (2, "x", None), (3, "c0", "stray")]
    schema = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}, "required": ["a", "b"]}}
    rows = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string,"
                                     " parent_id string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), schema).collect()}
    assert len(rows) == 11
    assert [rows[1, f"c{i}"]["depth"] for i in range(9)] == list(range(9))
    assert rows[1, "c0"]["problems"] == [] and rows[1, "c1"]["problems"] == ["no result"]
    assert rows[1, "c0"]["json"] == '{"arguments":{"a":1,"b":2},"id":"c0","name":"add","result":"3"}'
    assert rows[2, "x"]["problems"] == ["b is missing", "a is no integer", "calls need each other"]
    assert rows[2, "y"]["problems"][0] == "unknown tool" and json.loads(rows[2, "y"]["json"])["arguments"] is None


def test_arguments_are_checked_at_every_level():
    schema = {"type": "object", "required": ["to"], "properties": {
        "to": {"type": "array", "minItems": 1, "items": {"type": "string", "maxLength": 3}},
        "note": {"type": ["string", "null"]}, "nothing": {"type": "null"}, "level": {"enum": [1, "high"]},
        "size": {"type": "integer", "minimum": 2},
        "place": {"type": "object", "properties": {"row": {"type": "integer"}}, "required": ["row"]}, "any": {}}}
    assert problems_of({"to": ["a"], "note": None, "nothing": None, "level": "high", "size": 2.0,
                        "place": {"row": 1}, "any": {"x": [1]}}, schema) == []
    assert problems_of({"to": [], "note": 1, "nothing": 0, "level": True, "size": 1, "place": {"column": 1},
                        "more": 1}, schema) == [
        "level is none of the allowed values", "more is unknown", "note is no string or null", "nothing is no null",
        "place.row is missing", "place.column is unknown", "size breaks minimum 2", "to breaks minItems 1"]
    assert problems_of({"to": ["long", 1]}, schema) == ["to[0] breaks maxLength 3", "to[1] is no string"]
    assert problems_of({"x": 1}, {}) == ["x is unknown"]
    assert problems_of({"x": 1}, {"additionalProperties": {}}) == []
    assert problems_of({"x": 1}, {"additionalProperties": {"type": "string"}}) == ["x is no string"]
