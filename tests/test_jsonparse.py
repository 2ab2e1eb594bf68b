"""Which JSON texts count as malformed."""

from __future__ import annotations

from tablecraft.operators.jsonparse import parse_json_column
from tablecraft.sources.schemas import EDIT_BODY


def test_only_whole_objects_with_fitting_types_are_parsed(spark):
    good = ['{"channel":"c"}', ' {"channel":null, "geocoding":{"city":"x","latitude":1.5}} \n', "{}", '{"other":[1,{"a":2}],"delta":3}', '{"channel":"\\"flag\\":5}"}', '{"comment":"} ] x"}']
    # Deliberately malformed texts, made up for this test.
    bad = ['{"channel":"c"} trailing', '{"channel":"c"} {"delta":1}', '{"channel":"c"},{"delta":1}', '{"channel":5}', '{"geocoding":{"city":7}}', '{"delta":"3"}', '{"isRobot":"true"}', "[1]", "7", "", '{"channel":', "null", '{"a":1}] junk', '{"a":1}]} junk', '{"channel":"c"},{"__seal":1}]} x', '{"a":1},', ',{"a":1}', '{"\\u0063hannel":5}', '{"channel" : true}']
    rows = parse_json_column(spark.createDataFrame([(t,) for t in good + bad], "body string"), "body", EDIT_BODY).collect()
    assert {r.body for r in rows if r.corrupt_record is None} == set(good)
    assert all(r.corrupt_record == r.body and r.parsed is None for r in rows if r.body in bad)
