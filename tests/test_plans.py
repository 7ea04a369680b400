"""Plan validation and the feature steps a plan describes. Plan bodies are made up for the test."""

from __future__ import annotations

import json
from tablelab.plans.validate import plan_error, validate_plans


def test_plan_checks_in_order():
    assert plan_error("features", json.dumps({"binning": [], "reasoning": "x"})) is None
    assert plan_error("features", 'Here it is: {"binning": []}') == "parse"
    assert plan_error("features", '{"binning": []} trailing') == "parse"
    assert plan_error("features", '{"binning": [') == "parse"
    assert plan_error("features", "[1, 2]") == "parse"
    assert plan_error("features", json.dumps({"colour": 1})) == "unknown_key"
    assert plan_error("modeling", json.dumps({"model_types": ["ridge", "warp_drive"]})) == "unknown_model"
    assert plan_error("modeling", json.dumps({"model_types": ["ridge"], "oops": 1})) == "unknown_key"
    assert plan_error("preprocessing", json.dumps({})) is None


def test_validate_plans_table(spark):
    rows = [(1, "features", '{"binning": []}'), (2, "modeling", '{"model_types": ["svr"]}'), (3, "modeling", "{"),
            (4, "preprocessing", '{"numerical_scaling": {"method": "standard"}, "x": 1}')]
    df = spark.createDataFrame(rows, "plan_id long, kind string, body string")
    got = {r["plan_id"]: (r["valid"], r["error"]) for r in validate_plans(df).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "parse"), 4: (False, "unknown_key")}
