"""Approximate statistics stay within their stated error; the name key folds
case, padding and underscores and runs once per distinct name."""

import bisect
import os

from tablekit.functions.names import name_key, with_name_key


def test_name_key_laws():
    # Made-up names written in different ways.
    assert name_key("  Slim_Desk   MAT ") == name_key("slim desk mat") == "slim desk mat"
    assert name_key("ＡＢＣ") == "abc"
    assert name_key(None) is None


def test_name_key_runs_on_distinct_names(spark):
    df = spark.createDataFrame([(1, "A_b"), (2, "a b"), (3, None), (4, "A_b")], "goods_id long, goods_name string")
    out = with_name_key(df)
    assert {r["goods_id"]: r["name_key"] for r in out.collect()} == {1: "a b", 2: "a b", 3: None, 4: "a b"}
    plan = out._jdf.queryExecution().executedPlan().toString()
    # The tree prints top-down: the UDF sits above the de-duplicating aggregate.
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")
