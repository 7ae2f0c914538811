"""Physical plans keep the shapes the operators are built for."""

import datetime as dt

from pyspark.sql import functions as F

from tablekit.operators import dml
from tablekit.operators import joins as jn
from tablekit.operators import layout as lo
from tablekit.operators import predicates as pr
from tablekit.operators.partitions import task_count
from tablekit.plans.activity import goods_bought_together


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_limit_runs_before_the_shuffle(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 1000).alias("v"), "id")
    plan = _plan(jn.rank_within(df, ["g"], [("v", "desc"), "id"], 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cobucketed_tables_join_and_group_without_exchange(spark, scratch):
    a = spark.range(3000).select((F.col("id") % 97).alias("k"), "id")
    b = spark.range(97).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    ta = lo.write_bucketed(a.repartition(4, "k"), "plan_shape_a", f"{scratch}/a", ["k"], 4)
    tb = lo.write_bucketed(b.repartition(4, "k"), "plan_shape_b", f"{scratch}/b", ["k"], 4)
    assert "Exchange" not in _plan(ta.join(tb.hint("merge"), "k"))
    assert "Exchange" not in _plan(ta.groupBy("k").count())


def test_period_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/d"
    spark.range(400).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d")).write.parquet(path)
    df = spark.read.parquet(path).where(pr.in_period("d", "month", dt.date(2024, 2, 1)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(d), GreaterThanOrEqual(d,2024-02-01), LessThan(d,2024-03-01)]" in plan


def test_band_join_is_an_equi_join(spark):
    t0 = dt.datetime(2024, 1, 1)
    l = spark.createDataFrame([(1, t0 + dt.timedelta(hours=h)) for h in range(50)], "g int, t timestamp_ntz")
    r = spark.createDataFrame([(1, t0 + dt.timedelta(hours=h)) for h in range(0, 50, 3)], "g int, p timestamp_ntz")
    plan = _plan(jn.band_join(l, r, ["g"], F.col("t") - F.expr("INTERVAL 1 DAY"), F.col("t"), "p"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_goods_pairs_spread_by_the_number_of_lines(spark, scratch):
    rows = spark.range(5_000_001).select((F.col("id") % 2_000_000).alias("order_id"), (F.col("id") % 5).alias("goods_id"))
    rows.write.parquet(f"{scratch}/purchase_lines.parquet")
    assert task_count(rows) == 11 and task_count(rows.limit(9)) == spark.sparkContext.defaultParallelism
    plan = goods_bought_together(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert ", 11), REPARTITION_BY_NUM" in plan and ", 22), REPARTITION_BY_NUM" in plan


def test_key_rules_spread_by_rows_and_join_nothing(spark):
    rows = spark.range(5_000_001)
    assert ", 11), REPARTITION_BY_NUM" in _plan(dml.unique_violations(rows, ["id"]))
    absent = dml.reference_violations(rows, "id", spark.range(5_000_000).union(spark.range(7)), "id")
    assert "Join" not in _plan(absent)
    assert [tuple(r) for r in absent.collect()] == [("5000000", 1)]
