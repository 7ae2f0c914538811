"""Orders, pages and whole-table positions on small made-up rows."""

import random

from pyspark.sql import functions as F

from tablekit.operators import ordering as od


def _rows(n=300, seed=7):
    rnd = random.Random(seed)
    # Made-up rows: a hot key, NULL keys and ties on the leading key.
    rows = []
    for i in range(n):
        k = rnd.choice([None, 1, 1, 1, 2, 3, rnd.randint(4, 40)])
        rows.append((k, i, rnd.choice([None, "a", "b", "B"])))
    return rows


def _py_key(order):
    def key(r):
        out = []
        for col, direction in order:
            v = r[col]
            if v is None:
                out.append((1, 0))
            else:
                out.append((0, v if direction == "asc" else _Neg(v)))
        return out
    return key


class _Neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def test_global_positions_match_sorted_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, id bigint, s string")
    order = [("k", "desc"), ("id", "asc")]
    got = {r["id"]: r["pos"] for r in od.global_positions(df, order, ranges=5).collect()}
    dicts = [dict(zip(["k", "id", "s"], r)) for r in rows]
    want = {r["id"]: i + 1 for i, r in enumerate(sorted(dicts, key=_py_key(order)))}
    assert got == want


def test_global_previous_matches_lag(spark):
    rows = _rows(200, 3)
    df = spark.createDataFrame(rows, "k bigint, id bigint, s string")
    order = [("k", "asc"), ("id", "asc")]
    got = {r["id"]: r["prev_id"] for r in od.global_previous(df, order, ["id"], ranges=4).collect()}
    dicts = sorted([dict(zip(["k", "id", "s"], r)) for r in rows], key=_py_key(order))
    want = {d["id"]: (dicts[i - 1]["id"] if i else None) for i, d in enumerate(dicts)}
    assert got == want


def test_keyset_page_equals_offset_page(spark):
    rows = _rows(150, 11)
    df = spark.createDataFrame(rows, "k bigint, id bigint, s string")
    order = [("k", "asc"), ("id", "desc")]
    size = 13
    all_rows = [(r["k"], r["id"]) for r in od.sort(df, order).collect()]
    for page_no in range(1, 6):
        by_offset = [(r["k"], r["id"]) for r in od.page(df, order, page_no, size).orderBy("pos").collect()]
        assert by_offset == all_rows[(page_no - 1) * size : page_no * size]
        if page_no > 1:
            last = all_rows[(page_no - 1) * size - 1]
            cursor = {"k": last[0], "id": last[1]}
            by_key = [(r["k"], r["id"]) for r in od.page_after(df, order, cursor, size).orderBy("n").collect()]
            assert by_key == by_offset


def test_ntile_groups_match_sql_ntile(spark):
    for total in [1, 4, 5, 7, 23]:
        df = spark.range(1, total + 1).withColumnRenamed("id", "pos")
        got = [r[0] for r in df.select(od.ntile_of_position(F.col("pos"), F.lit(total), 5)).collect()]
        want = [r[0] for r in spark.sql(f"SELECT ntile(5) OVER (ORDER BY id) FROM range(1, {total + 1})").collect()]
        assert got == want


def test_top_n_is_a_bounded_top_k(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 17)
    plan = od.top_n(df, [("v", "desc"), "id"], 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
