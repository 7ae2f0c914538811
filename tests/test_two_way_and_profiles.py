"""Files narrow in two columns, stored profile summaries and overlaps of sets."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablekit.operators import layout as lo

DAY = dt.date(2024, 1, 1)


def test_a_filter_on_either_column_skips_most_files(spark, scratch):
    pick = random.Random(5)
    # Made-up orders: a fifth on one day, a fifth of one member, some guests.
    rows = [
        (DAY if pick.random() < 0.2 else DAY + dt.timedelta(days=pick.randrange(1, 400)),
         None if pick.random() < 0.08 else 7 if pick.random() < 0.2 else pick.randrange(5_000), i)
        for i in range(30_000)
    ]
    df = spark.createDataFrame([*rows, (None, 3, -1), (None, None, -2)], "d date, m bigint, i int")
    lo.write_grid(df, f"{scratch}/grid", "d", "m", 64)
    stored = spark.read.parquet(f"{scratch}/grid")
    assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))
    bounds = lo.file_bounds(spark, f"{scratch}/grid", ["d", "m"]).collect()
    assert len(bounds) >= 50 and sum(b["n_rows"] for b in bounds) == len(rows) + 2
    for name, values in (("d", [r[0] for r in rows[:300]] + [DAY]), ("m", [r[1] for r in rows[:300] if r[1] is not None] + [7])):
        for value in values:
            reached = sum(b[f"min_{name}"] is not None and b[f"min_{name}"] <= value <= b[f"max_{name}"] for b in bounds)
            assert reached <= len(bounds) / 2, (name, value, reached)
        reached = [sum(b[f"min_{name}"] is not None and b[f"min_{name}"] <= v <= b[f"max_{name}"] for b in bounds) for v in values]
        assert sum(reached) / len(reached) <= len(bounds) / 4


def test_grid_of_few_or_no_rows(spark, scratch):
    for n in (0, 1):
        rows = spark.createDataFrame([(DAY, 1)] * n, "d date, m bigint")
        lo.write_grid(rows, f"{scratch}/grid{n}", "d", "m", 9)
        assert spark.read.schema(rows.schema).parquet(f"{scratch}/grid{n}").count() == n


def rows_read(df):
    """Rows that leave the scan of a query over one table."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    while not plan.children().isEmpty():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_of_a_scattered_value_skips_files_without_it(spark, scratch):
    # Every file holds the whole range of keys, so smallest and largest values exclude none.
    rows = spark.range(0, 80_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("ref"))
    lo.write_searchable(rows, f"{scratch}/refs", ["ref"])
    stored = spark.read.parquet(f"{scratch}/refs")
    for i in (5, 33_333, 79_999):
        found = stored.where(F.col("ref") == F.sha2(F.lit(str(i)), 256))
        assert [r["id"] for r in found.collect()] == [i]
        assert rows_read(found) <= 20_000


def check_profile(found, rows, columns, numbers):
    """Compares a profile after each load day with the rows loaded until then."""
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["loaded_at"].date()].append(r)
    found = {(r["load_day"], r["column_name"]): r for r in found.collect()}
    assert len(found) == len(by_day) * len(columns)
    held = []
    for day in sorted(by_day):
        held += by_day[day]
        for c in columns:
            known = [r[c] for r in held if r[c] is not None]
            r, exact = found[day, c], len(set(known))
            assert (r["n_rows"], r["n_nulls"]) == (len(held), len(held) - len(known))
            assert abs(r["n_distinct_est"] - exact) <= max(0.05 * exact, 0.5)
            if c in numbers and known:
                below, above = (sum(f(float(v)) for v in known) for f in (lambda v: v <= r["median_est"], lambda v: v >= r["median_est"]))
                assert min(below, above) >= 0.49 * len(known)
            else:
                assert r["median_est"] is None
