"""Edge cases: equal values, empty input, over-wide intervals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.operators import joins as jn


def test_band_join_takes_intervals_of_any_length(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n, hours=n % 24)
    left = [(i, day(0), day(n)) for i, n in enumerate([0, 1, 7, 8, 60, 400, 5_000])]
    points = [day(n) for n in [-1, 0, 1, 5, 8, 59, 60, 399, 3_000, 6_000]]
    l = spark.createDataFrame([(1, *r) for r in left] + [(1, 99, None, day(3))], "g int, i int, a timestamp_ntz, b timestamp_ntz")
    r = spark.createDataFrame([(1, p) for p in points] + [(1, None)], "g int, p timestamp_ntz")
    found = jn.band_join(l, r, ["g"], F.col("a"), F.col("b"), "p").select("i", "p").collect()
    assert sorted(map(tuple, found)) == sorted((i, p) for i, a, b in left for p in points if a <= p < b)


def test_running_sum_carries_over_a_month_that_starts_without_a_value(spark):
    from tablekit.operators.sequences import along_keys, time_bucket

    rows = [(1, dt.datetime(2024, m, 1), v) for m, v in ((1, 5), (2, None), (3, 7))] + [(1, None, 1)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v long")
    found = along_keys(df, ["k"], ["t"], time_bucket("t"), sums=["v"]).orderBy("t").collect()
    assert [r["run_v"] for r in found] == [1, 6, 6, 13]
