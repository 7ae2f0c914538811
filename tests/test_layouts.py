"""Layout jobs: clustered files do not overlap and save reads."""

from pyspark.sql import functions as F

from tablekit.operators import layout as lo
from tablekit.plans import layouts
from tablekit.sources.storage import stored_layout


def test_clustered_layout_prunes_and_keeps_every_row(spark, tiny):
    report = {(r["layout"], r["range_name"]): r for r in layouts.layout_file_pruning_report(spark, tiny).collect()}
    for name in ("narrow", "medium", "wide"):
        loaded, clustered = report[("as_loaded", name)], report[("clustered", name)]
        assert loaded["rows_matching"] == clustered["rows_matching"]
        assert clustered["files_read"] <= loaded["files_read"]
        assert clustered["rows_read"] >= clustered["rows_matching"]


def test_sorted_files_have_disjoint_key_ranges(spark, scratch):
    df = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("g"), "id")
    lo.write_sorted(df, f"{scratch}/s", ["g", "id"], files=6)
    ranges = sorted(
        (r["min_key"], r["max_key"]) for r in lo.file_key_ranges(spark, f"{scratch}/s", "g").collect()
    )
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(f"{scratch}/s").count() == 5000


def test_a_layout_is_built_once_for_each_state_of_its_source(spark, scratch):
    source, built = f"{scratch}/source", []

    def build(folder):
        built.append(folder)
        spark.read.parquet(source).write.parquet(folder)

    spark.range(3).write.parquet(source)
    first = stored_layout(spark, "test", source, build)
    assert stored_layout(spark, "test", source, build) == first and len(built) == 1
    spark.range(4).write.mode("append").parquet(source)
    second = stored_layout(spark, "test", source, build)
    assert len(built) == 2 and spark.read.parquet(second).count() == 7
