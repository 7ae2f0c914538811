"""Table layouts that cut scanning and shuffling.

* ``write_sorted``: files range-partitioned and sorted on a composite key, so
  each file covers a key range that no other file overlaps and Parquet
  min/max statistics skip the rest.
* ``write_grid``: files that are narrow in two columns at once, so a filter on
  either of them skips most.
* ``write_bucketed``: bucketed, sorted tables; joins and aggregates on the
  bucket key of two such tables with equal bucket counts need no shuffle.
* ``write_buckets``, ``open_buckets``, ``refresh_buckets``: the same as plain
  folders, which outlive the session's catalog and follow changes bucket by bucket.
* ``write_covering``: a narrow sorted copy (search keys, row key, extra
  columns) that answers its queries alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import uuid
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators.ordering import sort_keys
from tablekit.sources.sinks import file_name_of_row, publish_files, publish_new, publish_table, publish_written, recover
from tablekit.sources.storage import Files, job_dir, write_once


# Stands in for NULL keys when they are compared.
_ANY = dict.fromkeys(["byte", "short", "integer", "long", "decimal"], 0) | {
    "string": "", "date": dt.date(1970, 1, 1), "timestamp": dt.datetime(1970, 1, 1), "timestamp_ntz": dt.datetime(1970, 1, 1)
}


def _files_for(df: DataFrame, rows_per_file: int | None, files: int | None) -> int:
    if files:
        return files
    if rows_per_file:
        n = df.count()
        return max(1, -(-n // rows_per_file))
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_sorted(df: DataFrame, path: str, keys, files: int | None = None, rows_per_file: int | None = None) -> None:
    """Rewrite ``df`` clustered on ``keys`` (an order, NULLs last)."""
    cols = sort_keys(keys)
    n = _files_for(df, rows_per_file, files)
    out = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    publish_table(df.sparkSession, out, path)


def match_rows(rows: DataFrame, others: DataFrame, how: str = "left_anti") -> DataFrame:
    """``rows`` whose values do not occur in ``others``, a table of some of their
    columns, or with ``left_semi`` those whose do; NULL equals NULL."""
    renamed = others.toDF(*(f"_other_{c}" for c in others.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in others.columns]
    return rows.join(renamed, same, how)


def refresh_sorted(
    spark: SparkSession, path: str, keys: list[str], arriving: DataFrame, gone: DataFrame, rows_per_file: int = 500_000
) -> None:
    """Bring a copy made by ``write_sorted`` up to date; files without a change stay as they are.

    Afterwards the copy holds every row of ``arriving`` at least as often as
    ``arriving`` does, and no row whose values occur in ``gone``, a table of one
    or more of its columns.  Refreshing again with the same rows alters nothing.

    New rows go to the file whose key range they fall in.  The driver and the
    tasks hold one key for each file of the copy, as the file listing does.
    """
    recover(spark, path)
    stored, folder = spark.read.parquet(path), job_dir(spark, "refresh_sorted")
    columns, first_row = stored.columns, F.col("_metadata.row_index") == 0
    # Several steps need the rows that go and those that arrive.
    gone = write_once(gone.distinct(), f"{folder}/gone")
    fresh = match_rows(arriving.select(columns), gone)
    lost = gone.select(*(F.col(c).alias(f"_gone_{c}") for c in gone.columns), F.lit(1).alias("_lost"))
    # The first row of a sorted file has its lowest key.
    by_file = stored.select(*gone.columns, file_name_of_row().alias("_file"), *(F.when(first_row, F.col(k)).alias(f"_low_{k}") for k in keys))
    by_file = by_file.join(lost, [F.col(c).eqNullSafe(F.col(f"_gone_{c}")) for c in gone.columns], "left").groupBy("_file")
    found = by_file.agg(F.count("*").alias("n"), F.count("_lost").alias("n_lost"), *(F.max(f"_low_{k}").alias(f"_low_{k}") for k in keys)).collect()
    if not found:
        write_sorted(fresh, path, keys, rows_per_file=rows_per_file)
        return
    # NULLs come last, as in the copy; within a tuple None could not be compared.
    nulls = {k: _ANY[stored.schema[k].dataType.typeName()] for k in keys}
    sortable = [c for k in keys for c in (F.col(k).isNull(), F.coalesce(k, F.lit(nulls[k])))]
    low = lambda r: tuple(v for k in keys for v in ((True, nulls[k]) if r[f"_low_{k}"] is None else (False, r[f"_low_{k}"])))
    files = sorted((low(r), r["_file"], r["n"], r["n_lost"]) for r in found)
    lows, names, sizes, losses = zip(*files)

    @F.pandas_udf("int")
    def slot(*key: pd.Series) -> pd.Series:
        return pd.Series([max(0, bisect_right(lows, k) - 1) for k in zip(*key)], dtype="int32")

    def rows_of(slots: list[int]) -> DataFrame:
        return spark.read.schema(stored.schema).parquet(*(f"{path}/{names[i]}" for i in slots)) if slots else stored.limit(0)

    fresh = write_once(fresh.select("*", slot(*sortable).alias("_slot")), f"{folder}/fresh")
    reached = [r[0] for r in fresh.select("_slot").distinct().collect()]
    # Rows that arrive more often than the copy has them.
    alike = match_rows(rows_of(reached), fresh.select(keys), "left_semi")
    both = fresh.withColumn("_n", F.lit(1)).unionByName(alike.withColumns({"_slot": F.lit(None).cast("int"), "_n": F.lit(-1)}))
    missing = both.groupBy(columns).agg(F.max("_slot").alias("_slot"), F.sum("_n").alias("_n")).where("_n > 0")
    missing = write_once(missing, f"{folder}/missing")
    gaining = {r["_slot"]: r["n"] for r in missing.groupBy("_slot").agg(F.sum("_n").alias("n")).collect()}
    changed = sorted({i for i, n in enumerate(losses) if n} | gaining.keys())
    if not changed:
        return
    writers = max(1, -(-(sum(sizes[i] for i in changed) + sum(gaining.values())) // rows_per_file))
    added = missing.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")
    slots = F.broadcast(spark.createDataFrame([(names[i], i) for i in changed], "_file string, _slot int"))
    old = rows_of(changed).select("*", file_name_of_row().alias("_file")).join(slots, "_file").drop("_file")
    rows = match_rows(old, gone).unionByName(added)
    order = ["_slot", *sort_keys(keys)]
    rows = rows.repartitionByRange(writers, *order).sortWithinPartitions(*order)
    publish_files(spark, path, rows, "_slot", [names[i] for i in changed])


def write_grid(df: DataFrame, path: str, first: str, second: str, files: int, rows_per_file: int = 1_000_000) -> None:
    """Store ``df`` in about ``files`` files, each with a narrow range of ``first`` and of ``second``.

    The table is cut into slabs of equal size along ``first``, and every slab
    into cells of equal size along ``second``.  A value with many rows has cells
    of its own, which get several files beyond ``rows_per_file``.  Rows without
    a ``second`` stay apart, so they widen no range.
    """
    recover(df.sparkSession, path)
    side = max(1, math.isqrt(files - 1) + 1)
    cuts = [i / side for i in range(1, side)] or [0.5]
    passed = lambda bounds, c: F.coalesce(F.size(F.filter(bounds, lambda x: x < F.col(c))), F.lit(0))
    slabs = df.agg(F.array_distinct(F.percentile_approx(first, cuts, 10_000)).alias("_slabs"))
    slabbed = df.join(F.broadcast(slabs)).withColumn("_slab", F.when(F.col(first).isNull(), -1).otherwise(passed("_slabs", first)))
    # One row for each slab.
    cells = slabbed.groupBy("_slab").agg(F.array_distinct(F.percentile_approx(second, cuts, 10_000)).alias("_cells"))
    cell = F.when(F.col(second).isNull(), -1).otherwise(passed("_cells", second))
    place = (F.col("_slab") + 1) * (side + 1) + cell + 1
    rows = slabbed.join(F.broadcast(cells), "_slab").withColumn("_place", place.cast("int"))
    # Every cell has a task of its own: ranges drawn anew would cut across slabs.
    rows = rows.repartitionById((side + 1) ** 2, "_place").sortWithinPartitions(*sort_keys([first, second])).select(df.columns)
    staged = lambda folder: rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    publish_new(df.sparkSession, path, staged)


def file_bounds(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Per stored file: its rows and the smallest and largest value of ``cols``."""
    bounds = [f(c).alias(f"{name}_{c}") for c in cols for name, f in (("min", F.min), ("max", F.max))]
    file = F.col("_metadata.file_path").alias("file_path")
    return spark.read.parquet(path).groupBy(file).agg(F.count(F.lit(1)).alias("n_rows"), *bounds)


def file_key_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Per stored file: rows and the min and max of ``key``."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
    )


def write_bucketed(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``path``, bucketed and sorted on ``keys``."""
    (
        df.write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .format("parquet")
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket that Spark's bucketed tables keep a row in."""
    return F.pmod(F.hash(*keys), F.lit(buckets))


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int, rows_per_file: int = 1_000_000) -> None:
    """Store ``df`` at ``path`` in ``buckets`` buckets of ``keys``, sorted on them.

    A bucket larger than ``rows_per_file``, as one hot key makes it, gets
    several files with a writer each.
    """
    rows = df.withColumn("_bucket", bucket_of(keys, buckets))
    # One row for each bucket.
    counts = rows.groupBy("_bucket").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias("_writers")).collect()
    writers = F.create_map(*(F.lit(v) for r in counts for v in (r["_bucket"], r["_writers"]))) if counts else None
    if writers is not None:
        part = F.pmod(F.xxhash64(*df.columns), F.element_at(writers, F.col("_bucket")))
        rows = rows.repartition(sum(r["_writers"] for r in counts), "_bucket", part)
    name = f"writing_{uuid.uuid4().hex}"
    rows.drop("_bucket").write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).format("parquet").saveAsTable(name)
    # The files stay; open_buckets gives them a name when they are read.
    df.sparkSession.sql(f"DROP TABLE {name}")


def open_buckets(spark: SparkSession, path: str, schema: StructType, keys: list[str], buckets: int) -> DataFrame:
    """The table that ``write_buckets`` stored at ``path``, joined and grouped on ``keys`` without a shuffle."""
    recover(spark, path)
    name = f"buckets_{hashlib.sha256(f'{path} {buckets}'.encode()).hexdigest()[:24]}"
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        by = ", ".join(f"`{k}`" for k in keys)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path '{place}') "
            f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS"
        )
    return spark.table(name)


def refresh_buckets(
    path: str, keys: list[str], buckets: int, arriving: DataFrame, gone: DataFrame, rows_per_file: int = 1_000_000
) -> None:
    """Take the rows of ``gone`` out of the buckets at ``path`` and put those of ``arriving`` in.

    Both have the columns of the stored table and must not be read from it.  Only buckets that one
    of these rows belongs to are written anew; Spark recognises the new files
    as the same buckets.
    """
    spark = arriving.sparkSession
    recover(spark, path)
    touched = arriving.unionByName(gone).select(bucket_of(keys, buckets).alias("bucket"))
    changed = sorted(r[0] for r in touched.distinct().collect())
    if not changed:
        return
    files = {name: int(name.split("_")[-1].split(".")[0]) for name in (f.split("/")[-1] for f, _, _ in Files(spark, path).list_files(path))}
    replaced = [name for name, bucket in files.items() if bucket in set(changed)]
    rows = arriving
    if replaced:
        old = spark.read.schema(arriving.schema).parquet(*(f"{path}/{name}" for name in replaced))
        rows = match_rows(old, gone).unionByName(arriving)
    publish_written(spark, path, lambda staging: write_buckets(rows, staging, keys, buckets, rows_per_file), replaced)


def write_covering(df: DataFrame, path: str, keys, row_key: str, include: list[str], files: int | None = None) -> None:
    """Narrow copy of ``df``: search ``keys``, the ``row_key`` and ``include`` columns, sorted."""
    names = [k[0] if isinstance(k, tuple) else k for k in keys]
    cols = list(dict.fromkeys([*names, row_key, *include]))
    write_sorted(df.select(*cols), path, [*keys, row_key], files=files)


def write_searchable(df: DataFrame, target: str, columns: list[str]) -> None:
    """Write ``df`` in its own order so that lookups of single values in ``columns`` skip most of it.

    Each part of a file gets a Bloom filter for those columns, sized by their
    distinct values.  Unlike smallest and largest values these also help where
    equal values do not lie together.
    """
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}
    df.write.options(**options, **{"parquet.bloom.filter.adaptive.enabled": "true"}).parquet(target)
