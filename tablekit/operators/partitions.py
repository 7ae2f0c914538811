"""Partitioned tables: choosing the partition of each row, summarising
partitions, and changing only the partitions a change touches.

Partition values are folder names (``col=value``).  Only lists of
partition folders come back to the driver, never rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.sinks import file_folder, folder_of_row, partition_dirs, publish_partitions, recover, with_folder_values
from tablekit.sources.storage import Files


def range_label(col: str, bounds: list, labels: list[str], below: str, overflow: str, null: str) -> Column:
    """Label of half-open ranges ``[bounds[i], bounds[i+1])``; a value on a bound
    goes to the higher range."""
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(null)).when(c < F.lit(bounds[0]), F.lit(below))
    for lo, hi, label in zip(bounds, bounds[1:], labels):
        expr = expr.when((c >= F.lit(lo)) & (c < F.lit(hi)), F.lit(label))
    return expr.otherwise(F.lit(overflow))


def list_label(col: str, groups: dict[str, list], default: str) -> Column:
    """Label of value lists, exact match; anything else (NULL too) is ``default``."""
    expr = None
    for label, values in groups.items():
        cond = F.col(col).isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def task_count(df: DataFrame, rows: int = 500_000) -> int:
    """How many tasks ``df`` needs for about ``rows`` rows in each, at least one per core.

    Shuffled keys pack so well that Spark, which goes by bytes, would give
    millions of them to one task.  Counting a stored table reads no rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def hash_bucket(keys: list[str], n: int) -> Column:
    """Stable bucket in ``[0, n)`` from a 64-bit hash of ``keys``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def write_partitioned(
    df: DataFrame,
    path: str,
    part_col: str,
    label: Column | None = None,
    keys: list[str] | None = None,
    tasks: int | None = None,
    mode: str = "error",
) -> None:
    """Write ``df`` partitioned by ``part_col`` (computed from ``label`` if given).

    Rows are range-partitioned on (partition value, ``keys``) first, so each
    task writes one contiguous slice and a large partition value is spread
    over many tasks instead of one; files come out sorted on ``keys``.
    """
    if label is not None:
        df = df.withColumn(part_col, label)
    df = with_folder_values(df, part_col)
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(part_col).asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in (keys or [])]]
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode(mode).partitionBy(part_col).parquet(path)


def partition_summary(df: DataFrame, part: str, cols: list[str]) -> DataFrame:
    """Row count and min/max of ``cols`` per partition value."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(part).agg(*aggs)


def _value_filter(col: str, values: set) -> Column:
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    return cond | F.col(col).isNull() if None in values else cond


def update_partitions(spark: SparkSession, path: str, part: str, pred: Column, assignments: dict[str, Column]) -> None:
    """UPDATE on a partitioned table, rewriting only the partitions that hold
    matching rows or receive moved rows."""
    recover(spark, path)
    table = spark.read.parquet(path)
    hit = F.coalesce(pred, F.lit(False))
    new_part = assignments.get(part, F.col(part))
    # One small query: folders and partition values of matching rows, and the
    # values they move to.
    found = (
        table.where(hit)
        .select(folder_of_row().alias("dir"), F.col(part).alias("old"), new_part.alias("new"))
        .distinct()
        .collect()
    )
    if not found:
        return
    values = {r["old"] for r in found} | {r["new"] for r in found}
    touched = table.where(_value_filter(part, values))
    new_rows = touched.select(
        *[
            (F.when(hit, assignments[c].cast(table.schema[c].dataType)).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in table.columns
        ]
    )
    # Folders of partitions rows move into, when those already exist.
    moved_to = {r["new"] for r in found} - {r["old"] for r in found}
    existing = partition_dirs(table.where(_value_filter(part, moved_to))) if moved_to else []
    publish_partitions(spark, path, part, new_rows, sorted({file_folder(r["dir"]) for r in found} | set(existing)))


def delete_partitions(spark: SparkSession, path: str, part: str, pred: Column) -> None:
    """DELETE on a partitioned table: partitions whose rows all match are
    dropped, partly matched ones rewritten, the rest keep their files."""
    recover(spark, path)
    table = spark.read.parquet(path)
    hit = F.coalesce(pred, F.lit(False))
    per_dir = (
        table.select(folder_of_row().alias("dir"), hit.alias("hit"))
        .groupBy("dir")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("hit")).alias("n_hit"))
        .where(F.col("n_hit") > 0)
        .collect()
    )
    if not per_dir:
        return
    dirs = [r["dir"] for r in per_dir]
    partial = [r["dir"] for r in per_dir if r["n_hit"] < r["n"]]
    keep = table.where(folder_of_row().isin(partial) & ~hit) if partial else table.limit(0)
    publish_partitions(spark, path, part, keep, [file_folder(d) for d in dirs])


def compact_partitions(spark: SparkSession, path: str, part: str, rows_per_file: int = 200_000) -> None:
    """Merge small files: a partition of n rows ends with at most n / ``rows_per_file``
    files, rounded up.  Partitions that have no more than that keep theirs."""
    recover(spark, path)
    table = spark.read.parquet(path)
    files = table.groupBy(
        part, folder_of_row().alias("dir"), F.col("_metadata.file_path").alias("file")
    ).agg(F.count(F.lit(1)).alias("n"))
    loose = (
        files.groupBy(part, "dir")
        .agg(F.count(F.lit(1)).alias("n_files"), F.ceil(F.sum("n") / rows_per_file).alias("n_wanted"))
        .where(F.col("n_files") > F.col("n_wanted"))
        .collect()
    )
    if not loose:
        return
    # One row per partition to rewrite.
    wanted = spark.createDataFrame([(r["dir"], r["n_wanted"]) for r in loose], "_tk_dir string, _tk_files bigint")
    rows = (
        table.where(_value_filter(part, {r[part] for r in loose}))
        .withColumn("_tk_dir", folder_of_row())
        .join(F.broadcast(wanted), "_tk_dir")
        .withColumn("_tk_file", F.pmod(F.xxhash64(*[c for c in table.columns if c != part]), F.col("_tk_files")))
        .repartitionByRange(sum(r["n_wanted"] for r in loose), part, "_tk_file")
        .select(table.columns)
    )
    publish_partitions(spark, path, part, rows, [file_folder(r["dir"]) for r in loose])


_PLAIN = re.compile(r"^[A-Za-z0-9 _.+-]*$")


def _known_dirs(spark: SparkSession, path: str, part: str, values: set) -> list[str] | None:
    """Existing folders of ``values`` named directly (``col=value``), or None
    when a value would need path escaping and the table must be consulted."""
    names = []
    for v in values:
        text = "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)
        if not _PLAIN.match(text) or text == "":
            return None
        names.append(f"{part}={text}")
    fs = Files(spark, path)
    return [n for n in names if fs.exists(f"{path}/{n}")]


def _slices(df: DataFrame, part: str) -> DataFrame:
    """Rows in slices of single partitions, so that a large partition has several writers."""
    return df.repartitionByRange(F.col(part), F.xxhash64(*[c for c in df.columns if c != part]))


def load_partitions(spark: SparkSession, df: DataFrame, path: str, part: str, mode: str = "append", replace: list | None = None) -> None:
    """Load rows into a partitioned table.

    ``append`` adds files; ``replace`` makes ``df`` the whole content of the
    partitions it covers plus the partition values listed in ``replace``
    (which end up empty if ``df`` has none of their rows).  Only the folders
    of those values are looked up, not the whole table.
    """
    recover(spark, path)
    if mode == "append":
        _slices(with_folder_values(df, part), part).write.mode("append").partitionBy(part).parquet(path)
        return
    values = {r[0] for r in df.select(part).distinct().collect()} | set(replace or [])
    dirs = _known_dirs(spark, path, part, values)
    if dirs is None:
        old = spark.read.parquet(path).where(_value_filter(part, values))
        dirs = partition_dirs(old)
    publish_partitions(spark, path, part, _slices(df, part), dirs)
