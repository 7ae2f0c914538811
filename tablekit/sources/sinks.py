"""Writers: bulk append, parallel writes with a file-size cap, and staged
publishing of whole tables or of single partitions.

Overwriting a path that the job is still reading destroys it, so every
rewrite is written to a staging folder first and only then swapped into
place.  A small manifest records what the swap has to do; if a run stops
while publishing, the next call on the same target finishes that swap before
anything else, so a rerun never loses or duplicates rows.  One writer per
target is assumed.

What a swap replaces moves to ``<target>._replaced/<id>``.  It is deleted only
if this process wrote the table itself; tables of earlier runs and of other
programs stay there until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.storage import Files


def append(df: DataFrame, path: str) -> None:
    """Add ``df`` as new files under ``path``; existing files stay untouched."""
    df.write.mode("append").parquet(path)


def write_parallel(df: DataFrame, path: str, tasks: int, max_rows: int | None = None) -> None:
    """Write a new table with ``tasks`` writers and at most ``max_rows`` rows per file."""
    writer = df.repartition(tasks).write
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    writer.parquet(path)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored file, read from the data (one partial aggregate)."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# Tables that this process wrote whole.
_written_here: set[str] = set()


def _staging(target: str) -> str:
    return f"{target.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"


def _manifest(target: str) -> str:
    return target.rstrip("/") + "._publish.json"


def recover(spark: SparkSession, target: str) -> None:
    """Finish a publish that an earlier run began but did not end."""
    fs = Files(spark, target)
    text = fs.read_text(_manifest(target))
    if text is None:
        return
    try:
        plan = json.loads(text)
    except ValueError:  # stopped while writing the plan, so nothing has moved yet
        return
    _run_publish(fs, target.rstrip("/"), plan)


def _publish(fs: Files, target: str, plan: dict) -> None:
    fs.write_text(_manifest(target), json.dumps(plan))
    _run_publish(fs, target.rstrip("/"), plan)
    fs.delete(plan["staging"])


def _run_publish(fs: Files, target: str, plan: dict) -> None:
    """Moves old content out and new content in; steps already done are skipped."""
    staging = plan["staging"]
    replaced = f"{target}._replaced/{uuid.uuid4().hex[:12]}"

    def swap(src: str, name: str) -> None:
        if fs.exists(src):
            if fs.exists(f"{target}{name}"):
                fs.rename(f"{target}{name}", f"{replaced}{name or '/table'}")
            fs.rename(src, f"{target}{name}")

    if plan["kind"] == "table":
        swap(staging, "")
    else:
        for name in plan["remove"]:
            if fs.exists(f"{target}/{name}"):
                fs.rename(f"{target}/{name}", f"{replaced}/{name}")
        for name in plan["replace"]:
            swap(f"{staging}/{plan.get('from', {}).get(name, name)}", f"/{name}")
    fs.rename(_manifest(target), f"{replaced}/publish.json")
    if target in _written_here:
        fs.delete(replaced)


def with_folder_values(df: DataFrame, partition_by: str | list[str]) -> DataFrame:
    """``df``, failing when a partition value is an empty text: as a folder name
    it could not be told from NULL."""
    names = [partition_by] if isinstance(partition_by, str) else partition_by
    for name in (n for n in names if df.schema[n].dataType.typeName() == "string"):
        refused = F.raise_error(F.lit(f"empty text cannot be a partition value of {name}")).cast("string")
        df = df.withColumn(name, F.when(F.col(name) == "", refused).otherwise(F.col(name)))
    return df


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_by=None,
    check: Callable[[DataFrame], object] | None = None,
) -> None:
    """Make ``df`` the whole content of ``target`` (which ``df`` may read).

    ``check`` gets the rows as written, before they replace the old ones; if
    it raises, the old table stays.
    """

    def write(staging: str) -> None:
        writer = (with_folder_values(df, partition_by) if partition_by else df).write
        if partition_by:
            writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        writer.parquet(staging)
        if check:
            check(spark.read.schema(df.schema).parquet(staging))

    publish_new(spark, target, write)


def publish_new(spark: SparkSession, target: str, write: Callable[[str], object]) -> None:
    """Make what ``write(folder)`` stores the whole content of ``target``."""
    recover(spark, target)
    fs = Files(spark, target)
    if not fs.exists(target):
        _written_here.add(target.rstrip("/"))
    staging = _staging(target)
    write(staging)
    _publish(fs, target, {"kind": "table", "staging": staging})
    _written_here.add(target.rstrip("/"))


def folder_of_row() -> Column:
    """Name of the partition folder a row was read from, as it stands in URLs."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)


def file_folder(name: str) -> str:
    """Folder name on the file system for one from ``folder_of_row``."""
    return unquote(name)


def partition_dirs(df: DataFrame) -> list[str]:
    """Partition folders (``col=value``) that rows of ``df`` come from."""
    return [file_folder(r["dir"]) for r in df.select(folder_of_row().alias("dir")).distinct().collect()]


def publish_partitions(
    spark: SparkSession,
    target: str,
    part_col: str,
    new_rows: DataFrame,
    affected: list[str],
) -> None:
    """Replace the partitions ``affected`` (folder names) of ``target``.

    ``new_rows`` is the complete next content of every affected partition,
    including partitions that rows move into.  Partitions named in
    ``affected`` that receive no rows are removed; every other partition
    keeps its files.
    """
    recover(spark, target)
    fs = Files(spark, target)
    if not fs.exists(target):
        _written_here.add(target.rstrip("/"))
    staging = _staging(target)
    with_folder_values(new_rows, part_col).write.partitionBy(part_col).parquet(staging)
    staged = sorted(fs.list_dirs(staging))
    plan = {
        "kind": "partitions",
        "staging": staging,
        "replace": staged,
        "remove": sorted(set(affected) - set(staged)),
    }
    _publish(fs, target, plan)


def file_name_of_row() -> Column:
    """Name of the file a row was read from."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -1)


def publish_files(spark: SparkSession, target: str, new_rows: DataFrame, part_col: str, replaced: list[str]) -> None:
    """Replace the files ``replaced`` of an unpartitioned table by ``new_rows``.

    Rows that differ in ``part_col``, which is not stored, go to different
    files.  All other files stay as they are.
    """
    recover(spark, target)
    fs = Files(spark, target)
    staging = _staging(target)
    new_rows.write.partitionBy(part_col).parquet(staging)
    run = uuid.uuid4().hex[:12]
    staged = ["/".join(path.split("/")[-2:]) for path, _, _ in fs.list_files(staging)]
    names = {f"part-{run}-{i:06d}.parquet": path for i, path in enumerate(sorted(staged))}
    _publish(fs, target, {"kind": "files", "staging": staging, "replace": list(names), "from": names, "remove": replaced})


def publish_written(spark: SparkSession, target: str, write: Callable[[str], object], replaced: list[str]) -> None:
    """Replace the files ``replaced`` of an unpartitioned table by those that
    ``write(folder)`` makes, under the names it gives them."""
    recover(spark, target)
    fs = Files(spark, target)
    staging = _staging(target)
    write(staging)
    names = [path.split("/")[-1] for path, _, _ in fs.list_files(staging)]
    _publish(fs, target, {"kind": "files", "staging": staging, "replace": names, "remove": replaced})
