"""Bulk data changes as functions from a table to its next state.

Plain Parquet tables have no UPDATE, DELETE or MERGE, so each change here
returns the next state as a DataFrame; ``tablekit.sources.sinks`` writes
it to a staging folder and publishes it.  Assignments always read the old
row, and every uniqueness guard sits in a filter so that it cannot be pruned
away.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.partitions import task_count


def insert(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``; target columns they lack become NULL."""
    cast = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields if f.name in rows.columns]
    )
    return target.unionByName(cast, allowMissingColumns=True)


def update(target: DataFrame, pred: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``pred`` is true; every assignment sees the old row."""
    hit = F.coalesce(pred, F.lit(False))
    return target.select(
        *[
            (F.when(hit, assignments[c].cast(target.schema[c].dataType)).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def delete(target: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is true; a NULL predicate keeps the row."""
    return target.where(~F.coalesce(pred, F.lit(False)))


def _fail_on_duplicate_keys(source: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Source keys with a count guard that fails the job on a repeat."""
    counted = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tk_dup"))
    return counted.where(
        F.when(F.col("_tk_dup") > 1, F.raise_error(F.lit(f"{what}: a source key matches more than once"))).otherwise(
            F.lit(True)
        )
    ).drop("_tk_dup")


def update_from(target: DataFrame, source: DataFrame, keys: list[str], assignments: dict[str, Column]) -> DataFrame:
    """Update target rows from the matching source row; fail if a row matches twice.

    ``assignments`` may refer to source columns as ``src_<name>``.  The
    source is reduced to one row per key (with the repeat guard) before a
    single left join.
    """
    src_cols = [c for c in source.columns if c not in keys]
    src = (
        source.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_tk_dup"),
            *[F.first(F.col(c)).alias(f"src_{c}") for c in src_cols],
        )
        .where(
            F.when(F.col("_tk_dup") > 1, F.raise_error(F.lit("update_from: a source key matches more than once"))).otherwise(
                F.lit(True)
            )
        )
        .withColumn("_tk_m", F.lit(True))
        .drop("_tk_dup")
    )
    joined = target.join(src, keys, "left")
    hit = F.coalesce(F.col("_tk_m"), F.lit(False))
    return joined.select(
        *[
            (F.when(hit, assignments[c].cast(target.schema[c].dataType)).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update: dict[str, Column],
    delete_when: Column | None,
    insert: dict[str, Column],
) -> DataFrame:
    """MERGE: matched rows are deleted when ``delete_when`` holds (tested
    first), else updated; unmatched source rows are inserted unless
    ``delete_when`` holds; unmatched target rows pass.  Expressions refer to
    target columns as ``tgt.<c>`` and source columns as ``src.<c>``.  Fails if
    a source key appears twice.
    """
    src = _fail_on_duplicate_keys(source.select(*keys), keys, "merge").join(source, keys)
    t = target.select(*[F.col(c).alias(c) for c in target.columns]).withColumn("_tk_t", F.lit(True)).alias("tgt")
    s = src.withColumn("_tk_s", F.lit(True)).alias("src")
    cond = [F.col(f"tgt.{k}") == F.col(f"src.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t = F.col("tgt._tk_t").isNotNull()
    in_s = F.col("src._tk_s").isNotNull()
    gone = F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    j = j.where(~(in_s & gone))
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            out.append(F.coalesce(F.col(f"tgt.{c}"), F.col(f"src.{c}")).cast(f.dataType).alias(c))
            continue
        keep = F.col(f"tgt.{c}")
        new_val = update.get(c, keep)
        ins_val = insert.get(c, F.lit(None))
        out.append(
            F.when(in_t & in_s, new_val).when(in_t, keep).otherwise(ins_val).cast(f.dataType).alias(c)
        )
    return j.select(*out)


def validate(rules: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union of rule results ``(rule, row_key, n_rows)``."""
    out = None
    for name, df in rules:
        part = df.select(F.lit(name).alias("rule"), F.col("row_key").cast("string"), F.col("n_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def key_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def unique_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on more than one row (NULL keys pass).

    Most keys occur once, so counting them before they move would save nothing."""
    nn = df.select(*keys).repartition(task_count(df), *keys)
    for k in keys:
        nn = nn.where(F.col(k).isNotNull())
    return (
        nn.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(key_text(*keys).alias("row_key"), "n_rows")
    )


def check_violations(df: DataFrame, check: Column, key_cols: list[str]) -> DataFrame:
    """Rows where ``check`` is false; NULL passes."""
    return (
        df.where(~F.coalesce(check, F.lit(True)))
        .groupBy(key_text(*key_cols).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def reference_violations(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL values of ``col`` absent from ``parent``.

    Both sides are counted per value in one pass, so a frequent value moves as
    one row and nothing is sorted or joined.
    """
    uses = df.select(F.col(col), F.lit(1).alias("used"), F.lit(0).alias("known"))
    keys = parent.select(F.col(parent_col).alias(col), F.lit(0).alias("used"), F.lit(1).alias("known"))
    counted = uses.unionByName(keys).where(F.col(col).isNotNull()).groupBy(col).agg(F.sum("used").alias("n_rows"), F.max("known").alias("known"))
    return counted.where("known = 0").select(F.col(col).cast("string").alias("row_key"), "n_rows")


def versioned_outcomes(edits: DataFrame, current: DataFrame, key: str, order: list[str], expected: str, version: str) -> DataFrame:
    """Outcome of each edit under optimistic versioning.

    Per key, edits are taken in ``order`` starting from the current
    ``version``: an edit whose ``expected`` equals the running version is
    'applied' and raises it by one, otherwise it is 'stale'; edits for keys
    absent from ``current`` are 'missing'.  One row per edit; if ``current``
    repeats a key, its highest version counts.

    An outcome depends on the one before it, so a key's edits pass one task in
    order; the task remembers only the running version.
    """
    seq = order[-1]
    versions = current.groupBy(key).agg(F.max(version).cast("int").alias("_tk_start"))
    rows = edits.select(key, *order, F.col(expected).cast("int").alias("_tk_seen")).join(versions, key, "left")
    rows = rows.repartition(key).sortWithinPartitions(key, *order).select(seq, key, "_tk_seen", "_tk_start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            outcomes, after = [], []
            for k, seen, start in zip(*(column.to_pylist() for column in batch.columns[1:])):
                if k != at:
                    at, running = k, start
                if running is None:
                    outcomes.append("missing")
                elif seen == running:
                    running += 1
                    outcomes.append("applied")
                else:
                    outcomes.append("stale")
                after.append(running)
            columns = [*batch.columns[:2], pa.array(outcomes, pa.string()), pa.array(after, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [seq, key, "outcome", "version_after"])

    named = ", ".join(f"{c} {edits.schema[c].dataType.simpleString()}" for c in (seq, key))
    return rows.mapInArrow(run, f"{named}, outcome string, version_after int")
