"""Per-key sequences: previous and next rows, carried-forward values, running
totals and the latest row of each key.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task,
so a key that holds a third of the table would stall the job.  Here such keys
are cut along their order into slices of equal size (``even_slices``), so they
spread over as many tasks as their size needs.  The window runs inside
(key, slice); a summary of one row per slice carries values across the cuts.
All other keys stay whole.  Keys must not be NULL; callers filter or replace
NULL keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablekit.operators.joins import hot_share

BUCKET = "_tk_bucket"
_BOUNDS = "_tk_bounds"
# Cuts that are considered for a key.
_GRID = 1_000


def time_bucket(col: str, unit: str = "month") -> Column:
    """Bucket of a timestamp or date column: its start of ``unit``."""
    return F.date_trunc(unit, F.col(col))


def even_slices(df: DataFrame, keys: list[str], by: str, tasks: int | None = None) -> DataFrame | None:
    """Where to cut keys that are too large for one task: ``keys`` and an array of
    values of ``by``, between which the rows of a key are about equally many.

    Only keys with more than half an average task's rows are cut, so there are
    at most ``2 * tasks`` cuts.  None if no key is that large.  ``tasks``
    defaults to the number of shuffle partitions.
    """
    spark = df.sparkSession
    share = hot_share(spark, tasks)
    # The total comes first, then the largest keys.
    counts = df.rollup(F.struct(*keys).alias("key")).count().orderBy(F.desc("count"), F.col("key").isNotNull())
    rows = counts.limit(int(1 / share) + 1).collect()
    hot = [(*r["key"], r["count"] / rows[0]["count"]) for r in rows[1:] if r["count"] >= share * rows[0]["count"]]
    if not hot:
        return None
    hot = spark.createDataFrame(hot, StructType([*(df.schema[k] for k in keys), StructField("_tk_share", DoubleType())]))
    grid = [i / _GRID for i in range(1, _GRID)]
    step = F.greatest(F.floor(F.lit(_GRID * share) / F.col("_tk_share")), F.lit(1))
    values = df.select(*keys, by).join(F.broadcast(hot), keys).groupBy(*keys, "_tk_share").agg(
        F.percentile_approx(by, grid, 10 * _GRID).alias("_tk_grid")
    )
    cuts = values.select(
        *keys, F.array_distinct(F.filter("_tk_grid", lambda _, i: (i + 1) % step == 0)).alias(_BOUNDS)
    ).where(F.col(_BOUNDS).isNotNull())
    return spark.createDataFrame(cuts.collect(), cuts.schema)


def along_keys(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column | None = None,
    prev: list[str] = (),
    nxt: list[str] = (),
    ffill: list[str] = (),
    sums: list[str] = (),
    count: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add per-key sequence columns, ordered by ``order`` (ascending, unique).

    ``prev_<c>`` / ``next_<c>``: value of ``c`` on the previous / next row of
    the key; ``ffill_<c>``: latest non-NULL ``c`` up to this row;
    ``run_<c>``: running sum of ``c``; ``run_count``: running row count.

    Large keys are cut at values of the first column of ``order``, as
    ``even_slices`` finds them for ``tasks``.  ``bucket`` cuts all keys by a
    column instead, which must never decrease along the order.
    """
    cuts = even_slices(df, keys, order[0], tasks) if bucket is None else None
    if bucket is None and cuts is None:
        return _along_whole_keys(df, keys, order, prev, nxt, ffill, sums, count)
    if bucket is None:
        cut = df.join(F.broadcast(cuts), keys, "left")
        # How many cuts lie at or before the row; NULLs come first.
        passed = F.filter(_BOUNDS, lambda x: x <= F.col(order[0]))
        base = cut.withColumn(BUCKET, F.struct(F.coalesce(F.size(passed), F.lit(0)).alias("slice")))
    else:
        # Inside a struct NULL equals NULL, so rows without a time keep their bucket.
        base = df.withColumn(BUCKET, F.struct(bucket))
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordkey = F.struct(*[F.col(c) for c in order])

    sel, aggs = [], []
    if prev:
        sel.append(F.lag(F.lit(1)).over(w).isNull().alias("_tk_first"))
        sel += [F.lag(c).over(w).alias(f"_tk_p_{c}") for c in prev]
        aggs.append(F.max_by(F.struct(*prev), ordkey).alias("_tk_lastrow"))
    if nxt:
        sel.append(F.lead(F.lit(1)).over(w).isNull().alias("_tk_last"))
        sel += [F.lead(c).over(w).alias(f"_tk_n_{c}") for c in nxt]
        aggs.append(F.min_by(F.struct(*nxt), ordkey).alias("_tk_firstrow"))
    for c in ffill:
        sel.append(F.last(c, ignorenulls=True).over(upto).alias(f"_tk_f_{c}"))
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(f"_tk_lf_{c}"))
    for c in sums:
        sel.append(F.sum(c).over(upto).alias(f"_tk_s_{c}"))
        aggs.append(F.sum(c).alias(f"_tk_t_{c}"))
    if count:
        sel.append(F.count(F.lit(1)).over(upto).alias("_tk_c"))
        aggs.append(F.count(F.lit(1)).alias("_tk_tc"))

    inner = base.select("*", *sel)
    # Only keys that were cut need a summary: one row for each slice.
    summary = (base if cuts is None else base.where(F.col(_BOUNDS).isNotNull())).groupBy(*part).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    ssel = list(part)
    if prev:
        ssel.append(F.lag("_tk_lastrow").over(ws).alias("_tk_cin"))
    if nxt:
        ssel.append(F.lead("_tk_firstrow").over(ws).alias("_tk_cout"))
    ssel += [F.last(f"_tk_lf_{c}", ignorenulls=True).over(before).alias(f"_tk_cf_{c}") for c in ffill]
    ssel += [F.sum(f"_tk_t_{c}").over(before).alias(f"_tk_ct_{c}") for c in sums]
    if count:
        ssel.append(F.sum("_tk_tc").over(before).alias("_tk_ctc"))
    carry = summary.select(*ssel)

    out = inner.join(carry if cuts is None else F.broadcast(carry), part, "left")
    new_cols = []
    for c in prev:
        new_cols.append(
            F.when(F.col("_tk_first"), F.col(f"_tk_cin.{c}")).otherwise(F.col(f"_tk_p_{c}")).alias(f"prev_{c}")
        )
    for c in nxt:
        new_cols.append(
            F.when(F.col("_tk_last"), F.col(f"_tk_cout.{c}")).otherwise(F.col(f"_tk_n_{c}")).alias(f"next_{c}")
        )
    for c in ffill:
        new_cols.append(F.coalesce(F.col(f"_tk_f_{c}"), F.col(f"_tk_cf_{c}")).alias(f"ffill_{c}"))
    for c in sums:
        t = df.schema[c].dataType
        # Either part may lack values; the total is NULL only before the first one.
        inside, carried = F.col(f"_tk_s_{c}"), F.col(f"_tk_ct_{c}")
        total = F.coalesce(inside + carried, inside, carried)
        if t.typeName() == "decimal":
            total = total.cast(f"decimal({min(38, t.precision + 10)},{t.scale})")
        new_cols.append(total.alias(f"run_{c}"))
    if count:
        new_cols.append((F.col("_tk_c") + F.coalesce(F.col("_tk_ctc"), F.lit(0))).alias("run_count"))
    return out.select(*[F.col(c) for c in df.columns], *new_cols)


def _along_whole_keys(df, keys, order, prev, nxt, ffill, sums, count) -> DataFrame:
    """The columns of ``along_keys`` by plain windows, where every key fits a task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in nxt],
        *[F.last(c, ignorenulls=True).over(upto).alias(f"ffill_{c}") for c in ffill],
        *[F.sum(c).over(upto).alias(f"run_{c}") for c in sums],
        *[F.count(F.lit(1)).over(upto).alias("run_count") for _ in range(count)],
    )


def latest(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key, all ``cols`` taken from that row.

    One partial and one final aggregate: a hot key is reduced map-side.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_tk_row")
    )
    return picked.select(*keys, *[F.col(f"_tk_row.{c}").alias(c) for c in cols])


def state_at(df: DataFrame, keys, order, time_col: str, at, cols=None) -> DataFrame:
    """Row in force at ``at`` (inclusive) per key."""
    return latest(df.where(F.col(time_col) <= F.lit(at)), keys, order, cols)


def latest_non_null(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key and per column, the non-NULL value on the latest row that has one."""
    ordkey = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(c) for c in cols]
    )
