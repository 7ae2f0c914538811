"""Joins: chosen methods, size-checked broadcasts, skew-salted equi-joins,
band (interval) joins, as-of joins and subquery forms.

Broadcasting is only done for inputs whose row count has been checked
against a bound (``broadcast_if_small``) or is bounded by construction (a
hot-key list, one row per range, a top-k).  Everything else is left to a
shuffle join, where adaptive execution may still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.storage import ensure_checkpoint_dir

# Largest row count that is copied to every executor after a size check.
BROADCAST_ROWS = 1_000_000

_HINTS = {"merge": "merge", "hash": "shuffle_hash", "broadcast": "broadcast", "nested_loop": "broadcast"}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check runs the count once; only the small side is counted.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join(left: DataFrame, right: DataFrame, on, how: str = "inner", method: str | None = None) -> DataFrame:
    """Equi- or theta-join; ``method`` picks merge, hash or nested loop (right side builds)."""
    if method is not None:
        right = right.hint(_HINTS[method])
    return left.join(right, on, how)


def join_chain(first: DataFrame, steps) -> DataFrame:
    """Join tables in the given order: ``steps`` = [(df, on, how, method), ...]."""
    out = first
    for df, on, how, method in steps:
        out = join(out, df, on, how, method)
    return out


def semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with a match; never multiplied."""
    return left.join(right, on, "left_semi")


def anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` without a match (NULL keys never match, so they stay)."""
    return left.join(right, on, "left_anti")


def hot_share(spark: SparkSession, tasks: int | None = None) -> float:
    """Share of the rows from which a key is too large for one task: half of what
    a task gets on average."""
    return 0.5 / (tasks or int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(df: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``.

    At most ``1 / share`` keys qualify, so the result has a proven size bound.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tk_n"))
    # The total comes from the per-key counts, not from another scan.
    total = counts.agg(F.sum("_tk_n").alias("_tk_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_tk_n") >= F.col("_tk_total") * F.lit(share))
        .select(*keys, (F.col("_tk_n") / F.col("_tk_total")).alias("_tk_share"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    salts: int | None = None,
    share: float | None = None,
) -> DataFrame:
    """Equi-join whose hot probe keys are spread over several tasks.

    A key is hot from ``share`` of the rows on, by default from half of what a
    task gets on average.  It gets ``salts`` slices, or as many as make each
    slice that large, so slices stay small as tables grow.

    Probe rows of a hot key get a salt from a hash of the whole row; the build
    rows of hot keys are copied once per salt.  Cold keys join as usual.
    Works for ``inner`` and ``left`` joins; the result equals the plain join.
    """
    # At most 1 / share keys: computed once and broadcast.
    hot_df = hot_keys(left, keys, share or hot_share(left.sparkSession))
    hot = F.broadcast(left.sparkSession.createDataFrame(hot_df.collect(), hot_df.schema))
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = F.lit(salts) if salts else F.ceil(F.col("_tk_share") * 2 * partitions) + 1
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    probe = left.join(hot, keys, "left").withColumn(
        "_tk_salt", F.when(F.col("_tk_share").isNotNull(), F.pmod(row_hash, slices)).otherwise(F.lit(0)).cast("int")
    ).drop("_tk_share")
    build = right.join(hot, keys, "left").withColumn(
        "_tk_salt",
        F.explode(
            F.when(F.col("_tk_share").isNotNull(), F.sequence(F.lit(0), (slices - 1).cast("int"))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_tk_share")
    return probe.join(build, [*keys, "_tk_salt"], how).drop("_tk_salt")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    lo: Column,
    hi: Column,
    point: str,
    longest_days: int | None = None,
    copied: str = "left",
) -> DataFrame:
    """Pairs with equal ``keys`` where ``lo <= right.point < hi``.

    Both sides are binned by time, and the pairs are found by an equi-join on
    (keys, bin) plus the exact condition, which also splits hot keys across
    tasks.  Bins are one day wide; longer intervals use bins eight times as
    wide, and so on.  ``copied`` names the smaller side.  With "left" an
    interval has a copy in each bin it touches, nine or so at most.  With
    "right" it stands in its first bin only, bins are at least as wide as their
    intervals, and each point has two copies for every width.
    ``longest_days`` is the longest interval if known; otherwise one
    pass over ``left`` finds it.
    """
    day = lambda c: F.unix_date(F.to_date(c))
    l = left.withColumn("_tk_lo", lo).withColumn("_tk_hi", hi).where(F.col("_tk_lo") < F.col("_tk_hi"))
    days = day(F.col("_tk_hi")) - day(F.col("_tk_lo"))
    if longest_days is None:
        longest_days = l.agg(F.max(days)).first()[0] or 0
    once = copied == "right"
    widths = [1]
    while widths[-1] < longest_days if once else widths[-1] * 8 <= longest_days:
        widths.append(widths[-1] * 8)
    width = F.lit(1)
    for narrower, w in zip(widths, widths[1:]):
        width = F.when(days > narrower if once else days >= w, F.lit(w)).otherwise(width)
    bin_of = lambda c, w: F.floor(day(F.col(c)) / w)
    first, last = (bin_of(c, F.col("_tk_width")) for c in ("_tk_lo", "_tk_hi"))
    l = l.withColumn("_tk_width", width).withColumn("_tk_bin", first if once else F.explode(F.sequence(first, last)))
    r = right.where(F.col(point).isNotNull()).withColumn("_tk_width", F.explode(F.array(*map(F.lit, widths))))
    own = bin_of(point, F.col("_tk_width"))
    # An interval that holds the point begins in the same bin or the one before.
    r = r.withColumn("_tk_bin", F.explode(F.array(own, own - 1)) if once else own)
    cond = [l[k] == r[k] for k in keys] + [
        l["_tk_width"] == r["_tk_width"],
        l["_tk_bin"] == r["_tk_bin"],
        r[point] >= l["_tk_lo"],
        r[point] < l["_tk_hi"],
    ]
    return l.join(r, cond, "inner").drop(l["_tk_bin"], r["_tk_bin"], l["_tk_width"], r["_tk_width"]).drop("_tk_lo", "_tk_hi")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    right_cols: list[str],
    tiebreak: list[Column] = (),
    tolerance: str | None = None,
    unit: str = "day",
) -> DataFrame:
    """Attach to each left row the latest right row of the same keys with
    ``right_time <= left_time`` (and ``>= left_time - tolerance`` when given).

    Ties on ``right_time`` go to the greatest ``tiebreak`` (NULL lowest).  The
    chosen row is carried whole as one struct, so its NULL attributes stay
    NULL.  Output: left columns plus ``asof_<right_time>`` and
    ``asof_<c>`` for ``right_cols``; all NULL when no row qualifies.

    Rows are partitioned by (keys, ``unit`` of the time), so a hot key is
    spread over many tasks.  A left row whose bucket has no earlier right
    row takes the last right row of the preceding buckets from a summary with
    one row per (key, bucket).  The sorted rows are stored between these two
    steps, so both inputs are read once; calling this function runs that first step.
    """
    ensure_checkpoint_dir(left.sparkSession)
    tie_names = [f"_tk_tie{i}" for i in range(len(tiebreak))]
    r_struct = F.struct(
        F.col(right_time).alias("t"),
        *[t.alias(n) for t, n in zip(tiebreak, tie_names)],
        *[F.col(c).alias(f"c_{c}") for c in right_cols],
    )
    r_type = right.select(r_struct.alias("r")).schema["r"].dataType
    lcols = left.columns
    lrows = left.select(
        *[F.col(c) for c in lcols],
        F.lit(None).cast(r_type).alias("_tk_r"),
        F.col(left_time).alias("_tk_t"),
        F.lit(1).alias("_tk_kind"),
    )
    rnn = right
    for k in keys:
        rnn = rnn.where(F.col(k).isNotNull())
    rnn = rnn.where(F.col(right_time).isNotNull())
    rrows = rnn.select(
        *[F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
        r_struct.alias("_tk_r"),
        F.col(right_time).alias("_tk_t"),
        F.lit(0).alias("_tk_kind"),
    )
    u = lrows.unionByName(rrows).withColumn("_tk_bk", F.date_trunc(unit, F.col("_tk_t")))
    part = [*keys, "_tk_bk"]
    rank_key = F.struct(F.col("_tk_r.t"), *[F.col(f"_tk_r.{n}") for n in tie_names])
    w = (
        Window.partitionBy(*part)
        .orderBy(F.col("_tk_t"), F.col("_tk_kind"), *[F.col(f"_tk_r.{n}").asc_nulls_first() for n in tie_names])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    windowed = u.withColumn("_tk_in", F.last("_tk_r", ignorenulls=True).over(w)).checkpoint()
    scanned = windowed.where(F.col("_tk_kind") == 1)
    # Summarised from the windowed rows, already partitioned on (keys, bucket).
    marks = windowed.groupBy(*part).agg(F.max_by(F.col("_tk_r"), F.when(F.col("_tk_kind") == 0, rank_key)).alias("_tk_lr"))
    carry = marks.select(
        *part,
        F.last("_tk_lr", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy("_tk_bk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_tk_cin"),
    )
    out = scanned.join(carry, part, "left")
    chosen = F.coalesce(F.col("_tk_in"), F.col("_tk_cin"))
    valid = F.col(left_time).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    if tolerance:
        valid = valid & (chosen["t"] >= F.col(left_time) - F.expr(f"INTERVAL {tolerance}"))
    out = out.withColumn("_tk_pick", F.when(valid, chosen))
    return out.select(
        *[F.col(c) for c in lcols],
        F.col("_tk_pick.t").alias(f"asof_{right_time}"),
        *[F.col(f"_tk_pick.c_{c}").alias(f"asof_{c}") for c in right_cols],
    )


def scalar_lookup(left: DataFrame, right: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """One value per left row from the matching right rows, NULL when none match,
    and an error when a key matches twice."""
    per_key = right.groupBy(key).agg(F.count(F.lit(1)).alias("_tk_n"), F.first(value).alias(name))
    checked = per_key.where(
        F.when(F.col("_tk_n") > 1, F.raise_error(F.lit("scalar subquery returned more than one row"))).otherwise(
            F.lit(True)
        )
    )
    return left.join(checked.drop("_tk_n"), key, "left")


def filter_vs_group(df: DataFrame, keys: list[str], agg: Column, name: str, cond, tasks: int | None = None) -> DataFrame:
    """Rows compared with an aggregate of their own group (a correlated subquery).

    The aggregate is reduced map-side, one row per group.  Rows of large groups
    never move: their few aggregates are copied to where the rows are.  Only the
    others are shuffled to meet theirs, so no task grows with a group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = df.groupBy(*keys).agg(agg.alias(name), F.count(F.lit(1)).alias("_tk_n")).checkpoint()
    total = groups.agg(F.sum("_tk_n")).first()[0] or 0
    # At most 2 * tasks groups are that large.
    is_large = F.col("_tk_n") > F.lit(total * hot_share(spark, tasks))
    large = F.broadcast(groups.where(is_large).drop("_tk_n"))
    stay = df.join(large, keys)
    move = df.join(large.select(*keys), keys, "left_anti").join(groups.where(~is_large).drop("_tk_n"), keys)
    return stay.unionByName(move).where(cond(F.col(name)))


def rank_within(df: DataFrame, keys: list[str], order, n: int, how: str = "row_number", name: str = "rn") -> DataFrame:
    """At most ``n`` rows per key (``rank`` / ``dense_rank`` keep ties)."""
    from tablekit.operators.ordering import sort_keys

    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[how]
    w = Window.partitionBy(*keys).orderBy(*sort_keys(order))
    return df.withColumn(name, fn().over(w)).where(F.col(name) <= n)
