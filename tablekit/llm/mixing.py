"""Mixing sources to target weights.

Each source gets a budget of words in proportion to its weight, up to a
multiple of its own size; what it cannot use goes to the others.  A budget is
filled with complete passes over the source first.  The rest is a weighted
sample without replacement: document i gets the key -ln(u_i) / quality_i with
u_i uniform, and documents are taken in the order of their keys until the
budget is used up.

Every decision follows from a document's own key and one row for its source,
so neither texts nor whole sources are ever sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.ordering import global_positions
from tablekit.sources.storage import job_dir

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """The key that orders a weighted sample: small keys are taken first.

    The uniform number is a hash, so reruns and lost tasks draw it again
    alike.  A missing quality counts as 1; one of 0 or less is taken last.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 1) / F.lit(float(1 << 53))
    q = F.coalesce(quality.cast("double"), F.lit(1.0))
    return -F.log(u) / F.when(q > 0, q).otherwise(1e-9)


def word_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn.  All
    targets add up to ``share`` of all words unless every source stands at its
    limit of ``most`` times its size.
    """
    if sizes.isEmpty():
        return sizes.withColumn("target", F.lit(0.0))
    turn = (F.col("_pos") - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    ranked = global_positions(sizes, ["source"], "_pos").withColumn("_w", weight)
    ranked = ranked.withColumn("_most", F.col("source_size") * F.lit(float(most))).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] * share
    level, full = None, -1
    while True:
        # Sources that reach their limit at this level leave the rest to the others.
        at_limit = F.lit(False) if level is None else F.col("_most") <= F.col("_w") * F.lit(level)
        used, free, n = ranked.agg(
            F.sum(F.when(at_limit, F.col("_most")).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("_w"))),
            F.count_if(at_limit),
        ).first()
        if n == full or not free:
            break
        level, full = max(total - used, 0.0) / free, n
    target = F.least(F.col("_most"), F.col("_w") * F.lit(level))
    return ranked.withColumn("target", target).drop("_pos", "_w", "_most")


def plan_mix(
    spark: SparkSession, docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source: its size, target, complete passes and where the last pass ends.

    ``docs`` needs ``doc_id``, ``source``, ``size`` and ``key`` only and is
    read several times, so it should be a stored table.  ``cut`` is the last
    key taken in the partial pass; ``extra_id`` one more document, whose size
    comes closest to what is then missing, if taking it helps.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    plan = word_targets(sizes, tuple(weights), share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("int")).withColumn(
        "_rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))
    )
    # Find the cut in two steps: first the slice of keys it lies in, then its
    # place in that slice.  n documents fall into about sqrt(n) slices.
    keyed = docs.join(plan.select(F.col("source").alias("_s"), "_n", "_rest"), F.col("source").eqNullSafe(F.col("_s")))
    sliced = keyed.withColumn("_slice", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.sqrt("_n"))))
    slices = sliced.groupBy("source", "_slice").agg(
        F.sum("size").alias("_size"), F.max("key").alias("_top"), F.first("_rest").alias("_rest")
    )
    upto = Window.partitionBy("source").orderBy("_slice")
    bounds = (
        slices.withColumn("_end", F.sum("_size").over(upto))
        .withColumn("_below", F.max("_top").over(upto.rowsBetween(Window.unboundedPreceding, -1)))
        .where((F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("_size") <= F.col("_rest")))
        .select(F.col("source").alias("_bs"), F.col("_slice").alias("_at"), "_below", (F.col("_end") - F.col("_size")).alias("_before"))
    )
    inside = sliced.join(bounds, F.col("source").eqNullSafe(F.col("_bs")) & (F.col("_slice") == F.col("_at")))
    upto = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        inside.withColumn("_sum", F.col("_before") + F.sum("size").over(upto))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("_sum") <= F.col("_rest"), F.col("key"))).alias("_key"),
            F.max(F.when(F.col("_sum") <= F.col("_rest"), F.col("_sum"))).alias("_sum"),
            F.min("_before").alias("_before"),
            F.min("_below").alias("_below"),
        )
        .select(
            F.col("source").alias("_cs"),
            F.coalesce("_key", "_below", F.lit(-1.0)).alias("cut"),
            F.coalesce("_sum", "_before").alias("_got"),
        )
    )
    plan = (
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_cs")), "left")
        .withColumn("_missing", F.col("_rest") - F.coalesce("_got", F.lit(0)))
        .drop("_cs", "_got")
        .checkpoint()
    )
    left = docs.join(
        plan.where("_missing > 0").select(F.col("source").alias("_s"), "cut", "_missing"),
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("key") > F.col("cut")),
    )
    off = F.abs(F.col("size") - F.col("_missing"))
    extra = (
        left.where(off < F.col("_missing"))
        .groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), F.col("key"), F.col("doc_id"))).alias("_e"))
        .select(F.col("source").alias("_es"), F.col("_e.doc_id").alias("extra_id"))
    )
    return (
        plan.join(extra, F.col("source").eqNullSafe(F.col("_es")), "left")
        .select("source", "source_size", "target", "passes", "cut", "extra_id")
        .checkpoint()
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how often the mix takes the document).

    ``docs`` needs ``doc_id``, ``source`` and ``key``.  Repeated rows of one
    document share a key and are taken alike.
    """
    part = (F.col("key") <= F.col("cut")) | (F.col("doc_id") == F.col("extra_id"))
    joined = docs.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    copies = F.col("passes") + F.when(part, 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("_s", "passes", "cut", "extra_id")


def mix(
    spark: SparkSession,
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights=(5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 20_240,
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``quality`` may give
    (``doc_id``, ``quality``), a positive weight for the partial pass.  Null
    texts have size 0, null sources form a source of their own, repeated rows
    are kept, and an empty table gives an empty mix.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        of = quality.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(of, "doc_id", "left")
    folder = f"{job_dir(spark, 'mix')}/sizes"
    keyed = sized.withColumn("key", sampling_key(F.col("doc_id"), F.col("quality"), seed)).drop("quality")
    keyed.write.parquet(folder)
    stored = spark.read.parquet(folder)
    return with_copies(stored, plan_mix(spark, stored, weights, share, most)).drop("key")
