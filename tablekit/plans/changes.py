"""Change-feed jobs over order headers: conforming the raw feed, applying it
in one pass, optimistic versioned edits and numbering inserted orders.

Applying changes goes through a per-order *change summary*: the latest
change, the latest delete, and for each attribute the latest non-NULL value
set by an insert or update, each tagged with its (changed_at, change_seq)
position.  Every field is a maximum, so summaries of separate batches merge
by taking maxima again: the result does not depend on arrival order, and
re-delivered or re-applied changes change nothing.  The batch job and the
streaming job share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.conform import op_code, parse_amount
from tablekit.operators.dml import versioned_outcomes
from tablekit.operators.ordering import global_positions
from tablekit.plans.common import Tables
from tablekit.sources.sinks import publish_table, recover
from tablekit.sources.storage import job_dir

CONFORMED_COLUMNS = [
    "change_seq", "order_id", "op_code", "changed_at", "status", "member_id", "amount",
    "expected_version", "ext_ref", "batch_id", "error",
]
ORDER_STATE_COLUMNS = ["order_id", "member_id", "status", "total_amount", "last_change_seq"]
ATTRIBUTES = {"member_id": "member_id", "status": "status", "amount": "total_amount"}


def conform(changes: DataFrame) -> DataFrame:
    """Typed change rows, each labelled with the first rule it fails (or NULL)."""
    typed = changes.select(
        "change_seq", "order_id", op_code("op").alias("op_code"), "changed_at", "status", "member_id",
        parse_amount("amount_text").alias("amount"), "expected_version", "ext_ref", "batch_id", "amount_text",
    )
    error = (
        F.when(F.col("op_code").isNull(), F.lit("bad_op"))
        .when(F.col("amount_text").isNotNull() & F.col("amount").isNull(), F.lit("bad_amount"))
        .when(F.col("op_code").isin("U", "D") & F.col("order_id").isNull(), F.lit("no_key"))
    )
    return typed.withColumn("error", error).select(*CONFORMED_COLUMNS)


def write_conformed(spark: SparkSession, changes: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to the typed table and failing rows to quarantine;
    returns both read back (every input row exactly once)."""
    rows = conform(changes)
    publish_table(spark, rows.where(F.col("error").isNull()), typed_path)
    publish_table(spark, rows.where(F.col("error").isNotNull()), quarantine_path)
    return spark.read.parquet(typed_path).unionByName(spark.read.parquet(quarantine_path))


def conform_purchase_changes(spark: SparkSession, base: str) -> DataFrame:
    folder = job_dir(spark, "conformed_changes")
    return write_conformed(spark, Tables(spark, base).purchase_changes, f"{folder}/typed", f"{folder}/quarantine")


_TRIM = r"'^\s+|\s+$', '', 'g'"
CONFORM_SQL_BODY = f"""
WITH c0 AS (
  SELECT *, upper(regexp_replace(op, {_TRIM})) AS op_t, regexp_replace(amount_text, {_TRIM}) AS amt_t
  FROM purchase_changes
), c1 AS (
  SELECT *, CASE WHEN op_t IN ('I', 'U', 'D') THEN op_t END AS op_code,
         CASE WHEN regexp_full_match(amt_t, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)([.][0-9]{{1,2}})?')
              THEN TRY_CAST(replace(amt_t, ',', '') AS DECIMAL(18,2)) END AS amount
  FROM c0
), conformed AS (
  SELECT change_seq, order_id, op_code, changed_at, status, member_id, amount, expected_version, ext_ref, batch_id,
         CASE WHEN op_code IS NULL THEN 'bad_op'
              WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
              WHEN op_code IN ('U', 'D') AND order_id IS NULL THEN 'no_key' END AS error
  FROM c1
)"""

CONFORM_PURCHASE_CHANGES_SQL = CONFORM_SQL_BODY + "\nSELECT * FROM conformed"

# --- applying changes ------------------------------------------------------------


def applicable(conformed: DataFrame) -> DataFrame:
    """Conforming changes with an order key, exact repeats once."""
    return conformed.where(F.col("error").isNull() & F.col("order_id").isNotNull()).select(*CONFORMED_COLUMNS).distinct()


def _position() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_seq"))


def summarize(changes: DataFrame) -> DataFrame:
    """Per-order change summary of conformed, applicable change rows."""
    pos = _position()
    setter = F.col("op_code") != "D"
    aggs = [
        F.max(F.struct(pos.alias("pos"), F.col("op_code").alias("op"), F.col("change_seq").alias("seq"))).alias("last"),
        F.max(F.when(F.col("op_code") == "D", pos)).alias("last_d"),
    ]
    for src in ATTRIBUTES:
        aggs.append(
            F.max(F.when(F.col(src).isNotNull() & setter, F.struct(pos.alias("pos"), F.col(src).alias("val")))).alias(f"a_{src}")
        )
    return changes.groupBy("order_id").agg(*aggs)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries of several batches (any order, repeats allowed)."""
    return summaries.groupBy("order_id").agg(
        F.max("last").alias("last"), F.max("last_d").alias("last_d"), *[F.max(f"a_{s}").alias(f"a_{s}") for s in ATTRIBUTES]
    )


def apply_summary(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Next order state: ``orders`` (ORDER_STATE_COLUMNS) with the summarised changes applied.

    A final delete removes the order; after any delete the row restarts
    empty; each attribute takes the latest non-NULL value set after the last
    delete, else keeps the base value (only when there was no delete)."""
    o = orders.select(*ORDER_STATE_COLUMNS).withColumn("_tk_o", F.lit(True))
    j = o.join(summary, "order_id", "full_outer")
    changed = F.col("last").isNotNull()
    no_delete = F.col("last_d").isNull()
    cols = [F.col("order_id")]
    for src, dst in ATTRIBUTES.items():
        a = F.col(f"a_{src}")
        fresh = a.isNotNull() & (no_delete | (a["pos"] > F.col("last_d")))
        base = F.col(dst)
        value = F.when(~changed, base).when(fresh, a["val"]).when(no_delete, base)
        cols.append(value.cast(orders.schema[dst].dataType).alias(dst))
    cols.append(F.when(changed, F.col("last.seq")).otherwise(F.col("last_change_seq")).cast("bigint").alias("last_change_seq"))
    return j.where(~changed | (F.col("last.op") != "D")).select(*cols)


def initial_state(purchases: DataFrame) -> DataFrame:
    return purchases.select("order_id", "member_id", "status", "total_amount", F.lit(None).cast("bigint").alias("last_change_seq"))


def removed_orders(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id`` of stored orders that no longer exist after ``changes``."""
    last = summarize(applicable(conform(changes))).where(F.col("last.op") == "D")
    return last.select("order_id").join(purchases, "order_id", "left_semi")


def apply_changes_to(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Apply raw ``changes`` to the order table at ``target`` in one pass:
    the next state is staged beside it and then published."""
    recover(spark, target)
    current = spark.read.parquet(target)
    publish_table(spark, apply_summary(current, summarize(applicable(conform(changes)))), target)
    return spark.read.parquet(target)


def apply_purchase_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    target = job_dir(spark, "orders_current")
    publish_table(spark, initial_state(t.purchases), target)
    return apply_changes_to(spark, target, t.purchase_changes)


APPLY_STEPS_SQL_TAIL = """
, g AS (SELECT DISTINCT * FROM conformed WHERE error IS NULL AND order_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_seq) AS k FROM g),
s AS (
  SELECT order_id, max(k) AS last_k, arg_max(op_code, k) AS last_op, arg_max(change_seq, k) AS last_seq,
         max(k) FILTER (WHERE op_code = 'D') AS last_d,
         max(k) FILTER (WHERE member_id IS NOT NULL AND op_code <> 'D') AS km,
         arg_max(member_id, k) FILTER (WHERE member_id IS NOT NULL AND op_code <> 'D') AS vm,
         max(k) FILTER (WHERE status IS NOT NULL AND op_code <> 'D') AS ks,
         arg_max(status, k) FILTER (WHERE status IS NOT NULL AND op_code <> 'D') AS vs,
         max(k) FILTER (WHERE amount IS NOT NULL AND op_code <> 'D') AS ka,
         arg_max(amount, k) FILTER (WHERE amount IS NOT NULL AND op_code <> 'D') AS va
  FROM k GROUP BY order_id
)
SELECT coalesce(p.order_id, s.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN p.member_id
            WHEN s.km IS NOT NULL AND (s.last_d IS NULL OR s.km > s.last_d) THEN s.vm
            WHEN s.last_d IS NULL THEN p.member_id END AS member_id,
       CASE WHEN s.order_id IS NULL THEN p.status
            WHEN s.ks IS NOT NULL AND (s.last_d IS NULL OR s.ks > s.last_d) THEN s.vs
            WHEN s.last_d IS NULL THEN p.status END AS status,
       CASE WHEN s.order_id IS NULL THEN p.total_amount
            WHEN s.ka IS NOT NULL AND (s.last_d IS NULL OR s.ka > s.last_d) THEN s.va
            WHEN s.last_d IS NULL THEN p.total_amount END AS total_amount,
       s.last_seq AS last_change_seq
FROM purchases p FULL OUTER JOIN s ON s.order_id = p.order_id
WHERE s.last_op IS DISTINCT FROM 'D'
"""

APPLY_PURCHASE_CHANGES_SQL = CONFORM_SQL_BODY + APPLY_STEPS_SQL_TAIL

# --- versioned edits --------------------------------------------------------------


def versioned_edits(spark: SparkSession, purchases: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Outcome of each update under optimistic versioning; writes the orders
    with their new versions and the stale edits for review."""
    edits = (
        conform(changes)
        .where(F.col("error").isNull() & (F.col("op_code") == "U") & F.col("order_id").isNotNull() & F.col("expected_version").isNotNull())
        .select(*CONFORMED_COLUMNS)
        .distinct()
    )
    outcomes = versioned_outcomes(edits, purchases, "order_id", ["changed_at", "change_seq"], "expected_version", "row_version")
    publish_table(spark, outcomes, f"{folder}/outcomes")
    out = spark.read.parquet(f"{folder}/outcomes")
    # The last applied value of each attribute stands; an edit that leaves one
    # out keeps what was there.
    applied = out.where(F.col("outcome") == "applied").select("change_seq", "order_id", "version_after")
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("version_after"))).alias(f"_tk_{c}")
    final = applied.join(edits, ["change_seq", "order_id"]).groupBy("order_id").agg(
        F.max("version_after").alias("_tk_row_version"), *map(last, ATTRIBUTES)
    )
    new = {"row_version": "row_version"} | ATTRIBUTES
    updated = purchases.join(final, "order_id", "left").withColumns(
        {to: F.coalesce(F.col(f"_tk_{c}"), F.col(to)).cast(purchases.schema[to].dataType) for c, to in new.items()}
    ).select(purchases.columns)
    publish_table(spark, updated, f"{folder}/orders")
    publish_table(spark, out.where(F.col("outcome") == "stale").join(edits, ["change_seq", "order_id"]), f"{folder}/stale")
    return out.select("change_seq", "order_id", "outcome", F.col("version_after").cast("int"))


def versioned_purchase_edits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return versioned_edits(spark, t.purchases, t.purchase_changes, job_dir(spark, "versioned_edits"))


def assign_keys(spark: SparkSession, purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Gapless new order ids for inserts without a key, from the current maximum."""
    new = (
        conform(changes)
        .where(F.col("error").isNull() & (F.col("op_code") == "I") & F.col("order_id").isNull() & F.col("ext_ref").isNotNull())
        .select(*CONFORMED_COLUMNS)
        .distinct()
    )
    top = purchases.select("order_id").unionByName(changes.select("order_id")).agg(
        F.coalesce(F.max("order_id"), F.lit(0)).alias("_tk_max")
    )
    numbered = global_positions(new.select("ext_ref", "change_seq", "changed_at"), ["changed_at", "change_seq", "ext_ref"])
    return numbered.crossJoin(F.broadcast(top)).select(
        "ext_ref", "change_seq", (F.col("_tk_max") + F.col("pos")).cast("bigint").alias("new_order_id")
    )


def assign_order_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return assign_keys(spark, t.purchases, t.purchase_changes)


ASSIGN_ORDER_KEYS_SQL = CONFORM_SQL_BODY + """
, n AS (SELECT DISTINCT * FROM conformed WHERE error IS NULL AND op_code = 'I' AND order_id IS NULL AND ext_ref IS NOT NULL),
m AS (SELECT max(x) AS m FROM (SELECT order_id AS x FROM purchases UNION ALL SELECT order_id FROM purchase_changes))
SELECT ext_ref, change_seq, m.m + row_number() OVER (ORDER BY changed_at, change_seq, ext_ref) AS new_order_id FROM n, m
"""
