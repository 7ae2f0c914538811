"""Change-feed logic against a row-by-row reference on made-up feeds, and the
streaming job against the one-pass job."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tablekit.functions.conform import op_code, parse_amount
from tablekit.operators.dml import versioned_outcomes
from tablekit.plans import changes as ch
from tablekit.sources.sinks import publish_table
from tablekit.streaming.change_feed import run_change_stream

FEED = (
    "change_seq bigint, order_id bigint, op string, changed_at timestamp_ntz, status string, member_id bigint, "
    "amount_text string, expected_version int, ext_ref string, batch_id int, arrived_at timestamp_ntz"
)


def test_amount_grammar(spark):
    # Made-up amount texts covering the accepted and rejected forms.
    cases = {
        "12345.00": Decimal("12345.00"), " 1,234,567.5 ": Decimal("1234567.50"), "-7": Decimal("-7.00"),
        "12,34.00": None, "1e3": None, "n/a": None, "-": None, "": None, "１２３": None, "1.234": None,
        "123,456": Decimal("123456.00"), "0.05": Decimal("0.05"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["a"] for r in df.select("t", parse_amount("t").alias("a")).collect()}
    assert got == cases


def test_op_codes(spark):
    df = spark.createDataFrame([(x,) for x in ["i", " U", "d ", "X", None, "UU"]], "op string")
    assert [r[0] for r in df.select(op_code("op")).collect()] == ["I", "U", "D", None, None, None]


def _feed(n=250, seed=4):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(1, n + 1):
        op = rnd.choice(["I", "U", "U", "D", "u ", "X"])
        oid = rnd.choice([1, 1, 2, 3, 4, 5, 50, None])
        status = None if op.strip().upper() == "D" else rnd.choice([None, "PAID", "SHIPPED"])
        member = None if op.strip().upper() == "D" else rnd.choice([None, 10, 11])
        amount = None if op.strip().upper() == "D" else rnd.choice([None, "100.00", " 2,000 ", "junk"])
        at = t0 + dt.timedelta(hours=rnd.randint(0, 200))
        batch = rnd.randint(0, 5)
        rows.append((seq, oid, op, at, status, member, amount, rnd.choice([None, 1, 2, 3]), f"x{seq}", batch, at))
    rows += rows[:15]  # re-delivered copies
    return rows


def _reference_apply(base, rows):
    """Apply conforming changes one at a time in (changed_at, change_seq) order."""
    state = {k: dict(v) for k, v in base.items()}
    seen = set()
    good = []
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        op = (r[2] or "").strip().upper()
        if op not in ("I", "U", "D") or r[1] is None:
            continue
        text = r[6]
        amount = None
        if text is not None:
            import re
            t = text.strip()
            if re.fullmatch(r"-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?", t):
                amount = Decimal(t.replace(",", "")).quantize(Decimal("0.01"))
            else:
                continue
        good.append((r[3], r[0], r[1], op, r[4], r[5], amount))
    for at, seq, oid, op, status, member, amount in sorted(good):
        if op == "D":
            state.pop(oid, None)
            state.setdefault("_seq", {})[oid] = seq
            continue
        row = state.setdefault(oid, {"member_id": None, "status": None, "total_amount": None})
        for k, v in (("member_id", member), ("status", status), ("total_amount", amount)):
            if v is not None:
                row[k] = v
        row["last_change_seq"] = seq
    state.pop("_seq", None)
    return state


def test_apply_matches_row_by_row_reference(spark):
    rows = _feed()
    base = {1: {"member_id": 10, "status": "ORDERED", "total_amount": Decimal("5.00")},
            2: {"member_id": None, "status": "ORDERED", "total_amount": Decimal("6.00")},
            9: {"member_id": 12, "status": "PAID", "total_amount": Decimal("7.00")}}
    orders = spark.createDataFrame(
        [(k, v["member_id"], v["status"], v["total_amount"]) for k, v in base.items()],
        "order_id bigint, member_id bigint, status string, total_amount decimal(18,2)",
    )
    feed = spark.createDataFrame(rows, FEED)
    out = ch.apply_summary(ch.initial_state(orders), ch.summarize(ch.applicable(ch.conform(feed))))
    got = {r["order_id"]: (r["member_id"], r["status"], r["total_amount"]) for r in out.collect()}
    want = {k: (v["member_id"], v["status"], v["total_amount"]) for k, v in _reference_apply(base, rows).items()}
    assert got == want
    # Applying the same changes again changes nothing.
    again = ch.apply_summary(out, ch.summarize(ch.applicable(ch.conform(feed))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_summaries_merge_in_any_order(spark):
    feed = spark.createDataFrame(_feed(300, 8), FEED)
    whole = ch.summarize(ch.applicable(ch.conform(feed)))
    parts = [ch.summarize(ch.applicable(ch.conform(feed.where(F.col("batch_id") == b)))) for b in range(6)]
    merged = parts[5]
    for p in reversed(parts[:5]):
        merged = ch.merge_summaries(merged.unionByName(p).unionByName(parts[2]))
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole.collect()))


def test_stream_resumes_and_equals_one_pass(spark, scratch):
    rows = _feed(200, 12)
    feed = spark.createDataFrame(rows, FEED)
    orders = spark.createDataFrame([(1, 10, "ORDERED", Decimal("5.00"))], "order_id bigint, member_id bigint, status string, total_amount decimal(18,2)")
    base = f"{scratch}/base"
    publish_table(spark, ch.initial_state(orders), base)
    landing = f"{scratch}/landing"
    for b in range(3):
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
    args = (landing, base, f"{scratch}/state", f"{scratch}/checkpoint")
    run_change_stream(spark, *args)
    for b in range(3, 6):  # more files arrive after a stop; the stream resumes
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
    got = run_change_stream(spark, *args)
    want = ch.apply_summary(ch.initial_state(orders), ch.summarize(ch.applicable(ch.conform(feed))))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert os.path.isdir(f"{scratch}/state/quarantine")


def test_versioned_outcomes_follow_the_chain(spark):
    rnd = random.Random(6)
    t0 = dt.datetime(2024, 1, 1)
    edits = [(seq, rnd.choice([1, 2, 3]), t0 + dt.timedelta(hours=rnd.randint(0, 50)), rnd.choice([1, 2, 3, 4]))
             for seq in range(1, 80)]
    current = {1: 1, 2: 3}
    e = spark.createDataFrame(edits, "change_seq bigint, order_id bigint, changed_at timestamp_ntz, expected_version int")
    c = spark.createDataFrame(list(current.items()), "order_id bigint, row_version int")
    got = {r["change_seq"]: (r["outcome"], r["version_after"])
           for r in versioned_outcomes(e, c, "order_id", ["changed_at", "change_seq"], "expected_version", "row_version").collect()}
    v = dict(current)
    want = {}
    for seq, oid, at, exp in sorted(edits, key=lambda x: (x[2], x[0])):
        if oid not in v:
            want[seq] = ("missing", None)
        elif exp == v[oid]:
            v[oid] += 1
            want[seq] = ("applied", v[oid])
        else:
            want[seq] = ("stale", v[oid])
    assert got == want


def test_conformed_split_holds_every_row_once(spark, scratch):
    feed = spark.createDataFrame(_feed(120, 21), FEED)
    both = ch.write_conformed(spark, feed, f"{scratch}/typed", f"{scratch}/quarantine")
    typed = spark.read.parquet(f"{scratch}/typed")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert typed.where(F.col("error").isNotNull()).count() == 0
    assert quarantine.where(F.col("error").isNull()).count() == 0
    assert sorted(r[0] for r in both.select("change_seq").collect()) == sorted(r[0] for r in feed.select("change_seq").collect())


def test_assigned_keys_are_unique_gapless_and_new(spark):
    rows = [r[:1] + (None,) + r[2:] if r[2].strip().upper() == "I" else r for r in _feed(200, 33)]
    feed = spark.createDataFrame(rows, FEED)
    orders = spark.createDataFrame([(1, 10, "PAID", Decimal("5.00"))], "order_id bigint, member_id bigint, status string, total_amount decimal(18,2)")
    out = ch.assign_keys(spark, orders, feed).collect()
    top = max([1] + [r[1] for r in rows if r[1] is not None])
    keys = sorted(r["new_order_id"] for r in out)
    assert keys == list(range(top + 1, top + 1 + len(keys)))
    inserts = {r[0] for r in rows if r[2].strip().upper() == "I" and r[8] is not None and (r[6] is None or r[6].strip() in ("100.00", "2,000"))}
    assert {r["change_seq"] for r in out} == inserts
