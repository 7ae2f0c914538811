"""Stops while a table is being replaced, and partitions whose names need escaping."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tablekit.operators.partitions import delete_partitions, load_partitions, update_partitions
from tablekit.plans import changes
from tablekit.sources.sinks import publish_table
from tablekit.sources.storage import Files
from tablekit.streaming.change_feed import ChangeStream

CHANGES = (
    "change_seq bigint, order_id bigint, op string, changed_at timestamp_ntz, status string, member_id bigint, "
    "amount_text string, expected_version int, ext_ref string, batch_id int, arrived_at timestamp_ntz"
)


def change(seq, order_id, status, version=None):
    at = dt.datetime(2024, 1, seq)
    return (seq, order_id, "U", at, status, None, None, version, None, seq, at)


def stop_while_replacing(spark, target):
    """Leaves ``target`` as a run does that stops after deleting the old table."""
    fs = Files(spark, target)
    fs.rename(target, f"{target}._staging")
    fs.write_text(f"{target}._publish.json", json.dumps({"kind": "table", "staging": f"{target}._staging"}))


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(
        [(1, 10, "ORDERED", 5, 1), (2, 11, "ORDERED", 6, 1)],
        "order_id bigint, member_id bigint, status string, total_amount int, row_version int",
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))


def test_stream_keeps_earlier_changes_after_a_stop(spark, scratch, orders):
    publish_table(spark, changes.initial_state(orders), f"{scratch}/base")
    job = ChangeStream(spark, f"{scratch}/base", f"{scratch}/state")
    job.apply_batch(spark.createDataFrame([change(1, 1, "PAID")], CHANGES), 0)
    stop_while_replacing(spark, job.summary)
    stop_while_replacing(spark, job.orders)
    job.apply_batch(spark.createDataFrame([change(2, 2, "SHIPPED")], CHANGES), 1)
    assert {r["order_id"]: r["status"] for r in job.current().collect()} == {1: "PAID", 2: "SHIPPED"}


def test_changes_apply_again_after_a_stop(spark, scratch, orders):
    target = f"{scratch}/orders"
    publish_table(spark, changes.initial_state(orders), target)
    stop_while_replacing(spark, target)
    after = changes.apply_changes_to(spark, target, spark.createDataFrame([change(1, 1, "PAID")], CHANGES))
    assert {r["order_id"]: r["status"] for r in after.collect()} == {1: "PAID", 2: "ORDERED"}


def test_applied_edits_are_stored_with_their_values(spark, scratch, orders):
    edits = [change(1, 1, "PAID", 1), change(2, 1, "CANCELLED", 1), change(3, 1, None, 2), change(4, 2, "PAID", 9)]
    changes.versioned_edits(spark, orders, spark.createDataFrame(edits, CHANGES), scratch).collect()
    stored = {r["order_id"]: (r["status"], r["row_version"], r["member_id"]) for r in spark.read.parquet(f"{scratch}/orders").collect()}
    assert stored == {1: ("PAID", 3, 10), 2: ("ORDERED", 1, 11)}


@pytest.mark.parametrize("value", ["with space", "10:30", "a+b", "50%", "plain"])
def test_partitions_with_any_name_change_without_leftovers(spark, scratch, value):
    path = f"{scratch}/t"
    rows = lambda *r: spark.createDataFrame(list(r), "id int, p string")
    rows((1, value), (2, "other")).write.partitionBy("p").parquet(path)
    content = lambda: sorted((r["id"], r["p"]) for r in spark.read.parquet(path).collect())
    update_partitions(spark, path, "p", F.col("id") == 1, {"p": F.lit("moved")})
    assert content() == [(1, "moved"), (2, "other")]
    load_partitions(spark, rows((3, value), (4, value)), path, "p")
    load_partitions(spark, rows((5, value)), path, "p", mode="replace")
    assert content() == [(1, "moved"), (2, "other"), (5, value)]
    delete_partitions(spark, path, "p", F.col("p") == value)
    assert content() == [(1, "moved"), (2, "other")]
