"""Continuous application of the order change feed with Structured Streaming.

Raw change files arrive in a landing folder.  Each micro-batch is conformed;
failing rows go to a quarantine folder of that batch; passing rows are
reduced to a per-order change summary and merged into the stored summary by
taking maxima (``tablekit.plans.changes``).  Because that merge is
idempotent and order-independent, a batch replayed after a stop, a change
re-delivered in a later batch, or a late change older than one already
applied all leave the same state.  Structured Streaming's checkpoint records
which files each batch covered, so a restart resumes after the last
committed batch.

After each batch the current order table is rebuilt from the untouched base
orders and the merged summary, and published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.changes import applicable, apply_summary, conform, merge_summaries, summarize
from tablekit.sources.sinks import publish_table, recover
from tablekit.sources.storage import Files
from tablekit.sources.tables import declared_schema


class ChangeStream:
    """Paths of one continuously maintained order table.

    ``state`` holds ``summary`` (merged change summary), ``orders`` (current
    order table) and ``quarantine/batch=<id>`` (rejected rows per batch).
    """

    def __init__(self, spark: SparkSession, base_orders: str, state: str):
        self.spark = spark
        self.base_orders = base_orders
        self.summary = f"{state}/summary"
        self.orders = f"{state}/orders"
        self.quarantine = f"{state}/quarantine"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # An earlier run may have stopped while it replaced one of these.
        recover(spark, self.summary)
        recover(spark, self.orders)
        rows = conform(batch)
        self._set_aside(rows.where(F.col("error").isNotNull()), f"{self.quarantine}/batch={batch_id}")
        fresh = summarize(applicable(rows))
        if Files(spark, self.summary).exists(self.summary):
            fresh = merge_summaries(spark.read.parquet(self.summary).unionByName(fresh))
        publish_table(spark, fresh, self.summary)
        current = apply_summary(spark.read.parquet(self.base_orders), spark.read.parquet(self.summary))
        publish_table(spark, current, self.orders)

    def _set_aside(self, rejected: DataFrame, folder: str) -> None:
        """Stores the rejected rows of a batch once; a replayed batch has the same ones."""
        files = Files(self.spark, folder)
        if not files.exists(folder):
            attempt = f"{self.quarantine}/_attempt-{uuid.uuid4().hex[:12]}"
            rejected.write.parquet(attempt)
            files.rename(attempt, folder)

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self.orders)


def run_change_stream(
    spark: SparkSession,
    landing: str,
    base_orders: str,
    state: str,
    checkpoint: str,
    files_per_batch: int = 1,
    until_caught_up: bool = True,
):
    """Start (or resume) the stream over ``landing``.

    With ``until_caught_up`` the stream processes everything that has arrived
    and stops (``availableNow``), returning the current order table;
    otherwise it keeps running and the started query is returned.
    """
    job = ChangeStream(spark, base_orders, state)
    source = (
        spark.readStream.schema(declared_schema("purchase_changes"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(job.apply_batch).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        recover(spark, job.orders)
        if not Files(spark, job.orders).exists(job.orders):
            publish_table(spark, spark.read.parquet(base_orders), job.orders)
        return job.current()
    return writer.start()
