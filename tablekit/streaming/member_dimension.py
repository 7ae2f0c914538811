"""The type-2 member dimension, kept current from arriving history files.

The dimension is stored in buckets of members.  Each micro-batch derives anew
the versions in those buckets that its changes belong to, from what every
change recorded, and replaces only them.  The result depends on the set of
changes alone, so late changes take their place in time, and copies or a batch
replayed after a stop alter nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.partitions import hash_bucket
from tablekit.plans.history import CARRIED, scd2_versions
from tablekit.sources.sinks import publish_partitions, recover
from tablekit.sources.storage import Files
from tablekit.sources.tables import declared_schema

VERSION_COLUMNS = ["member_id", "change_id", *CARRIED, "valid_from", "valid_to", "is_current"]


class MemberDimension:
    """The dimension stored at ``target``; ``buckets`` must stay the same for its life."""

    def __init__(self, spark: SparkSession, target: str, buckets: int = 64):
        self.spark, self.target, self.buckets = spark, target, buckets
        recorded = declared_schema("member_history")
        types = {f.name: f.dataType.simpleString() for f in recorded.fields}
        self.schema = (
            "member_id bigint, change_id bigint, "
            + "".join(f"{c} {types[c]}, " for c in CARRIED)
            + f"valid_from {types['changed_at']}, valid_to {types['changed_at']}, is_current boolean, "
            + "".join(f"own_{c} {types[c]}, " for c in CARRIED)
            + "bucket int"
        )

    def stored(self) -> DataFrame:
        recover(self.spark, self.target)
        if not Files(self.spark, self.target).exists(self.target):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.target)

    def apply_batch(self, batch: DataFrame, batch_id: int = 0) -> None:
        columns = ["member_id", "change_id", "changed_at", *CARRIED]
        new = batch.select(columns).withColumn("bucket", hash_bucket(["member_id"], self.buckets))
        reached = [r[0] for r in new.select("bucket").distinct().collect()]
        if not reached:
            return
        known = self.stored().where(F.col("bucket").isin(reached)).select(
            "member_id", "change_id", F.col("valid_from").alias("changed_at"), *[F.col(f"own_{c}").alias(c) for c in CARRIED]
        )
        versions = scd2_versions(known.unionByName(new.drop("bucket")), recorded=True).withColumn("bucket", hash_bucket(["member_id"], self.buckets))
        # Contiguous slices give few files, and one very active member several writers.
        sliced = versions.repartitionByRange("bucket", "member_id", "change_id").sortWithinPartitions("bucket", "member_id")
        publish_partitions(self.spark, self.target, "bucket", sliced, [f"bucket={b}" for b in reached])

    def current(self) -> DataFrame:
        return self.stored().select(VERSION_COLUMNS)


def run_member_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply every history file that has arrived in ``landing`` since the last run; returns the dimension.

    Each batch rewrites the buckets it reaches, so all waiting files make one
    batch, however many they are.  ``files_per_batch`` cuts them into several."""
    dimension = MemberDimension(spark, target)
    source = spark.readStream.schema(declared_schema("member_history"))
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    query = (
        source.parquet(landing).writeStream.foreachBatch(dimension.apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return dimension.current()
