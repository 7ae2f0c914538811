"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random sign flips and a fast Hadamard
transform) turns a unit vector; its hash is the signed axis nearest to the
result.  Two such hashes make a bucket, and every vector is filed once in each
of a few tables.  A query looks into its own bucket and those next best for
it, and the vectors found there are ranked by exact distance.

How many buckets a query must look into depends on the data.  It is measured:
a bounded sample of queries is answered exactly, and the number is the one at
which the tables would have found the wanted share of those neighbours.

Neighbouring buckets form cells of bounded size.  A crowded cell is dealt out
in blocks, so no task holds all vectors of one direction.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.sources.storage import job_dir

TABLES = 4
# Share of the true neighbours that a search should find.
RECALL = 0.96
# About so many queries are answered exactly to measure how far to look.
SAMPLE_QUERIES = 256
# Numbers held by the vectors of a block, and queries that meet it at once.
BLOCK_VALUES = 1 << 20
BLOCK_QUERIES = 1_024
# Only so many of the rotated coordinates compete for the nearest axis.
_COORDINATES = 64


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; its length is a power of two."""
    n = x.shape[1]
    step = 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


@functools.lru_cache(maxsize=256)
def _flips(size: int, k: int) -> np.ndarray:
    return np.random.default_rng((size, k)).choice([-1.0, 1.0], (3, size))


def axis_scores(x: np.ndarray, k: int) -> np.ndarray:
    """How near each row, made a unit vector and turned by the k-th rotation, is to each signed axis."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    size = 1 << max(0, (x.shape[1] - 1).bit_length())
    turned = np.zeros((len(x), size))
    turned[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    for flips in _flips(size, k):
        turned = hadamard(turned * flips)
    turned = turned[:, :_COORDINATES]
    return np.concatenate([turned, -turned], axis=1)


def buckets(x: np.ndarray, table: int) -> np.ndarray:
    """Bucket of each row in a table."""
    first, second = axis_scores(x, 2 * table), axis_scores(x, 2 * table + 1)
    return first.argmax(axis=1) * first.shape[1] + second.argmax(axis=1)


def bucket_losses(x: np.ndarray, table: int) -> np.ndarray:
    """How much worse than its own each bucket of a table is for each row."""
    first, second = axis_scores(x, 2 * table), axis_scores(x, 2 * table + 1)
    first, second = ((s.max(axis=1, keepdims=True) - s) ** 2 for s in (first, second))
    return (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)


def n_buckets(length: int) -> int:
    return (2 * min(_COORDINATES, 1 << max(0, (length - 1).bit_length()))) ** 2


def _nearest_in_block(k: int):
    """Compares the queries of a block with its rows: those in the buckets they ask for, or all."""

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})]
        if len(found) and len(asked):
            found = found.sort_values("id")
            ids, bucket = found["id"].to_numpy(), found["bucket"].to_numpy()
            rows = np.stack(found["vector"].to_numpy()).astype(float)
            lengths = (rows**2).sum(axis=1)
            asking = np.stack(asked["vector"].to_numpy()).astype(float)
            wanted_here = np.zeros(bucket.max() + 1, bool)
            for i, (query_id, query, wanted) in enumerate(zip(asked["id"], asking, asked["buckets"])):
                if i % 64 == 0:
                    # The product form is fast but inexact; it only leaves out rows that are clearly too far.
                    products = asking[i : i + 64] @ rows.T
                near = ids != query_id
                if wanted is not None:
                    wanted_here[:] = False
                    wanted_here[wanted[wanted < len(wanted_here)]] = True
                    near &= wanted_here[bucket]
                near = np.flatnonzero(near)
                if len(near) > k:
                    rough = lengths[near] - 2 * products[i % 64, near]
                    slack = 1e-9 * (lengths.max() + query @ query)
                    near = near[rough <= np.partition(rough, k - 1)[k - 1] + slack]
                score = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
                best = np.argsort(score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query_id, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(out)

    return search


_FOUND = "query_id bigint, id bigint, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of all that was found for a query; a row found twice counts once."""
    once = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _number_of(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def nearest_exactly(rows: DataFrame, queries: DataFrame, k: int, n_rows: int, n_queries: int, length: int) -> DataFrame:
    """``query_id``, ``id``, ``score`` and ``rank`` of the k nearest rows, comparing all, block by block."""
    shards, parts = _number_of(n_rows * length, BLOCK_VALUES), _number_of(n_queries, BLOCK_QUERIES)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    size = F.size("vector").alias("length")
    left = rows.select(deal(shards).alias("shard"), spread(parts).alias("part"), size, "id", "vector", F.lit(0).alias("bucket"))
    right = queries.select(
        spread(shards).alias("shard"), deal(parts).alias("part"), size, "id", "vector",
        F.lit(None).cast("array<int>").alias("buckets"),
    )
    block = ["shard", "part", "length"]
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(_nearest_in_block(k), _FOUND)
    return _best(found, k)


def buckets_to_probe(queries: list[np.ndarray], neighbours: list[np.ndarray], recall: float) -> int:
    """Buckets a query must look into per table so that ``recall`` of the given neighbours are found."""
    ranks = []
    by_length: dict[int, list[int]] = {}
    for i, query in enumerate(queries):
        by_length.setdefault(len(query), []).append(i)
    for own in by_length.values():
        for low in range(0, len(own), 64):
            part = own[low : low + 64]
            x, y = (np.stack([v[i] for i in part]) for v in (queries, neighbours))
            found = []
            for table in range(TABLES):
                losses, bucket = bucket_losses(x, table), buckets(y, table)
                found.append((losses < losses[np.arange(len(part)), bucket][:, None]).sum(axis=1) + 1)
            ranks.append(np.min(found, axis=0))
    return int(np.quantile(np.concatenate(ranks), recall, method="higher")) if ranks else 1


def _filed(rows: DataFrame, per_cell: float, kind: str) -> DataFrame:
    """Every row once for each table, with its bucket and the cell the bucket lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                for table in range(TABLES):
                    bucket = buckets(x.astype(float), table)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(x), table, np.int32)),
                            pa.array((bucket // per_cell).astype(np.int32)),
                            own.column("id"), own.column("vector"), pa.array(bucket.astype(np.int32)),
                        ],
                        ["table", "cell", "id", "vector", "bucket"],
                    )

    return rows.mapInArrow(run, f"table int, cell int, id bigint, vector {kind}, bucket int")


def _asking(queries: DataFrame, probes: int, per_cell: float, kind: str) -> DataFrame:
    """Every query once for each cell it must visit, with the buckets wanted there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vector in enumerate(batch.column("vector")):
                query = np.array(vector.as_py(), float)[None]
                for table in range(TABLES):
                    losses = bucket_losses(query, table)[0]
                    wanted = np.sort(np.argpartition(losses, min(probes, len(losses)) - 1)[:probes]).astype(np.int32)
                    cells, starts = np.unique((wanted // per_cell).astype(np.int32), return_index=True)
                    n = len(cells)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(n, table, np.int32)), pa.array(cells),
                            batch.column("id").take([i] * n), batch.column("vector").take([i] * n),
                            pa.ListArray.from_arrays(pa.array(np.append(starts, len(wanted)).astype(np.int32)), pa.array(wanted)),
                        ],
                        ["table", "cell", "id", "vector", "buckets"],
                    )

    return queries.mapInArrow(run, f"table int, cell int, id bigint, vector {kind}, buckets array<int>")


def _search_tables(rows: DataFrame, queries: DataFrame, k: int, probes: int, n_rows: int, length: int, folder: str) -> DataFrame:
    cells = min(n_buckets(length), _number_of(n_rows * length, BLOCK_VALUES))
    per_cell = n_buckets(length) / cells
    cell = ["table", "cell", "length"]
    kind = rows.schema["vector"].dataType.simpleString()
    filed = _filed(rows, per_cell, kind).withColumn("length", F.size("vector"))
    asking = _asking(queries, probes, per_cell, kind).withColumn("length", F.size("vector"))
    # One line for each cell that holds rows: at most the buckets of all tables.
    counted = filed.groupBy(*cell).agg(F.count("*").alias("rows")).join(
        asking.groupBy(*cell).agg(F.count("*").alias("queries")), cell
    )
    counted.select(
        *cell,
        F.ceil(F.col("rows") * F.col("length") / BLOCK_VALUES).cast("int").alias("shards"),
        F.ceil(F.col("queries") / BLOCK_QUERIES).cast("int").alias("parts"),
    ).write.parquet(f"{folder}/cells")
    blocks = F.broadcast(rows.sparkSession.read.parquet(f"{folder}/cells"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    left = filed.join(blocks, cell).select(
        *cell, deal("shards").alias("shard"), spread("parts").alias("part"), "id", "vector", "bucket"
    )
    right = asking.join(blocks, cell).select(
        *cell, spread("shards").alias("shard"), deal("parts").alias("part"), "id", "vector", "buckets"
    )
    block = [*cell, "shard", "part"]
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(_nearest_in_block(k), _FOUND)
    return _best(found, k)


def nearest(
    spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (Euclidean distance) of rows near each query.

    Both tables have ``id`` (long) and ``vector`` (array of float or double).  Vectors
    that are null, empty or zero, or hold null, infinite or NaN components,
    take no part; rows without id neither.  A query is compared with vectors of
    its length, but for those of its own id, and gets k of them whenever there
    are k.  About ``recall`` of the true neighbours are found; distances are
    exact, ties go to the smaller id.  Rows that repeat an id count as one, at
    its nearest vector; of queries that repeat an id any one is answered.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    kind = rows.schema["vector"].dataType
    rows, queries = (t.where(usable).select("id", F.col("vector").cast(kind).alias("vector")) for t in (rows, queries))
    folder = job_dir(spark, "neighbours")
    queries.dropDuplicates(["id"]).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    n_rows, length = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    n_queries = queries.count()
    sample = queries.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n_queries))) < SAMPLE_QUERIES)
    true = nearest_exactly(rows, sample, k, n_rows, SAMPLE_QUERIES, length)
    pairs = (
        true.join(sample.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .join(rows, "id").select("query", "vector").toPandas()
    )
    probes = buckets_to_probe([*pairs["query"]], [*pairs["vector"]], recall)
    _search_tables(rows, queries, k, probes, n_rows, length, folder).write.parquet(f"{folder}/found")
    found = spark.read.schema(f"{_FOUND}, rank int").parquet(f"{folder}/found")
    # Queries in empty regions are answered exactly.
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    queries.join(full, "id", "left_anti").write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    n_short = short.count()
    if n_short:
        exact = nearest_exactly(rows, short, k, n_rows, n_short, length)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(exact)
    return found.select("query_id", "rank", "id", "score")
