"""Near-duplicate embeddings by randomly rotated binary codes.

Each unit vector is rotated at random several times; the signs of its
coordinates are its binary code.  With each code goes a correction factor, the
inner product of the vector with the code's own direction.  Code times vector
over that factor estimates the inner product of two vectors without bias, and
its error has a known bound.  Pairs whose bound stays under the threshold are
done; only the others are computed from the vectors, in double precision.

Slices of the codes serve as keys: close vectors agree in at least one slice
almost surely, so only vectors that share a key are compared at all.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.groups import binary_rows, compare_cells, components, in_cells
from tablekit.llm.words import mix
from tablekit.sources.storage import job_dir

# Standard deviations within which an estimate is trusted.
CONFIDENCE = 5.0


@functools.lru_cache(maxsize=64)
def rotation(dimensions: int, k: int) -> np.ndarray:
    """The k-th random rotation of a space; alike on every machine."""
    normal = np.random.default_rng((dimensions, k)).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def key_plan(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a key and number of keys: chance agreements of n vectors stay
    rare, and a pair at the threshold shares a key with probability ``recall``."""
    bits = max(8, math.ceil(math.log2(max(2, n))) + 6)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def codes(unit: np.ndarray, rotations: int) -> tuple[np.ndarray, np.ndarray]:
    """Signs (rows x rotations x dimensions) and correction factors (rows x rotations)."""
    rotated = np.stack([unit @ rotation(unit.shape[1], k) for k in range(rotations)], axis=1)
    return rotated >= 0, np.abs(rotated).sum(axis=2) / math.sqrt(unit.shape[1])


def _coded(vectors: DataFrame, bits: int, keys: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = np.array(own.column("vector").to_pylist(), float)
                x /= np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                rotations = math.ceil(bits * keys / size)
                signs, factors = codes(unit, rotations)
                cut = signs.reshape(len(x), -1)[:, : bits * keys].reshape(len(x), keys, bits)
                value = (cut * (np.uint64(1) << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
                label = own.column("label").to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64)
                salt = mix(mix(label + np.uint64(size))[:, None] + np.arange(keys, dtype=np.uint64))
                keyed = mix(value + salt).view(np.int64)
                packed = np.packbits(signs.reshape(len(x), -1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("id"),
                        own.column("copies"),
                        pa.array([v.tobytes() for v in keyed], pa.binary()),
                        pa.array(keyed.tolist(), pa.list_(pa.int64())),
                        pa.array([v.tobytes() for v in packed], pa.binary()),
                        pa.array([v.tobytes() for v in factors.astype(np.float32)], pa.binary()),
                        pa.array([v.tobytes() for v in unit], pa.binary()),
                    ],
                    ["id", "copies", "all_keys", "keys", "code", "factors", "unit"],
                )

    schema = "id bigint, copies bigint, all_keys binary, keys array<bigint>, code binary, factors binary, unit binary"
    return vectors.mapInArrow(run, schema)


def _close_vectors(threshold: float):
    def link(columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        unit = binary_rows(columns["unit"], np.float64)
        factors = binary_rows(columns["factors"], np.float32)
        size, rotations = unit.shape[1], factors.shape[1]
        signs = np.unpackbits(binary_rows(columns["code"], np.uint8), axis=1)[:, : size * rotations]
        signs = (signs.astype(np.float32) * 2 - 1) / math.sqrt(size)
        estimate = np.zeros((len(unit), len(unit)))
        for k in range(rotations):
            rotated = (unit @ rotation(size, k)).astype(np.float32)
            estimate += signs[:, k * size : (k + 1) * size] @ rotated.T / factors[:, k : k + 1]
        # Variance of each estimate, from how far the code strays from its vector.
        spread = np.maximum(0, 1 - factors**2) / factors**2 / max(1, size - 1)
        bound = CONFIDENCE * np.sqrt(spread.sum(axis=1)) / rotations
        i, j = np.nonzero(np.triu(estimate / rotations + bound[:, None] >= threshold, 1))
        keys = binary_rows(columns["all_keys"], np.int64)
        key = columns["key"].to_numpy(zero_copy_only=False)
        linked = np.zeros(len(i), bool)
        for low in range(0, len(i), 65_536):
            a, b = i[low : low + 65_536], j[low : low + 65_536]
            exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            # A pair counts under the first key that it shares.
            first = (keys[a] == keys[b]).argmax(axis=1)
            linked[low : low + 65_536] = exact & (keys[a, first] == key[a])
        return i[linked], j[linked]

    return link


def near_duplicates(
    spark: SparkSession, vectors: DataFrame, threshold: float = 0.98, recall: float = 0.999
) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding, label): ``vec_id``,
    ``n_links`` (others linked directly), ``component_id`` (smallest vec_id
    reachable by links, its own included) and ``kept`` (it is that smallest one).

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``.  Null and zero vectors, those with null, infinite or NaN
    components, and those without label link with nothing; so do vectors of
    different length.  Rows that repeat a vec_id count as copies, rows without one are left out.
    """
    folder = job_dir(spark, "near_vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(usable, F.xxhash64("label", "embedding")).alias("high"),
        F.when(usable, F.xxhash64(F.lit(1), "embedding", "label")).alias("low"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.col("label").cast("long").alias("label"),
    )
    # Equal vectors are one row from here on.
    distinct = rows.where("high is not null").groupBy("high", "low").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    bits, keys = key_plan(distinct.count(), threshold, recall)
    _coded(distinct.select("id", "copies", "vector", "label"), bits, keys).write.parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")
    keyed = coded.select("id", F.explode("keys").alias("key"))
    # Most vectors share no key; only the others are fetched and compared.
    shared = keyed.join(keyed.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")
    members = shared.join(coded.drop("keys"), "id").withColumn("group", F.col("key"))
    compare_cells(in_cells(members, "group"), _close_vectors(threshold)).write.parquet(f"{folder}/links")
    links = spark.read.schema("id bigint, other bigint, links bigint").parquet(f"{folder}/links")
    reached = components(spark, links, f"{folder}/components")
    found = (
        distinct.select("high", "low", F.col("id").alias("first"), "copies")
        .join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(reached.withColumnRenamed("id", "first"), "first", "left")
    )
    component = F.coalesce("component_id", "first", "id")
    return rows.select("id", "high", "low").join(found, ["high", "low"], "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
