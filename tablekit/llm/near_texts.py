"""Near-duplicate texts: all pairs whose word n-grams have a high Jaccard similarity.

Candidates come from chosen paths.  Every text is a set of n-grams, kept as a
sketch of min-hash bytes.  A run starts with all texts in one bucket; a bucket
draws one coordinate of the sketch at random, sometimes two, and splits by its
value, which similar texts are likely to share.  Buckets small enough are
compared by brute force, others split again.  Runs repeat until a pair at the
threshold is missed with a probability of one in a thousand at most.

Texts whose sketches come close form candidate groups.  Within those the
n-gram sets themselves are compared, so links and counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.groups import binary_rows, compare_cells, components, in_cells
from tablekit.llm.words import ALPHANUMERIC, mix, word_hashes
from tablekit.sources.storage import job_dir

SKETCH = 64
# Buckets of at most this many texts are compared by brute force.
SMALL_BUCKET = 64
# Splits after which a bucket that stays large is compared in blocks.
MOST_SPLITS = 4

_MULTIPLIERS = np.random.default_rng(2_017).integers(1, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted.

    Case and punctuation do not count.  A text of fewer than n words is one
    n-gram; a text without words has none.
    """
    for _, counts, words in word_hashes(texts, ALPHANUMERIC):
        at = 0
        for count in counts.tolist():
            own = words[at : at + count]
            at += count
            k = min(n, count)
            grams = np.zeros(count - k + 1 if count else 0, np.uint64)
            for i in range(k):
                grams = mix(grams + own[i : i + len(grams)])
            yield np.unique(grams)


def _sketch(grams: np.ndarray) -> bytes:
    """For each of the hash functions, a byte of the smallest value in the set."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(grams), 2_048):
        np.minimum(least, (grams[low : low + 2_048, None] * _MULTIPLIERS).min(axis=0), out=least)
    return ((mix(least) >> np.uint64(24)) & np.uint64(255)).astype(np.uint8).tobytes()


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, high, low, sketches = [], [], [], []
            for i, grams in enumerate(ngram_sets(pc.fill_null(batch.column("text"), ""), n)):
                if len(grams):
                    keep.append(i)
                    high.append(int(np.bitwise_xor.reduce(mix(grams))))
                    low.append(int(grams.sum()))
                    sketches.append(_sketch(grams))
            ids = batch.column("doc_id").take(pa.array(keep, pa.int64()))
            digests = [pa.array(np.array(d, np.uint64).view(np.int64)) for d in (high, low)]
            yield pa.RecordBatch.from_arrays([ids, *digests, pa.array(sketches, pa.binary())], ["id", "high", "low", "sketch"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "id bigint, high bigint, low bigint, sketch binary")


def _split(rows: DataFrame, threshold: float, level: int) -> DataFrame:
    """Moves every row to the children of its bucket: one, and a second so
    often that a pair at the threshold shares one child on average."""
    draw = lambda k, n: F.pmod(F.xxhash64("path", F.lit(level), F.lit(k)), F.lit(n))
    child = lambda j: F.xxhash64("path", j, F.substr("sketch", (j + 1).cast("int"), F.lit(1)))
    second = F.when(draw(2, 1_000) < 1_000 * (1 / threshold - 1), child(draw(1, SKETCH)))
    children = F.array_distinct(F.array_compact(F.array(child(draw(0, SKETCH)), second)))
    return rows.withColumn("path", F.explode(children))


def _agreement(threshold: float) -> list[float]:
    """Probability of each number of equal sketch bytes for a pair at the threshold."""
    return [math.comb(SKETCH, k) * threshold**k * (1 - threshold) ** (SKETCH - k) for k in range(SKETCH + 1)]


def least_equal(threshold: float, recall: float) -> int:
    """Equal sketch bytes from which a pair is a candidate; costs a tenth of the misses allowed."""
    chances = _agreement(threshold)
    return max(k for k in range(SKETCH + 1) if sum(chances[:k]) <= (1 - recall) / 10)


def runs_needed(threshold: float, splits: int, recall: float) -> int:
    """Runs after which a pair at the threshold is found with probability ``recall``.

    All runs draw from one sketch, so they are independent only for a given
    number of equal bytes; the misses are averaged over that number.
    """
    two, least = 1 / threshold - 1, least_equal(threshold, recall)
    chances, apart_in_run = _agreement(threshold), []
    for equal in range(least, SKETCH + 1):
        met = 1.0
        for _ in range(splits):
            apart = 1 - equal / SKETCH * met
            met = 1 - apart * (1 - two + two * apart)
        apart_in_run.append(1 - met)
    runs = 1
    while sum(chances[:least]) + sum(p * a**runs for p, a in zip(chances[least:], apart_in_run)) > 1 - recall:
        runs += 1
    return runs


def _close_sketches(threshold: float, recall: float):
    least = least_equal(threshold, recall)

    def close_in_cells(sketches: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compares every row with the next one, then with the one after that, until no cell is long enough."""
        found = []
        for step in range(1, max(2, np.bincount(cell).max())):
            i = np.flatnonzero(cell[step:] == cell[:-step])
            same = (sketches[i] == sketches[i + step]).sum(axis=1, dtype=np.uint8)
            i = i[same >= least]
            found.append((i, i + step))
        i, j = zip(*found)
        return np.concatenate(i), np.concatenate(j)

    def link(columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        sketches = binary_rows(columns["sketch"], np.uint8)
        cell = columns["cell"].to_numpy()
        if cell[-1] > 0:
            return close_in_cells(sketches, cell)
        same = np.zeros((len(sketches), len(sketches)), np.uint8)
        for values in sketches.T:
            same += values[:, None] == values[None, :]
        return np.nonzero(np.triu(same >= least, 1))

    return link


def _similar_sets(threshold: float):
    def link(columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(v, np.uint64) for v in columns["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held[gram] > 1  # n-grams of one text only never overlap
        row, gram = row[shared], np.unique(gram[shared], return_inverse=True)[1]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        width = 4_096
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
            a, b = np.searchsorted(gram, (low, low + width))
            part = np.zeros((len(sets), width), np.float32)
            part[row[a:b], gram[a:b] - low] = 1
            overlap += part @ part.T
        union = sizes[:, None] + sizes[None, :] - overlap
        return np.nonzero(np.triu(overlap >= threshold * union - 1e-6, 1))

    return link


def _gram_rows(docs: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.tobytes() for g in ngram_sets(pc.fill_null(batch.column("text"), ""), n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "copies", "candidates")), pa.array(grams, pa.binary())],
                ["id", "copies", "candidates", "grams"],
            )

    return docs.mapInArrow(run, "id bigint, copies bigint, candidates bigint, grams binary")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): ``doc_id``,
    ``component_id`` (smallest id reachable by links, its own included),
    ``n_links`` (other documents linked directly) and ``kept`` (the document
    stands for its component).

    Texts without words, null ones included, link with nothing.  Rows that
    repeat a doc_id count as one document, rows without one are left out.  An empty table gives an empty result.
    """
    folder = job_dir(spark, "near_texts")
    docs = docs.where("doc_id is not null")
    _sketches(docs, n).dropDuplicates(["id"]).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    # Texts with equal sets are one row from here on.
    sets = sketches.groupBy("high", "low").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
    )
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Splits that every bucket needs at this number of texts come first, without counting.
    levels = max(1, math.ceil(math.log(max(1, sets.count()) / SMALL_BUCKET, 200)))
    # Buckets that stay large split up to MOST_SPLITS - 1 times more.
    runs = runs_needed(threshold, levels + MOST_SPLITS - 1, recall)
    rows = sets.withColumn("path", F.explode(F.sequence(F.lit(1), F.lit(runs)).cast("array<bigint>")))
    for level in range(levels):
        rows = _split(rows, threshold, level)
    edges = []
    for level in range(levels, levels + MOST_SPLITS):
        rows.select("path", "id", "copies", "sketch").write.parquet(f"{folder}/level-{level}")
        rows = spark.read.parquet(f"{folder}/level-{level}")
        large = rows.groupBy("path").count().where(F.col("count") > SMALL_BUCKET).select("path")
        if level == levels + MOST_SPLITS - 1 or large.isEmpty():
            edges.append(compare_cells(in_cells(rows, "path"), _close_sketches(threshold, recall), SMALL_BUCKET))
            break
        small = rows.join(large, "path", "left_anti")
        edges.append(compare_cells(in_cells(small, "path"), _close_sketches(threshold, recall), SMALL_BUCKET))
        rows = _split(rows.join(large, "path", "left_semi"), threshold, level)
    close = edges[0]
    for more in edges[1:]:
        close = close.unionAll(more)
    candidates = components(spark, close, f"{folder}/candidates").withColumnRenamed("component_id", "candidates")
    members = candidates.join(sets.select("id", "copies"), "id")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(members, "id").dropDuplicates(["id"])
    links = compare_cells(in_cells(_gram_rows(texts, n), "candidates"), _similar_sets(threshold))
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("id bigint, other bigint, links bigint").parquet(f"{folder}/links")
    reached = components(spark, links, f"{folder}/components")
    found = (
        sets.select("high", "low", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(reached, "id", "left")
        .select(
            "high",
            "low",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    placed = sketches.select("id", "high", "low").join(found, ["high", "low"]).drop("high", "low")
    return (
        docs.select(F.col("doc_id").cast("long").alias("id"))
        .distinct()
        .join(placed, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
