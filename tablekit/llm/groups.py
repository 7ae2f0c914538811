"""Pairs within groups of any size, and connected components.

Comparing all rows of a group must not put the group into one task: one group
may hold a large part of a table.  ``in_cells`` deals each group out in cells
of two blocks, so that every pair of its rows meets in exactly one cell and no
cell exceeds a fixed size.  A cell reports links as stars (each row to the
first row it is connected with), never as all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 512
# Rows of small cells that are compared at once.
PACK_ROWS = 8_192

EDGES = "id bigint, other bigint, links bigint"


def in_cells(rows: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per cell: ``key``, ``a``, ``b`` and ``rows``, the cell's rows with their ``block``.

    ``rows`` needs an ``id``; groups of one row are left out.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.sequence(F.lit(0), blocks - 1)
    cells = F.transform(others, lambda j: F.struct(F.least("_block", j).alias("a"), F.greatest("_block", j).alias("b")))
    dealt = rows.join(sizes, key).withColumn("_block", block).withColumn("_cell", F.explode(cells))
    row = F.struct(F.col("_block").alias("block"), *[c for c in rows.columns if c != key])
    return dealt.groupBy(key, F.col("_cell.a").alias("a"), F.col("_cell.b").alias("b")).agg(
        F.collect_list(row).alias("rows")
    )


def star_edges(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n nodes linked by pairs (i, j): the smallest node that each is connected with."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _packs(sizes: np.ndarray, together: int) -> Iterator[tuple[int, int]]:
    """Ranges of cells to compare at once: those of at most ``together`` rows in packs, others alone."""
    pack, alone = (np.cumsum(sizes) - sizes) // PACK_ROWS, sizes > together
    begins = np.flatnonzero(alone[1:] | alone[:-1] | (pack[1:] != pack[:-1])) + 1
    return itertools.pairwise([0, *begins.tolist(), len(sizes)])


def compare_cells(
    cells: DataFrame, link: Callable[[dict[str, pa.Array]], tuple[np.ndarray, np.ndarray]], together: int = 0
) -> DataFrame:
    """Finds links in every cell.

    ``link`` gets the columns of a cell's rows and returns the linked pairs of
    row numbers, each pair once.  Cells of at most ``together`` rows come many
    at a time, one after the other; the column ``cell`` tells them apart.
    Yields for every linked row its ``id``, the ``other`` row that its star
    leads to, and ``links``: how many rows it is linked with, by their ``copies``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("rows")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            out: list[list[np.ndarray]] = [[], [], []]
            for low, high in _packs(sizes, together):
                rows = lists.slice(low, high - low).flatten()
                cell = np.repeat(np.arange(high - low), sizes[low:high])
                ids = rows.field("id").to_numpy(zero_copy_only=False)
                rows = rows.take(pa.array(np.lexsort((ids, cell))))  # so that stars lead to the smallest id
                columns = {f.name: rows.field(f.name) for f in rows.type} | {"cell": pa.array(cell)}
                i, j = link(columns)
                if not len(i):
                    continue
                ids, block, copies = (columns[c].to_numpy(zero_copy_only=False) for c in ("id", "block", "copies"))
                first = np.cumsum(sizes[low:high]) - sizes[low:high]
                two_blocks = np.minimum.reduceat(block, first) != np.maximum.reduceat(block, first)
                across = ~two_blocks[cell[i]] | (block[i] != block[j])  # pairs of one block belong to that block's own cell
                i, j = i[across], j[across]
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                linked = links > 0
                out[0].append(ids[linked])
                out[1].append(ids[star_edges(len(ids), i, j)][linked])
                out[2].append(links[linked].astype(np.int64))
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in out], ["id", "other", "links"]
                )

    return cells.select("rows").mapInArrow(run, EDGES)


def components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of all nodes of ``edges`` (id, other).

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Each round is
    stored under ``folder``, so a lost executor costs one round at most.  The number
    of rounds grows with the logarithm of the longest chain of links.
    """
    schema = "id bigint, other bigint"
    edges.select("id", "other").distinct().write.parquet(f"{folder}/0")
    last = None
    for k in itertools.count(1):
        now = spark.read.schema(schema).parquet(f"{folder}/{k - 1}").where("id <> other")
        both = now.unionAll(now.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        large = both.where("other > id").join(least, "id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("other").alias("least"))
        small = large.join(least, "id").select(
            F.explode(F.array(F.struct("id", F.col("least").alias("other")), F.struct(F.col("other").alias("id"), F.col("least").alias("other")))).alias("e")
        )
        small.select("e.*").where("id <> other").distinct().write.parquet(f"{folder}/{k}")
        stars = spark.read.schema(schema).parquet(f"{folder}/{k}")
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first())
        if state == last:
            break
        last = state
    members = stars.select("id", F.col("other").alias("component_id"))
    centres = stars.select(F.col("other").alias("id"), F.col("other").alias("component_id")).distinct()
    return members.unionAll(centres)


def binary_rows(column: pa.Array, dtype) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)

