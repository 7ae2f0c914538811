"""Exact top-k search by inner product, with MaxScore.

Each dimension is a query term; its postings are the rows whose component has
the sign of the query's, so that the term adds to their score.  A term's bound
is the most it can add.  Terms whose bounds together stay under the k-th best
score so far are non-essential: a row found in their postings alone cannot
reach the top.  The search takes the rows of the essential postings and adds
up their other terms only while they can still compete.

Rows are dealt out in shards; each shard answers every query on its own, and
the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 4_096
QUERY_ROWS = 1_024
# Terms added between two looks at which rows still compete.
_STEP = 8


def search_shard(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows, ties to smaller ids; rows of ``own_id`` are left out.

    ``rows`` has one line per dimension.
    """
    highest, lowest = rows.max(axis=1), rows.min(axis=1)
    bounds = np.maximum(np.maximum(query * highest, query * lowest), 0)
    order = np.argsort(-bounds, kind="stable")
    # What the terms from each place on can still add.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    # The rows that gain most from the strongest term set the first bar.
    strongest = query[order[0]] * rows[order[0]]
    probe = np.argpartition(-strongest, min(4 * k, len(ids) - 1))[: 4 * k]
    probe = probe[ids[probe] != own_id]
    scores = query @ rows[:, probe]
    bar = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else None
    essential = len(order) if bar is None else int(np.searchsorted(-rest, -bar, "right"))
    if bar is None or bar <= 0:
        alive = np.flatnonzero(ids != own_id)
    else:
        posted = np.zeros(len(ids), bool)
        for d in order[:essential]:
            posted |= rows[d] * query[d] > 0
            if posted.all():
                break
        alive = np.flatnonzero(posted & (ids != own_id))
    total = np.zeros(len(alive), np.int64)
    for low in range(0, len(order), _STEP):
        terms = order[low : low + _STEP]
        total += query[terms] @ rows[np.ix_(terms, alive)]
        if bar is not None:
            competes = total + rest[min(low + _STEP, len(order))] >= bar
            alive, total = alive[competes], total[competes]
    best = np.lexsort((ids[alive], -total))[:k]
    return ids[alive][best], total[best]


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's k best rows.

    Both tables have ``id`` and ``vector`` (array of long, no nulls).  A query
    is compared with the rows of its length, but for those of its own id; a
    query without any gets no rows.  Ties go to the smaller id.  Repeated rows
    are separate candidates, rows without id take no part.  Queries that repeat
    an id count as one.
    """
    rows, queries = (t.where("id is not null") for t in (rows, queries))
    queries = queries.dropDuplicates(["id"])
    n_shards = max(1, -(-rows.count() // SHARD_ROWS))
    n_parts = max(1, -(-queries.count() // QUERY_ROWS))
    # Every shard meets every part of the queries once, in a group of bounded size.
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    left = rows.select(deal(n_shards).alias("shard"), spread(n_parts).alias("part"), length, "id", "vector")
    right = queries.select(spread(n_shards).alias("shard"), deal(n_parts).alias("part"), length, "id", "vector")

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked) and len(found["vector"].iloc[0]):
            ids = found["id"].to_numpy()
            lines = np.ascontiguousarray(np.stack(found["vector"].to_numpy()).astype(np.int64).T)
            for query_id, query in zip(asked["id"], asked["vector"]):
                best, scores = search_shard(lines, ids, np.asarray(query, np.int64), query_id, k)
                out.append(pd.DataFrame({"query_id": query_id, "id": best, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    cell = ["shard", "part", "length"]
    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        search, "query_id bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
