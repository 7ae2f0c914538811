import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import jobs, neighbours

SCHEMA = "id bigint, vector array<float>, rank string"


def brute_force(rows, k):
    """(query, rank, id, distance) for every hundredth id, comparing all with all."""
    held = [(i, np.array(v, float)) for i, v, *_ in rows]
    out = []
    for i, query in held:
        if i % 100 == 0:
            near = sorted((float(np.sqrt(((v - query) ** 2).sum())), j) for j, v in held if j != i and len(v) == len(query))
            out += [(i, rank, j, distance) for rank, (distance, j) in enumerate(near[:k], 1)]
    return out


def test_hadamard_keeps_lengths_and_matches_its_matrix():
    x = np.random.default_rng(1).standard_normal((5, 8))
    matrix = np.ones((1, 1))
    while len(matrix) < 8:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(neighbours.hadamard(x), x @ matrix / np.sqrt(8))


def test_own_bucket_loses_nothing():
    x = np.random.default_rng(2).standard_normal((20, 10))
    losses = neighbours.bucket_losses(x, 0)
    assert losses.shape[1] == neighbours.n_buckets(10)
    assert (losses.argmin(axis=1) == neighbours.buckets(x, 0)).all()


@pytest.mark.parametrize("block_values", [1 << 20, 512])
def test_finds_most_true_neighbours_at_their_exact_distance(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", block_values)
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 16))
    # A third of the rows crowd around one centre.
    of = np.where(random.random(3_000) < 0.33, 0, random.integers(0, 12, 3_000))
    vectors = (centres[of] + 0.4 * random.standard_normal((3_000, 16))).astype(np.float32)
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = neighbours.nearest(spark, table, table.where("id % 100 = 0"), 10).collect()
    expected = brute_force(rows, 10)
    assert len(found) == len(expected) == 300
    true = {(q, i): d for q, _, i, d in expected}
    hits = [r for r in found if (r.query_id, r.id) in true]
    assert len(hits) >= 0.9 * len(true)
    assert all(abs(r.score - true[r.query_id, r.id]) < 1e-12 for r in hits)
    for query in {r.query_id for r in found}:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert own == sorted(own, key=lambda r: (r.score, r.id))


def test_odd_vectors_and_few_rows(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [5.0, 0.0, 0.0]),
        (4, None), (5, [0.0, 0.0, 0.0]), (6, [nan, 1.0, 0.0]), (7, [1.0, None, 0.0]), (8, [infinity, 0.0, 0.0]), (9, []),
        (None, [1.0, 0.0, 0.0]), (100, None), (200, [1.0, 1.0]), (300, [1.0]), (301, [1.5]),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = neighbours.nearest(spark, table, table.where("id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (300, 1, 301)]
    assert [round(r.score, 6) for r in found] == [1.414214, 1.414214, 4.0, 0.5]
    assert neighbours.nearest(spark, table.limit(0), table.limit(0)).count() == 0


def test_job_reports_neighbours_of_every_hundredth_vector(spark, tiny):
    found = jobs.embedding_neighbours(spark, tiny)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    vectors = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = {(q, i) for q, _, i, _ in brute_force(vectors, 10)}
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    assert len(got) == len(expected) and len(got & expected) >= 0.9 * len(expected)
    assert found.where(F.col("query_id") % 100 != 0).count() == 0
