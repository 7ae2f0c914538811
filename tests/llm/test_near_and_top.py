import itertools
import random

import numpy as np

from tablekit.llm import groups, near_texts, near_vectors, top_k


def reachable(ids, pairs):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def grams(text, n=5):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_of_chains_and_stars(spark, scratch):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (250, 200), (200, 250)]
    edges = spark.createDataFrame(pairs, "id bigint, other bigint")
    found = {r["id"]: r["component_id"] for r in groups.components(spark, edges, f"{scratch}/c").collect()}
    assert found == reachable({x for p in pairs for x in p}, pairs)


def test_every_pair_of_a_group_meets_once(spark):
    rows = spark.createDataFrame([(1, i, 1) for i in range(30)] + [(2, 99, 1)], "key int, id bigint, copies bigint")
    every = lambda columns: np.triu_indices(len(columns["id"]), 1)
    links = groups.compare_cells(groups.in_cells(rows, "key", block_rows=4), every).groupBy("id").sum("links").collect()
    assert {r[0]: r[1] for r in links} == {i: 29 for i in range(30)}


def test_small_cells_are_compared_together(spark):
    # Texts made up for the test: group g has g % 7 + 1 of them, every third sketch of a group differs from the others.
    rows = [(g, 100 * g + k, k % 2 + 1, bytes([g % 256, k % 3 == 2] * 32)) for g in range(300) for k in range(g % 7 + 1)]
    rows += [(300, 30_000 + k, 1, bytes([k % 5] * 64)) for k in range(150)]  # one group of several blocks
    rows = spark.createDataFrame(rows, "key long, id long, copies long, sketch binary").coalesce(1)
    cells = groups.in_cells(rows, "key", block_rows=60).coalesce(1)
    close, calls = near_texts._close_sketches(0.8, 0.999), spark.sparkContext.accumulator(0)

    def counted(columns):
        calls.add(1)
        return close(columns)

    found = lambda together: sorted(map(tuple, groups.compare_cells(cells, counted, together).collect()))
    alone = found(0)
    assert alone and calls.value > 250
    calls.value = 0
    assert found(64) == alone
    assert calls.value < 20


def test_near_texts_match_brute_force(spark, documents):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        base = draw.choices(vocabulary, k=draw.choice([3, 5, 60, 200]))
        for _ in range(draw.choice([1, 1, 3, 8])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "?!", texts[0], texts[0].upper() + "."]
    sets = {i: grams(t) for i, t in enumerate(texts)}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    found = near_texts.near_duplicates(spark, documents([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert len(found) == len(texts)
    smallest = reachable(sets, pairs)
    for r in found:
        assert r["component_id"] == smallest[r["doc_id"]]
        assert r["n_links"] == sum(r["doc_id"] in p for p in pairs)
        assert r["kept"] == (smallest[r["doc_id"]] == r["doc_id"])


def test_pairs_at_the_threshold_meet_in_the_planned_runs():
    draw, pairs, missed = random.Random(5), 20_000, 0

    def meets(equal, splits):
        children = 1 + (draw.random() < 0.25)
        return not splits or any(draw.random() < equal and meets(equal, splits - 1) for _ in range(children))

    runs = near_texts.runs_needed(0.8, 6, 0.999)
    for _ in range(pairs):
        equal = sum(draw.random() < 0.8 for _ in range(near_texts.SKETCH)) / near_texts.SKETCH
        missed += not any(meets(equal, 6) for _ in range(runs))
    assert missed <= 0.0016 * pairs


def test_near_texts_of_odd_and_empty_tables(spark, odd_documents):
    found = {r["doc_id"]: r for r in near_texts.near_duplicates(spark, odd_documents).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert {i for i in found if found[i]["component_id"] == 5} == {5, 6, 7}
    assert near_texts.near_duplicates(spark, odd_documents.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.standard_normal((60, 48)):
        for _ in range(rng.integers(1, 6)):
            rows.append((centre + rng.standard_normal(48) * 0.12).tolist())
    rows += [rows[0], rows[0], [0.0] * 48, None, [float("nan")] * 48, [None] * 48, [1.0, 2.0], [2.0, 4.0]]
    labels = [None if i == 5 else int(i % 17 == 0) for i in range(len(rows))]
    table = spark.createDataFrame(
        [(i, v, label) for i, (v, label) in enumerate(zip(rows, labels))], "vec_id bigint, embedding array<float>, label int"
    )
    usable = lambda v: v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    as_float = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(rows) if usable(v) and labels[i] is not None}
    unit = {i: v / np.linalg.norm(v) for i, v in as_float.items()}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(unit, 2)
        if labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98
    ]
    smallest = reachable(range(len(rows)), pairs)
    found = near_vectors.near_duplicates(spark, table, recall=0.999999).collect()
    assert len(pairs) > 20 and len(found) == len(rows)
    for r in found:
        assert (r["component_id"], r["n_links"]) == (smallest[r["vec_id"]], sum(r["vec_id"] in p for p in pairs))
    assert near_vectors.near_duplicates(spark, table.limit(0)).count() == 0


def test_estimates_stay_within_their_bound():
    rng = np.random.default_rng(4)
    unit = rng.standard_normal((200, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    signs, factors = near_vectors.codes(unit, 3)
    estimate = sum(
        (signs[:, k] * 2.0 - 1) / 8 @ (unit @ near_vectors.rotation(64, k)).T / factors[:, k, None] for k in range(3)
    ) / 3
    error = estimate - unit @ unit.T
    assert abs(error.mean()) < 0.005
    assert np.abs(error).max() < near_vectors.CONFIDENCE * np.sqrt((1 / factors**2 - 1).sum(axis=1).max() / 63) / 3


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (700, 6))
    vectors[50:60] = 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1])], "id bigint, vector array<bigint>")
    found = {}
    for r in top_k.top_k(rows, rows.where("id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert found[q] == [(i, scores[i]) for i in best]
    assert 900 not in found
    assert top_k.top_k(rows.limit(0), rows, 10).count() == 0


def test_top_k_answers_a_repeated_query_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "id bigint, vector array<bigint>")
    asked = rows.where("id = 3")
    found = top_k.top_k(rows, asked.unionAll(asked), 10).orderBy("rank").collect()
    assert [r["id"] for r in found] == list(range(29, 19, -1))
