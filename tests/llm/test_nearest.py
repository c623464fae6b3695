"""Recall against a search of all rows, ties and vectors that take no part."""

import numpy as np

from smolt.llm import nearest


def brute(ids, vectors, query, k=5):
    at = list(ids).index(query)
    sizes = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors[at] / (sizes * sizes[at])
    order = [i for i in np.lexsort((ids, -np.round(cosines, 12))) if i != at][:k]
    return [int(ids[i]) for i in order], [float(cosines[i]) for i in order]


def test_recall(spark, small):
    folder = small.replace("sf0.001", "sf0.01")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    hits = 0
    for query, rows in found.items():
        expected, cosines = brute(ids, vectors, query)
        hits += len({r.vec_id for r in rows} & set(expected))
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5] and rows[0].score <= cosines[0] + 1e-12
    assert hits >= 0.9 * 5 * len(found)


def test_recall_in_one_large_block():
    """Made-up vectors without structure, the hardest to prune."""
    rng = np.random.default_rng(1)
    vectors, ids = rng.standard_normal((4000, 32)), np.arange(4000)
    found = {}
    for query, other, _ in nearest.search(ids, vectors, ids[:40], vectors[:40], 5):
        found.setdefault(query, set()).add(other)
    assert sum(len(found[q] & set(brute(ids, vectors, q)[0])) for q in range(40)) >= 0.9 * 200


def test_odd_rows(spark):
    nan, far = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], 1) for i in range(50, 60)] + [(0, [2.0, 1.0], 1), (1, None, 1), (2, [0.0, 0.0], 1), (3, [nan, 1.0], 1),
            (4, [far, 1.0], 1), (5, [1.0, None], 1), (6, [], 1), (7, [1.0, 2.0, 3.0], 1), (None, [1.0, 1.0], 1), (50, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    queries = vectors.where("vec_id % 50 = 0 or vec_id is null")
    found = [tuple(r)[:3] for r in nearest.nearest(vectors, queries).orderBy("query_id", "rank").collect()]
    assert found == [(0, i + 1, 50 + i) for i in range(5)] + [(50, i + 1, 51 + i) for i in range(5)]
    assert nearest.nearest(vectors.limit(0), queries).collect() == []
    assert len(nearest.nearest(vectors.where("vec_id < 51"), queries, 5).collect()) == 2
