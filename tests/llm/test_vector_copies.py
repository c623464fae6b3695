"""Links and components against a comparison of all pairs."""

import numpy as np
import pytest

from smolt.llm import vector_copies


def brute(rows):
    """(vec_id, links, least id of the component, kept) of each row, from all pairs."""
    near = {i: set() for i in range(len(rows))}
    for i, (_, a, label) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows[:i]):
            if label is not None and label == other and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                near[i].add(j)
                near[j].add(i)
    least = {}
    for start in sorted(near, key=lambda i: rows[i][0]):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in least:
                least[i] = rows[start][0]
                todo += near[i]
    return sorted((rows[i][0], len(near[i]), least[i], rows[i][0] == least[i]) for i in near)


def found(vectors):
    return sorted((tuple(r) for r in vector_copies.links(vectors).collect()), key=lambda r: (r[0] is None, r))


def made_up(rng, groups, width=24):
    """Groups of vectors around a common one, some very close, some about as far apart as links reach, with exact copies."""
    rows = []
    for group in range(groups):
        base = rng.standard_normal(width)
        for _ in range(rng.integers(1, 12)):
            noise = rng.standard_normal(width) * rng.choice([0, 0.02, 0.1, 0.13])
            rows.append((len(rows), (base + noise).astype(np.float32).astype(float).tolist(), int(rng.integers(0, 3) > 1)))
    return rows


@pytest.mark.parametrize("block", [1000, 3])
def test_made_up_groups(spark, monkeypatch, block):
    """Also with buckets split over many pairs of blocks."""
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    rows = made_up(np.random.default_rng(block), 60)
    result = found(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3))
    expected = brute(rows)
    assert sum(r[1] for r in expected) > 200
    missed = sum(abs(a[1] - b[1]) for a, b in zip(result, expected))
    assert [r[0] for r in result] == [r[0] for r in expected] and missed <= 0.01 * sum(r[1] for r in expected)


def test_one_large_group(spark):
    """Vectors that are all close to each other, so that any middle splits the group."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal(16)
    rows = [(i, (base + rng.standard_normal(16) * 0.06).tolist(), 1) for i in range(300)]
    result, expected = found(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), brute(rows)
    assert sum(r[1] for r in result) >= 0.995 * sum(r[1] for r in expected) and {r[2] for r in result} == {0}


def test_chunks_meet():
    """Held-out vectors turned by the widest angle meet in some table."""
    rng = np.random.default_rng(4)
    sample, others = (vector_copies.units(rng.standard_normal((3000, 64))) for _ in range(2))
    codes = vector_copies.learn(sample, 10**6)
    aside = rng.standard_normal(others.shape)
    aside = vector_copies.units(aside - np.einsum("ij,ij->i", aside, others)[:, None] * others)
    turned = 0.98 * others + np.sqrt(1 - 0.98**2) * aside
    assert (codes.chunks(others) == codes.chunks(turned)).any(axis=1).mean() > 0.995 and codes.bits >= 15
    assert 0.4 < ((codes.chunks(others) & 1) == 1).mean() < 0.6


def test_odd_rows(spark):
    nan, far = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [far, 1.0], [1.0, None]]
    rows = [(i, x, 1, 5) for i, x in enumerate(odd)]
    rows += [(10, [1.0, 2.0], 1, 5), (11, [2.0, 4.0], 1, 5), (11, [2.0, 4.0], 1, 5), (12, [1.0, 2.0], None, 5), (13, [1.0, 2.0], 2, 5),
             (14, [1.0, 2.0, 0.0], 1, 5), (15, [1e-30, 2e-30], 1, 5), (None, [1e30, 2e30], 2, 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int")
    alone = [(i, 0, i, True) for i in range(6)]
    assert found(vectors) == alone + [
        (10, 3, 10, True), (11, 3, 10, False), (11, 3, 10, False), (12, 0, 12, True), (13, 1, 13, True), (14, 0, 14, True),
        (15, 3, 10, False), (None, 1, 13, False)]
    assert found(vectors.limit(0)) == []
    assert found(vectors.where("vec_id < 6")) == alone
