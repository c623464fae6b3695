"""Classes and links against a comparison of all pairs."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from smolt.llm import near_copies


def brute(rows):
    """{row number: (class members, number of links)} by comparing the run sets of all pairs."""
    runs = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {i: set() for i in range(len(rows))}
    for a, b in itertools.combinations(range(len(rows)), 2):
        small, large = sorted((len(runs[a]), len(runs[b])))
        if small and 5 * small >= 4 * large and 5 * len(runs[a] & runs[b]) >= 4 * len(runs[a] | runs[b]):
            links[a].add(b)
            links[b].add(a)
    least = {}
    for start in sorted(links, key=lambda i: (rows[i][0] is None, rows[i][0])):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in least:
                least[i] = rows[start][0]
                todo += links[i]
    return sorted((rows[i][0] or -1, least[i] or -1, len(links[i])) for i in links)


def found(docs):
    return sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in near_copies.classes(docs).collect())


def made_up(rng, n):
    """Groups of texts that differ by a few words, with exact copies."""
    rows = []
    for group in range(n):
        words = [f"w{x}" for x in rng.integers(0, 900, rng.integers(3, 120))]
        for _ in range(rng.integers(1, 9)):
            own = list(words)
            for at in rng.integers(0, len(own), rng.integers(0, 4)):
                own[at] = f"x{rng.integers(0, 10**6)}"
            rows.append((len(rows) + 1, " ".join(own)))
    return rows


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").where("doc_id > 0")
    assert found(docs) == brute([tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("block", [128, 3])
def test_made_up_groups(spark, monkeypatch, block):
    """Also with components split over many pairs of blocks."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = made_up(np.random.default_rng(block), 40)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one  two"), (None, "one two"), (5, rows[4][1]), (5, rows[4][1])]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == brute(rows)


def test_large_groups_are_verified_alike():
    """The product over all pairs gives what comparing lists gives."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**32, 60, np.uint32)
    runs = [np.unique(np.concatenate([base[rng.random(60) < 0.95], rng.integers(0, 2**32, 3, np.uint32)])) for _ in range(90)]
    links, _ = near_copies.verify(runs, np.ones(90, np.int64), np.zeros(90, np.int64))
    sets = [set(x.tolist()) for x in runs]
    exact = [sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for a in sets]
    assert links.tolist() == exact and sum(exact) > 200


def test_no_rows(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_one_of_each_class_stays(spark):
    rows = made_up(np.random.default_rng(9), 25)
    rows += [(900, None), (901, ""), (3, rows[2][1]), (3, "another text under the same number here"), (None, "no number")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, text_key string")
    kept = near_copies.one_of_each(docs).collect()
    groups = {r.class_id for r in near_copies.classes(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")).collect()}
    assert len(kept) == len(groups) and {tuple(r) for r in kept} <= {(*row, "x") for row in rows}
