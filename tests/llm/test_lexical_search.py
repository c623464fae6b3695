"""Ranks and scores against a plain computation over all pairs."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from smolt.llm import lexical_search


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n_texts, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            damped = 10 + 90 * sum(c.values()) * n_texts // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damped))
                for t in set(terms(text)) if t in c
            )
            scores += [(-score, doc_id)] if score else []
        rows += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def found(docs, items, k=10):
    return sorted(tuple(r) for r in lexical_search.search(docs, items, k).collect())


def test_documents(spark, small):
    docs, items = spark.read.parquet(f"{small}/documents.parquet"), spark.read.parquet(f"{small}/benchmark.parquet")
    expected = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(tuple(r) for r in lexical_search.benchmark_matches(spark, small).collect()) == expected


@pytest.mark.parametrize("bucket", [4096, 7])
def test_made_up_texts(spark, monkeypatch, bucket):
    """Made-up texts over few words, with many ties; also in small buckets and blocks, with queries in several parts."""
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    if bucket < 100:
        monkeypatch.setattr(lexical_search, "BLOCK_TEXTS", 50)
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    rng = np.random.default_rng(bucket)
    word = lambda: f"w{int(rng.exponential(30))}"
    docs = [(i, " ".join(word() for _ in range(rng.integers(0, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]
    items = [(i, " ".join(word() for _ in range(rng.integers(1, 20)))) for i in range(25)]
    kinds = "doc_id long, text string", "item_id long, text string"
    assert found(spark.createDataFrame(docs, kinds[0]).repartition(3), spark.createDataFrame(items, kinds[1]), 4) == brute(docs, items, 4)


def test_odd_rows(spark):
    docs = [(1, "Straße STRASSE É é"), (2, None), (3, ""), (4, "-- ..."), (5, "a1_b2"), (None, "strasse"), (6, "x " * 50000 + "strasse")]
    items = [(1, "strasse, É"), (2, None), (3, ""), (4, "unseen"), (5, "A1 b2 b2"), (None, "x")]
    wide = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, score int")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    assert found(wide, asked) == brute(docs, [i for i in items if i[0]])
    assert found(wide.limit(0), asked) == found(wide, asked.limit(0)) == []
