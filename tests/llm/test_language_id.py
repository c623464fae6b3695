"""Held-out accuracy of language profiles, and texts without a language."""

import numpy as np
from pyspark.sql import functions as F

from smolt.llm import language_id


def test_held_out_accuracy(spark, small):
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").where("length(text) > 100")
    found = language_id.document_languages(spark, small).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.sum(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert n > 20 and right >= 0.97 * n


def test_vectors_depend_on_order():
    """A bundle is the sum of its runs, and runs of the same letters in another order are unlike."""
    owner, number, parts = language_id.letter_runs(["abc", "cba", "x"])
    vectors = language_id.run_vectors(parts)
    total = language_id.bundle(owner, number, parts, 3)
    expected = np.zeros_like(total)
    np.add.at(expected, owner, vectors[number])
    assert (total == expected).all()
    assert abs(np.corrcoef(total)[0, 1]) < 0.6


def test_odd_rows(spark):
    rows = [(1, "the thing and the other", "en", "a"), (2, None, "en", "b"), (3, "", None, "c"), (4, "123 !", "de", "d"),
            (5, "der und die das nicht", "de", "e"), (5, "der und die das nicht", "de", "e"), (None, "the and", None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language_id.identify(docs, language_id.learn(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "en", "und", "und", "und", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found) and found[0].lang is None
    none = language_id.identify(docs, language_id.learn(docs.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert language_id.identify(docs.limit(0), {}).collect() == []
