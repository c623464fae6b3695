"""Stages over the documents: what goes, what stays, and what is changed."""

import re

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    columns, left = docs.columns, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, spark.createDataFrame(left[-1], docs.schema), small)
        assert docs.columns == columns
        left.append(docs.collect())
    everything, language, quality, single, clean = left
    assert len(everything) == len(language)
    gone = {r.doc_id for r in language} - {r.doc_id for r in quality}
    assert all(labels.get(i, 0) == 0 or len(r.text.split()) < 50 for r in language if (i := r.doc_id) in gone)
    assert 0 < len(single) < len(quality) and len(clean) == len(single)
    assert not any("@mail" in r.text for r in clean) and all(r.n_chars == len(r.text) for r in clean)
    pieces = corpus_pipeline.run(spark, small).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in clean}


def test_texts_without_any_known_language_are_kept(spark):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 + 3", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(1, None), (2, None)]


def test_further_columns_stay(spark):
    """Columns named like those that operators add, on made-up texts."""
    names = ["lang_pred", "_row", "spans", "broken_rule", "_found", "TEXT_KEY", "_base", "score"]
    rows = [(i, f"{i} " + " ".join(f"word{chr(97 + j % 26)}{j * i % 91} and" for j in range(60)) + ".", "en", *names) for i in range(1, 4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names]).withColumns({"source": F.lit("x"), "n_chars": F.lit(1)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == 3
        assert all([r[name] for name in names] == names for r in kept.collect())


def test_language_is_told_once_for_each_text(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plan = corpus_pipeline.known_language(spark, docs, small)._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"call\(text#\d+\)#\d+", plan))) == 1 and plan.count("ArrowEvalPython") == 1
