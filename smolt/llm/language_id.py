"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is the product of its letters' vectors, the
first turned by two places and the second by one, so that order counts. A text's vector is the sum of its runs', a
language's prototype the sum over its texts. A text has the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt.llm.words import documents, give_back_memory, in_steps, per_text, text_array

DIMENSIONS = 1024
UNKNOWN = "und"
#: Distinct letter runs whose vectors are held at a time.
BLOCK = 4096
EDGE = 0  # stands for any stretch without letters


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)], bool)


@lru_cache(maxsize=1 << 16)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, run number) of every three-letter run, and the distinct runs as rows of code points."""
    joined = "\n".join(text.lower() for text in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text.lower()) + 1 for text in texts])
    points = np.where(_letters()[points], points, EDGE)
    keep = (points != EDGE) | (np.concatenate([[1], points[:-1]]) != EDGE)  # one edge between words
    points, owner = points[keep], owner[keep]
    points, owner = np.concatenate([[EDGE], points]), np.concatenate([owner[:1], owner])
    a, b, c = points[:-2], points[1:-1], points[2:]
    full = b != EDGE  # an edge is only ever the first or the last of a run
    runs = (a[full] << 42) | (b[full] << 21) | c[full]
    distinct, number = np.unique(runs, return_inverse=True)
    parts = np.stack([distinct >> 42, (distinct >> 21) & 0x1FFFFF, distinct & 0x1FFFFF], axis=1)
    return owner[1:-1][full], number, parts


def run_vectors(parts: np.ndarray) -> np.ndarray:
    """Vectors of letter runs: the letters' vectors, turned by their place, multiplied."""
    letters, at = np.unique(parts, return_inverse=True)
    table = np.stack([_letter_vector(int(x)) for x in letters])
    at = at.reshape(parts.shape)
    return (np.roll(table, 2, axis=1)[at[:, 0]] * np.roll(table, 1, axis=1)[at[:, 1]] * table[at[:, 2]]).astype(np.float32)


def bundle(owner: np.ndarray, number: np.ndarray, parts: np.ndarray, n: int) -> np.ndarray:
    """The sum of its runs' vectors for each of `n` owners."""
    total = np.zeros((n, DIMENSIONS), np.float32)
    for first in range(0, len(parts), BLOCK):
        some = parts[first : first + BLOCK]
        inside = slice(None) if len(parts) <= BLOCK else (number >= first) & (number < first + len(some))
        cells = owner[inside] * len(some) + number[inside] - first
        counts = np.bincount(cells, minlength=n * len(some)).reshape(n, -1).astype(np.float32)
        total += counts @ run_vectors(some)
    return total


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes of the languages of `docs` (text, lang), unit vectors. Rows without a text or language teach nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for step in in_steps(batch, "text"):
                langs = step.column("lang").to_pylist()
                names = sorted(set(langs))
                owner, number, parts = letter_runs(text_array(step.column("text")).to_pylist())
                lang = np.array([names.index(x) for x in langs])
                if len(parts):
                    for name, vector in zip(names, bundle(lang[owner], number, parts, len(names)).astype(np.float64)):
                        sums[name] = sums.get(name, 0) + vector
            give_back_memory()
        for name, vector in sums.items():
            places = pa.array(np.arange(DIMENSIONS), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), places, pa.array(vector)], ["lang", "place", "x"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    # One row for each language and dimension reaches the driver, whatever the number of documents.
    sums = known.mapInArrow(run, "lang string, place int, x double").groupBy("lang", "place").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for lang, place, x in sums.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[place] = x
    return {lang: x / np.linalg.norm(x) for lang, x in sorted(found.items()) if x.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """`docs` with `lang_pred`, the language of its column `text`, and `score`, the cosine cut to 0 to 1.

    A text that is null or has no letter has the language `und` and score 0, as has every text if there are no
    prototypes. Of equally near languages the first by name is taken. Columns of `docs` named like the new ones are
    replaced, all others and all rows kept.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def predict(texts: pa.Array) -> list:
        owner, number, parts = letter_runs(texts.to_pylist())
        if not len(parts) or len(names) == 1:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        vectors = bundle(owner, number, parts, len(texts))
        size = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ table[:-1].T / np.maximum(size, 1e-9)[:, None]
        best = np.where(np.bincount(owner, minlength=len(texts)) > 0, cosines.argmax(axis=1), len(names) - 1)
        return [names[best], np.where(best < len(names) - 1, cosines.max(axis=1).clip(0, 1), 0).astype(np.float64)]

    # Spark repeats a function that it may take for a plain one wherever its result is used, as in a filter on the language.
    once = per_text("lang_pred string, score double", predict).asNondeterministic()
    found = docs.withColumn("_found", once("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def fold(column: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold, 0 to `folds` - 1, from the checksum of its id; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds; the fifth is marked `held_out`."""
    docs = documents(spark, sf_dir)
    prototypes = learn(docs.where(fold() != 0))
    found = identify(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
