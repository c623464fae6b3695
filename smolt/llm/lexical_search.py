"""Ranked search of texts by their terms, as a search for the largest inner products.

A text is a vector with one coordinate for each term that some query has, its impact: how often the text has the term,
damped by the text's length. A query is a vector of term weights. A task files its texts in buckets by the length of their
vectors, longest first. No text can score above the product of both lengths (Cauchy-Schwarz), so a query leaves out all
buckets from the first that can't reach its k-th best score so far. Inside a bucket only the texts with one of the
query's heaviest terms are looked at, and only while these coordinates and the length of the others allow that score.
What is left is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smolt.llm.words import documents, give_back_memory, in_steps, text_array, word_numbers

#: Bytes of query texts that are searched for together. Each such part of the queries takes a pass over all texts, and its
#: terms and texts are all that reaches the driver.
QUERY_BYTES = 4 << 20
BUCKET = 4096
#: Texts, and terms in them, that a task holds before it searches them.
BLOCK_TEXTS, BLOCK_TERMS = 16384, 1 << 20
#: Bounds are computed in floating point; this covers its error.
SLACK = 1 + 1e-9

#: Bytes as terms have them: letters A to Z in lower case, all other ASCII characters but letters and digits as spaces.
TERM_BYTES = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)] + list(range(128, 256)), np.uint8)

STATISTICS = "term int, n long"
RESULT = "item int, doc_id long, score long"


def term_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of each text, numbered: runs of ASCII letters, digits and all characters beyond ASCII."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, letters = texts.buffers()
    if letters is None or not len(texts):
        return word_numbers(texts)
    plain = pa.py_buffer(TERM_BYTES[np.frombuffer(letters, np.uint8)])
    return word_numbers(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, plain], offset=texts.offset))


def counted(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of each text in terms; then text, number in `terms` and count of each term that texts have of `terms`."""
    codes, ends, distinct = term_numbers(texts)
    sizes = np.diff(ends, prepend=0)
    number = pc.fill_null(pc.index_in(distinct, value_set=terms), -1).to_numpy(zero_copy_only=False)[codes] if len(codes) else codes
    known = number >= 0
    owner = np.repeat(np.arange(len(sizes)), sizes)[known]
    cells, counts = np.unique(owner * max(1, len(terms)) + number[known], return_counts=True)
    return sizes, cells // max(1, len(terms)), cells % max(1, len(terms)), counts


@dataclass
class Queries:
    """The terms that queries have, in order, and for each query the numbers of its own."""

    ids: list[int]
    terms: list[str]
    own: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int, str | None]]) -> Queries:
        """Texts under the same id make up one query."""
        texts: dict[int, list[str]] = {}
        for item, text in rows:
            texts.setdefault(item, []).append(text or "")
        codes, ends, distinct = term_numbers(pa.array([" ".join(x) for x in texts.values()], pa.string()))
        names = distinct.to_pylist() if len(codes) else []
        terms = sorted(names)
        place = {term: i for i, term in enumerate(terms)}
        number = np.array([place[x] for x in names], np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return cls(list(texts), terms, [np.unique(number[codes[a:b]]) for a, b in zip(starts, ends)] if names else [])


def statistics(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Number of texts with a term, number of all their terms, and number of texts that have each of `terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the numbers of texts and of their terms.
        total, values = np.zeros(len(terms) + 2, np.int64), pa.array(terms, pa.large_string())
        for batch in batches:
            for step in in_steps(batch, "text"):
                sizes, _, number, _ = counted(text_array(step.column("text")), values)
                total[:-2] += np.bincount(number, minlength=len(terms))
                total[-2:] += (np.count_nonzero(sizes), sizes.sum())
            give_back_memory()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["term", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(run, STATISTICS).groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


class Block:
    """Texts of a task in order of the length of their vectors, longest first, cut into buckets."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, weights: np.ndarray):
        squares = np.bincount(owner, weights[term] * (impact.astype(np.float64) ** 2), minlength=len(ids))
        order = np.argsort(-squares, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.squares, at = ids[order], squares[order], place[owner]
        # The terms of each text, to score it.
        by_text = np.argsort(at, kind="stable")
        self.term, self.impact = term[by_text], impact[by_text]
        self.first = np.searchsorted(at[by_text], np.arange(len(ids) + 1))
        # The texts of each term of each bucket, to find them.
        self.buckets = -(-len(ids) // BUCKET)
        filed = np.lexsort((at, term, at // BUCKET))
        keys = (at // BUCKET * len(weights) + term)[filed]
        self.lists = np.searchsorted(keys, np.arange(self.buckets * len(weights) + 1)).reshape(-1)
        self.list_text, self.list_impact = at[filed], impact[filed]
        self.weights = weights

    def scores(self, texts: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of texts for a query given by its weight for each term, 0 for those it lacks."""
        sizes = self.first[texts + 1] - self.first[texts]
        flat = np.repeat(self.first[texts] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        gained = np.concatenate([[0], np.cumsum(asked[self.term[flat]] * self.impact[flat])])
        ends = np.cumsum(sizes)
        return gained[ends] - gained[ends - sizes]

    def candidates(self, bucket: int, own: np.ndarray, least: int) -> np.ndarray:
        """Texts of a bucket that may score `least` or more. `own` are the query's terms, heaviest first."""
        first, stop = bucket * BUCKET, min((bucket + 1) * BUCKET, len(self.ids))
        weights = self.weights[own].astype(np.float64)
        # Length of the query without its first i terms.
        rest = np.sqrt(np.concatenate([np.cumsum(weights[::-1])[::-1], [0.0]]))
        # A text that has none of the first terms can't reach the score once the others are too short.
        reach = rest * math.sqrt(self.squares[first]) * SLACK
        focus = int(np.argmax(reach < least)) if (reach < least).any() else len(own)
        spans = [(self.lists[at], self.lists[at + 1]) for at in (bucket * len(self.weights) + own[:focus]).tolist()]
        if not sum(b - a for a, b in spans):
            return np.zeros(0, np.int64)
        texts = np.concatenate([self.list_text[a:b] for a, b in spans]) - first
        impacts = np.concatenate([self.list_impact[a:b] for a, b in spans]).astype(np.float64)
        gains = impacts * np.repeat(weights[:focus], [b - a for a, b in spans])
        sure = np.bincount(texts, gains, minlength=stop - first)
        left = np.maximum(0, self.squares[first:stop] - np.bincount(texts, gains * impacts, minlength=stop - first))
        found = np.bincount(texts, minlength=stop - first) > 0
        return first + np.flatnonzero(found & ((sure + rest[focus] * np.sqrt(left)) * SLACK + 1 >= least))


class Search:
    """The k best texts so far for each query."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.queries = [own[np.argsort(-weights[own], kind="stable")] for own in queries]
        self.lengths = [math.sqrt(weights[own].sum()) for own in queries]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, block: Block) -> None:
        asked = np.zeros(len(self.weights), np.int64)
        longest = np.sqrt(block.squares[::BUCKET])
        for i, own in enumerate(self.queries):
            asked[own] = self.weights[own]
            ids, scores = self.best[i]
            for bucket in range(block.buckets):
                least = int(scores[-1]) if len(scores) == self.k else 1
                if self.lengths[i] * longest[bucket] * SLACK + 1 < least:
                    break
                texts = block.candidates(bucket, own, least)
                found = block.scores(texts, asked)
                texts, found = texts[found >= least], found[found >= least]
                ids, scores = np.concatenate([ids, block.ids[texts]]), np.concatenate([scores, found])
                first = np.lexsort((ids, -scores))[: self.k]
                ids, scores = ids[first], scores[first]
            self.best[i] = ids, scores
            asked[own] = 0


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of `docs` (doc_id, text) that score highest for each of `items` (item_id, text).

    With N texts that have a term, L terms in them, n in the text, and df texts with a term that the text has tf times:
    the term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), its impact 10^9 tf div (1000 tf + 8 (10 + 90 n N div L)), and a
    text's score the sum of weight times impact over the terms that the item has.

    Returns `item_id`, `rank` (from 1), `doc_id` and `score`; equal scores by smaller doc_id. Only scores above 0 count, so
    items may have fewer rows, or none if their text is null, empty or without a known term. Rows without an id take no part;
    each other row of `docs` is a text of its own even if it repeats an id, and items that share an id are one item. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        some = search_for(docs, Queries.of([tuple(r) for r in rows]), k)
        found = some if found is None else found.unionByName(some)
    return found


def search_for(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """As `search`, for queries held in memory."""
    terms, own = queries.terms, queries.own
    n_texts, n_terms, having = statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, values = Search(own, weights, k), pa.array(terms, pa.large_string())
        held: list[tuple[np.ndarray, ...]] = []

        def look() -> None:
            starts = np.cumsum([0] + [len(x[0]) for x in held[:-1]])
            ids, owner, term, impact = (np.concatenate(x) for x in zip(*((i, o + s, t, m) for s, (i, o, t, m) in zip(starts, held))))
            held.clear()
            if len(term):
                best.add(Block(ids, owner, term, impact, weights))

        for batch in batches:
            for step in in_steps(batch, "text"):
                sizes, owner, term, tf = counted(text_array(step.column("text")), values)
                damped = 10 + 90 * sizes[owner] * n_texts // max(1, n_terms)
                held.append((step.column("doc_id").to_numpy(), owner, term, 10**9 * tf // (1000 * tf + 8 * damped)))
                if sum(len(x[0]) for x in held) >= BLOCK_TEXTS or sum(len(x[1]) for x in held) >= BLOCK_TERMS:
                    look()
            give_back_memory()
        if held:
            look()
        counts = [len(ids) for ids, _ in best.best]
        columns = [np.repeat(np.arange(len(counts)), counts)] + [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best.best)]
        if len(columns) == 3:
            kinds = (pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["item", "doc_id", "score"])

    found = docs.mapInArrow(run, RESULT)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.select("item", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
