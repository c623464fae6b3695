"""Greedy word-piece lengths of texts, from a longest-match automaton.

A word is cut into the longest vocabulary entry it starts with, then the longest entry that what is left starts with, and
so on. The automaton finds how many pieces that gives in one pass over the word, without building them: each node of
the vocabulary's trie has a failure link to the node of what is left once the pieces that are then certain are taken
off, and the number of those pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smolt.llm.words import documents, in_steps, text_array, tokenizer_file, word_numbers

#: Longer words are walked one by one, so that a step over many words never waits for one of them.
LONG_WORD = 256
#: Bytes of text whose distinct words are counted together; more text has fewer of them for its size.
STEP_BYTES = 4 << 20


class PieceCounter:
    """Counts greedy longest-match pieces of byte strings. A string that can't be cut up whole counts as one piece."""

    def __init__(self, vocabulary: Iterable[bytes]):
        edges: list[dict[int, int]] = [{}]
        whole = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                if byte not in edges[node]:
                    edges[node][byte] = len(edges)
                    edges.append({})
                    whole.append(False)
                node = edges[node][byte]
            whole[node] = node > 0
        fail, popped = [-1] * len(edges), [0] * len(edges)  # -1: what is left can't be cut up
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in edges[parent].items():
                    below.append(node)
                    if whole[node]:
                        fail[node], popped[node] = 0, 1
                        continue
                    at, taken = fail[parent], popped[parent]
                    while at >= 0 and byte not in edges[at]:
                        at, taken = fail[at], taken + popped[at]
                    if at >= 0:
                        fail[node], popped[node] = edges[at][byte], taken
            level = below
        self.edges, self.fail, self.popped = edges, np.array(fail), np.array(popped)
        pairs = sorted((node * 256 + byte, child) for node, out in enumerate(edges) for byte, child in out.items())
        self.keys, self.children = (np.array(x, np.int64) for x in zip(*pairs, (len(edges) * 256, -1)))

    def _go(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The child of each node by its byte; -1 where there is none."""
        key = nodes * 256 + data
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.children[at], -1)

    def count_one(self, word: bytes) -> int:
        node = count = 0
        for byte in word:
            while byte not in self.edges[node]:
                count += int(self.popped[node])
                node = int(self.fail[node])
                if node < 0:
                    return 1
            node = self.edges[node][byte]
        while node > 0:
            count, node = count + int(self.popped[node]), int(self.fail[node])
        return 1 if node < 0 else count

    def count(self, words: list[bytes]) -> np.ndarray:
        """Pieces of each word; all words take each step together."""
        counts = np.zeros(len(words), np.int64)
        sizes = np.array([len(word) for word in words], np.int64)
        for i in np.flatnonzero(sizes > LONG_WORD):
            counts[i] = self.count_one(words[i])
        order = np.argsort(-sizes, kind="stable")
        order = order[(sizes[order] <= LONG_WORD) & (sizes[order] > 0)]
        if not len(order):
            return counts
        data = np.frombuffer(b"".join([words[i] for i in order]), np.uint8).astype(np.int64)
        size = sizes[order]
        start = np.cumsum(size) - size
        node, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for step in range(int(size[0])):
            live = np.flatnonzero((size > step) & (node >= 0))
            byte = data[start[live] + step]
            while len(live):
                child = self._go(node[live], byte)
                node[live[child >= 0]] = child[child >= 0]
                live, byte = live[child < 0], byte[child < 0]
                count[live] += self.popped[node[live]]
                node[live] = self.fail[node[live]]
                # From the root a failure link leads nowhere, as from any node whose rest can't be cut up.
                byte, live = byte[node[live] >= 0], live[node[live] >= 0]
        while (live := np.flatnonzero(node > 0)).size:
            count[live] += self.popped[node[live]]
            node[live] = self.fail[node[live]]
        counts[order] = np.where(node < 0, 1, count)
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    with open(path, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def count_pieces(docs: DataFrame, ranks: str) -> DataFrame:
    """Words and greedy pieces of each text of `docs` (doc_id, text).

    `ranks` is the path of a vocabulary of byte strings in base64, one a line. Entries that start with a space start
    words, the others go on within them. Words are split at ASCII white space. Returns `doc_id`, `n_words`, `n_pieces`,
    one row for each row of `docs`; both counts are 0 for a null text or one without words. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks)
        for batch in batches:
            for step in in_steps(batch, "text", STEP_BYTES):
                codes, ends, distinct = word_numbers(text_array(step.column("text")))
                pieces = counter.count([b" " + word for word in distinct.cast(pa.large_binary()).to_pylist()])
                total = np.concatenate([[0], np.cumsum(pieces[codes])])[ends]
                counts = [pa.array(np.diff(x, prepend=0), pa.int64()) for x in (ends, total)]
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), *counts], ["doc_id", "n_words", "n_pieces"])

    return docs.selectExpr("bigint(doc_id) doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece counts of all documents with the 50k byte-level vocabulary."""
    return count_pieces(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
