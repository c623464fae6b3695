"""The automaton against cutting words piece by piece."""

import base64

import numpy as np

from smolt.llm import piece_counts


def greedy(word, vocabulary):
    """Pieces by trying every prefix, longest first."""
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_random_vocabularies():
    rng = np.random.default_rng(3)

    def word(most):
        return bytes(rng.choice([97, 98, 99], rng.integers(1, most)).tolist())

    for _ in range(60):
        vocabulary = {word(7) for _ in range(rng.integers(2, 14))}
        counter = piece_counts.PieceCounter(vocabulary)
        words = [word(15) for _ in range(40)] + [b"", word(900)]
        expected = [greedy(w, vocabulary) for w in words]
        assert counter.count(words).tolist() == expected
        assert [counter.count_one(w) for w in words] == expected


def test_documents(spark, small):
    docs = spark.createDataFrame(
        [(1, "the thing  is\n", 1), (1, "the thing  is\n", 1), (2, None, 2), (3, "", 3), (None, "é" * 400, 4), (5, " ", 5)],
        "doc_id long, text string, n_words int",
    )
    path = piece_counts.tokenizer_file("byte_bpe_50k.tiktoken")
    vocabulary = {base64.b64decode(line.split()[0]) for line in open(path, "rb")}
    both = docs.select("doc_id", "text").union(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"))
    expected = [
        (r.doc_id, len(w := (r.text or "").encode().split()), sum(greedy(b" " + x, vocabulary) for x in w)) for r in both.collect()
    ]
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, piece_counts.count_pieces(both, path).collect()), key=key) == sorted(expected, key=key)
    assert piece_counts.count_pieces(docs.limit(0), path).collect() == []
