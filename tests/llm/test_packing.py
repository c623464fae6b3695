"""Packing keeps every token once, in order, and finds the cheapest cuts."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from smolt.llm import packing
from smolt.llm.words import tokenizer_file

# Made-up texts, odd ones included.
TEXTS = [
    "One sentence. Another one! And a third?\nA new line (with \"quotes.\") and  two spaces.", None, "", " ", "\n\n a\t b\r\n",
    "word " * 3000, "x" * 5000, "tail space ", "   x 　", "a\x1cb \x1c c", "é ñ 漢字 🙂 it's we'll 12 345",
    "same text", "same text", "a\x0bb", "<|endoftext|> inside <|endoftext|>",
]


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, sequence_id long").coalesce(1)
    pieces = packing.pack(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p)
    for parts in windows.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *itertools.accumulate(p.length for p in parts)][:-1]
        assert sum(p.length for p in parts) <= 1024
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert {p.doc_tokens for p in own} == {len(ids)} and sum(p.length for p in own) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)


def test_runs_are_encoded_as_one_column():
    """Runs stay in Arrow; each one's ids are the tokenizer's, with a space before it unless it is marked or starts a line."""
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    runs = {"word": " word", "\vThe": "The", "\nline.": "\nline.", "\v": "", "end!\"": " end!\"", "é漢\t": " é漢\t", '"': ' "', "\v ": " "}
    ids, sizes, closes, breaks = packing.Encoder(path).encode_runs(pa.array(runs, pa.large_string()))
    expected = [Tokenizer.from_file(path).encode(x, add_special_tokens=False).ids for x in runs.values()]
    assert sizes.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])
    assert closes.tolist() == [False, False, True, False, True, False, True, False]
    assert breaks.tolist() == [False, False, True, False, False, False, False, False]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_as_little_as_any(seed):
    """Against all subsets of the allowed cuts."""
    rng = np.random.default_rng(seed)
    at = np.concatenate([[0], np.cumsum(rng.integers(1, 8, 9))])
    penalty = rng.integers(0, 6, len(at))

    def cost(cuts):
        ends = [0, *cuts]
        gaps = [b - a for a, b in itertools.pairwise(ends)]
        fines = dict(zip(at.tolist(), penalty.tolist()))
        return sum(10 - g for g in gaps) + sum(fines[c] for c in cuts) if max(gaps) <= 10 else 10**9

    inner, last = at[1:-1].tolist(), int(at[-1])
    ways = [[*some, last] for n in range(len(inner) + 1) for some in itertools.combinations(inner, n)]
    assert cost(packing.best_cuts(at, penalty, 10)) == min(map(cost, ways))
