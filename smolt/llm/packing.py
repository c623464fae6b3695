"""Packing of documents into training windows, in order, by dynamic programming.

Documents are tokenized and laid end to end, each closed by a separator token. A window is a run of at most
`window` tokens. Windows may end at the end of a document (free), at the end of a sentence (small penalty) or, where a
sentence is long, inside it (large penalty). Among all ways to cut the run, the one with the least padding plus
penalties is found with the recurrence

    cost(j) = penalty(j) + min over i within one window before j of cost(i) + window - (at(j) - at(i))

whose sliding minimum of cost(i) + at(i) is kept in a monotone queue, so each cut position costs constant time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from smolt.llm.words import documents, give_back_memory, in_steps, numbered, text_array, tokenizer_file

WINDOW = 1024
SEPARATOR = 0
SENTENCE_PENALTY = 2
INNER_PENALTY = 12
#: A stretch without a sentence end that is longer than this gets cut positions of its own, this many tokens apart.
INNER_STEP = 32
#: Bytes of text whose distinct runs are tokenized together; more text has fewer of them for its size.
STEP_BYTES = 16 << 20
#: Distinct runs that are tokenized at a time.
RUNS = 40_000
#: Bytes of text laid end to end before the open window is closed.
RUN_BYTES = 2 << 20

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

# Marks a run of text that has no space before it. Runs are split only where white space follows other characters, and
# there the vocabulary's own split pattern always has a boundary too, so runs can be tokenized one by one.
_BARE = "\v"
_UNUSUAL_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|\x0b| \z"
_CLOSES = r"""[.!?]\z|(\A|[.!?])["')]\z"""
_RUN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class Encoder:
    """Token ids of whole texts, tokenizing each distinct run of a batch once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, number in vocab.items():  # one character stands for one byte
            self.token_bytes[number] = len(token)

    def _runs(self, texts: pa.Array) -> pa.Array:
        """Each text as a list of runs; a run without the mark has a space before it unless it starts with a line end."""
        odd = pc.match_substring_regex(texts, _UNUSUAL_SPACE)
        lines = pc.replace_substring(texts, "\n", " \n")
        marked = pc.binary_join_element_wise(pa.scalar(_BARE, lines.type), lines, pa.scalar("", lines.type))
        runs = pc.split_pattern(marked, " ")
        if not pc.any(odd).as_py():
            return runs
        slow = [[_BARE + run for run in _RUN.findall(text)] for text in texts.filter(odd).to_pylist()]
        both = pa.concat_arrays([runs, pa.array(slow, runs.type)])
        at = np.arange(len(texts))
        at[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(slow))
        return both.take(pa.array(at))

    def encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all runs, one after another; for each run their number, and whether it ends a sentence or starts a line."""
        bare, breaks = pc.starts_with(runs, _BARE), pc.starts_with(runs, "\n")
        space = pc.if_else(pc.or_(bare, breaks), pa.scalar("", runs.type), pa.scalar(" ", runs.type))
        plain = pc.binary_join_element_wise(space, runs, pa.scalar("", runs.type))
        plain = pc.replace_with_mask(plain, bare, pc.utf8_slice_codeunits(runs.filter(bare), 1))
        # Runs that start with white space and don't end with it can stand in one text without changing each other.
        first, last = pc.utf8_slice_codeunits(plain, 0, 1), pc.utf8_slice_codeunits(plain, -1)
        joins = pc.and_not(pc.utf8_is_space(first), pc.utf8_is_space(last))
        together, alone = plain.filter(joins), plain.filter(pc.invert(joins))
        ends = pa.array([*range(0, len(together), 2000), len(together)], pa.int32())
        blocks = pc.binary_join(pa.ListArray.from_arrays(ends, together), pa.scalar("", runs.type)).to_pylist() + alone.to_pylist()
        parts = []
        for i in range(0, len(blocks), 20):  # the library's results take far more memory than the ids
            coded = self.tokenizer.encode_batch_fast(blocks[i : i + 20], add_special_tokens=False)
            parts += [np.array(x.ids, np.int32) for x in coded]
        ids = np.concatenate([np.zeros(0, np.int32), *parts])
        joins = joins.to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        run_ends = np.cumsum(pc.binary_length(plain).to_numpy()[order])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), run_ends, side="left") + 1
        ends[run_ends == 0] = 0
        starts = np.concatenate([[0], ends[:-1]])
        sizes = np.empty(len(plain), np.int64)
        sizes[order] = ends - starts
        back = np.empty(len(plain), np.int64)
        back[order] = starts
        closes = pc.match_substring_regex(runs, _CLOSES)
        return ids[spread(back, sizes)], sizes, closes.to_numpy(zero_copy_only=False), breaks.to_numpy(zero_copy_only=False)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of each stretch, one stretch after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def best_cuts(at: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Positions to cut at, of those in `at` (ascending, at most `window` apart, the first 0), with the least cost.

    The last position is always cut at. A cut costs its penalty, a window the tokens it lacks.
    """
    places, fines = at.tolist(), penalty.tolist()
    before, totals = [0] * len(places), [0]  # totals: the cost of cutting at a position, plus the position
    queue, head = [0], 0  # numbers of positions from `head` on, their totals ascending
    for j in range(1, len(places)):
        least = places[j] - window
        while places[queue[head]] < least:
            head += 1
        before[j] = queue[head]
        total = totals[queue[head]] + window + fines[j]
        while len(queue) > head and totals[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
        totals.append(total)
    cuts, j = [], len(places) - 1
    while j > 0:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts with their penalties, for `best_cuts`."""
    fines = np.full(doc_ends[-1] + 1, -1, np.int8)  # below 0 where no cut is allowed
    fines[sentence_ends] = SENTENCE_PENALTY
    fines[doc_ends] = fines[0] = 0
    ends = np.flatnonzero(fines >= 0)
    inner = (np.diff(ends) - 1) // INNER_STEP
    extra = np.repeat(ends[:-1], inner) + INNER_STEP * (spread(np.zeros(len(inner), np.int64), inner) + 1)
    fines[extra] = INNER_PENALTY
    at = np.flatnonzero(fines >= 0)
    return at, fines[at]


def pack_run(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Pieces of documents in windows, for documents that lie end to end in `ids`."""
    cuts = np.array(best_cuts(*cut_places(doc_ends, sentence_ends), window), np.int64)
    ends = np.union1d(cuts, doc_ends)
    starts = np.concatenate([[0], ends[:-1]])
    doc = np.searchsorted(doc_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right")
    doc_starts, window_starts = np.concatenate([[0], doc_ends[:-1]]), np.concatenate([[0], cuts[:-1]])
    raw = memoryview(ids.astype("<u4").tobytes())
    return {
        "doc": doc,
        "start": starts - doc_starts[doc],
        "length": ends - starts,
        "ids_crc32": np.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64),
        "doc_tokens": (doc_ends - doc_starts)[doc],
        "sequence": sequence,
        "offset": starts - window_starts[sequence],
    }


def pack_step(step: pa.RecordBatch, encoder: Encoder, window: int) -> Iterator[dict]:
    """Columns of pieces for each `RUN_BYTES` of text, with windows numbered from 0 in each.

    Texts are split part by part, which keeps only numbers of them; runs are tokenized once for the whole step.
    """
    parts, distinct = [], []
    for part in in_steps(step, "text", RUN_BYTES):
        codes, ends, own = numbered(encoder._runs(text_array(part.column("text"))))
        parts.append((part.column("doc_id").cast(pa.int64()), codes, ends))
        distinct.append(own)
    together = pa.concat_arrays(distinct).dictionary_encode()
    numbers = np.split(together.indices.to_numpy(zero_copy_only=False), np.cumsum([len(x) for x in distinct])[:-1])
    slices = (together.dictionary.slice(i, RUNS) for i in range(0, max(1, len(together.dictionary)), RUNS))
    ids, sizes, closes, breaks = (np.concatenate(x) for x in zip(*map(encoder.encode_runs, slices)))
    id_ends = np.cumsum(sizes)
    del distinct, together
    for (doc_ids, codes, doc_runs), number in zip(parts, numbers):
        some, n = number[codes], len(doc_ids)
        tokens = sizes[some]
        # Room for the separator after the last run of each document.
        run_ends = np.cumsum(tokens) + np.repeat(np.arange(n), np.diff(doc_runs, prepend=0))
        text_ends = np.concatenate([[0], np.cumsum(tokens)])[doc_runs]
        doc_ends = text_ends + np.arange(1, n + 1)
        line = np.full(doc_ends[-1], SEPARATOR, np.int32)
        inside = np.ones(len(line), bool)
        inside[doc_ends - 1] = False
        line[inside] = ids[spread(id_ends[some] - tokens, tokens)]
        sentence = closes[some] | np.concatenate([breaks[some][1:], [False]])[: len(some)]
        pieces = pack_run(line, doc_ends, run_ends[sentence], window)
        doc, sequence = pieces.pop("doc"), pieces.pop("sequence")
        columns = {name: pa.array(x, pa.int64()) for name, x in pieces.items()}
        yield columns | {"doc_id": doc_ids.take(pa.array(doc)), "sequence_id": sequence}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into windows of at most `window` tokens, in the order they are read.

    `tokenizer` is the path of a byte-level BPE file. Returns one row per piece: `doc_id`, `start` and `length` (the
    piece within its document's ids, which end with the separator), `ids_crc32` (of the ids as little-endian unsigned
    32-bit numbers), `doc_tokens`, `sequence_id` and `offset` (the piece's place in its window). Every id is in exactly
    one piece. A null or empty text is a document of the separator alone. Rows with the same or a null doc_id are
    packed as documents of their own; other columns are ignored.

    Each task packs the rows of its own partition, so no rows are shuffled and a lost task repeats the same packing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for step in in_steps(batch, "text", STEP_BYTES):
                for pieces in pack_step(step, _encoder(tokenizer), window):
                    sequence = pieces.pop("sequence_id")
                    pieces["sequence_id"] = pa.array(sequence + next_id, pa.int64())
                    next_id += int(sequence[-1]) + 1
                    yield pa.RecordBatch.from_arrays([pieces[x] for x in order], order)
            give_back_memory()

    order = [x.split()[0] for x in PIECES.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens of the 50k byte-level vocabulary."""
    return pack(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"))
