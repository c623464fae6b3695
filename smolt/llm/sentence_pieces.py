"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. Its vocabulary, scores, normalizer settings and byte pieces are read from it and
rebuilt as a tokenizer of the tokenizers library, which encodes and decodes batches on several threads. Every distinct run
of text is also encoded by the sentencepiece library, and where the two differ the latter's pieces are taken and counted.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from smolt.llm.packing import spread
from smolt.llm.words import documents, per_text, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
STEP_BYTES = 8 << 20
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message; fixed-size values as bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at : at + size]
        at += size


class Model:
    """What a tokenizer needs of a SentencePiece model file."""

    def __init__(self, data: bytes):
        parts: dict[int, list] = {1: [], 2: [b""], 3: [b""]}
        for number, value in fields(data):
            parts.setdefault(number, []).append(value)
        entries = [dict(fields(entry)) for entry in parts[1]]
        self.pieces = [entry[1].decode() for entry in entries]
        self.scores = [struct.unpack("<f", entry[2])[0] if 2 in entry else 0.0 for entry in entries]
        self.types = [entry.get(3, NORMAL) for entry in entries]
        trainer, normalizer = dict(fields(parts[2][-1])), dict(fields(parts[3][-1]))
        self.unigram = trainer.get(3, 1) == 1
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normalizer.get(2, b"")
        self.adds_space = bool(normalizer.get(3, 1))
        self.trims_spaces = bool(normalizer.get(4, 1))

    def tokenizer(self):
        """The same vocabulary and rules as a tokenizer of the tokenizers library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        unknown = self.types.index(UNKNOWN)
        if self.unigram:
            model = models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback)
        else:
            number = {piece: i for i, (piece, kind) in enumerate(zip(self.pieces, self.types)) if kind in (NORMAL, USER_DEFINED)}
            merges = [
                (-self.scores[whole], whole, cut, (piece[:cut], piece[cut:]))
                for piece, whole in number.items()
                for cut in range(1, len(piece))
                if piece[:cut] in number and piece[cut:] in number
            ]
            model = models.BPE(
                {piece: i for i, piece in enumerate(self.pieces)}, [pair for *_, pair in sorted(merges)],
                unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trims_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] if self.adds_space else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        undo = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        tokenizer.decoder = decoders.Sequence(undo + [decoders.Strip(" ", 1, 0)] * self.adds_space)
        return tokenizer

    @property
    def splits_at_spaces(self) -> bool:
        """Whether texts can be encoded one run of spaces and letters at a time."""
        inner = any(SPACE in piece.lstrip(SPACE) for piece, kind in zip(self.pieces, self.types) if kind != CONTROL)
        return self.adds_space and not (inner or self.charsmap or self.trims_spaces)


class Codec:
    """Encodes and decodes texts with a model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        self.model = Model(data)
        self.tokenizer = self.model.tokenizer()
        self.original = SentencePieceProcessor(model_proto=data)

    def _runs(self, texts: pa.Array) -> pa.Array:
        """Lists of runs that are encoded one by one; each stands for itself with a space before it."""
        if not self.model.splits_at_spaces:
            return pa.array([[text] if text else [] for text in texts.to_pylist()], pa.large_list(pa.large_string()))
        runs = pc.split_pattern(texts, " ")
        odd = pc.match_substring_regex(texts, r"^ |  | \z|^\z|\x00|" + SPACE)
        if not pc.any(odd).as_py():
            return runs
        # A stretch of several spaces stays whole, as pieces of several spaces exist.
        split = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
        slow = [[run[1:] for run in split.findall(" " + text)] if text else [] for text in texts.filter(odd).to_pylist()]
        at = np.arange(len(texts))
        at[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(slow))
        return pa.concat_arrays([runs, pa.array(slow, runs.type)]).take(pa.array(at))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, where each text's end, how many of its runs the libraries cut differently, and if it decodes to itself."""
        lists = self._runs(texts)
        rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        coded = pc.list_flatten(lists).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        found: list[list[int]] = []
        for i in range(0, len(distinct), 20000):  # the library's results take far more memory than the ids
            found += [x.ids for x in self.tokenizer.encode_batch(distinct[i : i + 20000], add_special_tokens=False)]
        differ = np.zeros(len(distinct), np.int64)
        # An empty run is a lone space, which the library would take for an empty text.
        expected = self.original.encode([run or "a" for run in distinct], num_threads=1)
        for i, (run, own, other) in enumerate(zip(distinct, found, expected)):
            if own != other and run:
                found[i], differ[i] = other, 1
            elif not run:
                found[i] = [self.original.piece_to_id(SPACE)]
        decoded = self.tokenizer.decode_batch(found, skip_special_tokens=False)
        same = np.array([a == b for a, b in zip(decoded, distinct)], np.int64)
        sizes = np.array([len(x) for x in found], np.int64)
        flat = np.fromiter((i for x in found for i in x), np.int32, sizes.sum())
        starts = np.cumsum(sizes) - sizes
        per_row = lambda values: np.bincount(rows, weights=values[codes], minlength=len(texts)).astype(np.int64)
        ids = flat[spread(starts[codes], sizes[codes])]
        return ids, np.cumsum(per_row(sizes)), per_row(differ), per_row(1 - same) == 0


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """`docs` with the pieces of its column `text`, by the model file at the path `model`.

    Adds `piece_ids`, `differing_runs` (stretches of text that the two libraries cut differently; the sentencepiece
    library's pieces are given) and `restored` (whether decoding gives the text back). A null or empty text has no pieces.
    Columns of `docs` with these names are replaced, all others and all rows kept.
    """

    def work(texts: pa.Array) -> list:
        ids, ends, differ, same = _codec(model).encode(texts)
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids)), differ, same]

    coded = per_text("piece_ids array<int>, differing_runs long, restored boolean", work, STEP_BYTES)
    names = ["piece_ids", "differing_runs", "restored"]
    found = docs.withColumn("_coded", coded("text"))
    return found.withColumns({name: found["_coded"][name] for name in names}).drop("_coded")


def decode(docs: DataFrame, model: str) -> DataFrame:
    """`docs` with `text` decoded from its column `piece_ids`; null ids give a null text. Other columns are kept."""
    from pyspark.sql import functions as F

    @F.arrow_udf("string")
    def call(ids: pa.Array) -> pa.Array:
        texts = _codec(model).tokenizer.decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False)
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    return docs.withColumn("text", call("piece_ids"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document with the 32k vocabulary."""
    return encode(documents(spark, sf_dir).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")
