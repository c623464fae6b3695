"""Columnar word splitting shared by the text operators.

Words are split and numbered per Arrow batch, so that work on a word's letters (tokenizing, scoring) is done once for
each distinct word of a batch and the rest is NumPy arithmetic on word numbers.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from smolt.sources.sinks import shared_root

#: Bytes of text that one step works on; bounds the memory of a task whatever the sizes of the batches it is handed.
#: Arrays over the letters of a step can take 80 times as much, and larger steps are slower.
STEP_BYTES = 1 << 20


def text_array(column: pa.Array) -> pa.Array:
    """The column as strings with null replaced by the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def give_back_memory() -> None:
    """Returns freed memory to the system: Python workers live on after their tasks, beside those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim is not None:
        trim(0)


def in_steps(batch: pa.RecordBatch, column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about `step_bytes` of text each; a longer text gets a part of its own.

    Parts are copies: pyarrow 23 lower-cases the wrong bytes of strings that don't start at the head of their buffer.
    """
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(text_array(batch.column(column))).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + step_bytes, side="right")))
        yield batch.take(pa.array(np.arange(start, stop)))
        start = stop


def per_text(
    schema: str, work: Callable[[pa.Array], list], step_bytes: int = STEP_BYTES
) -> Callable[[Column | str], Column]:
    """A column function from texts to a struct of the given fields, one struct for each text.

    `work` gets an array of texts, nulls as empty texts, about `step_bytes` at a time, and returns a column for each field.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def call(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text_array(texts)], ["text"])
        done = [
            pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(work(step.column(0)), kind)], fields=list(kind))
            for step in in_steps(batch, "text", step_bytes)
        ]
        give_back_memory()
        return pa.concat_arrays([pa.array([], kind), *done])

    return call


def numbered(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lists of strings as (number of each item, end of each list, distinct strings); empty strings are left out."""
    items = pc.list_flatten(lists)
    rows = pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(items), 0)
    items, rows = items.filter(full), rows.filter(full)
    coded = items.dictionary_encode()
    counts = np.bincount(rows.to_numpy(zero_copy_only=False), minlength=len(lists))
    return coded.indices.to_numpy(zero_copy_only=False), np.cumsum(counts), coded.dictionary


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text, split at ASCII white space (space, tab to carriage return), numbered."""
    return numbered(pc.ascii_split_whitespace(texts))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark, sf_dir: str):
    """The documents table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The table written to the session's checkpoint folder, so that a lost executor costs no earlier work.

    Where neither `spark.checkpoint.dir` nor the context names a folder, one below the warehouse is used.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or shared_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint()
