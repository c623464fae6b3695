"""Near copies among vectors of the same label, found through learned binary codes.

Iterative quantisation turns the principal axes of a sample until the signs of its vectors along them lose as little as
possible, which balances the bits of the codes. Codes are cut into chunks, one for each table of a multi-index, and vectors
that share a chunk meet in its bucket, where their cosine is computed from the vectors themselves. Tables are added until
copies of the sample turned by the widest angle that still links share a chunk with the target chance.

Equal vectors are one throughout, with the number of their copies. Large buckets are compared in blocks, each pair of blocks
in a task of its own. A pair counts in the first table in which it meets, so tasks return sums and no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from smolt.llm.near_copies import components
from smolt.llm.words import checkpointed

COSINE = 0.98
#: Share of pairs at the least cosine that must meet.
RECALL = 0.999
#: Most numbers in the sample that the rotations are learned from.
SAMPLE_NUMBERS = 1 << 20
#: Bits of a code that one rotation gives at most, and rounds in which it is learned.
AXES, ROUNDS = 64, 30
#: Most tables. Chunks get shorter, and buckets larger, if more would be needed.
TABLES = 40
#: Bits of a chunk beyond those that number the vectors of a label; each halves the chance meetings.
SPARE_BITS = 6
#: Vectors in a block of a large bucket.
BLOCK = 1000


def as_table(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros, which changes no angle between vectors of the same length."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), width))
    table[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return table


def units(table: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, by their largest number first so that no square overflows or vanishes."""
    table = table / np.abs(table).max(axis=1, keepdims=True, initial=1e-300)
    return table / np.sqrt(np.einsum("ij,ij->i", table, table))[:, None]


@dataclass
class Codes:
    """Codes of `tables` chunks of `bits` signs each, along turned principal axes of a sample.

    Axes go through the origin, where angles are measured. Through the middle of the sample, they could tell apart vectors
    close to each other on different sides of it.
    """

    axes: np.ndarray
    bits: int
    tables: int

    def chunks(self, vectors: np.ndarray) -> np.ndarray:
        """The chunks of each vector of length one, a column for each table."""
        signs = (vectors @ self.axes[:, : self.bits * self.tables] > 0).reshape(len(vectors), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def turned(points: np.ndarray, seed: int) -> np.ndarray:
    """A rotation after which the signs of `points` are close to the points, from a random start."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((points.shape[1],) * 2))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(points @ rotation > 0, 1.0, -1.0).T @ points)
        rotation = (left @ right).T
    return rotation


def learn(sample: np.ndarray, n: int) -> Codes:
    """Codes for `n` vectors of a label, from a sample of vectors of length one.

    Half of the sample teaches the rotations and half shows how often near copies meet, as signs are surer where learned.
    """
    taught = max(1, len(sample) // 2)
    _, principal = np.linalg.eigh(sample.T @ sample)
    principal = principal[:, ::-1][:, :AXES]
    points, sample = sample[:taught] @ principal, sample[-taught:]
    # Copies of the rest, turned by the widest angle that links.
    aside = np.random.default_rng(3).standard_normal(sample.shape)
    aside -= np.einsum("ij,ij->i", aside, sample)[:, None] * sample
    aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-300)[:, None]
    copies = COSINE * sample + math.sqrt(1 - COSINE**2) * aside
    bits = min(52, max(1, math.ceil(math.log2(max(2, n))) + SPARE_BITS))
    axes = np.hstack([principal @ turned(points, seed) for seed in range(-(-bits * TABLES // principal.shape[1]))])
    while bits:
        codes = Codes(axes, bits, TABLES)
        met = np.maximum.accumulate(codes.chunks(sample) == codes.chunks(copies), axis=1).mean(axis=0)
        if met[-1] >= RECALL:
            codes.tables = int(np.argmax(met >= RECALL)) + 1
            return codes
        bits -= 1
    return Codes(axes, 0, 1)


def compare(vectors: np.ndarray, chunks: np.ndarray, copies: np.ndarray, part: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one part, or of two that are compared with each other: rows linked to each, and a shared label.

    Pairs that an earlier table than `place` brings together aren't counted. Vectors that are linked here, directly or
    through others, have the same label.
    """
    linked = vectors @ vectors.T >= COSINE
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    np.fill_diagonal(linked, False)
    for column in chunks.T[:place]:
        linked &= column[:, None] != column[None, :]
    labels = np.arange(len(vectors))
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1))
        new = new[new]
        if (new == labels).all():
            return linked @ copies, labels
        labels = new


def links(vectors: DataFrame) -> DataFrame:
    """Links between rows of `vectors` (vec_id, embedding, label) with equal labels and a cosine of at least 0.98.

    Returns for each row `vec_id`, `n_links` (other rows linked to it directly), `component_id` (the smallest vec_id that
    links lead to, its own included) and `kept` (whether that is its own). Vectors that are null, empty, zero or hold a null
    or non-finite number, and rows without a label, link with nothing, nor do vectors of different lengths. Rows that repeat
    an id are rows of their own. Other columns are ignored.

    Cosines of linked pairs are exact; about one in a thousand pairs at the very limit may be missed, and fewer above it.
    """
    sound = (
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding", F.expr(f"case when {sound} then xxhash64(label, embedding) end").alias("node")
    )
    whole = rows.where("node is not null").withColumn("width", F.size("embedding"))
    groups = whole.groupBy("label", "width").agg(F.count("*").alias("n"))
    total, most, width = groups.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_NUMBERS / width / total))
    sample = whole.where(share).select("node", "embedding").limit(2 * SAMPLE_NUMBERS // width + 1).toArrow()
    if not len(sample):
        sample = whole.select("node", "embedding").limit(1).toArrow()
    codes = learn(units(as_table(sample["embedding"], width)), most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = codes.chunks(units(as_table(batch["embedding"], width)))
            ends = pa.array(np.arange(len(chunks) + 1) * codes.tables, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(chunks.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "chunks"])

    distinct = whole.groupBy("node").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("label", "width", "embedding")),
    )
    kinds = StructType([*distinct.schema, StructField("chunks", ArrayType(LongType()))])
    coded = checkpointed(distinct.mapInArrow(encode, kinds))

    filed = coded.select("node", "label", "width", F.posexplode("chunks").alias("place", "chunk"))
    filed = filed.select("node", "place", F.xxhash64("label", "width", "place", "chunk").alias("bucket"))
    full = filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    full = full.select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts"))
    placed = filed.join(full, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    # Each part meets every part of its bucket, itself included.
    met = placed.join(coded.drop("least_id"), "node").withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def check(group: pa.Table) -> pa.Table:
        nodes, part = group["node"].to_numpy(), group["part"].to_numpy()
        found, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(nodes) > 1 and (group["low"][0] == group["high"][0] or part.min() != part.max()):
            table = units(as_table(group["embedding"], group["width"][0].as_py()))
            chunks = as_table(group["chunks"], codes.tables)
            found, labels = compare(table, chunks, group["copies"].to_numpy(), part, group["place"][0].as_py())
        linked = found > 0
        return pa.table({"node": nodes[linked], "links": found[linked], "group": nodes[labels][linked]})

    columns = ("bucket", "place", "label", "width", "low", "high", "part", "node", "copies", "chunks", "embedding")
    checked = checkpointed(met.select(*columns).groupBy(*columns[:6]).applyInArrow(check, "node long, links long, group long"))
    joined = components(checked.select("node", "group")).join(coded.select("node", "least_id"), "node")
    least = joined.groupBy("label").agg(F.min("least_id").alias("component_id"))
    found = joined.join(least, "label").select("node", "component_id")
    found = found.join(checked.groupBy("node").agg(F.sum("links").alias("links")), "node")
    known = coded.select("node", "least_id", "copies").join(found, "node", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return links(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
