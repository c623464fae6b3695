"""Join of documents whose five-word runs have a Jaccard similarity of at least 0.8.

Every text has a signature of MinHash values, filed in several prefix tries (an LSH forest), one for each stretch of the
signature. Tries are searched with their longest prefixes first, which are shortened until texts of the least similarity
share one in some trie with the target chance. What shares a prefix is joined to components, and inside components every
pair is verified on its runs. Texts with the same runs are one text throughout, with the number of its copies.

Components and classes are found by passing the least label between texts and the groups they are in, so no task or
driver holds the links. A large component is verified in blocks, each pair of blocks in a task of its own, which gives
counts and one row a text, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smolt.llm.words import checkpointed, documents, give_back_memory, in_steps, text_array, word_numbers

RUN = 5
SIMILARITY = (4, 5)  # at least 4/5
TRIES = 20
LONGEST_PREFIX = 8
RECALL = 0.999
#: Components are split into blocks of this many texts, or more once there are `PARTS` blocks, but never over the last.
BLOCK, PARTS, LARGEST_BLOCK = 128, 32, 2000

SIGNED = "doc_id long, text_key long, size long, runs binary, prefixes array<long>"


def prefix_length(similarity: float, tries: int = TRIES, recall: float = RECALL) -> int:
    """The longest prefix that texts of a similarity share in one of the tries with the given chance."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** tries < recall:
        length -= 1
    return length


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, equal for equal ones."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) of the distinct word runs of each text in ascending order, and how many each text has.

    A text of fewer words than a run has one run of all its words.
    """
    codes, ends, distinct = word_numbers(texts)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    hashes = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)[codes]
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(ends)), sizes)
    total = np.zeros(len(codes), np.uint64)
    for place in range(RUN):
        stop = len(codes) - place
        same = owner[:stop] == owner[place:]
        total[:stop] += np.where(same, mixed(hashes[place:] + np.uint64(place)), np.uint64(0))
    place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
    full = place <= np.maximum(sizes - RUN, 0)[owner]
    keys = np.unique(owner[full].astype(np.uint64) << np.uint64(32) | mixed(total[full]) >> np.uint64(32))
    return keys.astype(np.uint32), np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(ends))


def signatures(runs: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """`n` MinHash values for each stretch of runs; every stretch has at least one."""
    rng = np.random.default_rng(11)
    factors, added = (rng.integers(1, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    first, wide = np.cumsum(sizes) - sizes, runs.astype(np.uint64)
    found = np.empty((len(sizes), n), np.uint32)
    for i in range(n):
        found[:, i] = np.minimum.reduceat(((wide * factors[i] + added[i]) >> np.uint64(32)).astype(np.uint32), first)
    return found


def signed(docs: DataFrame) -> DataFrame:
    """Each text's runs, a key that texts with the same runs share, and its prefix in each trie. Keys are null without words."""
    length = prefix_length(SIMILARITY[0] / SIMILARITY[1])
    kinds = to_arrow_schema(StructType.fromDDL(SIGNED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in in_steps(batch, "text"):
                runs, sizes = word_runs(text_array(step.column("text")))
                full, ends = sizes > 0, np.cumsum(sizes)
                keys, prefixes = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), TRIES), np.int64)
                if full.any():
                    first = (ends - sizes)[full]
                    keys[full] = mixed(np.add.reduceat(mixed(runs.astype(np.uint64) + np.uint64(1)), first)).view(np.int64)
                    values = signatures(runs, sizes[full], TRIES * length).astype(np.uint64).reshape(-1, TRIES, length)
                    total = np.broadcast_to(np.arange(TRIES, dtype=np.uint64), values.shape[:2])
                    for i in range(length):
                        total = mixed(total * np.uint64(31) + values[:, :, i])
                    prefixes[full] = total.view(np.int64)
                raw = [pa.compress(np.diff(runs[a:b], prepend=np.uint32(0)).tobytes(), "zstd", asbytes=True)
                       for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * TRIES, pa.int32()), pa.array(prefixes.ravel()))
                columns = [step.column("doc_id"), pa.array(keys, mask=~full), pa.array(sizes), pa.array(raw, pa.binary()), lists]
                yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(columns, kinds)], schema=kinds)
            give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNED)


def components(members: DataFrame) -> DataFrame:
    """(node, label) for the nodes of `members` (node, group): nodes joined through groups share the least node as label."""
    members = checkpointed(members.distinct())
    labels, before = members.select("node", F.col("node").alias("label")).distinct(), None
    while True:
        of_group = members.join(labels, "node").groupBy("group").agg(F.min("label").alias("label"))
        of_node = members.join(of_group, "group").groupBy("node").agg(F.min("label").alias("label"))
        # A label is a node itself, so its own new label is at least as small.
        further = of_node.toDF("label", "next")
        labels = checkpointed(of_node.join(further, "label").select("node", F.least("label", "next").alias("label")))
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now


def shared_runs(runs: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """How many runs each row text shares with each column text; pairs that aren't likely may be given as 0."""
    sizes = np.array([len(x) for x in runs])
    distinct, number = np.unique(np.concatenate(runs), return_inverse=True)
    common = np.bincount(number, minlength=len(distinct)) > 1
    number = np.where(common, np.cumsum(common) - 1, -1)[number]
    width, parts = int(common.sum()), np.split(number, np.cumsum(sizes)[:-1])
    parts = [x[x >= 0] for x in parts]
    shared = np.zeros(likely.shape, np.float32)
    # A product over all pairs takes about a fiftieth of the time that a comparison of two lists takes for each run.
    if likely.sum() * sizes.mean() * 50 < likely.size * width:
        has = np.zeros(width, bool)
        for i in np.flatnonzero(likely.any(axis=1)):
            has[parts[rows[i]]] = True
            for j in np.flatnonzero(likely[i]):
                shared[i, j] = np.count_nonzero(has[parts[columns[j]]])
            has[parts[rows[i]]] = False
        return shared
    owner, flat = np.repeat(np.arange(len(parts)), [len(x) for x in parts]), np.concatenate(parts)
    for first in range(0, width, 2048):
        inside = (flat >= first) & (flat < first + 2048)
        table = np.zeros((len(parts), min(2048, width - first)), np.float32)
        table[owner[inside], flat[inside] - first] = 1
        shared += table[rows] @ table[columns].T
    return shared


def verify(runs: list[np.ndarray], copies: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of one part, or of two that are compared with each other: documents linked to each, and a shared label.

    Texts that are linked, directly or through others here, have the same label.
    """
    sizes = np.array([len(x) for x in runs])
    rows, columns = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    small, large = np.minimum.outer(sizes[rows], sizes[columns]), np.maximum.outer(sizes[rows], sizes[columns])
    likely = SIMILARITY[1] * small >= SIMILARITY[0] * large
    shared = shared_runs(runs, rows, columns, likely)
    linked = likely & (SIMILARITY[1] * shared >= SIMILARITY[0] * (small + large - shared))
    linked &= rows[:, None] != columns[None, :]
    links = np.zeros(len(runs), np.int64)
    links[rows] += linked @ copies[columns]
    if part.min() != part.max():
        links[columns] += linked.T @ copies[rows]
    labels = np.arange(len(runs))
    while True:
        new = labels.copy()
        new[rows] = np.minimum(new[rows], np.where(linked, labels[columns][None, :], len(runs)).min(axis=1, initial=len(runs)))
        new[columns] = np.minimum(new[columns], np.where(linked, new[rows][:, None], len(runs)).min(axis=0, initial=len(runs)))
        new = new[new]
        if (new == labels).all():
            return links, labels
        labels = new


def classes(docs: DataFrame) -> DataFrame:
    """Classes of near copies among the texts of `docs` (doc_id, text), one row for each row of `docs`.

    Returns `doc_id`, `text_key` (equal for texts with the same word runs), `class_id` (the least doc_id of the class) and
    `n_links` (other rows whose text is similar enough, copies included). A class holds all that links join, directly or
    through other texts. Texts without words, null or empty, are linked to nothing and have their own doc_id as class.
    Other columns are ignored.
    """
    rows = checkpointed(signed(docs))
    texts = rows.where("text_key is not null").groupBy(F.col("text_key").alias("node"))
    texts = checkpointed(texts.agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")))
    filed = texts.select("node", F.explode("prefixes").alias("group"))
    shared = filed.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    near = components(filed.join(shared, "group").select("node", "group"))

    parts = near.groupBy("label").agg(F.count("*").alias("n")).select("label", F.expr(
        f"greatest(least(ceil(n / {BLOCK}), {PARTS}), ceil(n / {LARGEST_BLOCK}))").alias("parts"))
    placed = near.join(parts, "label").join(texts.select("node", "copies"), "node")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    runs = rows.where("text_key is not null").select(F.col("text_key").alias("node"), "runs", "size")
    runs = runs.join(near.select("node"), "node", "left_semi").groupBy("node").agg(F.first("runs").alias("runs"), F.first("size").alias("size"))
    # Each part meets every part of its component, itself included.
    met = placed.join(runs, "node").withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def check(group: pa.Table) -> pa.Table:
        lists = [np.cumsum(np.frombuffer(pa.decompress(x, 4 * n, "zstd", asbytes=True), np.uint32), dtype=np.uint32)
                 for x, n in zip(group["runs"].to_pylist(), group["size"].to_pylist())]
        part, low, high = (group[name].to_numpy() for name in ("part", "low", "high"))
        nodes = group["node"].to_numpy()
        if low[0] != high[0] and part.min() == part.max():  # the other part is empty
            return pa.table({"node": nodes, "links": np.zeros(len(nodes), np.int64), "group": nodes})
        links, labels = verify(lists, group["copies"].to_numpy(), part)
        marks = mixed(nodes[labels].view(np.uint64) + mixed(np.uint64(low[0] << 32 | high[0]) + np.zeros(1, np.uint64))).view(np.int64)
        return pa.table({"node": nodes, "links": links, "group": marks})

    columns = ("node", "part", "low", "high", "copies", "size", "runs")
    checked = met.select("label", *columns).groupBy("label", "low", "high").applyInArrow(check, "node long, links long, group long")
    checked = checkpointed(checked)
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(checked.select("node", "group")).join(links, "node").join(texts.select("node", "least_id", "copies"), "node")
    least = joined.groupBy("label").agg(F.min("least_id").alias("class_id"))
    joined = joined.join(least, "label").select("node", "class_id", "links")
    known = texts.select("node", "least_id", "copies").join(joined, "node", "left").select(
        F.col("node").alias("text_key"), F.coalesce("class_id", "least_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return rows.select("doc_id", "text_key").join(known, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each class of near copies; all rows without words stay, but for exact repeats.

    Which row stays depends on the rows alone, not on their order. All columns are kept.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = found.where("doc_id = class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return classes(documents(spark, sf_dir)).drop("text_key")
