"""The prefix trie of conversations: a node for every beginning that conversations share, with totals of its subtree.

Conversations are sorted by their turns and cut into ranges. A node whose conversations lie in several ranges is a beginning
of one of the splitters between them, so the trie of the splitters, the skeleton, is sent to all tasks. Each task finishes
all other nodes of its range by itself and gives its part of the skeleton's nodes; these parts are added up at the end.

Turns are compared by digests of their role and text, so texts are read once and never sorted or shuffled here.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt.llm.words import checkpointed

#: Turns and conversations that a range should hold together, and the fewest worth a range where there are cores to spare.
RANGE_SIZE, LEAST_SIZE = 250_000, 5_000
#: Conversations in the sample for each splitter.
SAMPLED = 50
DIGEST = 16

PATHS = "conv_id long, path binary, words array<int>"
PARTS = (
    "range int, number int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, last_words long, ends binary, ids string"
)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string"
)


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths share at their beginning."""
    size = min(len(one), len(other)) // DIGEST
    a, b = (np.frombuffer(x, np.uint64, 2 * size).reshape(-1, 2) for x in (one, other))
    unlike = (a != b).any(axis=1)
    return int(np.argmax(unlike)) if unlike.any() else size


class Skeleton:
    """The trie of the splitters. Its nodes are numbered so that a node comes after its parent; 0 is the root."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters, self.parents = splitters, [-1]
        #: For each splitter, the number of the node at each depth of its path.
        self.numbers: list[np.ndarray] = []
        before, numbers = b"", np.zeros(1, np.int64)
        for path, _ in splitters:
            known = shared_turns(before, path)
            new = np.arange(len(self.parents), len(self.parents) + len(path) // DIGEST - known)
            numbers = np.concatenate([numbers[: known + 1], new])
            self.parents += numbers[known:-1].tolist()
            self.numbers.append(numbers)
            before = path

    def range_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


class Range:
    """Conversations in order of path and id."""

    def __init__(self, group: pa.Table):
        order = pc.sort_indices(group, sort_keys=[("path", "ascending"), ("conv_id", "ascending")])
        group = group.take(order).combine_chunks()
        self.ids = group["conv_id"].to_numpy()
        self.depth = pc.binary_length(group["path"]).to_numpy().astype(np.int64) // DIGEST
        self.first = np.cumsum(self.depth) - self.depth
        self.turns = np.frombuffer(b"".join(group["path"].to_pylist()), np.uint64).reshape(-1, 2)
        self.words = group["words"].combine_chunks().flatten().to_numpy()

    def shared(self) -> np.ndarray:
        """How many turns each conversation shares with the one before it."""
        found, rows, level = np.zeros(len(self.ids), np.int64), np.arange(1, len(self.ids)), 0
        while len(rows):
            rows = rows[np.minimum(self.depth[rows], self.depth[rows - 1]) > level]
            rows = rows[(self.turns[self.first[rows] + level] == self.turns[self.first[rows - 1] + level]).all(axis=1)]
            found[rows] = level = level + 1
        return found

    def on(self, path: bytes) -> np.ndarray:
        """How many turns each conversation shares with a path."""
        turns = np.frombuffer(path, np.uint64).reshape(-1, 2)
        found, rows, level = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids)), 0
        while len(rows) and level < len(turns):
            rows = rows[self.depth[rows] > level]
            rows = rows[(self.turns[self.first[rows] + level] == turns[level]).all(axis=1)]
            found[rows] = level = level + 1
        return found

    def nodes(self) -> list[tuple[np.ndarray, ...]]:
        """For each depth: first conversation, members, smallest id, parent and conversations that end there, for each node.

        Nodes are numbered over all depths from the root.
        """
        found, shared, total = [], self.shared(), 0
        rows, at = np.arange(len(self.ids)), np.full(len(self.ids), -1)
        for level in range(int(self.depth.max()) + 1):
            rows = rows[self.depth[rows] >= level]
            new = shared[rows] < level
            new[0] = True
            starts = np.flatnonzero(new)
            ends = np.add.reduceat((self.depth[rows] == level).astype(np.int64), starts)
            least = np.minimum.reduceat(self.ids[rows], starts)
            found.append((rows[starts], np.diff(starts, append=len(rows)), least, at[rows[starts]], ends))
            at[rows] = total + np.cumsum(new) - 1
            total += len(starts)
        return found


def finish(group: pa.Table, skeleton: Skeleton) -> pa.Table:
    """All nodes of a range: whole ones, and this range's part of the skeleton's, whose totals leave out skeleton nodes."""
    own, index = Range(group.select(["conv_id", "path", "words"])), group["range"][0].as_py()
    levels = own.nodes()
    row, members, least, parent, ends = (np.concatenate(x) for x in zip(*levels))
    sizes = [len(x[0]) for x in levels]
    depth = np.repeat(np.arange(len(levels)), sizes)
    number = np.where(depth == 0, 0, -1)
    for splitter in (index - 1, index):
        if 0 <= splitter < len(skeleton.splitters):
            on = depth <= own.on(skeleton.splitters[splitter][0])[row]
            number[on] = skeleton.numbers[splitter][depth[on]]
    whole = number < 0
    last_words = np.zeros(len(row), np.int64)
    last_words[1:] = own.words[own.first[row[1:]] + depth[1:] - 1]
    children = np.bincount(parent[whole], minlength=len(row))
    leaves = (whole & (children == 0)).astype(np.int64)
    saved = np.where(whole, (members - 1) * last_words, 0)
    stop = len(row)
    for size in sizes[:0:-1]:
        inner = np.arange(stop - size, stop)[whole[stop - size : stop]]
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])
        stop -= size
    ids: list[str | None] = [None] * len(row)
    digests: list[bytes | None] = [None] * len(row)
    for i in np.flatnonzero(ends).tolist():
        text = ",".join(map(str, own.ids[row[i] : row[i] + ends[i]].tolist()))
        if whole[i]:
            digests[i] = hashlib.sha256(text.encode()).digest()
        else:
            ids[i] = text
    above = np.where(parent >= 0, number[parent], -1)
    columns = {
        "range": pa.array(np.full(len(row), index), pa.int32()), "number": pa.array(number, pa.int32(), mask=whole),
        "parent": pa.array(above, pa.int32(), mask=above < 0), "conv_id": least, "depth": depth,
        "parent_conv_id": pa.array(least[parent], mask=above >= 0), "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "last_words": last_words, "ends": pa.array(digests, pa.binary()),
        "ids": pa.array(ids, pa.string()),
    }
    return pa.table(columns)


def ends_of_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the ids that end at each node, from parts in order of node and range, however many ids there are."""
    kinds, current, digest = ["number", "ends"], None, hashlib.sha256()
    for batch in batches:
        for number, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if number == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([digest.digest()])], kinds)
                current, digest = number, hashlib.sha256()
            digest.update(ids.encode())
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([digest.digest()])], kinds)


def skeleton_nodes(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The finished nodes of the skeleton, in order of their numbers; a few for each splitter."""
    shared = parts.where("number is not null")
    sums = shared.groupBy("number").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"),
        F.max("last_words"))
    ids = shared.where("ids is not null").repartition("number").sortWithinPartitions("number", "range").select("number", "ids")
    ends = dict(tuple(r) for r in ids.mapInArrow(ends_of_skeleton, "number int, ends binary").collect())
    rows = {r[0]: list(r[1:]) for r in sums.collect()}
    for number in sorted(rows, reverse=True):
        own, above = rows[number], rows.get(skeleton.parents[number])
        own[4] = own[4] or int(own[3] == 0)
        own[5] += (own[2] - 1) * own[6]
        if above:
            above[3] += 1
            above[4] += own[4]
            above[5] += own[5]
    found = []
    for number, (conv_id, depth, members, children, leaves, saved, _) in sorted(rows.items()):
        above = rows.get(skeleton.parents[number])
        digest = ends.get(number) or hashlib.sha256().digest()
        found.append((number, conv_id, depth, above[0] if above else None, members, children, leaves, saved, digest.hex()))
    return found


def choose_splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Paths and ids between ranges of about equal size, from a sample of conversations that grows with the ranges alone."""
    n, turns = paths.agg(F.count("*"), F.sum(F.size("words"))).first()
    total = n + (turns or 0)
    ranges = max(-(-total // RANGE_SIZE), min(total // LEAST_SIZE, paths.sparkSession.sparkContext.defaultParallelism), 1)
    if ranges == 1:
        return []
    share = F.pmod(F.xxhash64("conv_id", "path"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLED * ranges / n))
    sample = sorted((bytes(path), conv_id) for path, conv_id in paths.where(share).select("path", "conv_id").collect())
    reach = np.cumsum([1 + len(path) // DIGEST for path, _ in sample])
    if not len(reach):
        return []
    cuts = np.searchsorted(reach, reach[-1] * np.arange(1, ranges) / ranges)
    return sorted({sample[i] for i in cuts.tolist()})


def trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of `conversations` (conv_id, turns), where turns is a list of (role, text) in order.

    Each distinct sequence of first turns is a node, from the root of none to whole conversations. Its members are the
    conversations that begin with it. Returns for each node: `conv_id`, its smallest member; `depth`, its number of turns;
    `parent_conv_id`, that of the node one turn shorter (null for the root); `n_convs`, its members; `n_children`;
    `n_leaves`, nodes without children in its subtree, itself included; `saved_tokens`, what a cache of shared beginnings
    saves: over its subtree, the words of each node's last text times its members but one; `ends_sha256`, the SHA-256 of
    the ids of members that end there, ascending and joined by commas.

    A null role or text is as an empty one, and null turns are as none. Conversations without an id take no part; those
    that repeat an id count each. Without conversations there are no nodes. Other columns are ignored.
    """
    turn = "sha2(concat(length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, '')), 256)"
    turns = "coalesce(turns, array())" if conversations.schema["turns"].nullable else "turns"
    paths = checkpointed(conversations.where("conv_id is not null").selectExpr(
        "bigint(conv_id) conv_id",
        f"unhex(array_join(transform({turns}, t -> left({turn}, {2 * DIGEST})), '')) path",
        rf"transform({turns}, t -> regexp_count(coalesce(t.text, ''), '[^\\x20\\x09-\\x0D]+')) words",
    ))
    skeleton = Skeleton(choose_splitters(paths))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [skeleton.range_of(*x) for x in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "range"])

    placed = paths.mapInArrow(place, f"{PATHS}, range int")
    parts = checkpointed(placed.groupBy("range").applyInArrow(lambda group: finish(group, skeleton), PARTS))
    top = skeleton_nodes(parts, skeleton)
    top = parts.sparkSession.createDataFrame(top, f"number int, {NODES}")
    names = F.broadcast(top.select(F.col("number").alias("parent"), F.col("conv_id").alias("above")))
    nothing = hashlib.sha256().hexdigest()
    whole = parts.where("number is null").join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce(F.lower(F.hex("ends")), F.lit(nothing)).alias("ends_sha256"))
    return whole.unionByName(top.drop("number"))
