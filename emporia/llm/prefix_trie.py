"""The prefix trie of conversations: which turns many conversations begin with alike.

A node of depth d stands for a sequence of d turns that some conversation begins with;
the root has depth 0.  The conversations are sorted by their turns, so that those below a
node stand together.  Two neighbours have some number of first turns in common: an edge
of that depth.  Edges are taken in descending depth, and each joins the groups left and
right of it (union-find) under a node of its depth, where the trie branches.  The nodes
between two branchings belong to the same conversations and are written out at the end.

The sorted rows are divided into ranges, one forest each.  A range knows the last
conversation before it and the first one after it.  Only nodes that go on in another
range, those on its two edges, are held back, and their figures are added up by node.

Null roles and texts are empty ones.  Turns are ordered by number, null first; turns with
the same number by a digest of role and text.  Turns without a conversation id are left
out.  A conversation's turns are handled together, with 20 bytes for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.lineage import materialize

WIDTH = 16  # bytes of a turn's digest
TOGETHER = 4096  # conversation ids that are joined to one text before they meet those of other ranges


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conv_id: ``path``, the digests of its turns in order, and ``sizes``, the code points of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    told = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return told.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Per distinct path: its sizes, how many conversations have it, the smallest, and a digest of all their ids.

    Ids are joined to texts in bounded groups first; the digest of a path is then fed with these texts in order.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    grouped = paths.groupBy("path", F.floor(F.col("conv_id") / TOGETHER).alias("place")).agg(F.first("sizes").alias("sizes"), ids.alias("ids"))
    texts = grouped.select("path", "place", "sizes", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for path, sizes, n, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "n", "first", "ids"))):
                if held and held[0] == path:
                    held[2] += n
                    held[4].update(b"," + ids.encode())
                else:
                    done += [held] if held else []
                    held = [path, sizes, n, first, hashlib.sha256(ids.encode())]
            if done:
                yield told(done)
        if held:
            yield told([held])

    def told(rows):
        path, sizes, n, first, digests = zip(*rows)
        columns = [pa.array(path, pa.binary()), pa.array(sizes, pa.list_(pa.int32())), pa.array(n, pa.int64()), pa.array(first, pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([d.hexdigest() for d in digests])], names=["path", "sizes", "n", "first", "ends"])

    dealt = texts.repartition("path").sortWithinPartitions("path", "place")
    return dealt.mapInArrow(run, "path binary, sizes array<int>, n long, first long, ends string")


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b))
    at = 0
    while at < most and a[at : at + WIDTH] == b[at : at + WIDTH]:
        at += WIDTH
    return at // WIDTH


class Forest:
    """The nodes above one range of sorted distinct paths.

    ``before`` and ``after`` are the number of first turns that the first path has in
    common with the path before the range, and the last one with that after it; -1 if
    there is none.  Nodes of at most these depths on the range's edges go on there.
    """

    def __init__(self, paths: list[bytes], sizes: list[list[int]], n: list[int], first: list[int], before: int, after: int):
        self.before, self.after, self.last = before, after, len(paths) - 1
        self.totals = [np.concatenate([[0], np.cumsum(s, dtype=np.int64)]).tolist() for s in sizes]
        shared = [before, *(common_turns(a, b) for a, b in zip(paths, paths[1:])), after]
        self.depth = [len(p) // WIDTH for p in paths]
        # Per node: its rows, conversations, the smallest, leaves and children; texts below it with and without repeats.
        self.start, self.end = list(range(len(paths))), list(range(len(paths)))
        self.n, self.first = list(n), list(first)
        self.leaves = [int(shared[i + 1] < d) for i, d in enumerate(self.depth)]
        self.children = [0] * len(paths)
        self.all, self.once = [0] * len(paths), [0] * len(paths)
        self.top, self.up = [0] * len(paths), [-1] * len(paths)
        group, node = list(range(len(paths))), list(range(len(paths)))

        def find(i):
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for i in sorted(range(1, len(paths)), key=lambda i: -shared[i]):
            left, right = find(i - 1), find(i)
            branch = node[left]
            if self.depth[branch] > shared[i]:
                branch = self._branch(branch, shared[i])
            self._hang(node[right], branch)
            group[right], node[left] = left, branch

    def _branch(self, child: int, depth: int) -> int:
        """A new node of ``depth`` above ``child``."""
        for values, value in (
            (self.depth, depth), (self.start, self.start[child]), (self.end, 0), (self.n, 0), (self.first, self.first[child]), (self.leaves, 0),
            (self.children, 0), (self.all, 0), (self.once, 0), (self.top, 0), (self.up, -1),
        ):
            values.append(value)
        self._hang(child, len(self.depth) - 1)
        return len(self.depth) - 1

    def _hang(self, child: int, branch: int) -> None:
        """Put ``child``, and the nodes above it that belong to the same rows, below ``branch``."""
        self.top[child], self.up[child] = self.depth[branch] + 1, branch
        self.end[branch] = self.end[child]
        self.n[branch] += self.n[child]
        self.first[branch] = min(self.first[branch], self.first[child])
        self.leaves[branch] += self.leaves[child]
        totals, above, below = self.totals[self.start[child]], self.depth[branch], self.depth[child]
        known = self.before if self.start[child] == 0 else -1  # nodes down to here were counted in an earlier range
        self.children[branch] += above + 1 > known
        self.all[branch] += self.all[child] + self.n[child] * (totals[below] - totals[above])
        self.once[branch] += self.once[child] + totals[below] - totals[min(max(above, known), below)]

    def nodes(self) -> dict[str, np.ndarray]:
        """Every node of every depth, with its parent's position in ``parent``."""
        top, depth, start, up = (np.array(v) for v in (self.top, self.depth, self.start, self.up))
        counts = depth - top + 1
        of = np.repeat(np.arange(len(top)), counts)
        offsets = np.cumsum(counts) - counts
        at = np.arange(len(of)) - offsets[of] + top[of]
        known = np.where(start[of] == 0, self.before, -1)
        lowest = at == depth[of]
        flat = np.concatenate([np.array(t) for t in self.totals])
        base = (np.cumsum([0] + [len(t) for t in self.totals])[:-1])[start[of]]
        total = flat[base + depth[of]]
        n = np.array(self.n)[of]
        every = np.array(self.all)[of] + n * (total - flat[base + np.maximum(at - 1, 0)])
        once = np.array(self.once)[of] + total - flat[base + np.minimum(np.maximum(np.maximum(at - 1, known), 0), depth[of])]
        parent = np.where(at > top[of], np.arange(len(of)) - 1, np.where(up[of] < 0, -1, (offsets + counts - 1)[up[of]]))
        return {
            "depth": at, "parent": parent, "row": start[of], "first": np.array(self.first)[of], "n": n,
            "children": np.where(lowest, np.array(self.children)[of], at + 1 > known), "leaves": np.array(self.leaves)[of], "saved": every - once,
            "left": (start[of] == 0) & (at <= self.before), "right": (np.array(self.end)[of] == self.last) & (at <= self.after),
            "ending": np.where(lowest & (of <= self.last), of, -1),
        }


def _forest_rows(rows: list[dict]) -> pa.RecordBatch:
    """The nodes of one range; those that go on in other ranges have a ``key``, their children a ``parent_key``."""
    paths = [r["path"] for r in rows]
    before, after = rows[0]["before"], rows[-1]["after"]
    edges = -1 if before is None else common_turns(before, paths[0]), -1 if after is None else common_turns(paths[-1], after)
    found = Forest(paths, *([r[c] for r in rows] for c in ("sizes", "n", "first")), *edges).nodes()
    # The start of a branching node on the right edge need not be the last row, but shares the node's turns with it.
    open_ = found["left"] | found["right"]
    keys = np.full(len(open_), None, dtype=object)
    for i in np.flatnonzero(open_).tolist():
        keys[i] = hashlib.md5(paths[found["row"][i]][: WIDTH * int(found["depth"][i])]).digest()
    parent = found["parent"]
    parent_keys = np.where(parent < 0, None, keys[parent])
    of = found["first"][parent]
    ends = [rows[i]["ends"] if i >= 0 else None for i in found["ending"].tolist()]
    columns = {
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(parent_keys, pa.binary()),
        "conv_id": pa.array(found["first"], pa.int64()),
        "depth": pa.array(found["depth"], pa.int64()),
        "parent_conv_id": pa.array(of, pa.int64(), mask=(parent < 0) | open_[parent]),
        "n_convs": pa.array(found["n"], pa.int64()),
        "n_children": pa.array(found["children"].astype(np.int64)),
        "n_leaves": pa.array(found["leaves"], pa.int64()),
        "saved_tokens": pa.array(found["saved"], pa.int64()),
        "ends_sha256": pa.array(ends, pa.string()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations that have no turns.  Columns:
    conv_id, the smallest conversation below the node; depth; parent_conv_id, that of
    its parent (null for the root); n_convs; n_children; n_leaves; saved_tokens, the code
    points that repeat below the node and in it; ends_sha256, a digest of the ids of
    the conversations that end there.
    """
    ranged = distinct_paths(conversation_paths(turns, conversations)).repartitionByRange("path")
    stored = materialize(ranged.withColumn("range", F.spark_partition_id()))
    order = Window.orderBy("range")  # one row per range
    ranges = stored.groupBy("range").agg(F.min("path").alias("least"), F.max("path").alias("greatest"))
    ranges = ranges.select("*", F.lag("greatest").over(order).alias("previous"), F.lead("least").over(order).alias("next"))
    edges = F.when(F.col("path") == F.col("least"), F.col("previous")).alias("before"), F.when(F.col("path") == F.col("greatest"), F.col("next")).alias("after")
    rows = stored.join(ranges, "range").select(*stored.columns, *edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["range"] != row["range"]:
                    yield _forest_rows(held)
                    held = []
                held.append(row)
        if held:
            yield _forest_rows(held)

    kinds = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    forest = materialize(rows.repartition("range").sortWithinPartitions("range", "path").mapInArrow(run, kinds))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent_key", "depth", "ends_sha256")]
    merged = forest.where("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *same, *sums)
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    done = forest.where("key is null and parent_key is null")
    waiting = forest.where("key is null and parent_key is not null").drop("parent_conv_id").unionByName(merged)
    nodes = done.unionByName(waiting.join(above, "parent_key", "left"))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
