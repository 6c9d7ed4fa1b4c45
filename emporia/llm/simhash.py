"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit for each of 64 positions, set where more than
half of its word shingles' hashes have it.  Fingerprints that differ in at most
``radius`` bits are linked, and linked documents form a group.

The tables in which links are looked for are built so that none can be missed:
every bit position is given a vector of radius + 1 bits, and every non-zero vector
v names a table that keeps the positions whose vector has an odd overlap with v.
Up to ``radius`` differing positions never span the whole space, so some v overlaps
evenly with all of them, and in its table the two fingerprints are equal.

Equal fingerprints are one node.  In a table, the fingerprints that agree are
linked by as few edges as connect them, so thousands of copies give thousands of
edges, not millions of pairs.  Texts without words have fingerprint zero and are
linked like any other; null texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import add_columns, table
from emporia.llm.components import component_roots
from emporia.operators.lineage import materialize


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; fewer words make one shingle."""
    words = text.encode().lower().split()  # bytes: lower-cases A-Z only, splits at ASCII blanks
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    count = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: count - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, turn: int = 0) -> np.ndarray:
    """2^(radius+1) - 1 masks of 64 bits; any ``radius`` positions are all absent from at least one.

    ``turn`` deals the vectors out to the positions in another order.
    """
    size = (1 << (radius + 1)) - 1
    vectors = [(i * (turn + 1) + i // size * turn) % size + 1 for i in range(64)]
    return np.array([sum(1 << i for i, p in enumerate(vectors) if (p & v).bit_count() % 2) for v in range(1, size + 1)], dtype=np.uint64)


def connect(values: np.ndarray, radius: int, most: int = 20_000, turn: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges between distinct ``values`` within ``radius`` bits that connect all that such links connect.

    More than ``most`` values are first divided by further covering masks.
    """
    edges = []
    if len(values) > most and turn < 4:
        for mask in covering_masks(radius, turn):
            order = np.argsort(values & mask, kind="stable")
            key = (values & mask)[order]
            for part in np.split(values[order], np.flatnonzero(key[1:] != key[:-1]) + 1):
                if len(part) > 1:
                    edges += connect(part, radius, most, turn + 1)
        return edges
    left = values
    waiting: list = []
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        value = waiting.pop()
        near = np.bitwise_count(left ^ value) <= radius
        if near.any():
            found = left[near]
            edges.append((np.full(len(found), value), found))
            waiting.extend(found)
            left = left[~near]
    return edges


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """(a, b) edges between fingerprints (column ``fp``, distinct) that connect all pairs within ``radius`` bits."""
    masks = [int(m) for m in covering_masks(radius).view(np.int64)]
    kept = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(masks)]))
    rows = nodes.select("fp", kept.alias("at")).select("fp", "at.t", "at.k")
    dealt = rows.repartition("t", "k").sortWithinPartitions("t", "k")

    def run(batches):
        held = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("t", "k", "fp")])
            rows = np.concatenate([held, rows], axis=1)
            cuts = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
            last = int(cuts[-1]) if len(cuts) else 0  # the last bucket may go on in the next batch
            held = rows[:, last:]
            yield from found(rows[2, :last], cuts[:-1] if len(cuts) else cuts)
        yield from found(held[2], np.empty(0, dtype=np.int64))

    def found(values, cuts):
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        sizes = np.diff(np.append(starts, len(values)))
        values = values.view(np.uint64)
        two = starts[sizes == 2]
        near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
        edges = [(values[near], values[near + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            edges += connect(values[start : start + size], radius)
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*edges))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``key`` of the row, ``fp`` and the group's ``first`` member.

    ``first`` holds the group's smallest doc_id (null only if all are) and that row's key.
    """

    def make():
        as_long = lambda x: x - (1 << 64) if x >> 63 else x
        return lambda texts: [[as_long(fingerprint(t or "", shingle)) for t in texts]]

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    prints = materialize(add_columns(keyed, "fp long", make, drop=("text",)))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    nodes = materialize(prints.groupBy("fp").agg(F.min(order).alias("first")))
    roots = component_roots(links(nodes.select("fp"), radius))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = materialize(rooted.join(firsts, "root").select("fp", F.struct("least.doc_id", "least.key").alias("first")))
    return prints.join(groups, "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle, radius)
    firsts = groups.select(F.col("first.key").alias("__key")).distinct()
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), F.xxhash64("doc_id", "text").alias("__key"))
    kept = row.join(firsts, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.select(*[F.col("__row").getField(c).alias(c) for c in docs.columns])


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group."""
    groups = near_duplicate_groups(table(spark, source, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
