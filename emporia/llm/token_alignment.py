"""Aligning two tokenizers over the same texts.

Both token sequences cover the same bytes.  A byte offset where a token of each side
ends is a cut, and the tokens between two neighbouring cuts form a group: the smallest
runs of tokens that stand for the same bytes.

Cuts are found by divide and conquer.  In an interval between two known cuts the end of
the middle token of side A is looked up among the ends of side B by bisection.  If no B
token ends there, the next end on either side is tried in turn until the two agree.
The cut divides the interval in two; an interval without one is a group.  All intervals
of many texts are halved at once.

Text that side A and side B do not both give back byte for byte has no tokens, and
neither have null and empty texts.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.batches import by_size, lists, table
from emporia.llm.pieces import MARK, loaded, model_bytes
from emporia.operators.lineage import materialize

# How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Indexes into ``a`` of all values that ``b`` has too; both ascend.  ``known`` are some of them, the last index included."""
    low = np.concatenate([[0], known[:-1] + 1])  # first undecided index, and the cut that ends the interval
    high = known
    found = [known]
    while len(low):
        open_ = low < high
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        right = _common(a, b, middle, high, 1)
        stuck = right == high  # no cut from the middle on, so look before it
        right[stuck] = _common(a, b, middle[stuck] - 1, low[stuck] - 1, -1)
        cut = right >= low
        low, high, right = low[cut], high[cut], right[cut]
        found.append(right)
        low, high = np.concatenate([low, right + 1]), np.concatenate([right, high])
    return np.sort(np.concatenate(found))


def _common(a: np.ndarray, b: np.ndarray, at: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """For each index ``at`` the nearest one in direction ``step`` whose value is in ``b``, or ``limit``."""
    at = at.copy()
    todo = np.flatnonzero(at != limit)
    side = "left" if step > 0 else "right"
    back = 0 if step > 0 else 1
    while len(todo):
        value = a[at[todo]]
        near = np.searchsorted(b, value, side) - back
        other = np.where(near < 0, -1, b[near])  # nothing in b before the value
        miss = other != value
        todo, other = todo[miss], other[miss]
        next_ = np.searchsorted(a, other, side) - back
        at[todo] = np.minimum(next_, limit[todo]) if step > 0 else np.maximum(next_, limit[todo])
        todo = todo[at[todo] != limit[todo]]
    return at


def byte_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of each entry of a byte-level vocabulary, which writes every byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(letters[c] for c in entry): i for entry, i in vocabulary.items()}


class Aligner:
    """Side A is a byte-level BPE (the bytes of its tokenizer file), side B a sentencepiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        tokenizer = json.loads(byte_level)
        special = {t["id"] for t in tokenizer["added_tokens"]}
        ranks = {k: i for k, i in byte_tokens(tokenizer["model"]["vocab"]).items() if i not in special}
        # Ids ascend in the order of the merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = loaded(pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [p.replace(MARK.encode(), b" ") for p in self.b.bytes]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.pairs = self._possible_pairs(ranks)
        # With every byte in both vocabularies and texts left as they are but for a blank
        # in front, only the sign that stands for a blank is not given back.
        every = {bytes([i]) for i in range(256)}
        spelt = self.b.prefix and not self.b.longest and not self.b.merge_blanks and self.b.blank == MARK
        self.exact = spelt and every <= ranks.keys() and every <= set(self.b.bytes)

    def _possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """All (A id, B id) that can end at the same byte, ascending: one token's bytes end with the other's.

        There are fewer than the vocabularies have bytes, however large the corpus.
        """
        groups: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.b_bytes):
            groups.setdefault(token, []).append(i)
        found = {self.code(a, b) for token, a in ranks.items() for k in range(len(token)) for b in groups.get(token[k:], ())}
        found |= {self.code(ranks[t[k:]], b) for t, ids in groups.items() for k in range(len(t)) if t[k:] in ranks for b in ids}
        return np.array(sorted(found), dtype=np.int64)

    def code(self, a, b):
        return a * len(self.b_bytes) + b

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text the ids of both sides for a blank and the text; none unless both sides have exactly these bytes."""
        texts = ["" if t is None or (self.exact and MARK in t) else t for t in texts]
        out = []
        for text, b in zip(texts, self.b.library.encode(texts, num_threads=1)):
            a = self.a.encode_to_numpy(" " + text, disallowed_special=()) if text else ()
            if text and not self.exact:
                whole = b" " + text.encode()
                if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
                    a = b = ()
            out.append((np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)))
        return out

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: ids of A, ids of B, and for each group the index after its last token on side A and on side B."""
        both = self.tokens(texts)
        counts = np.array([[len(a), len(b)] for a, b in both]).reshape(-1, 2)
        a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*both)) if both else (np.empty(0, np.int64),) * 2
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last = np.cumsum(counts, axis=0)  # every text's end is a cut
        shared = cuts(a_ends, b_ends, last[counts[:, 0] > 0, 0] - 1) if len(a) else np.empty(0, np.int64)
        a_stops, b_stops = shared + 1, np.searchsorted(b_ends, a_ends[shared]) + 1
        borders = np.searchsorted(a_stops, last[:, 0], "right")
        out = []
        for (ids_a, ids_b), (n_a, n_b), (to_a, to_b), start, stop in zip(both, counts, last, np.concatenate([[0], borders[:-1]]), borders):
            out.append((ids_a, ids_b, a_stops[start:stop] - (to_a - n_a), b_stops[start:stop] - (to_b - n_b)))
        return out


@lru_cache(maxsize=2)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner, built once in every Python worker."""
    return Aligner(byte_level, pieces)


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``docs`` with the ids of both tokenizers for ``text`` (a, b) and where its groups stop on either side (a_stops, b_stops)."""
    new = ("a", "b", "a_stops", "b_stops")
    kept = [f for f in docs.schema.fields if f.name not in new]
    schema = T.StructType([*kept, *[T.StructField(n, T.ArrayType(T.IntegerType())) for n in new]])

    def run(batches):
        for batch in by_size(batches, "text", 1 << 18):
            made = aligner(byte_level, pieces).align(batch.column("text").to_pylist())
            columns = [lists([m[i].astype(np.int32) for m in made], pa.int32()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + columns, names=schema.names)

    return docs.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def _written(size: int) -> list[str]:
    """Every id with each of the signs that may follow it: a comma, a bar, a comma again and a semicolon."""
    return [f"{i}{sign}" for i in range(size) for sign in ",|,;"]


def write_groups(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, size: int = 1 << 16) -> str:
    """The groups as text, such as ``5,7|9;3|2,4``: ids of A and of B in order, all below ``size``."""
    signs = np.empty(len(a) + len(b), dtype=np.int64)
    a_at = np.arange(len(a)) + np.repeat(np.append(0, b_stops[:-1]), np.diff(a_stops, prepend=0))
    b_at = np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))
    signs[a_at], signs[b_at] = 4 * a, 4 * b + 2
    signs[a_at[a_stops - 1]] += 1
    signs[b_at[b_stops - 1]] += 1
    return "".join(map(_written(size).__getitem__, signs.tolist()))[:-1]


def link_counts(linked: DataFrame, size: int) -> np.ndarray:
    """How often each possible pair is linked in all rows of ``linked`` (column ``gaps`` and ``times``, see below)."""

    def run(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for gaps, times in zip(batch.column("gaps"), batch.column("times")):
                total[np.cumsum(gaps.values.to_numpy())] += times.values.to_numpy()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    rows = linked.select("gaps", "times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return counts


def alignment_report(spark: SparkSession, source: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links of its text, a digest of the groups, and how usual its links are.

    A link is a pair of tokens that end together.  Its count is the number of such
    links of the same two ids in all documents; it is a best one if its B id has no
    higher count with another A id.  The counts that are gathered and sent to all tasks have one
    entry for each pair of ids that can end together, which the two vocabularies bound.
    Repeated documents are counted and returned as often as they stand in the table.
    """
    files = model_bytes(byte_level, "byte_bpe_50k.json"), model_bytes(pieces, "piece_bpe_32k.model")
    pairs = aligner(*files).pairs
    width = len(aligner(*files).b_bytes)

    def measure(batches):
        sides = aligner(*files)
        most = max(len(sides.a_bytes), len(sides.b_bytes))
        for batch in by_size(batches, "text", 1 << 18):
            made = sides.align(batch.column("text").to_pylist())
            sizes = [pa.array([len(m[i]) for m in made], pa.int64()) for i in range(3)]
            digests = [hashlib.sha256(write_groups(*m, most).encode()).hexdigest() if len(m[0]) else "" for m in made]
            gaps, times = [], []
            for a, b, a_stops, b_stops in made:  # distinct links, each as its distance from the one before
                linked, n = np.unique(np.searchsorted(sides.pairs, sides.code(a[a_stops - 1], b[b_stops - 1])), return_counts=True)
                gaps.append(np.diff(linked, prepend=0).astype(np.int32))
                times.append(n.astype(np.int32))
            columns = [batch.column("doc_id"), *sizes, pa.array(digests), lists(gaps, pa.int32()), lists(times, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    docs = table(spark, source, "documents").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "gaps", "times"]
    linked = materialize(docs.mapInArrow(measure, f"{fields}, gaps array<int>, times array<int>"))

    counts = link_counts(linked, len(pairs))
    highest = np.zeros(width, dtype=np.int64)
    np.maximum.at(highest, pairs % width, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[pairs % width]))

    def rate(batches):
        counts, best = shared.value
        for batch in batches:
            found = []
            for gaps, times in zip(batch.column("gaps"), batch.column("times")):
                at, n = np.cumsum(gaps.values.to_numpy()), times.values.to_numpy()
                found.append((int(n[best[at]].sum()), int((n * counts[at]).sum())))
            new = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names[:5]] + new, names=names[:5] + ["n_best", "count_sum"])

    rated = linked.mapInArrow(rate, f"{fields}, n_best long, count_sum long")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
