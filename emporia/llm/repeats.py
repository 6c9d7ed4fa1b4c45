"""Removing long byte strings that occur more than once anywhere in the documents.

Every string of ``length`` bytes is called a window.  A window that starts at two
places, in one document or in two, is a repeat, and all bytes in repeats go.

Windows meet without being sent around one by one.  Each has a seed, the
``seed_length`` bytes inside it with the smallest hash, so equal windows have equal seeds at
the same offset.  Neighbouring windows share their seed and travel as one stretch:

1. Seeds are counted.  A stretch whose seed occurs once holds no repeat.
2. A stretch that occurs more than once as a whole holds nothing but repeats.
3. The other stretches with a common seed are put side by side in one text, in which
   the seed is a single symbol.  In its suffix array equal windows are neighbours.

A seed that occurs more than ``most_uses`` times would be too much for one task.  Its
stretches are cut into parts instead, and Spark counts equal ones.  Only parts that differ
but have their middle in common are cut further, so few windows are looked at singly.

The same steps find passages of many words: a text is then a row of 32-bit word
hashes, and a window a number of words, however long these are.  Both kinds of windows
can be looked for at once; the last bit of a seed's hash tells them apart.

Null and empty texts have no windows, nor have texts below ``length`` bytes.
Repeated rows repeat each other.  Rows are told apart by a 64-bit hash of id and text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.batches import add_columns, table
from emporia.llm.suffix_array import suffix_array
from emporia.operators.lineage import materialize

BLOCK = 1 << 20  # windows of a text that are looked at together
PLACE_BITS = 21
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
STRETCH = ["key", "lo", "hi", "at", "seed", "whole", "n"]
WORD_BYTES = 4  # of a word's hash
SEED_BYTES = 8  # of a seed's hash
PART = ["key", "of_words", "start", "windows", "before", "text", "core", "whole"]
PART_WINDOWS = [25, 5, 1]  # sizes of the parts in which stretches with a very common seed are compared


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2 and so on, modulo 2^64."""
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Windows(NamedTuple):
    """Which strings are to be found: how many bytes or words they have, and how many of these are their seed."""

    length: int = 400
    seed: int = 256
    of_words: bool = False

    @property
    def unit(self) -> int:
        return WORD_BYTES if self.of_words else 1

    @property
    def symbols(self) -> int:
        """Length with the seed as a single symbol."""
        return self.length - self.seed + 1


def word_hashes(text: bytes) -> bytes:
    """The hashes of a text's words, the runs between blanks; ``WORD_BYTES`` each."""
    return np.array([zlib.crc32(w) for w in text.split()], dtype=f"<u{WORD_BYTES}").tobytes()


class StretchFinder:
    """Cuts texts into stretches of neighbouring windows with a common seed.

    Places count bytes or words.
    """

    def __init__(self, kind: Windows):
        self.length, self.seed_length, self.unit = kind.length, kind.seed, kind.unit
        self.mark = np.uint64(kind.of_words)
        length = kind.length
        self.up, self.down = powers(BASE, BLOCK + length), powers(pow(BASE, -1, 1 << 64), BLOCK + length)

    def stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """(first window, last window, seed's place, hash of the seed, hash of the stretch, occurrences)

        Stretches that occur more than once in a block come once, with their number;
        all their places are given as further rows with zero occurrences.
        """
        symbols = np.frombuffer(text, dtype=f"<u{self.unit}")
        for start in range(0, len(symbols) - self.length + 1, BLOCK):
            data = symbols[start : start + BLOCK + self.length - 1]
            values = BYTE_VALUES[data] if self.unit == 1 else mix(data.astype(np.uint64) + np.uint64(BASE))
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(values * self.up[: len(data)], out=sums[1:])
            count = len(data) - self.seed_length + 1
            seeds = mix((sums[self.seed_length :] - sums[:count]) * self.down[:count])
            # Hash above place: the minimum over a window's seeds tells both, equal hashes give the first.
            least = (seeds >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(count, dtype=np.uint64)
            width, reach = self.length - self.seed_length + 1, 1
            while reach < width:
                step = min(reach, width - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
            lo, hi = np.append(0, cuts), np.append(cuts, len(least)) - 1
            at = (least[lo] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            whole = mix((sums[hi + self.length] - sums[lo]) * self.down[lo]) + (at - lo).astype(np.uint64) * np.uint64(BASE)
            seed, times = seeds[at] >> np.uint64(1) << np.uint64(1) | self.mark, np.ones(len(lo), dtype=np.int64)
            distinct, firsts, numbers, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            if len(distinct) < len(whole):
                again = np.flatnonzero(counts[numbers] > 1)
                runs = np.split(again, np.flatnonzero(np.diff(again) > 1) + 1)
                zero = np.zeros(len(runs), dtype=np.int64)
                yield start + lo[[r[0] for r in runs]], start + hi[[r[-1] for r in runs]], zero, zero + int(self.mark), zero, zero
                lo, hi, at, seed, whole, times = lo[firsts], hi[firsts], at[firsts], seed[firsts], distinct, counts
            yield start + lo, start + hi, start + at, seed.view(np.int64), whole.view(np.int64), times


def find_stretches(rows: DataFrame, kinds: dict[bool, Windows]) -> DataFrame:
    """The stretches of all texts (key, text as bytes)."""

    def run(batches):
        finders = [StretchFinder(kind) for kind in kinds.values()]
        for batch in batches:
            parts = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                data = text.as_py()
                for finder in finders:
                    parts += [(np.full(len(s[0]), key), *s) for s in finder.stretches(word_hashes(data) if finder.mark else data)]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=STRETCH)

    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in STRETCH))


def shared_stretches(stretches: DataFrame, most_uses: int) -> DataFrame:
    """Stretches whose seed occurs elsewhere: (key, lo, hi, at, seed, common, repeated, compare).

    ``repeated`` ones hold only repeats.  One of each kind of stretch that has a
    different one beside it is to be compared with that.  ``common`` tells that the seed
    occurs more than ``most_uses`` times.
    """
    seeds = stretches.where("n > 0").groupBy("seed").agg(F.sum("n").alias("uses"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    mixed = seeds.where("uses > 1").select("seed", (F.col("a") != F.col("b")).alias("mixed"), (F.col("uses") > most_uses).alias("common"))
    found = materialize(stretches.where("n > 0").join(mixed, "seed"))
    kinds = found.where("mixed").groupBy("seed", "whole").agg(F.sum("n").alias("copies"), F.min(F.struct("key", "lo")).alias("one"))
    repeated = ~F.col("mixed") | (F.col("copies") > 1)
    compare = F.coalesce(F.struct("key", "lo") == F.col("one"), F.lit(False))
    place = ["key", "lo", "hi", "at", "seed", "common"]
    judged = found.join(kinds, ["seed", "whole"], "left").select(*place, repeated.alias("repeated"), compare.alias("compare"))
    return judged.union(stretches.where("n = 0").select(*place[:-1], F.lit(False), F.lit(True), F.lit(False)))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_windows(pieces: list[tuple[bytes, bytes, int]], window: int, unit: int = 1) -> list[np.ndarray]:
    """Which windows of each piece occur again in the pieces, by a suffix array of them all.

    A piece is what stands before and after the common seed, and its number of
    windows; ``window`` is their length in symbols.
    """
    text: list[int] = []
    valid, starts = [], []
    symbols = lambda data: (np.frombuffer(data, dtype=f"<u{unit}").astype(np.int64) + 2).tolist()
    for left, right, windows in pieces:
        starts.append(len(text))
        text += symbols(left)
        text.append(1)  # the seed
        text += symbols(right)
        text.append(2 + (1 << 8 * unit))
        valid.append(np.arange(len(text) - starts[-1]) < windows)
    text.append(0)
    valid = np.append(np.concatenate(valid), False)
    order = np.array(suffix_array(text))
    order = order[valid[order]]
    views = sliding_window_view(np.array(text, dtype=np.uint16 if unit == 1 else np.int64), window)
    same = np.zeros(len(order) + 1, dtype=bool)
    for at in range(0, len(order) - 1, 1 << 16):
        part = order[at : at + (1 << 16) + 1]
        same[at + 1 : at + len(part)] = (views[part[1:]] == views[part[:-1]]).all(axis=1)
    again = np.zeros(len(text), dtype=bool)
    again[order] = same[:-1] | same[1:]
    return [again[s : s + windows] for s, (_, _, windows) in zip(starts, pieces)]


def in_suffix_arrays(pieces: DataFrame, kinds: dict[bool, Windows]) -> DataFrame:
    """(key, of_words, start, end) of the repeats among ``pieces``, each seed's being compared in one task."""

    def spans(held: list[dict]) -> list[tuple[int, bool, int, int]]:
        if len(held) < 2:
            return []
        found, kind = [], kinds[held[0]["seed"] & 1]
        for row, again in zip(held, repeated_windows([(r["left"], r["right"], r["windows"]) for r in held], kind.symbols, kind.unit)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
            found += [(row["key"], kind.of_words, row["lo"] + int(a), row["lo"] + int(b) - 1 + kind.length) for a, b in zip(edges[::2], edges[1::2])]
        return found

    def as_batch(found):
        types = pa.int64(), pa.bool_(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, types)], names=["key", "of_words", "start", "end"])

    def run(batches):
        seed, held = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["seed"] != seed:
                    found += spans(held)
                    seed, held = row["seed"], []
                held.append(row)
            yield as_batch(found)
        yield as_batch(spans(held))

    # With a number of its own, Spark does not merge these few rows with much work each into a few tasks.
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "seed").sortWithinPartitions("seed").mapInArrow(run, "key long, of_words boolean, start long, end long")


def in_parts(kinds: dict[bool, Windows], step: int) -> Callable:
    """Cuts the windows of pieces into parts of up to ``step`` neighbours, alike for all pieces of a seed.

    A part is set by how many symbols its windows have before the seed.  ``core`` is a digest of what
    all windows of such a part have in common, ``whole`` one of the part itself.
    """
    digest = lambda *data: hashlib.blake2b(b"".join(data), digest_size=16).digest()

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                found = []
                for row in batch.slice(first, 500).to_pylist():
                    kind, text, before = kinds[row["of_words"]], row["text"], row["before"]
                    unit, around = kind.unit, kind.symbols - 1
                    size, last = around * unit + SEED_BYTES, before - row["windows"] + 1
                    for part in range(last // step, before // step + 1):
                        most, least = min(before, part * step + step - 1), max(last, part * step)
                        start, windows = before - most, most - least + 1
                        held = text[start * unit : (start + windows - 1) * unit + size]
                        core = text[(before - part * step) * unit : before * unit + SEED_BYTES + max(0, around - part * step - step + 1) * unit]
                        name = b"%d %d " % (row["of_words"], part)
                        found.append((row["key"], row["of_words"], row["start"] + start, windows, most, held, digest(name, core), digest(name, b"%d %d " % (most, windows), held)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=PART)

    return run


def by_splitting(pieces: DataFrame, kinds: dict[bool, Windows]) -> DataFrame:
    """The same as ``in_suffix_arrays``, without bringing the pieces of a seed together.

    The pieces are cut into parts, and equal parts are counted.  What stands once is no
    repeat; of parts that are equal, one goes on to be compared with those that only share
    its core, in smaller parts, down to single windows.
    """
    width = F.when(F.expr("seed & 1 = 1"), WORD_BYTES).otherwise(1)
    text = F.concat("left", F.unhex(F.lpad(F.hex("seed"), 2 * SEED_BYTES, "0")), "right")
    parts = pieces.select("key", F.expr("seed & 1 = 1").alias("of_words"), F.col("lo").alias("start"), "windows", (F.octet_length("left") / width).cast("long").alias("before"), text.alias("text"))
    fields = "key long, of_words boolean, start long, windows long, before long, text binary, core binary, whole binary"
    length = F.when(F.col("of_words"), kinds[True].length if True in kinds else 0).otherwise(kinds[False].length if False in kinds else 0)
    spans = []
    for step in PART_WINDOWS:
        cut = materialize(parts.mapInArrow(in_parts(kinds, step), fields))
        equal = cut.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PART[:-2])).alias("one"))
        cores = equal.groupBy("core").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("uses")).where("uses > 1")
        shared = materialize(equal.join(cores, "core"))
        again = cut.select("key", "of_words", "start", "windows", "whole").join(shared.where("n > 1").select("whole"), "whole")
        spans.append(again.select("key", "of_words", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")))
        parts = shared.where("different > 1").select("one.*")
    return reduce(DataFrame.union, spans)


def finish_texts(
    docs: DataFrame,
    fields: str,
    finish: Callable[..., tuple],
    *windows: Windows,
    most_uses: int = 1000,
) -> DataFrame:
    """``docs`` with ``text`` replaced by new columns (``fields``, a DDL list).

    ``finish(text, spans, ...)`` makes their values from a text's bytes and, for each of
    ``windows`` (one of bytes, one of words, or both), the places of its repeats (start,
    end; sorted, apart from each other; in bytes or words).
    """
    kinds = {w.of_words: w for w in windows}
    shortest = min(2 * w.length - 1 if w.of_words else w.length for w in windows)
    data = F.coalesce("text", F.lit("")).cast("binary")
    others = F.struct(F.lit(0).alias("__"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), others.alias("row"), data.alias("text"))
    stretches = materialize(find_stretches(rows.select("key", "text").where(F.octet_length("text") >= shortest), kinds))
    places = F.struct("lo", "hi", "at", "seed", "common", "repeated", "compare")
    shared = shared_stretches(stretches, most_uses).groupBy("key").agg(F.collect_list(places).alias("shared")).withColumnRenamed("key", "__key")

    def piece(data, p):
        kind = kinds[p["seed"] & 1]
        left, right = data[p["lo"] * kind.unit : p["at"] * kind.unit], data[(p["at"] + kind.seed) * kind.unit : (p["hi"] + kind.length) * kind.unit]
        return {"seed": p["seed"], "common": p["common"], "lo": p["lo"], "windows": p["hi"] - p["lo"] + 1, "left": left, "right": right}

    def by_kind(spans):
        """Each kind's spans (of_words, start, end)."""
        return [merged([(s, e) for of_words, s, e in spans if of_words == kind]) for kind in kinds]

    # One pass finishes all texts but those with stretches still to be compared.
    def first_pass():
        def compute(found):
            made, rest, spans, pieces = [], [], [], []
            for x in found:
                text, places = x["text"], x["shared"] or []
                known = [(p["seed"] & 1, p["lo"], p["hi"] + kinds[p["seed"] & 1].length) for p in places if p["repeated"]]
                waits = any(p["compare"] and not p["repeated"] for p in places)
                made.append(None if waits else dict(zip(names, finish(text, *by_kind(known)))))
                rest.append(text if waits else None)
                spans.append([{"of_words": bool(w), "start": s, "end": e} for w, s, e in known] if waits else None)
                compared = [p for p in places if p["compare"]]
                data = text, word_hashes(text) if any(p["seed"] & 1 for p in compared) else b""
                pieces.append([piece(data[p["seed"] & 1], p) for p in compared])
            return [made, rest, spans, pieces]

        return compute

    new = T.StructType.fromDDL(fields)
    made, names = new.simpleString(), new.names
    span = "array<struct<of_words:boolean,start:long,end:long>>"
    met = rows.join(shared, rows["key"] == shared["__key"], "left").select("key", "row", F.struct("text", "shared").alias("__in"))
    columns = f"made {made}, text binary, spans {span}, pieces array<struct<seed:long,common:boolean,lo:long,windows:long,left:binary,right:binary>>"
    judged = materialize(add_columns(met, columns, first_pass, text="__in", drop=("__in",)))

    pieces = judged.select("key", F.explode("pieces").alias("p")).select("key", "p.*")
    compared = in_suffix_arrays(pieces.where("not common"), kinds).union(by_splitting(pieces.where("common"), kinds))
    late = compared.groupBy("key").agg(F.collect_list(F.struct("of_words", "start", "end")).alias("late"))

    def last_pass():
        places = lambda x: [(s["of_words"], s["start"], s["end"]) for s in x["spans"] + (x["late"] or [])]
        return lambda found: [[dict(zip(names, finish(x["text"], *by_kind(places(x))))) for x in found]]

    waiting = judged.where("text is not null").join(late, "key", "left").select("row", F.struct("text", "spans", "late").alias("__in"))
    finished = judged.where("text is null").select("row", "made").union(add_columns(waiting, f"made {made}", last_pass, text="__in", drop=("__in",)))
    return finished.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "text"], *[F.col("made").getField(c).alias(c) for c in names])


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *[e for span in spans for e in span], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with all repeats cut out of the texts; characters cut in half become replacement characters."""
    return finish_texts(docs, "text string", lambda text, spans: (without_spans(text, spans).decode("utf-8", "replace"),), Windows(length, max(1, length * 16 // 25))).select(*[f"`{c}`" for c in docs.columns])


def find_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """``docs`` with ``text`` replaced by ``passages``: the places (start, end, counted in words) of runs of at least ``words`` words that stand elsewhere too.

    Unlike a limit in bytes, this one treats short and long words alike, and differences
    in blanks and line ends do not matter.
    """
    places = lambda text, spans: ([{"start": s, "end": e} for s, e in spans],)
    return finish_texts(docs, "passages array<struct<start:long,end:long>>", places, Windows(words, max(1, words // 3), of_words=True))


def repeats_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its bytes, those in repeats of 400 bytes, the runs they form, a digest of what is left, and its words in passages of 50 words that stand elsewhere too."""

    def finish(text, spans, passages):
        covered = lambda places: sum(e - s for s, e in places)
        return len(text), covered(spans), len(spans), hashlib.sha256(without_spans(text, spans)).hexdigest(), covered(passages)

    docs = table(spark, source, "documents").select("doc_id", "text")
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_passage_words long"
    return finish_texts(docs, fields, finish, Windows(), Windows(50, 16, of_words=True))
