"""Scoring texts with a bigram language model held in a log-frequency Bloom filter.

Word counts are exact.  The pairs of all words are counted too; their counts are
rounded down to steps that grow by about the square root of two, and put into a
Bloom filter: a pair at step q is stored as the q members (pair, 1) to (pair, q).
A count is read back by asking for (pair, 1), (pair, 2) and so on until one is missing.

The filter is cut into parts by the pairs' hashes, about one for every ``PART_TOKENS``
tokens of training text.  Each part gets ``MEMBER_BITS`` bits for every member it
really holds, so that about one question in a thousand is wrongly answered with yes,
whatever the size of the text.  Every worker has a whole filter of up to ``most_bytes`` at hand,
from files in the session's shared folder, since a broadcast would fill the driver's memory.  A
larger one stays where its parts are, and the questions are sent to them.  The scores are the
same either way.

A word's probability mixes the pair's count with the word's own frequency:
(pair + strength * single) / (count of the word before + strength).  Its logarithm
is that of ``single``, plus a term of the word before, plus a gain where the pair is
known; these are summed apart.

The counts of the ``common_words`` most frequent words are broadcast, those of all
other words are joined.  Pairs that make up more than one in ``COMMON_PAIRS`` tokens
are broadcast with their exact counts.  A null or empty text is one end token.
"""

from __future__ import annotations

import uuid
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import by_size, table
from emporia.llm.warc import file_system
from emporia.operators.lineage import materialize, new_shared_path

END = b"\n"  # no word holds a line break
PROBES = 5
MEMBER_BITS = 16
PART_TOKENS = 1 << 19
COMMON_PAIRS = 1 << 20
STEPS = np.unique(np.round(2.0 ** (np.arange(120) / 2)).astype(np.int64))  # 1, 2, 3, 4, 6, 8, 11, 16 ...
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token hashes, the token numbers of all texts in one piece, and where each text starts.

    Tokens are words between ASCII blanks, A-Z in lower case, then one end.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [*distinct, END]), dtype=np.uint64, count=len(distinct) + 1)
    numbers = words.indices.to_numpy()
    # Blanks at a text's edges leave empty words.
    real = np.fromiter(map(bool, distinct), dtype=bool, count=len(distinct))[numbers]
    before = np.append(0, np.cumsum(real))[split.offsets.to_numpy()]
    numbers = np.insert(numbers[real], before[1:], len(distinct))
    return hashes.view(np.int64), numbers, before[:-1] - before[0] + np.arange(len(texts))


class Tally:
    """Sums of counts by key that are handed on before they take much memory."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.parts, self.size = most, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray):
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * self.most:
            self._merge()
            if self.size > self.most:
                yield from self.rest()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        distinct, numbers = np.unique(keys, return_inverse=True)
        self.parts, self.size = [(distinct, np.bincount(numbers, counts).astype(np.int64))], len(distinct)

    def rest(self):
        if self.parts:
            self._merge()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in self.parts[0]], names=["h", "c"])
            self.parts, self.size = [], 0


def word_counts(training: DataFrame) -> DataFrame:
    """(h, c): hash and number of every token in the texts."""

    def run(batches):
        tally = Tally()
        for batch in by_size(batches, "text"):
            hashes, numbers, _ = hashed_tokens(batch.column("text"))
            counts = np.bincount(numbers, minlength=len(hashes))
            yield from tally.add(hashes[counts > 0], counts[counts > 0])
        yield from tally.rest()

    return materialize(training.select("text").mapInArrow(run, "h long, c long").groupBy("h").agg(F.sum("c").alias("c")))


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the most frequent words, at most ``most``; words of equal count stay together."""
    # One row per distinct count: few, since the counts add up to the number of tokens.
    sizes = counts.groupBy("c").count().orderBy(F.desc("c")).limit(most).toPandas()
    enough = sizes[sizes["count"].cumsum() <= most]
    least = int(enough["c"].min()) if len(enough) else np.iinfo(np.int64).max
    top = counts.where(F.col("c") >= least).toPandas().sort_values("h")
    return top["h"].to_numpy(), top["c"].to_numpy()


def look_up(hashes: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each hash, 0 where it isn't known."""
    if not len(known):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, counts[at], 0)


def pair_keys(hashes: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each token with the one before it; a text begins after an end."""
    own = hashes.view(np.uint64)[numbers]
    before = np.roll(own, 1)
    before[starts] = np.uint64(xxhash.xxh64_intdigest(END))
    key = (before * MIX_A) ^ own
    key ^= key >> np.uint64(31)
    return key * MIX_B


def by_part(parts: int, keys: np.ndarray, **columns: np.ndarray):
    """Yields a batch with one row for each part of the filter: the bytes of its ``keys`` and of the columns beside them."""
    if len(keys):
        part = (keys.view(np.uint64) >> np.uint64(40)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        numbers, starts = np.unique(part[order], return_index=True)
        ends = np.append(starts[1:], len(keys))
        cut = lambda values: pa.array([values[s:e].tobytes() for s, e in zip(starts, ends)], type=pa.binary())
        columns = {"pairs": keys, **columns}
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), *[cut(c[order]) for c in columns.values()]], names=["part", *columns])


def same_part(batches):
    """Yields (part, rows) for every run of rows of one part."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield int(part[start]), batch.slice(start, end - start)


def unpacked(batches: list, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for b in batches for x in b.column(column).to_pylist()), dtype=dtype)


def probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the search for (key, level) begins, and its step from one probe to the next."""
    x = (keys + np.uint64(level * int(MIX_A) % (1 << 64))) * MIX_B
    x ^= x >> np.uint64(29)
    return x, (x >> np.uint64(32)) | np.uint64(1)


def filled(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Bloom filter of distinct pairs with their counts, in bytes."""
    levels = np.searchsorted(STEPS, counts, side="right")
    bits = np.zeros(-(-int(levels.sum()) * MEMBER_BITS // 8) * 8, dtype=bool)
    for level in range(1, int(levels.max()) + 1):
        at, step = probes(keys[levels >= level], level)
        for _ in range(PROBES):
            bits[at % np.uint64(len(bits))] = True
            at += step
    return np.packbits(bits, bitorder="little")


def stored_counts(bits: np.ndarray, keys: np.ndarray, starts: np.ndarray | None = None, sizes: np.ndarray | None = None) -> np.ndarray:
    """The count of every key, rounded down to a step, by repeated questions; 0 for unknown keys.

    ``bits`` is one filter, or several in a row: then each key's own has ``sizes`` bytes from ``starts`` on.
    """
    found = np.zeros(len(keys), dtype=np.int64)
    asked = np.arange(len(keys))
    for level, count in enumerate(STEPS, 1):
        at, step = probes(keys[asked], level)
        # Most pairs that are not stored fail at the first probe.
        for _ in range(PROBES):
            bit = at % (np.uint64(8 * len(bits)) if sizes is None else sizes[asked] * np.uint64(8))
            byte = (bit >> np.uint64(3)).view(np.int64)
            known = (bits[byte if starts is None else byte + starts[asked]] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            asked, at, step = asked[known], (at + step)[known], step[known]
        if not len(asked):
            break
        found[asked] = count
    return found


def build_filter(training: DataFrame, tokens: int, parts: int) -> DataFrame:
    """(part, bits, pairs, counts): the filter of all pairs in the texts, and the exact counts of the most common ones."""

    def count(batches):
        tally = Tally()
        packed = lambda tallied: (x for t in tallied for x in by_part(parts, t.column("h").to_numpy(), counts=t.column("c").to_numpy()))
        for batch in by_size(batches, "text"):
            keys, counts = np.unique(pair_keys(*hashed_tokens(batch.column("text"))), return_counts=True)
            yield from packed(tally.add(keys.view(np.int64), counts))
        yield from packed(tally.rest())

    def fill(batches):
        for part, rows in groupby(same_part(batches), key=lambda x: x[0]):
            rows = [b for _, b in rows]
            keys, numbers = np.unique(unpacked(rows, "pairs", np.uint64), return_inverse=True)
            counts = np.bincount(numbers, unpacked(rows, "counts", np.int64)).astype(np.int64)
            common = counts > tokens / COMMON_PAIRS
            values = [filled(keys, counts), keys[common], counts[common]]
            yield pa.RecordBatch.from_arrays([pa.array([part]), *[pa.array([v.tobytes()], type=pa.binary()) for v in values]], names=["part", "bits", "pairs", "counts"])

    counted = training.select("text").mapInArrow(count, "part long, pairs binary, counts binary")
    return materialize(counted.repartition("part").sortWithinPartitions("part").mapInArrow(fill, "part long, bits binary, pairs binary, counts binary"))


def write_filter(pairs: DataFrame, size: int, file_bytes: int = 40 << 20) -> list:
    """Writes the filter of ``size`` bytes to files in the shared folder, without passing it through the driver.

    Returns each file's path, the numbers of the parts in it and how many bytes each has.  A task that runs twice
    writes two files, of which the list has one.
    """
    folder = new_shared_path(pairs.sparkSession, "filter")

    def write(batches):
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name, numbers, sizes = uuid.uuid4().hex, [], []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                numbers += batch.column("part").to_pylist()
                for bits in batch.column("bits"):
                    sizes.append(out.write(bits.as_buffer()))
        if numbers:
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "parts": numbers, "sizes": sizes}])

    files = pairs.select("part", "bits").coalesce(-(-size // file_bytes) or 1).mapInArrow(write, "path string, parts array<long>, sizes array<long>")
    return [tuple(r) for r in files.collect()]


def parts_at_hand(files: list, parts: int) -> list:
    """For each file of the filter: its bits, and where every part starts in them and how many bytes it has."""
    found = []
    for path, numbers, each in files:
        store, name = file_system(path)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)  # all workers of a machine share one copy
        with store.open_input_file(name) as file:
            bits = np.frombuffer(file.read_buffer(), np.uint8)
        starts, sizes = np.zeros(parts, dtype=np.int64), np.zeros(parts, dtype=np.uint64)
        starts[numbers] = np.cumsum([0, *each[:-1]])
        sizes[numbers] = each
        found.append((bits, starts, sizes))
    return found


def ask_filter(held: list, parts: int, keys: np.ndarray) -> np.ndarray:
    """The stored count of every key, from a filter that is at hand."""
    numbers, distinct = pd.factorize(keys)
    distinct = distinct.view(np.uint64)
    part = ((distinct >> np.uint64(40)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")  # so that neighbours ask the same part
    found = np.zeros(len(distinct), dtype=np.int64)
    for bits, starts, sizes in held:
        here = order[sizes[part[order]] > 0]
        found[here] = stored_counts(bits, distinct[here], starts[part[here]], sizes[part[here]])
    return found[numbers]


def common_pairs(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys (sorted) and counts of the most common pairs, fewer than ``COMMON_PAIRS``."""
    rows = pairs.where(F.length("pairs") > 0).select("pairs", "counts").collect()
    keys, counts = (np.frombuffer(b"".join(r[c] for r in rows), dtype=np.int64) for c in ("pairs", "counts"))
    order = np.argsort(keys)
    return keys[order], counts[order]


def score_texts(docs: DataFrame, training: Column, common_words: int = 1 << 17, strength: float = 50.0, most_bytes: int = 256 << 20) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs`` (doc_id, text).

    The model learns from the rows where ``training`` holds.  ``base_score`` uses
    single words with one added to each count; ``score`` is the model's.  Both are
    log10 probabilities of the whole text.
    """
    sc = docs.sparkSession.sparkContext
    chosen = docs.where(training)
    counts = word_counts(chosen)
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    common = most_frequent(counts, common_words)
    least = int(common[1].min()) if len(common[1]) else np.iinfo(np.int64).max
    parts = 1 + tokens // PART_TOKENS
    pairs = build_filter(chosen, tokens, parts)
    shared = sc.broadcast((common, common_pairs(pairs)))
    size = pairs.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0]
    at_hand = size <= most_bytes
    files = write_filter(pairs, size) if at_hand else []
    total = float(tokens + vocabulary + 1)
    log_total = float(np.log10(total))

    def gain(seen, own):
        return np.log10(1 + seen * total / ((own + 1) * strength))

    def run(batches):
        words, frequent = shared.value
        bits = parts_at_hand(files, parts)
        for batch in by_size(batches, "text"):
            hashes, numbers, starts = hashed_tokens(batch.column("text"))
            own = look_up(hashes, *words)
            single, context = np.log10(own + 1.0)[numbers], np.log10(strength / (own + strength))[numbers]
            own = own[numbers]
            keys = pair_keys(hashes, numbers, starts).view(np.int64)
            each = np.diff(np.append(starts, len(numbers)))
            missing = own == 0
            add = lambda values: np.add.reduceat(values, starts)
            known = look_up(keys, *frequent)
            if at_hand:
                asked = missing | (known == 0)
                known[asked] = ask_filter(bits, parts, keys[asked])
                keys = known
            seen = np.where(missing, 0, known)
            # Every token of a text, its end included, stands before exactly one other.
            sums = each, add((~missing).astype(np.int64)), add(single) - each * log_total, add(context + gain(seen, own))
            offsets = pa.array(np.append(0, np.cumsum(add(missing.astype(np.int64)))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[missing])) for x in (hashes[numbers], keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), *map(pa.array, sums), *lists],
                names=["doc_id", "key", "n_tokens", "n_common", "common_score", "common_extra", "h", "pair"],
            )

    def ask(batches):
        """Questions for the pairs whose second word is in the broadcast table, but not the pair."""
        words, frequent = shared.value
        for batch in by_size(batches, "text"):
            texts = batch.column("key").to_numpy()
            hashes, numbers, starts = hashed_tokens(batch.column("text"))
            own = look_up(hashes, *words)[numbers]
            keys = pair_keys(hashes, numbers, starts).view(np.int64)
            each = np.diff(np.append(starts, len(numbers)))
            asked = (own > 0) & (look_up(keys, *frequent) == 0)
            yield from by_part(parts, keys[asked], texts=np.repeat(texts, each)[asked], own=own[asked].astype(np.float32))

    def ask_rare(batches):
        for batch in batches:
            pair, key, own = (batch.column(c).to_numpy() for c in ("pair", "key", "c"))
            yield from by_part(parts, pair, texts=key, own=own.astype(np.float32))

    def answer(batches):
        part, bits = None, None
        for number, rows in same_part(batches):
            if number != part:
                part, bits = number, None
            if rows.column("bits")[0].is_valid:
                bits, rows = np.frombuffer(rows.column("bits")[0].as_py(), dtype=np.uint8), rows.slice(1)
            if bits is not None and len(rows):
                seen = stored_counts(bits, unpacked([rows], "pairs", np.uint64))
                texts, numbers = np.unique(unpacked([rows], "texts", np.int64), return_inverse=True)
                gained = np.bincount(numbers, gain(seen, unpacked([rows], "own", np.float32).astype(float)))
                yield pa.RecordBatch.from_arrays([pa.array(texts[gained > 0]), pa.array(gained[gained > 0])], names=["key", "extra"])

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    types = dict(keyed.dtypes)
    schema = f"doc_id {types['doc_id']}, key long, n_tokens long, n_common long, common_score double, common_extra double, h array<long>, pair array<long>"
    scored = materialize(keyed.mapInArrow(run, schema))

    # Words too rare for the broadcast table are looked up in all other counts.  ``pair`` is how often the
    # pair was seen, if the filter is at hand, else its key.
    asked = scored.where(F.size("h") > 0).select("key", F.inline(F.arrays_zip("h", "pair")))
    rare = asked.join(counts.where(F.col("c") < least), "h").select("key", "pair", "c")
    if at_hand:
        gains = rare.select("key", F.log10(1 + F.col("pair") * total / ((F.col("c") + 1) * strength)).alias("extra"))
    else:
        rare = materialize(rare)
        question = "part long, pairs binary, texts binary, own binary"
        questions = keyed.select("key", "text").mapInArrow(ask, question).union(rare.mapInArrow(ask_rare, question))
        sent = pairs.select("part", "bits").unionByName(questions, allowMissingColumns=True)
        gains = sent.repartition("part").sortWithinPartitions("part", F.col("bits").isNull()).mapInArrow(answer, "key long, extra double")

    # Repeated rows share a key: their sums are divided among them.
    sums = (
        scored.select("key", F.lit(1).alias("copies"))
        .unionByName(rare.select("key", F.lit(1).alias("n_rare"), F.log10(F.col("c") + 1.0).alias("rare_score"), F.log10(strength / (F.col("c") + strength)).alias("extra")), allowMissingColumns=True)
        .unionByName(gains, allowMissingColumns=True)
        .groupBy("key")
        .agg(*[F.coalesce(F.sum(c) / F.sum("copies"), F.lit(0.0)).alias(c) for c in ("n_rare", "rare_score", "extra")])
    )
    base = F.col("common_score") + F.col("rare_score")
    return scored.drop("h", "pair").join(sums, "key").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.col("n_rare").cast("long")).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("common_extra") + F.col("extra")).alias("score"),
    )


def language_model_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: tokens, known tokens, and log10 probabilities; a seventh of all documents is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(table(spark, source, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
