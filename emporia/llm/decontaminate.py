"""Finding and removing benchmark passages in documents with a suffix automaton.

All test items, normalised to lower-case words, go into one generalised suffix
automaton.  Each document's words are streamed through it: the state after a
word stands for the longest run of words ending there that also occurs in some
item.  Where that run reaches ``window`` words, or covers a whole shorter item,
the words are marked.  One pass finds every occurrence of every window, with
work in proportion to the document's length, however many items there are.

Items of up to ``block_words`` words share one automaton, which is built inside
the tasks from a broadcast list of that bounded size and takes about 0.7 KB for a
word; more items are taken in several passes.  Null or empty texts have no words.
Items without words match nothing, and repeated items count once.  The words of
items without an id are marked like any others; only the list of ids leaves them out.
"""

from __future__ import annotations

import hashlib
import re
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.batches import add_columns, table
from emporia.operators.lineage import materialize

# ASCII letters and digits once lower-cased, and everything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class ItemAutomaton:
    """Generalised suffix automaton over the words of the items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        self.vocabulary: dict[str, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbers = count()
        texts = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, next(numbers)) for w in WORD.findall(text.translate(TO_LOWER))]
            if words:
                texts.append((item, words))
                state = 0
                for w in words:
                    state = self._extend(state, w)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in texts:
            state = 0
            for w in words:
                state = self.next[state][w]
                above = state
                while above > 0 and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if len(words) < window:
                self.whole.setdefault(state, []).append((len(words), item))
        self.short = self._short_items()

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the prefix at ``last``; returns the state of the longer prefix."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Separate the shorter runs of ``old`` that end after ``last`` + ``word`` into their own state."""
        part = self._state(dict(self.next[old]), self.length[last] + 1)
        self.link[part], self.link[old] = self.link[old], part
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _short_items(self) -> list[tuple[tuple[int, str], ...]]:
        """Per state the short items that end wherever the state does."""
        found: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found[state] = found[self.link[state]] + tuple(self.whole.get(state, ()))
        return found

    def marks(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs (start, end) of words inside an occurring window, and the items those windows belong to."""
        following, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        runs: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            reach = 0
            if matched >= window:
                reach, holder = window, state
                while length[link[holder]] >= window:
                    holder = link[holder]
                items |= self.items[holder]
            if short[state]:
                for size, item in short[state]:
                    if size <= matched:
                        reach = max(reach, size)
                        items.add(item)
            if reach:
                start = at + 1 - reach
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append([start, at + 1])
        return [tuple(r) for r in runs], items - {None}


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, block_words: int) -> DataFrame:
    """(block, item, text) with at most ``block_words`` words in a block, unless one item alone has more."""
    words = F.size(F.split("text", r"[^\p{L}\p{N}]+")).cast("long")
    one = items.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    # Sums run within 64 groups of items, so no task holds them all.
    group = F.pmod(F.xxhash64("item", "text"), F.lit(64))
    running = F.sum("words").over(Window.partitionBy("group").orderBy("item", "text").rowsBetween(Window.unboundedPreceding, 0))
    part = F.floor(running / F.lit(max(1, block_words // 64)))
    return one.withColumns({"words": words, "group": group}).withColumn("block", part).select("block", "item", "text")


def mark_items(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 500_000) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (array of word ranges) and ``hit_items`` (sorted distinct ids)."""
    spark = docs.sparkSession
    blocks = materialize(item_blocks(items, block_words))
    last = blocks.agg(F.max("block")).first()[0] or 0
    marked = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    for block in range(int(last) + 1):
        shared = spark.sparkContext.broadcast([(r.item, r.text) for r in blocks.where(F.col("block") == block).select("item", "text").collect()])
        marked = _mark_block(marked, shared, window)
        if block < last:
            marked = materialize(marked)
    return marked


def _mark_block(docs: DataFrame, shared, window: int) -> DataFrame:
    inputs = docs.withColumn("__in", F.struct("text", "hit_spans", "hit_items"))

    def make():
        automaton = ItemAutomaton(shared.value, window)

        def compute(rows):
            sizes, spans, found = [], [], []
            for row in rows:
                words = WORD.findall(row["text"].translate(TO_LOWER)) if row["text"] else []
                runs, items = automaton.marks(words)
                sizes.append(len(words))
                spans.append([{"start": s, "end": e} for s, e in _merge(runs + [(x["start"], x["end"]) for x in row["hit_spans"]])])
                found.append(sorted(items.union(row["hit_items"])))
            return [sizes, spans, found]

        return compute

    return add_columns(
        inputs,
        "n_words long, hit_spans array<struct<start:int,end:int>>, hit_items array<string>",
        make,
        text="__in",
        drop=("__in", "n_words", "hit_spans", "hit_items"),
    )


def with_verdict(marked: DataFrame, min_percent: int) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: some word is hit, and so are at least ``min_percent`` of all words."""
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent))


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(text.translate(TO_LOWER))]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join(out) + text[at:]


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, max_percent: int = 5) -> DataFrame:
    """``docs`` without their contaminated parts.

    A document is contaminated when hits make up ``min_percent`` of its words.  Its
    passages are cut out; from ``max_percent`` on the whole document goes.  With the
    defaults every contaminated document goes and all others stay untouched.
    """
    columns = docs.columns
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in columns]).alias("__row"))
    judged = with_verdict(mark_items(packed, items, window), min_percent)
    kept = judged.where(~F.col("contaminated") | (F.col("n_hit") * 100 < F.col("n_words") * max_percent))

    if max_percent <= min_percent:
        return kept.select(*[F.col("__row").getField(c).alias(c) for c in columns])

    def make():
        return lambda rows: [[without_passages(r["text"], [(s["start"], s["end"]) for s in r["hit_spans"]]) if r["contaminated"] else r["text"] for r in rows]]

    cut = add_columns(kept.withColumn("__in", F.struct("text", "hit_spans", "contaminated")), "__clean string", make, text="__in", drop=("__in", "text"))
    return cut.select(*[F.col("__clean").alias(c) if c == "text" else F.col("__row").getField(c).alias(c) for c in columns])


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items they belong to, and the verdict."""

    def make():
        return lambda found: [[len(x) for x in found], [hashlib.sha256(",".join(x).encode()).hexdigest() for x in found]]

    docs = table(spark, source, "documents").select("doc_id", "text")
    judged = with_verdict(mark_items(docs, table(spark, source, "benchmark")), min_percent=5)
    slim = judged.select("doc_id", "n_words", "n_hit", "contaminated", "hit_items")
    return add_columns(slim, "n_items long, items_sha256 string", make, text="hit_items", drop=("hit_items",)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
